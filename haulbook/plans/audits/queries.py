"""Audit queries over an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulbook.functions.numbers import cast_decimals_to_double
from haulbook.operators.joins import join_dimension
from haulbook.plans.audits import parsing, reconciliation, versions
from haulbook.plans.audits.pages import find_missing_pages, find_paste_errors
from haulbook.plans.audits.skipped_deliveries import (
    recover_delivery_fields,
    find_unmatched_deliveries,
)
from haulbook.plans.statements.trips import marker_lines, read_trips
from haulbook.sources.tables import LINES, PAGES, REPORT_FILES, UPLOADS


def parse_rule_impact(spark: SparkSession, archive: str) -> DataFrame:
    """Show how each optional parsing fix would change each report's totals."""
    return cast_decimals_to_double(
        parsing.compute_rule_impact(LINES.load(spark, archive))
    )


def dropped_totals_audit(spark: SparkSession, archive: str) -> DataFrame:
    """List every totals line that is dropped or invalidates its report, with the reason."""
    return parsing.find_dropped_totals(LINES.load(spark, archive))


def suspect_trip_audit(spark: SparkSession, archive: str) -> DataFrame:
    """List trips that were counted but are probably wrong, with their source line numbers."""
    return parsing.find_suspect_trips(LINES.load(spark, archive))


def lost_first_record_audit(spark: SparkSession, archive: str) -> DataFrame:
    """List uploads whose first statement line was dropped as a CSV header, with the impact."""
    return cast_decimals_to_double(
        parsing.find_lost_first_records(UPLOADS.load(spark, archive))
    )


def reconcile_trip_deliveries(spark: SparkSession, archive: str) -> DataFrame:
    """Reconcile each trip's stated load with the deliveries listed above it."""
    return cast_decimals_to_double(
        reconciliation.reconcile_trip_loads(LINES.load(spark, archive))
    )


def reconcile_trip_charges(spark: SparkSession, archive: str) -> DataFrame:
    """Reconcile each trip's stated amount with the amounts of the deliveries listed above it."""
    return cast_decimals_to_double(
        reconciliation.reconcile_trip_amounts(LINES.load(spark, archive))
    )


def reconcile_pages_with_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Reconcile each pasted statement with its PDF to detect skipped pages and edited values."""
    pages = PAGES.load(spark, archive)
    lines = LINES.load(spark, archive)
    return cast_decimals_to_double(
        reconciliation.reconcile_pages_and_lines(pages, lines)
    )


def unmatched_delivery_lines(spark: SparkSession, archive: str) -> DataFrame:
    """List PDF lines that have a shipment number but are skipped by the delivery export."""
    return find_unmatched_deliveries(PAGES.load(spark, archive))


def recovered_deliveries(spark: SparkSession, archive: str) -> DataFrame:
    """Show why each unmatched delivery line is skipped, and the load and amount the export omits."""
    return cast_decimals_to_double(
        recover_delivery_fields(unmatched_delivery_lines(spark, archive))
    )


def missing_page_runs(spark: SparkSession, archive: str) -> DataFrame:
    """List ranges of missing or empty PDF pages, after which trips may be misattributed."""
    return find_missing_pages(PAGES.load(spark, archive))


def pasted_page_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Detect skipped or duplicated pages from the page footers, without requiring a PDF."""
    return find_paste_errors(LINES.load(spark, archive))


def report_version_diff(spark: SparkSession, archive: str) -> DataFrame:
    """List the vehicle-days changed by each correction. Only re-saved files are parsed."""
    saves = versions.filter_resaved_files(REPORT_FILES.load(spark, archive))
    lines = marker_lines(LINES.load(spark, archive))
    trips = read_trips(
        join_dimension(lines, saves.select("report_id"), ["report_id"], "semi")
    )
    return cast_decimals_to_double(versions.diff_versions(saves, trips))
