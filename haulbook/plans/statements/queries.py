"""Queries for an archive's trips and labeled statement lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulbook.functions.numbers import cast_decimals_to_double
from haulbook.plans.statements import tracing, trips
from haulbook.plans.statements.rules import CORRECTED_RULES, WIDE_RULES
from haulbook.sources.tables import LINES, PAGES, WIDE_LINES, extract_first_column_lines


def trip_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Return one record per trip in the single-column statements.

    Reports that contain an invalid trip are excluded entirely.
    """
    return cast_decimals_to_double(
        trips.read_trips(LINES.load(spark, archive)).drop("trip_date")
    )


def wide_trip_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Return one record per trip in the 15-column statements."""
    lines = extract_first_column_lines(WIDE_LINES.load(spark, archive))
    return cast_decimals_to_double(trips.read_trips(lines, WIDE_RULES))


def trip_totals_from_pages(spark: SparkSession, archive: str) -> DataFrame:
    """Return one record per trip, parsed directly from PDF text with no copy-paste step."""
    return cast_decimals_to_double(
        trips.read_page_trips(PAGES.load(spark, archive)).drop("trip_date")
    )


def quarantined_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Return the totals lines that fail validation under `CORRECTED_RULES`, with the reason."""
    totals = trips.extract_totals_lines(LINES.load(spark, archive), CORRECTED_RULES)
    return trips.find_invalid_totals(totals, CORRECTED_RULES).withColumnRenamed(
        "reg_number", "plate"
    )


def fill_statement_headers(spark: SparkSession, archive: str) -> DataFrame:
    """Return every statement line with its ``kind`` and forward-filled vehicle and date."""
    return tracing.label_lines(LINES.load(spark, archive))


def parse_report_dates(spark: SparkSession, archive: str) -> DataFrame:
    """Return each report's date strings, flagging those where format inference changes the date."""
    return tracing.compare_date_parses(LINES.load(spark, archive))
