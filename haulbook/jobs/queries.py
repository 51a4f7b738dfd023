"""Queries that run a job on an archive, write to a new scratch folder and return the output."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, size

from haulbook.functions.numbers import cast_decimals_to_double
from haulbook.jobs import (
    backfill,
    bundles,
    conversions,
    corrections,
    exports,
    folders,
    histories,
    imports,
    settlements,
    uploads,
)
from haulbook.operators.joins import join_dimension
from haulbook.plans.deliveries.details import (
    load_delivery_history,
    read_delivery_history,
)
from haulbook.plans.fleet.history import load_trip_history, read_trip_history
from haulbook.plans.reports.outline import Calendar
from haulbook.plans.statements.rules import WIDE_RULES
from haulbook.sources.tables import (
    LINES,
    PAGES,
    UPLOADS,
    WIDE_LINES,
    extract_first_column_lines,
)
from haulbook.sources.workbooks import with_workbook_metrics
from haulbook.workspace import new_scratch_folder

# The month in which the 15-column layout was mostly used.
SEPTEMBER_2024 = (date(2024, 9, 1), date(2024, 9, 30))


def scan_report_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Import one-column uploads as numbered lines; unreadable files are listed, never truncated."""
    lines, _ = imports.import_uploads(
        UPLOADS.load(spark, archive), new_scratch_folder(spark, "lines")
    )
    return lines


def build_report_bundle(spark: SparkSession, archive: str) -> DataFrame:
    """Write the five sheets of each one-column statement and return all stored cells."""
    store = bundles.write_bundles(
        LINES.load(spark, archive), new_scratch_folder(spark, "bundles")
    )
    return cast_decimals_to_double(store.cells())


def report_ledger(spark: SparkSession, archive: str) -> DataFrame:
    """Write the one-column bundles and return the ledger of each report's status and metrics."""
    store = bundles.write_bundles(
        LINES.load(spark, archive), new_scratch_folder(spark, "bundles")
    )
    return cast_decimals_to_double(store.ledger().drop("reason"))


def build_wide_report_bundle(
    spark: SparkSession, archive: str, calendar: Calendar = SEPTEMBER_2024
) -> DataFrame:
    """Write the 15-column statements' sheets, with stops on a fixed calendar; return all cells."""
    output = new_scratch_folder(spark, "wide-bundles")
    store = bundles.write_wide_bundles(
        WIDE_LINES.load(spark, archive), output, calendar
    )
    return cast_decimals_to_double(store.cells())


def resume_report_backfill(spark: SparkSession, archive: str) -> DataFrame:
    """Stop a backfill halfway, resume it and return its ledger."""
    lines = LINES.load(spark, archive)
    output = new_scratch_folder(spark, "backfill")
    backfill.backfill(lines, output, slices=2, stop_after=1)
    return cast_decimals_to_double(
        backfill.recompute_ledger_totals(backfill.backfill(lines, output, slices=1))
    )


def process_uploads(spark: SparkSession, archive: str) -> DataFrame:
    """Return each upload's status, plus the output name and metrics of valid uploads."""
    output = new_scratch_folder(spark, "uploads")
    ledger = uploads.write_upload_bundles(UPLOADS.load(spark, archive), output).ledger()
    metric_columns = ("n_trips", "n_vehicles", "mpal", "stops")
    return cast_decimals_to_double(
        ledger.select("upload_id", "status", "output_name", *metric_columns)
    )


def process_report_folder(spark: SparkSession, archive: str) -> DataFrame:
    """Stage the monthly files in carrier folders, process them and return the vehicle summaries."""
    input_folder = new_scratch_folder(spark, "carriers")
    output = new_scratch_folder(spark, "folder-reports")
    carriers = folders.place_monthly_uploads(UPLOADS.load(spark, archive), input_folder)
    folders.process_folder(spark, input_folder, output)
    summaries = folders.read_summaries(spark, output)
    with_carrier = join_dimension(
        summaries.withColumnRenamed("carrier", "folder"), carriers, ["folder"]
    )
    return cast_decimals_to_double(with_carrier.select(*summaries.columns))


def trip_totals_corrected(spark: SparkSession, archive: str) -> DataFrame:
    """Return trips with normalised plates and valid dates, quarantining only the invalid lines."""
    output = new_scratch_folder(spark, "corrected")
    trips, _ = corrections.write_corrected_trips(LINES.load(spark, archive), output)
    return cast_decimals_to_double(trips)


def export_delivery_details(spark: SparkSession, archive: str) -> DataFrame:
    """Export the 15 fields of every delivery line in the PDFs to CSV and read them back."""
    output = new_scratch_folder(spark, "deliveries")
    exports.export_deliveries(PAGES.load(spark, archive), output)
    return exports.read_exported_deliveries(spark, output)


def delivery_export_files(spark: SparkSession, archive: str) -> DataFrame:
    """Export the deliveries and return the name and size of each file."""
    output = new_scratch_folder(spark, "deliveries")
    return exports.export_deliveries(PAGES.load(spark, archive), output)


def export_sheet_csv(spark: SparkSession, archive: str) -> DataFrame:
    """Export the sheets to CSV and return every record with its fields joined by ``|``."""
    output = new_scratch_folder(spark, "sheets")
    exports.export_sheets(LINES.load(spark, archive), output)
    return _read_sheet_records(spark, output)


def export_wide_sheet_csv(
    spark: SparkSession, archive: str, calendar: Calendar = SEPTEMBER_2024
) -> DataFrame:
    """Like `export_sheet_csv`, for 15-column statements with stops on a fixed calendar."""
    output = new_scratch_folder(spark, "wide-sheets")
    lines = extract_first_column_lines(WIDE_LINES.load(spark, archive))
    exports.export_sheets(lines, output, WIDE_RULES, calendar)
    return _read_sheet_records(spark, output)


def write_report_workbooks(spark: SparkSession, archive: str) -> DataFrame:
    """Write each report's workbook and return its sheet sizes and whether it was written."""
    return exports.export_workbooks(
        LINES.load(spark, archive), new_scratch_folder(spark, "workbooks")
    )


def write_wide_report_workbooks(
    spark: SparkSession, archive: str, calendar: Calendar = SEPTEMBER_2024
) -> DataFrame:
    """Like `write_report_workbooks`, for 15-column statements with stops on a fixed calendar."""
    lines = extract_first_column_lines(WIDE_LINES.load(spark, archive))
    return exports.export_workbooks(
        lines, new_scratch_folder(spark, "wide-workbooks"), WIDE_RULES, calendar
    )


def write_upload_workbooks(spark: SparkSession, archive: str) -> DataFrame:
    """Convert each upload and return its workbook name and metrics, or its failure status."""
    output = new_scratch_folder(spark, "upload-workbooks")
    ledger = conversions.convert_uploads(UPLOADS.load(spark, archive), output)
    return _summarize_converted_workbooks(ledger, output).drop("calendar_stops")


def process_wide_uploads(
    spark: SparkSession, archive: str, calendar: Calendar = SEPTEMBER_2024
) -> DataFrame:
    """Convert each 15-column upload and return its workbook metrics, or its failure status."""
    output = new_scratch_folder(spark, "wide-upload-workbooks")
    ledger = conversions.convert_wide_uploads(
        UPLOADS.load(spark, archive), output, calendar
    )
    return _summarize_converted_workbooks(ledger, output)


def fleet_trip_history(spark: SparkSession, archive: str) -> DataFrame:
    """Write and return all carriers' trips from their current monthly statements."""
    output = new_scratch_folder(spark, "trip-history")
    histories.write_history(load_trip_history(spark, archive), output)
    return cast_decimals_to_double(read_trip_history(spark, output))


def delivery_history(spark: SparkSession, archive: str) -> DataFrame:
    """Write and return all carriers' typed deliveries from their current monthly statement PDFs."""
    output = new_scratch_folder(spark, "delivery-history")
    histories.write_history(load_delivery_history(spark, archive), output)
    return cast_decimals_to_double(read_delivery_history(spark, output))


def settle_carrier_months(spark: SparkSession, archive: str) -> DataFrame:
    """Return the billed, delivery-supported and disputed totals per carrier and month."""
    return cast_decimals_to_double(
        settlements.write_monthly_settlements(
            spark, archive, new_scratch_folder(spark, "months")
        )
    )


def _summarize_converted_workbooks(ledger: DataFrame, output: str) -> DataFrame:
    workbooks = ledger.select("upload_id", "status", "workbook_name", "workbook")
    return cast_decimals_to_double(
        with_workbook_metrics(workbooks, output).drop("workbook")
    )


def _read_sheet_records(spark: SparkSession, output: str) -> DataFrame:
    return exports.read_exported_sheets(spark, output).select(
        "report_id",
        "sheet",
        "record_no",
        size("fields").cast("long").alias("n_fields"),
        array_join("fields", "|").alias("fields"),
    )
