"""Queries over an archive's uploads, saved files and pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulbook.sources import pages, saves, uploads
from haulbook.sources.tables import PAGES, REPORT_FILES, UPLOADS


def admit_report_files(spark: SparkSession, archive: str) -> DataFrame:
    """Return each upload's report name, or the reason its file name is rejected."""
    return uploads.validate_upload_names(UPLOADS.load(spark, archive))


def unreadable_uploads(spark: SparkSession, archive: str) -> DataFrame:
    """Return the CSV uploads that are empty, have malformed quoting or have multiple columns."""
    parsed_df = uploads.parse_uploads(
        uploads.filter_csv_uploads(UPLOADS.load(spark, archive))
    )
    return uploads.filter_unreadable_uploads(parsed_df)


def scan_wide_report(spark: SparkSession, archive: str) -> DataFrame:
    """Return the 15-column uploads as numbered rows with positional column names."""
    return uploads.explode_wide_upload_rows(UPLOADS.load(spark, archive))


def list_report_files(spark: SparkSession, archive: str) -> DataFrame:
    """List the files in each carrier's folder with their latest version and statement month."""
    return saves.get_current_files(REPORT_FILES.load(spark, archive))


def explode_page_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Explode the PDF pages into one numbered sequence of lines per report."""
    return pages.explode_numbered_page_lines(PAGES.load(spark, archive))


def pasted_page_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Return the PDF pages in the statement lines schema, with blank lines as null."""
    return pages.as_statement_lines(PAGES.load(spark, archive))
