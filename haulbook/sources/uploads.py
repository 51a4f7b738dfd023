"""Validate and parse uploaded files, each stored as one CSV string in the uploads table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, transform, when

from haulbook.functions.csv_text import has_header_width, strip_byte_order_mark
from haulbook.functions.file_names import CSV_EXTENSION, name_fault, report_name
from haulbook.operators.dedupe import drop_duplicates_by_key
from haulbook.sources.csv_records import one_column_lines, split_records, wide_rows
from haulbook.sources.tables import WIDE_COLUMNS

UNREADABLE = "unreadable"


def validate_upload_names(uploads: DataFrame) -> DataFrame:
    """Validate each upload's file name, returning its report name or a rejection reason."""
    name = col("file_name")
    names = uploads.select("upload_id", "file_name").distinct()
    return names.withColumns(
        {"report_name": report_name(name), "reject_reason": name_fault(name)}
    )


def parse_uploads(
    uploads: DataFrame,
    max_fields: int = 1,
    projection: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return one row per upload, with ``content`` parsed into ``records``, including the header.

    An invalid file has no records. Its ``status`` indicates whether the name or the content is
    invalid, and ``reason`` gives the specific error. Both are null for a readable file.

    Files are parsed before any shuffle. ``projection`` then reduces each record to the required
    data, so only that is shuffled for deduplication.
    """
    name_error = name_fault(col("file_name"))
    content = when(name_error.isNull(), strip_byte_order_mark(col("content")))
    files = uploads.withColumns({"content": content, "records_before": lit(0)})
    parsed_df = split_records(files, max_fields, ends_file=lit(True)).withColumns(
        {
            "status": coalesce(name_error, when(col("reason").isNotNull(), UNREADABLE)),
            "reason": coalesce(name_error, "reason"),
            "records": (
                transform("records", projection) if projection else col("records")
            ),
        }
    )
    return drop_duplicates_by_key(parsed_df, ["upload_id"])


def filter_csv_uploads(uploads: DataFrame) -> DataFrame:
    """Return the id, name and content of uploads whose name ends in ``.csv`` (case-sensitive)."""
    csv_df = uploads.filter(col("file_name").endswith(CSV_EXTENSION))
    return csv_df.select("upload_id", "file_name", "content")


def filter_unreadable_uploads(parsed_df: DataFrame) -> DataFrame:
    """Return the uploads that `parse_uploads` rejected, with the reason."""
    return parsed_df.filter(col("reason").isNotNull()).select(
        "upload_id", "file_name", "reason"
    )


def explode_upload_lines(parsed_df: DataFrame, header: bool = True) -> DataFrame:
    """Explode the readable uploads into lines, numbered from 0 in file order."""
    return one_column_lines(parsed_df, header).select("upload_id", "line_no", "line")


def filter_wide_uploads(uploads: DataFrame) -> DataFrame:
    """Return the CSV uploads whose header has 15 fields."""
    return filter_csv_uploads(uploads).filter(
        has_header_width(col("content"), len(WIDE_COLUMNS))
    )


def explode_wide_upload_rows(uploads: DataFrame) -> DataFrame:
    """Explode 15-column uploads into numbered rows, skipping files with any wider record."""
    parsed_df = parse_uploads(filter_wide_uploads(uploads), len(WIDE_COLUMNS))
    return wide_rows(parsed_df).select("upload_id", "line_no", *WIDE_COLUMNS)
