"""Ingest raw files into tables that match the archive's schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64

from haulbook.functions.file_names import name_fault
from haulbook.operators.joins import join_dimension
from haulbook.sinks.runs import RunLog
from haulbook.sources.csv_files import read_csv_files
from haulbook.sources.csv_records import one_column_lines, wide_rows
from haulbook.sources.files import list_files
from haulbook.sources.tables import WIDE_COLUMNS
from haulbook.sources.uploads import (
    filter_csv_uploads,
    parse_uploads,
    filter_unreadable_uploads,
    explode_upload_lines,
)
from haulbook.workspace import materialize


def import_uploads(
    uploads: DataFrame, output: str, *, header: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Write and return the ``lines`` and ``unreadable`` tables for the one-column CSV uploads."""
    parsed_uploads = materialize(parse_uploads(filter_csv_uploads(uploads)))
    with RunLog(uploads.sparkSession, output).new_run(replaces_all=True) as run:
        lines = run.write_and_read(
            "lines", explode_upload_lines(parsed_uploads, header)
        )
        return lines, run.write_and_read(
            "unreadable", filter_unreadable_uploads(parsed_uploads)
        )


def import_csv_files(
    spark: SparkSession,
    folder: str,
    output: str,
    *,
    wide: bool = False,
    header: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Write and return the ``lines`` and ``files`` tables for a folder's top-level files.

    ``lines`` has the one-column layout, or the 15-column one if ``wide``. ``files`` maps each
    name to its ``report_id`` (a hash of the name) and to a ``reason`` if the file was not read.
    """
    files = list_files(spark, folder).withColumns(
        {
            "report_id": shiftrightunsigned(xxhash64("file_name"), 1),
            "reason": name_fault(col("file_name")),
        }
    )
    files = materialize(files)
    has_error = col("reason").isNotNull()
    columns = WIDE_COLUMNS if wide else ("line",)
    chunks = materialize(read_csv_files(files.filter(~has_error), folder, len(columns)))
    valid_chunks = join_dimension(
        chunks, chunks.filter(has_error).select("report_id"), ["report_id"], "anti"
    )
    lines = (wide_rows if wide else one_column_lines)(valid_chunks, header)
    results_by_file = files.unionByName(chunks.select(*files.columns)).groupBy(
        "report_id", "file_name"
    )
    with RunLog(spark, output).new_run(replaces_all=True) as run:
        return (
            run.write_and_read("lines", lines.select("report_id", "line_no", *columns)),
            run.write_and_read(
                "files", results_by_file.agg(F.min("reason").alias("reason"))
            ),
        )
