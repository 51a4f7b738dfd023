"""Convert each CSV statement to a workbook named after it, or record why the conversion failed.

A run replaces the workbooks of the files that it reads and keeps all others. The ``ledger`` has one
row per file: its status, its metrics, the ``workbook_name``, and in ``workbook`` the path of its
current workbook relative to the output. The failed files are also listed in ``rejects``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    substring_index,
    when,
)

from haulbook.functions import file_names
from haulbook.jobs.exports import write_workbooks_within_limits
from haulbook.operators.joins import join_dimension, shuffle_join
from haulbook.plans.reports.bundle import OK, build_trips_and_ledger
from haulbook.plans.reports.intake import IngestedFiles
from haulbook.plans.reports.outline import Calendar, SparseReports
from haulbook.plans.statements.rules import STANDARD_RULES, WIDE_RULES, ParseRules
from haulbook.sinks.runs import Run, RunLog
from haulbook.sinks.workbooks import WORKBOOK_EXTENSION
from haulbook.sources.files import list_files
from haulbook.sources.tables import WIDE_COLUMNS
from haulbook.sources.uploads import filter_wide_uploads
from haulbook.workspace import materialize

BAD_NAME = "bad_name"
TOO_LARGE = "too_large"


@dataclass(frozen=True)
class Layout:
    """CSV read options: the parse ``rules``, the column count (``width``) and the header flag.

    If ``calendar`` is set, the stops sheet covers exactly that date range.
    """

    rules: ParseRules = STANDARD_RULES
    header: bool = True
    width: int = 1
    calendar: Calendar | None = None

    @classmethod
    def wide(cls, calendar: Calendar, header: bool = True) -> Layout:
        """Return the legacy 15-column layout."""
        return cls(WIDE_RULES, header, len(WIDE_COLUMNS), calendar)


def convert_uploads(
    uploads: DataFrame, output: str, layout: Layout = Layout()
) -> DataFrame:
    """Write ``<upload_id>/<name>_processed.xlsx`` for every good upload, and give the ledger."""
    ingested = IngestedFiles.of_uploads(uploads, layout.header, layout.width)
    return _convert_to_workbooks(ingested, build_upload_path(), output, layout)


def convert_wide_uploads(
    uploads: DataFrame, output: str, calendar: Calendar
) -> DataFrame:
    """Write ``<upload_id>/<name>.xlsx`` for each valid 15-column upload and return the ledger."""
    layout = Layout.wide(calendar)
    ingested = IngestedFiles.of_uploads(
        filter_wide_uploads(uploads), width=layout.width
    )
    return _convert_to_workbooks(ingested, build_upload_path(suffix=""), output, layout)


def convert_folder(
    spark: SparkSession, folder: str, output: str, layout: Layout = Layout()
) -> DataFrame:
    """Write ``<name>.xlsx`` for each valid top-level ``<name>.csv`` and return the ledger."""
    report_name = file_names.report_name(col("file_name"))
    files = materialize(list_files(spark, folder).filter(report_name.isNotNull()))
    ingested = IngestedFiles.of_files(
        files, folder, ["file_name"], layout.header, layout.width
    )
    return _convert_to_workbooks(ingested, report_name, output, layout)


def build_upload_path(suffix: str = file_names.OUTPUT_SUFFIX) -> Column:
    """Build the relative path of an upload's workbook, without the extension.

    The file name is user-supplied, so it is sanitized. The ``upload_id`` folder prevents
    collisions between uploads with the same name.
    """
    safe_name = file_names.sanitize_file_name(file_names.report_name(col("file_name")))
    return concat_ws("/", "upload_id", concat(safe_name, lit(suffix)))


def write_named_workbooks(
    run: Run, ingested: IngestedFiles, path: Column, layout: Layout = Layout()
) -> tuple[DataFrame, DataFrame]:
    """Write each valid file's workbook to its unique ``path`` and return the trips and ledger.

    Names are never truncated: one that exceeds the file system limit gets the status ``bad_name``.
    """
    keys = ingested.order.keys
    workbook_path = concat("report_id", lit(WORKBOOK_EXTENSION))
    workbook_name = substring_index(workbook_path, "/", -1)
    files = ingested.roster.withColumn("report_id", path)
    trips, ledger = build_trips_and_ledger(
        ingested.lines, layout.rules, ingested.order, files
    )
    valid_name_files = files.filter(
        file_names.is_valid_name_length(workbook_name)
    ).select(*keys, "report_id")
    trips = join_dimension(trips, valid_name_files, keys)
    manifest = write_workbooks_within_limits(
        run, trips, SparseReports.of(trips, calendar=layout.calendar)
    )

    workbooks = manifest.select(
        col("path").alias("written"), lit(True).alias("has_book")
    )
    ledger = shuffle_join(
        ledger.withColumn("written", workbook_path), workbooks, ["written"], "left"
    )
    has_workbook = col("has_book")
    skip_reason = when(
        file_names.is_valid_name_length(workbook_name), TOO_LARGE
    ).otherwise(BAD_NAME)
    write_error = when((col("status") == OK) & has_workbook.isNull(), skip_reason)
    folder = run.folder("files").removeprefix(f"{run.output}/")
    ledger = ledger.withColumns(
        {
            "status": coalesce(write_error, "status"),
            "reason": coalesce(write_error, "reason"),
            "workbook_name": when(has_workbook, workbook_name),
            "workbook": when(has_workbook, concat_ws("/", lit(folder), "written")),
        }
    )
    return trips.drop("report_id"), ledger.drop("report_id", "written", "has_book")


def _convert_to_workbooks(
    ingested: IngestedFiles, path: Column, output: str, layout: Layout
) -> DataFrame:
    run_log = RunLog(ingested.roster.sparkSession, output)
    with run_log.new_run() as run:
        _, ledger = write_named_workbooks(run, ingested, path, layout)
        ledger = run.write_and_read("ledger", ledger)
        run.write("rejects", ledger.filter(col("status") != OK))
    return run_log.read_current(
        "ledger", ledger.schema.toDDL(), ingested.order.keys, index="ledger"
    )
