"""Export delivery CSVs, sheet CSVs and workbooks for users and downstream systems.

Each export is a run that replaces the previous one. Its files are in the run's ``files`` folder,
and its ``manifest`` table lists them.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    floor,
    forall,
    format_string,
    inline,
    lit,
    raise_error,
    repeat,
    split,
    when,
)

from haulbook.functions.csv_text import split_csv_fields, quote_csv_field
from haulbook.functions.delivery_line import DELIVERY_FIELDS
from haulbook.operators.dedupe import drop_duplicates_by_key
from haulbook.operators.expansion import repartition_for_explode
from haulbook.operators.joins import join_dimension
from haulbook.plans.deliveries.details import DELIVERY_KEY, parse_deliveries
from haulbook.plans.reports.grids import (
    render_row_fragments,
    build_sheet_grids,
    sheet_sizes,
)
from haulbook.plans.reports.outline import Calendar, SparseReports
from haulbook.plans.statements.rules import STANDARD_RULES, ParseRules
from haulbook.plans.statements.trips import read_trips
from haulbook.sinks.files import (
    CSV_OPTIONS,
    MANIFEST_SCHEMA,
    make_text_encoder,
    write_csv_files,
)
from haulbook.sinks.large_files import write_large_files
from haulbook.sinks.runs import Run, RunLog
from haulbook.sinks.workbooks import MAX_COLUMNS, MAX_ROWS, write_workbooks
from haulbook.sources.csv_files import read_csv_files
from haulbook.sources.csv_records import explode_records
from haulbook.sources.pages import PAGE_KEY, explode_page_lines
from haulbook.workspace import materialize

PAGES_PER_FILE = 1000


def export_deliveries(
    pages: DataFrame, output: str, pages_per_file: int = PAGES_PER_FILE
) -> DataFrame:
    """Write each report's deliveries as ``<report_id>_0000000000.csv``, in page and line order.

    A report longer than ``pages_per_file`` is split into numbered files so that multiple tasks
    can write it in parallel. Returns the manifest.
    """
    path = format_string(
        "%d_%010d.csv", "report_id", floor(col("page_no") / pages_per_file)
    )
    pages_by_file = repartition_for_explode(
        pages.select(path.alias("path"), *PAGE_KEY, "page_text"), "path"
    )
    deliveries = parse_deliveries(
        explode_page_lines(drop_duplicates_by_key(pages_by_file, ["path", *PAGE_KEY]))
    )
    fields = [*DELIVERY_KEY, *DELIVERY_FIELDS]
    with RunLog(pages.sparkSession, output).new_run(replaces_all=True) as run:
        manifest = write_csv_files(
            deliveries, run.folder("files"), fields, ["page_no", "pos"]
        )
        return run.write_and_read("manifest", manifest)


def read_exported_deliveries(spark: SparkSession, output: str) -> DataFrame:
    """Read the rows of the latest delivery export."""
    columns = [f"{name} long" for name in DELIVERY_KEY]
    columns += [f"{name} string" for name in DELIVERY_FIELDS]
    folder = RunLog(spark, output).latest().folder("files")
    return spark.read.options(**CSV_OPTIONS).csv(
        folder, ", ".join(columns), header=True, mode="FAILFAST"
    )


def export_sheets(
    lines: DataFrame,
    output: str,
    rules: ParseRules = STANDARD_RULES,
    calendar: Calendar | None = None,
) -> None:
    """Write each report's sheets in wide format, as ``<report_id>.<sheet>.csv``.

    If ``calendar`` is set, the stops sheet covers exactly that date range.
    """
    trips = _materialize_trips(lines, rules)
    grids = build_sheet_grids(trips, SparseReports.of(trips, calendar=calendar))
    path = concat_ws(".", "report_id", "sheet", lit("csv"))
    fragments = render_row_fragments(grids, _format_csv_field).withColumn("path", path)
    with RunLog(lines.sparkSession, output).new_run(replaces_all=True) as run:
        folder = run.folder("files")
        encode = make_text_encoder(tail="\n")
        run.write(
            "manifest", write_large_files(fragments, folder, ["row", "part"], encode)
        )


def read_exported_sheets(spark: SparkSession, output: str) -> DataFrame:
    """Read each record of the latest sheet export as a ``fields`` array; record 0 is the header."""
    name_parts = split("path", r"\.")
    return read_exported_records(spark, output, header=False).select(
        name_parts[0].cast("long").alias("report_id"),
        name_parts[1].alias("sheet"),
        col("line_no").alias("record_no"),
        "fields",
    )


def export_workbooks(
    lines: DataFrame,
    output: str,
    rules: ParseRules = STANDARD_RULES,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Write one coloured five-sheet workbook per report and return the size of each sheet.

    A report with a sheet that exceeds Excel's limits is skipped and has ``written`` set to false;
    `export_sheets` has no such limit.
    """
    trips = _materialize_trips(lines, rules)
    sparse_reports = SparseReports.of(trips, calendar=calendar)
    with RunLog(lines.sparkSession, output).new_run(replaces_all=True) as run:
        write_workbooks_within_limits(run, trips, sparse_reports)
    reports = sparse_reports.reports.rows.withColumn(
        "written", _is_within_excel_limits()
    )
    return reports.select("report_id", inline(sheet_sizes()), "written")


def write_workbooks_within_limits(
    run: Run, trips: DataFrame, sparse_reports: SparseReports
) -> DataFrame:
    """Write ``<report_id>.xlsx`` for each report within Excel's limits and return the manifest."""
    within_limits = sparse_reports.reports.narrowed(
        sparse_reports.reports.rows.filter(_is_within_excel_limits())
    )
    oversized_ids = sparse_reports.reports.rows.filter(
        ~_is_within_excel_limits()
    ).select("report_id")
    trips = join_dimension(trips, oversized_ids, ["report_id"], "anti")
    # Worksheets omit empty cells, so the load lists need no padding.
    grids = build_sheet_grids(
        trips, replace(sparse_reports, reports=within_limits), padded=False
    )
    return run.write_and_read("manifest", write_workbooks(grids, run.folder("files")))


def read_exported_records(
    spark: SparkSession, output: str, header: bool = True
) -> DataFrame:
    """Read the ``path``, ``line_no`` and ``fields`` of each record in the latest CSV export."""
    run_log = RunLog(spark, output)
    folder = run_log.latest().folder("files")
    chunks = read_csv_files(
        run_log.read("manifest", MANIFEST_SCHEMA), folder, max_fields=None
    )
    read_error = raise_error(concat_ws(": ", lit(folder), "path", "reason"))
    records = when(col("reason").isNull(), col("records")).otherwise(read_error)
    return explode_records(chunks.withColumn("records", records), header).select(
        "path", "line_no", split_csv_fields(col("record")).alias("fields")
    )


def _materialize_trips(lines: DataFrame, rules: ParseRules) -> DataFrame:
    """Materialize the trips for reuse across sheets, unless ``reject_reports`` already did."""
    trips = read_trips(lines, rules)
    return trips if rules.reject_reports else materialize(trips)


def _format_csv_field(cell: Column) -> Column:
    separator = (
        when(cell["column_no"] > 1, ",")
        .when(cell["row"]["is_body"], "\n")
        .otherwise("")
    )
    return concat(
        separator, quote_csv_field(cell["text"]), repeat(lit(","), cell["blanks_after"])
    )


def _is_within_excel_limits() -> Column:
    return forall(
        sheet_sizes(),
        lambda size: (size["n_rows"] <= MAX_ROWS) & (size["n_columns"] <= MAX_COLUMNS),
    )
