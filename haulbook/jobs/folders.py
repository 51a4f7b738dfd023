"""Process the monthly CSV files in carriers' input folders: ``<carrier>/2024_09.csv``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, substring_index

from haulbook.functions.file_names import (
    CSV_EXTENSION,
    has_monthly_name,
    report_name,
    to_folder_name,
)
from haulbook.functions.numbers import TOTAL_TYPE, plain_number
from haulbook.jobs.exports import read_exported_records
from haulbook.operators.dedupe import keep_last
from haulbook.plans.reports.intake import IngestedFiles
from haulbook.plans.reports.totals import vehicle_totals
from haulbook.plans.statements.rules import STANDARD_RULES, ParseRules
from haulbook.sinks.bundles import BundleStore
from haulbook.sinks.files import (
    csv_header,
    csv_line,
    make_text_encoder,
    write_text_files,
)
from haulbook.sinks.large_files import write_large_files
from haulbook.sources.files import list_files
from haulbook.sources.saves import FILE_KEY
from haulbook.storage import iter_names_descending
from haulbook.workspace import materialize

REPORT_KEY = ("carrier", "report_name")
SUMMARY_FIELDS = {"reg_number": "string", "mpal": TOTAL_TYPE, "stops": "long"}


def folder_store(spark: SparkSession, output: str) -> BundleStore:
    """Return the bundle store for folder inputs, keyed by carrier folder and report name."""
    return BundleStore(spark, output, "carrier string, report_name string")


def place_monthly_uploads(uploads: DataFrame, folder: str) -> DataFrame:
    """Write the latest upload per carrier and monthly file name to an empty input folder.

    Carrier folders are named by `to_folder_name`. Returns the ``carrier`` to ``folder`` mapping.
    """
    if any(iter_names_descending(uploads.sparkSession, folder)):
        raise FileExistsError(f"{folder} is not empty.")
    monthly_uploads = uploads.filter(
        col("carrier").isNotNull() & has_monthly_name(col("file_name"))
    )
    files = keep_last(monthly_uploads, FILE_KEY, ["received_at", "upload_id"]).select(
        concat_ws("/", to_folder_name(col("carrier")), "file_name").alias("path"),
        coalesce("content", lit("")).alias("text"),
    )
    materialize(write_text_files(files, folder))
    carriers = monthly_uploads.select("carrier").distinct()
    return carriers.withColumn("folder", to_folder_name(col("carrier")))


def process_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    rules: ParseRules = STANDARD_RULES,
    header: bool = True,
) -> BundleStore:
    """Write each monthly file's five sheets and vehicle summary CSV, replacing earlier output."""
    files = list_files(spark, folder, depth=1).filter(
        has_monthly_name(col("file_name"))
    )
    files = materialize(
        files.drop("file_name", "modified_at").withColumns(_report_key_columns())
    )
    bundle = IngestedFiles.of_files(files, folder, REPORT_KEY, header).bundle(rules)
    store = folder_store(spark, output)
    with store.runs.new_run(replaces_all=True) as run:
        store.write(run, bundle)
        run.write("manifest", _write_summaries(bundle.trips, run.folder("files")))
    return store


def read_summaries(spark: SparkSession, output: str) -> DataFrame:
    """Read the summary CSV files written by the latest `process_folder` run."""
    typed_columns = [
        col("fields")[i].cast(data_type).alias(name)
        for i, (name, data_type) in enumerate(SUMMARY_FIELDS.items())
    ]
    return (
        read_exported_records(spark, output)
        .withColumns(_report_key_columns())
        .select(*REPORT_KEY, *typed_columns)
    )


def _write_summaries(trips: DataFrame, folder: str) -> DataFrame:
    fields = list(SUMMARY_FIELDS)
    path = concat(concat_ws("/", *REPORT_KEY), lit(CSV_EXTENSION))
    lines = (
        vehicle_totals(trips, REPORT_KEY)
        .withColumn("mpal", plain_number(col("mpal")))
        .withColumns({"path": path, "text": csv_line(fields)})
    )
    return write_large_files(
        lines, folder, ["reg_number"], make_text_encoder(csv_header(fields))
    )


def _report_key_columns() -> dict[str, Column]:
    return {
        "carrier": substring_index("path", "/", 1),
        "report_name": report_name(substring_index("path", "/", -1)),
    }
