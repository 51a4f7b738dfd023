"""Build the report tables for each uploaded file, or record why it failed."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from haulbook.functions.file_names import output_name
from haulbook.operators.joins import join_dimension
from haulbook.plans.reports.bundle import OK, SUMMARY_SHEET
from haulbook.plans.reports.intake import IngestedFiles
from haulbook.plans.statements.rules import STANDARD_RULES, ParseRules
from haulbook.sinks.bundles import BundleStore

_UPLOAD_DETAILS_SCHEMA = (
    "carrier string, file_name string, received_at timestamp_ntz, output_name string"
)


def upload_store(spark: SparkSession, output: str) -> BundleStore:
    """Return the upload bundle store, keyed by ``upload_id``. File names are never used as paths."""
    return BundleStore(spark, output, "upload_id long", _UPLOAD_DETAILS_SCHEMA)


def write_upload_bundles(
    uploads: DataFrame,
    output: str,
    rules: ParseRules = STANDARD_RULES,
    *,
    header: bool = True,
    run_name: str = "",
) -> BundleStore:
    """Validate, parse and process each upload independently, so a bad file affects no others."""
    bundle = IngestedFiles.of_uploads(uploads, header).bundle(rules)
    output_name_col = when(col("status") == OK, output_name(col("file_name")))
    store = upload_store(uploads.sparkSession, output)
    ledger = bundle.ledger.withColumn("output_name", output_name_col)
    store.add(replace(bundle, ledger=ledger), run_name)
    return store


def read_upload_summaries(store: BundleStore) -> DataFrame:
    """Read each valid upload's vehicle totals from the stored summary sheet, with its file name."""
    cells = store.cells().filter(col("sheet") == SUMMARY_SHEET)
    pivot_columns = [
        F.max(when(col("item") == metric, col("value"))).alias(metric)
        for metric in ("mpal", "stops")
    ]
    vehicles = cells.groupBy("upload_id", "reg_number").agg(*pivot_columns)
    with_file_name = join_dimension(
        vehicles, store.ledger().select("upload_id", "file_name"), ["upload_id"]
    )
    return with_file_name.select(
        "upload_id", "reg_number", "file_name", "mpal", col("stops").cast("long")
    )
