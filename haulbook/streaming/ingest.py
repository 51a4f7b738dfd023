"""Streaming jobs that write a report bundle or a workbook for each incoming file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    regexp_extract,
    regexp_replace,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from haulbook.jobs.uploads import upload_store, write_upload_bundles
from haulbook.jobs.versions import FileVersions
from haulbook.operators.joins import join_dimension, shuffle_join
from haulbook.plans.reports.intake import IngestedFiles
from haulbook.sinks.bundles import BundleStore
from haulbook.sources.tables import UPLOADS
from haulbook.streaming.batches import StreamSetup, start_stream, watch_folder

_FILE_METADATA_COLUMNS = ("path", "size", "modified_at")


def landed_file_store(spark: SparkSession, output: str) -> BundleStore:
    """Return the store for `ingest_files`, keyed by ``path`` relative to the landing folder."""
    return BundleStore(
        spark, output, "path string", "size long, modified_at timestamp_ntz"
    )


def ingest_uploads(spark: SparkSession, setup: StreamSetup) -> StreamingQuery:
    """Ingest incoming rows of the uploads table. Read the output with `upload_store`.

    Uploads already in the ledger are skipped, no matter how late the duplicate arrives.
    """

    def write_batch(store: BundleStore, batch_df: DataFrame, run_name: str) -> None:
        if store.runs.live():
            batch_ids = batch_df.select("upload_id").distinct()
            existing_ids = join_dimension(
                store.stored_keys(), batch_ids, ["upload_id"], "semi"
            )
            batch_df = join_dimension(batch_df, existing_ids, ["upload_id"], "anti")
        write_upload_bundles(batch_df, setup.output, run_name=run_name)

    uploads = UPLOADS.stream(spark, setup.landing, setup.files_per_batch)
    return start_stream(uploads, setup, upload_store, write_batch)


def ingest_files(spark: SparkSession, setup: StreamSetup) -> StreamingQuery:
    """Recursively ingest files from the landing folder. Read the output with `landed_file_store`.

    Every file gets a ledger row, including empty, hidden and misnamed files. If a file is
    rewritten with a different size or modification time, its bundle is replaced.
    """

    def filter_new_files(store: BundleStore, files: DataFrame) -> DataFrame:
        return shuffle_join(
            files.select(*_FILE_METADATA_COLUMNS),
            store.ledger(),
            _FILE_METADATA_COLUMNS,
            "anti",
        )

    def write_batch(store: BundleStore, files: DataFrame) -> None:
        store.add(IngestedFiles.of_files(files, setup.landing, ["path"]).bundle())

    return watch_folder(spark, setup, landed_file_store, filter_new_files, write_batch)


def deliver_upload_workbooks(spark: SparkSession, setup: StreamSetup) -> StreamingQuery:
    """Write a workbook for each incoming row of the uploads table. See `FileVersions`."""

    def write_batch(versions: FileVersions, batch_df: DataFrame, run_name: str) -> None:
        ingested = IngestedFiles.of_uploads(versions.unseen(batch_df))
        if not ingested.roster.isEmpty():
            versions.add(ingested, run_name)

    uploads = UPLOADS.stream(spark, setup.landing, setup.files_per_batch)
    return start_stream(uploads, setup, FileVersions, write_batch)


def deliver_file_workbooks(spark: SparkSession, setup: StreamSetup) -> StreamingQuery:
    """Like `deliver_upload_workbooks`, but for files that land as ``<carrier>/<name>``.

    Each file version is treated as an upload received at its modification time. Files outside
    a carrier folder get an empty string as their carrier.
    """

    def filter_new_files(versions: FileVersions, files: DataFrame) -> DataFrame:
        upload_columns = {
            "upload_id": shiftrightunsigned(xxhash64(*_FILE_METADATA_COLUMNS), 1),
            "carrier": regexp_extract("path", r"\A([^/]*)/", 1),
            "file_name": regexp_replace("path", r"\A[^/]*/", ""),
            "received_at": col("modified_at"),
        }
        return versions.unseen(files.withColumns(upload_columns))

    def write_batch(versions: FileVersions, files: DataFrame) -> None:
        versions.add(IngestedFiles.of_files(files, setup.landing, ["upload_id"]))

    return watch_folder(spark, setup, FileVersions, filter_new_files, write_batch)
