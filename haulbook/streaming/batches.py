"""Run a batch function on each micro-batch with exactly-once semantics."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from haulbook.sinks.runs import Store
from haulbook.sources.files import list_files
from haulbook.workspace import materialize_with_metrics

Output = TypeVar("Output", bound=Store)


@dataclass(frozen=True)
class StreamSetup:
    """Locations and trigger settings for a streaming job.

    Attributes:
        landing: The folder where new files arrive.
        output: The location where results are stored.
        progress: The checkpoint location, where Spark tracks processed files so that a restarted
            query can resume.
        files_per_batch: Approximate number of files per run. Defaults to all pending files.
        interval: The trigger interval, such as ``"1 minute"``. By default the stream processes
            the available files and then stops.
        max_runs: Recent runs are compacted into one when the number of live runs exceeds this.
    """

    landing: str
    output: str
    progress: str
    files_per_batch: int | None = None
    interval: str | None = None
    max_runs: int = 200


def start_stream(
    stream_df: DataFrame,
    config: StreamSetup,
    open_output: Callable[[SparkSession, str], Output],
    write_run: Callable[[Output, DataFrame, str], None],
) -> StreamingQuery:
    """Start a query that calls ``write_run`` with the output, micro-batch and required run name."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        # Batch ids restart with a new checkpoint location, but the query id then changes too.
        run_name = (
            f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
        )
        output = open_output(spark, config.output)
        if output.runs.last_name() != run_name:
            write_run(output, batch_df, run_name)
        if len(output.runs.live()) > config.max_runs:
            output.compact(only_recent=True)

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", config.progress
    )
    return writer.trigger(**trigger).start()


def watch_folder(
    spark: SparkSession,
    config: StreamSetup,
    open_output: Callable[[SparkSession, str], Output],
    filter_new_files: Callable[[Output, DataFrame], DataFrame],
    write_run: Callable[[Output, DataFrame], None],
) -> StreamingQuery:
    """Poll the landing folder on each trigger and call ``write_run`` with the unprocessed files.

    Spark's file source ignores empty, hidden and overwritten files. The stream therefore acts only
    as a timer, and the output's ledger tracks which files have been processed.
    """

    def process_new_files(output: Output, tick_df: DataFrame, _: str) -> None:
        files = filter_new_files(
            output, list_files(tick_df.sparkSession, config.landing, depth=None)
        )
        files, (n_files,) = materialize_with_metrics(files, count("*").alias("n_files"))
        n_runs = math.ceil(n_files / (config.files_per_batch or n_files or 1))
        for bucket in range(n_runs):
            write_run(
                output, files.filter(pmod(xxhash64("path"), lit(n_runs)) == bucket)
            )

    timer_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return start_stream(timer_df, config, open_output, process_new_files)
