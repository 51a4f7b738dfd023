"""Helpers for operations with a high fan-out per input row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

RANGE_CHUNK_SIZE = 4096


def repartition_for_explode(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows across all shuffle partitions before they are exploded.

    The partition count is explicit because adaptive query execution sizes tasks by their input,
    and would coalesce such small rows into a few partitions.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def explode_range(
    df: DataFrame, first: Column, last: Column, output_col: str
) -> DataFrame:
    """Emit one row per integer from ``first`` to ``last`` inclusive, or none if ``last < first``.

    A long range is split into chunks that are shuffled before they are exploded, so it is never
    built as a single array or processed by a single task.
    """
    chunk_starts = explode(sequence(first, last, lit(RANGE_CHUNK_SIZE)))
    chunks_df = df.filter(first <= last).withColumn("_start", chunk_starts)
    start = col("_start")
    return (
        repartition_for_explode(chunks_df, *chunks_df.columns)
        .withColumn(
            output_col,
            explode(sequence(start, least(start + RANGE_CHUNK_SIZE - 1, last))),
        )
        .drop("_start")
    )
