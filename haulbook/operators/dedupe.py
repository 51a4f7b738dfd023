"""Deduplicate rows by key. Unlike ``dropDuplicates``, the result is deterministic.

`keep_first` and `keep_last` are aggregations, so a hot key is reduced map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, sorted by the ``order_by`` columns."""
    return _keep_one_per_key(F.min, df, keys, order_by)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the last row for each key, sorted by the ``order_by`` columns."""
    return _keep_one_per_key(F.max, df, keys, order_by)


def drop_duplicates_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key. Intended for wide rows whose few duplicates are exact copies.

    Only the keys are hashed and compared, and input that is already partitioned by a subset of
    them is not shuffled again.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(keys[0]))
    return df.withColumn("_copy_no", row_number).filter("_copy_no = 1").drop("_copy_no")


def _keep_one_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *other_cols)).alias("_kept")
    )
    return deduplicated_df.select(
        *[name if name in keys else f"_kept.{name}" for name in df.columns]
    )
