"""Join strategies: use `join_dimension` if a key may be skewed, otherwise `shuffle_join`.

Neither lets Spark choose a broadcast join from its size estimate, which is far too low once text
has been exploded or files have been read inside tasks.
"""

from __future__ import annotations

import copy
import re
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from haulbook.workspace import materialize, materialize_with_metrics

ROWS_PER_SALT = 256
SALTS_PER_PARTITION = 4

_FIELD_BYTES = 16
_BITMAP_BITS = 1 << 24

# A job may join one table to several dimensions on the same key, so cache its skewed keys.
_SKEWED_KEYS_CACHE: WeakKeyDictionary[DataFrame, dict[tuple[str, ...], DataFrame]] = (
    WeakKeyDictionary()
)


class Dimension:
    """The side of a join with few rows per key, materialized once along with its size metrics.

    It is broadcast only if its measured size is within ``spark.sql.autoBroadcastJoinThreshold``.
    Otherwise both sides are shuffled, and skewed keys are salted to spread them across tasks.
    """

    def __init__(self, rows: DataFrame, *, stored: bool = False):
        """Measure ``rows``. Set ``stored`` to skip materialization if it is cheap to re-read."""
        row_bytes = sum(
            _estimate_bytes(col(field.name), field.dataType) for field in rows.schema
        )
        metrics = count("*").alias("n_rows"), F.sum(row_bytes).alias("n_bytes")
        if stored:
            self.rows, (self.n_rows, n_bytes) = rows, rows.agg(*metrics).first()
        else:
            self.rows, (self.n_rows, n_bytes) = materialize_with_metrics(rows, *metrics)
        self.fits_broadcast = (n_bytes or 0) <= _get_broadcast_threshold(
            rows.sparkSession
        )

    def renamed(self, **names: str) -> Dimension:
        """Return a copy with columns renamed, given as ``old="new"``."""
        return self.narrowed(self.rows.withColumnsRenamed(names))

    def narrowed(self, rows: DataFrame) -> Dimension:
        """Return a copy backed by ``rows``, a subset of this dimension's rows or columns.

        The existing size metrics are reused as upper bounds.
        """
        subset = copy.copy(self)
        subset.rows = rows
        return subset

    def join_to(
        self,
        facts: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        *,
        skewed_like: DataFrame | None = None,
    ) -> DataFrame:
        """Perform an ``inner``, ``left``, ``semi`` or ``anti`` join with ``facts`` on the left.

        Salting first counts the join keys of ``facts``. If that is expensive, pass a cheaper table
        with the same skewed keys as ``skewed_like``; it affects partition balance, never the result.
        """
        if how == "anti" and not self.n_rows:
            return facts.select(
                *on, *[name for name in facts.columns if name not in on]
            )
        if self.fits_broadcast:
            return facts.join(broadcast(self.rows), list(on), how)

        if how == "semi":
            facts = self.thin_out(facts, on)
        skewed_keys = _get_skewed_keys(
            facts if skewed_like is None else skewed_like, on
        )
        hashable_cols = [
            name for name, dtype in facts.dtypes if not re.search("map<|variant", dtype)
        ]
        fact_salt = pmod(xxhash64(*hashable_cols), col("_salts"))
        dimension_salt = explode(sequence(lit(0).cast("long"), col("_salts") - 1))
        facts = _add_salt(
            facts, on, skewed_keys, when(col("_salts") > 1, fact_salt).otherwise(0)
        )
        dimension = _add_salt(self.rows, on, skewed_keys, dimension_salt)
        return shuffle_join(facts, dimension, [*on, "_salt"], how).drop("_salt")

    def thin_out(self, facts: DataFrame, on: Sequence[str]) -> DataFrame:
        """Pre-filter ``facts``, dropping as many unmatched rows as possible without a shuffle.

        If the dimension is too large to broadcast, a fixed-size bitmap of its key hashes is
        broadcast instead, which allows some false positives.
        """
        if self.fits_broadcast:
            return self.join_to(facts, on, "semi")
        if self.n_rows > _BITMAP_BITS:
            return facts
        bit_index = pmod(xxhash64(*on), lit(_BITMAP_BITS))
        word_index = expr("_slot div 64")
        bit_mask = expr("shiftleft(1L, int(_slot % 64))")
        bitmap = self.rows.withColumn("_slot", bit_index).groupBy(
            word_index.alias("_word")
        )
        bitmap = bitmap.agg(bit_or(bit_mask).alias("_bits"))
        is_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
        hashed_facts = facts.withColumn("_slot", bit_index)
        return hashed_facts.join(broadcast(bitmap), is_set, "semi").drop("_slot")


def join_dimension(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a dimension that is used only once. See `Dimension`."""
    return Dimension(dimension).join_to(facts, on, how)


def shuffle_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both grow with the data and have few rows per join key."""
    return left.join(right.hint("merge"), list(on), how)


def _get_skewed_keys(facts: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the hashes and salt counts of the top N keys, for N shuffle partitions.

    Any other key has fewer rows than an average partition and needs no salting.
    """
    cache = _SKEWED_KEYS_CACHE.setdefault(facts, {})
    if tuple(on) not in cache:
        cache[tuple(on)] = _compute_skewed_keys(facts, on)
    return cache[tuple(on)]


def _compute_skewed_keys(facts: DataFrame, on: Sequence[str]) -> DataFrame:
    n_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = least(
        ceil(col("count") / ROWS_PER_SALT), lit(SALTS_PER_PARTITION * n_partitions)
    )
    key_counts = facts.groupBy(xxhash64(*on).alias("_key")).count()
    top_keys = key_counts.orderBy(desc("count"), "_key").limit(n_partitions)
    return materialize(top_keys.select("_key", n_salts.alias("_salts")))


def _add_salt(
    rows: DataFrame, on: Sequence[str], skewed_keys: DataFrame, salt: Column
) -> DataFrame:
    return (
        rows.withColumn("_key", xxhash64(*on))
        .join(broadcast(skewed_keys), "_key", "left")
        .na.fill({"_salts": 1})
        .select(*rows.columns, salt.alias("_salt"))
    )


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value in a broadcast row."""
    if isinstance(data_type, StructType):
        return sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        zero = lit(0).cast("long")
        array_bytes = aggregate(
            value, zero, lambda acc, x: acc + _estimate_bytes(x, element_type)
        )
        return coalesce(array_bytes, zero) + _FIELD_BYTES
    if isinstance(data_type, StringType | BinaryType):
        return coalesce(octet_length(value).cast("long"), lit(0)) + _FIELD_BYTES
    if isinstance(data_type, AtomicType):
        return lit(_FIELD_BYTES)
    raise TypeError(
        f"Cannot measure a dimension column of type {data_type.simpleString()}."
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
