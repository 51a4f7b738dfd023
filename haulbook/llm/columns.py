"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    crc32,
    lit,
    split,
    transform,
)

_WHITESPACE_CHARS = r"\x20\x09-\x0D"


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def words(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace into an array of non-empty words."""
    return array_remove(split(text, f"[{_WHITESPACE_CHARS}]+"), "")


def has_word(text: Column) -> Column:
    """Return whether ``text`` contains at least one word, as defined by `words`."""
    return text.rlike(f"[^{_WHITESPACE_CHARS}]")


def assign_fold(key: Column, n_folds: int) -> Column:
    """Return a row's zero-based fold: the CRC-32 of its key as a string, modulo ``n_folds``."""
    return crc32(key.cast("string").cast("binary")) % n_folds


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def rename_columns_by_position(df: DataFrame, *preserved: str) -> DataFrame:
    """Give all but the ``preserved`` columns positional names; use ``toDF`` to restore them.

    Positional names cannot collide with temporary columns, and contain no dots that Spark would
    parse as nested field access.
    """
    indexed_columns = enumerate(df.columns)
    return df.toDF(
        *[
            name if name.lower() in preserved else f"column_{i}"
            for i, name in indexed_columns
        ]
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
