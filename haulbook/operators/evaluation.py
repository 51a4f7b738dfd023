"""Avoid repeated evaluation of expensive expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns like ``withColumns``, but block predicate pushdown on them.

    The optimizer pushes a filter below a projection by inlining the projected expression once per
    reference, which would evaluate a regex several times per row. It cannot push a filter below
    the generator that produces its columns, so the columns are passed through one. They come last
    in the output schema.
    """
    df = df.withColumns(dict(columns))
    other_cols = [f"`{name}`" for name in df.columns if name not in columns]
    computed_cols_sql = ", ".join(f"`{name}`" for name in columns)
    return df.selectExpr(*other_cols, f"inline(array(struct({computed_cols_sql})))")
