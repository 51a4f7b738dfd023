"""Parse rows of CSV text into numbered records.

Records are numbered by their position in the text, so no window function or sort is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, posexplode, size, when

from haulbook.functions.csv_text import (
    get_csv_error,
    split_csv_fields,
    split_csv_records,
    unquote,
)
from haulbook.functions.text import blank_to_null
from haulbook.operators.evaluation import with_columns_no_pushdown
from haulbook.sources.tables import WIDE_COLUMNS


def split_records(
    pieces: DataFrame, max_fields: int | None, ends_file: Column
) -> DataFrame:
    """Replace ``content`` with a ``records`` array, or with a ``reason`` if it cannot be parsed.

    Each input row is a whole file or a piece of one, preceded by ``records_before`` records.
    """
    text = col("content")
    parsed = {
        "reason": get_csv_error(text, max_fields),
        "records": split_csv_records(text),
    }
    is_blank_file = ends_file & (col("records_before") + size("records") == 0)
    return (
        with_columns_no_pushdown(pieces, parsed)
        .withColumn("reason", coalesce("reason", when(is_blank_file, "no_header")))
        .withColumn("records", when(col("reason").isNull(), col("records")))
        .drop("content")
    )


def explode_records(pieces: DataFrame, header: bool = True) -> DataFrame:
    """Explode ``records`` into ``record`` and a consecutive, zero-based ``line_no``.

    If ``header`` is true, each file's first record is dropped regardless of its content.
    """
    records = pieces.select("*", posexplode("records").alias("line_no", "record"))
    line_no = col("records_before").cast("long") + col("line_no") - int(header)
    return (
        records.withColumn("line_no", line_no)
        .filter(col("line_no") >= 0)
        .drop("records", "records_before")
    )


def one_column_lines(pieces: DataFrame, header: bool = True) -> DataFrame:
    """Return the records of single-column files as ``line_no`` and ``line``."""
    records = explode_records(pieces, header)
    return records.withColumn("line", unquote(col("record"))).drop("record")


def wide_rows(pieces: DataFrame, header: bool = True) -> DataFrame:
    """Parse 15-column records into positional columns. Empty and missing fields become null."""
    rows = explode_records(pieces, header).withColumn(
        "record", split_csv_fields(col("record"))
    )
    columns = {
        name: blank_to_null(get("record", i)) for i, name in enumerate(WIDE_COLUMNS)
    }
    return rows.withColumns(columns).drop("record")
