"""Read CSV files of any size while preserving record order.

Fields may contain line breaks, which forces Spark's CSV reader to read each file in a single task.
This module splits large files at line boundaries, discards split points that fall inside a quoted
field, and reads the resulting pieces in parallel.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    explode,
    is_valid_utf8,
    last,
    lead,
    least,
    lit,
    max_by,
    sequence,
    when,
)

from haulbook.functions.csv_text import (
    split_csv_records,
    ends_inside_quotes,
    strip_byte_order_mark,
)
from haulbook.sources.csv_records import split_records
from haulbook.sources.files import read_line_ranges

PIECE_BYTES_SETTING = "spark.haulbook.csvPieceBytes"
DEFAULT_PIECE_BYTES = 16 << 20

_TASK_BYTES = 128 << 20


def read_csv_files(
    files: DataFrame, root: str, max_fields: int | None = 1
) -> DataFrame:
    """Read CSV files into one row per piece, in the format returned by `split_records`.

    ``files`` must have ``path`` and ``size`` columns and be cheap to recompute; other columns are
    passed through. A file is unreadable if any of its pieces has a non-null ``reason``.
    """
    spark, size = files.sparkSession, col("size")
    piece_bytes = int(spark.conf.get(PIECE_BYTES_SETTING, str(DEFAULT_PIECE_BYTES)))
    n_bytes, n_large_files = files.agg(
        F.sum(size), count_if(size > piece_bytes)
    ).first()
    # Spark would otherwise size partitions by the small metadata rows, not by the file contents.
    n_tasks = max(spark.sparkContext.defaultParallelism, (n_bytes or 0) // _TASK_BYTES)
    read_text = partial(_read_text, root, n_tasks)

    pieces = files.filter(size <= piece_bytes).withColumns(
        {
            "start": lit(0).cast("long"),
            "stop": size,
            "records_before": lit(0).cast("long"),
        }
    )
    if n_large_files:
        large_df = files.filter(size > piece_bytes)
        pieces = pieces.unionByName(
            _split_on_record_boundaries(large_df, piece_bytes, read_text)
        )

    is_utf8 = is_valid_utf8("content")
    text_df = read_text(pieces).withColumn("is_text", is_utf8)
    text_df = text_df.withColumn("content", when(col("is_text"), col("content")))
    return (
        split_records(text_df, max_fields, ends_file=col("stop") == size)
        .withColumn("reason", when(col("is_text"), col("reason")).otherwise("not_utf8"))
        .drop("start", "stop", "is_text")
    )


def _split_on_record_boundaries(
    files: DataFrame, piece_bytes: int, read_text: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Split files into record-aligned byte ranges, each with its count of preceding records."""
    start, text = col("start"), col("content")
    offsets = sequence(lit(0).cast("long"), col("size") - 1, lit(piece_bytes))
    chunks = files.withColumn("start", explode(offsets))
    chunks = chunks.withColumn("stop", least(start + piece_bytes, col("size")))

    # Each chunk either resets the in-quotes state to a fixed value, preserves it or toggles it.
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    prior = (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_flips = count_if(from_outside & ~from_inside).over(prior)
    reset_state = when(
        from_outside == from_inside, from_outside.cast("int") + col("flips")
    )
    start_parity = coalesce(last(reset_state, True).over(prior), lit(0)) + col("flips")
    ends_inside = when(col("starts_inside"), from_inside).otherwise(from_outside)
    pieces = (
        read_text(chunks)
        .withColumn("from_outside", ends_inside_quotes(text))
        .withColumn("from_inside", ends_inside_quotes(concat(lit('"'), text)))
        .withColumn("flips", n_flips)
        .withColumn("starts_inside", start_parity % 2 == 1)
        .withColumn(
            "unclosed", max_by(ends_inside, start).over(Window.partitionBy("path"))
        )
        .filter(~col("starts_inside"))
    )
    # An unclosed quote would merge the rest of the file into one piece. Its first chunk is enough
    # to detect the error.
    last_stop = when(col("unclosed"), col("stop")).otherwise(col("size"))
    next_start = lead("start").over(Window.partitionBy("path").orderBy("start"))
    pieces = pieces.select(
        *files.columns, "start", coalesce(next_start, last_stop).alias("stop")
    )

    counts_df = read_text(pieces).withColumn(
        "n_records", F.size(split_csv_records(text))
    )
    records_before = coalesce(F.sum("n_records").over(prior), lit(0))
    return counts_df.select(*pieces.columns, records_before.alias("records_before"))


def _read_text(root: str, n_tasks: int, ranges: DataFrame) -> DataFrame:
    text = col("content").cast("string")
    return read_line_ranges(
        ranges.repartition(n_tasks, "path", "start"), root
    ).withColumn(
        "content", when(col("start") == 0, strip_byte_order_mark(text)).otherwise(text)
    )
