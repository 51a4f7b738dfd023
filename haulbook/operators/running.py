"""Running sums, row numbers and medians that scale to groups of any size.

Each computes prefix sums within the blocks of a group, then adds the preceding blocks' totals as
offsets. No window partition holds more than one block of rows, one section of blocks, or one row
per section.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id
from pyspark.sql.types import DecimalType

from haulbook.functions.numbers import TOTAL_TYPE
from haulbook.operators.fill import BLOCK, SECTION, RowOrder, block_rows, with_section
from haulbook.operators.joins import shuffle_join
from haulbook.workspace import materialize


def with_running_sums(
    df: DataFrame,
    order: RowOrder,
    sums: Mapping[str, Column],
    totals: Mapping[str, Column] | None = None,
    max_group_size: int | None = None,
) -> DataFrame:
    """Add running ``sums`` that include the current row, and ``totals`` over each whole group.

    The summed values must be integers or decimals. ``df`` is scanned several times, so it should be
    cheap to recompute or come from `RowOrder.split`. If ``max_group_size`` is given and fits in one
    block, it is scanned only once.
    """
    keys, totals, spark = order.keys, totals or {}, df.sparkSession
    if max_group_size is not None and max_group_size <= block_rows(spark):
        group_totals = {
            name: F.sum(expr).over(Window.partitionBy(*keys))
            for name, expr in totals.items()
        }
        return _local_running_sums(df, keys, order.position, sums).withColumns(
            group_totals
        )
    if BLOCK not in df.columns:
        df = df.withColumn(BLOCK, order.block(spark))
    block_offsets = _compute_offsets(
        with_section(df), [*keys, SECTION], BLOCK, sums, {}
    )
    section_offsets = _compute_offsets(with_section(df), keys, SECTION, sums, totals)
    offsets = shuffle_join(block_offsets, section_offsets, [*keys, SECTION])
    summed = _local_running_sums(df, [*keys, BLOCK], order.position, sums)
    return _add_offsets(
        shuffle_join(summed, offsets, [*keys, BLOCK]), sums, [SECTION, BLOCK]
    )


def with_sorted_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    sort: Sequence[Column | str],
    sums: Mapping[str, Column],
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Like `with_running_sums`, for any sort order without ties. Empty ``keys`` means one group.

    The blocks are range partitions, so there are too few to need sections. Range boundaries are
    sampled, so the partitioned data is materialized to give both consumers the same blocks.
    """
    blocks = df.repartitionByRange(*keys, *sort).withColumn(BLOCK, spark_partition_id())
    if not keys:
        blocks = blocks.withColumn("_everything", lit(True))
        keys = ["_everything"]
    blocks = materialize(blocks)
    summed = _local_running_sums(blocks, [*keys, BLOCK], sort, sums)
    summed = shuffle_join(
        summed,
        _compute_offsets(blocks, keys, BLOCK, sums, totals or {}),
        [*keys, BLOCK],
    )
    return _add_offsets(summed, sums, [BLOCK]).drop("_everything")


def with_row_number(
    df: DataFrame, keys: Sequence[str], sort: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group as ``output_col``."""
    return with_sorted_running_sums(df, keys, sort, {output_col: lit(1)})


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's median of non-null values, averaging the middle two for an even count.

    Equal values are pre-aggregated before the shuffle, and the median is located from their
    cumulative counts.
    """
    counts = df.filter(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    count = col("count")
    counts = with_sorted_running_sums(
        counts, keys, [value_col], {"_through": count}, {"_all": count}
    )
    running_count = col("_through")
    total_count = col("_all")
    middle = counts.filter(
        (2 * running_count >= total_count)
        & (2 * (running_count - count) <= total_count)
    )
    return middle.groupBy(*keys).agg(
        ((F.min(value_col) + F.max(value_col)) / 2).alias(output_col)
    )


def _local_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    sort: Sequence[Column | str],
    sums: Mapping[str, Column],
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*sort)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = df.withColumns(
        {name: F.sum(expr).over(running_window) for name, expr in sums.items()}
    )
    # Adding two maximum-precision decimals would round off their last digit.
    decimal_cols = [
        name for name in sums if isinstance(summed.schema[name].dataType, DecimalType)
    ]
    return summed.withColumns(
        {name: col(name).cast(TOTAL_TYPE) for name in decimal_cols}
    )


def _compute_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    level: str,
    sums: Mapping[str, Column],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Compute exclusive prefix ``sums`` and group ``totals`` for each ``level`` value in a group."""
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy(level).rowsBetween(
        Window.unboundedPreceding, -1
    )
    aggs = [F.sum(expr).alias(name) for name, expr in {**sums, **totals}.items()]
    return (
        df.groupBy(*group_cols, level)
        .agg(*aggs)
        .select(
            *group_cols,
            level,
            *[
                F.sum(name).over(preceding_window).alias(f"{level}_{name}")
                for name in sums
            ],
            *[F.sum(name).over(group_window).alias(name) for name in totals],
        )
    )


def _add_offsets(
    df: DataFrame, sum_cols: Iterable[str], levels: Sequence[str]
) -> DataFrame:
    for name, level in product(sum_cols, levels):
        data_type = df.schema[name].dataType
        offset_col = f"{level}_{name}"
        total = col(name) + coalesce(offset_col, lit(0)).cast(data_type)
        df = df.withColumn(name, total.cast(data_type)).drop(offset_col)
    return df.drop(*levels)
