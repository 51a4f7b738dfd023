"""Forward-fill and backward-fill ordered rows without sending a whole group to one task.

A window partitioned by report would send a national carrier's entire statement to one task.
Instead, rows are split into blocks of consecutive positions and filled within each block. Values
then propagate through summary rows: one per block within each section, and one per section within
the group. Two levels keep the windows small for the largest reports, and for those with sparse
positions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import col, expr, shiftright, struct, when

from haulbook.operators.joins import shuffle_join

BLOCK = "_block"
SECTION = "_section"
BLOCK_ROWS_SETTING = "spark.haulbook.blockRows"
DEFAULT_BLOCK_ROWS = 8192
CHANGED_AT = "changed_at"

_SECTION_BITS = 19
_TRUE_CHANGE = f"nullif({CHANGED_AT}, _false_change)"


@dataclass(frozen=True)
class RowOrder:
    """The grouping keys and sort order of a set of rows.

    ``keys`` identify a group and ``position`` orders its rows; neither may be null.
    ``rows_per_step`` is the approximate number of rows per value of the first position column.
    """

    keys: tuple[str, ...]
    position: tuple[str, ...]
    rows_per_step: int = 1

    def keyed_by(self, *keys: str) -> RowOrder:
        """Return a copy with different grouping keys."""
        return replace(self, keys=keys)

    def here(self) -> Column:
        """Return the current row's position as a single comparable value."""
        return expr(self.position_sql())

    def position_sql(self) -> str:
        """Return the SQL for `here`: the single position column, or a struct of several."""
        return "(" + ", ".join(f"`{name}`" for name in self.position) + ")"

    def block(self, spark: SparkSession) -> Column:
        """Return the current row's block number, which is non-decreasing with position."""
        steps_per_block = max(1, block_rows(spark) // self.rows_per_step)
        return expr(f"coalesce(`{self.position[0]}` div {steps_per_block}, 0)")

    def split(self, df: DataFrame) -> DataFrame:
        """Repartition rows by key and block in preparation for `fill_gaps`.

        Derive the columns to fill after this step. The fill and its block summaries then need
        the same shuffled columns, so Spark scans and shuffles the input once for both.
        """
        valid_df = df.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in self.keys))
        return valid_df.withColumn(BLOCK, self.block(df.sparkSession)).repartition(
            *self.keys, BLOCK
        )


def block_rows(spark: SparkSession) -> int:
    """Return the configured row limit for one window partition."""
    return int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))


def with_section(summaries_df: DataFrame) -> DataFrame:
    """Add each block's ``_section``, a range of about half a million consecutive block numbers."""
    return summaries_df.withColumn(SECTION, shiftright(BLOCK, _SECTION_BITS))


def fill_gaps(
    blocks_df: DataFrame,
    order: RowOrder,
    *,
    down: Sequence[str] = (),
    up: Sequence[str] = (),
    watch: str | None = None,
) -> DataFrame:
    """Forward-fill and backward-fill non-null values within each group.

    ``blocks_df`` must come from `RowOrder.split`. Each ``down`` column takes the last non-null
    value at or before the row, and each ``up`` column takes the next non-null value strictly after
    it. If ``watch`` names one of the ``down`` columns, the result also has ``changed_at``: the
    position at which that column last changed value, or was first set.
    """
    block_keys = [*order.keys, BLOCK]
    block_window = Window.partitionBy(*block_keys).orderBy(*order.position)
    if watch:
        value = col(watch)
        is_changed = value.isNotNull() & ~value.eqNullSafe(
            _previous_non_null(watch, block_window)
        )
        blocks_df = blocks_df.withColumn(CHANGED_AT, when(is_changed, order.here()))
        down = [*down, CHANGED_AT]

    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled_df = blocks_df.withColumns(
        {name: expr(f"last(`{name}`, true)").over(running_window) for name in down}
        | {name: _next_non_null(name, block_window) for name in up}
    )
    carry_in_df = _compute_carry_in_values(blocks_df, order, down, up, watch)
    filled_df = shuffle_join(filled_df, carry_in_df, block_keys, "left")

    select_exprs = {name: f"`{name}`" for name in blocks_df.columns if name != BLOCK}
    if watch:
        select_exprs[CHANGED_AT] = _TRUE_CHANGE
    for name in (*down, *up):
        select_exprs[name] = (
            f"coalesce({select_exprs[name]}, `{_carry_in_name(name)}`) AS `{name}`"
        )
    return filled_df.selectExpr(*select_exprs.values())


def _compute_carry_in_values(
    blocks_df: DataFrame,
    order: RowOrder,
    down: Sequence[str],
    up: Sequence[str],
    watch: str | None,
) -> DataFrame:
    """Compute the values carried into each block from the others. Single-block groups get no row.

    Each block treats its first ``watch`` value as a change. If that value equals the one carried
    in, ``_false_change`` holds its position.
    """
    keys = order.keys
    carry_in_cols = [_carry_in_name(name) for name in (*down, *up)]
    output_cols = [*carry_in_cols, "_false_change"] if watch else carry_in_cols

    def aggregate_and_propagate(
        df: DataFrame, position: str, *levels: str
    ) -> DataFrame:
        """Aggregate ``df`` to the last of ``levels`` and propagate values within its parent."""
        agg_exprs = [
            f"{_boundary_value_sql('max_by', name, position)} AS `{name}`"
            for name in down
        ]
        agg_exprs += [
            f"{_boundary_value_sql('min_by', name, position)} AS `{name}`"
            for name in up
        ]
        if watch:
            agg_exprs.append(
                f"{_boundary_value_sql('min_by', '_opening', position)} AS _opening"
            )
            agg_exprs.append("min(_opened_at) AS _opened_at")
        summaries_df = df.groupBy(*keys, *levels).agg(*map(expr, agg_exprs))
        # The window needs this shuffle anyway. Making it explicit lets the next level reuse it
        # instead of aggregating all the rows again.
        summaries_df = summaries_df.repartition(*keys, *levels[:-1])
        window = Window.partitionBy(*keys, *levels[:-1]).orderBy(levels[-1])
        if watch:
            false_change = when(
                col("_opening") == _previous_non_null(watch, window), col("_opened_at")
            )
            summaries_df = summaries_df.withColumn("_false_change", false_change)
            summaries_df = summaries_df.withColumn(CHANGED_AT, expr(_TRUE_CHANGE))
        values = [_previous_non_null(name, window) for name in down] + [
            _next_non_null(name, window) for name in up
        ]
        return summaries_df.withColumns(dict(zip(carry_in_cols, values)))

    if watch:
        blocks_df = blocks_df.withColumns(
            {"_opening": col(watch), "_opened_at": col(CHANGED_AT)}
        )
    per_block_df = aggregate_and_propagate(
        with_section(blocks_df), order.position_sql(), SECTION, BLOCK
    )
    per_section_df = aggregate_and_propagate(per_block_df, BLOCK, SECTION).na.drop(
        how="all", subset=carry_in_cols
    )
    per_section_df = per_section_df.select(
        *keys, SECTION, struct(*output_cols).alias("_outer")
    )

    block_exprs = {name: f"`{name}`" for name in output_cols}
    if watch:
        block_exprs[_carry_in_name(CHANGED_AT)] = (
            f"nullif({_carry_in_name(CHANGED_AT)}, _outer._false_change)"
        )
    merged_exprs = [
        f"coalesce({block_exprs[name]}, _outer.`{name}`) AS `{name}`"
        for name in output_cols
    ]
    joined_df = shuffle_join(per_block_df, per_section_df, [*keys, SECTION], "left")
    return joined_df.select(*keys, BLOCK, *map(expr, merged_exprs)).na.drop(
        how="all", subset=carry_in_cols
    )


def _carry_in_name(name: str) -> str:
    return f"_entering_{name}"


def _boundary_value_sql(agg_func: str, name: str, position: str) -> str:
    """Return SQL for the column's last (``max_by``) or first (``min_by``) non-null value."""
    return f"{agg_func}(`{name}`, nvl2(`{name}`, {position}, NULL))"


def _previous_non_null(name: str, window: WindowSpec) -> Column:
    return expr(f"last(`{name}`, true)").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _next_non_null(name: str, window: WindowSpec) -> Column:
    # Use lead() because an unbounded following frame would be recomputed for every row.
    return expr(f"lead(`{name}`) IGNORE NULLS").over(window)
