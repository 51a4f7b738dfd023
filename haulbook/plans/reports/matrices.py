"""Vehicle-by-date matrices for each report, one row per cell.

Every report has its own vehicles and dates, so the matrices stay in long format. A report's date
count is bounded by the calendar, but its vehicle count is unbounded. Each vehicle's days are
therefore collected into arrays, the vehicles stay distributed across the cluster, and the report's
dates are joined to them. The dense matrix is never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from haulbook.functions import colors
from haulbook.functions.numbers import safe_divide
from haulbook.operators.joins import Dimension, shuffle_join
from haulbook.operators.running import with_row_number
from haulbook.plans.reports.totals import REPORT_KEY


def build_dense_matrix(
    cells: DataFrame,
    day_col: str,
    keys: Sequence[str] = REPORT_KEY,
    *,
    numbered: bool = False,
) -> DataFrame:
    """Densify ``cells`` to every vehicle and day of each report, filling missing cells with 0.

    ``cells`` has one row per report, ``reg_number`` and ``day_col``; its other columns are
    measures. It is scanned twice. ``numbered`` adds ``day_no`` and ``vehicle_no``, ascending from 1.
    """
    vehicles = _collect_days(cells, day_col, [*keys, "reg_number"])
    days = cells.select(*keys, day_col).distinct()
    if numbered:
        vehicles = with_row_number(vehicles, keys, ["reg_number"], "vehicle_no")
        day_no = row_number().over(Window.partitionBy(*keys).orderBy(day_col))
        days = days.withColumn("day_no", day_no.cast("long"))
    return _lookup_day_measures(
        Dimension(days).join_to(vehicles, keys, skewed_like=cells), day_col
    )


def build_calendar_matrix(
    cells: DataFrame,
    day_col: str,
    start: date,
    end: date,
    keys: Sequence[str] = REPORT_KEY,
) -> DataFrame:
    """Like `build_dense_matrix`, but over the days ``start`` to ``end``; other days are dropped."""
    return reindex_days(
        cells, day_col, calendar_days(start, end), [*keys, "reg_number"]
    )


def calendar_days(first: date, last: date) -> Column:
    """Return an array of the dates from ``first`` to ``last``, inclusive."""
    if first > last:
        raise ValueError(f"The calendar starts on {first}, after its last day {last}.")
    return sequence(lit(first), lit(last))


def reindex_days(
    cells: DataFrame, day_col: str, days: Column, vehicle_key: Sequence[str]
) -> DataFrame:
    """Return one row per vehicle and element of the ``days`` array, filling missing cells with 0."""
    grid = _collect_days(cells, day_col, vehicle_key).withColumn(day_col, explode(days))
    return _lookup_day_measures(grid, day_col)


def pivot_cells(
    cells: DataFrame,
    index_col: str,
    pivot_col: str,
    value_col: str,
    pivot_values: Sequence,
) -> DataFrame:
    """Pivot one report's cells to a column per entry in ``pivot_values``, filling gaps with 0."""
    aggs = [
        F.sum(when(col(pivot_col) == value, col(value_col)).otherwise(0)).alias(
            str(value)
        )
        for value in pivot_values
    ]
    return cells.groupBy(index_col).agg(*aggs).orderBy(index_col)


def build_coverage_matrix(
    daily: DataFrame, keys: Sequence[str] = REPORT_KEY
) -> DataFrame:
    """Return the trip count and its colour for every vehicle on every date of its report."""
    counts = daily.select(*keys, "reg_number", "date_text", "n_records")
    color = colors.trip_count_color(col("n_records"))
    return build_dense_matrix(counts, "date_text", keys).withColumns(
        {"color": color, "style": colors.background_style(color)}
    )


def compute_coverage_scores(
    daily: DataFrame, keys: Sequence[str] = REPORT_KEY
) -> DataFrame:
    """Count each report's cells by colour and find the vehicle with the most non-green cells.

    The dense matrix is never built: the empty cell count is its size minus the non-empty cells.
    """
    trip_colors = (
        colors.ONE_TRIP_COLOR,
        colors.TWO_TRIPS_COLOR,
        colors.MANY_TRIPS_COLOR,
    )
    count_cols = [f"n_{color}" for color in trip_colors]
    color = colors.trip_count_color(col("n_records"))
    vehicle_counts = daily.groupBy(*keys, "reg_number").agg(
        *[count_if(color == name).alias(f"n_{name}") for name in trip_colors]
    )
    report_counts = vehicle_counts.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in count_cols],
        count("*").alias("n_vehicles"),
        F.min(struct("n_green", "reg_number")).alias("worst"),
    )
    day_counts = daily.groupBy(*keys).agg(count_distinct("date_text").alias("n_days"))
    n_cells = col("n_vehicles") * col("n_days")
    return shuffle_join(report_counts, day_counts, keys).select(
        *keys,
        (n_cells - sum(col(name) for name in count_cols)).alias("n_orange"),
        *count_cols,
        safe_divide(col("n_green"), n_cells).alias("green_share"),
        when(col("n_green") < n_cells, col("worst.reg_number")).alias("worst_vehicle"),
    )


def _collect_days(
    cells: DataFrame, day_col: str, vehicle_key: Sequence[str]
) -> DataFrame:
    """Aggregate to one row per vehicle, with the parallel arrays ``_days`` and ``_figures``."""
    measures = struct(
        *[name for name in cells.columns if name not in (*vehicle_key, day_col)]
    )
    entries = collect_list(
        struct(col(day_col).alias("_days"), measures.alias("_figures"))
    )
    vehicles = cells.groupBy(*vehicle_key).agg(entries.alias("driven"))
    return vehicles.select(*vehicle_key, "driven._days", "driven._figures")


def _lookup_day_measures(grid: DataFrame, day_col: str) -> DataFrame:
    measures = get("_figures", array_position("_days", col(day_col)) - 1)
    cells = grid.withColumn("_found", measures).drop("_days", "_figures")
    measure_cols = cells.schema["_found"].dataType.names
    return cells.select("*", "_found.*").drop("_found").na.fill(0, measure_cols)
