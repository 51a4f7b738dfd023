"""Daily aggregations of the trip history.

Trips are aggregated by plate and day before any window function is applied. Trip dates fall
within one century, so a plate's window partition has at most 36,525 rows regardless of trip count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    date_add,
    date_sub,
    datediff,
    lead,
    row_number,
    size,
    unix_date,
    when,
)

from haulbook.functions.dates import days_of_month
from haulbook.functions.numbers import total
from haulbook.plans.fleet.months import VEHICLE_MONTH_KEY
from haulbook.plans.reports.matrices import reindex_days
from haulbook.plans.reports.totals import load_and_stops_aggs

PLATE_DAY_KEY = ("plate", "trip_date")


def build_dense_calendar(history: DataFrame) -> DataFrame:
    """Return one row per vehicle and day of the statement month, zero-filling idle days."""
    daily_totals = history.groupBy(
        *VEHICLE_MONTH_KEY, col("trip_date").alias("calendar_date")
    ).agg(count("*").alias("n_trips"), *load_and_stops_aggs())
    calendar = reindex_days(
        daily_totals, "calendar_date", days_of_month(col("month")), VEHICLE_MONTH_KEY
    )
    return calendar.select(
        "carrier", "plate", "calendar_date", "month", "n_trips", "mpal", "stops"
    )


def compute_rolling_weekly_load(history: DataFrame) -> DataFrame:
    """Compute rolling totals over the seven calendar days ending on each active day of a plate."""
    week_window = (
        Window.partitionBy("plate").orderBy(unix_date("trip_date")).rangeBetween(-6, 0)
    )
    return _aggregate_plate_days(history).select(
        *PLATE_DAY_KEY,
        "mpal",
        F.sum("mpal").over(week_window).alias("mpal_7d"),
        F.sum("stops").over(week_window).alias("stops_7d"),
        count("*").over(week_window).cast("int").alias("active_days_7d"),
    )


def find_idle_periods(history: DataFrame, min_days: int = 7) -> DataFrame:
    """Find gaps of at least ``min_days`` days between a plate's successive active days."""
    next_trip_date = lead("trip_date").over(
        Window.partitionBy("plate").orderBy("trip_date")
    )
    return (
        history.select(*PLATE_DAY_KEY)
        .distinct()
        .withColumn("next_day", next_trip_date)
        .select(
            "plate",
            date_add("trip_date", 1).alias("idle_from"),
            date_sub("next_day", 1).alias("idle_to"),
            (datediff("next_day", "trip_date") - 1).alias("idle_days"),
        )
        .filter(col("idle_days") >= min_days)
    )


def find_double_bookings(history: DataFrame) -> DataFrame:
    """Find days on which a plate is billed in more than one current statement."""
    carrier_totals = history.groupBy(*PLATE_DAY_KEY, "carrier").agg(
        # A carrier has one current report per month, so this set stays small.
        size(collect_set("report_id")).alias("n_reports"),
        count("*").alias("n_trips"),
        total("mpal").alias("mpal"),
        F.min("report_id").alias("first_report_id"),
        F.max("report_id").alias("last_report_id"),
    )
    daily_totals = carrier_totals.groupBy(*PLATE_DAY_KEY).agg(
        F.sum("n_reports").alias("n_reports"),
        count("*").alias("n_carriers"),
        F.sum("n_trips").alias("n_trips"),
        total("mpal").alias("mpal"),
        F.min("first_report_id").alias("first_report_id"),
        F.max("last_report_id").alias("last_report_id"),
    )
    return daily_totals.filter(col("n_reports") > 1)


def find_outlier_days(
    history: DataFrame, min_days: int = 10, mad_threshold: int = 5
) -> DataFrame:
    """Find days whose load is more than ``mad_threshold`` MADs from the plate's median.

    The ``spread`` column holds the plate's median absolute deviation (MAD).
    """
    n_days = count("*").over(Window.partitionBy("plate"))
    daily_totals = (
        _aggregate_plate_days(history)
        .withColumn("n_days", n_days)
        .filter(col("n_days") >= min_days)
    )
    daily_totals = _with_plate_median(daily_totals, col("mpal"), "median_mpal")
    abs_deviation = F.abs(col("mpal") - col("median_mpal"))
    daily_totals = _with_plate_median(daily_totals, abs_deviation, "spread")
    return daily_totals.filter(abs_deviation > mad_threshold * col("spread")).select(
        *PLATE_DAY_KEY, "mpal", "median_mpal", "spread"
    )


def _aggregate_plate_days(history: DataFrame) -> DataFrame:
    return history.groupBy(*PLATE_DAY_KEY).agg(*load_and_stops_aggs())


def _with_plate_median(df: DataFrame, value: Column, output_col: str) -> DataFrame:
    """Add the per-plate median of ``value`` as ``output_col``.

    Unlike the built-in median, which uses doubles, this preserves decimal precision.
    """
    plate_window = Window.partitionBy("plate")
    row_num = row_number().over(plate_window.orderBy(value))
    is_middle_row = (2 * row_num - col("n_days")).between(0, 2)
    df = df.withColumn("middle", when(is_middle_row, value))
    median = (
        F.min("middle").over(plate_window) + F.max("middle").over(plate_window)
    ) / 2
    return df.withColumn(output_col, median).drop("middle")
