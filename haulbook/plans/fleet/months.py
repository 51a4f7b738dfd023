"""Aggregations of the trip history by statement month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    lag,
    lit,
    months_between,
    row_number,
    trunc,
    when,
    year,
)

from haulbook.functions.numbers import safe_divide, total
from haulbook.operators.joins import join_dimension, shuffle_join
from haulbook.plans.reports.totals import load_and_stops_aggs
from haulbook.workspace import materialize

VEHICLE_MONTH_KEY = ("carrier", "plate", "month")


def compute_monthly_trend(history: DataFrame) -> DataFrame:
    """Compute monthly totals per vehicle, with previous-month and year-to-date load."""
    month = col("month")
    monthly_totals = history.groupBy(*VEHICLE_MONTH_KEY).agg(
        count("*").alias("n_trips"),
        count_distinct("trip_date").alias("active_days"),
        *load_and_stops_aggs(),
    )
    vehicle_window = Window.partitionBy("carrier", "plate").orderBy("month")
    ytd_window = Window.partitionBy("carrier", "plate", year("month")).orderBy("month")
    is_consecutive_month = lag("month").over(vehicle_window) == add_months(month, -1)
    return monthly_totals.withColumn(
        "previous_mpal", when(is_consecutive_month, lag("mpal").over(vehicle_window))
    ).withColumn("year_mpal", F.sum("mpal").over(ytd_window))


def rollup_by_carrier_and_month(history: DataFrame) -> DataFrame:
    """Cube vehicles, trips, load and stops by carrier and month, including the grand total."""
    vehicle_totals = history.groupBy(*VEHICLE_MONTH_KEY).agg(
        count("*").alias("n_trips"), *load_and_stops_aggs()
    )
    level = lit(["carrier_month", "carrier", "month", "total"])[grouping_id()]
    cube = vehicle_totals.cube("carrier", "month").agg(
        level.alias("level"),
        count_distinct("plate").alias("n_vehicles"),
        F.sum("n_trips").alias("n_trips"),
        *load_and_stops_aggs(),
    )
    return cube.select(
        "level", "carrier", "month", "n_vehicles", "n_trips", "mpal", "stops"
    )


def rank_top_vehicles(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` plates by load, with their share of the monthly total.

    Spark also applies the row-number limit before the shuffle, so a month's window partition
    receives at most ``top_n`` rows from each task.
    """
    plate_totals = materialize(
        history.groupBy("month", "plate").agg(*load_and_stops_aggs())
    )
    rank_window = Window.partitionBy("month").orderBy(
        desc("mpal"), desc("stops"), "plate"
    )
    top_plates = plate_totals.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= top_n)
    monthly_totals = plate_totals.groupBy("month").agg(
        total("mpal").alias("month_mpal")
    )
    share = safe_divide(col("mpal"), col("month_mpal"))
    return shuffle_join(top_plates, monthly_totals, ["month"]).select(
        "month", "place", "plate", "mpal", "stops", share.alias("share")
    )


def compute_earnings(history: DataFrame) -> DataFrame:
    """Compute each vehicle's earnings per month, pallet space and stop from its priced trips."""
    amount = col("amount")
    is_priced = amount.isNotNull()
    vehicle_totals = materialize(
        history.groupBy(*VEHICLE_MONTH_KEY).agg(
            count_if(~is_priced).alias("n_unpriced"),
            coalesce(total("amount"), lit(0)).alias("amount"),
            total(when(is_priced, col("mpal"))).alias("mpal"),
            F.sum(when(is_priced, col("stops"))).alias("stops"),
        )
    )
    carrier_totals = vehicle_totals.groupBy("carrier", "month").agg(
        total("amount").alias("carrier_amount")
    )
    return join_dimension(vehicle_totals, carrier_totals, ["carrier", "month"]).select(
        *VEHICLE_MONTH_KEY,
        "n_unpriced",
        "amount",
        safe_divide(amount, col("mpal")).alias("per_mpal"),
        safe_divide(amount, col("stops")).alias("per_stop"),
        safe_divide(amount, col("carrier_amount")).alias("carrier_share"),
    )


def summarize_late_billing(history: DataFrame) -> DataFrame:
    """Aggregate out-of-month trips by carrier, statement month and trip month."""
    trip_month = trunc("trip_date", "month")
    return (
        history.filter(trip_month != col("month"))
        .groupBy(
            "carrier",
            "month",
            trip_month.alias("trip_month"),
            months_between("month", trip_month).cast("int").alias("months_late"),
        )
        .agg(count("*").alias("n_trips"), *load_and_stops_aggs())
    )
