"""Tariff rates inferred from billed deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, struct, when

from haulbook.operators.joins import join_dimension
from haulbook.plans.deliveries.details import DELIVERY_KEY
from haulbook.workspace import materialize

TARIFF_KEY = ("start_kod", "stref")
TARIFF_MONTH_KEY = (*TARIFF_KEY, "month")


def compute_modal_rates(history: DataFrame) -> DataFrame:
    """Return the most frequent rate per origin, zone and month, breaking ties by lowest rate."""
    rate_counts = (
        _filter_rated_deliveries(history).groupBy(*TARIFF_MONTH_KEY, "staw").count()
    )
    return rate_counts.groupBy(*TARIFF_MONTH_KEY).agg(
        F.min(struct(-col("count"), "staw"))["staw"].alias("usual_staw"),
        F.max("count").alias("n_usual"),
        F.sum("count").alias("n_deliveries"),
    )


def find_off_tariff_deliveries(history: DataFrame) -> DataFrame:
    """Return deliveries not billed at the modal rate, with the resulting ``excess`` charge."""
    rated = materialize(
        _filter_rated_deliveries(history).select(
            *DELIVERY_KEY, *TARIFF_MONTH_KEY, "nr", "staw", "mpal"
        )
    )
    rate_diff = col("staw") - col("usual_staw")
    excess = (rate_diff * col("mpal")).alias("excess")
    return (
        join_dimension(rated, compute_modal_rates(rated), TARIFF_MONTH_KEY)
        .filter(rate_diff != 0)
        .select(*DELIVERY_KEY, "nr", "staw", "usual_staw", "n_usual", excess)
    )


def build_rate_periods(history: DataFrame) -> DataFrame:
    """Collapse the monthly modal rates of each origin and zone into validity periods.

    Months without deliveries do not end a period. Window partitions hold one row per month.
    """
    tariff_window = Window.partitionBy(*TARIFF_KEY).orderBy("month")
    rate_changed = ~col("usual_staw").eqNullSafe(lag("usual_staw").over(tariff_window))
    periods = (
        compute_modal_rates(history)
        .withColumn("changed_in", when(rate_changed, col("month")))
        .withColumn("valid_from", F.max("changed_in").over(tariff_window))
        .groupBy(*TARIFF_KEY, "valid_from", col("usual_staw").alias("staw"))
        .agg(F.sum("n_deliveries").alias("n_deliveries"))
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy(*TARIFF_KEY).orderBy("valid_from")
    )
    return periods.select(
        *TARIFF_KEY, "valid_from", valid_to.alias("valid_to"), "staw", "n_deliveries"
    )


def _filter_rated_deliveries(history: DataFrame) -> DataFrame:
    return history.na.drop(subset=["stref", "staw"])
