"""Trip aggregations per vehicle and per day. ``keys`` are the columns that identify a report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from haulbook.functions.numbers import total
from haulbook.plans.statements.trips import VEHICLE_DAY_KEY

REPORT_KEY = ("report_id",)


def load_and_stops_aggs() -> list[Column]:
    """Return aggregate expressions that sum ``mpal`` and ``stops``, keeping the column names."""
    return [total("mpal").alias("mpal"), F.sum("stops").alias("stops")]


def vehicle_totals(trips: DataFrame, keys: Sequence[str] = REPORT_KEY) -> DataFrame:
    """Aggregate load, stops and trip count (``n_trips``) per report and vehicle."""
    return trips.groupBy(*keys, "reg_number").agg(
        *load_and_stops_aggs(), count("*").alias("n_trips")
    )


def daily_totals(trips: DataFrame, keys: Sequence[str] = REPORT_KEY) -> DataFrame:
    """Aggregate load, stops and trip count (``n_records``) per report, vehicle and date string."""
    return trips.groupBy(*keys, *VEHICLE_DAY_KEY).agg(
        *load_and_stops_aggs(), count("*").alias("n_records")
    )
