"""Queries that train a model on an archive and return its predictions for that archive.

Pass ``history`` to read a stored history instead of rebuilding it from the statements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulbook.plans.deliveries.details import load_delivery_history
from haulbook.plans.fleet.history import load_trip_history
from haulbook.plans.models import pricing, vehicles


def delivery_charge_model(
    spark: SparkSession, archive: str, history: str | None = None
) -> DataFrame:
    """Predict each delivery's charge, to impute missing amounts and detect overcharges."""
    deliveries = load_delivery_history(spark, archive, history)
    return pricing.predicted_charges(deliveries)


def missing_zone_model(
    spark: SparkSession, archive: str, history: str | None = None
) -> DataFrame:
    """Predict each delivery's tariff zone, to impute missing zones."""
    deliveries = load_delivery_history(spark, archive, history)
    return pricing.predicted_zones(deliveries)


def vehicle_load_forecast(
    spark: SparkSession, archive: str, history: str | None = None
) -> DataFrame:
    """Forecast each vehicle's daily load one month ahead, alongside the latest month's actuals."""
    trips = load_trip_history(spark, archive, history)
    return vehicles.forecast_load(trips)


def vehicle_usage_segments(
    spark: SparkSession, archive: str, history: str | None = None
) -> DataFrame:
    """Cluster vehicles into three usage segments, from local delivery to long haul."""
    trips = load_trip_history(spark, archive, history)
    return vehicles.segment_plates_by_usage(trips)
