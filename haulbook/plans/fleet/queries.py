"""Fleet queries over an archive.

Pass ``history`` to read a stored trip history instead of rebuilding it from the statements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulbook.functions.numbers import cast_decimals_to_double
from haulbook.plans.fleet import days, months, sampling
from haulbook.plans.fleet.history import load_trip_history, check_statement_months
from haulbook.sources.tables import REPORT_FILES


def missing_statement_months(
    spark: SparkSession, archive: str, history: str | None = None
) -> DataFrame:
    """Return statement status (missing, unusable or ok) and delay for each carrier and month."""
    trips = load_trip_history(spark, archive, history)
    return check_statement_months(REPORT_FILES.load(spark, archive), trips)


def vehicle_monthly_trend(
    spark: SparkSession, archive: str, history: str | None = None
) -> DataFrame:
    """Return each vehicle's monthly summary, with previous-month and year-to-date load."""
    trips = load_trip_history(spark, archive, history)
    return cast_decimals_to_double(months.compute_monthly_trend(trips))


def fleet_rollup(
    spark: SparkSession, archive: str, history: str | None = None
) -> DataFrame:
    """Total vehicles, trips, load and stops by carrier and month, with sub- and grand totals."""
    trips = load_trip_history(spark, archive, history)
    return cast_decimals_to_double(months.rollup_by_carrier_and_month(trips))


def top_vehicles_per_month(
    spark: SparkSession, archive: str, history: str | None = None
) -> DataFrame:
    """Return the top ten vehicles by load in each month, across all carriers."""
    trips = load_trip_history(spark, archive, history)
    return cast_decimals_to_double(months.rank_top_vehicles(trips))


def vehicle_earnings(
    spark: SparkSession, archive: str, history: str | None = None
) -> DataFrame:
    """Return each vehicle's earnings per month, per pallet space and per stop."""
    trips = load_trip_history(spark, archive, history)
    return cast_decimals_to_double(months.compute_earnings(trips))


def late_billed_trips(
    spark: SparkSession, archive: str, history: str | None = None
) -> DataFrame:
    """Summarize trips that calendar-aligned reports omit because another month billed them."""
    trips = load_trip_history(spark, archive, history)
    return cast_decimals_to_double(months.summarize_late_billing(trips))


def densify_calendar(
    spark: SparkSession, archive: str, history: str | None = None
) -> DataFrame:
    """Return each vehicle's totals for every day of the statement month, including idle days."""
    trips = load_trip_history(spark, archive, history)
    return cast_decimals_to_double(days.build_dense_calendar(trips))


def rolling_weekly_load(
    spark: SparkSession, archive: str, history: str | None = None
) -> DataFrame:
    """Return each vehicle's load and stops over the trailing seven days, across statements."""
    trips = load_trip_history(spark, archive, history)
    return cast_decimals_to_double(days.compute_rolling_weekly_load(trips))


def vehicle_idle_spells(
    spark: SparkSession, archive: str, history: str | None = None
) -> DataFrame:
    """Find periods of a week or more in which a vehicle made no trips."""
    trips = load_trip_history(spark, archive, history)
    return days.find_idle_periods(trips)


def vehicle_double_booking(
    spark: SparkSession, archive: str, history: str | None = None
) -> DataFrame:
    """Find days on which a vehicle is billed by multiple carriers or in multiple months."""
    trips = load_trip_history(spark, archive, history)
    return cast_decimals_to_double(days.find_double_bookings(trips))


def unusual_vehicle_days(
    spark: SparkSession, archive: str, history: str | None = None
) -> DataFrame:
    """Find outliers in each vehicle's daily load, a sign of missing date lines or mistyped totals."""
    trips = load_trip_history(spark, archive, history)
    return cast_decimals_to_double(days.find_outlier_days(trips))


def approx_load_quantiles(
    spark: SparkSession, archive: str, history: str | None = None
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of load and stops per trip, by month."""
    trips = load_trip_history(spark, archive, history)
    return sampling.estimate_load_quantiles(trips)


def audit_trip_sample(
    spark: SparkSession, archive: str, history: str | None = None
) -> DataFrame:
    """Draw a deterministic 1-in-20 sample of each statement's trips for manual review."""
    trips = load_trip_history(spark, archive, history)
    return cast_decimals_to_double(sampling.draw_audit_sample(trips))
