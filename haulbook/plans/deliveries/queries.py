"""Delivery queries over an archive.

Pass ``history`` to read a stored delivery history instead of rebuilding it from the statements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulbook.functions.numbers import cast_decimals_to_double
from haulbook.plans.deliveries import charges, details, estimates, network, tariffs
from haulbook.plans.deliveries.details import load_delivery_history
from haulbook.sources.tables import PAGES, REPORT_FILES


def extract_delivery_details(spark: SparkSession, archive: str) -> DataFrame:
    """Extract the 15 text fields of every delivery line in the PDFs, without exporting them."""
    return details.page_deliveries(PAGES.load(spark, archive))


def deliveries_with_vehicle(spark: SparkSession, archive: str) -> DataFrame:
    """Return each shipment with its vehicle, date and totals line."""
    return details.deliveries_in_context(PAGES.load(spark, archive))


def lane_summary(
    spark: SparkSession, archive: str, history: str | None = None
) -> DataFrame:
    """Summarize volume, cost and typical distance for each origin-to-destination lane."""
    deliveries = load_delivery_history(spark, archive, history)
    return cast_decimals_to_double(charges.summarize_lanes(deliveries))


def cost_centre_ledger(
    spark: SparkSession, archive: str, history: str | None = None
) -> DataFrame:
    """Aggregate delivery charges by month, cost centre and account, with a running balance."""
    deliveries = load_delivery_history(spark, archive, history)
    return cast_decimals_to_double(charges.ledger(deliveries))


def site_revenue_ranking(
    spark: SparkSession, archive: str, history: str | None = None
) -> DataFrame:
    """Rank all delivery sites by charges and classify them by their share of the total."""
    deliveries = load_delivery_history(spark, archive, history)
    return cast_decimals_to_double(charges.rank_sites(deliveries))


def double_billed_shipments(
    spark: SparkSession, archive: str, history: str | None = None
) -> DataFrame:
    """Find shipment numbers billed more than once across the current statements."""
    deliveries = load_delivery_history(spark, archive, history)
    return cast_decimals_to_double(charges.find_duplicate_billings(deliveries))


def tariff_rate_audit(
    spark: SparkSession, archive: str, history: str | None = None
) -> DataFrame:
    """Find deliveries whose rate differs from the modal rate for their origin, zone and month."""
    deliveries = load_delivery_history(spark, archive, history)
    return cast_decimals_to_double(tariffs.find_off_tariff_deliveries(deliveries))


def tariff_rate_history(
    spark: SparkSession, archive: str, history: str | None = None
) -> DataFrame:
    """Return the rates for each origin and zone with their validity periods."""
    deliveries = load_delivery_history(spark, archive, history)
    return cast_decimals_to_double(tariffs.build_rate_periods(deliveries))


def destinations_served_together(spark: SparkSession, archive: str) -> DataFrame:
    """Find destination pairs that often share a trip, as candidates for fixed tours."""
    report_files = REPORT_FILES.load(spark, archive)
    pages = PAGES.load(spark, archive)
    deliveries = details.parse_current_statements(
        details.deliveries_in_context, report_files, pages
    )
    return network.find_destination_pairs(deliveries)


def shortest_lane_km(
    spark: SparkSession, archive: str, history: str | None = None
) -> DataFrame:
    """Return the shortest driven distance from the busiest origin to every reachable location."""
    deliveries = load_delivery_history(spark, archive, history)
    return cast_decimals_to_double(network.distances_from_busiest_origin(deliveries))


def approx_monthly_reach(
    spark: SparkSession, archive: str, history: str | None = None
) -> DataFrame:
    """Estimate distinct shipment and site counts for each origin, per month and overall."""
    deliveries = load_delivery_history(spark, archive, history)
    return estimates.estimate_monthly_distinct_counts(deliveries)


def approx_busiest_sites(
    spark: SparkSession, archive: str, history: str | None = None
) -> DataFrame:
    """Find sites that receive a significant share of all deliveries, with approximate counts."""
    deliveries = load_delivery_history(spark, archive, history)
    return estimates.estimate_frequent_sites(deliveries)
