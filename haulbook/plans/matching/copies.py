"""Detect duplicate statements and cluster statements linked by shared shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from haulbook.functions.digests import group_fingerprint
from haulbook.operators.graphs import with_components
from haulbook.operators.joins import join_dimension
from haulbook.operators.running import with_running_sums
from haulbook.plans.deliveries.details import parse_deliveries
from haulbook.plans.statements.trips import VEHICLE_DAY_KEY
from haulbook.sources.tables import LINE_ORDER
from haulbook.workspace import materialize


def find_identical_reports(trips: DataFrame) -> DataFrame:
    """Find groups of reports with identical trip sequences.

    Reports are grouped by a fingerprint of their numbered trips to avoid pairwise comparison.
    """
    numbered_trips = with_running_sums(trips, LINE_ORDER, {"place": lit(1)})
    fingerprint = group_fingerprint("place", *VEHICLE_DAY_KEY, "mpal", "stops")
    reports = materialize(
        numbered_trips.groupBy("report_id").agg(fingerprint.alias("sequence"))
    )
    groups = reports.groupBy("sequence").agg(
        F.min("report_id").alias("group_id"), count("*").alias("n_reports")
    )
    return join_dimension(
        reports, groups.filter(col("n_reports") > 1), ["sequence"]
    ).select(
        "report_id", "group_id", "n_reports", col("sequence.n_rows").alias("n_trips")
    )


def extract_billed_shipments(lines: DataFrame) -> DataFrame:
    """Extract the ``report_id`` and shipment number ``nr`` of every delivery line."""
    return parse_deliveries(lines.select("report_id", "line"), ["nr"])


def cluster_reports(lines: DataFrame) -> DataFrame:
    """Assign each report to its connected component in the graph of shared shipments.

    Each shipment links its reports only to the one with the lowest ID, so a shipment billed by
    many reports adds one edge per report rather than one per pair.
    """
    shipments = materialize(extract_billed_shipments(lines))
    hubs = (
        shipments.groupBy("nr")
        .agg(F.min("report_id").alias("hub"), F.max("report_id").alias("last"))
        .filter(col("hub") < col("last"))
    )
    edges = join_dimension(shipments, hubs.select("nr", "hub"), ["nr"]).select(
        "report_id", "hub"
    )
    reports = materialize(
        with_components(lines.select("report_id").distinct(), "report_id", edges)
    )
    components = reports.groupBy("component").agg(
        F.min("report_id").alias("family_id"), count("*").alias("n_reports")
    )
    return join_dimension(reports, components, ["component"]).drop("component")
