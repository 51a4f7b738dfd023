"""Queries for duplicate statements, overlapping statements and plate typos in an archive.

Pass ``history`` to read a stored trip history instead of rebuilding it from the statements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulbook.functions.numbers import cast_decimals_to_double
from haulbook.plans.fleet.history import load_trip_history
from haulbook.plans.matching import copies, overlaps, plates
from haulbook.plans.statements.trips import read_trips
from haulbook.sources.tables import LINES


def identical_statements(spark: SparkSession, archive: str) -> DataFrame:
    """Find duplicate statements, regardless of file name, so that they are not paid twice."""
    return copies.find_identical_reports(read_trips(LINES.load(spark, archive)))


def overlapping_statements(spark: SparkSession, archive: str) -> DataFrame:
    """Find pairs of statements whose shipment sets have a Jaccard similarity of at least 0.5."""
    return overlaps.find_overlapping_reports(
        copies.extract_billed_shipments(LINES.load(spark, archive))
    )


def statement_families(spark: SparkSession, archive: str) -> DataFrame:
    """Cluster statements by shared shipments to review corrections and duplicates together."""
    return copies.cluster_reports(LINES.load(spark, archive))


def plate_typo_groups(
    spark: SparkSession, archive: str, history: str | None = None
) -> DataFrame:
    """Group each carrier's plates with their likely typos."""
    trips = load_trip_history(spark, archive, history)
    return cast_decimals_to_double(plates.cluster_plate_typos(trips))
