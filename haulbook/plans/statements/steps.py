"""Queries that expose the intermediate result of each statement parsing step.

Use them to debug an unexpected value by inspecting an archive's lines after a given step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode, split

from haulbook.functions import markers
from haulbook.functions.numbers import cast_decimals_to_double
from haulbook.operators.running import with_running_sums
from haulbook.plans.statements import trips
from haulbook.plans.statements.rules import ColumnParser
from haulbook.sources.tables import (
    LINE_ORDER,
    LINES,
    WIDE_LINES,
    extract_first_column_lines,
)


def number_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Assign each non-null line a consecutive, zero-based ``record_no`` within its report."""
    non_null_lines = (
        LINES.load(spark, archive).filter(col("line").isNotNull()).drop("line")
    )
    numbered_lines = with_running_sums(
        non_null_lines, LINE_ORDER, {"record_no": lit(1)}
    )
    return numbered_lines.withColumn("record_no", col("record_no") - 1)


def filter_marker_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Keep only the lines that contain a marker keyword."""
    return trips.marker_lines(LINES.load(spark, archive))


def strip_vehicle_prefix(spark: SparkSession, archive: str) -> DataFrame:
    """Return each marker line as ``text`` with the vehicle prefix removed."""
    return _parse_marker_lines(
        LINES.load(spark, archive), markers.strip_vehicle_prefix, "text"
    )


def vehicle_from_header(spark: SparkSession, archive: str) -> DataFrame:
    """Extract the vehicle set by each marker line, if any."""
    return _parse_marker_lines(
        LINES.load(spark, archive), markers.vehicle_from_header, "reg_number"
    )


def extract_date_token(spark: SparkSession, archive: str) -> DataFrame:
    """Extract the first date-like token from each marker line, even if it is not a date line."""
    return _parse_marker_lines(
        LINES.load(spark, archive), markers.extract_date_token, "date_token"
    )


def date_from_header(spark: SparkSession, archive: str) -> DataFrame:
    """Extract the date string set by each marker line, if any."""
    return _parse_marker_lines(
        LINES.load(spark, archive), markers.date_from_header, "date_text"
    )


def date_remainder_from_header(spark: SparkSession, archive: str) -> DataFrame:
    """Extract the date string set by each marker line of the 15-column statements, if any."""
    lines = extract_first_column_lines(WIDE_LINES.load(spark, archive))
    return _parse_marker_lines(lines, markers.date_remainder_from_header, "date_text")


def tokenize_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Explode each totals line into one row per token, including empty tokens."""
    tokens = posexplode(split("tokens", " ")).alias("token_no", "token")
    return trips.tokenize_totals_lines(LINES.load(spark, archive)).select(
        "report_id", "line_no", tokens
    )


def pick_measures(spark: SparkSession, archive: str) -> DataFrame:
    """Extract the load and stops of each totals line as raw strings."""
    return _parse_totals_lines(LINES.load(spark, archive), trips.raw_measures())


def parse_measures(spark: SparkSession, archive: str) -> DataFrame:
    """Parse the load and stops of each totals line as numbers. Invalid values become null."""
    return cast_decimals_to_double(
        _parse_totals_lines(LINES.load(spark, archive), trips.parsed_measures())
    )


def forward_fill(spark: SparkSession, archive: str) -> DataFrame:
    """Return each marker line with its forward-filled vehicle and date."""
    return trips.with_headers(LINES.load(spark, archive))


def drop_incomplete(spark: SparkSession, archive: str) -> DataFrame:
    """Keep only the totals lines that have enough tokens, a vehicle and a date."""
    return trips.filter_complete_totals(
        trips.extract_totals_lines(LINES.load(spark, archive))
    )


def dedupe_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Return the complete totals lines after deduplication and before measure validation."""
    return trips.deduplicate_totals(
        trips.extract_totals_lines(LINES.load(spark, archive))
    )


def parse_report_date(spark: SparkSession, archive: str) -> DataFrame:
    """Parse the trip date of each deduplicated totals line. Invalid dates become null."""
    typed_trips = trips.build_typed_trips(
        trips.extract_totals_lines(LINES.load(spark, archive))
    )
    return typed_trips.select("report_id", "line_no", "date_text", "trip_date")


def _parse_marker_lines(lines: DataFrame, parser: ColumnParser, name: str) -> DataFrame:
    return trips.marker_lines(lines).withColumn(name, parser(col("line"))).drop("line")


def _parse_totals_lines(lines: DataFrame, measures: dict[str, Column]) -> DataFrame:
    return trips.tokenize_totals_lines(lines).withColumns(measures).drop("tokens")
