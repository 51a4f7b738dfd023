"""Per-report queries over an archive's single-column statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from haulbook.functions.colors import trip_count_color
from haulbook.functions.numbers import total, cast_decimals_to_double
from haulbook.operators.running import with_row_number
from haulbook.plans.reports import bundle, load_lists, matrices, totals
from haulbook.plans.statements.trips import VEHICLE_DAY_KEY, read_trips
from haulbook.sources.tables import LINES
from haulbook.workspace import materialize


def vehicle_summary(spark: SparkSession, archive: str) -> DataFrame:
    """Return the total load and stops per report and vehicle."""
    return cast_decimals_to_double(
        totals.vehicle_totals(_load_trips(spark, archive)).drop("n_trips")
    )


def daily_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Return the total load, stops and trip count for each vehicle-day with trips."""
    return cast_decimals_to_double(totals.daily_totals(_load_trips(spark, archive)))


def daily_record_count(spark: SparkSession, archive: str) -> DataFrame:
    """Return the trip count for each vehicle-day with trips."""
    return totals.daily_totals(_load_trips(spark, archive)).drop("mpal", "stops")


def colored_record_count(spark: SparkSession, archive: str) -> DataFrame:
    """Return `daily_record_count` with a color for each count. Days without trips have no row."""
    return daily_record_count(spark, archive).withColumn(
        "color", trip_count_color(col("n_records"))
    )


def gapless_daily_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Return `daily_totals`, zero-filled for dates when only the report's other vehicles drove."""
    daily = materialize(totals.daily_totals(_load_trips(spark, archive)))
    return cast_decimals_to_double(matrices.build_dense_matrix(daily, "date_text"))


def ordered_daily_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Return `daily_totals` with ``row_no``, each row's position in the printed report."""
    daily = totals.daily_totals(_load_trips(spark, archive))
    return cast_decimals_to_double(
        with_row_number(daily, totals.REPORT_KEY, VEHICLE_DAY_KEY, "row_no")
    )


def pivot_daily_mpal(spark: SparkSession, archive: str) -> DataFrame:
    """Return each report's load matrix cells, with date strings as rows and vehicles as columns."""
    grouped_trips = _load_trips(spark, archive).groupBy("report_id", *VEHICLE_DAY_KEY)
    return _to_day_by_vehicle_cells(
        grouped_trips.agg(total("mpal").alias("mpal")), "date_text", "mpal"
    )


def pivot_daily_stops(spark: SparkSession, archive: str) -> DataFrame:
    """Return each report's stops matrix cells, with parsed dates as rows and vehicles as columns."""
    guessed_date = col("trip_date").alias("guessed_date")
    grouped_trips = _load_trips(spark, archive).groupBy(
        "report_id", "reg_number", guessed_date
    )
    return _to_day_by_vehicle_cells(
        grouped_trips.agg(F.sum("stops").alias("stops")), "guessed_date", "stops"
    )


def pivot_record_count(spark: SparkSession, archive: str) -> DataFrame:
    """Return each report's trip count cells, with vehicles as rows and date strings as columns."""
    return matrices.build_dense_matrix(
        _load_daily_counts(spark, archive), "date_text", numbered=True
    ).select(
        "report_id",
        *VEHICLE_DAY_KEY,
        col("vehicle_no").alias("row_no"),
        col("day_no").alias("column_no"),
        "n_records",
    )


def daily_mpal_list(spark: SparkSession, archive: str) -> DataFrame:
    """Return each vehicle-day's individual loads in statement order, without padding."""
    return cast_decimals_to_double(
        load_lists.assign_load_slots(_load_trips(spark, archive))
    )


def spread_mpal_list(spark: SparkSession, archive: str) -> DataFrame:
    """Return each vehicle-day's individual loads, null-padded to the report's longest list."""
    return cast_decimals_to_double(
        load_lists.assign_padded_load_slots(_load_trips(spark, archive))
    )


def coverage_check(spark: SparkSession, archive: str) -> DataFrame:
    """Return every vehicle and date combination in each report, color-coded by trip count."""
    return matrices.build_coverage_matrix(_load_daily_counts(spark, archive))


def coverage_scorecard(spark: SparkSession, archive: str) -> DataFrame:
    """Summarize the coverage check in one row per report, including the vehicle to review first."""
    return matrices.compute_coverage_scores(_load_daily_counts(spark, archive))


def report_sheets(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the cells of each report's five sheets without writing a bundle."""
    return cast_decimals_to_double(
        bundle.build_sheet_cells(_load_trips(spark, archive))
    )


def _load_trips(spark: SparkSession, archive: str) -> DataFrame:
    return read_trips(LINES.load(spark, archive))


def _load_daily_counts(spark: SparkSession, archive: str) -> DataFrame:
    return materialize(daily_record_count(spark, archive))


def _to_day_by_vehicle_cells(cells: DataFrame, day: str, figure: str) -> DataFrame:
    matrix = matrices.build_dense_matrix(materialize(cells), day, numbered=True)
    return cast_decimals_to_double(
        matrix.select(
            "report_id",
            day,
            "reg_number",
            col("day_no").alias("row_no"),
            col("vehicle_no").alias("column_no"),
            figure,
        )
    )
