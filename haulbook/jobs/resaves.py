"""Incrementally update each file's vehicle summary as carriers re-save it with corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from haulbook.functions.numbers import TOTAL_TYPE
from haulbook.operators.joins import Dimension, join_dimension
from haulbook.plans.reports.totals import vehicle_totals
from haulbook.plans.statements.trips import marker_lines, read_trips
from haulbook.sinks.views import MaterializedView, View
from haulbook.sources.saves import FILE_KEY, SAVE_ORDER

_SUMMARY_SCHEMA = (
    f"carrier string, file_name string, reg_number string, report_id long, mpal {TOTAL_TYPE}, "
    "stops long"
)


def _get_latest_valid_saves(summaries: DataFrame) -> DataFrame:
    saves = summaries.select(*FILE_KEY, *SAVE_ORDER).distinct()
    latest_saves = saves.groupBy(*FILE_KEY).agg(
        F.max(struct(*SAVE_ORDER))["report_id"].alias("report_id"),
        count("*").alias("n_versions"),
    )
    return join_dimension(
        summaries, latest_saves.drop(*FILE_KEY), ["report_id"]
    ).distinct()


FILE_SUMMARY = View(
    group=FILE_KEY,
    fact_schema=f"{_SUMMARY_SCHEMA}, saved_at timestamp_ntz",
    row_schema=f"{_SUMMARY_SCHEMA}, n_versions long",
    derive=_get_latest_valid_saves,
)


def file_summary(spark: SparkSession, output: str) -> MaterializedView:
    """Return the view of each file's latest vehicle totals and version count.

    Only saves that contain trips count as versions.
    """
    return MaterializedView(spark, output, FILE_SUMMARY)


def apply_saves(saves: DataFrame, lines: DataFrame, output: str) -> MaterializedView:
    """Merge a batch of saves into the stored summary, parsing only the reports in the batch.

    Saves without trips are ignored, and reapplying a batch is idempotent.
    """
    saves_dim = Dimension(saves)
    trips = read_trips(saves_dim.join_to(marker_lines(lines), ["report_id"], "semi"))
    summary = file_summary(saves.sparkSession, output)
    summary.apply(
        saves_dim.join_to(vehicle_totals(trips), ["report_id"], skewed_like=trips)
    )
    return summary
