"""Diff each corrected statement against its previous version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, when

from haulbook.operators.joins import join_dimension, shuffle_join
from haulbook.operators.running import with_row_number
from haulbook.plans.statements.trips import VEHICLE_DAY_KEY
from haulbook.sources.saves import FILE_KEY, SAVE_ORDER


def filter_resaved_files(saves: DataFrame) -> DataFrame:
    """Return all saves of files that were saved more than once."""
    resaved = saves.groupBy(*FILE_KEY).count().filter(col("count") > 1)
    return join_dimension(saves, resaved.select(*FILE_KEY), FILE_KEY, "semi")


def diff_versions(saves: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the vehicle-days added, removed or changed by each save, ignoring saves without trips."""
    saves_with_trips = shuffle_join(
        saves, trips.select("report_id").distinct(), ["report_id"]
    )
    version_pairs = _pair_consecutive_saves(saves_with_trips).withColumn(
        "report_id", explode(array("previous_report_id", "later_report_id"))
    )
    side_filters = {
        "old": col("report_id") == col("previous_report_id"),
        "new": col("report_id") == col("later_report_id"),
    }
    metrics = {"mpal": col("mpal"), "stops": col("stops"), "records": lit(1)}
    sums = {
        f"{side}_{name}": F.sum(when(condition, metric))
        for name, metric in metrics.items()
        for side, condition in side_filters.items()
    }
    comparison = (
        join_dimension(trips, version_pairs, ["report_id"])
        .groupBy("later_report_id", *VEHICLE_DAY_KEY, "previous_report_id")
        .agg(*[expr.alias(name) for name, expr in sums.items()])
    )
    old, new = (
        struct(*[col(f"{side}_{n}").alias(n) for n in metrics]) for side in side_filters
    )
    change_type = (
        when(col("old_records").isNull(), "added")
        .when(col("new_records").isNull(), "removed")
        .otherwise("changed")
    )
    return comparison.filter(old != new).select(
        col("later_report_id").alias("report_id"),
        *VEHICLE_DAY_KEY,
        "previous_report_id",
        change_type.alias("change"),
        *sums,
    )


def _pair_consecutive_saves(saves: DataFrame) -> DataFrame:
    """Pair each save with the previous one, avoiding a window over all saves of a file."""
    version, step = col("version"), col("step")
    return (
        with_row_number(saves, FILE_KEY, SAVE_ORDER, "version")
        .withColumn("step", explode(array(version, version + 1)))
        .groupBy(*FILE_KEY, "step")
        .agg(
            F.max(when(version < step, col("report_id"))).alias("previous_report_id"),
            F.max(when(version == step, col("report_id"))).alias("later_report_id"),
        )
        .select("previous_report_id", "later_report_id")
        .na.drop()
    )
