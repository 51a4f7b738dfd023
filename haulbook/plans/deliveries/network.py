"""Destination network analysis: co-occurrence within trips and shortest paths over driven lanes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    inline_outer,
    lit,
    row_number,
    struct,
    transform,
)

from haulbook.functions.digests import row_digest
from haulbook.functions.numbers import TOTAL_TYPE
from haulbook.operators.expansion import repartition_for_explode
from haulbook.operators.graphs import shortest_paths
from haulbook.operators.joins import Dimension, shuffle_join
from haulbook.plans.statements.trips import VEHICLE_DAY_KEY
from haulbook.workspace import materialize


def find_destination_pairs(deliveries: DataFrame, min_tours: int = 3) -> DataFrame:
    """Return destination pairs that co-occur in at least ``min_tours`` tours, with their lift.

    ``deliveries`` comes from `deliveries_in_context`; a tour is the set of destinations in a trip.

    Missing totals lines can produce huge tours whose pairs are too expensive to enumerate, so
    each destination's ``min_tours - 1`` largest tours are excluded from candidate generation.
    A qualifying pair still co-occurs in its smallest shared tour, and the excluded tours are
    then checked for candidate pairs only.
    """
    tour_key = ("report_id", *VEHICLE_DAY_KEY, "totals_line")
    visits = deliveries.na.drop(subset=tour_key)
    visits = materialize(
        visits.select(
            row_digest(*tour_key).alias("tour"), col("stop_kod").alias("kod")
        ).distinct()
    )
    tours = Dimension(visits.groupBy("tour").agg(count("*").alias("size")))
    destinations = Dimension(_find_frequent_destinations(visits, tours, min_tours))

    is_excluded = coalesce(array_contains("aside", col("tour")), lit(False))
    pairs = _count_pairs(destinations.join_to(visits, ["kod"]).filter(~is_excluded))
    for side in "ab":
        join_key = f"kod_{side}"
        side_dim = destinations.renamed(
            kod=join_key, n=f"n_{side}", aside=f"aside_{side}"
        )
        pairs = side_dim.join_to(
            pairs, [join_key], skewed_like=visits.withColumnRenamed("kod", join_key)
        )
    pairs = _add_excluded_tour_counts(pairs, visits)

    n_shared = col("n_rounds")
    lift = (
        n_shared.cast("double")
        * tours.n_rows
        / (col("n_a").cast("double") * col("n_b"))
    )
    return pairs.filter(n_shared >= min_tours).select(
        "kod_a", "kod_b", "n_rounds", "n_a", "n_b", lift.alias("lift")
    )


def distances_from_busiest_origin(history: DataFrame) -> DataFrame:
    """Return the shortest distance from the busiest origin to every reachable location.

    ``n_lanes`` is the minimum hop count among the shortest paths.
    """
    lanes = materialize(
        history.filter(col("km").isNotNull())
        .groupBy(col("start_kod").alias("node"), col("stop_kod").alias("next"))
        .agg(
            F.min("km").cast(TOTAL_TYPE).alias("length"),
            count("*").alias("n_deliveries"),
        )
    )
    origins = lanes.groupBy("node").agg(F.sum("n_deliveries").alias("n_deliveries"))
    busiest_origin = origins.orderBy(desc("n_deliveries"), "node").limit(1)
    return shortest_paths(lanes, busiest_origin).toDF("kod", "km", "n_lanes")


def _find_frequent_destinations(
    visits: DataFrame, tours: Dimension, min_tours: int
) -> DataFrame:
    """Return frequent destinations with their tour count ``n`` and excluded tours ``aside``.

    Spark also applies the row-number limit before the shuffle, so busy destinations cause no skew.
    """
    size_rank = row_number().over(
        Window.partitionBy("kod").orderBy(desc("size"), "tour")
    )
    excluded_tours = (
        tours.join_to(visits, ["tour"])
        .withColumn("place", size_rank)
        .filter(col("place") < min_tours)
        .groupBy("kod")
        .agg(collect_list("tour").alias("aside"))
    )
    frequent = (
        visits.groupBy("kod").agg(count("*").alias("n")).filter(col("n") >= min_tours)
    )
    return shuffle_join(frequent, excluded_tours, ["kod"], "left")


def _count_pairs(visits: DataFrame) -> DataFrame:
    visits_dim = Dimension(visits.select("tour", "kod"))
    visits_a = repartition_for_explode(
        visits_dim.rows, "tour", "kod"
    ).withColumnRenamed("kod", "kod_a")
    pairs = visits_dim.renamed(kod="kod_b").join_to(visits_a, ["tour"])
    pairs = pairs.filter(col("kod_a") < col("kod_b"))
    return pairs.groupBy("kod_a", "kod_b").agg(count("*").alias("n_rounds"))


def _add_excluded_tour_counts(pairs: DataFrame, visits: DataFrame) -> DataFrame:
    """Add to each pair's count the shared tours that were excluded for either destination."""

    def build_visit_keys(tours: Column, destination_col: str) -> Column:
        return transform(
            tours, lambda t: struct(t.alias("tour"), col(destination_col).alias("kod"))
        )

    visit_keys = concat(
        build_visit_keys(col("aside_a"), "kod_b"),
        build_visit_keys(array_except("aside_b", "aside_a"), "kod_a"),
    )
    pair_columns = ("kod_a", "kod_b", "n_a", "n_b")
    candidates = pairs.select(*pair_columns, "n_rounds", inline_outer(visit_keys))
    joined = shuffle_join(
        candidates, visits.withColumn("shared", lit(True)), ["tour", "kod"], "left"
    )
    return joined.groupBy(*pair_columns).agg(
        (F.max("n_rounds") + count("shared")).alias("n_rounds")
    )
