"""Vehicle load forecasting and usage segmentation."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    day,
    explode,
    greatest,
    last_day,
    lit,
    months_between,
    stddev_pop,
    struct,
    when,
)

from haulbook.functions.dates import days_of_month
from haulbook.functions.numbers import safe_divide, total
from haulbook.operators.joins import shuffle_join
from haulbook.plans.reports.totals import load_and_stops_aggs
from haulbook.workspace import materialize

# Exponential decay factor: the weight of each month relative to the following month.
MONTHLY_DECAY = 0.85

# Pseudo-count, in days, for shrinking a weekday's mean towards the vehicle's overall mean.
PRIOR_DAYS = 0.75

USAGE_FEATURES = ("mpal_per_trip", "stops_per_trip", "trips_per_day")
CLUSTERING_SEEDS = (1, 2, 3)


def forecast_load(history: DataFrame) -> DataFrame:
    """Forecast the daily load for the latest statement month from the earlier statements.

    Vehicles follow weekly schedules, so the forecast is a plate's recency-weighted mean load for
    that weekday. Only plates active in the previous month are included. ``baseline`` is that
    month's unweighted daily mean and ``actual`` is the observed load.
    """
    daily = history.groupBy("plate", "month", "trip_date").agg(
        total("mpal").alias("mpal")
    )
    daily = materialize(daily)
    target_month = lit(daily.agg(F.max("month")).first()[0]).cast("date")
    month, load = col("month"), col("mpal")

    weekday = F.weekday("trip_date")
    weekday_loads = array(
        *[total(when(weekday == n, load).otherwise(0)) for n in range(7)]
    )
    monthly = (
        daily.filter(month < target_month)
        .groupBy("plate", "month")
        .agg(
            total(load).cast("double").alias("mpal"), weekday_loads.alias("by_weekday")
        )
    )
    months_ago = months_between(target_month, month)
    weight = F.pow(lit(MONTHLY_DECAY), months_ago - 1)
    n_days = day(last_day(month))
    profiles = monthly.groupBy("plate").agg(
        F.max(when(months_ago == 1, load / n_days)).alias("baseline"),
        (F.sum(weight * load) / F.sum(weight * n_days)).alias("daily_mean"),
        (F.sum(weight * n_days) / 7).alias("n_weeks"),
        array(*[F.sum(weight * col("by_weekday")[n]) for n in range(7)]).alias(
            "by_weekday"
        ),
    )

    weekday_sum = col("by_weekday")[F.weekday("calendar_date")]
    forecast = (weekday_sum + PRIOR_DAYS * col("daily_mean")) / (
        col("n_weeks") + PRIOR_DAYS
    )
    actuals = daily.filter(month == target_month).select(
        "plate",
        col("trip_date").alias("calendar_date"),
        load.cast("double").alias("actual"),
    )
    return (
        profiles.filter(col("baseline").isNotNull())
        .withColumn("calendar_date", explode(days_of_month(target_month)))
        .withColumn("forecast", F.round(greatest(forecast, lit(0.0)), 6))
        .transform(shuffle_join, actuals, ["plate", "calendar_date"], "left")
        .select("plate", "calendar_date", "actual", "baseline", "forecast")
        .na.fill(0.0, ["actual"])
    )


def segment_plates_by_usage(history: DataFrame, n_segments: int = 3) -> DataFrame:
    """Cluster plates with k-means on standardised load per trip, stops per trip and trips per day.

    Segments are numbered in ascending order of mean load per trip.
    """
    totals = history.groupBy("plate").agg(
        count("*").alias("n_trips"),
        count_distinct("trip_date").alias("n_days"),
        *load_and_stops_aggs(),
    )
    ratio_cols = [("mpal", "n_trips"), ("stops", "n_trips"), ("n_trips", "n_days")]
    ratios = [
        safe_divide(col(numerator), col(denominator))
        for numerator, denominator in ratio_cols
    ]
    plates = materialize(totals.select("plate", *ratios).toDF("plate", *USAGE_FEATURES))

    features = _standardise_features(plates)
    if not features:
        return plates.withColumn("segment", lit(0))
    clustered = plates.withColumn(
        "segment",
        _nearest_centroid(features, _fit_centroids(plates, features, n_segments)),
    )
    # Safe to collect: one row per segment.
    mean_loads = clustered.groupBy("segment").agg(avg(USAGE_FEATURES[0])).collect()
    sorted_segments = [
        segment for segment, _ in sorted(mean_loads, key=lambda row: (row[1], row[0]))
    ]
    segment_rank = array_position(lit(sorted_segments), col("segment")) - 1
    return clustered.withColumn("segment", segment_rank.cast("int"))


def _standardise_features(plates: DataFrame) -> list[Column]:
    """Scale the usage features to zero mean and unit variance, dropping constant features."""
    stats = [
        struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
        for name in USAGE_FEATURES
    ]
    return [
        (col(name) - mean) / stddev
        for name, (mean, stddev, has_variance) in zip(
            USAGE_FEATURES, plates.agg(*stats).first()
        )
        if has_variance
    ]


def _fit_centroids(
    plates: DataFrame, features: list[Column], k: int
) -> list[np.ndarray]:
    """Fit k-means with several seeds and return the centroids of the lowest-cost model.

    A single run can converge to a local optimum that spends a cluster on a few outliers.
    """
    vectors = plates.select(array_to_vector(array(*features)).alias("features"))
    models = [
        KMeans(k=k, seed=seed, tol=1e-2).fit(vectors) for seed in CLUSTERING_SEEDS
    ]
    return min(models, key=lambda model: model.summary.trainingCost).clusterCenters()


def _nearest_centroid(features: list[Column], centroids: list[np.ndarray]) -> Column:
    distances = array(
        *[
            sum((x - c) ** 2 for x, c in zip(features, centroid.tolist()))
            for centroid in centroids
        ]
    )
    return array_position(distances, array_min(distances))
