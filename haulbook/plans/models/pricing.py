"""Models that predict a delivery's charge and tariff zone.

Shipments whose number ends in 0 or 5 form the holdout set, so that each model can be evaluated on
rows it was not trained on.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    log,
    struct,
)

from haulbook.functions.numbers import cast_decimals_to_double
from haulbook.operators.joins import join_dimension
from haulbook.plans.deliveries.details import DELIVERY_KEY
from haulbook.workspace import materialize

# Fitting stops when an iteration changes the predictions by less than this (weighted RMS, in PLN).
CONVERGENCE_TOLERANCE = 0.005

# Rows with an absolute residual below this (in PLN) keep their full weight in the next iteration.
HUBER_DELTA = 5.0

# Distance bands are 2% wide, so nine-digit distances produce at most about a thousand bands.
BAND_GROWTH = 1.02


def is_held_out() -> Column:
    """Return whether a delivery belongs to the holdout set."""
    return col("nr").endswith("0") | col("nr").endswith("5")


def predicted_charges(history: DataFrame) -> DataFrame:
    """Predict the charge for each delivery that has a load, distance and rate.

    The model is linear in load times rate, load, distance and rate. It is fitted with Huber loss,
    which downweights rows with large residuals, so overcharges show up as outliers instead of
    inflating every prediction.
    """
    input_cols = ("mpal", "km", "staw")
    deliveries = history.na.drop(subset=input_cols).select(
        *DELIVERY_KEY, is_held_out().alias("held_out"), "kwota", *input_cols
    )
    deliveries = materialize(cast_decimals_to_double(deliveries))
    charge = col("kwota")
    train_df = deliveries.filter(~col("held_out") & charge.isNotNull())
    features = [lit(1.0), col("mpal") * col("staw"), *map(col, input_cols)]

    prediction = _fit_huber(train_df, features, charge)
    return deliveries.withColumn("predicted", F.round(prediction, 2)).drop(*input_cols)


def predicted_zones(history: DataFrame) -> DataFrame:
    """Predict the tariff zone for each delivery that has a distance.

    An origin's rate card has a distinct rate per zone, so the prediction is the zone most often
    billed for that origin and rate. A missing or unseen rate falls back to the most frequent zone
    in the nearest distance band. The prediction is null only if the training set is empty.
    """
    tariff_key = ("start_kod", "staw")
    band = floor(log(BAND_GROWTH, col("km").cast("double") + 1)).cast("int")
    deliveries = materialize(
        history.filter(col("km").isNotNull()).select(
            *DELIVERY_KEY,
            is_held_out().alias("held_out"),
            "stref",
            *tariff_key,
            band.alias("band"),
        )
    )
    train_df = deliveries.filter(~col("held_out") & col("stref").isNotNull())
    # The number of bands is bounded, so this lookup is safe to collect and inline as a literal.
    zone_by_band = dict(_most_frequent_zone(train_df, "band").collect())
    prediction = coalesce("zone", _zone_of_nearest_band(zone_by_band))
    return join_dimension(
        deliveries, _most_frequent_zone(train_df, *tariff_key), tariff_key, "left"
    ).select(*DELIVERY_KEY, "held_out", "stref", prediction.alias("predicted_stref"))


def _fit_huber(df: DataFrame, features: list[Column], target: Column) -> Column:
    """Fit a Huber regression by iteratively reweighted least squares and return its prediction.

    The loss is convex and never increases between iterations, so the loop converges.
    """
    weight, coefs = lit(1.0), np.zeros(len(features))
    while True:
        new_coefs, gram = _fit_weighted_least_squares(df, features, target, weight)
        step, coefs = new_coefs - coefs, new_coefs
        prediction = sum(
            feature * coef for feature, coef in zip(features, coefs.tolist())
        )
        # With extremely large values, floating-point error alone exceeds the tolerance.
        rounding_error = 1e-10 * (coefs @ gram @ coefs)
        if step @ gram @ step <= max(
            CONVERGENCE_TOLERANCE**2 * gram[0, 0], rounding_error
        ):
            return prediction
        weight = HUBER_DELTA / greatest(F.abs(target - prediction), lit(HUBER_DELTA))


def _fit_weighted_least_squares(
    df: DataFrame, features: list[Column], target: Column, weight: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Return the coefficients and the weighted Gram matrix, using a single Spark aggregation."""
    n = len(features)
    df = df.select(weight, *features, target).toDF(
        "w", *[f"x{i}" for i in range(n + 1)]
    )
    sum_exprs = [
        f"coalesce(sum(w * x{i} * x{j}), 0)" for i in range(n) for j in range(n + 1)
    ]
    sums = np.array(df.selectExpr(*sum_exprs).first()).reshape(n, n + 1)
    scale = np.sqrt(sums.diagonal())
    scale[scale == 0] = 1
    solution, *_ = np.linalg.lstsq(
        sums[:, :n] / np.outer(scale, scale), sums[:, n] / scale, 1e-10
    )
    return solution / scale, sums[:, :n]


def _most_frequent_zone(train_df: DataFrame, *keys: str) -> DataFrame:
    zone_counts = train_df.groupBy(*keys, "stref").count()
    top_zone = F.min(struct(-col("count"), "stref"))["stref"]
    return zone_counts.groupBy(*keys).agg(top_zone.alias("zone"))


def _zone_of_nearest_band(zone_by_band: dict[int, str]) -> Column:
    if not zone_by_band:
        return lit(None)
    bands = sorted(zone_by_band)
    nearest = [
        min(bands, key=lambda other: abs(other - band)) for band in range(bands[-1] + 1)
    ]
    return lit([zone_by_band[band] for band in nearest])[
        least(col("band"), lit(bands[-1]))
    ]
