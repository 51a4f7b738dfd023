"""Approximate counts from fixed-size sketches, which avoid shuffling shipment numbers or sites."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat_ws,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    split,
)

from haulbook.plans.deliveries.charges import SITE_KEY

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
SKETCH_BITS = 14

# Tracking this many sites bounds each count's error to 0.03% of all deliveries.
TRACKED_SITES = 10_000


def estimate_monthly_distinct_counts(history: DataFrame) -> DataFrame:
    """Estimate each origin's distinct shipments and sites, per month and for ``all`` months.

    The all-time estimate merges the monthly sketches instead of rescanning the deliveries.
    """
    sketch_inputs = {"shipments": col("nr"), "sites": _site_key_string()}
    monthly_sketches = history.groupBy("start_kod", "month").agg(
        count("*").alias("n_deliveries"),
        *[
            hll_sketch_agg(expr, SKETCH_BITS).alias(name)
            for name, expr in sketch_inputs.items()
        ],
    )
    periods = array(col("month").cast("string").substr(1, 7), lit("all"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("start_kod", "period")
        .agg(
            F.sum("n_deliveries").alias("n_deliveries"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ],
        )
    )


def estimate_frequent_sites(history: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the sites whose estimated share of all deliveries is at least ``min_share``.

    With the default, every site with at least 0.2% is reported and none with less than 0.1%.
    """
    max_sites = math.ceil(2 / min_share)
    top_k = call_function(
        "approx_top_k", _site_key_string(), lit(max_sites), lit(TRACKED_SITES)
    )
    site_parts = split("item", " ", 2)
    return (
        history.agg(count("*").alias("n_total"), top_k.alias("top"))
        .select("n_total", inline("top"))
        .filter(col("count") >= min_share * col("n_total"))
        .select(
            *[site_parts[i].alias(name) for i, name in enumerate(SITE_KEY)],
            "n_total",
            col("count").alias("estimate"),
        )
    )


def _site_key_string() -> Column:
    """Encode the site key as one string. Codes are numeric, so the first space is the delimiter."""
    return concat_ws(" ", *SITE_KEY)
