"""Approximate quantiles and stratified sampling of the trip history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from haulbook.operators.running import with_sorted_running_sums

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def estimate_load_quantiles(
    history: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate monthly percentiles of load and stops per trip using mergeable sketches."""
    probabilities = [percentile / 100 for percentile in percentiles]
    monthly_quantiles = history.groupBy("month").agg(
        count("*").alias("n_trips"),
        *[
            percentile_approx(
                col(measure).cast("double"), probabilities, QUANTILE_ACCURACY
            ).alias(measure)
            for measure in ("mpal", "stops")
        ],
    )
    estimates = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        monthly_quantiles.unpivot(["month", "n_trips"], None, "measure", "estimates")
        .select("*", explode(estimates).alias("percent", "estimate"))
        .select("month", "measure", "percent", "n_trips", "estimate")
    )


def draw_audit_sample(
    history: DataFrame, sampling_ratio: int = 20, seed: int = 0
) -> DataFrame:
    """Sample one in ``sampling_ratio`` of each report's trips, rounded up, without replacement.

    The trips with the lowest key hashes are selected, so the sample is deterministic. ``weight``
    is the sampling weight that scales the sample up to the full report.
    """
    key_hash = xxhash64(lit(seed), "report_id", "layout", "line_no")
    columns = ("report_id", "layout", "line_no", "plate", "trip_date", "mpal", "stops")
    ranked = with_sorted_running_sums(
        history.select(*columns, key_hash.alias("ticket")),
        ["report_id"],
        ["ticket", "layout", "line_no"],
        sums={"place": lit(1)},
        totals={"n_trips": lit(1)},
    )
    sample_size = ceil(col("n_trips") / sampling_ratio)
    return ranked.filter(col("place") <= sample_size).select(
        *columns, "n_trips", (col("n_trips") / sample_size).alias("weight")
    )
