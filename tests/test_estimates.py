"""Test sketches and samples against exact results, and models against held-out data."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from haulbook.catalog import QUERIES
from haulbook.functions.numbers import cast_decimals_to_double
from haulbook.plans.deliveries import estimates
from haulbook.plans.deliveries.details import load_delivery_history
from haulbook.plans.fleet import sampling
from haulbook.plans.fleet.history import load_trip_history
from haulbook.plans.models import pricing, vehicles
from haulbook.specifications import load_specification
from haulbook.workspace import materialize
from tests.support import rows, run_sql


@pytest.fixture(scope="module")
def trips(spark, archive):
    return materialize(load_trip_history(spark, archive))


@pytest.fixture(scope="module")
def deliveries(spark, archive):
    return materialize(load_delivery_history(spark, archive))


@pytest.fixture(scope="module")
def exact_trips(archive):
    return run_sql(load_specification("fleet_trip_history"), archive).df(
        date_as_object=True
    )


@pytest.fixture(scope="module")
def exact_deliveries(archive):
    return run_sql(load_specification("delivery_history"), archive).df()


@pytest.fixture(scope="module")
def many_deliveries(spark):
    """Deliveries with too many distinct values for the sketches to stay exact; one site has a third of the rows."""
    return spark.range(300_000).selectExpr(
        "'11' AS start_kod",
        "make_date(2025, 1 + id % 2, 1) AS month",
        "string(id div 2) AS nr",
        "'22' AS stop_kod",
        "if(id % 3 = 0, ' a b', if(id % 300 = 1, 'c', string(id))) AS miejsce",
    )


def test_approx_distinct_counts_are_close_to_exact(spark, archive, exact_deliveries):
    expected = {}
    for periods in (exact_deliveries.month.dt.strftime("%Y-%m"), "all"):
        for key, group in exact_deliveries.assign(period=periods).groupby(
            ["start_kod", "period"]
        ):
            counts = group.nr.nunique(), len(group.groupby(["stop_kod", "miejsce"]))
            expected[key] = (len(group), pytest.approx(counts, rel=0.05, abs=2))
    actual = rows(QUERIES["approx_monthly_reach"](spark, archive))
    assert {row[:2]: (row[2], row[3:]) for row in actual} == expected


def test_finds_frequent_sites(spark, archive, exact_deliveries):
    counts = exact_deliveries.groupby(["stop_kod", "miejsce"]).size()
    n_total = len(exact_deliveries)
    actual = {
        row[:2]: row[2:]
        for row in rows(QUERIES["approx_busiest_sites"](spark, archive))
    }
    assert set(counts[counts >= 0.002 * n_total].index) <= set(actual)
    assert set(actual) <= set(counts[counts >= 0.001 * n_total].index)
    for site, metrics in actual.items():
        assert metrics == (n_total, pytest.approx(counts[site], abs=0.001 * n_total))


def test_sketches_stay_accurate_at_high_cardinality(many_deliveries):
    all_time_row = rows(estimates.estimate_monthly_distinct_counts(many_deliveries))[-1]
    assert all_time_row[2:] == pytest.approx((300_000, 150_000, 199_002), rel=0.05)
    frequent_sites = dict(
        rows(estimates.estimate_frequent_sites(many_deliveries), "miejsce", "estimate")
    )
    assert frequent_sites == pytest.approx({" a b": 100_000, "c": 1000}, abs=300)


def test_quantile_rank_error_is_within_half_a_percent(spark, archive, exact_trips):
    actual = rows(QUERIES["approx_load_quantiles"](spark, archive))
    assert len(actual) == 6 * exact_trips.month.nunique()
    for month, measure, percentile, n, estimate in actual:
        values = sorted(exact_trips[exact_trips.month == month][measure])
        min_rank = max(1, math.floor(n * (percentile - 0.5) / 100))
        max_rank = min(n, math.ceil(n * (percentile + 0.5) / 100) + 1)
        assert n == len(values)
        assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_audit_sample_has_expected_size_and_is_deterministic(
    spark, archive, trips, exact_trips
):
    sample_df = QUERIES["audit_trip_sample"](spark, archive)
    repartitioned_df = cast_decimals_to_double(trips).repartition(5, "mpal")
    assert rows(sample_df) == rows(sampling.draw_audit_sample(repartitioned_df))
    assert rows(sample_df) != rows(sampling.draw_audit_sample(repartitioned_df, seed=1))
    sample_pdf = sample_df.toPandas()
    stratum_sizes = exact_trips.groupby("report_id").size()
    assert len(sample_pdf.merge(exact_trips).drop_duplicates()) == len(sample_pdf)
    assert (
        sample_pdf.groupby("report_id").size().to_dict()
        == np.ceil(stratum_sizes / 20).to_dict()
    )
    assert sample_pdf.groupby("report_id").weight.sum().to_dict() == pytest.approx(
        stratum_sizes.to_dict()
    )
    assert (sample_pdf.weight * sample_pdf.mpal).sum() == pytest.approx(
        exact_trips.mpal.sum(), rel=0.1
    )


def test_charge_model_outperforms_mean_baseline(spark, archive, exact_deliveries):
    result = QUERIES["delivery_charge_model"](spark, archive).toPandas()
    assert len(result) == len(exact_deliveries.dropna(subset=["mpal", "km", "staw"]))
    assert np.isfinite(result.predicted).all()
    held_out = result[result.held_out]
    train_mean = result[~result.held_out].kwota.mean()
    assert (held_out.kwota - held_out.predicted).abs().mean() < 0.3 * (
        held_out.kwota - train_mean
    ).abs().mean()


def test_zone_model_is_accurate_on_held_out_rows(spark, archive, exact_deliveries):
    result = QUERIES["missing_zone_model"](spark, archive).toPandas()
    assert len(result) == exact_deliveries.km.count()
    assert set(result.predicted_stref) <= set(result[~result.held_out].stref.dropna())
    held_out = result[result.held_out].dropna()
    assert (held_out.stref == held_out.predicted_stref).mean() > 0.98


def test_held_out_labels_do_not_leak_into_predictions(deliveries):
    wrong_labels = {"kwota": lit(1), "stref": lit("X")}
    corrupted_df = deliveries.withColumns(
        {
            name: when(pricing.is_held_out(), value).otherwise(col(name))
            for name, value in wrong_labels.items()
        }
    )
    for predict in (pricing.predicted_charges, pricing.predicted_zones):
        assert rows(predict(corrupted_df).drop(*wrong_labels)) == rows(
            predict(deliveries).drop(*wrong_labels)
        )


def test_forecast_outperforms_constant_baseline(spark, test_data):
    result = QUERIES["vehicle_load_forecast"](
        spark, str(test_data / "sf0.1")
    ).toPandas()
    active = result[result.groupby("plate").actual.transform("sum") > 0]
    squared_errors = (
        active[["forecast", "baseline"]].sub(active.actual, axis=0) ** 2
    ).sum()
    assert (result.forecast >= 0).all()
    assert squared_errors["forecast"] < 0.8 * squared_errors["baseline"]


def test_held_out_month_does_not_leak_into_forecast(trips, exact_trips):
    february = date(2025, 2, 1)
    march = date(2025, 3, 1)
    result = vehicles.forecast_load(trips)
    corrupted_df = trips.withColumn(
        "mpal", when(col("month") == march, 1).otherwise(col("mpal"))
    )
    assert rows(vehicles.forecast_load(corrupted_df).drop("actual")) == rows(
        result.drop("actual")
    )

    february_loads = (
        exact_trips[exact_trips.month == february].groupby("plate").mpal.sum()
    )
    march_daily_loads = (
        exact_trips[exact_trips.month == march]
        .groupby(["plate", "trip_date"])
        .mpal.sum()
    )
    assert rows(result.drop("forecast")) == [
        (
            plate,
            day,
            pytest.approx(march_daily_loads.get((plate, day), 0)),
            pytest.approx(load / 28),
        )
        for plate, load in february_loads.items()
        for day in (march.replace(day=n) for n in range(1, 32))
    ]


def test_segments_explain_most_of_the_variance(spark, archive, exact_trips):
    result = (
        QUERIES["vehicle_usage_segments"](spark, archive)
        .toPandas()
        .sort_values("plate")
    )
    by_plate = exact_trips.groupby("plate")
    expected = [
        by_plate.mpal.mean(),
        by_plate.stops.mean(),
        by_plate.size() / by_plate.trip_date.nunique(),
    ]
    features = result[list(vehicles.USAGE_FEATURES)]
    assert np.allclose(features, np.transpose(expected))

    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(result.segment).transform("mean")
    assert (residuals**2).to_numpy().sum() < 0.5 * (scaled**2).to_numpy().sum()
    assert list(result.groupby("segment").mpal_per_trip.mean().sort_values().index) == [
        0,
        1,
        2,
    ]


def test_plates_with_identical_usage_share_one_segment(trips):
    identical_usage_df = trips.dropDuplicates(["plate"]).withColumns(
        {"mpal": lit(2), "stops": lit(1)}
    )
    assert set(
        rows(vehicles.segment_plates_by_usage(identical_usage_df), "segment")
    ) == {(0,)}
