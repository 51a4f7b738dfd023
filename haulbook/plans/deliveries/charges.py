"""Aggregate charges by lane, account and site, and detect duplicate billings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from haulbook.functions.numbers import TOTAL_TYPE, total
from haulbook.operators.joins import join_dimension, shuffle_join
from haulbook.operators.running import (
    exact_median,
    with_row_number,
    with_sorted_running_sums,
)
from haulbook.plans.deliveries.details import DELIVERY_KEY
from haulbook.workspace import materialize

LANE_KEY = ("start_kod", "stop_kod")
SITE_KEY = ("stop_kod", "miejsce")

# A site qualifies for a band if higher-ranked sites total less than this percentage of all charges.
BAND_A_PERCENT = 80
BAND_B_PERCENT = 95


def summarize_lanes(history: DataFrame) -> DataFrame:
    """Compute the volume, cost and median distance of each origin-to-destination lane."""
    sum_cols = ("mpal", "waga_br", "kwota")
    deliveries = materialize(history.select(*LANE_KEY, "carrier", "km", *sum_cols))
    lane_totals = deliveries.groupBy(*LANE_KEY).agg(
        count("*").alias("n_deliveries"),
        count_distinct("carrier").alias("n_carriers"),
        *[total(name).alias(name) for name in sum_cols],
    )
    return shuffle_join(
        lane_totals,
        exact_median(deliveries, LANE_KEY, "km", "median_km"),
        LANE_KEY,
        "left",
    )


def ledger(history: DataFrame) -> DataFrame:
    """Aggregate charges by month, cost centre and account, with each account's running balance."""
    account_key = ("kosztow", "konto")
    postings = (
        history.na.fill("none", account_key)
        .groupBy("month", *account_key)
        .agg(
            count("*").alias("n_deliveries"),
            count_if(col("kwota").isNull()).alias("n_unpriced"),
            _total_charges(),
        )
    )
    running_window = Window.partitionBy(*account_key).orderBy("month")
    return postings.withColumn("balance", F.sum("kwota").over(running_window))


def rank_sites(history: DataFrame) -> DataFrame:
    """Rank sites by descending charges and assign ABC bands by cumulative share."""
    sites = history.groupBy(*SITE_KEY).agg(
        count("*").alias("n_deliveries"), _total_charges()
    )
    kwota = col("kwota")
    ranked = with_sorted_running_sums(
        sites,
        keys=[],
        sort=[kwota.desc(), *SITE_KEY],
        sums={"place": lit(1), "running_kwota": kwota},
        totals={"all_kwota": kwota},
    )
    preceding_total = col("running_kwota") - kwota
    grand_total = col("all_kwota").cast(TOTAL_TYPE)
    band = (
        when(100 * preceding_total < BAND_A_PERCENT * grand_total, "A")
        .when(100 * preceding_total < BAND_B_PERCENT * grand_total, "B")
        .otherwise("C")
    )
    return ranked.select(*sites.columns, "place", "running_kwota", band.alias("band"))


def find_duplicate_billings(history: DataFrame) -> DataFrame:
    """Return each repeat billing of a shipment number, with the report that first billed it."""
    billing_order = ("month", *DELIVERY_KEY)
    billings = materialize(history.select(*billing_order, "carrier", "nr", "kwota"))
    originals = (
        billings.groupBy("nr")
        .agg(
            F.min(struct("month", "report_id", "carrier")).alias("original"),
            count("*").alias("n_billings"),
        )
        .filter(col("n_billings") > 1)
    )
    duplicates = with_row_number(
        join_dimension(billings, originals, ["nr"]), ["nr"], billing_order, "billing_no"
    )
    scope = (
        when(col("report_id") == col("original.report_id"), "same_report")
        .when(col("carrier") == col("original.carrier"), "same_carrier")
        .otherwise("other_carrier")
    )
    return duplicates.filter(col("billing_no") > 1).select(
        *DELIVERY_KEY,
        "nr",
        "kwota",
        "billing_no",
        col("original.report_id").alias("first_report_id"),
        scope.alias("scope"),
    )


def _total_charges() -> Column:
    return coalesce(total("kwota"), lit(0)).alias("kwota")
