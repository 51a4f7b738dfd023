"""Monthly carrier settlement: reconcile billed amounts with deliveries and identify disputes."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from haulbook.functions.numbers import total
from haulbook.operators.joins import shuffle_join
from haulbook.plans.deliveries.charges import find_duplicate_billings
from haulbook.plans.deliveries.details import DELIVERY_KEY
from haulbook.plans.deliveries.tariffs import find_off_tariff_deliveries

DOUBLE_BILLED = "double_billed"
OFF_TARIFF = "off_tariff"
DISPUTED_TYPE = "decimal(38,18)"


def find_disputed_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return double-billed or off-tariff deliveries with the ``reason`` and ``disputed`` amount.

    A duplicate billing is disputed in full, so it takes precedence over an off-tariff finding.
    """

    def build_findings(df: DataFrame, reason: str, amount_col: str) -> DataFrame:
        disputed = col(amount_col).cast(DISPUTED_TYPE).alias("disputed")
        finding = struct("nr", lit(reason).alias("reason"), disputed)
        return df.select(*DELIVERY_KEY, finding.alias(reason))

    duplicates = build_findings(
        find_duplicate_billings(deliveries), DOUBLE_BILLED, "kwota"
    )
    off_tariff = build_findings(
        find_off_tariff_deliveries(deliveries), OFF_TARIFF, "excess"
    )
    joined = shuffle_join(duplicates, off_tariff, DELIVERY_KEY, "full")
    finding = coalesce(DOUBLE_BILLED, OFF_TARIFF)
    return joined.withColumn("finding", finding).select(*DELIVERY_KEY, "finding.*")


def build_monthly_settlement(
    monthly_files: DataFrame,
    trips: DataFrame,
    deliveries: DataFrame,
    disputes: DataFrame,
) -> DataFrame:
    """Return one settlement row per monthly file, including files without trips or deliveries.

    ``gap`` is the trips' ``amount`` minus the deliveries' ``kwota``, or null unless the file has
    both trips and deliveries.
    """
    reason = col("reason")
    disputed = col("disputed")
    aggregates = [
        trips.groupBy("report_id").agg(
            count("*").alias("n_trips"), total("amount").alias("amount")
        ),
        deliveries.groupBy("report_id").agg(
            count("*").alias("n_deliveries"), total("kwota").alias("kwota")
        ),
        disputes.groupBy("report_id").agg(
            count("*").alias("n_disputed"),
            F.sum(when(reason == DOUBLE_BILLED, disputed)).alias("double_kwota"),
            F.sum(when(reason == OFF_TARIFF, disputed)).alias("rate_excess"),
        ),
    ]
    settlement = reduce(
        partial(shuffle_join, on=["report_id"], how="left"), aggregates, monthly_files
    )
    has_trips_and_deliveries = (col("n_trips") > 0) & (col("n_deliveries") > 0)
    return settlement.na.fill(0).select(
        "carrier",
        "month",
        "report_id",
        "n_trips",
        "amount",
        "n_deliveries",
        "kwota",
        when(has_trips_and_deliveries, col("amount") - col("kwota")).alias("gap"),
        "n_disputed",
        "double_kwota",
        "rate_excess",
    )
