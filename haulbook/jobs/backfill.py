"""Backfill an archive's bundles in resumable slices, so that an interruption loses little work."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile_approx, when

from haulbook.functions.numbers import total
from haulbook.operators.joins import Dimension, shuffle_join
from haulbook.plans.reports.bundle import CHECK_SHEET, LOAD_SHEET, build_bundle
from haulbook.plans.statements.trips import marker_lines
from haulbook.sinks.bundles import BundleStore
from haulbook.workspace import materialize

DEFAULT_SLICES = 8


def backfill_store(spark: SparkSession, output: str) -> BundleStore:
    """Return the store that `backfill` writes. ``run_no`` counts attempts that committed a slice."""
    return BundleStore(spark, output, detail_schema="n_lines long, run_no int")


def backfill(
    lines_df: DataFrame,
    output: str,
    slices: int = DEFAULT_SLICES,
    stop_after: int | None = None,
) -> BundleStore:
    """Write bundles for the reports that are not yet in the ledger.

    Pending reports are split into ``slices`` id ranges. Each slice's sheets and ledger rows are
    committed atomically, so partial output from an interrupted slice is never read.
    ``stop_after`` limits the number of slices processed, for example to fit a maintenance window.
    """
    store = backfill_store(lines_df.sparkSession, output)
    run_no = 1 + len({run.name for run in store.runs.finished() if run.name})
    reports_df = lines_df.groupBy("report_id").agg(count("*").alias("n_lines"))
    pending_df = materialize(
        shuffle_join(reports_df, store.stored_keys(), ["report_id"], "anti")
    )

    for slice_filter in _build_id_range_filters(pending_df, slices)[:stop_after]:
        slice_reports_df = pending_df.filter(slice_filter)
        marker_lines_df = marker_lines(lines_df.filter(slice_filter))
        if run_no > 1:
            marker_lines_df = Dimension(slice_reports_df, stored=True).join_to(
                marker_lines_df, ["report_id"], "semi"
            )
        bundle = build_bundle(
            marker_lines_df, roster=slice_reports_df.withColumn("run_no", lit(run_no))
        )
        store.add(bundle, name=f"start-{run_no}")
    return store


def recompute_ledger_totals(store: BundleStore) -> DataFrame:
    """Return the ledger with each report's trip count and load recomputed from its stored sheets."""
    sheet, value = col("sheet"), col("value")
    totals_df = (
        store.cells()
        .filter(sheet.isin(CHECK_SHEET, LOAD_SHEET))
        .groupBy("report_id")
        .agg(
            F.sum(when(sheet == CHECK_SHEET, value.cast("long"))).alias("n_trips"),
            total(when(sheet == LOAD_SHEET, value)).alias("mpal"),
        )
    )
    ledger_df = shuffle_join(
        store.ledger().drop("n_trips", "mpal"), totals_df, ["report_id"], "left"
    )
    return ledger_df.na.fill(0).select(
        "report_id", "status", "n_lines", "n_trips", "mpal", "run_no"
    )


def _build_id_range_filters(reports_df: DataFrame, slices: int) -> list[Column]:
    """Build id range predicates that split the reports about evenly and allow file skipping."""
    report_id = col("report_id")
    quantiles = [i / slices for i in range(slices)]
    quantile_ids, min_id, max_id = reports_df.agg(
        percentile_approx(report_id, quantiles), F.min(report_id), F.max(report_id)
    ).first()
    if min_id is None:
        return []
    upper_bounds = sorted({*quantile_ids[1:], max_id})
    return [
        report_id.between(lower + 1, upper)
        for lower, upper in pairwise([min_id - 1, *upper_bounds])
    ]
