"""Compute monthly carrier settlements from the stored histories, without re-parsing statements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from haulbook.jobs.histories import write_history
from haulbook.operators.joins import Dimension
from haulbook.plans.deliveries.details import (
    load_delivery_history,
    read_delivery_history,
)
from haulbook.plans.deliveries.settlement import (
    DISPUTED_TYPE,
    find_disputed_deliveries,
    build_monthly_settlement,
)
from haulbook.plans.fleet.history import load_trip_history, read_trip_history
from haulbook.sinks.runs import RunLog
from haulbook.sources.saves import get_monthly_files
from haulbook.sources.tables import REPORT_FILES
from haulbook.workspace import materialize

CARRIER_BUCKETS = 64

_DISPUTES_SCHEMA = (
    "report_id long, page_no long, pos long, nr string, reason string, "
    f"disputed {DISPUTED_TYPE}, carrier string, month date, bucket long"
)


def write_monthly_settlements(
    spark: SparkSession,
    archive: str,
    output: str,
    trip_history_path: str | None = None,
    delivery_history_path: str | None = None,
) -> DataFrame:
    """Overwrite the ``settlement`` and ``disputes`` tables and return ``settlement``.

    ``settlement`` is partitioned by month and ``disputes`` by carrier hash bucket. If a history
    path is omitted, that history is first built from the archive and stored under ``output``.
    """
    if not trip_history_path:
        trip_history_path = f"{output}/trip-history"
        write_history(load_trip_history(spark, archive), trip_history_path)
    if not delivery_history_path:
        delivery_history_path = f"{output}/delivery-history"
        write_history(load_delivery_history(spark, archive), delivery_history_path)
    trips = read_trip_history(spark, trip_history_path)
    deliveries = read_delivery_history(spark, delivery_history_path)

    files = get_monthly_files(REPORT_FILES.load(spark, archive))
    files = Dimension(files.select("report_id", "carrier", "month"))
    disputes = materialize(find_disputed_deliveries(deliveries))
    settlement = build_monthly_settlement(files.rows, trips, deliveries, disputes)
    bucket = _bucket(col("carrier"))
    disputes = files.join_to(disputes, ["report_id"]).withColumn("bucket", bucket)
    disputes = disputes.hint("rebalance", "bucket").sortWithinPartitions(
        "bucket", "carrier"
    )
    run_log = RunLog(spark, output)
    with run_log.new_run(replaces_all=True) as run:
        run.write(
            "settlement", settlement.hint("rebalance", "month"), partition_by=["month"]
        )
        run.write("disputes", disputes, partition_by=["bucket"])
    return run_log.read("settlement", settlement.schema.toDDL()).select(
        *settlement.columns
    )


def read_carrier_disputes(spark: SparkSession, output: str, carrier: str) -> DataFrame:
    """Read one carrier's disputed deliveries, using partition pruning to scan only its bucket."""
    disputes = RunLog(spark, output).read("disputes", _DISPUTES_SCHEMA, required=True)
    matches_carrier = (col("bucket") == _bucket(lit(carrier))) & (
        col("carrier") == carrier
    )
    return disputes.filter(matches_carrier).drop("bucket")


def _bucket(carrier: Column) -> Column:
    return pmod(xxhash64(carrier), lit(CARRIER_BUCKETS))
