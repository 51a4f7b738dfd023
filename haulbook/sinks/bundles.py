"""Storage for report bundles: the five sheet tables, the trips, the ledger and the rejects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from haulbook.plans.reports.bundle import (
    CELL_SCHEMA,
    OK,
    OUTCOME_SCHEMA,
    TRIP_SCHEMA,
    Bundle,
)
from haulbook.sinks.runs import Run, Store


class BundleStore(Store):
    """Reads and writes the report bundles under one output location.

    Writes are upserts by report key: rewriting a report replaces all its previous cells, even if
    the report now fails, and does not affect other reports. Data values are never used in paths.

    Args:
        key_schema: DDL schema of the columns that identify a report.
        detail_schema: DDL schema of additional ledger columns provided by the job.
    """

    trips_per_bucket = 5_000_000

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        key_schema: str = "report_id long",
        detail_schema: str = "",
    ):
        super().__init__(spark, output)
        self.keys = StructType.fromDDL(key_schema).names
        self._cell_schema = f"{key_schema}, {CELL_SCHEMA}"
        self._trip_schema = f"{key_schema}, {TRIP_SCHEMA}"
        self._ledger_schema = ", ".join(
            filter(None, [key_schema, OUTCOME_SCHEMA, detail_schema])
        )

    def add(self, bundle: Bundle, name: str = "") -> None:
        """Atomically upsert the reports listed in the bundle's ledger."""
        with self.runs.new_run(name=name) as run:
            self.write(run, bundle)

    def write(self, run: Run, bundle: Bundle) -> None:
        """Write the bundle's tables to an open run.

        Partitioning by report would create millions of small files. Instead, each sheet is
        hash-bucketed by report key, with the bucket count scaled to the data size, and sorted by
        report within each file. A very large report spans multiple files in its bucket.
        """
        observation = Observation()
        ledger = bundle.ledger.observe(observation, F.sum("n_trips").alias("n_trips"))
        ledger = run.write_and_read("ledger", ledger)
        run.write("rejects", ledger.filter(col("status") != OK))
        trips = bundle.trips.select(*StructType.fromDDL(self._trip_schema).names)
        run.write("trips", trips.sortWithinPartitions(*self.keys, "line_no"))

        n_buckets = 1 + (observation.get["n_trips"] or 0) // self.trips_per_bucket
        cells = bundle.cells.withColumn("buckets", lit(n_buckets))
        cells = cells.withColumn("bucket", _bucket(self.keys))
        if n_buckets > 1:
            cells = cells.hint("rebalance", "sheet", "bucket")
        partition_cols = ["sheet", "buckets", "bucket"]
        run.write(
            "sheets",
            cells.sortWithinPartitions(*partition_cols, *self.keys),
            partition_by=partition_cols,
        )

    def cells(self) -> DataFrame:
        """Return the current cells of all reports. Filtering on ``sheet`` prunes partitions."""
        return self._bucketed_cells().select(
            *StructType.fromDDL(self._cell_schema).names
        )

    def cells_of(self, *key: object) -> DataFrame:
        """Return the current cells of the report with the given key, scanning only its bucket."""
        schema = StructType.fromDDL(self._cell_schema)
        key_literals = [
            lit(value).cast(schema[name].dataType)
            for name, value in zip(self.keys, key, strict=True)
        ]
        cells = self._bucketed_cells().filter(col("bucket") == _bucket(key_literals))
        for name, value in zip(self.keys, key_literals):
            cells = cells.filter(col(name) == value)
        return cells.select(*schema.names)

    def trips(self) -> DataFrame:
        """Return the trips that the current sheets were built from."""
        return self._current("trips", self._trip_schema)

    def ledger(self) -> DataFrame:
        """Return one row per stored report, with its status and metrics."""
        return self._current("ledger", self._ledger_schema)

    def rejects(self) -> DataFrame:
        """Return the rejected reports, which have no sheets, with their status and reason."""
        return self._current("rejects", self._ledger_schema)

    def stored_keys(self) -> DataFrame:
        """Return the keys of the stored reports. The result may contain duplicates."""
        return self.runs.read("ledger", self._ledger_schema).select(*self.keys)

    def rewrite(self, run: Run) -> None:
        """Write the current bundles to ``run``."""
        self.write(run, Bundle(self.trips(), self.cells(), self.ledger()))

    def _bucketed_cells(self) -> DataFrame:
        return self._current("sheets", f"{self._cell_schema}, buckets int, bucket long")

    def _current(self, table: str, schema: str) -> DataFrame:
        return self.runs.read_current(table, schema, self.keys, index="ledger")


def _bucket(key_cols: Sequence[Column | str]) -> Column:
    return pmod(xxhash64(*key_cols), col("buckets"))
