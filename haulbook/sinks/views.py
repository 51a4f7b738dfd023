"""Incrementally maintained result tables that tolerate late and duplicate input."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, shiftright, xxhash64
from pyspark.sql.types import StructType

from haulbook.operators.joins import Dimension, join_dimension
from haulbook.sinks.runs import Run, Store
from haulbook.storage import iter_names_descending
from haulbook.workspace import materialize_with_metrics

# Up to this many affected groups are pushed down as a scan filter to enable file skipping.
MAX_PUSHDOWN_GROUPS = 100
MAX_BUCKET_BITS = 16


@dataclass(frozen=True)
class View:
    """Defines how result rows are derived from facts, the minimal state stored for each load.

    Attributes:
        group: Grouping key columns, present in both facts and rows. A group's rows depend only
            on its own facts.
        derive: Computes the rows for a set of groups from all of their facts. It must ignore
            duplicate facts.
        large_groups: Whether each group has many facts and rows. If so, writing a tombstone for
            every group in a load is cheaper than rereading stored facts to find the new groups.
    """

    group: tuple[str, ...]
    fact_schema: str
    row_schema: str
    derive: Callable[[DataFrame], DataFrame]
    large_groups: bool = False


class MaterializedView(Store):
    """A `View` persisted at an output location.

    Each load appends its facts and recomputes only the affected groups. The result is therefore
    independent of how the input is split into loads and of the order in which they arrive.

    Each run hash-buckets its facts by group key, scaling the bucket count with the number of
    facts, and a load reads only the buckets for its own groups. Alongside its rows, a run writes
    tombstones (``is_note``) for groups that already had rows, so readers can identify the current
    rows without scanning facts. A tombstone for a new group has no effect.
    """

    facts_per_bucket = 2_000_000

    def __init__(self, spark: SparkSession, output: str, view: View):
        super().__init__(spark, output)
        self.view = view

    def apply(self, facts: DataFrame, name: str = "") -> None:
        """Atomically merge one load's facts into the view."""
        with self.runs.new_run(name=name) as run:
            self.write(run, facts)

    def write(self, run: Run, facts: DataFrame) -> None:
        """Merge facts like `apply`, but within an already open run."""
        facts = self._write_facts(run, _cast_to_schema(facts, self.view.fact_schema))
        if self.view.large_groups and self.runs.live():
            affected_groups = Dimension(self._groups_in(facts))
            existing_facts = self.facts_of(affected_groups)
            replaced = affected_groups.rows
        else:
            existing_facts = self.facts_of(facts)
            replaced = self._groups_in(existing_facts)
        self._write_rows(
            run, self.view.derive(facts.unionByName(existing_facts)), replaced
        )

    def rows(self) -> DataFrame:
        """Return the current rows of the view."""
        keys = self.view.group
        stored = self._rows_and_notes()
        rows = stored.filter(~col("is_note"))
        if len(self.runs.live()) > 1:
            latest = (
                stored.filter("is_note")
                .groupBy(*keys)
                .agg(F.max("run").alias("newest"))
            )
            rows = join_dimension(rows, latest, keys, "left").filter(
                "run >= coalesce(newest, run)"
            )
        return _cast_to_schema(rows, self.view.row_schema)

    def facts_of(self, groups: DataFrame | Dimension) -> DataFrame:
        """Return the stored facts for ``groups``. A `Dimension` must already have unique keys."""
        spark, keys = self.runs.spark, self.view.group
        buckets = {
            f"{run.folder('facts')}/{name}": int(name.removeprefix("bucket="))
            for run in self.runs.live()
            for name in iter_names_descending(spark, run.folder("facts"))
            if name.startswith("bucket=")
        }
        if not buckets:
            return spark.createDataFrame([], self.view.fact_schema).limit(0)
        affected = (
            groups
            if isinstance(groups, Dimension)
            else Dimension(self._groups_in(groups))
        )
        if bits := max(buckets.values()).bit_length() - 1:
            leaf_buckets = affected.rows.select(self._bucket(bits)).distinct().collect()
            required = {
                bucket >> shift
                for (bucket,) in leaf_buckets
                for shift in range(bits + 1)
            }
            buckets = {
                folder: bucket
                for folder, bucket in buckets.items()
                if bucket in required
            }
        stored = spark.read.schema(self.view.fact_schema).parquet(*buckets)
        if affected.n_rows <= MAX_PUSHDOWN_GROUPS:
            stored = stored.filter(
                col(keys[0]).isin([row[0] for row in affected.rows.collect()])
            )
        return affected.join_to(stored, keys, "semi")

    def rewrite(self, run: Run) -> None:
        """Write the deduplicated facts and the current rows into ``run``."""
        facts = self.runs.read("facts", self.view.fact_schema).drop("bucket")
        self._write_facts(run, facts.distinct())
        tombstones = self._rows_and_notes().filter(
            col("is_note") & lit(not run.replaces_all)
        )
        self._write_rows(run, self.rows(), replaced=self._groups_in(tombstones))

    def _groups_in(self, df: DataFrame) -> DataFrame:
        return df.select(*self.view.group).distinct()

    def _bucket(self, bits: int) -> Column:
        """Return the bucket id: a 1 bit, then the hash prefix. Halving gives the parent bucket."""
        key_hash = pmod(xxhash64(*self.view.group), lit(1 << MAX_BUCKET_BITS))
        return shiftright(key_hash + (1 << MAX_BUCKET_BITS), MAX_BUCKET_BITS - bits)

    def _write_facts(self, run: Run, facts: DataFrame) -> DataFrame:
        facts, (n_facts,) = materialize_with_metrics(facts, count("*").alias("n_facts"))
        bits = min((n_facts // self.facts_per_bucket).bit_length(), MAX_BUCKET_BITS)
        bucketed = facts.withColumn("bucket", self._bucket(bits))
        if bits:
            bucketed = bucketed.hint("rebalance", "bucket")
        run.write(
            "facts",
            bucketed.sortWithinPartitions("bucket", *self.view.group),
            ["bucket"],
        )
        return facts

    def _write_rows(self, run: Run, rows: DataFrame, replaced: DataFrame) -> None:
        rows = _cast_to_schema(rows, self.view.row_schema).withColumn(
            "is_note", lit(False)
        )
        tombstones = replaced.withColumn("is_note", lit(True))
        run.write("rows", rows.unionByName(tombstones, allowMissingColumns=True))

    def _rows_and_notes(self) -> DataFrame:
        return self.runs.read_with_run(
            "rows", f"{self.view.row_schema}, is_note boolean"
        )


def _cast_to_schema(df: DataFrame, schema: str) -> DataFrame:
    fields = StructType.fromDDL(schema)
    return df.select(*[col(field.name).cast(field.dataType) for field in fields])
