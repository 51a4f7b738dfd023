"""Version job output as numbered runs, so failed jobs expose no data and reruns delete none.

    <output>/<table>/run=3/...           data written by run 3
    <output>/_runs/000000003.started     run 3 has reserved its number
    <output>/_runs/000000003.full        run 3 committed and supersedes all earlier runs
    <output>/_runs/000000004.part.NAME   run 4, named NAME, committed and replaces only its keys
    <output>/_runs/000000009.fold.4      run 9 committed and compacts the runs from 4 onward

Readers only see committed runs. Concurrent writes to the same output are not supported.
"""

from __future__ import annotations

import copy
import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise, takewhile
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from haulbook.operators.joins import join_dimension
from haulbook.storage import create_marker, iter_names_descending

_MARKER_PATTERN = re.compile(
    r"(?P<number>\d+)\.(?P<state>started|full|part|fold)\.?(?P<name>.*)"
)


@dataclass(frozen=True)
class Run:
    """A single write attempt to an output, covering run numbers ``first`` through ``number``."""

    number: int
    output: str
    replaces_all: bool
    name: str
    first: int

    def folder(self, table: str) -> str:
        """Return the path of this run's partition of ``table``."""
        return f"{self.output}/{table}/run={self.number}"

    def write(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write this run's partition of ``table`` as Parquet."""
        rows.write.partitionBy(*partition_by).parquet(self.folder(table))

    def write_and_read(self, table: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` and read them back, which is cheaper than recomputing them on reuse."""
        self.write(table, rows)
        return rows.sparkSession.read.schema(rows.schema).parquet(self.folder(table))


class RunLog:
    """Commit log of the runs under one output location, optionally starting at run ``since``."""

    def __init__(self, spark: SparkSession, output: str, since: int = 1):
        self.spark = spark
        self.output = output.rstrip("/")
        self.since = since

    @contextmanager
    def new_run(self, *, replaces_all: bool = False, name: str = "") -> Iterator[Run]:
        """Open the next run and commit it only if the block exits without an exception."""
        yield from self._open("full" if replaces_all else "part", name)

    @contextmanager
    def new_fold(self) -> Iterator[Run]:
        """Open a compaction run that supersedes all `live` runs. Commits like `new_run`."""
        yield from (
            self._open("fold", str(self.since))
            if self.since > 1
            else self._open("full", "")
        )

    def finished(self) -> Iterator[Run]:
        """Yield the committed runs, newest first."""
        for marker in self._markers():
            if marker["state"] != "started":
                yield self._run(
                    int(marker["number"]), marker["state"], unquote(marker["name"])
                )

    def last_name(self) -> str | None:
        """Return the name of the latest committed run that has one, or None."""
        return next((run.name for run in self.finished() if run.name), None)

    def live(self) -> list[Run]:
        """Return the committed runs not superseded by a full or compaction run, newest first."""
        runs = []
        for run in takewhile(lambda run: run.number >= self.since, self.finished()):
            if not runs or run.number < runs[-1].first:
                runs.append(run)
            if run.replaces_all:
                break
        return runs

    def recent(self) -> RunLog:
        """Return a log of the newest live runs, for size-tiered compaction.

        The selection stops before an older run that covers more than twice as many runs as the
        newer ones combined. Compacting only these rewrites each row a logarithmic number of times
        over the lifetime of a stream.
        """
        runs = self.live()
        for newer, older in pairwise(runs[1:]):
            if older.number - older.first + 1 > 2 * (runs[0].number - newer.first + 1):
                return RunLog(self.spark, self.output, newer.first)
        return self

    def latest(self) -> Run:
        """Return the latest committed run, or raise ``FileNotFoundError`` if there is none."""
        run = next(self.finished(), None)
        if run is None:
            raise FileNotFoundError(f"No job has finished writing to {self.output}.")
        return run

    def read(self, table: str, schema: str, *, required: bool = False) -> DataFrame:
        """Read ``table`` across all live runs. If ``required``, raise when no run has committed."""
        if required:
            self.latest()
        return self.read_with_run(table, schema).drop("run")

    def read_with_run(self, table: str, schema: str) -> DataFrame:
        """Like `read`, but include a ``run`` column identifying the run that wrote each row."""
        return self._read(self.live(), table, schema)

    def read_current(
        self, table: str, schema: str, keys: Sequence[str], index: str
    ) -> DataFrame:
        """Read each key's rows of ``table`` from the latest run whose ``index`` table lists it."""
        runs = self.live()
        df = self._read(runs, table, schema)
        if len(runs) > 1:
            index_df = self._read(runs, index, df.select(*keys).schema.toDDL())
            run_bounds = index_df.groupBy(*keys).agg(
                F.min("run").alias("oldest"), F.max("run").alias("newest")
            )
            updated_keys = run_bounds.filter(col("oldest") < col("newest")).drop(
                "oldest"
            )
            is_current = col("newest").isNull() | (col("run") == col("newest"))
            df = (
                join_dimension(df, updated_keys, keys, "left")
                .filter(is_current)
                .select(*df.columns)
            )
        return df.drop("run")

    def _open(self, state: str, label: str) -> Iterator[Run]:
        run_number = 1 + next((int(marker["number"]) for marker in self._markers()), 0)
        self._mark(run_number, "started")
        yield self._run(run_number, state, label)
        self._mark(run_number, state, label)

    def _run(self, run_number: int, state: str, label: str) -> Run:
        if state == "fold":
            return Run(run_number, self.output, False, "", int(label))
        return Run(
            run_number,
            self.output,
            state == "full",
            label,
            1 if state == "full" else run_number,
        )

    def _markers(self) -> Iterator[re.Match]:
        file_names = iter_names_descending(self.spark, f"{self.output}/_runs")
        return filter(None, map(_MARKER_PATTERN.fullmatch, file_names))

    def _mark(self, run_number: int, state: str, label: str = "") -> None:
        parts = filter(None, [f"{run_number:09d}", state, quote(label, safe="")])
        create_marker(self.spark, f"{self.output}/_runs/" + ".".join(parts))

    def _read(self, runs: list[Run], table: str, schema: str) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(f"{schema}, run int")
        reader = reader.option("basePath", f"{self.output}/{table}")
        return reader.parquet(*[run.folder(table) for run in runs])


class Store(ABC):
    """Base class for tables whose rows are stored across the live runs of an output."""

    def __init__(self, spark: SparkSession, output: str):
        self.runs = RunLog(spark, output)

    def compact(self, *, only_recent: bool = False) -> None:
        """Compact the live runs, or only those in `RunLog.recent`, into one that supersedes them."""
        scoped_store = copy.copy(self)
        scoped_store.runs = self.runs.recent() if only_recent else self.runs
        with scoped_store.runs.new_fold() as run:
            scoped_store.rewrite(run)

    @abstractmethod
    def rewrite(self, run: Run) -> None:
        """Write all data that must be retained from the live runs to ``run``."""
