"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from haulbook.session import overridden

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder that lasts as long as the
    process. On a cluster no such folder is visible to all executors, so the setting is required.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        sc.setCheckpointDir(configured_dir or _get_temporary_folder(sc.master))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` and truncate its lineage. Use for results read more than once."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, *metrics: Column
) -> tuple[DataFrame, tuple]:
    """Materialize ``df`` and compute the named aggregates ``metrics`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, *metrics))
    return materialized_df, tuple(observation.get.values())


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Use for large results and iterative self-joins.

    A checkpoint inherits its plan's size estimate, which every join multiplies. After a dozen
    iterations it has millions of digits and planning stalls. A table resets it to the actual size.

    Upstream shuffle files are removed immediately rather than at a later garbage collection.
    """
    path = new_scratch_folder(df.sparkSession, "step")
    with overridden(df.sparkSession, {_SHUFFLE_CLEANUP_SETTING: "true"}):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_preserving_partitions(df: DataFrame) -> DataFrame:
    """Materialize a large result, preserving its partitions and removing its shuffle files."""
    with overridden(df.sparkSession, {_SHUFFLE_CLEANUP_SETTING: "true"}):
        # A DataFrame captures the setting at creation, so create a new one with select("*").
        return materialize(df.select("*"))


def _get_temporary_folder(master: str) -> str:
    if master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="haulbook-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name
