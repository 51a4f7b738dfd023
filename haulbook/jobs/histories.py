"""Store the trip and delivery histories as tables partitioned by month."""

from __future__ import annotations

from pyspark.sql import DataFrame

from haulbook.sinks.runs import RunLog


def write_history(history: DataFrame, output: str) -> None:
    """Overwrite a trip or delivery history table, partitioned by month.

    Rebalancing coalesces small months into few files and splits a skewed month across tasks.
    Read the table with `read_trip_history` or `read_delivery_history`.
    """
    with RunLog(history.sparkSession, output).new_run(replaces_all=True) as run:
        run.write("history", history.hint("rebalance", "month"), partition_by=["month"])
