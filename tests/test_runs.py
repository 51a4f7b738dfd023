"""Tests for live run tracking, compaction, and read and write amplification of incremental loads."""

import pytest

from haulbook.sinks.runs import RunLog
from haulbook.sinks.views import MaterializedView, View
from tests.support import create_df, rows

FACTS_SCHEMA = "key long, amount long"
POSITIVE_SUMS_VIEW = View(
    ("key",),
    FACTS_SCHEMA,
    FACTS_SCHEMA,
    lambda facts_df: facts_df.groupBy("key")
    .sum("amount")
    .toDF(*facts_df.columns)
    .filter("amount > 0"),
)


def test_output_without_runs_is_empty(spark, tmp_path):
    run_log = RunLog(spark, str(tmp_path / "nothing"))
    assert (run_log.live(), run_log.last_name()) == ([], None)
    assert run_log.read("rows", "id long").collect() == []
    with pytest.raises(FileNotFoundError):
        run_log.latest()


def test_live_runs_start_at_last_full_overwrite_and_exclude_failed_runs(
    spark, tmp_path
):
    run_log = RunLog(spark, str(tmp_path))
    for number in range(1, 11):
        with run_log.new_run(replaces_all=number in (2, 9), name=f"load {number}/10."):
            pass
    with pytest.raises(OSError), run_log.new_run(replaces_all=True, name="failed"):
        raise OSError
    (tmp_path / "_runs" / "stray file").touch()
    with run_log.new_run():
        pass
    assert [run.number for run in run_log.live()] == [12, 10, 9]
    assert run_log.last_name() == "load 10/10."


def test_compacting_recent_runs_limits_write_amplification(spark, tmp_path):
    run_log = RunLog(spark, str(tmp_path))
    batches_per_run = {}
    n_rewritten = 0
    for _ in range(100):
        with run_log.new_run() as run:
            batches_per_run[run.number] = 1
        if len(run_log.live()) > 4:
            with (recent_runs := run_log.recent()).new_fold() as compacted_run:
                batches_per_run[compacted_run.number] = sum(
                    batches_per_run[run.number] for run in recent_runs.live()
                )
            n_rewritten += batches_per_run[compacted_run.number]
    assert sum(batches_per_run[run.number] for run in run_log.live()) == 100
    assert len(run_log.live()) <= 4 and n_rewritten < 500


def test_small_batch_scans_only_its_bucket_and_view_reads_skip_facts(spark, tmp_path):
    view = MaterializedView(spark, str(tmp_path), POSITIVE_SUMS_VIEW)
    view.facts_per_bucket = 1000
    view.apply(spark.range(30_000).selectExpr("id AS key", "1 AS amount"))
    batch_df = create_df(spark, FACTS_SCHEMA, [(77, 5)])
    assert len(list(tmp_path.glob("facts/run=1/bucket=*"))) == 32
    assert len(view.facts_of(batch_df).inputFiles()) == 1
    view.apply(batch_df)
    assert rows(view.rows().filter("key IN (77, 78)")) == [(77, 6), (78, 1)]
    assert not any("facts" in file for file in view.rows().inputFiles())


def test_compacted_recent_runs_still_override_older_rows(spark, tmp_path):
    view = MaterializedView(spark, str(tmp_path), POSITIVE_SUMS_VIEW)
    for _ in range(5):
        with pytest.raises(OSError), view.runs.new_run():
            raise OSError
    view.apply(create_df(spark, FACTS_SCHEMA, [(1, 1), (2, 1), (3, 1)]))
    view.compact()
    for batch in ([(1, -1)], [(2, 4)]):
        view.apply(create_df(spark, FACTS_SCHEMA, batch))
    view.compact(only_recent=True)
    assert [(run.first, run.number) for run in view.runs.live()] == [(8, 10), (1, 7)]
    assert rows(view.rows()) == [(2, 5), (3, 1)]
    view.apply(create_df(spark, FACTS_SCHEMA, [(2, 10)]))
    assert rows(view.rows()) == [(2, 15), (3, 1)]
