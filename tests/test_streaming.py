"""Streaming tests for late, duplicate and replayed input, with restarts between batches."""

import os
import time
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest

from haulbook.jobs.uploads import upload_store, read_upload_summaries
from haulbook.jobs.versions import FileVersions
from haulbook.sinks.runs import Run
from haulbook.sources.tables import UPLOADS
from haulbook.streaming import ingest, live_tables
from haulbook.streaming.batches import StreamSetup
from tests.support import (
    NOON,
    crash_after_writing,
    make_csv_text,
    make_delivery_line,
    create_df,
    make_trip_lines,
    rows,
    create_statements_df,
    totals,
    make_upload_row,
)


@pytest.fixture
def setup(tmp_path):
    return StreamSetup(
        *(str(tmp_path / name) for name in ("landing ż", "output", "progress"))
    )


@pytest.fixture
def feed(spark, setup):
    """Return a function that writes input rows, runs a live table and returns the table's rows."""

    def write_and_process(table, data):
        write_landing_file(spark, setup, table.source, data)
        table.start(spark, setup).awaitTermination()
        return rows(table.stored(spark, setup.output).rows())

    return write_and_process


def write_landing_file(spark, setup, source, data):
    """Append one Parquet file to the landing directory.

    Every file after the first is backdated by 60 days to simulate a copy that preserves mtime.
    """
    existing_files = set(Path(setup.landing).glob("*.parquet"))
    create_df(spark, source.schema, data).coalesce(1).write.mode("append").parquet(
        setup.landing
    )
    if existing_files:
        (new_file,) = set(Path(setup.landing).glob("*.parquet")) - existing_files
        backdate_file(new_file, 60)


def backdate_file(path, days):
    os.utime(path, (time.time() - days * 86_400,) * 2)


def save(setup, files, days_ago=0):
    for name, text in files.items():
        path = Path(setup.landing, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
        backdate_file(path, days_ago)


def delete_last_batch_commit(setup):
    last_batch_id = max(
        int(file.name) for file in Path(setup.progress, "commits").glob("[0-9]*")
    )
    for commit_file in Path(setup.progress, "commits").glob(f"*{last_batch_id}*"):
        commit_file.unlink()


def test_late_lines_reassign_replace_and_invalidate_trips(feed):
    table = live_tables.DAILY_TOTALS
    other_report_lines = [
        (2, line_no, line) for line_no, line in enumerate(make_trip_lines("Z", 9))
    ]
    unchanged_row = (2, "Z", "13-04-25", 9, 1, 1)

    initial_lines = [(1, 0, "Nr rej. A"), (1, 1, "Data 13-04-25"), (1, 5, totals(4))]
    assert feed(table, initial_lines + other_report_lines) == [
        (1, "A", "13-04-25", 4, 1, 1),
        unchanged_row,
    ]
    assert feed(table, [(1, 3, "Nr rej. B")]) == [
        (1, "B", "13-04-25", 4, 1, 1),
        unchanged_row,
    ]
    assert feed(table, [(1, 2, totals(4)), *initial_lines]) == [
        (1, "A", "13-04-25", 4, 1, 1),
        unchanged_row,
    ]
    assert feed(table, [(1, 9, totals("broken"))]) == [unchanged_row]


def test_daily_totals_write_does_not_rescan_earlier_lines(spark, setup):
    stored_table = live_tables.DAILY_TOTALS.stored(spark, setup.output)
    stored_table.apply(create_statements_df(spark, {1: make_trip_lines("A", 1)}))
    with patch.object(Run, "write", autospec=True, side_effect=Run.write) as mock_write:
        stored_table.apply(
            create_statements_df(spark, {1: [None, None, None, totals(2)]})
        )
    _, table_name, written_df = mock_write.call_args.args
    assert (table_name, written_df.inputFiles()) == ("rows", [])
    assert rows(stored_table.rows()) == [(1, "A", "13-04-25", 3, 2, 2)]


def test_daily_totals_retain_new_reports_after_nulls_duplicates_and_compaction(
    spark, setup, feed
):
    table = live_tables.DAILY_TOTALS
    initial_lines, new_lines, null_id_lines = (
        [
            (report_id, line_no, line)
            for line_no, line in enumerate(make_trip_lines("A", 4))
        ]
        for report_id in (1, 2, None)
    )
    expected = [(report_id, "A", "13-04-25", 4, 1, 1) for report_id in (1, 2)]
    assert feed(table, initial_lines + null_id_lines) == expected[:1]
    assert (
        feed(
            table, [*new_lines, *new_lines, *null_id_lines, (2, None, None), (1, 7, "")]
        )
        == expected
    )
    assert feed(table, [(3, 0, None)]) == expected
    stored_table = table.stored(spark, setup.output)
    stored_table.compact()
    assert rows(stored_table.rows()) == expected


def test_shipment_register_deduplicates_pages_across_crash_and_replay(
    spark, setup, feed
):
    table = live_tables.SHIPMENT_REGISTER
    page = (
        1,
        1,
        f"{make_delivery_line(7)}\n{make_delivery_line(7)}\n{make_delivery_line(8)}",
        NOON,
    )
    late_page = (2, 4, make_delivery_line(7, kwota=""), NOON - timedelta(days=30))
    rows_before = feed(table, [page, page])
    assert rows_before == [
        (f"{7:015d}", 2, 1, 1, 1, "9,50"),
        (f"{8:015d}", 1, 1, 1, 1, "9,50"),
    ]

    stored_table = table.stored(spark, setup.output)
    with crash_after_writing("rows"):
        feed(table, [late_page, page])
    assert rows(stored_table.rows()) == rows_before
    table.start(spark, setup).awaitTermination()
    rows_after = [(f"{7:015d}", 3, 2, 2, 4, None), rows_before[1]]
    assert rows(stored_table.rows()) == rows_after

    files_before_replay = set(Path(setup.output).rglob("*"))
    delete_last_batch_commit(setup)
    table.start(spark, setup).awaitTermination()
    assert set(Path(setup.output).rglob("*")) == files_before_replay

    stored_table.compact()
    new_checkpoint_config = replace(setup, progress=f"{setup.progress}-new", max_runs=1)
    table.start(spark, new_checkpoint_config).awaitTermination()
    assert [run.replaces_all for run in stored_table.runs.finished()] == [
        True,
        False,
        True,
        False,
        False,
    ]
    assert rows(stored_table.rows()) == rows_after


def test_corrected_upload_retracts_totals_of_superseded_file(feed):
    table = live_tables.LATEST_VEHICLE_TOTALS
    first_batch = [
        make_upload_row(1, make_trip_lines("A", 1) + make_trip_lines("B", 2)),
        make_upload_row(2, make_trip_lines("A", 4), "b.csv"),
    ]
    assert feed(table, first_batch) == [
        ("acme", "A", 2, 2, 5, 2),
        ("acme", "B", 1, 1, 2, 1),
    ]
    second_batch = [
        make_upload_row(3, make_trip_lines("A", 10), minute=5),
        make_upload_row(4, make_trip_lines("A", "broken"), minute=9),
        make_upload_row(5, make_trip_lines("OLD", 1), "b.csv", minute=-5),
        make_upload_row(6, make_trip_lines("A", 1), carrier=None),
    ]
    assert feed(table, second_batch + first_batch) == [("acme", "A", 2, 2, 14, 2)]


def test_outcomes_count_each_upload_once_by_upload_date(feed):
    table = live_tables.UPLOAD_OUTCOMES
    first_batch = [
        make_upload_row(1, make_trip_lines("A", 1)),
        make_upload_row(2, [], None, None, minute=60 * 24 * 40),
    ]
    feed(table, first_batch)
    assert feed(table, [*first_batch, make_upload_row(3, make_trip_lines("A", 1))]) == [
        (date(2025, 4, 1), "ok", 2, 1, 2),
        (date(2025, 5, 11), "no_file", 1, 0, 0),
    ]


def test_ingest_deduplicates_uploads_across_batches(spark, setup):
    valid_upload = make_upload_row(1, make_trip_lines("A", 1))
    invalid_upload = make_upload_row(2, ["no trips"])
    write_landing_file(spark, setup, UPLOADS, [valid_upload, invalid_upload])
    write_landing_file(
        spark,
        setup,
        UPLOADS,
        [invalid_upload, valid_upload, make_upload_row(3, make_trip_lines("A", 3))],
    )
    ingest.ingest_uploads(spark, replace(setup, files_per_batch=1)).awaitTermination()

    store = upload_store(spark, setup.output)
    assert len(store.runs.live()) == 2
    assert rows(read_upload_summaries(store), "upload_id", "mpal") == [(1, 1), (3, 3)]
    assert rows(spark.read.parquet(f"{setup.output}/rejects"), "upload_id") == [(2,)]


def test_every_landed_file_gets_a_status_and_overwrite_replaces_its_bundle(
    spark, setup
):
    valid_csv = make_csv_text(make_trip_lines("A", 1))
    save(
        setup,
        {
            "acme/a 1%.csv": valid_csv,
            "acme/b.csv": "1,5",
            "acme/empty.csv": "",
            "a.txt": valid_csv,
        },
    )
    ingest.ingest_files(spark, setup).awaitTermination()
    save(
        setup,
        dict.fromkeys(["acme/b.csv", "loose.csv", "_old/.deep/_c.csv"], valid_csv),
        days_ago=60,
    )
    ingest.ingest_files(spark, setup).awaitTermination()
    ingest.ingest_files(spark, setup).awaitTermination()

    store = ingest.landed_file_store(spark, setup.output)
    assert len(store.runs.live()) == 2
    assert rows(store.ledger(), "path", "status") == [
        ("_old/.deep/_c.csv", "ok"),
        ("a.txt", "not_csv"),
        ("acme/a 1%.csv", "ok"),
        ("acme/b.csv", "ok"),
        ("acme/empty.csv", "unreadable"),
        ("loose.csv", "ok"),
    ]


def test_only_newer_valid_upload_replaces_workbook(spark, setup):
    first_batch = [
        make_upload_row(1, make_trip_lines("A", 1)),
        make_upload_row(2, make_trip_lines("B", 2), "b.csv"),
    ]
    first_batch.append(make_upload_row(3, make_trip_lines("C", 3), carrier=None))
    second_batch = [
        make_upload_row(4, make_trip_lines("A", 4), minute=5),
        make_upload_row(5, make_trip_lines("A", "broken"), minute=9),
        make_upload_row(6, make_trip_lines("B", 6), "b.csv", minute=-5),
        make_upload_row(7, [], None),
    ]
    for batch in (first_batch, second_batch + first_batch):
        write_landing_file(spark, setup, UPLOADS, batch)
        ingest.deliver_upload_workbooks(spark, setup).awaitTermination()
    files_before_replay = set(Path(setup.output).rglob("*"))
    delete_last_batch_commit(setup)
    ingest.deliver_upload_workbooks(spark, setup).awaitTermination()
    assert set(Path(setup.output).rglob("*")) == files_before_replay

    versions = FileVersions(spark, setup.output)
    versions.compact()
    assert rows(
        versions.rows(), "upload_id", "status", "current_upload_id", "workbook"
    ) == [
        (1, "ok", 4, None),
        (2, "ok", 2, "files/run=1/2/b_processed.xlsx"),
        (3, "ok", 3, "files/run=1/3/2025_04_processed.xlsx"),
        (4, "ok", 4, "files/run=2/4/2025_04_processed.xlsx"),
        (5, "bad_number", 4, None),
        (6, "ok", 2, None),
        (7, "no_file", None, None),
    ]
    assert rows(versions.trips(), "upload_id", "mpal") == [(2, 2), (3, 3), (4, 4)]


def test_overwritten_file_creates_new_version(spark, setup):
    save(
        setup,
        {"acme/may.csv": make_csv_text(make_trip_lines("A", 1)), "acme/empty.csv": ""},
        days_ago=1,
    )
    ingest.deliver_file_workbooks(spark, setup).awaitTermination()
    save(setup, {"acme/may.csv": make_csv_text(make_trip_lines("A", 2))})
    with crash_after_writing("trips"):
        ingest.deliver_file_workbooks(spark, setup).awaitTermination()
    ingest.deliver_file_workbooks(spark, setup).awaitTermination()

    versions = FileVersions(spark, setup.output)
    expected_ledger = [
        ("empty.csv", "unreadable"),
        ("may.csv", "ok"),
        ("may.csv", "ok"),
    ]
    assert rows(versions.rows(), "file_name", "status") == expected_ledger
    assert rows(versions.trips(), "mpal") == [(2,)]
    (workbook_row,) = versions.workbooks().collect()
    assert (workbook_row.carrier, workbook_row.workbook_name) == (
        "acme",
        "may_processed.xlsx",
    )
    assert Path(setup.output, workbook_row.workbook).is_file()
