"""Tests for batch job outputs, including reruns and recovery from interrupted runs."""

import csv
import io
from datetime import date, timedelta
from pathlib import Path
from xml.etree import ElementTree
from zipfile import ZipFile

import pytest
from pyspark.sql.functions import col

from haulbook.jobs import (
    backfill,
    bundles,
    corrections,
    exports,
    folders,
    histories,
    resaves,
)
from haulbook.jobs.conversions import (
    convert_folder,
    convert_uploads,
    convert_wide_uploads,
)
from haulbook.jobs.uploads import read_upload_summaries, write_upload_bundles
from haulbook.plans.fleet.history import load_trip_history, read_trip_history
from haulbook.plans.reports import grids
from haulbook.plans.reports.bundle import SHEETS
from haulbook.plans.statements.rules import WIDE_RULES
from haulbook.sinks import workbooks
from haulbook.sinks.bundles import BundleStore
from haulbook.sinks.runs import RunLog
from haulbook.sources.tables import PAGES, REPORT_FILES, UPLOADS
from haulbook.sources.workbooks import with_workbook_metrics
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

SPECIAL_CHARS_VEHICLE = 'B,"<&>"\r\n'
TWO_VEHICLE_LINES = [
    *make_trip_lines("A", "12,5"),
    totals("0,5"),
    *make_trip_lines(SPECIAL_CHARS_VEHICLE, 3, "14-04-25"),
]


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out put")


def get_latest_files_folder(spark, output_path):
    return Path(RunLog(spark, output_path).latest().folder("files"))


def collect_mpal_rows(store):
    return rows(
        store.cells().filter("item = 'mpal'"), *store.keys, "reg_number", "value"
    )


def read_worksheet(path, sheet_name):
    with ZipFile(path) as workbook:
        xml = ElementTree.fromstring(
            workbook.read(f"xl/worksheets/sheet{SHEETS.index(sheet_name) + 1}.xml")
        )
    return [
        ["".join(cell.itertext()) for cell in row] for row in xml.findall(".//{*}row")
    ]


def test_rerun_overwrites_only_reports_in_its_input(spark, output):
    first_batch = {
        1: make_trip_lines("A", 1),
        2: make_trip_lines("B", 2),
        3: make_trip_lines("C", 3),
        4: ["nothing"],
    }
    bundles.write_bundles(create_statements_df(spark, first_batch), output)
    second_batch = {
        2: make_trip_lines("X", 9),
        3: make_trip_lines("C", "?"),
        4: make_trip_lines("D", 4),
    }
    store = bundles.write_bundles(create_statements_df(spark, second_batch), output)

    def collect_store_contents():
        assert rows(
            store.trips(), "report_id", "reg_number", "mpal"
        ) == collect_mpal_rows(store)
        return collect_mpal_rows(store), rows(store.rejects(), "report_id", "reason")

    expected = [(1, "A", 1), (2, "X", 9), (4, "D", 4)], [(3, "bad_number")]
    assert collect_store_contents() == expected
    store.compact()
    assert len(store.runs.live()) == 1
    assert collect_store_contents() == expected


def test_single_report_is_read_from_its_bucket(spark, output, monkeypatch):
    monkeypatch.setattr(BundleStore, "trips_per_bucket", 10)
    reports = {key: make_trip_lines("A", key) for key in range(30)}
    store = bundles.write_bundles(create_statements_df(spark, reports), output)
    assert (
        len(list(Path(output).glob("sheets/run=1/sheet=mpal/buckets=4/bucket=*"))) == 4
    )
    assert rows(store.cells_of(7)) == rows(store.cells().filter("report_id = 7"))
    assert {sheet for (sheet,) in rows(store.cells_of(7), "sheet")} == set(SHEETS)


def test_backfill_resumes_after_crash_and_is_noop_once_complete(spark, output):
    lines_df = create_statements_df(
        spark, {key: make_trip_lines("A", key) for key in range(1, 7)}
    )
    store = backfill.backfill(lines_df, output, slices=3, stop_after=1)
    with crash_after_writing("sheets"):
        backfill.backfill(lines_df, output)
    assert collect_mpal_rows(store) == [(1, "A", 1), (2, "A", 2)]

    backfill.backfill(lines_df, output, slices=1)
    expected = [(key, "ok", 3, 1, key, 1 if key <= 2 else 2) for key in range(1, 7)]
    assert rows(backfill.recompute_ledger_totals(store)) == expected

    files_before = set(Path(output).rglob("*"))
    backfill.backfill(lines_df, output)
    assert set(Path(output).rglob("*")) == files_before


def test_upload_failures_are_isolated_and_file_names_are_not_used_as_paths(
    spark, tmp_path, output
):
    data = [
        make_upload_row(1, make_trip_lines("A", 1), "../../escape.csv"),
        make_upload_row(2, make_trip_lines("A", 2), "a.txt"),
        (3, None, "b.csv", NOON, "title\nRazem 1,5"),
    ]
    store = write_upload_bundles(create_df(spark, UPLOADS.schema, data * 2), output)
    assert rows(read_upload_summaries(store)) == [(1, "A", "../../escape.csv", 1, 1)]
    rejects = rows(store.rejects(), "upload_id", "status", "reason")
    assert rejects == [(2, "not_csv", "not_csv"), (3, "unreadable", "too_many_fields")]
    assert list(tmp_path.iterdir()) == [Path(output)]


def test_process_folder_writes_sorted_summaries_and_records_rejects(
    spark, tmp_path, output
):
    data = [
        make_upload_row(1, make_trip_lines("Z", "1,5") + make_trip_lines("A", 2)),
        make_upload_row(2, make_trip_lines("OLD", 1), minute=-1),
        make_upload_row(3, make_trip_lines("A", 7), carrier="../x"),
        (4, "acme", "2025_05.csv", NOON, None),
        make_upload_row(5, make_trip_lines("LONG", 1), carrier="ż" * 300),
    ]
    uploads_df = create_df(spark, UPLOADS.schema, data)
    input_folder = str(tmp_path / "in")
    folder_by_carrier = dict(
        folders.place_monthly_uploads(uploads_df, input_folder).collect()
    )
    store = folders.process_folder(spark, input_folder, output)
    assert (
        "LONG"
        in (
            get_latest_files_folder(spark, output)
            / folder_by_carrier["ż" * 300]
            / "2025_04.csv"
        ).read_text()
    )
    summary_path = get_latest_files_folder(spark, output) / "acme" / "2025_04.csv"
    assert summary_path.read_text() == "reg_number,mpal,stops\nA,2,1\nZ,1.5,1\n"
    assert rows(store.rejects(), "report_name", "reason") == [("2025_05", "no_header")]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["in", "out put"]
    with pytest.raises(FileExistsError):
        folders.place_monthly_uploads(uploads_df, input_folder)


def test_write_corrected_trips_quarantines_invalid_lines(spark, output):
    lines = [
        totals(1),
        "Nr rej. a 1",
        totals(2),
        "Data 03-04-25",
        totals("?"),
        totals(3),
        "Razem",
    ]
    trips_df, quarantine_df = corrections.write_corrected_trips(
        create_statements_df(spark, {1: lines}), output
    )
    assert rows(trips_df) == [(1, 5, "A1", date(2025, 4, 3), 3, 1)]
    reasons = [reason for _, reason in rows(quarantine_df, "line_no", "reason")]
    assert reasons == ["no_vehicle", "no_date", "bad_number", "short"]


def test_delivery_export_is_ordered_and_overwritten_on_rerun(spark, output):
    pages = [
        (1, n, f"{make_delivery_line(2 * n)}\n{make_delivery_line(2 * n + 1)}\n", NOON)
        for n in range(12, 0, -1)
    ]
    exports.export_deliveries(
        create_df(spark, PAGES.schema, [(2, 1, make_delivery_line(1), NOON)]), output
    )
    manifest = exports.export_deliveries(
        create_df(spark, PAGES.schema, pages * 2), output, 11
    )

    files = sorted(get_latest_files_folder(spark, output).iterdir())
    assert [file.name for file in files] == ["1_0000000000.csv", "1_0000000001.csv"]
    assert rows(manifest) == [(file.name, file.stat().st_size) for file in files]
    records = [
        row for f in files for row in csv.DictReader(f.read_text("utf-8").splitlines())
    ]
    assert [record["nr"] for record in records] == [f"{nr:015d}" for nr in range(2, 26)]
    assert (records[0]["mpal"], records[0]["stop_miasto"]) == ("2,5", "Łódź")
    assert exports.read_exported_deliveries(spark, output).count() == 24


def test_export_sheets_writes_standard_csv(spark, output, monkeypatch):
    monkeypatch.setattr(grids, "CELLS_PER_FRAGMENT", 2)
    exports.export_sheets(
        create_statements_df(spark, {1: TWO_VEHICLE_LINES, 2: make_trip_lines("C", 1)}),
        output,
    )

    def read_sheet_csv(name):
        with (get_latest_files_folder(spark, output) / f"1.{name}.csv").open(
            newline=""
        ) as file:
            return list(csv.reader(file))

    assert read_sheet_csv("mpal") == [
        ["date", "A", SPECIAL_CHARS_VEHICLE],
        ["13-04-25", "13", "0"],
        ["14-04-25", "0", "3"],
    ]
    assert read_sheet_csv("mpal-perday") == [
        ["reg_number", "date", "mpal_1", "mpal_2"],
        ["A", "13-04-25", "12.5", "0.5"],
        [SPECIAL_CHARS_VEHICLE, "14-04-25", "3", ""],
    ]


def test_workbook_has_five_sheets_and_color_coded_counts(spark, output, monkeypatch):
    monkeypatch.setattr(exports, "MAX_COLUMNS", 4)
    too_wide_lines = [line for n in range(4) for line in make_trip_lines(f"V{n}", n)]
    sizes_df = exports.export_workbooks(
        create_statements_df(spark, {1: TWO_VEHICLE_LINES, 2: too_wide_lines}), output
    )
    assert rows(sizes_df, "report_id", "written") == [(1, True)] * 5 + [(2, False)] * 5

    (path,) = get_latest_files_folder(spark, output).iterdir()
    with ZipFile(path) as workbook:
        parts = {
            name: ElementTree.fromstring(workbook.read(name))
            for name in workbook.namelist()
        }
    sheets = parts["xl/workbook.xml"].findall(".//{*}sheet")
    assert tuple(sheet.get("name") for sheet in sheets) == SHEETS
    assert all(
        f"xl/{rel.get('Target')}" in parts
        for rel in parts["xl/_rels/workbook.xml.rels"]
    )

    def parse_cell(cell):
        if cell.get("t"):
            return cell.findtext(".//{*}t")
        styles = parts["xl/styles.xml"]
        fill_id = int(styles.find("{*}cellXfs")[int(cell.get("s"))].get("fillId"))
        color = styles.find("{*}fills")[fill_id].find(".//{*}fgColor").get("rgb")
        return float(cell.findtext("{*}v")), color

    trip_count_rows = parts["xl/worksheets/sheet5.xml"].findall(".//{*}row")
    assert [[parse_cell(cell) for cell in row] for row in trip_count_rows] == [
        ["reg_number", "13-04-25", "14-04-25"],
        ["A", (2, "FF008000"), (0, "FFFFA500")],
        [
            SPECIAL_CHARS_VEHICLE.replace("\r", "_x000D_"),
            (0, "FFFFA500"),
            (1, "FFFF0000"),
        ],
    ]


def test_workbook_stops_sheet_covers_exactly_the_calendar_range(spark, output):
    lines_df = create_statements_df(
        spark,
        {
            1: make_trip_lines("B", 1, "2024-09-02")
            + make_trip_lines("A", 2, "2024-10-01")
        },
    )
    exports.export_workbooks(
        lines_df, output, WIDE_RULES, (date(2024, 9, 1), date(2024, 9, 2))
    )
    workbook_path = get_latest_files_folder(spark, output) / "1.xlsx"
    expected = [["date", "A", "B"], ["45536", "0", "0"], ["45537", "0", "1"]]
    assert read_worksheet(workbook_path, "stops") == expected
    with ZipFile(workbook_path) as workbook:
        styles = ElementTree.fromstring(workbook.read("xl/styles.xml"))
        date_cell = ElementTree.fromstring(workbook.read("xl/worksheets/sheet4.xml"))[
            0
        ][1][0]
    format_id = styles.find("{*}cellXfs")[int(date_cell.get("s"))].get("numFmtId")
    assert (
        styles.find(f".//{{*}}numFmt[@numFmtId='{format_id}']").get("formatCode")
        == "yyyy-mm-dd"
    )
    assert read_worksheet(workbook_path, "mpal")[1:] == [
        ["2024-09-02", "0", "1"],
        ["2024-10-01", "2", "0"],
    ]


def test_convert_uploads_writes_each_workbook_with_sanitised_name(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(exports, "MAX_ROWS", 2)
    data = [
        make_upload_row(1, make_trip_lines("A", 1), "../kwiecień 100%.csv"),
        make_upload_row(2, make_trip_lines("B", 2), "../kwiecień 100%.csv"),
        make_upload_row(3, make_trip_lines("C", "?")),
        make_upload_row(4, TWO_VEHICLE_LINES),
        make_upload_row(5, make_trip_lines("A", 1), "ż" * 150 + ".csv"),
        make_upload_row(6, make_trip_lines("A", 1), "n" * 241 + ".csv"),
    ]
    ledger_df = convert_uploads(create_df(spark, UPLOADS.schema, data * 2), output)
    name = "___kwiecien_100__processed.xlsx"
    assert rows(ledger_df, "upload_id", "status", "workbook") == [
        (1, "ok", f"files/run=1/1/{name}"),
        (2, "ok", f"files/run=1/2/{name}"),
        (3, "bad_number", None),
        (4, "too_large", None),
        (5, "ok", f"files/run=1/5/{'z' * 150}_processed.xlsx"),
        (6, "bad_name", None),
    ]
    assert read_worksheet(
        get_latest_files_folder(spark, output) / "2" / name, "mpal_stop"
    )[1:] == [["B", "2", "1"]]
    assert len(list(tmp_path.rglob("*.xlsx"))) == 3


def test_convert_wide_uploads_upserts_workbooks_by_upload_id(spark, output):
    def make_wide_upload_row(upload_id, lines, suffix=""):
        records = ["," * 14, *(f'"{line}",Razem 9{suffix}' for line in lines)]
        return upload_id, None, "../a.csv", NOON, "\n".join(records)

    def convert(*data):
        calendar = date(2024, 9, 1), date(2024, 9, 30)
        return convert_wide_uploads(
            create_df(spark, UPLOADS.schema, data), output, calendar
        )

    trips = make_trip_lines("A", "1,5", "2024-09-02") + make_trip_lines(
        "B", 2, "2024-10-02"
    )
    convert(
        make_wide_upload_row(1, trips),
        make_wide_upload_row(2, trips),
        make_wide_upload_row(3, trips, "," * 14),
        make_upload_row(4, trips),
    )
    ledger_df = with_workbook_metrics(
        convert(make_wide_upload_row(2, trips[3:])), output
    )
    assert rows(
        ledger_df,
        "upload_id",
        "status",
        "workbook",
        "n_trips",
        "mpal",
        "calendar_stops",
    ) == [
        (1, "ok", "files/run=1/1/___a.xlsx", 2, 3.5, 1),
        (2, "ok", "files/run=2/2/___a.xlsx", 1, 2, 0),
        (3, "unreadable", None, None, None, None),
    ]
    assert rows(spark.read.parquet(f"{output}/rejects"), "upload_id") == [(3,)]


def test_workbook_zip_version_is_independent_of_size():
    def get_zip_version(n_megabytes):
        buffer = io.BytesIO()
        workbooks._zip_workbook(buffer, [(1, b"<c/>" * (1 << 18))] * n_megabytes)
        with ZipFile(buffer) as workbook:
            assert workbook.testzip() is None
            return workbook.getinfo(workbooks.SHEET_PART.format(1)).extract_version

    assert get_zip_version(1) == get_zip_version(63) == get_zip_version(65)


def test_convert_folder_writes_one_workbook_per_valid_statement(
    spark, tmp_path, output
):
    texts = {
        "_a.b.csv": make_csv_text(make_trip_lines("A", "1,5")),
        "cut.csv": 'title\n"',
        "notes.txt": "",
    }
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    ledger_df = convert_folder(spark, str(tmp_path), output)
    expected = [
        ("_a.b.csv", None, "files/run=1/_a.b.xlsx"),
        ("cut.csv", "bad_quoting", None),
    ]
    assert rows(ledger_df, "file_name", "reason", "workbook") == expected
    (workbook_path,) = get_latest_files_folder(spark, output).iterdir()
    assert read_worksheet(workbook_path, "mpal_stop") == [
        ["reg_number", "mpal", "stops"],
        ["A", "1.5", "1"],
    ]


def test_history_is_partitioned_by_month_and_fully_overwritten(
    spark, awkward_archive, output
):
    histories.write_history(load_trip_history(spark, awkward_archive), output)
    assert Path(output, "history/run=1/month=2024-09-01").is_dir()
    stored_df = read_trip_history(spark, output)
    september_df = stored_df.filter(col("month") == date(2024, 9, 1))
    histories.write_history(september_df, output)
    assert (
        rows(read_trip_history(spark, output)) == rows(september_df) != rows(stored_df)
    )


def test_apply_saves_keeps_latest_valid_save_regardless_of_batch_order(spark, output):
    reports = {
        1: make_trip_lines("A", 1) + make_trip_lines("GONE", 2),
        2: make_trip_lines("A", 5),
        3: make_trip_lines("A", "broken"),
        4: make_trip_lines("OLDEST", 9),
        5: make_trip_lines("OTHER", 7),
    }
    day_offsets = {4: 0, 1: 1, 2: 1, 3: 2, 5: 0}
    for batch in ([1, 5], [2], [3, 4, 2]):
        saves = [
            (n, "acme", "b" if n == 5 else "a", NOON + timedelta(day_offsets[n]))
            for n in batch
        ]
        summary = resaves.apply_saves(
            create_df(spark, REPORT_FILES.schema, saves),
            create_statements_df(spark, reports),
            output,
        )
    expected = [("acme", "a", "A", 2, 5, 1, 3), ("acme", "b", "OTHER", 5, 7, 1, 1)]
    assert rows(summary.rows()) == expected
