"""Tests that exported sheets are complete and ordered regardless of range partitioning."""

from pathlib import Path
from xml.etree import ElementTree
from zipfile import ZipFile

import pytest
from pyspark.sql.functions import lit

from haulbook.jobs import exports
from haulbook.operators.fill import BLOCK_ROWS_SETTING
from haulbook.plans.reports import grids
from haulbook.plans.reports.bundle import SHEETS
from haulbook.plans.statements.rules import CORRECTED_RULES
from haulbook.session import overridden
from haulbook.sinks.workbooks import SHEET_PART
from haulbook.sources.tables import LINES
from haulbook.workspace import get_shared_folder
from tests.support import create_df, make_trip_lines, create_statements_df, totals

VEHICLES = "ABCDEFGH"
DAYS = ("13-04-25", "14-04-25")
LONG_LIST = range(11, 18)


@pytest.fixture(params=["5", "8192"], ids=["list over a block", "list within a block"])
def small_ranges(request, spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(grids, "CELLS_PER_FRAGMENT", 3)
    with overridden(spark, {BLOCK_ROWS_SETTING: request.param}):
        yield


@pytest.fixture
def lines(spark):
    """Return synthetic statement lines with null IDs, null text and duplicate rows."""
    fleet_lines = [
        line
        for n, vehicle in enumerate(VEHICLES)
        for line in make_trip_lines(vehicle, n + 1, DAYS[n % 2])
    ]
    fleet_lines += [None, "", "Nr rej. C", f"Data {DAYS[1]}", *map(totals, LONG_LIST)]
    reports = {
        1: fleet_lines,
        2: make_trip_lines("Z", 9),
        3: [None],
        4: make_trip_lines("Y", "broken"),
    }
    base_df = create_statements_df(spark, reports | {None: make_trip_lines("X", 1)})
    return base_df.union(base_df).union(
        create_df(spark, LINES.schema, [(2, None, None)])
    )


def test_csv_sheets_are_concatenated_from_multiple_ranges(
    lines, small_ranges, tmp_path
):
    exports.export_sheets(lines, str(tmp_path))
    files = {
        file.name: file.read_text().splitlines() for file in tmp_path.glob("files/*/*")
    }
    assert set(files) == {
        f"{report_id}.{sheet}.csv" for report_id in (1, 2) for sheet in SHEETS
    }
    assert files["1.mpal.csv"] == [
        "date,A,B,C,D,E,F,G,H",
        "13-04-25,1,0,3,0,5,0,7,0",
        "14-04-25,0,2,98,4,0,6,0,8",
    ]
    assert files["1.stops.csv"][1:] == [
        "2025-04-13,1,0,1,0,1,0,1,0",
        "2025-04-14,0,1,7,1,0,1,0,1",
    ]
    assert (
        files["1.del_rec.csv"][1:]
        == "A,1,0 B,0,1 C,1,7 D,0,1 E,1,0 F,0,1 G,1,0 H,0,1".split()
    )
    assert [line.split(",")[0] for line in files["1.mpal_stop.csv"]] == [
        "reg_number",
        *VEHICLES,
    ]
    assert files["1.mpal-perday.csv"] == [
        "reg_number,date,mpal_1,mpal_2,mpal_3,mpal_4,mpal_5,mpal_6,mpal_7",
        "A,13-04-25,1,,,,,,",
        "B,14-04-25,2,,,,,,",
        "C,13-04-25,3,,,,,,",
        "C,14-04-25,11,12,13,14,15,16,17",
        *[f"{VEHICLES[n]},{DAYS[n % 2]},{n + 1},,,,,," for n in range(3, 8)],
    ]
    assert files["2.mpal-perday.csv"] == ["reg_number,date,mpal_1", "Z,13-04-25,9"]


def test_worksheets_are_concatenated_from_multiple_ranges(
    lines, small_ranges, tmp_path
):
    exports.export_workbooks(lines, str(tmp_path))
    assert {file.name for file in tmp_path.glob("files/*/*")} == {"1.xlsx", "2.xlsx"}

    def read_sheet(name):
        with ZipFile(tmp_path / "files/run=1/1.xlsx") as workbook:
            xml = ElementTree.fromstring(
                workbook.read(SHEET_PART.format(SHEETS.index(name) + 1))
            )
        return [
            ["".join(cell.itertext()) for cell in row]
            for row in xml.findall(".//{*}row")
        ]

    assert read_sheet("mpal")[:2] == [["date", *VEHICLES], [DAYS[0], *"10305070"]]
    load_lists = [list(map(int, row[2:])) for row in read_sheet("mpal-perday")[1:]]
    assert load_lists == [[1], [2], [3], list(LONG_LIST), [4], [5], [6], [7], [8]]


def test_sheet_is_complete_and_ordered_with_literal_report_id(
    spark, as_if_huge, tmp_path
):
    raw_lines = [line for n in range(40) for line in make_trip_lines(f"V{n:02d}", n)]
    lines = create_statements_df(spark, {0: raw_lines}).withColumn("report_id", lit(7))
    exports.export_sheets(lines, str(tmp_path), CORRECTED_RULES)
    records = (tmp_path / "files/run=1/7.mpal-perday.csv").read_text().splitlines()
    assert records[1:] == [f"V{n:02d},2025-04-13,{n}" for n in range(40)]


def test_rendering_of_large_load_list_is_distributed_across_tasks(spark, tmp_path):
    loads = range(20_000)
    lines = create_statements_df(
        spark, {1: ["Nr rej. A", f"Data {DAYS[0]}", *map(totals, loads)]}
    )
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_spools = set(shared_dir.glob("spools-*/*"))
    exports.export_sheets(lines, str(tmp_path))

    _, record = (tmp_path / "files/run=1/1.mpal-perday.csv").read_text().splitlines()
    assert record.split(",") == ["A", DAYS[0], *map(str, loads)]
    spool_contents = [
        spool.read_text()
        for spool in set(shared_dir.glob("spools-*/*")) - existing_spools
    ]
    assert (
        max(len(text) for text in spool_contents if "mpal_" not in text)
        < len(record) / 3
    )
