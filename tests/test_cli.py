"""Test the CLI in-process, using the shared test SparkSession."""

from zipfile import ZipFile

import pytest

from haulbook.catalog import QUERIES
from haulbook.cli import main
from tests.support import make_csv_text, make_trip_lines, totals

TWO_DAY_RANGE_ARGS = ("--first-day", "2024-09-01", "--last-day", "2024-09-02")


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_imports_csv_and_exports_workbook(run, tmp_path):
    (tmp_path / "april.csv").write_text(
        make_csv_text([*make_trip_lines("A", 1), "Suma Razem 9", totals(2)])
    )
    assert "run=1" in run("import-csv", tmp_path, tmp_path / "tables")
    run(
        "workbooks",
        tmp_path / "tables/lines/run=1",
        tmp_path / "out",
        "--fix",
        "strict-markers",
    )
    (path,) = (tmp_path / "out/files/run=1").iterdir()
    with ZipFile(path) as workbook:
        summary_xml = workbook.read("xl/worksheets/sheet1.xml").decode()
    assert "<v>3</v>" in summary_xml
    assert "Suma" not in summary_xml


def test_convert_handles_file_without_header(run, tmp_path):
    (tmp_path / "april.csv").write_text(
        "".join(f'"{line}"\n' for line in make_trip_lines("A", 1))
    )
    run("convert", tmp_path, tmp_path / "out", "--keep-first-record")
    assert [path.name for path in (tmp_path / "out/files/run=1").iterdir()] == [
        "april.xlsx"
    ]


def test_convert_wide_names_output_after_source_file(run, tmp_path):
    records = [
        "," * 14,
        *(f'"{line}",x' for line in make_trip_lines("A", 1, "2024-09-02")),
    ]
    (tmp_path / "wrzesień.csv").write_text("\n".join(records))
    run("convert-wide", tmp_path, tmp_path / "out", *TWO_DAY_RANGE_ARGS)
    assert [path.name for path in (tmp_path / "out/files/run=1").iterdir()] == [
        "wrzesień.xlsx"
    ]


def test_query_reads_stored_history(run, test_data, tmp_path):
    run("trip-history", test_data / "sf0.001", tmp_path)
    assert "2024-" in run(
        "query", "fleet_rollup", tmp_path / "no archive", "--history", tmp_path
    )


@pytest.mark.parametrize(
    "command, table, options, written",
    [
        (
            "convert-uploads",
            "report_uploads",
            ("--fix", "skip-bad-trips"),
            "*/*_processed.xlsx",
        ),
        ("wide-workbooks", "wide_lines", TWO_DAY_RANGE_ARGS, "*.xlsx"),
        ("wide-sheets", "wide_lines", TWO_DAY_RANGE_ARGS, "*.stops.csv"),
    ],
)
def test_export_writes_output_files(
    run, test_data, tmp_path, command, table, options, written
):
    run(command, test_data / f"sf0.001/{table}.parquet", tmp_path, *options)
    assert any((tmp_path / "files/run=1").glob(written))


def test_reads_back_job_output(run, test_data, tmp_path):
    lines_path = test_data / "sf0.001/wide_lines.parquet"
    run("wide-bundles", lines_path, tmp_path, *TWO_DAY_RANGE_ARGS)
    assert "n_vehicles" in run("read", "bundles", tmp_path, "--table", "ledger")


def test_lists_queries_and_saves_results(spark, run, archive, tmp_path):
    assert len(run("list").splitlines()) == len(QUERIES)
    run("query", "list_report_files", archive, "--save", tmp_path / "files")
    saved_df = spark.read.parquet(str(tmp_path / "files"))
    assert saved_df.count() == QUERIES["list_report_files"](spark, archive).count()
