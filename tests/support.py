"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulbook.operators.fill import BLOCK_ROWS_SETTING
from haulbook.sinks.runs import Run
from haulbook.sources.csv_files import PIECE_BYTES_SETTING
from haulbook.sources.tables import LINES, PAGES, REPORT_FILES, UPLOADS, WIDE_LINES

TABLES = (LINES, WIDE_LINES, PAGES, REPORT_FILES, UPLOADS)
NOON = datetime(2025, 4, 1, 12)

# Force small inputs through the large-scale code paths: multiple blocks, file splits and salted joins.
LARGE_SCALE_SETTINGS = {
    BLOCK_ROWS_SETTING: "5",
    PIECE_BYTES_SETTING: "97",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Pacific/Auckland",
}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


@contextmanager
def crash_after_writing(table: str) -> Iterator[None]:
    """Make the enclosed job fail after it writes ``table`` but before its run completes."""
    original_write = Run.write

    def write_then_crash(run: Run, name: str, *args, **kwargs) -> None:
        original_write(run, name, *args, **kwargs)
        if name == table:
            raise OSError("staged crash")

    with patch.object(Run, "write", write_then_crash):
        with pytest.raises((OSError, StreamingQueryException), match="staged crash"):
            yield


def create_df(spark: SparkSession, schema: str, data: Iterable[Sequence]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_statements_df(
    spark: SparkSession, reports: Mapping[int, Sequence[str | None]]
) -> DataFrame:
    data = [
        (report_id, line_no, line)
        for report_id, lines in reports.items()
        for line_no, line in enumerate(lines)
    ]
    return create_df(spark, LINES.schema, data)


def totals(mpal: object, stops: object = 1, amount: object = "10,00") -> str:
    return f"Razem {mpal} 0 100 / 120 {stops} {amount} PLN"


def make_trip_lines(
    vehicle: str, mpal: object, trip_date: str = "13-04-25"
) -> list[str]:
    return [f"Nr rej. {vehicle}", f"Data {trip_date}", totals(mpal)]


def make_delivery_line(delivery_no: int, kwota: str = "9,50") -> str:
    return f"11 Kielce 22 Łódź Skład {delivery_no:015d} 2,5 50 B 16 900 / 950 1 {kwota} 7100 620"


def make_csv_text(lines: Sequence[str]) -> str:
    return "".join(
        '"' + line.replace('"', '""') + '"\r\n' for line in ["Zestawienie", *lines]
    )


def make_upload_row(
    upload_id: int,
    lines: Sequence[str],
    file_name: str | None = "2025_04.csv",
    carrier: str | None = "acme",
    minute: int = 0,
) -> tuple:
    return (
        upload_id,
        carrier,
        file_name,
        NOON + timedelta(minutes=minute),
        make_csv_text(lines),
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected), key=lambda row: [(v is not None, v) for v in row]
    )


def run_sql(sql: str, archive: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(f"{archive}/{table.name}.parquet").create_view(
            table.name
        )
    return connection.sql(sql)


def assert_matches_sql(df: DataFrame, sql: str, archive: str) -> int:
    """Assert that the column names, types and rows match the DuckDB result, and return the row count."""
    expected = run_sql(sql, archive)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    actual_rows = _to_row_counter(df.collect())
    expected_rows = _to_row_counter(expected.fetchall())
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, f"extra: {extra[:5]}, missing: {missing[:5]}"
    return actual_rows.total()


def _to_row_counter(data: Iterable[Sequence]) -> Counter:
    def round_if_float(value: object) -> object:
        return float(f"{value:.13g}") if isinstance(value, float) else value

    return Counter(tuple(map(round_if_float, row)) for row in data)
