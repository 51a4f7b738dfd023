"""Read numeric cells back from workbooks written by this library to verify the published output."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import BinaryIO
from xml.etree.ElementTree import iterparse
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from haulbook.functions.numbers import TOTAL_TYPE, total
from haulbook.operators.expansion import repartition_for_explode
from haulbook.operators.joins import shuffle_join
from haulbook.plans.reports.bundle import (
    CHECK_SHEET,
    SHEETS,
    STOPS_SHEET,
    SUMMARY_SHEET,
)
from haulbook.sinks.workbooks import SHEET_PART
from haulbook.storage import resolve_arrow_path, qualify_path

_CELL_SCHEMA = pa.schema(
    {"upload_id": "int64", "sheet": "string", "column_no": "int32", "value": "string"}
)
_CELLS_PER_BATCH = 50_000


def with_workbook_metrics(ledger: DataFrame, output: str) -> DataFrame:
    """Replace each upload's metrics with those read from its ``workbook``, or null if absent.

    ``n_vehicles``, ``mpal`` and ``stops`` come from the summary sheet, ``n_trips`` from the check
    sheet and ``calendar_stops`` from the stops sheet.
    """
    paths = repartition_for_explode(
        ledger.select("upload_id", "workbook").na.drop(), "upload_id"
    )
    read_cells = partial(_read_numeric_cells, qualify_path(ledger.sparkSession, output))
    cells = paths.mapInArrow(
        read_cells, "upload_id long, sheet string, column_no int, value string"
    )

    def cell_value(sheet: str, column_no: int | None = None) -> Column:
        in_column = col("column_no") == column_no if column_no else lit(True)
        return when((col("sheet") == sheet) & in_column, col("value").cast(TOTAL_TYPE))

    metrics = cells.groupBy("upload_id").agg(
        count(cell_value(SUMMARY_SHEET, 2)).alias("n_vehicles"),
        F.sum(cell_value(CHECK_SHEET)).cast("long").alias("n_trips"),
        total(cell_value(SUMMARY_SHEET, 2)).alias("mpal"),
        F.sum(cell_value(SUMMARY_SHEET, 3)).cast("long").alias("stops"),
        F.sum(cell_value(STOPS_SHEET)).cast("long").alias("calendar_stops"),
    )
    return shuffle_join(
        ledger.drop(*metrics.columns[1:]), metrics, ["upload_id"], "left"
    )


def _read_numeric_cells(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = resolve_arrow_path(location)

    def iter_cells(upload_id: int, workbook: str) -> Iterator[tuple]:
        with file_system.open_input_file(f"{root}/{workbook}") as file, ZipFile(
            file
        ) as zip_file:
            for sheet in (SUMMARY_SHEET, STOPS_SHEET, CHECK_SHEET):
                with zip_file.open(SHEET_PART.format(SHEETS.index(sheet) + 1)) as part:
                    yield from (
                        (upload_id, sheet, *cell) for cell in _iter_sheet_numbers(part)
                    )

    cells = (
        cell
        for batch in batches
        for row in batch.to_pylist()
        for cell in iter_cells(**row)
    )
    while chunk := list(islice(cells, _CELLS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=_CELL_SCHEMA)


def _iter_sheet_numbers(sheet: BinaryIO) -> Iterator[tuple[int, str]]:
    """Yield ``(column_no, value)`` per numeric cell after the label column, streaming by row."""
    for _, element in iterparse(sheet):
        if element.tag.endswith("}row"):
            cells = enumerate(element[1:], 2)
            yield from (
                (column_no, cell[0].text)
                for column_no, cell in cells
                if not cell.get("t")
            )
            element.clear()
