"""Lay out the five sheets for output, one row per cell, including headers and row labels.

A ``cell`` struct has ``sheet``, a ``row`` sort key, a 1-based ``column_no``, ``text``, ``kind`` and
``color``. Row numbers are not needed: sorting by ``row`` yields the header, then the body in order.

Matrices are sparse. A sentinel cell with null text marks where a run of zeros ends, and the zeros
are only filled in by `render_row_fragments`. Likewise, the empty cells that pad a short load list
are stored as a count, ``blanks_after``.

Cells and their rendered text are much larger than the underlying measures. The measures are
therefore shuffled first, into sheet ranges, and each range is rendered within its partition.
``range_label`` and ``range_no`` define the order of a sheet's ranges.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    array_prepend,
    col,
    collect_list,
    concat,
    explode,
    first,
    floor,
    least,
    lit,
    repeat,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    zip_with,
)

from haulbook.functions.colors import trip_count_color
from haulbook.functions.numbers import plain_number
from haulbook.operators.expansion import explode_range, repartition_for_explode
from haulbook.operators.fill import block_rows
from haulbook.operators.joins import Dimension, shuffle_join
from haulbook.operators.running import with_row_number
from haulbook.plans.reports.bundle import (
    CHECK_SHEET,
    LOAD_LIST_SHEET,
    LOAD_SHEET,
    SHEETS,
    STOPS_SHEET,
    SUMMARY_SHEET,
    load_slot_header,
)
from haulbook.plans.reports.load_lists import assign_load_slots
from haulbook.plans.reports.outline import SparseReports
from haulbook.plans.reports.totals import REPORT_KEY
from haulbook.plans.statements.trips import VEHICLE_DAY_KEY
from haulbook.sources.tables import LINE_ORDER

CELLS_PER_FRAGMENT = 1024
TEXT, NUMBER, DATE = "text", "number", "date"


def build_sheet_grids(
    trips: DataFrame, sparse_reports: SparseReports, *, padded: bool = True
) -> list[DataFrame]:
    """Return every ``cell`` of the reports in ``sparse_reports``, with its ``report_id``.

    ``report_id`` may have any type. ``trips`` must be the materialized trips of those reports. The
    result is a list of DataFrames because a union would lose their partitioning. If ``padded`` is
    false, ``blanks_after`` is always 0.
    """
    matrix_cells = concat(
        _summary_cells(),
        _vehicle_column(
            LOAD_SHEET, "texts", "by_text", lambda entry: plain_number(entry.mpal), TEXT
        ),
        _vehicle_column(
            STOPS_SHEET, "dates", "by_date", lambda entry: entry.stops, DATE
        ),
        _check_sheet_row(),
    )
    cells = _explode_cells(
        _assign_vehicle_bands(sparse_reports), matrix_cells, "n_vehicles"
    )
    # On sheets with one column per vehicle, a row spans all bands, so each row of a band is a range.
    has_multiple_bands = col("n_vehicles") >= CELLS_PER_FRAGMENT
    row_spans_bands = has_multiple_bands & col("cell.sheet").isin(
        LOAD_SHEET, STOPS_SHEET
    )
    cells = cells.withColumn(
        "range_label", when(row_spans_bands, col("cell.row.label"))
    )
    return [cells.drop("n_vehicles"), *_load_list_grid(trips, sparse_reports, padded)]


def sheet_sizes() -> Column:
    """Return each sheet's row, column and coloured-cell counts for a `SparseReports.reports` row."""
    n_vehicles = col("n_vehicles")
    n_texts = size("texts")
    shapes = {
        SUMMARY_SHEET: (n_vehicles, 3, 0),
        LOAD_SHEET: (n_texts, n_vehicles + 1, 0),
        LOAD_LIST_SHEET: (col("n_lists"), col("longest") + 2, 0),
        STOPS_SHEET: (size("dates"), n_vehicles + 1, 0),
        CHECK_SHEET: (n_vehicles, n_texts + 1, n_vehicles * n_texts),
    }
    sizes = [
        struct(
            lit(sheet).alias("sheet"),
            lit(SHEETS.index(sheet) + 1).alias("sheet_no"),
            (n_body_rows + 1).cast("long").alias("n_rows"),
            lit(n_columns).cast("long").alias("n_columns"),
            lit(n_colored).cast("long").alias("n_colored"),
        )
        for sheet, (n_body_rows, n_columns, n_colored) in shapes.items()
    ]
    return array(*sizes)


def render_row_fragments(
    grids: list[DataFrame], render_cell: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``render_cell`` and concatenate adjacent cells into row fragments of bounded width.

    To assemble a sheet, sort its fragments by ``row`` and ``part`` and concatenate them.
    """
    cell, cells = col("cell"), col("cells")
    is_sentinel = cell["text"].isNull()
    part = _fragment_index(cell["column_no"]).alias("part")
    rendered_cell = struct(
        (cell["column_no"] + is_sentinel.cast("int")).alias("at"),
        when(is_sentinel, "").otherwise(render_cell(cell)).alias("text"),
    )

    def group_by_fragment(grid: DataFrame) -> DataFrame:
        # Each grid retains its partitioning columns; including them in the key avoids a shuffle.
        return (
            grid.groupBy(*grid.drop("cell").columns, "cell.sheet", "cell.row", part)
            .agg(sort_array(collect_list(rendered_cell)).alias("cells"))
            .select(
                "report_id", "sheet", "range_label", "range_no", "row", "part", "cells"
            )
        )

    fragments = reduce(DataFrame.unionByName, map(group_by_fragment, grids))
    plain_zero, colored_zero = (
        render_cell(_cell("", _row_sort_key(), 2, "0", NUMBER, color))
        for color in (None, trip_count_color(lit(0)))
    )
    zero = when(col("sheet") == CHECK_SHEET, colored_zero).otherwise(plain_zero)

    def prepend_zeros(entry: Column, prev_position: Column) -> Column:
        return concat(
            repeat(zero, (entry["at"] - prev_position - 1).cast("int")), entry["text"]
        )

    prev_positions = array_prepend(cells["at"], col("part") * CELLS_PER_FRAGMENT)
    text = array_join(zip_with(cells, prev_positions, prepend_zeros), "")
    return fragments.withColumn("text", text).drop("cells")


def _assign_vehicle_bands(sparse_reports: SparseReports) -> DataFrame:
    """Number the vehicles, partition them into bands and attach their report's date axes.

    A band is the set of vehicles whose columns share a fragment. To keep shuffles small, vehicles
    are numbered without their daily arrays, and only the first vehicle of each band carries the
    axes through the shuffle.
    """
    vehicle_key = [*REPORT_KEY, "reg_number"]
    band_key = [*REPORT_KEY, "range_no"]
    vehicle_no = col("vehicle_no")
    axes = ("texts", "dates")
    numbered = with_row_number(
        sparse_reports.vehicles.select(*vehicle_key),
        REPORT_KEY,
        ["reg_number"],
        "vehicle_no",
    )
    numbered = sparse_reports.reports.join_to(
        numbered, REPORT_KEY, skewed_like=sparse_reports.vehicles
    )
    is_band_start = (vehicle_no == 1) | (vehicle_no % CELLS_PER_FRAGMENT == 0)
    numbered = numbered.withColumns(
        {axis: when(is_band_start, col(axis)) for axis in axes}
    )
    vehicles = shuffle_join(sparse_reports.vehicles, numbered, vehicle_key)
    vehicles = repartition_for_explode(
        vehicles.withColumn("range_no", _fragment_index(vehicle_no + 1)), *band_key
    )
    band_window = Window.partitionBy(*band_key)
    return vehicles.withColumns(
        {axis: first(axis, True).over(band_window) for axis in axes}
    )


def _summary_cells() -> Column:
    reg_number = col("reg_number")
    headers = _header_cells(SUMMARY_SHEET, "reg_number", "mpal", "stops")
    return array(
        *[when(col("vehicle_no") == 1, header) for header in headers],
        _cell(SUMMARY_SHEET, _row_sort_key(reg_number), 1, reg_number),
        _cell(
            SUMMARY_SHEET,
            _row_sort_key(reg_number),
            2,
            plain_number(col("mpal")),
            NUMBER,
        ),
        _cell(SUMMARY_SHEET, _row_sort_key(reg_number), 3, col("stops"), NUMBER),
    )


def _vehicle_column(
    sheet: str,
    axis: str,
    entries_col: str,
    figure: Callable[[Column], Column],
    label_kind: str,
) -> Column:
    """Build the cells of a vehicle's column.

    The first vehicle also emits the row labels, and the last vehicle of each fragment emits the
    sentinel cells.
    """
    vehicle_no = col("vehicle_no")
    column_no = vehicle_no + 1
    is_last = (vehicle_no == col("n_vehicles")) | (column_no % CELLS_PER_FRAGMENT == 0)
    axis_entries = F.filter(
        entries_col, lambda entry: array_contains(axis, entry["day"])
    )
    (corner,) = _header_cells(sheet, "date")

    def day_cell(day: Column, *cell_args: Column | int | str | None) -> Column:
        return _cell(sheet, _row_sort_key(day), *cell_args)

    return concat(
        array(
            when(vehicle_no == 1, corner),
            _cell(sheet, _row_sort_key(), column_no, col("reg_number")),
        ),
        transform(
            _array_or_empty(vehicle_no == 1, axis),
            lambda day: day_cell(day, 1, day, label_kind),
        ),
        transform(
            axis_entries,
            lambda entry: day_cell(entry["day"], column_no, figure(entry), NUMBER),
        ),
        transform(
            _array_or_empty(is_last, axis), lambda day: day_cell(day, column_no, None)
        ),
    )


def _check_sheet_row() -> Column:
    """Build a vehicle's row of trip counts. The first vehicle also emits the header."""
    reg_number = col("reg_number")
    is_first = col("vehicle_no") == 1
    row = _row_sort_key(reg_number)
    width = size("texts") + 1

    def header_cell(text: Column, index: Column) -> Column:
        return _cell(CHECK_SHEET, _row_sort_key(), index + 2, text)

    def count_cell(entry: Column) -> Column:
        column_no = array_position("texts", entry["day"]) + 1
        n_records = entry["n_records"]
        return _cell(
            CHECK_SHEET, row, column_no, n_records, NUMBER, trip_count_color(n_records)
        )

    def sentinel_cell(start: Column) -> Column:
        return _cell(
            CHECK_SHEET, row, least(start + CELLS_PER_FRAGMENT - 1, width), None
        )

    (corner,) = _header_cells(CHECK_SHEET, "reg_number")
    return concat(
        array(when(is_first, corner), _cell(CHECK_SHEET, row, 1, reg_number)),
        transform(_array_or_empty(is_first, "texts"), header_cell),
        transform("by_text", count_cell),
        transform(sequence(lit(1), width, lit(CELLS_PER_FRAGMENT)), sentinel_cell),
    )


def _load_list_grid(
    trips: DataFrame, sparse_reports: SparseReports, padded: bool
) -> list[DataFrame]:
    reg_number = col("reg_number")
    date_text = col("date_text")
    slot = col("slot")
    row = _row_sort_key(reg_number, date_text)
    labels = [
        _cell(LOAD_LIST_SHEET, row, 1, reg_number),
        _cell(LOAD_LIST_SHEET, row, 2, date_text),
    ]
    label_headers = _header_cells(LOAD_LIST_SHEET, "reg_number", "date")
    slot_header = _cell(
        LOAD_LIST_SHEET, _row_sort_key(), slot + 2, load_slot_header(slot)
    )
    load_cell = _cell(LOAD_LIST_SHEET, row, slot + 2, plain_number(col("mpal")), NUMBER)
    if padded:
        n_blanks = when(slot == col("n_loads"), col("longest") - slot).otherwise(0)
        load_cell = load_cell.withField("blanks_after", n_blanks.cast("int"))
    widths = sparse_reports.reports.narrowed(
        sparse_reports.reports.rows.select("report_id", "longest")
    )
    loads, range_cols = _partition_loads_by_range(
        trips, sparse_reports.longest_list, widths if padded else None
    )
    slots = explode_range(widths.rows, lit(1), col("longest"), "slot")
    slots = slots.withColumn("range_no", _fragment_index(slot + 2))
    header = _explode_cells(
        slots, array(slot_header, *[when(slot == 1, cell) for cell in label_headers])
    )
    body = _explode_cells(
        loads,
        array(load_cell, *[when(slot == 1, cell) for cell in labels]),
        *range_cols,
    )
    return [
        header.withColumn("range_label", lit(None).cast("string")),
        body.withColumn("range_label", lit("body")),
    ]


def _partition_loads_by_range(
    trips: DataFrame, max_list_length: int, widths: Dimension | None
) -> tuple[DataFrame, tuple[str, ...]]:
    """Return the `assign_load_slots` rows in evenly sized range partitions, and the range columns.

    The range columns are the partitioning columns that follow the report key. If ``widths`` is
    given, each load is also joined to its report's row in it.
    """

    def range_partition(df: DataFrame, range_cols: tuple[str, ...]) -> DataFrame:
        if widths:
            df = widths.join_to(df, REPORT_KEY, skewed_like=trips)
        # As in `repartition_for_explode`, the count is explicit because these rows are exploded next.
        n_partitions = int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partitioned = df.repartitionByRange(n_partitions, *REPORT_KEY, *range_cols)
        return partitioned.withColumn("range_no", spark_partition_id())

    if max_list_length > block_rows(trips.sparkSession):
        # A list this long is numbered across multiple tasks first, and may then span partitions.
        fragment_key = (*VEHICLE_DAY_KEY, "fragment")
        loads = assign_load_slots(trips).withColumn(
            "fragment", _fragment_index(col("slot") + 2)
        )
        return range_partition(loads, fragment_key), fragment_key
    order = LINE_ORDER.keyed_by(
        *(widths.rows.columns if widths else REPORT_KEY), "range_no"
    )
    return (
        assign_load_slots(
            range_partition(trips, VEHICLE_DAY_KEY), order, max_list_length
        ),
        VEHICLE_DAY_KEY,
    )


def _explode_cells(rows: DataFrame, cells: Column, *extra_cols: str) -> DataFrame:
    cell = explode(cells).alias("cell")
    return rows.select("report_id", "range_no", *extra_cols, cell).filter(
        "cell IS NOT NULL"
    )


def _fragment_index(column_no: Column) -> Column:
    """Return the 0-based index of the row fragment that contains ``column_no``."""
    return floor((column_no - 1) / CELLS_PER_FRAGMENT)


def _array_or_empty(condition: Column, array_col: str) -> Column:
    return when(condition, col(array_col)).otherwise(array())


def _row_sort_key(
    label: Column | None = None, second_label: Column | None = None
) -> Column:
    """Return the sort key of the row with these labels, or of the header if none are given."""
    return struct(
        lit(label is not None).alias("is_body"),
        lit(label).cast("string").alias("label"),
        lit(second_label).cast("string").alias("second_label"),
    )


def _header_cells(sheet: str, *headers: str) -> list[Column]:
    return [
        _cell(sheet, _row_sort_key(), column_no, text)
        for column_no, text in enumerate(headers, 1)
    ]


def _cell(
    sheet: str,
    row: Column,
    column_no: Column | int,
    text: Column | str | None,
    kind: str = TEXT,
    color: Column | None = None,
) -> Column:
    return struct(
        lit(sheet).alias("sheet"),
        row.alias("row"),
        lit(column_no).cast("long").alias("column_no"),
        lit(text).cast("string").alias("text"),
        lit(kind).alias("kind"),
        lit(color).cast("string").alias("color"),
        lit(0).alias("blanks_after"),
    )
