"""Build each report's five sheets as one long-format cell table, plus a ledger of outcomes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    lit,
    posexplode,
    struct,
    when,
)

from haulbook.functions.colors import trip_count_color
from haulbook.functions.numbers import MEASURE_TYPE, TOTAL_TYPE
from haulbook.operators.fill import RowOrder
from haulbook.operators.joins import shuffle_join
from haulbook.plans.reports.load_lists import assign_load_slots
from haulbook.plans.reports.outline import Calendar, SparseReports
from haulbook.plans.reports.totals import load_and_stops_aggs
from haulbook.plans.statements import trips as parsing
from haulbook.plans.statements.rules import STANDARD_RULES, ParseRules
from haulbook.sources.tables import LINE_ORDER
from haulbook.workspace import materialize

# The names of the five sheets, in workbook order.
SUMMARY_SHEET = "mpal_stop"
LOAD_SHEET = "mpal"
LOAD_LIST_SHEET = "mpal-perday"
STOPS_SHEET = "stops"
CHECK_SHEET = "del_rec"
SHEETS = (SUMMARY_SHEET, LOAD_SHEET, LOAD_LIST_SHEET, STOPS_SHEET, CHECK_SHEET)

CELL_SCHEMA = (
    f"sheet string, reg_number string, day_text string, item string, value {TOTAL_TYPE}, "
    "color string"
)
OUTCOME_SCHEMA = f"status string, reason string, n_trips long, n_vehicles long, mpal {TOTAL_TYPE}, stops long"
TRIP_SCHEMA = (
    f"line_no long, reg_number string, date_text string, trip_date date, mpal {MEASURE_TYPE}, "
    "stops long"
)
OK = "ok"


@dataclass(frozen=True)
class Bundle:
    """The output tables for a set of statements: trips, sheet cells and per-report outcomes."""

    trips: DataFrame
    cells: DataFrame
    ledger: DataFrame


def build_bundle(
    lines: DataFrame,
    rules: ParseRules = STANDARD_RULES,
    order: RowOrder = LINE_ORDER,
    *,
    roster: DataFrame | None = None,
    calendar: Calendar | None = None,
) -> Bundle:
    """Parse the lines once and derive all sheets and the ledger from the result.

    If ``calendar`` is given, the stops sheet covers exactly that date range.
    """
    trips, ledger = build_trips_and_ledger(lines, rules, order, roster)
    return Bundle(trips, build_sheet_cells(trips, order, calendar), ledger)


def build_trips_and_ledger(
    lines: DataFrame,
    rules: ParseRules,
    order: RowOrder,
    roster: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Parse the lines once and return the trips of valid reports and every report's outcome.

    ``roster`` lists the reports to include in the ledger (see `build_report_outcomes`). It
    defaults to the reports present in ``lines``.
    """
    totals_lines = parsing.extract_totals_lines(lines, rules, order)
    typed_trips = materialize(
        parsing.build_typed_trips(totals_lines, rules, order).drop("tokens")
    )
    if rules.reject_reports:
        trips = parsing.drop_failed_reports(typed_trips, order.keys)
    else:
        trips = typed_trips = parsing.filter_valid_trips(typed_trips, rules, order.keys)
    if roster is None:
        roster = lines.select(*order.keys).distinct()
    return trips, build_report_outcomes(roster, typed_trips, order.keys)


def build_sheet_cells(
    trips: DataFrame, order: RowOrder = LINE_ORDER, calendar: Calendar | None = None
) -> DataFrame:
    """Return one row per value on the five sheets of every report in ``trips``."""
    sparse_reports = SparseReports.of(trips, order.keys, calendar)
    vehicles = sparse_reports.reports.join_to(sparse_reports.vehicles, order.keys)
    # Explode to one row per vehicle and position on the two date axes; four sheets use these rows.
    exploded = vehicles.select("*", posexplode(arrays_zip("texts", "dates")))
    date_text = col("col.texts")
    day = col("col.dates")

    def lookup_measure(array_col: str, day_key: Column, measure: str) -> Column:
        entry = get(array_col, array_position(col(array_col)["day"], day_key) - 1)
        return coalesce(entry[measure], lit(0))

    n_records = lookup_measure("by_text", date_text, "n_records")
    summary_cells = [
        _cell(SUMMARY_SHEET, col(name), item=name) for name in ("mpal", "stops")
    ]
    date_text_cells = [
        _cell(LOAD_SHEET, lookup_measure("by_text", date_text, "mpal"), date_text),
        _cell(CHECK_SHEET, n_records, date_text, color=trip_count_color(n_records)),
    ]
    stops_cell = _cell(
        STOPS_SHEET, lookup_measure("by_date", day, "stops"), day.cast("string")
    )
    cells = array(
        *[when(col("pos") == 0, cell) for cell in summary_cells],
        *[when(date_text.isNotNull(), cell) for cell in date_text_cells],
        when(day.isNotNull(), stops_cell),
    )
    matrices = exploded.select(*order.keys, explode(cells).alias("cell")).filter(
        "cell IS NOT NULL"
    )
    load_cell = _cell(
        LOAD_LIST_SHEET, col("mpal"), col("date_text"), load_slot_header(col("slot"))
    )
    loads = assign_load_slots(trips, order, sparse_reports.longest_list).select(
        *order.keys, load_cell.alias("cell")
    )
    return matrices.unionByName(loads).select(*order.keys, "cell.*")


def build_report_outcomes(
    roster: DataFrame, typed_trips: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each report's ``status``, its failure ``reason`` and, if it succeeded, its totals.

    ``roster`` has one row per report. It may already have ``status`` and ``reason`` columns, which
    are non-null for files that failed before producing lines. ``typed_trips`` includes the invalid
    trips.
    """
    error_checks = {
        "bad_number": parsing.has_invalid_measure(),
        "bad_date": col("trip_date").isNull(),
    }
    vehicle_totals = typed_trips.groupBy(*keys, "reg_number").agg(
        count("*").alias("n_trips"),
        *load_and_stops_aggs(),
        *[bool_or(condition).alias(name) for name, condition in error_checks.items()],
    )
    report_totals = vehicle_totals.groupBy(*keys).agg(
        F.sum("n_trips").alias("n_trips"),
        count("*").alias("n_vehicles"),
        *load_and_stops_aggs(),
        *[bool_or(name).alias(name) for name in error_checks],
    )
    if "status" not in roster.columns:
        roster = roster.withColumns(
            dict.fromkeys(("status", "reason"), lit(None).cast("string"))
        )
    error_code = (
        when(col("n_trips").isNull(), "no_trips")
        .when(col("bad_number"), "bad_number")
        .when(col("bad_date"), "bad_date")
    )
    measure_cols = ("n_trips", "n_vehicles", "mpal", "stops")
    return (
        shuffle_join(roster, report_totals, keys, "left")
        .withColumns(
            {
                "status": coalesce("status", error_code, lit(OK)),
                "reason": coalesce("reason", error_code),
            }
        )
        .withColumns(
            {name: when(col("status") == OK, col(name)) for name in measure_cols}
        )
        .drop(*error_checks)
    )


def load_slot_header(slot: Column) -> Column:
    """Return the column header for a load list slot: ``mpal_1``, ``mpal_2`` and so on."""
    return concat(lit("mpal_"), slot.cast("string"))


def _cell(
    sheet: str,
    value: Column,
    day_text: Column | str = "",
    item: Column | str = "",
    color: Column | None = None,
) -> Column:
    return struct(
        lit(sheet).alias("sheet"),
        "reg_number",
        lit(day_text).alias("day_text"),
        lit(item).alias("item"),
        value.cast(TOTAL_TYPE).alias("value"),
        lit(color).cast("string").alias("color"),
    )
