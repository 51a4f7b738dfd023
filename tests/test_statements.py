"""Tests on a synthetic statement covering all known edge cases, with hand-computed results."""

from dataclasses import replace
from datetime import date

import pytest

from haulbook.functions import dates, markers
from haulbook.plans.audits.parsing import find_dropped_totals, find_suspect_trips
from haulbook.plans.reports import load_lists, matrices
from haulbook.plans.reports.bundle import build_bundle
from haulbook.plans.reports.totals import daily_totals, vehicle_totals
from haulbook.plans.statements.rules import CORRECTED_RULES, STANDARD_RULES
from haulbook.plans.statements.trips import read_trips
from tests.support import make_trip_lines, rows, create_statements_df, totals

STATEMENT_LINES = [
    totals("1,0"),
    "Nr rej. AA1",
    "Data 03-04-25 KM",
    totals("10,5", 2),
    "Strona 1",
    totals("10,5", 2),
    totals("10,50", 2),
    "Razem 7,0 PLN",
    None,
    "Data 13-04-25",
    totals("3"),
    "Nr rej. BB2",
    totals("4,5", 3),
    "Data brak",
    totals("3"),
    totals("2,0"),
    totals("1,5", 2),
    "Suma Razem 99",
    totals("6,0", 4),
]
AA1 = ("AA1", 24, 5)
BB2 = ("BB2", 8, 6)
FALSE_VEHICLE = ("Suma Razem 99", 6, 4)


@pytest.fixture(scope="module")
def lines(spark):
    return create_statements_df(spark, {1: STATEMENT_LINES})


@pytest.fixture(scope="module")
def trips(lines):
    return read_trips(lines)


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        ({}, [AA1, BB2, FALSE_VEHICLE]),
        ({"read_vehicle": markers.strict_vehicle_from_header}, [AA1, ("BB2", 14, 10)]),
        ({"repeats_per_vehicle_day": True}, [AA1, ("BB2", 11, 7), FALSE_VEHICLE]),
        ({"reset_date": True}, [AA1]),
    ],
)
def test_vehicle_totals_under_each_rule(lines, changes, expected):
    summary = vehicle_totals(read_trips(lines, replace(STANDARD_RULES, **changes)))
    assert rows(summary, "reg_number", "mpal", "stops") == expected


def test_date_format_is_inferred_unless_day_first_parser_is_used(lines, trips):
    assert rows(trips, "trip_date")[0] == (date(2025, 3, 4),)
    day_first_trips = read_trips(
        lines, replace(STANDARD_RULES, parse_date=dates.day_first_date)
    )
    assert rows(day_first_trips, "trip_date")[0] == (date(2025, 4, 3),)


def test_coverage_matrix_assigns_all_four_colors(trips):
    cells = rows(
        matrices.build_coverage_matrix(daily_totals(trips)),
        "reg_number",
        "date_text",
        "color",
    )
    assert [cell[2] for cell in cells] == [
        "green",
        "red",
        "orange",
        "blue",
        "orange",
        "red",
    ]


def test_load_lists_preserve_statement_order_and_are_padded(trips):
    slots = rows(
        load_lists.assign_padded_load_slots(trips),
        "reg_number",
        "date_text",
        "slot",
        "mpal",
    )
    expected = [10.5, 10.5, None, 3, None, None, 4.5, 2, 1.5, 6, None, None]
    assert [slot[3] for slot in slots] == expected


def test_single_report_pivots_to_wide_format(trips):
    pivoted_df = matrices.pivot_cells(
        daily_totals(trips), "date_text", "reg_number", "mpal", ["AA1", "BB2"]
    )
    assert pivoted_df.columns == ["date_text", "AA1", "BB2"]
    assert rows(pivoted_df) == [("03-04-25", 21, 0), ("13-04-25", 3, 8)]


def test_dropped_totals_lines_are_reported_with_reason(lines):
    expected = [
        (0, "no_vehicle", None),
        (5, "repeat", 3),
        (7, "short", None),
        (14, "collision", 10),
    ]
    assert (
        rows(find_dropped_totals(lines), "line_no", "reason", "kept_line_no")
        == expected
    )


def test_suspect_trips_are_flagged(lines):
    flags = rows(
        find_suspect_trips(lines), "line_no", "false_vehicle", "inherited_date"
    )
    assert flags == [
        (12, False, True),
        (15, False, True),
        (16, False, True),
        (18, True, True),
    ]


def test_invalid_trip_rejects_only_its_own_report(spark):
    reports = {
        1: make_trip_lines("A", 1),
        2: [*make_trip_lines("B", 1), "Data 31-02-25", totals(2), totals(3, "4,0")],
        3: [*make_trip_lines("C", 1), "Data 31-02-25", totals(2)],
        4: [totals(5)],
        5: [*make_trip_lines("D", 1), "Data 31-02-25", totals(1)],
    }
    bundle = build_bundle(create_statements_df(spark, reports))
    statuses = ["ok", "bad_number", "bad_date", "no_trips", "ok"]
    assert rows(bundle.ledger, "report_id", "status") == list(zip(reports, statuses))
    assert rows(bundle.trips, "reg_number") == [("A",), ("D",)]
    assert (
        len(rows(read_trips(create_statements_df(spark, reports), CORRECTED_RULES)))
        == 4
    )


def test_calendar_matrix_fills_missing_days_and_drops_out_of_range_days(trips):
    stops = trips.groupBy("report_id", "reg_number", "trip_date").sum("stops")
    start_date = date(2025, 4, 12)
    end_date = date(2025, 4, 13)
    calendar_df = matrices.build_calendar_matrix(
        stops, "trip_date", start_date, end_date
    ).filter("reg_number = 'AA1'")
    assert rows(calendar_df) == [(1, "AA1", start_date, 0), (1, "AA1", end_date, 1)]
    with pytest.raises(ValueError, match="after its last day"):
        matrices.build_calendar_matrix(stops, "trip_date", end_date, start_date)
