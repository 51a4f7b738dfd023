"""Test the audits on short statements with synthetic, deliberately malformed lines."""

from decimal import Decimal

from haulbook.plans.audits.pages import find_paste_errors
from haulbook.plans.audits.reconciliation import reconcile_trip_amounts
from haulbook.plans.audits.skipped_deliveries import (
    recover_delivery_fields,
    find_unmatched_deliveries,
)
from haulbook.sources.tables import PAGES
from tests.support import (
    NOON,
    make_delivery_line,
    create_df,
    rows,
    create_statements_df,
    totals,
)


def test_detects_missing_and_duplicate_pages_from_footers(spark, as_if_huge):
    reports = {
        1: [f"Str. {page} z 999999999" for page in (2, 3, 3, 3, 9)],
        2: ["Str. 1", None, "Str. 2 ", "Str. 0", "Str. pięć", "Uwagi: Str. 7"],
        3: ["no footers"],
    }
    assert rows(find_paste_errors(create_statements_df(spark, reports))) == [
        (1, 1, 1, 1, "skipped"),
        (1, 3, 3, 2, "repeated"),
        (1, 4, 8, 5, "skipped"),
        (1, 10, 999_999_999, 999_999_990, "skipped"),
    ]


def test_reconciles_charges_for_trip_split_across_pages(spark, as_if_huge):
    split_trip_totals = totals(1, amount="19,00")
    lines = [
        "Nr rej. A",
        "Data 13-04-25",
        make_delivery_line(1),
        split_trip_totals,
        "Str. 1",
        make_delivery_line(2),
        split_trip_totals,
    ]
    lines += [
        make_delivery_line(3),
        make_delivery_line(4, kwota=""),
        totals(2),
        make_delivery_line(5, "11"),
        totals(3),
    ]
    lines += [totals(4), make_delivery_line(6), totals(5, amount="b/d")]
    reconciled_df = reconcile_trip_amounts(create_statements_df(spark, {1: lines}))
    assert rows(reconciled_df.drop("report_id")) == [
        (3, 19, 2, 0, 19, "equal"),
        (9, 10, 2, 1, Decimal("9.5"), "under"),
        (11, 10, 1, 0, 11, "over"),
        (12, 10, 0, 0, 0, "no_deliveries"),
        (14, None, 1, 0, Decimal("9.5"), "no_amount"),
    ]


def test_recovers_fields_from_malformed_delivery_lines(spark):
    lines = [
        make_delivery_line(1).removesuffix(" 7100 620"),
        make_delivery_line(2).replace("22 Łódź", "22-001 Łódź"),
        make_delivery_line(3).replace("Skład", 'Süd "B" (rampa)'),
        make_delivery_line(4).replace("/", ""),
        make_delivery_line(5),
    ]
    pages_df = create_df(spark, PAGES.schema, [(1, 1, "\n".join(lines), NOON)] * 2)
    recovered_df = recover_delivery_fields(find_unmatched_deliveries(pages_df))
    expected_values = (Decimal("2.5"), Decimal("9.5"))
    assert rows(recovered_df.drop("report_id", "page_no", "nr")) == [
        (0, "trimmed_end", "11", "22", *expected_values),
        (1, "hyphenated_code", "11", "22001", *expected_values),
        (2, "foreign_characters", "11", "22", *expected_values),
        (3, "unknown", None, None, None, None),
    ]
