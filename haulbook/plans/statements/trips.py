"""Parse trips from statement lines.

The pipeline filters to marker lines, forward-fills vehicle and date onto the totals, drops
incomplete and duplicate totals, parses the measures, and filters out invalid records. Lines are
scanned once and shuffled by block; only totals are shuffled again, keyed by their tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from haulbook.functions import markers
from haulbook.functions.numbers import parse_decimal, parse_whole
from haulbook.functions.text import blank_to_null
from haulbook.operators.dedupe import keep_first
from haulbook.operators.evaluation import with_columns_no_pushdown
from haulbook.operators.fill import CHANGED_AT, RowOrder, fill_gaps
from haulbook.operators.joins import Dimension
from haulbook.plans.statements.rules import STANDARD_RULES, ParseRules
from haulbook.sources.pages import explode_page_lines
from haulbook.sources.tables import LINE_ORDER, PAGE_ORDER
from haulbook.workspace import materialize

VEHICLE_DAY_KEY = ("reg_number", "date_text")


def marker_lines(lines: DataFrame, order: RowOrder = LINE_ORDER) -> DataFrame:
    """Keep only the lines that contain a vehicle, date or totals marker."""
    return lines.filter(markers.has_marker(col("line"))).select(
        *order.keys, *order.position, "line"
    )


def header_values(
    rules: ParseRules = STANDARD_RULES, column: str = "line"
) -> dict[str, Column]:
    """Return expressions for the ``reg_number`` and ``date_text`` set by a marker line.

    Each is null if the line does not set it.
    """
    line = col(column)
    return {"reg_number": rules.read_vehicle(line), "date_text": rules.read_date(line)}


def with_headers(
    lines: DataFrame, rules: ParseRules = STANDARD_RULES, order: RowOrder = LINE_ORDER
) -> DataFrame:
    """Return the marker lines with ``reg_number`` and ``date_text`` forward-filled."""
    lines = marker_lines(lines, order)
    blocks = order.split(lines).withColumns(header_values(rules))
    if rules.reset_date:
        with_date_pos = blocks.withColumn(
            "date_at", when(col("date_text").isNotNull(), order.here())
        )
        filled = fill_gaps(
            with_date_pos, order, down=[*VEHICLE_DAY_KEY, "date_at"], watch="reg_number"
        )
        is_stale_date = col("date_at") < col(CHANGED_AT)
        filled = filled.withColumn(
            "date_text", when(is_stale_date, "").otherwise(col("date_text"))
        )
    else:
        filled = fill_gaps(blocks, order, down=VEHICLE_DAY_KEY)
    return filled.select(
        *lines.columns,
        *[blank_to_null(col(name)).alias(name) for name in VEHICLE_DAY_KEY],
    )


def extract_totals_lines(
    lines: DataFrame, rules: ParseRules = STANDARD_RULES, order: RowOrder = LINE_ORDER
) -> DataFrame:
    """Return the ``tokens`` of each totals line with its forward-filled vehicle and date."""
    return tokenize_totals_lines(with_headers(lines, rules, order), rules)


def tokenize_totals_lines(
    lines: DataFrame, rules: ParseRules = STANDARD_RULES
) -> DataFrame:
    """Keep only the totals lines and replace ``line`` with its ``tokens``."""
    line = col("line")
    totals = lines.filter(markers.is_totals_line(line))
    return with_columns_no_pushdown(totals, {"tokens": rules.read_tokens(line)}).drop(
        "line"
    )


def incomplete_reason() -> Column:
    """Return the reason code for an incomplete totals line, or null if it is complete."""
    return (
        when(~markers.has_token(col("tokens"), markers.STOPS_TOKEN_INDEX), "short")
        .when(col("reg_number").isNull(), "no_vehicle")
        .when(col("date_text").isNull(), "no_date")
    )


def filter_complete_totals(totals: DataFrame) -> DataFrame:
    """Keep only the totals lines that have enough tokens, a vehicle and a date."""
    return totals.filter(incomplete_reason().isNull())


def deduplicate_totals(
    totals: DataFrame, rules: ParseRules = STANDARD_RULES, order: RowOrder = LINE_ORDER
) -> DataFrame:
    """Drop incomplete totals lines and deduplicate the rest, keeping the first occurrence.

    Duplicates occur because a trip that spans a page break has its totals printed twice.
    Tokens are compared as strings, so ``10,5`` and ``10,50`` are distinct.
    """
    scope_keys = VEHICLE_DAY_KEY if rules.repeats_per_vehicle_day else ()
    return keep_first(
        filter_complete_totals(totals),
        [*order.keys, *scope_keys, "tokens"],
        order.position,
    )


def raw_measures() -> dict[str, Column]:
    """Return expressions that extract ``mpal_text`` and ``stops_text`` from ``tokens``."""
    return {
        "mpal_text": markers.get_token(col("tokens"), markers.MPAL_TOKEN_INDEX),
        "stops_text": markers.get_token(col("tokens"), markers.STOPS_TOKEN_INDEX),
    }


def parsed_measures() -> dict[str, Column]:
    """Return expressions that parse ``mpal`` and ``stops`` as numbers, or null if invalid."""
    mpal_text, stops_text = raw_measures().values()
    return {"mpal": parse_decimal(mpal_text), "stops": parse_whole(stops_text)}


def stated_amount() -> Column:
    """Return the monetary amount on a totals line, or null if it is missing or invalid."""
    return parse_decimal(markers.get_token(col("tokens"), markers.AMOUNT_TOKEN_INDEX))


def typed_trip_columns(rules: ParseRules = STANDARD_RULES) -> dict[str, Column]:
    """Return `parsed_measures` plus ``trip_date``, parsed from ``date_text`` (null if invalid)."""
    return {"trip_date": rules.parse_date(col("date_text")), **parsed_measures()}


def has_invalid_measure() -> Column:
    """Return whether a typed trip's load or stops failed to parse."""
    return col("mpal").isNull() | col("stops").isNull()


def invalid_measure_reason() -> Column:
    """Return the reason code for a typed trip's invalid number or date, or null if it is valid."""
    return when(has_invalid_measure(), "bad_number").when(
        col("trip_date").isNull(), "bad_date"
    )


def build_typed_trips(
    totals: DataFrame, rules: ParseRules = STANDARD_RULES, order: RowOrder = LINE_ORDER
) -> DataFrame:
    """Deduplicate the complete totals lines and parse them into trips, including invalid ones."""
    return with_columns_no_pushdown(
        deduplicate_totals(totals, rules, order), typed_trip_columns(rules)
    )


def drop_failed_reports(typed_trips: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop every report that has an invalid trip. ``typed_trips`` must be materialized."""
    failed_keys = (
        typed_trips.filter(invalid_measure_reason().isNotNull())
        .select(*keys)
        .distinct()
    )
    return Dimension(failed_keys).join_to(typed_trips, keys, "anti")


def filter_valid_trips(
    typed_trips: DataFrame,
    rules: ParseRules = STANDARD_RULES,
    keys: Sequence[str] = LINE_ORDER.keys,
) -> DataFrame:
    """Drop invalid trips, or their entire reports if ``rules.reject_reports`` is set."""
    if rules.reject_reports:
        return drop_failed_reports(materialize(typed_trips), keys)
    return typed_trips.filter(invalid_measure_reason().isNull())


def read_trips(
    lines: DataFrame, rules: ParseRules = STANDARD_RULES, order: RowOrder = LINE_ORDER
) -> DataFrame:
    """Return one row per trip: keys, position, vehicle, date string, trip date, load and stops."""
    typed_trips = build_typed_trips(
        extract_totals_lines(lines, rules, order), rules, order
    )
    return filter_valid_trips(typed_trips.drop("tokens"), rules, order.keys)


def read_page_trips(pages: DataFrame, rules: ParseRules = STANDARD_RULES) -> DataFrame:
    """Parse trips directly from PDF text, using ``page_no`` and ``pos`` as the position.

    Pages stored twice are deduplicated after exploding into lines, when only marker lines remain.
    """
    lines = marker_lines(explode_page_lines(pages), PAGE_ORDER).distinct()
    return read_trips(lines, rules, PAGE_ORDER)


def find_invalid_totals(totals: DataFrame, rules: ParseRules) -> DataFrame:
    """Return the totals lines that are incomplete or fail to parse, with the ``reason``."""
    reason = coalesce(incomplete_reason(), invalid_measure_reason()).alias("reason")
    with_reason = with_columns_no_pushdown(totals, typed_trip_columns(rules)).select(
        *totals.columns, reason
    )
    return with_reason.filter(col("reason").isNotNull())
