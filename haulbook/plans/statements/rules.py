"""Rule sets that configure statement parsing."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column

from haulbook.functions import dates, markers

ColumnParser = Callable[[Column], Column]


@dataclass(frozen=True)
class ParseRules:
    """Rules for parsing lines into trips. Override individual rules with `dataclasses.replace`.

    Attributes:
        read_vehicle: Extracts the vehicle from a marker line. Null keeps the current value;
            '' clears it.
        read_date: Extracts the date string, with the same handling of null and ''.
        read_tokens: Extracts the tokens of a totals line, separated by single spaces.
        parse_date: Parses a date string, returning null if it is invalid.
        reset_date: Whether to clear the date at the first vehicle and on each vehicle change.
        repeats_per_vehicle_day: Whether to deduplicate totals per vehicle and date
            instead of across the whole report.
        reject_reports: Whether an invalid number or date rejects the whole report
            instead of just the trip.
    """

    read_vehicle: ColumnParser = markers.vehicle_from_header
    read_date: ColumnParser = markers.date_from_header
    read_tokens: ColumnParser = markers.totals_tokens
    parse_date: ColumnParser = dates.guessed_date
    reset_date: bool = False
    repeats_per_vehicle_day: bool = False
    reject_reports: bool = True


# Default rules for single-column statements. Carriers' historical reports were built with these.
STANDARD_RULES = ParseRules()

# Rules for the older 15-column layout, whose date lines contain only a YYYY-MM-DD date.
WIDE_RULES = ParseRules(
    read_date=markers.date_remainder_from_header, parse_date=dates.iso_date
)

# Rules for either layout that fix all known bugs in the standard rules.
CORRECTED_RULES = ParseRules(
    read_vehicle=markers.plate_from_header,
    read_date=markers.iso_text_from_header,
    read_tokens=markers.non_empty_totals_tokens,
    parse_date=dates.iso_date,
    reset_date=True,
    repeats_per_vehicle_day=True,
    reject_reports=False,
)
