"""Parse statement marker lines: vehicle headers, date headers, trip totals and page footers.

Nr rej. QCR1213V                            vehicle for the following lines
Data 04-10-24 Trasa Palety Waga Należność   date for the following lines
Razem 16,9 0 5896 / 7015 5 643,09 PLN       totals for one trip
Str. 2 z 9                                  footer of page 2 of 9
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    instr,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    substr,
    substring_index,
    translate,
    trim,
    when,
)

from haulbook.functions.text import blank_to_null, strip_whitespace

# The Polish keywords that start vehicle, date, totals and footer lines, and the date regex.
VEHICLE_MARKER = "Nr rej"
DATE_MARKER = "Data"
TOTALS_MARKER = "Razem"
VEHICLE_PREFIX = "Nr rej. "
FOOTER_PREFIX = "Str. "
DATE_PATTERN = r"\d{2}-\d{2}-\d{2}"

# Zero-based positions of the measures among the tokens that follow the totals marker.
MPAL_TOKEN_INDEX = 0
STOPS_TOKEN_INDEX = 5
AMOUNT_TOKEN_INDEX = 6

_WHOLE_DATE_PATTERN = (
    r"(?<!\d)(?:\d{4}-\d{2}-\d{2}|\d{2}-\d{2}-\d{4}|\d{2}-\d{2}-\d{2})(?!\d)"
)
_FOOTER_PATTERN = r"\AStr\. (\d{1,9})(?: z (\d{1,9}))? *\z"


def has_marker(line: Column) -> Column:
    """Check whether a marker occurs anywhere in the line. Only such lines affect trips."""
    return (
        line.contains(VEHICLE_MARKER)
        | line.contains(f"{DATE_MARKER} ")
        | line.contains(TOTALS_MARKER)
    )


def is_totals_line(line: Column) -> Column:
    """Check whether the line starts with the totals marker."""
    return line.startswith(TOTALS_MARKER)


def strip_vehicle_prefix(line: Column) -> Column:
    """Remove all occurrences of the vehicle prefix, but only from lines that start with it."""
    stripped = replace(line, lit(VEHICLE_PREFIX))
    return when(line.startswith(VEHICLE_PREFIX), stripped).otherwise(line)


def vehicle_from_header(line: Column) -> Column:
    """Extract the vehicle from a marker line, or null if there is none.

    Any marker line that is not a date or totals line matches, so a surcharge note such as
    ``Dopłaty Razem 45,00`` is parsed as a vehicle. `strict_vehicle_from_header` avoids that.
    """
    vehicle = strip_vehicle_prefix(line)
    return when(
        ~vehicle.startswith(DATE_MARKER) & ~is_totals_line(vehicle) & (vehicle != ""),
        vehicle,
    )


def strict_vehicle_from_header(line: Column) -> Column:
    """Like `vehicle_from_header`, but only for lines that start with the vehicle prefix."""
    return when(line.startswith(VEHICLE_PREFIX), vehicle_from_header(line))


def plate_from_header(line: Column) -> Column:
    """Extract a vehicle line's plate as uppercase ASCII letters and digits; empty if it has none."""
    prefix = VEHICLE_PREFIX.rstrip()
    plate = regexp_replace(substr(line, lit(len(prefix) + 1)), "[^A-Za-z0-9]+", "")
    # Avoid upper(), which makes every executor spend seconds loading Unicode case tables.
    uppercase_plate = translate(plate, string.ascii_lowercase, string.ascii_uppercase)
    return when(line.startswith(prefix), uppercase_plate)


def extract_date_token(text: Column, pattern: str = DATE_PATTERN) -> Column:
    """Extract the first ``NN-NN-NN``, even from inside longer numbers, or null if there is none."""
    return regexp_substr(text, lit(pattern))


def date_from_header(line: Column, pattern: str = DATE_PATTERN) -> Column:
    """Extract the date string from a marker line, or null if there is none."""
    return extract_date_token(when(line.startswith(DATE_MARKER), line), pattern)


def date_remainder_from_header(line: Column) -> Column:
    """Return a date line without its marker, which is the date string in the 15-column layout."""
    remainder = when(line.startswith(DATE_MARKER), replace(line, lit(DATE_MARKER)))
    return blank_to_null(strip_whitespace(remainder))


def iso_text_from_header(line: Column) -> Column:
    """Normalize a date line's first complete date to ``YYYY-MM-DD``; empty if it has none."""
    is_date_line = line.startswith(f"{DATE_MARKER} ")
    date_token = extract_date_token(when(is_date_line, line), _WHOLE_DATE_PATTERN)
    year_first = regexp_replace(date_token, r"^(\d\d)(-\d\d-)(\d+)", "$3$2$1")
    return coalesce(lpad(year_first, 10, "20"), when(is_date_line, ""))


def totals_tokens(line: Column) -> Column:
    """Return the space-delimited tokens after the line's first space, or null if it has no space.

    The tokens are kept as one string, which is cheaper to compare and shuffle than an array.
    """
    first_space = instr(line, " ")
    return when(first_space > 0, substr(line, first_space + 1))


def non_empty_totals_tokens(line: Column) -> Column:
    """Like `totals_tokens`, but drop empty tokens so that repeated spaces do not shift fields."""
    tokens = trim(totals_tokens(line))
    collapsed = when(line.contains("  "), regexp_replace(tokens, " +", " ")).otherwise(
        tokens
    )
    return blank_to_null(collapsed)


def has_token(tokens: Column, index: int) -> Column:
    """Check whether there is a token at the zero-based ``index``."""
    if index == 0:
        return tokens.isNotNull()
    return tokens.isNotNull() & (substring_index(tokens, " ", index) != tokens)


def get_token(tokens: Column, index: int) -> Column:
    """Return the token at ``index``, which may be empty, or null if the index is out of range."""
    leading_tokens = substring_index(tokens, " ", index + 1)
    return when(has_token(tokens, index), substring_index(leading_tokens, " ", -1))


def extract_footer_page(line: Column) -> Column:
    """Extract the page number from a footer line, or null for other lines."""
    return regexp_extract(line, _FOOTER_PATTERN, 1).try_cast("long")


def extract_footer_page_count(line: Column) -> Column:
    """Extract the statement's total page count from a footer line, or null if there is none."""
    return blank_to_null(regexp_extract(line, _FOOTER_PATTERN, 2)).try_cast("long")
