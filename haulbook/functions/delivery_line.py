"""Parse the 15 fields of a delivery line, which bills one shipment.

    25116 Kielce 90001 Łódź Skład 000003000000059 2,9 46 B 16 1400 / 1400 1 75,08 7100 628

The fields are the origin's code and town, the destination's code and town, the site, the shipment
number, the load in pallet spaces, the distance, the zone, the rate, the gross and the converted
weight, the amount, the cost centre and the account.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    split,
)

from haulbook.functions.text import POLISH_LETTERS, WHITESPACE_PATTERN

# Field names in printed order, and the regex with one capture group per field. In the regex, L is
# a placeholder for ASCII and Polish letters, hyphen and space.
DELIVERY_FIELDS = (
    "start_kod",
    "start_miasto",
    "stop_kod",
    "stop_miasto",
    "miejsce",
    "nr",
    "mpal",
    "km",
    "stref",
    "staw",
    "waga_br",
    "waga_przel",
    "kwota",
    "kosztow",
    "konto",
)
DELIVERY_PATTERN = (
    r"(\d{2,5})\s+([L]+)\s+(\d{2,5})\s+([L]+)\s+([L0-9&.]+)\s+(\d{15})\s+(\d+,\d+|\d+)\s+(\d+)\s+"
    r"(\w+)?\s*(\d+)?\s+([\d,]+)\s*/\s+([\d,]+)\s+\d\s+([\d,]+)?\s+(\d+)?\s+(\d+)?"
)

# Names may contain spaces, so DELIVERY_PATTERN can backtrack catastrophically on a run of them.
# This version captures the same groups but tries only the splits that could match first: a name
# starts after the whitespace or consists of its last spaces, and backtracks no more than needed.
_HEAD_PATTERN = (
    r"(\d{2,5}+)(?:\s++|(?>\s+(?= \s)))([L]+)(?! \s)\s++(\d{2,5}+)"
    r"(?:\s++|(?>\s+(?= \s))|(?>\s+(?= \s+? \s)))([L]+)(?!   \s| ++[[L]&&[^ ]]++ ++[L])"
    r"(?:\s++|(?>\s+(?= \s)))([L0-9&.]+)(?! \s)\s++"
)
_TAIL_PATTERN = (
    r"(\d{15})\s++(\d++(?:,\d++)?)\s++(\d++)(?:\s++(\w++)(?:\s++(\d++))?|\s)"
    r"\s++([\d,]++)\s*+/\s++([\d,]++)\s++\d\s+([\d,]++)?\s+(\d++)?\s+(\d++)?"
)

# The head matches within one run of _HEAD_CHAR_CLASS characters and could start at any number in
# it. To limit retries, a run far from the line's end is searched only if a lookahead finds a tail.
_HEAD_CHAR_CLASS = r"[L0-9&.\d\s]"
_NON_CAPTURING_TAIL = re.sub(r"\((?!\?)", "(?:", _TAIL_PATTERN)
_SAFE_PATTERN = (
    rf"(?<!{_HEAD_CHAR_CLASS})(?>(?!(?s:.{{256}}))|(?={_HEAD_CHAR_CLASS}*?{_NON_CAPTURING_TAIL}))"
    rf"{_HEAD_CHAR_CLASS}*?{_HEAD_PATTERN}{_TAIL_PATTERN}"
)

# Java uses a lookup table for single ASCII characters but tests other class members one by one.
# Listing the former and guarding the latter with a range makes matching more than twice as fast.
_NAME_CHARACTERS = rf"[{string.ascii_letters} \-][[\x80-\x{{17F}}]&&[{POLISH_LETTERS}]]"

# Java's shorthand classes are ASCII-only, but statements contain no-break spaces and non-ASCII letters.
_UNICODE_PATTERN = (
    _SAFE_PATTERN.replace("L", _NAME_CHARACTERS)
    .replace(r"\d", r"\p{Nd}")
    .replace(r"\w", r"[\p{L}\p{N}_]")
    .replace(r"\s", WHITESPACE_PATTERN)
)
_SEPARATOR = ";"
_MIN_DELIVERY_LENGTH = len("11 a 22 b c 123456789012345 1 1  1/ 1 1   ")


def is_delivery_candidate(line: Column) -> Column:
    """Prefilter cheaply on length and the slash between the weights. Every delivery line passes."""
    return (octet_length(line) >= _MIN_DELIVERY_LENGTH) & line.contains("/")


def delivery_match(line: Column, fields: Sequence[str] = DELIVERY_FIELDS) -> Column:
    """Extract ``fields`` from the line's first delivery match as an array, with '' where missing.

    The regex runs once regardless of the number of fields: the line is replaced by its capture
    groups, joined by a separator that no field can contain. All fields are '' if there is no match.
    """
    if len(fields) == 1:
        return array(
            regexp_extract(line, _UNICODE_PATTERN, DELIVERY_FIELDS.index(*fields) + 1)
        )
    group_refs = [f"${DELIVERY_FIELDS.index(name) + 1}" for name in fields]
    full_line_pattern = rf"(?s)\A(?:.*?{_UNICODE_PATTERN})?.*+"
    return split(
        regexp_replace(line, full_line_pattern, _SEPARATOR.join(group_refs)), _SEPARATOR
    )


def is_delivery(line: Column) -> Column:
    """Check whether the delivery pattern matches anywhere in the line."""
    return is_delivery_candidate(line) & line.rlike(_UNICODE_PATTERN)


def extract_shipment_number(line: Column) -> Column:
    """Extract the line's first run of exactly 15 digits, or null if there is none."""
    return regexp_substr(line, lit(r"(?<![0-9])[0-9]{15}(?![0-9])"))


def _pad_trailing_separators(line: Column) -> Column:
    """Append spaces, since the last three fields are optional but their separators are required."""
    return concat(line, lit("   "))


def _normalize_postal_codes(line: Column) -> Column:
    """Remove the hyphen from postal codes, so ``25-116`` becomes ``25116``."""
    return regexp_replace(line, "(?<![0-9])([0-9]{2})-(?=[0-9])", "$1")


def _replace_unsupported_characters(line: Column) -> Column:
    """Replace quotes, brackets and unsupported letters with ``x``, which is valid in a name."""
    unsupported_pattern = (
        rf"[^A-Za-z{POLISH_LETTERS}&.,/\-\p{{Nd}}{WHITESPACE_PATTERN}]"
    )
    return regexp_replace(line, unsupported_pattern, "x")


# Maps common delivery line defects to their repair functions, least invasive first.
REPAIRS = {
    "trimmed_end": _pad_trailing_separators,
    "hyphenated_code": _normalize_postal_codes,
    "foreign_characters": _replace_unsupported_characters,
}
