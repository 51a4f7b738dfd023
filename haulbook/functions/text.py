"""General text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_replace, translate

# Regex character class for Unicode whitespace, including tabs and no-break spaces.
WHITESPACE_PATTERN = r"[[ \t\n\x0B\f\r\x1C\x1D\x1E\x1F\x85]\p{Z}]"

# Polish letters with diacritics, and their ASCII equivalents in the same order.
POLISH_LETTERS = "ąćęłńóśźżĄĆĘŁŃÓŚŹŻ"
_BASE_LETTERS = "acelnoszzACELNOSZZ"


def blank_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` would only remove spaces."""
    leading = rf"\A{WHITESPACE_PATTERN}++"
    trailing = rf"(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z"
    return regexp_replace(text, f"{leading}|{trailing}", "")


def remove_diacritics(text: Column) -> Column:
    """Replace Polish letters with their ASCII equivalents."""
    return translate(text, POLISH_LETTERS, _BASE_LETTERS)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches the entire text. Unlike ``$``, allow no trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")
