"""Date parsing expressions. Invalid dates return null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, last_day, lit, sequence, when

from haulbook.functions.text import is_full_match


def guessed_date(text: Column) -> Column:
    """Parse ``NN-NN-NN``, inferring the format from the first number.

    The first number is treated as the month if at most 12, as the day if at most 31, and otherwise
    as the year. So ``03-04-25`` is 4 March but ``13-04-25`` is 13 April.
    """
    first, second, third = _split_date_parts(text)
    return (
        when(first <= "12", _build_date(year=third, month=first, day=second))
        .when(first <= "31", _build_date(year=third, month=second, day=first))
        .otherwise(_build_date(year=first, month=second, day=third))
    )


def day_first_date(text: Column) -> Column:
    """Parse ``NN-NN-NN`` as ``DD-MM-YY``, the format that statements use."""
    day, month, year = _split_date_parts(text)
    return _build_date(year, month, day)


def iso_date(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DD`` date in the years 2000 to 2099."""
    return when(is_full_match(text, r"20\d\d-\d\d-\d\d"), text.try_cast("date"))


def days_of_month(month: Column) -> Column:
    """Return an array of all dates in the month that starts on ``month``."""
    return sequence(month, last_day(month))


def _split_date_parts(text: Column) -> tuple[Column, Column, Column]:
    return text.substr(1, 2), text.substr(4, 2), text.substr(7, 2)


def _build_date(year: Column, month: Column, day: Column) -> Column:
    return concat(lit("20"), year, lit("-"), month, lit("-"), day).try_cast("date")
