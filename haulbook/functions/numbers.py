"""Parse and format statement numbers. Exact decimals keep sums independent of partitioning."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_number,
    lit,
    replace,
    rtrim,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from haulbook.functions.text import is_full_match

MEASURE_TYPE = "decimal(18,9)"
TOTAL_TYPE = "decimal(28,9)"

_INTEGER_PATTERN = "[+-]?[0-9]{1,9}"
_DECIMAL_PATTERN = _INTEGER_PATTERN + "(?:[,.][0-9]{1,9})?"


def parse_decimal(text: Column) -> Column:
    """Parse a number with up to nine digits on each side of a decimal comma or point, else null."""
    normalized = replace(text, lit(","), lit("."))
    return when(
        is_full_match(text, _DECIMAL_PATTERN), normalized.try_cast(MEASURE_TYPE)
    )


def parse_whole(text: Column) -> Column:
    """Parse an integer of up to nine digits. Return null for other text, including ``4,0``."""
    return when(is_full_match(text, _INTEGER_PATTERN), text.try_cast("long"))


def total(measure: Column | str) -> Column:
    """Sum a decimal measure, casting to a type with enough headroom for further exact arithmetic."""
    return F.sum(measure).cast(TOTAL_TYPE)


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide as doubles without rounding, returning null if the divisor is zero or null."""
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def plain_number(value: Column) -> Column:
    """Format a number exactly, without trailing zeros or an exponent: ``12.5``, ``12`` or ``0``."""
    decimal_value = value.cast(TOTAL_TYPE)
    # Casting to string may use scientific notation for values near zero.
    is_near_zero = F.abs(decimal_value) < lit(Decimal("0.00001"))
    formatted = when(is_near_zero, format_number(decimal_value, 9)).otherwise(
        decimal_value.cast("string")
    )
    return when(value == 0, "0").otherwise(rtrim(rtrim(formatted, lit("0")), lit(".")))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, as the last step before presenting a result."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
