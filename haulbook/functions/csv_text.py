"""Column expressions for parsing and validating the CSV dialect that spreadsheets export.

Spark's CSV reader takes files or single records and silently repairs malformed input: with a
single-column schema it truncates an unquoted line at its decimal comma. These expressions take
whole file contents and report such errors instead.

Fields are comma-delimited, and LF, CRLF or CR terminates a record. A field that starts with a
double quote is quoted, and quotes inside it are escaped by doubling. Other quotes and backslashes
are literal. A record whose only field is empty, or just spaces and tabs, is skipped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from haulbook.functions.text import is_full_match

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# All quantifiers are possessive, so matching takes linear time and constant stack on any input.
_FIELD = r'(?:(?:"[^"]*+")++|(?!")[^,\r\n]*+)'
_RECORD_END = r"(?:\r\n|\n|\r|\z)"
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_BLANK_RECORDS = rf'(?:(?:"[ \t]*+"|[ \t]*+){_RECORD_END})*+'


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte order mark (BOM) that some spreadsheets write."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def get_csv_error(text: Column, max_fields: int | None) -> Column:
    """Return an error code, or null for valid CSV with at most ``max_fields`` fields per record."""
    bounded_record_pattern = (
        rf"{_FIELD}(?:,{_FIELD}){{0,{max_fields - 1}}}+" if max_fields else _RECORD
    )
    return (
        when(text.isNull(), "no_content")
        .when(
            is_full_match(text, f"(?:{bounded_record_pattern}{_RECORD_END})*+"),
            lit(None),
        )
        .when(is_full_match(text, f"(?:{_RECORD}{_RECORD_END})*+"), "too_many_fields")
        .otherwise("bad_quoting")
    )


def has_header_width(text: Column, n_fields: int) -> Column:
    """Check whether the first record of a file has exactly ``n_fields`` fields."""
    header_pattern = rf"{_FIELD}(?:,{_FIELD}){{{n_fields - 1}}}{_RECORD_END}"
    return text.rlike(rf"\A{BYTE_ORDER_MARK}?+{_BLANK_RECORDS}{header_pattern}")


def split_csv_records(text: Column) -> Column:
    """Split well-formed CSV text into an array of non-blank records, preserving quotes."""
    record_pattern = rf"\G{_BLANK_RECORDS}(?!\z)({_RECORD}){_RECORD_END}"
    return regexp_extract_all(text, lit(record_pattern), 1)


def split_csv_fields(record: Column) -> Column:
    """Split a record into an array of unquoted fields."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD}),"), 1)
    return when(record.contains('"'), transform(fields, unquote)).otherwise(
        split(record, ",")
    )


def first_field(record: Column) -> Column:
    """Extract the first field of a record, preserving quotes."""
    return regexp_extract(record, rf"\A{_FIELD}", 0)


def ends_inside_quotes(text: Column) -> Column:
    """Check whether text that starts at a field boundary ends inside a quoted field."""
    return is_full_match(text, rf'(?:{_FIELD}[,\r\n])*+(?:"[^"]*+")*+"[^"]*+')


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    content = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def quote_csv_field(value: Column) -> Column:
    """Format a value as a CSV field, quoting only when needed. Null becomes an empty field."""
    needs_quotes = (
        value.contains(",")
        | value.contains('"')
        | value.contains("\n")
        | value.contains("\r")
    )
    quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
    return when(needs_quotes, quoted).otherwise(coalesce(value, lit("")))
