"""Column expressions for parsing, validating and sanitizing file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    left,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    url_encode,
    when,
)

from haulbook.functions.text import is_full_match, remove_diacritics

CSV_EXTENSION = ".csv"
OUTPUT_SUFFIX = "_processed"
MAX_NAME_BYTES = 255


def name_fault(file_name: Column) -> Column:
    """Return the error code that rejects an upload before it is read, or null for a valid name."""
    return (
        when(file_name.isNull(), "no_file")
        .when(file_name == "", "empty_name")
        .when(~file_name.endswith(CSV_EXTENSION), "not_csv")
    )


def report_name(file_name: Column) -> Column:
    """Return a CSV file's name without the extension, or null for other files."""
    stem = left(file_name, length(file_name) - len(CSV_EXTENSION))
    return when(file_name.endswith(CSV_EXTENSION), stem)


def output_name(file_name: Column) -> Column:
    """Return the output name for a CSV file's report."""
    return concat(report_name(file_name), lit(OUTPUT_SUFFIX))


def has_monthly_name(file_name: Column) -> Column:
    """Check whether the name matches ``NNNN_NN.csv``, without validating the year or month."""
    return is_full_match(file_name, r"\d{4}_\d{2}\.csv")


def statement_month(file_name: Column) -> Column:
    """Return the first day of the month for a name that is exactly ``20YY_MM.csv``, else null."""
    first_day = concat_ws(
        "-", file_name.substr(1, 4), file_name.substr(6, 2), lit("01")
    )
    is_valid_month = is_full_match(file_name, r"20\d\d_(?:0[1-9]|1[0-2])\.csv")
    return when(is_valid_month, first_day.try_cast("date"))


def sanitize_file_name(text: Column) -> Column:
    """Replace characters that are not safe on every file system. Different inputs can collide."""
    return regexp_replace(remove_diacritics(text), "[^A-Za-z0-9_-]", "_")


def is_valid_name_length(name: Column) -> Column:
    """Check whether a file or folder name is within the file system's length limit."""
    return octet_length(name) <= MAX_NAME_BYTES


def to_folder_name(text: Column) -> Column:
    """Encode any text as a single unique, non-hidden path segment, preventing path traversal.

    Returns the percent-encoded text, or ``~`` plus the text's hash if that is empty or too long.
    """
    encoded = url_encode(text)
    for pattern, escape in ((r"\*", "%2A"), (r"^\.", "%2E"), ("^_", "%5F")):
        encoded = regexp_replace(encoded, pattern, escape)
    hashed_name = concat(lit("~"), sha2(text, 256))
    return when((text != "") & is_valid_name_length(encoded), encoded).otherwise(
        hashed_name
    )
