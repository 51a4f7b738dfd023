"""Find billed shipments that the delivery export skips because their line is malformed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, struct, when

from haulbook.functions.delivery_line import (
    REPAIRS,
    delivery_match,
    is_delivery,
    extract_shipment_number,
)
from haulbook.functions.numbers import parse_decimal
from haulbook.functions.text import blank_to_null
from haulbook.sources.pages import PAGE_KEY, deduplicate_pages, explode_page_lines

# Parsers for the fields that no repair can corrupt.
_RECOVERED_FIELD_PARSERS = {
    "start_kod": blank_to_null,
    "stop_kod": blank_to_null,
    "mpal": parse_decimal,
    "kwota": parse_decimal,
}


def find_unmatched_deliveries(pages: DataFrame) -> DataFrame:
    """Return the PDF lines that contain a shipment number but do not match the delivery pattern."""
    line = col("line")
    return (
        explode_page_lines(deduplicate_pages(pages))
        .filter(~is_delivery(line))
        .select(*PAGE_KEY, "pos", extract_shipment_number(line).alias("nr"), "line")
        .filter(col("nr").isNotNull())
    )


def recover_delivery_fields(unmatched: DataFrame) -> DataFrame:
    """Recover the lane, load, amount and mismatch ``cause`` for `find_unmatched_deliveries` rows.

    Repairs are applied cumulatively until the line parses as a delivery, and the last one applied
    is reported as the cause. If none succeeds, the cause is ``unknown`` and the fields are null.
    """
    text, attempts = col("line"), []
    for cause, repair in REPAIRS.items():
        text = repair(text)
        result = struct(lit(cause).alias("cause"), text.alias("line"))
        attempts.append(when(is_delivery(text), result))

    repaired = unmatched.withColumn("repaired", coalesce(*attempts))
    matched = repaired.withColumn(
        "match", delivery_match(col("repaired.line"), [*_RECOVERED_FIELD_PARSERS])
    )
    return matched.select(
        *PAGE_KEY,
        "pos",
        "nr",
        coalesce("repaired.cause", lit("unknown")).alias("cause"),
        *[
            parse(get("match", i)).alias(name)
            for i, (name, parse) in enumerate(_RECOVERED_FIELD_PARSERS.items())
        ],
    )
