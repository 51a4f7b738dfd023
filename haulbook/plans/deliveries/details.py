"""Parse delivery lines into raw rows, typed rows, or rows enriched with their vehicle and trip."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from haulbook.functions.delivery_line import (
    DELIVERY_FIELDS,
    delivery_match,
    is_delivery_candidate,
)
from haulbook.functions.markers import has_marker, is_totals_line
from haulbook.functions.numbers import MEASURE_TYPE, parse_decimal
from haulbook.functions.text import blank_to_null, is_full_match
from haulbook.operators.evaluation import with_columns_no_pushdown
from haulbook.operators.fill import fill_gaps
from haulbook.operators.joins import Dimension
from haulbook.plans.statements.trips import VEHICLE_DAY_KEY, header_values
from haulbook.sinks.runs import RunLog
from haulbook.sources.pages import (
    PAGE_KEY,
    deduplicate_pages,
    partition_pages_into_blocks,
    explode_page_lines,
)
from haulbook.sources.saves import get_monthly_files
from haulbook.sources.tables import PAGE_ORDER, PAGES, REPORT_FILES

DELIVERY_KEY = (*PAGE_KEY, "pos")
NUMBER_FIELDS = ("mpal", "km", "staw", "waga_br", "waga_przel", "kwota")
DELIVERY_HISTORY_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in DELIVERY_KEY),
        "carrier string, month date",
        *(
            f"{n} {MEASURE_TYPE if n in NUMBER_FIELDS else 'string'}"
            for n in DELIVERY_FIELDS
        ),
        "n_bad int",
    ]
)


def parse_deliveries(
    lines: DataFrame, fields: Sequence[str] = DELIVERY_FIELDS
) -> DataFrame:
    """Filter to delivery lines and replace ``line`` with the given fields as string columns.

    ``fields`` must include ``nr``. Missing optional fields are null.
    """
    line, match = col("line"), col("match")
    candidates = lines.filter(is_delivery_candidate(line))
    matched = with_columns_no_pushdown(
        candidates, {"match": delivery_match(line, fields)}
    )
    return (
        matched.filter(match[list(fields).index("nr")] != "")
        .withColumns({name: blank_to_null(match[i]) for i, name in enumerate(fields)})
        .drop("line", "match")
    )


def page_deliveries(pages: DataFrame) -> DataFrame:
    """Extract the 15 string fields of every delivery line in the PDFs."""
    return parse_deliveries(explode_page_lines(deduplicate_pages(pages)))


def parse_current_statements(
    parse_pages: Callable[[DataFrame], DataFrame], saves: DataFrame, pages: DataFrame
) -> DataFrame:
    """Apply ``parse_pages`` to the current monthly statements and add carrier and month.

    Pages are only pre-filtered; the exact join runs after parsing, so it never shuffles page text.
    """
    current_reports = Dimension(
        get_monthly_files(saves).select("report_id", "carrier", "month")
    )
    parsed = parse_pages(current_reports.thin_out(pages, ["report_id"]))
    return current_reports.join_to(parsed, ["report_id"], skewed_like=pages)


def delivery_history(saves: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the typed deliveries of the current monthly statements.

    A rate printed without a zone is parsed into the zone column, so it is moved to the rate column.
    Malformed numbers become null and are counted in ``n_bad``; their rows are kept.
    """
    deliveries = parse_current_statements(page_deliveries, saves, pages)
    zone, rate = col("stref"), col("staw")
    is_rate_in_zone = rate.isNull() & is_full_match(zone, "[0-9]+")
    deliveries = deliveries.withColumns(
        {
            "stref": when(is_rate_in_zone, lit(None)).otherwise(zone),
            "staw": when(is_rate_in_zone, zone).otherwise(rate),
        }
    )
    n_non_null = sum(col(name).isNotNull().cast("int") for name in NUMBER_FIELDS)
    typed = deliveries.withColumn("n_printed", n_non_null).withColumns(
        {name: parse_decimal(col(name)) for name in NUMBER_FIELDS}
    )
    n_bad = col("n_printed") - n_non_null
    return typed.select(
        *DELIVERY_KEY, "carrier", "month", *DELIVERY_FIELDS, n_bad.alias("n_bad")
    )


def read_delivery_history(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the `delivery_history` table that a job wrote under ``output_path``."""
    history = RunLog(spark, output_path).read(
        "history", DELIVERY_HISTORY_SCHEMA, required=True
    )
    return history.select(*StructType.fromDDL(DELIVERY_HISTORY_SCHEMA).names)


def load_delivery_history(
    spark: SparkSession, archive: str, history_path: str | None = None
) -> DataFrame:
    """Compute an archive's `delivery_history`, or read it from ``history_path`` to skip parsing."""
    if history_path:
        return read_delivery_history(spark, history_path)
    return delivery_history(
        REPORT_FILES.load(spark, archive), PAGES.load(spark, archive)
    )


def deliveries_in_context(pages: DataFrame) -> DataFrame:
    """Return each delivery with the preceding vehicle and date and the following totals line.

    Pages are partitioned into blocks before being exploded, so individual lines are never shuffled.
    """
    line = col("line")
    lines = explode_page_lines(partition_pages_into_blocks(pages))
    annotated = lines.withColumns(
        {
            "marker": when(has_marker(line), line),
            "totals_line": when(is_totals_line(line), line),
        }
    ).withColumns(header_values(column="marker"))
    filled = fill_gaps(annotated, PAGE_ORDER, down=VEHICLE_DAY_KEY, up=["totals_line"])
    fields = ("nr", "stop_kod")
    return parse_deliveries(filled, fields).select(
        *DELIVERY_KEY, *fields, *VEHICLE_DAY_KEY, "totals_line"
    )
