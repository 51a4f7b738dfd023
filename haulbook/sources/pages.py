"""Split the text extracted from PDF pages into lines."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode, regexp_count, split

from haulbook.functions.text import blank_to_null
from haulbook.operators.dedupe import drop_duplicates_by_key
from haulbook.operators.fill import BLOCK
from haulbook.operators.running import with_running_sums
from haulbook.sources.tables import PAGE_ORDER

PAGE_KEY = ("report_id", "page_no")


def deduplicate_pages(pages: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per page with non-null text, retaining ``extra_cols``."""
    return partition_pages_into_blocks(pages, *extra_cols).drop(BLOCK)


def partition_pages_into_blocks(pages: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate pages and partition them into `PAGE_ORDER` blocks in a single shuffle."""
    text_df = pages.filter(col("page_text").isNotNull()).select(
        *PAGE_KEY, "page_text", *extra_cols
    )
    return drop_duplicates_by_key(
        PAGE_ORDER.split(text_df), ["report_id", BLOCK, "page_no"]
    )


def explode_page_lines(pages: DataFrame) -> DataFrame:
    """Split ``page_text`` on line feeds into a zero-based ``pos`` and ``line``."""
    exploded = posexplode(split("page_text", "\n")).alias("pos", "line")
    lines = pages.select("*", exploded).drop("page_text")
    return lines.withColumn("pos", col("pos").cast("long"))


def explode_numbered_page_lines(pages: DataFrame) -> DataFrame:
    """Explode pages into lines with a consecutive ``line_no`` within each report.

    The running count is computed over pages before the explode, so lines are never shuffled.
    """
    n_lines = regexp_count("page_text", lit("\n")) + 1
    page_order = replace(PAGE_ORDER, position=("page_no",))
    counts_df = partition_pages_into_blocks(pages).withColumn("n_lines", n_lines)
    counts_df = with_running_sums(
        counts_df, page_order, {"lines_through": col("n_lines")}
    )
    line_no = col("lines_through") - col("n_lines") + col("pos")
    return explode_page_lines(counts_df).select(
        *PAGE_KEY, "pos", line_no.alias("line_no"), "line"
    )


def as_statement_lines(pages: DataFrame) -> DataFrame:
    """Convert pages to statement lines, as if pasted into a sheet, for any line-based job."""
    line = blank_to_null(col("line")).alias("line")
    return explode_numbered_page_lines(pages).select("report_id", "line_no", line)
