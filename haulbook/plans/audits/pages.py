"""Detect missing or duplicated pages in a PDF or its pasted copy.

Trips after such a page may be attributed to the wrong vehicle or date.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, lit

from haulbook.functions import markers
from haulbook.operators.fill import fill_gaps
from haulbook.sources.pages import PAGE_KEY
from haulbook.sources.tables import LINE_ORDER
from haulbook.workspace import materialize


def find_missing_pages(pages: DataFrame) -> DataFrame:
    """Return the ranges of missing or empty pages between page 1 and each report's last page."""
    has_text = (col("page_text") != "").alias("has_text")
    numbered_pages = materialize(
        pages.filter(col("page_no") >= 1).select(*PAGE_KEY, has_text)
    )
    last_pages = numbered_pages.groupBy("report_id").agg(
        F.max("page_no").alias("page_no")
    )
    return _find_page_gaps(numbered_pages.filter("has_text"), last_pages)


def find_paste_errors(lines: DataFrame) -> DataFrame:
    """Find the ``skipped`` or ``repeated`` pages of a pasted statement from its page footers.

    No PDF is required. ``n_pages`` is the number of missing pages or extra copies. Missing trailing
    pages are detected only if the footers include a page count.
    """
    line, page_no = col("line"), col("page_no")
    footers = materialize(
        lines.filter(line.startswith(markers.FOOTER_PREFIX))
        .groupBy("report_id", markers.extract_footer_page(line).alias("page_no"))
        .agg(
            count("*").alias("copies"),
            F.max(markers.extract_footer_page_count(line)).alias("of"),
        )
        .filter(page_no >= 1)
    )
    last_pages = footers.groupBy("report_id").agg(
        F.max(greatest(page_no, "of")).alias("page_no")
    )
    skipped = _find_page_gaps(footers, last_pages).withColumn("fault", lit("skipped"))
    repeated = footers.filter(col("copies") > 1).select(
        "report_id",
        page_no.alias("first_page"),
        page_no.alias("last_page"),
        (col("copies") - 1).alias("n_pages"),
        lit("repeated").alias("fault"),
    )
    return skipped.unionByName(repeated)


def _find_page_gaps(present_pages: DataFrame, last_pages: DataFrame) -> DataFrame:
    """Return the page ranges, from 1 to each report's last page, missing from ``present_pages``.

    Gaps are computed between adjacent pages, so missing page numbers are never enumerated. Page 0
    and the page after the last act as sentinels for leading and trailing gaps.
    """
    page_no = col("page_no")
    next_page = col("next_page")
    sentinels = last_pages.withColumn("page_no", explode(array(lit(0), page_no + 1)))
    boundaries = present_pages.select(*PAGE_KEY).unionByName(sentinels).distinct()

    page_order = replace(LINE_ORDER, position=("page_no",))
    blocks = page_order.split(boundaries).withColumn("next_page", page_no)
    return (
        fill_gaps(blocks, page_order, up=["next_page"])
        .filter(next_page - page_no > 1)
        .select(
            "report_id",
            (page_no + 1).alias("first_page"),
            (next_page - 1).alias("last_page"),
            (next_page - page_no - 1).alias("n_pages"),
        )
    )
