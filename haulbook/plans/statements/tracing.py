"""Diagnostic views that show how each line was parsed, for tracing a value back to its source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from haulbook.functions import markers
from haulbook.functions.dates import day_first_date, guessed_date
from haulbook.operators.fill import fill_gaps
from haulbook.plans.statements.trips import (
    VEHICLE_DAY_KEY,
    header_values,
    marker_lines,
    raw_measures,
)
from haulbook.sources.tables import LINE_ORDER


def label_lines(lines: DataFrame) -> DataFrame:
    """Label every line with its ``kind``, forward-filled vehicle and date, and raw measures."""
    line = col("line")
    # Null out the text of non-marker lines to reduce shuffle size.
    blocks = LINE_ORDER.split(
        lines.withColumn("line", when(markers.has_marker(line), line))
    )
    kind = (
        when(col("reg_number").isNotNull(), "vehicle")
        .when(col("date_text").isNotNull(), "date")
        .when(markers.is_totals_line(line), "totals")
        .otherwise("other")
    )
    labeled = blocks.withColumns(header_values()).withColumn("kind", kind)
    filled = fill_gaps(labeled, LINE_ORDER, down=VEHICLE_DAY_KEY)
    tokens = when(markers.is_totals_line(line), markers.totals_tokens(line))
    output_columns = ("report_id", "line_no", "kind", *VEHICLE_DAY_KEY)
    with_tokens = filled.select(*output_columns, tokens.alias("tokens"))
    return with_tokens.withColumns(raw_measures()).drop("tokens")


def compare_date_parses(lines: DataFrame) -> DataFrame:
    """Parse each report's date strings with both an inferred format and a day-first format.

    ``ambiguous`` flags the strings for which the two formats produce different dates.
    """
    line = col("line")
    date_text = col("date_text")
    return (
        marker_lines(lines)
        .filter(line.startswith(markers.DATE_MARKER))
        .groupBy("report_id", markers.extract_date_token(line).alias("date_text"))
        .agg(count("*").alias("n_lines"))
        .filter(date_text.isNotNull())
        .withColumns(
            {
                "guessed_date": guessed_date(date_text),
                "day_first_date": day_first_date(date_text),
            }
        )
        .withColumn(
            "ambiguous",
            coalesce(col("guessed_date") != col("day_first_date"), lit(False)),
        )
    )
