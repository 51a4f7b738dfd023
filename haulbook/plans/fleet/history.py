"""Build and load the fleet-wide trip history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    explode,
    expr,
    last_day,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from haulbook.functions.numbers import MEASURE_TYPE
from haulbook.operators.joins import Dimension, shuffle_join
from haulbook.plans.statements import trips
from haulbook.plans.statements.rules import CORRECTED_RULES
from haulbook.sinks.runs import RunLog
from haulbook.sources.saves import get_monthly_files
from haulbook.sources.tables import (
    LINE_ORDER,
    LINES,
    REPORT_FILES,
    WIDE_LINES,
    extract_first_column_lines,
)

TRIP_HISTORY_SCHEMA = (
    "report_id long, layout string, line_no long, carrier string, month date, plate string, "
    f"trip_date date, mpal {MEASURE_TYPE}, stops long, amount {MEASURE_TYPE}"
)


def trip_history(
    report_files: DataFrame, lines: DataFrame, wide_lines: DataFrame
) -> DataFrame:
    """Return the corrected trips from each carrier's current monthly statements, in either layout.

    ``month`` is the statement month, so a trip billed late has a ``trip_date`` outside it.
    There is no fallback to an older version of a statement if the latest one is unusable.
    """
    current_reports = Dimension(
        get_monthly_files(report_files).select("report_id", "carrier", "month")
    )
    line_order = LINE_ORDER.keyed_by("report_id", "layout")
    all_lines = lines.withColumn("layout", lit("plain")).unionByName(
        extract_first_column_lines(wide_lines).withColumn("layout", lit("wide"))
    )
    filtered_lines = current_reports.thin_out(all_lines, ["report_id"])

    typed_trips = trips.build_typed_trips(
        trips.extract_totals_lines(filtered_lines, CORRECTED_RULES, line_order),
        CORRECTED_RULES,
        line_order,
    )
    valid_trips = trips.filter_valid_trips(typed_trips, CORRECTED_RULES).withColumn(
        "amount", trips.stated_amount()
    )
    return current_reports.join_to(
        valid_trips.drop("tokens"), ["report_id"], skewed_like=all_lines
    ).select(
        "report_id",
        "layout",
        "line_no",
        "carrier",
        "month",
        col("reg_number").alias("plate"),
        "trip_date",
        "mpal",
        "stops",
        "amount",
    )


def read_trip_history(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the `trip_history` that a job wrote to ``output_path``."""
    history = RunLog(spark, output_path).read(
        "history", TRIP_HISTORY_SCHEMA, required=True
    )
    return history.select(*StructType.fromDDL(TRIP_HISTORY_SCHEMA).names)


def load_trip_history(
    spark: SparkSession, archive: str, history_path: str | None = None
) -> DataFrame:
    """Build `trip_history` from an archive, or read it from ``history_path`` to skip parsing."""
    if history_path:
        return read_trip_history(spark, history_path)
    return trip_history(
        *(table.load(spark, archive) for table in (REPORT_FILES, LINES, WIDE_LINES))
    )


def check_statement_months(report_files: DataFrame, history: DataFrame) -> DataFrame:
    """Label each month from a carrier's first statement to its last as missing, unusable or ok."""
    usable_reports = history.select(
        "report_id", lit(True).alias("has_trips")
    ).distinct()
    statement = struct("report_id", "saved_on", "has_trips")
    # File names can encode only 1,200 months, which bounds the size of each carrier's map.
    carriers = (
        shuffle_join(
            get_monthly_files(report_files), usable_reports, ["report_id"], "left"
        )
        .groupBy("carrier")
        .agg(
            map_from_entries(collect_list(struct("month", statement))).alias(
                "statements"
            ),
            sequence(F.min("month"), F.max("month"), expr("INTERVAL 1 MONTH")).alias(
                "months"
            ),
        )
    )
    months = carriers.withColumn("month", explode("months"))
    months = months.withColumn("file", try_element_at("statements", col("month")))
    status = when(col("file").isNull(), "missing").when(col("file.has_trips"), "ok")
    return months.select(
        "carrier",
        "month",
        status.otherwise("unusable").alias("status"),
        "file.report_id",
        datediff("file.saved_on", last_day("month")).alias("days_after"),
    )
