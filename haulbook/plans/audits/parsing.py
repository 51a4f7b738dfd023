"""Audits for trips that the default parsing rules drop or misattribute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    lit,
    min_by,
    struct,
    substring_index,
    when,
)

from haulbook.functions import markers
from haulbook.functions.csv_text import unquote
from haulbook.functions.numbers import total
from haulbook.operators.evaluation import with_columns_no_pushdown
from haulbook.operators.fill import CHANGED_AT, fill_gaps
from haulbook.operators.joins import join_dimension, shuffle_join
from haulbook.plans.reports.totals import load_and_stops_aggs
from haulbook.plans.statements import trips
from haulbook.plans.statements.trips import VEHICLE_DAY_KEY
from haulbook.sources.csv_records import one_column_lines
from haulbook.sources.tables import LINE_ORDER
from haulbook.sources.uploads import filter_csv_uploads, parse_uploads
from haulbook.workspace import materialize

VARIANTS = ("default", "strict_markers", "reset_date", "vehicle_day")


def compute_rule_impact(lines: DataFrame) -> DataFrame:
    """Compute each report's trips, vehicles, load and stops with each rule fix applied on its own.

    All variants are computed in a single pass over the lines. No report is rejected; trips with an
    invalid number are excluded.
    """
    totals = _totals_with_lineage(
        lines, strict_vehicle=markers.strict_vehicle_from_header(col("line"))
    )
    vehicle_by_variant = {
        "default": col("reg_number"),
        "strict_markers": col("strict_vehicle"),
        "reset_date": when(~_date_is_inherited(), col("reg_number")),
    }
    parsed = materialize(totals.withColumns(trips.parsed_measures()))
    valid_totals = parsed.filter(
        ~trips.has_invalid_measure() & col("date_text").isNotNull()
    )

    trip_cols = ["report_id", "tokens", "mpal", "stops"]
    first_vehicles = [
        min_by(vehicle, when(vehicle.isNotNull(), col("line_no"))).alias(variant)
        for variant, vehicle in vehicle_by_variant.items()
    ]
    deduped_by_report = valid_totals.groupBy(*trip_cols).agg(*first_vehicles)
    deduped_by_report = deduped_by_report.unpivot(
        trip_cols, None, "variant", "reg_number"
    )
    deduped_by_day = (
        valid_totals.select(*trip_cols, *VEHICLE_DAY_KEY).distinct().drop("date_text")
    )
    variant_trips = deduped_by_report.unionByName(
        deduped_by_day.withColumn("variant", lit("vehicle_day"))
    ).filter(col("reg_number").isNotNull())

    metrics = variant_trips.groupBy("report_id", "variant").agg(
        count("*").alias("n_trips"),
        count_distinct("reg_number").alias("n_vehicles"),
        *load_and_stops_aggs(),
    )
    reports = lines.select("report_id").distinct()
    report_variants = reports.withColumn("variant", explode(lit(list(VARIANTS))))
    return shuffle_join(
        report_variants, metrics, ["report_id", "variant"], "left"
    ).na.fill(0)


def find_dropped_totals(lines: DataFrame) -> DataFrame:
    """Return every totals line that is not a valid trip, with the reason.

    A ``repeat`` has the same tokens, vehicle and date as an earlier trip. A ``collision`` has the
    same tokens but a different vehicle or date, so it is a real trip that was wrongly deduplicated.
    """
    totals = materialize(trips.extract_totals_lines(lines))
    duplicate_groups = (
        trips.filter_complete_totals(totals)
        .groupBy("report_id", "tokens")
        .agg(
            F.min(struct("line_no", *VEHICLE_DAY_KEY)).alias("kept"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
    )
    is_duplicate = trips.incomplete_reason().isNull() & (
        col("kept.line_no") < col("line_no")
    )
    same_vehicle_day = (col("kept.reg_number") == col("reg_number")) & (
        col("kept.date_text") == col("date_text")
    )
    duplicate_reason = when(is_duplicate & same_vehicle_day, "repeat").when(
        is_duplicate, "collision"
    )
    joined = join_dimension(totals, duplicate_groups, ["report_id", "tokens"], "left")
    return (
        with_columns_no_pushdown(joined, trips.typed_trip_columns())
        .select(
            "report_id",
            "line_no",
            coalesce(
                trips.incomplete_reason(),
                duplicate_reason,
                trips.invalid_measure_reason(),
            ).alias("reason"),
            *VEHICLE_DAY_KEY,
            when(is_duplicate, col("kept.line_no")).alias("kept_line_no"),
        )
        .filter(col("reason").isNotNull())
    )


def find_suspect_trips(lines: DataFrame) -> DataFrame:
    """Find valid trips with a spurious vehicle, another vehicle's date, or space-shifted fields."""
    line = col("line")
    sets_vehicle = col("reg_number").isNotNull()
    totals = _totals_with_lineage(
        lines,
        vehicle_line_no=when(sets_vehicle, col("line_no")),
        false_vehicle=when(sets_vehicle, ~line.startswith(markers.VEHICLE_PREFIX)),
    )
    tokens_through_stops = substring_index("tokens", " ", markers.STOPS_TOKEN_INDEX + 1)
    flags = {
        "inherited_date": _date_is_inherited(),
        "shifted": tokens_through_stops.contains("  "),
    }
    flagged = trips.build_typed_trips(totals).withColumns(flags).drop("tokens")
    return (
        trips.filter_valid_trips(flagged)
        .filter(col("false_vehicle") | col("inherited_date") | col("shifted"))
        .select(
            "report_id",
            "line_no",
            "reg_number",
            "vehicle_line_no",
            "date_line_no",
            "false_vehicle",
            *flags,
        )
    )


def find_lost_first_records(uploads: DataFrame) -> DataFrame:
    """Find uploads whose CSV header is statement data, and total their trips with and without it."""
    first_record = unquote(get("records", 0))
    parsed = parse_uploads(filter_csv_uploads(uploads)).withColumn(
        "first_record", first_record
    )
    affected = materialize(parsed.filter(markers.has_marker(col("first_record"))))

    header_kept = col("header_kept")
    variant_lines = (
        one_column_lines(affected, header=False)
        .withColumn("header_kept", explode(lit([False, True])))
        .filter(header_kept | (col("line_no") > 0))
    )
    variant_trips = trips.read_trips(
        variant_lines, order=LINE_ORDER.keyed_by("upload_id", "header_kept")
    )
    metrics = variant_trips.groupBy("upload_id").agg(
        count_if(~header_kept).alias("n_trips"),
        total(when(~header_kept, col("mpal"))).alias("mpal"),
        count_if(header_kept).alias("n_trips_if_kept"),
        total(when(header_kept, col("mpal"))).alias("mpal_if_kept"),
    )
    headers = affected.select("upload_id", "first_record")
    return shuffle_join(headers, metrics, ["upload_id"], "left").na.fill(0)


def _totals_with_lineage(lines: DataFrame, **extra_fill_cols: Column) -> DataFrame:
    """Return totals lines with the positions where the date was set and the vehicle last changed."""
    fill_cols = {
        "date_line_no": when(col("date_text").isNotNull(), col("line_no")),
        **extra_fill_cols,
    }
    blocks = LINE_ORDER.split(trips.marker_lines(lines))
    blocks = blocks.withColumns(trips.header_values()).withColumns(fill_cols)
    filled = fill_gaps(
        blocks, LINE_ORDER, down=[*VEHICLE_DAY_KEY, *fill_cols], watch="reg_number"
    )
    return trips.tokenize_totals_lines(filled)


def _date_is_inherited() -> Column:
    return col("date_line_no") < col(CHANGED_AT)
