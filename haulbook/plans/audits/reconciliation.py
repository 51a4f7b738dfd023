"""Reconcile a statement's totals with its delivery lines and with its source PDF."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count, lit, struct, when

from haulbook.functions import markers
from haulbook.functions.delivery_line import delivery_match, is_delivery_candidate
from haulbook.functions.numbers import parse_decimal, total
from haulbook.operators.fill import fill_gaps
from haulbook.operators.joins import Dimension, shuffle_join
from haulbook.plans.reports.totals import daily_totals
from haulbook.plans.statements import trips
from haulbook.plans.statements.trips import VEHICLE_DAY_KEY
from haulbook.sources.tables import LINE_ORDER


def reconcile_trip_loads(lines: DataFrame) -> DataFrame:
    """Compare each trip's stated load with the sum of the delivery lines above its totals line."""
    return _join_delivery_totals(lines, col("mpal"), "mpal").select(
        "report_id",
        "line_no",
        col("stated").alias("mpal"),
        "n_deliveries",
        col("delivered").alias("delivered_mpal"),
        _reconciliation_status().alias("status"),
    )


def reconcile_trip_amounts(lines: DataFrame) -> DataFrame:
    """Compare each trip's stated amount with the sum of its delivery amounts.

    ``n_unpriced`` counts deliveries with a missing or unparseable amount, which can explain a
    shortfall.
    """
    status = when(col("stated").isNull(), "no_amount").otherwise(
        _reconciliation_status()
    )
    return _join_delivery_totals(lines, trips.stated_amount(), "kwota").select(
        "report_id",
        "line_no",
        col("stated").alias("amount"),
        "n_deliveries",
        (col("n_deliveries") - col("n_readable")).alias("n_unpriced"),
        col("delivered").alias("delivered_amount"),
        status.alias("status"),
    )


def reconcile_pages_and_lines(pages: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare vehicle-day metrics between the PDF and the pasted copy, for reports with both."""
    pdf_reports, csv_reports = (
        df.select("report_id").distinct() for df in (pages, lines)
    )
    common_reports = Dimension(shuffle_join(pdf_reports, csv_reports, ["report_id"]))
    pdf_trips = trips.read_page_trips(
        common_reports.join_to(pages, ["report_id"], "semi")
    )
    csv_trips = trips.read_trips(
        common_reports.join_to(trips.marker_lines(lines), ["report_id"], "semi")
    )

    join_keys = ["report_id", *VEHICLE_DAY_KEY]
    metrics = struct(col("n_records").alias("trips"), "mpal", "stops")
    pdf_totals = daily_totals(pdf_trips).select(*join_keys, metrics.alias("pdf"))
    csv_totals = daily_totals(csv_trips).select(*join_keys, metrics.alias("csv"))
    status = (
        when(col("csv").isNull(), "only_pdf")
        .when(col("pdf").isNull(), "only_csv")
        .when(col("pdf") == col("csv"), "equal")
        .otherwise("differs")
    )
    metric_cols = [
        col(f"{source}.{metric}").alias(f"{source}_{metric}")
        for source in ("pdf", "csv")
        for metric in ("trips", "mpal", "stops")
    ]
    return shuffle_join(pdf_totals, csv_totals, join_keys, "full").select(
        *join_keys, *metric_cols, status.alias("status")
    )


def _join_delivery_totals(lines: DataFrame, stated: Column, field: str) -> DataFrame:
    """Return each trip with its ``stated`` value and its deliveries' ``field`` sum as ``delivered``.

    Deliveries are joined to trips on the totals line's tokens, so both parts of a trip split by a
    page break are counted.
    """
    typed_trips = trips.build_typed_trips(trips.extract_totals_lines(lines)).withColumn(
        "stated", stated
    )
    joined = shuffle_join(
        typed_trips,
        _aggregate_deliveries(lines, field),
        ["report_id", "tokens"],
        "left",
    )
    joined = trips.filter_valid_trips(joined.drop("tokens", *VEHICLE_DAY_KEY))
    return joined.na.fill(0, ["n_deliveries", "n_readable", "delivered"])


def _reconciliation_status() -> Column:
    delivered = col("delivered")
    stated = col("stated")
    return (
        when(col("n_deliveries") == 0, "no_deliveries")
        .when(delivered > stated, "over")
        .when(delivered < stated, "under")
        .otherwise("equal")
    )


def _aggregate_deliveries(lines: DataFrame, field: str) -> DataFrame:
    """Count the deliveries above each report's distinct totals lines and sum their ``field``."""
    line = col("line")
    # Shuffle only the tokens and the field value, packed into one column shared by the fill and its
    # summary. A totals line without tokens still ends the group of deliveries above it. The
    # shipment number identifies a delivery even when its field is missing.
    match = when(is_delivery_candidate(line), delivery_match(line, ["nr", field]))
    payload = array(
        when(
            markers.is_totals_line(line), coalesce(markers.totals_tokens(line), lit(""))
        ),
        when(col("match")[0] != "", col("match")[1]),
    )
    candidates = lines.filter(
        markers.is_totals_line(line) | is_delivery_candidate(line)
    )
    candidates = (
        candidates.withColumn("match", match).withColumn("line", payload).drop("match")
    )
    blocks = LINE_ORDER.split(candidates).withColumns(
        {"tokens": line[0], "figure": line[1]}
    )
    return (
        fill_gaps(blocks, LINE_ORDER, up=["tokens"])
        .filter(col("figure").isNotNull())
        .withColumn("figure", parse_decimal(col("figure")))
        .groupBy("report_id", "tokens")
        .agg(
            count("*").alias("n_deliveries"),
            count("figure").alias("n_readable"),
            total("figure").alias("delivered"),
        )
    )
