"""Streaming materialized views, each defining its per-batch facts and how to derive its rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, struct
from pyspark.sql.streaming import StreamingQuery

from haulbook.functions.numbers import TOTAL_TYPE
from haulbook.operators.dedupe import keep_last
from haulbook.operators.joins import Dimension, join_dimension
from haulbook.plans.deliveries.details import DELIVERY_KEY, parse_deliveries
from haulbook.plans.reports.intake import IngestedFiles
from haulbook.plans.reports.totals import (
    daily_totals,
    load_and_stops_aggs,
    vehicle_totals,
)
from haulbook.plans.statements.trips import marker_lines, read_trips
from haulbook.sinks.views import MaterializedView, View
from haulbook.sources.pages import deduplicate_pages, explode_page_lines
from haulbook.sources.saves import FILE_KEY
from haulbook.sources.tables import LINES, PAGES, UPLOADS, Table
from haulbook.streaming.batches import StreamSetup, start_stream

_UPLOAD_ORDER_COLUMNS = ("received_at", "upload_id")


@dataclass(frozen=True)
class LiveTable:
    """A materialized view updated incrementally from the landing files of one source table."""

    source: Table
    extract_facts: Callable[[DataFrame], DataFrame]
    view: View

    def start(self, spark: SparkSession, setup: StreamSetup) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint."""

        def write_batch(
            table: MaterializedView, batch_df: DataFrame, run_name: str
        ) -> None:
            table.apply(self.extract_facts(batch_df), run_name)

        source_df = self.source.stream(spark, setup.landing, setup.files_per_batch)
        return start_stream(source_df, setup, self.stored, write_batch)

    def stored(self, spark: SparkSession, output: str) -> MaterializedView:
        """Return the materialized view as of the last completed batch."""
        return MaterializedView(spark, output, self.view)


def _compute_daily_totals(lines: DataFrame) -> DataFrame:
    """Recompute totals from whole reports, as a late line can move, replace or void any trip."""
    return daily_totals(read_trips(lines))


def _parse_billings(pages: DataFrame) -> DataFrame:
    return parse_deliveries(
        explode_page_lines(deduplicate_pages(pages, "extracted_at")), ["nr", "kwota"]
    )


def _build_shipment_register(billings: DataFrame) -> DataFrame:
    per_report = billings.distinct().groupBy("nr", "report_id")
    per_report = per_report.agg(
        count("*").alias("n_lines"),
        F.min(struct("extracted_at", *DELIVERY_KEY, "kwota")).alias("first"),
    )
    return per_report.groupBy("nr").agg(
        F.sum("n_lines").alias("n_lines"),
        count("*").alias("n_reports"),
        F.min("first")["report_id"].alias("first_report_id"),
        F.min("first")["page_no"].alias("first_page_no"),
        F.min("first")["kwota"].alias("first_kwota"),
    )


def _summarize_uploads(uploads: DataFrame) -> DataFrame:
    ingested = IngestedFiles.of_uploads(uploads.filter(col("carrier").isNotNull()))
    files_dim = Dimension(
        ingested.roster.select(*FILE_KEY, *_UPLOAD_ORDER_COLUMNS), stored=True
    )
    trips = ingested.trips()
    return files_dim.join_to(
        vehicle_totals(trips, ["upload_id"]), ["upload_id"], skewed_like=trips
    )


def _compute_latest_vehicle_totals(summaries: DataFrame) -> DataFrame:
    latest_uploads = keep_last(
        summaries.select(*FILE_KEY, *_UPLOAD_ORDER_COLUMNS),
        FILE_KEY,
        _UPLOAD_ORDER_COLUMNS,
    )
    return (
        join_dimension(
            summaries, latest_uploads.select("upload_id"), ["upload_id"], "semi"
        )
        .distinct()
        .groupBy("carrier", "reg_number")
        .agg(
            count("*").alias("n_files"),
            F.sum("n_trips").alias("n_trips"),
            *load_and_stops_aggs(),
        )
    )


def _compute_upload_outcomes(uploads: DataFrame) -> DataFrame:
    return (
        IngestedFiles.of_uploads(uploads)
        .outcomes()
        .withColumns(
            {
                "received_on": col("received_at").cast("date"),
                "n_trips": coalesce("n_trips", lit(0)),
            }
        )
    )


def _count_outcomes(outcomes: DataFrame) -> DataFrame:
    return (
        outcomes.distinct()
        .groupBy("received_on", "status")
        .agg(
            count("*").alias("n_uploads"),
            count_distinct("carrier").alias("n_carriers"),
            F.sum("n_trips").alias("n_trips"),
        )
    )


# Load, stops and trips per vehicle and day. Statement lines may span batches and be out of order.
DAILY_TOTALS = LiveTable(
    LINES,
    marker_lines,
    View(
        group=("report_id",),
        fact_schema=LINES.schema,
        row_schema=(
            f"report_id long, reg_number string, date_text string, mpal {TOTAL_TYPE}, stops long, "
            "n_records long"
        ),
        derive=_compute_daily_totals,
        large_groups=True,
    ),
)

# One row per shipment number found on PDF pages, so duplicate billing is detected immediately.
SHIPMENT_REGISTER = LiveTable(
    PAGES,
    _parse_billings,
    View(
        group=("nr",),
        fact_schema=(
            "nr string, extracted_at timestamp_ntz, report_id long, page_no long, pos long, "
            "kwota string"
        ),
        row_schema=(
            "nr string, n_lines long, n_reports long, first_report_id long, first_page_no long, "
            "first_kwota string"
        ),
        derive=_build_shipment_register,
    ),
)

# Totals per carrier and vehicle. A corrected upload supersedes the earlier version of its file.
LATEST_VEHICLE_TOTALS = LiveTable(
    UPLOADS,
    _summarize_uploads,
    View(
        group=("carrier",),
        fact_schema=(
            "carrier string, file_name string, received_at timestamp_ntz, upload_id long, "
            f"reg_number string, n_trips long, mpal {TOTAL_TYPE}, stops long"
        ),
        row_schema=(
            f"carrier string, reg_number string, n_files long, n_trips long, mpal {TOTAL_TYPE}, "
            "stops long"
        ),
        derive=_compute_latest_vehicle_totals,
    ),
)

# Daily counts of successful and failed uploads, by status.
UPLOAD_OUTCOMES = LiveTable(
    UPLOADS,
    _compute_upload_outcomes,
    View(
        group=("received_on",),
        fact_schema="received_on date, upload_id long, carrier string, status string, n_trips long",
        row_schema="received_on date, status string, n_uploads long, n_carriers long, n_trips long",
        derive=_count_outcomes,
    ),
)
