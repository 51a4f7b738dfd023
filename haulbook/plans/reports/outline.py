"""Sparse inputs for a report's sheets: per-vehicle daily measures and the report's date axes.

Empty cells are never stored or shuffled. A report's date count is bounded by the calendar, so its
dates fit in a single row, while its vehicles stay distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    posexplode,
    sort_array,
    struct,
)

from haulbook.operators.joins import Dimension
from haulbook.plans.reports.matrices import calendar_days
from haulbook.plans.reports.totals import REPORT_KEY, load_and_stops_aggs
from haulbook.workspace import materialize_with_metrics

Calendar = tuple[date, date]


@dataclass(frozen=True)
class SparseReports:
    """Sparse aggregates for a set of reports.

    Attributes:
        vehicles: One row per report and vehicle, with total ``mpal`` and ``stops``, a ``by_text``
            array of ``(day, mpal, n_records)`` per date string, and a ``by_date`` array of
            ``(day, stops)`` per parsed date.
        reports: One row per report, with sorted ``texts`` and ``dates``, ``n_vehicles``, the number
            of load lists (``n_lists``) and the maximum list length (``longest``).
        longest_list: The maximum load list length across all reports.
    """

    vehicles: DataFrame
    reports: Dimension
    longest_list: int

    @classmethod
    def of(
        cls,
        trips: DataFrame,
        keys: Sequence[str] = REPORT_KEY,
        calendar: Calendar | None = None,
    ) -> SparseReports:
        """Aggregate ``trips``. If ``calendar`` is given, ``dates`` covers exactly that date range."""
        vehicle_key = [*keys, "reg_number"]
        n_records = count("*").alias("n_records")
        text_entry = struct(col("date_text").alias("day"), "mpal", "n_records")
        date_entry = struct(col("trip_date").alias("day"), "stops")
        vehicles = (
            trips.groupBy(*vehicle_key, "trip_date", "date_text")
            .agg(*load_and_stops_aggs(), n_records)
            .repartition(*vehicle_key)
            .groupBy(*vehicle_key, "trip_date")
            .agg(collect_list(text_entry).alias("by_text"), *load_and_stops_aggs())
            .groupBy(*vehicle_key)
            .agg(
                flatten(collect_list("by_text")).alias("by_text"),
                collect_list(date_entry).alias("by_date"),
                *load_and_stops_aggs(),
            )
        )
        max_length_metric = F.max(array_max("by_text.n_records")).alias("longest")
        vehicles, (max_list_length,) = materialize_with_metrics(
            vehicles, max_length_metric
        )
        vehicle_days = vehicles.select(
            *keys, posexplode(arrays_zip("by_text", "by_date"))
        )
        trip_dates = sort_array(collect_set("col.by_date.day"))
        reports = vehicle_days.groupBy(*keys).agg(
            sort_array(collect_set("col.by_text.day")).alias("texts"),
            (calendar_days(*calendar) if calendar else trip_dates).alias("dates"),
            count_if(col("pos") == 0).alias("n_vehicles"),
            count("*").alias("n_lists"),
            F.max("col.by_text.n_records").alias("longest"),
        )
        return cls(vehicles, Dimension(reports), max_list_length or 0)
