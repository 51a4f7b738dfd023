"""Ingest CSV files into the lines and roster used to build a bundle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, transform, when

from haulbook.functions.csv_text import first_field
from haulbook.functions.file_names import name_fault
from haulbook.functions.markers import has_marker
from haulbook.operators.fill import RowOrder
from haulbook.operators.joins import Dimension
from haulbook.plans.reports.bundle import Bundle, build_bundle, build_report_outcomes
from haulbook.plans.statements import trips
from haulbook.plans.statements.rules import STANDARD_RULES, ParseRules
from haulbook.sources.csv_files import read_csv_files
from haulbook.sources.csv_records import one_column_lines
from haulbook.sources.tables import LINE_ORDER
from haulbook.sources.uploads import UNREADABLE, parse_uploads
from haulbook.workspace import materialize


@dataclass(frozen=True)
class IngestedFiles:
    """A set of files, read once and materialized. Each file is a separate report.

    Attributes:
        roster: One row per file, with a ``status`` and ``reason`` if it could not be read.
        lines: The lines of the readable files. Lines without a marker are null.
    """

    roster: DataFrame
    lines: DataFrame
    order: RowOrder

    @classmethod
    def of_uploads(
        cls, uploads: DataFrame, header: bool = True, width: int = 1
    ) -> IngestedFiles:
        """Ingest each distinct upload of at most ``width`` columns, keyed by ``upload_id``."""
        files = materialize(parse_uploads(uploads, width, _marker_field))
        roster = files.drop("records", "records_before")
        return cls(
            roster, one_column_lines(files, header), LINE_ORDER.keyed_by("upload_id")
        )

    @classmethod
    def of_files(
        cls,
        files: DataFrame,
        root: str,
        keys: Sequence[str],
        header: bool = True,
        width: int = 1,
    ) -> IngestedFiles:
        """Ingest the listed ``files`` under ``root``, keyed by ``keys``.

        The roster keeps all columns of ``files``, which must be cheap to recompute. Files without
        a ``.csv`` extension are rejected without being read.
        """
        name_error = name_fault(col("path"))
        chunks = read_csv_files(files.filter(name_error.isNull()), root, width)
        chunks = materialize(
            chunks.withColumn("records", transform("records", _marker_field))
        )
        is_unreadable = col("reason").isNotNull()
        reasons = (
            chunks.filter(is_unreadable)
            .groupBy(*keys)
            .agg(F.min("reason").alias("reason"))
        )
        read_errors = Dimension(reasons)
        roster = read_errors.join_to(files, keys, "left").withColumns(
            {
                "status": coalesce(name_error, when(is_unreadable, UNREADABLE)),
                "reason": coalesce(name_error, "reason"),
            }
        )
        lines = one_column_lines(read_errors.join_to(chunks, keys, "anti"), header)
        return cls(roster, lines, LINE_ORDER.keyed_by(*keys))

    def bundle(self, rules: ParseRules = STANDARD_RULES) -> Bundle:
        """Build the sheets of the valid files and the outcome of every file."""
        return build_bundle(self.lines, rules, self.order, roster=self.roster)

    def trips(self) -> DataFrame:
        """Return the trips of the valid files."""
        return trips.read_trips(self.lines, order=self.order)

    def outcomes(self) -> DataFrame:
        """Return the same ledger as `bundle`, without building any sheets."""
        totals_lines = trips.extract_totals_lines(self.lines, order=self.order)
        typed_trips = trips.build_typed_trips(totals_lines, order=self.order)
        return build_report_outcomes(self.roster, typed_trips, self.order.keys)


def _marker_field(record: Column) -> Column:
    """Return a record's first field if the record contains a marker, otherwise null.

    Trip parsing needs nothing else from the record.
    """
    return when(has_marker(record), first_field(record))
