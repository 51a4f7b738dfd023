"""Build report bundles from statements and write them to a bundle store."""

from __future__ import annotations

from pyspark.sql import DataFrame

from haulbook.plans.reports.bundle import build_bundle
from haulbook.plans.reports.outline import Calendar
from haulbook.plans.statements.rules import STANDARD_RULES, WIDE_RULES, ParseRules
from haulbook.sinks.bundles import BundleStore
from haulbook.sources.tables import extract_first_column_lines


def write_bundles(
    lines_df: DataFrame,
    output: str,
    rules: ParseRules = STANDARD_RULES,
    calendar: Calendar | None = None,
) -> BundleStore:
    """Write the five sheets for each valid report and route invalid reports to the rejects table."""
    bundle = build_bundle(lines_df, rules, calendar=calendar)
    store = BundleStore(lines_df.sparkSession, output)
    store.add(bundle)
    return store


def write_wide_bundles(
    wide_lines_df: DataFrame, output: str, calendar: Calendar
) -> BundleStore:
    """Run `write_bundles` on 15-column statements, with the stops sheet over a fixed date range."""
    return write_bundles(
        extract_first_column_lines(wide_lines_df), output, WIDE_RULES, calendar
    )
