"""Test that queries that iterate, fit models or read files back handle empty input."""

import pytest

from haulbook.catalog import QUERIES

QUERY_NAMES = [
    "build_report_bundle",
    "resume_report_backfill",
    "process_report_folder",
    "export_delivery_details",
    "export_sheet_csv",
    "write_upload_workbooks",
    "process_wide_uploads",
    "settle_carrier_months",
    "delivery_history",
    "fleet_rollup",
    "statement_families",
    "shortest_lane_km",
    "approx_busiest_sites",
    "delivery_charge_model",
    "missing_zone_model",
    "vehicle_load_forecast",
    "vehicle_usage_segments",
]


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_empty_archive_returns_no_rows(spark, empty_archive, name):
    assert QUERIES[name](spark, empty_archive).collect() == []
