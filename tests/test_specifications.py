"""Tests that each query with a SQL specification returns exactly the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from haulbook.catalog import QUERIES
from haulbook.session import overridden
from haulbook.specifications import load_specification, list_specifications
from tests.support import LARGE_SCALE_SETTINGS, assert_matches_sql

SPECIFICATION_BY_QUERY = {
    name: name for name in QUERIES if name in list_specifications()
} | {
    "build_report_bundle": "report_sheets",
    "export_delivery_details": "extract_delivery_details",
}
SETTINGS_BY_ARCHIVE = {"archive": {}, "awkward_archive": LARGE_SCALE_SETTINGS}


@pytest.fixture(scope="module", params=SETTINGS_BY_ARCHIVE)
def comparisons(request, spark):
    """Submit the selected SQL comparisons for one archive and yield their futures by query name.

    Small queries spend most of their time in planning, so four run concurrently.
    """
    archive = request.getfixturevalue(request.param)

    def compare_with_sql(name):
        result = QUERIES[name](spark, archive)
        return assert_matches_sql(
            result, load_specification(SPECIFICATION_BY_QUERY[name]), archive
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    query_names = [
        case["name"] for case in cases if case.get("comparisons") == request.param
    ]
    with overridden(spark, SETTINGS_BY_ARCHIVE[request.param]), ThreadPoolExecutor(
        4
    ) as pool:
        yield {name: pool.submit(compare_with_sql, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


def test_resumed_backfill_matches_uninterrupted_backfill(spark, awkward_archive):
    ledger = QUERIES["resume_report_backfill"](spark, awkward_archive)
    assert {row.run_no for row in ledger.collect()} == {1, 2}
    assert_matches_sql(
        ledger.drop("run_no"), load_specification("backfill_ledger"), awkward_archive
    )


@pytest.mark.parametrize("name", SPECIFICATION_BY_QUERY)
def test_query_matches_sql_specification(comparisons, name):
    n_matching_rows = comparisons[name].result()
    assert n_matching_rows > 0
