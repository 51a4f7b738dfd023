"""Tests that queries on stored histories return the same rows without reading raw statements."""

import inspect
import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from haulbook.catalog import QUERIES
from haulbook.jobs.settlements import read_carrier_disputes, write_monthly_settlements
from haulbook.specifications import load_specification, list_specifications
from tests.support import assert_matches_sql, rows

HISTORY_BY_QUERY = {
    name: (
        "trip-history"
        if "load_trip_history" in inspect.getsource(query)
        else "delivery-history"
    )
    for name, query in QUERIES.items()
    if "history" in inspect.signature(query).parameters
}


@pytest.fixture(scope="module")
def settled(spark, archive, tmp_path_factory):
    """Write a settlement and both histories to a folder with no archive table but report_files."""
    folder = tmp_path_factory.mktemp("settled")
    shutil.copy(f"{archive}/report_files.parquet", folder)
    return str(folder), write_monthly_settlements(spark, archive, str(folder)).collect()


def test_all_history_queries_run_on_stored_history(spark, archive, settled):
    folder, _ = settled

    def validate_and_count_rows(name):
        result_df = QUERIES[name](
            spark, folder, history=f"{folder}/{HISTORY_BY_QUERY[name]}"
        )
        if name in list_specifications():
            return assert_matches_sql(result_df, load_specification(name), archive)
        return result_df.count()

    with ThreadPoolExecutor(4) as pool:
        assert len(HISTORY_BY_QUERY) == 27 and all(
            pool.map(validate_and_count_rows, HISTORY_BY_QUERY)
        )


def test_settlement_from_stored_histories_overwrites_previous_run(spark, settled):
    folder, months = settled
    history_paths = f"{folder}/trip-history", f"{folder}/delivery-history"
    assert rows(
        write_monthly_settlements(spark, folder, folder, *history_paths)
    ) == sorted(months)
    carrier = max(months, key=lambda month: month.n_disputed).carrier
    carrier_months = [month for month in months if month.carrier == carrier]
    disputes = read_carrier_disputes(spark, folder, carrier).collect()
    assert len(disputes) == sum(month.n_disputed for month in carrier_months) > 0
    claimed_amount = sum(
        month.double_kwota + month.rate_excess for month in carrier_months
    )
    assert sum(dispute.disputed or 0 for dispute in disputes) == claimed_amount


def test_missing_history_raises_instead_of_returning_empty_result(
    spark, archive, tmp_path
):
    with pytest.raises(FileNotFoundError):
        QUERIES["fleet_rollup"](spark, archive, history=str(tmp_path))
