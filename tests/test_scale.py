"""Query plan and worst-case data tests that check the jobs scale to a large cluster."""

import re
import time
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from haulbook.catalog import QUERIES
from haulbook.jobs import exports
from haulbook.operators import fill
from haulbook.operators.fill import DEFAULT_BLOCK_ROWS
from haulbook.operators.graphs import connected_components
from haulbook.plans.deliveries.network import find_destination_pairs
from haulbook.plans.matching.overlaps import find_overlapping_reports
from haulbook.plans.statements import trips
from haulbook.plans.statements.rules import CORRECTED_RULES, STANDARD_RULES, WIDE_RULES
from haulbook.session import overridden
from haulbook.sinks.runs import Run
from haulbook.sources.tables import (
    LINE_ORDER,
    LINES,
    UPLOADS,
    WIDE_LINES,
    extract_first_column_lines,
)
from haulbook.sources.uploads import parse_uploads
from haulbook.workspace import get_shared_folder
from tests.support import make_trip_lines, rows, create_statements_df


def get_final_plan(df):
    df.collect()
    with overridden(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def get_executed_shuffles(df):
    """Return the input columns and partitioning keys of each executed shuffle."""
    df.collect()
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    exchange_ids = re.findall(
        r" Exchange \((\d+)\)", plan.split("== Initial Plan ==")[0]
    )
    details_pattern = r"\({}\) Exchange\nInput (.*)\nArguments: (.*)"
    return [
        re.search(details_pattern.format(node_id), plan).groups()
        for node_id in exchange_ids
    ]


def get_export_shuffle_columns(export_fn, lines, output_dir):
    """Run an export and return the column names in each shuffle of its file-writing step."""
    with patch.object(Run, "write", autospec=True, side_effect=Run.write) as mock_write:
        export_fn(lines, str(output_dir))
    manifest = mock_write.call_args.args[2]
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns, _ in get_executed_shuffles(manifest)
    ]


@pytest.mark.parametrize(
    "rules", [STANDARD_RULES, CORRECTED_RULES], ids=["standard", "corrected"]
)
def test_lines_are_scanned_once_and_parsed_in_the_jvm(spark, archive, rules):
    totals_lines = trips.extract_totals_lines(LINES.load(spark, archive), rules)
    plan = get_final_plan(trips.build_typed_trips(totals_lines, rules))
    assert plan.count("FileScan") == 1
    assert "StringContains(line,Razem)" in plan
    assert not any(
        operator in plan for operator in ("Python", "SinglePartition", "NestedLoop")
    )


def test_block_summaries_reuse_lines_exchange_once(spark):
    filled_df = trips.extract_totals_lines(
        create_statements_df(
            spark, {1: make_trip_lines("A", 1), 2: make_trip_lines("B", 2)}
        )
    )
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = get_final_plan(filled_df)
    assert len(re.findall(r"ReusedExchange \[[^\]]*\bline#", plan)) == 1


def test_wide_lines_scan_is_pruned_to_first_column(spark, archive):
    lines = extract_first_column_lines(WIDE_LINES.load(spark, archive))
    assert "col_b" not in get_final_plan(trips.extract_totals_lines(lines, WIDE_RULES))


@pytest.mark.parametrize(
    "name",
    ["explode_page_lines", "deliveries_with_vehicle", "extract_delivery_details"],
)
def test_page_text_is_scanned_and_shuffled_once_and_is_not_a_shuffle_key(
    spark, archive, name
):
    result = QUERIES[name](spark, archive)
    assert get_final_plan(result).count("FileScan") == 1
    (keys,) = [
        keys
        for columns, keys in get_executed_shuffles(result)
        if "page_text" in columns
    ]
    assert "page_text" not in keys


def test_upload_content_is_not_shuffled(spark, archive):
    assert "content" not in str(
        get_executed_shuffles(parse_uploads(UPLOADS.load(spark, archive)))
    )


def test_workbook_export_shuffles_loads_once_and_does_not_shuffle_text(spark, tmp_path):
    lines = create_statements_df(
        spark,
        {
            1: make_trip_lines("A", 1) + make_trip_lines("B", 2),
            2: make_trip_lines("C", 3),
        },
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffles = get_export_shuffle_columns(exports.export_workbooks, lines, tmp_path)
    assert not any("text" in columns for columns in shuffles)
    assert sum("date_text" in columns for columns in shuffles) == 1


def test_sheet_export_numbers_vehicles_without_shuffling_daily_data(spark, tmp_path):
    lines = create_statements_df(
        spark,
        {
            1: make_trip_lines("A", 1) + make_trip_lines("B", 2),
            2: make_trip_lines("C", 3),
        },
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffles = get_export_shuffle_columns(exports.export_sheets, lines, tmp_path)
    numbering_shuffles = [columns for columns in shuffles if fill.BLOCK in columns]
    assert numbering_shuffles and not any(
        "by_text" in columns for columns in numbering_shuffles
    )
    assert not any("text" in columns for columns in shuffles)


def test_size_estimates_do_not_trigger_broadcast(spark, awkward_archive):
    assert "Broadcast" not in get_final_plan(
        trips.extract_totals_lines(LINES.load(spark, awkward_archive))
    )


def test_forward_fill_of_large_report_is_distributed_across_tasks(spark):
    n_lines = 40 * DEFAULT_BLOCK_ROWS
    line_expr = "CASE id WHEN 0 THEN 'Nr rej. A' WHEN 1 THEN 'Data 13-04-25' ELSE 'Razem 1' END AS line"
    lines = spark.range(n_lines).selectExpr(
        "id div 1000000000 AS report_id", "id AS line_no", line_expr
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        filled_df = trips.extract_totals_lines(lines).withColumn(
            "task", spark_partition_id()
        )
        task_counts = rows(filled_df.groupBy("reg_number", "date_text", "task").count())
    assert {row[:2] for row in task_counts} == {("A", "13-04-25")}
    assert max(row[3] for row in task_counts) < n_lines / 3


def test_block_summaries_of_sparse_report_are_distributed_across_tasks(spark):
    column_exprs = "id div 999999 AS report_id", "id * 1000000 AS line_no", "id"
    lines = spark.range(200_000).selectExpr(*column_exprs)
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        summaries = fill._compute_carry_in_values(
            LINE_ORDER.split(lines), LINE_ORDER, ["id"], [], None
        )
        task_counts = rows(summaries.groupBy(spark_partition_id()).count(), "count")
    assert max(task_counts)[0] < 200_000 / 3


def test_shipment_number_shared_by_all_reports_does_not_generate_pairs(spark):
    own_number_expr = "if(id = 1, '0', string(id))"
    numbers_expr = f"explode(array('x', {own_number_expr})) AS nr"
    shipments = spark.range(100_000).selectExpr("id AS report_id", numbers_expr)
    start_time = time.monotonic()
    assert rows(find_overlapping_reports(shipments)) == [(0, 1, 2, 1.0)]
    assert time.monotonic() - start_time < 120


def test_large_tour_is_counted_without_enumerating_its_pairs(spark):
    large_tour = spark.range(100_000).selectExpr(
        "0 AS report_id", "string(id) AS stop_kod"
    )
    small_tours = spark.range(1, 3).selectExpr("id", "explode(array('1', '2'))")
    tour_columns = dict.fromkeys(["reg_number", "date_text", "totals_line"], lit("x"))
    assert rows(
        find_destination_pairs(large_tour.union(small_tours).withColumns(tour_columns))
    ) == [("1", "2", 3, 3, 3, 1)]


def test_long_chain_converges_to_one_component_within_time_limit(spark):
    start_time = time.monotonic()
    labels = connected_components(spark.range(50_000).selectExpr("id", "id + 1"))
    assert rows(labels.groupBy("component").count(), "count") == [(50_001,)]
    assert time.monotonic() - start_time < 120


def test_shared_folder_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_folder(spark)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
