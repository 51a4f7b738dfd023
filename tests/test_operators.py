"""Tests comparing the generic operators with plain Python on skewed input with one hot key."""

import random
import statistics
from collections import Counter
from decimal import Decimal
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, spark_partition_id

from haulbook.operators.dedupe import keep_first, keep_last
from haulbook.operators.expansion import RANGE_CHUNK_SIZE, explode_range
from haulbook.operators.fill import BLOCK_ROWS_SETTING, RowOrder, fill_gaps
from haulbook.operators.graphs import shortest_paths, with_components
from haulbook.operators.joins import Dimension, join_dimension
from haulbook.operators.running import (
    exact_median,
    with_row_number,
    with_running_sums,
    with_sorted_running_sums,
)
from haulbook.session import overridden
from tests.support import create_df, rows

ROW_ORDER = RowOrder(("key",), ("at",))


def generate_sparse_rows(gap: int = 1) -> list[tuple]:
    rng = random.Random(1)
    sizes = {"hot": 400, "a": 30, "b": 1, "c": 12}
    return [
        (key, position * gap, rng.choice(["x", "x", "y"] + [None] * 15))
        for key, size in sorted(sizes.items())
        for position in sorted(rng.sample(range(-50, 900), size))
    ]


@pytest.mark.parametrize(
    "block_rows, gap",
    [(1, 1), (7, 1), (100, 1), (10_000, 1), (1, 9_000), (1, 70_000), (1, 10**7)],
)
def test_fill_gaps_is_independent_of_block_and_section_boundaries(
    spark, block_rows, gap
):
    data, expected = generate_sparse_rows(gap), []
    for key, group in groupby(data, lambda row: row[0]):
        group, last_value, changed_at = list(group), None, None
        for i, (_, position, value) in enumerate(group):
            if value not in (None, last_value):
                last_value, changed_at = value, position
            next_value = next(
                (candidate for _, _, candidate in group[i + 1 :] if candidate), None
            )
            expected.append((key, position, last_value, next_value, changed_at))

    with overridden(spark, {BLOCK_ROWS_SETTING: str(block_rows)}):
        blocks_df = ROW_ORDER.split(
            create_df(spark, "key string, at long, above string", data[::-1])
        )
    blocks_df = blocks_df.withColumn("below", col("above"))
    assert (
        rows(
            fill_gaps(blocks_df, ROW_ORDER, down=["above"], up=["below"], watch="above")
        )
        == expected
    )


def test_forward_fill_propagates_across_all_null_blocks(spark, as_if_huge):
    data = [
        ("k", position, "first" if position == 0 else None) for position in range(40)
    ]
    blocks_df = ROW_ORDER.split(
        create_df(spark, "key string, at long, value string", data)
    )
    assert (
        rows(fill_gaps(blocks_df, ROW_ORDER, down=["value"]), "value")
        == [("first",)] * 40
    )


@pytest.mark.parametrize("gap", [1, 100_000])
def test_running_counts_and_row_numbers(spark, as_if_huge, gap):
    data = generate_sparse_rows(gap)
    df = create_df(spark, "key string, at long, value string", data).drop("value")
    sizes = Counter(key for key, _, _ in data)
    expected = [
        (key, position, row_number, sizes[key])
        for _, group in groupby(data, lambda row: row[0])
        for row_number, (key, position, _) in enumerate(group, 1)
    ]
    assert (
        rows(with_running_sums(df, ROW_ORDER, {"place": lit(1)}, {"size": lit(1)}))
        == expected
    )
    expected_desc = [
        (key, position, size - row_number + 1)
        for key, position, row_number, size in expected
    ]
    assert rows(with_row_number(df, ["key"], [desc("at")], "place")) == expected_desc


def test_global_running_sum_preserves_decimal_scale(spark, as_if_huge):
    amounts = [Decimal(f"{n}.000000001") for n in range(50)]
    df = create_df(spark, "amount decimal(28,9)", [(amount,) for amount in amounts])
    result_df = with_sorted_running_sums(df, [], ["amount"], {"so_far": col("amount")})
    assert rows(result_df) == list(zip(amounts, accumulate(amounts)))


def test_medians_are_exact(spark, as_if_huge):
    rng = random.Random(2)
    groups = {
        size: [Decimal(rng.randrange(9)) / 4 for _ in range(size)]
        for size in range(1, 30)
    }
    data = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_df(spark, "key int, value decimal(18,9)", [*data, (99, None)])
    expected = [(key, statistics.median(values)) for key, values in groups.items()]
    assert rows(exact_median(df, ["key"], "value", "median")) == expected


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, as_if_huge, how):
    facts_df = spark.range(3000).selectExpr(
        "if(id < 2000, 0, nullif(id % 7, 6)) AS key", "id"
    )
    dimension_df = create_df(
        spark, "key long, name string", [(0, "a"), (0, "b"), (3, None), (None, "c")]
    )
    assert rows(join_dimension(facts_df, dimension_df, ["key"], how)) == rows(
        facts_df.join(dimension_df, "key", how)
    )


def test_salting_spreads_hot_key_across_partitions(spark, as_if_huge):
    facts_df = spark.range(30_000).selectExpr("id div 100000 AS key", "id")
    joined_df = join_dimension(facts_df, create_df(spark, "key long", [(0,)]), ["key"])
    partition_sizes = [
        n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 20_000


def test_join_prefilter_keeps_all_matches_with_few_false_positives(spark, as_if_huge):
    dimension = Dimension(spark.range(0, 100_000, 100))
    retained_keys = {
        key for (key,) in dimension.thin_out(spark.range(100_000), ["id"]).collect()
    }
    assert not dimension.fits_broadcast
    assert retained_keys >= set(range(0, 100_000, 100))
    assert len(retained_keys) < 1100


def test_broadcasting_depends_on_measured_bytes(spark):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        for length, should_broadcast in ((10, True), (2000, False)):
            nested_df = create_df(
                spark, "key long, notes array<string>", [(1, ["x" * length, None])]
            )
            assert Dimension(nested_df).fits_broadcast is should_broadcast


def test_keep_first_and_keep_last_return_entire_rows(spark):
    data = [("k", 2, "b"), ("k", 1, None), ("k", 1, None), ("k", 3, "a"), ("m", 9, "z")]
    df = create_df(spark, "key string, at long, value string", data)
    assert rows(keep_first(df, ["key"], ["at"])) == [("k", 1, None), ("m", 9, "z")]
    assert rows(keep_last(df, ["key"], ["at"])) == [("k", 3, "a"), ("m", 9, "z")]


def test_explode_range_handles_any_length(spark):
    bounds = [(3, 2), (5, 5), (1, 2 * RANGE_CHUNK_SIZE + 1)]
    df = create_df(spark, "low long, high long", bounds)
    expected = sorted(
        (low, high, n) for low, high in bounds for n in range(low, high + 1)
    )
    assert rows(explode_range(df, col("low"), col("high"), "n")) == expected


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    edges = (
        [(n, n + 1) for n in range(299)]
        + [(n, 300) for n in range(300, 400)]
        + [(400, 400)]
    )
    labelled_df = with_components(
        spark.range(402), "id", create_df(spark, "a long, b long", edges * 2)
    )
    components_df = labelled_df.groupBy("component").agg(
        F.min("id"), F.max("id"), count("*")
    )
    expected = [(0, 299, 300), (300, 399, 100), (400, 400, 1), (401, 401, 1)]
    assert rows(components_df.drop("component")) == expected


def test_shortest_paths_break_ties_by_hops_and_handle_zero_length_cycles(spark):
    data = [("s", "a", 1), ("a", "b", 1), ("s", "b", 2), ("b", "c", 0), ("c", "b", 0)]
    data += [("s", "d", 9), ("c", "d", 1), ("x", "s", 1)]
    edges_df = create_df(spark, "node string, next string, length long", data)
    expected = [("a", 1, 1), ("b", 2, 1), ("c", 2, 2), ("d", 3, 3), ("s", 0, 0)]
    assert (
        rows(shortest_paths(edges_df, create_df(spark, "node string", [("s",)])))
        == expected
    )


def test_salted_join_supports_unhashable_columns(spark, as_if_huge):
    facts_df = spark.range(600).selectExpr("0L AS key", "id", "map('id', id) AS tags")
    joined_df = join_dimension(
        facts_df, create_df(spark, "key long, name string", [(0, "hot")]), ["key"]
    )
    assert rows(joined_df, "id", "tags.id", "name") == [
        (n, n, "hot") for n in range(600)
    ]
