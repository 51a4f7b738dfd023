"""Test mixing targets against a reference allocation, and positions against the schedules."""

from collections import Counter

import pytest

from haulbook.llm import queries
from haulbook.llm.mixing import (
    Curriculum,
    SourceShare,
    mix_sources,
    assign_document_positions,
    with_sequence_no,
)
from haulbook.session import overridden
from haulbook.workspace import materialize_as_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    read_parquet_rows,
    with_extra_columns,
    split_words,
)
from tests.support import LARGE_SCALE_SETTINGS, rows


def compute_expected_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[index % 3] for index, name in enumerate(names)}
    remaining_budget, targets = 1.5 * sum(sizes.values()), {}
    while True:
        allocations = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name
            for name, allocation in allocations.items()
            if allocation > 2 * sizes[name]
        ]
        if not capped_sources:
            return targets | allocations
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            remaining_budget -= targets[name]
            del weights[name]


def assert_meets_targets(result_rows, get_sampled_size):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in result_rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += get_sampled_size(row)
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = compute_expected_targets(sizes)
    for row in result_rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert (
            abs(sampled_sizes[row.source] - row.target) <= max_doc_sizes[row.source] / 2
        )
        assert get_sampled_size(row) in (0, row.size, 2 * row.size)


def test_corpus_meets_targets_regardless_of_partitioning(spark, archive):
    rows_by_id = collect_by_id(queries.curriculum_mix(spark, archive))
    sizes = {
        doc["doc_id"]: len(split_words(doc["text"]))
        for doc in read_parquet_rows(archive, "documents")
    }
    assert {id_: row.size for id_, row in rows_by_id.items()} == sizes
    assert_meets_targets(rows_by_id.values(), lambda row: row.taken)
    with overridden(spark, LARGE_SCALE_SETTINGS):
        assert collect_by_id(queries.curriculum_mix(spark, archive)) == rows_by_id


def test_meets_targets_with_edge_cases_and_skewed_sources(spark):
    texts = [generate_text(n, 10 + n % 40) for n in range(300)] + [
        generate_text(0, 30_000),
        *EDGE_CASE_TEXTS,
    ]
    sources = (
        ["big"] * 200
        + ["Z"] * 5
        + ["é"] * 35
        + [None] * 60
        + ["big", "", "", *["odd"] * 6]
    )
    docs = create_documents_df(
        spark, texts, [None, None, *range(len(texts) - 2)], sources
    )
    docs = docs.union(docs.filter("doc_id = 9"))
    docs = with_extra_columns(docs, "size", "plan", "block", "lot", "total")
    result_rows = assign_document_positions(docs, queries.CURRICULUM).collect()
    assert len(result_rows) == len(texts) + 1
    assert {(row.plan, row.block, row.lot, row.total) for row in result_rows} == {
        ("extra",) * 4
    }
    assert_meets_targets(result_rows, lambda row: row.size * len(row.positions))


def test_cumulative_source_counts_match_schedule_integrals(spark):
    docs = create_documents_df(
        spark, [generate_text(n, 10) for n in range(1600)], groups=list("abcx") * 400
    )
    shares = SourceShare(1, (0, 1)), SourceShare(1, (1, 0)), SourceShare(1, (0, 0, 1))
    curriculum = Curriculum(shares, budget=0.75, named=[("x", SourceShare(0))])
    sequence = mix_sources(docs, curriculum).collect()
    assert len({row.doc_id for row in sequence}) == len(sequence) == 1200
    source_counts = Counter()
    for row_number, row in enumerate(sequence, 1):
        source_counts[row.source] += 1
        # Solve for t: the cumulative row count is 400 * 2t, plus 400 * (2t - 1)^2 once t > 0.5.
        t = (
            row_number / 800
            if row_number <= 400
            else (1 + (row_number / 100 - 3) ** 0.5) / 4
        )
        expected_shares = {
            "a": t**2,
            "b": 1 - (1 - t) ** 2,
            "c": max(0, 2 * t - 1) ** 2,
            "x": 0,
        }
        assert all(
            abs(source_counts[source] - 400 * share) <= 2
            for source, share in expected_shares.items()
        )
        assert abs(row.position - 10 * row_number) <= 20


def test_uses_max_epochs_when_budget_exceeds_available_data(spark):
    curriculum = Curriculum([SourceShare(1)], budget=9, max_epochs=3)
    mixed_df = mix_sources(
        create_documents_df(spark, ["a b", "c"], groups="xy"), curriculum
    )
    assert rows(mixed_df, "doc_id", "epoch") == [
        (id_, epoch) for id_ in (0, 1) for epoch in range(3)
    ]


@pytest.mark.parametrize("saved", [True, False])
def test_sequence_no_follows_write_order_when_later_files_are_read_first(spark, saved):
    df = spark.range(200, numPartitions=5).selectExpr(
        "id", "sequence(0, id * 9) AS filler"
    )
    df = with_extra_columns(df, "file", "start", "sequence_no", "_metadata")
    numbered_df = with_sequence_no(materialize_as_table(df) if saved else df)
    expected = [(n, n, "extra", "extra", "extra") for n in range(200)]
    assert (
        rows(numbered_df, "sequence_no", "id", "file", "start", "_metadata") == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(create_documents_df(spark, []), queries.CURRICULUM).isEmpty()
