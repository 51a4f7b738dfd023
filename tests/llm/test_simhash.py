"""Test SimHash fingerprints against a bitwise majority vote, and clusters against an all-pairs comparison."""

import random

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from haulbook.llm import queries
from haulbook.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    simhash_fingerprint,
    link_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    generate_text,
    read_parquet_rows,
    with_extra_columns,
    split_words,
)
from tests.support import create_df, rows

UINT64_MODULUS = 1 << 64


def voted(text):
    words = split_words(ascii_lower(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_expected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_pairs(fingerprints, max_distance):
    return (
        (a, b)
        for a, x in fingerprints.items()
        for b, y in fingerprints.items()
        if ((x ^ y) % UINT64_MODULUS).bit_count() <= max_distance
    )


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a tie of four", generate_text(0, 40_000)]
    actual = rows(
        create_documents_df(spark, texts).select(
            "doc_id", simhash_fingerprint(col("text"))
        )
    )
    assert [value % UINT64_MODULUS for _, value in actual] == list(map(voted, texts))


@pytest.mark.parametrize(
    "settings",
    [
        SimHashConfig(),
        SimHashConfig(tile_rows=16),
        SimHashConfig(max_distance=1),
        SimHashConfig(max_distance=6),
    ],
    ids=["default", "tiled", "one bit", "six bits"],
)
def test_anchor_edges_preserve_connected_components(spark, as_if_huge, settings):
    rng = random.Random(2)

    def flip_bits(value, n_bits, positions=range(64)):
        return value ^ sum(1 << position for position in rng.sample(positions, n_bits))

    centres = [rng.getrandbits(64) for _ in range(500)] + [0, UINT64_MODULUS - 1]
    values = centres + [flip_bits(centre, rng.randint(1, 7)) for centre in centres]
    values += [flip_bits(centres[0], 5, range(20, 40)) for _ in range(300)]
    fingerprints = {value - UINT64_MODULUS * (value >> 63) for value in values}
    edges = link_fingerprints(
        create_df(spark, "fingerprint long", zip(fingerprints)), settings
    ).collect()
    all_edges = find_near_pairs(
        dict(zip(fingerprints, fingerprints)), settings.max_distance
    )
    assert compute_expected_components(
        fingerprints, edges
    ) == compute_expected_components(fingerprints, all_edges)


def test_dense_cluster_produces_few_edges(spark):
    fingerprints_df = spark.range(1 << 11).select(col("id").alias("fingerprint"))
    edges = link_fingerprints(fingerprints_df).collect()
    assert set(compute_expected_components(range(1 << 11), edges).values()) == {0}
    assert len(edges) < 20 * (1 << 11)


def test_corpus_clusters_match_all_pairs_comparison(spark, archive):
    fingerprints = {
        doc["doc_id"]: voted(doc["text"])
        for doc in read_parquet_rows(archive, "documents")
    }
    component_ids = compute_expected_components(
        fingerprints, find_near_pairs(fingerprints, 3)
    )
    expected = sorted(
        (id_, f"{value:016x}", component_ids[id_])
        for id_, value in fingerprints.items()
    )
    assert rows(queries.simhash_near_dedup(spark, archive)) == expected
    assert len(set(component_ids.values())) < len(fingerprints)


def test_keeps_one_row_per_cluster(spark, as_if_huge):
    text = generate_text(0, 900)
    other_text = generate_text(1, 50)
    texts = [text, text, text.upper() + " more", text, None, "", other_text, other_text]
    docs = create_documents_df(spark, texts, ids=[5, 5, 6, None, 2, 3, None, None])
    docs = with_extra_columns(docs, "fingerprint", "component_id", "row_key", "place")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df, "doc_id", "text") == [
        (None, other_text),
        (2, None),
        (5, text),
    ]


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    texts = [
        change_case(generate_text(seed, 60))
        for seed in range(4)
        for change_case in (str.lower, str.upper)
    ]
    deduped_df = drop_near_duplicates(
        create_documents_df(spark, texts, ids=[7] * 4 + [None] * 4)
    )
    assert sorted(row.text.lower() for row in deduped_df.collect()) == sorted(
        texts[::2]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()
