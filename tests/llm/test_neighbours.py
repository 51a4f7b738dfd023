"""Test collision-counting LSH against brute-force nearest neighbour search."""

import math
from collections import defaultdict

import numpy as np
import pytest

from haulbook.llm import queries
from haulbook.llm.collision_index import CollisionIndex, LshConfig
from haulbook.llm.neighbours import (
    NeighbourSearchConfig,
    measure_recall,
    find_nearest_neighbours,
)
from tests.llm.corpus import read_parquet_rows, with_extra_columns
from tests.support import create_df, rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(result_df, vectors):
    """Return the mean recall@20 over every 20th vector, also validating scores and ranks."""
    neighbours = defaultdict(list)
    for query_id, rank, vec_id, score in rows(result_df):
        assert score == pytest.approx(vectors[query_id] @ vectors[vec_id], rel=1e-12)
        neighbours[query_id].append((-score, vec_id))
        assert rank == len(neighbours[query_id]) and vec_id != query_id
    recalls = []
    for query_id in range(0, len(vectors), 20):
        assert (
            neighbours[query_id] == sorted(set(neighbours[query_id]))
            and len(neighbours[query_id]) == 20
        )
        scores = (vectors * vectors[query_id]).sum(1)
        scores[query_id] = -np.inf
        expected_ids = set(np.argsort(-scores, kind="stable")[:20])
        recalls.append(
            len(expected_ids & {vec_id for _, vec_id in neighbours[query_id]}) / 20
        )
    return np.mean(recalls)


def generate_vectors(distribution):
    rng = np.random.default_rng(0)
    noise = rng.standard_normal((3000, 48))
    if distribution == "clusters":
        return rng.standard_normal((31, 48))[np.arange(3000) % 31] + 0.1 * noise
    if distribution == "lengths":
        return noise * rng.lognormal(0, 1, (3000, 1))
    noise[::3] = noise[0]
    return noise


def test_recall_on_corpus(spark, test_data):
    corpus_dir = str(test_data / "sf0.1")
    embedding_rows = sorted(
        read_parquet_rows(corpus_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in embedding_rows])
    assert (
        compute_recall(queries.embedding_neighbours(spark, corpus_dir), vectors) >= 0.95
    )


@pytest.mark.parametrize("shape", ["clusters", "lengths", "copies"])
def test_recall_over_many_shards_and_blocks(spark, shape):
    vectors = generate_vectors(shape)
    vectors_df = create_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    config = NeighbourSearchConfig(shard_rows=800, block_rows=60)
    result_df = find_nearest_neighbours(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, config
    )
    assert compute_recall(result_df, vectors) >= 0.95


def test_measure_recall_matches_brute_force_for_low_recall_config(spark):
    vectors = generate_vectors("copies")
    vectors_df = create_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    search_args = (
        vectors_df.filter("vec_id % 20 = 0"),
        vectors_df,
        NeighbourSearchConfig(hashing=LshConfig(32, slack=-1)),
    )
    expected = compute_recall(find_nearest_neighbours(*search_args), vectors)
    assert measure_recall(*search_args) == pytest.approx(expected) and expected < 0.9


def test_index_prunes_most_vectors_before_exact_scoring():
    vectors = generate_vectors("clusters")
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert (
        np.isnan(CollisionIndex(vectors, LshConfig()).search(vectors[:50], 20)).mean()
        > 0.9
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [-2.0, 5.0]),
        (2, [-2.0, 1.0]),
        (4, [1.0]),
    ]
    vectors_df = create_df(
        spark,
        VECTORS_SCHEMA,
        [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)],
    )
    vectors_df = with_extra_columns(vectors_df, "score", "rank", "shard", "cell")
    result_df = find_nearest_neighbours(
        vectors_df.filter("vec_id NOT IN (2, 3)"), vectors_df
    )
    assert rows(result_df) == [(1, 1, 2, -2.0), (1, 2, 3, -2.0)]


def test_empty_input_returns_no_rows(spark):
    empty_df = create_df(spark, VECTORS_SCHEMA, [])
    single_row_df = create_df(spark, VECTORS_SCHEMA, [(0, [1.0])])
    assert (
        rows(find_nearest_neighbours(empty_df, single_row_df))
        == rows(find_nearest_neighbours(single_row_df, empty_df))
        == []
    )
