"""Approximate nearest neighbour search by inner product over a sharded `CollisionIndex`.

Each vector is assigned to exactly one shard by the hash of its id, so duplicate vectors cause no
skew. Every query block is searched against every shard, and the per-shard top-k results are merged
for each query.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from haulbook.llm.batches import list_lengths, concat_ranges, runs
from haulbook.llm.collision_index import CollisionIndex, LshConfig
from haulbook.operators.joins import shuffle_join
from haulbook.workspace import materialize_as_table

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERY_BATCH_SIZE = 64
_EXHAUSTIVE_LSH_CONFIG = LshConfig(projections=1, slack=4)


@dataclass(frozen=True)
class NeighbourSearchConfig:
    """Configuration for finding ``k`` neighbours per query.

    Each task holds about ``shard_rows`` vectors and ``block_rows`` queries.
    """

    k: int = 20
    hashing: LshConfig = LshConfig()
    shard_rows: int = 16_384
    block_rows: int = 4_096

    def __post_init__(self) -> None:
        if min(self.k, self.shard_rows, self.block_rows) < 1:
            raise ValueError("All sizes must be positive.")


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    config: NeighbourSearchConfig = NeighbourSearchConfig(),
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and exact ``score`` for each neighbour found.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches
    its own id, and gets all candidates if there are fewer than ``k``. Ties go to the smaller id.
    Rows with a null id are dropped, as are vectors that are null, all zero, or contain a null or
    non-finite value. Only vectors of the same dimension are compared. Duplicate ids are resolved
    by keeping the lexicographically smallest vector. If either input is empty, so is the result.
    """
    queries = _prepare_vectors(queries)
    vectors = _prepare_vectors(vectors)
    bucket_counts = {
        "block": math.ceil(queries.count() / config.block_rows) or 1,
        "shard": math.ceil(vectors.count() / config.shard_rows) or 1,
    }

    def group_by_cell(
        df: DataFrame, hash_axis: str, replicate_axis: str
    ) -> GroupedData:
        bucket = pmod(xxhash64("vec_id"), lit(bucket_counts[hash_axis])).cast("int")
        replica = explode(sequence(lit(0), lit(bucket_counts[replicate_axis] - 1)))
        replicated_df = df.select(
            "*", bucket.alias(hash_axis), replica.alias(replicate_axis)
        )
        cell_id = col("shard").cast("long") * bucket_counts["block"] + col("block")
        return replicated_df.select(
            cell_id.alias("cell"), "vec_id", "embedding"
        ).groupBy("cell")

    def search_cell(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, config)

    cogrouped = group_by_cell(queries, "block", "shard").cogroup(
        group_by_cell(vectors, "shard", "block")
    )
    candidates_df = cogrouped.applyInArrow(
        search_cell, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked_df = candidates_df.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(col("rank") <= config.k)


def measure_recall(
    queries: DataFrame,
    vectors: DataFrame,
    config: NeighbourSearchConfig = NeighbourSearchConfig(),
) -> float:
    """Return the fraction of true neighbours found with ``config``, or 1 if there are none.

    The ground truth is computed by scoring every pair, so pass only a sample of the queries.
    """
    exhaustive_config = replace(config, hashing=_EXHAUSTIVE_LSH_CONFIG)
    join_keys = ["query_id", "vec_id"]
    ground_truth_df = find_nearest_neighbours(
        queries, vectors, exhaustive_config
    ).select(*join_keys)
    joined_df = shuffle_join(
        ground_truth_df,
        find_nearest_neighbours(queries, vectors, config),
        join_keys,
        "left",
    )
    n_found, n_true = joined_df.agg(count("rank"), count("*")).first()
    return n_found / n_true if n_true else 1.0


def _prepare_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_df = df.select(col("vec_id").cast("long"), "embedding")
    valid_df = valid_df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return materialize_as_table(
        valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, config: NeighbourSearchConfig
) -> pa.Table:
    results = [_RESULT_SCHEMA.empty_table()]
    lengths = list_lengths(block["embedding"]), list_lengths(shard["embedding"])
    for dimension in np.intersect1d(*lengths):
        query_ids, queries = _to_matrix(block, dimension)
        vec_ids, vectors = _to_matrix(shard, dimension)
        index = CollisionIndex(vectors, config.hashing)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
            scores = index.search(queries[batch_slice], config.k + 1)
            scores[query_ids[batch_slice, None] == vec_ids] = np.nan
            rows, columns = _select_top_k(scores, config.k)
            top_k = [
                query_ids[batch_slice][rows],
                vec_ids[columns],
                scores[rows, columns],
            ]
            results.append(pa.table(top_k, schema=_RESULT_SCHEMA))
    return pa.concat_tables(results)


def _to_matrix(table: pa.Table, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and matrix of the vectors with the given dimension, sorted by id."""
    table = table.filter(list_lengths(table["embedding"]) == dimension).sort_by(
        "vec_id"
    )
    values = pc.list_flatten(table["embedding"]).to_numpy().astype(np.float64)
    return table["vec_id"].to_numpy(), values.reshape(-1, dimension)


def _select_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` non-NaN scores; ties go to the leftmost column."""
    kth = min(k, scores.shape[1]) - 1
    thresholds = np.fmax(-np.partition(-scores, kth, axis=1)[:, kth], -np.inf)
    rows, columns = np.nonzero(scores >= thresholds[:, None])
    order = np.lexsort((-scores[rows, columns], rows))
    starts, lengths = runs(rows)
    top_indices = order[concat_ranges(starts, np.minimum(lengths, k))]
    return rows[top_indices], columns[top_indices]
