"""Distributed exchange clustering of the symbols in a bigram table.

Each symbol in turn moves to the class that maximizes the corpus likelihood under a class bigram
model (Martin, Liermann and Ney, 1998). Each task reassigns its own symbols using a local copy of
the class counts, which are recomputed between passes (Uszkoreit and Brants, 2008).

Symbols are assigned round-robin to shards of bounded size. Class assignments are stored as one row
per shard, and bigrams as one sparse block per pair of shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.llm.batches import binary_array, coalesce_tables, lengths_to_offsets, runs
from haulbook.operators.joins import Dimension
from haulbook.workspace import materialize_as_table, materialize_preserving_partitions

BLOCK_SCHEMA = "first int, second int, cells binary, counts binary"

_CLASS_SCHEMA = "shard int, classes binary"
_LOCAL_INDEX_BITS = 14
_SYMBOLS_PER_SHARD = 1 << _LOCAL_INDEX_BITS
_MIN_SHARDS = 12
_BUFFER_BYTES = 12 << 20
_BROADCAST_SYMBOLS = 8 << 20
_MIN_GAIN = 1e-3
_MARGIN_WEIGHTS = np.array([1.0, -1, -1, 1, -2, 2])


def shard_count(n_symbols: int) -> int:
    """Return the number of shards to use for ``n_symbols`` symbols."""
    return max(_MIN_SHARDS, math.ceil(n_symbols / _SYMBOLS_PER_SHARD))


def count_pairs(first: np.ndarray, second: np.ndarray, n_shards: int) -> pa.Table:
    """Count symbol pairs. Each ``pair`` key packs the block id, then both shard-local indices."""
    row, first_shard = np.divmod(first, n_shards)
    column, second_shard = np.divmod(second, n_shards)
    block_ids = first_shard * n_shards + second_shard
    pairs, counts = np.unique_counts(
        (block_ids << _LOCAL_INDEX_BITS | row) << _LOCAL_INDEX_BITS | column
    )
    return pa.table({"pair": pairs, "count": counts})


def block_rows(tables: Iterable[pa.Table], n_shards: int) -> Iterator[pa.RecordBatch]:
    """Aggregate tables from `count_pairs` into record batches with `BLOCK_SCHEMA`."""
    for table in coalesce_tables(tables, _BUFFER_BYTES):
        yield _encode_blocks(_sum_pair_counts(table), n_shards)


def cluster_symbols(
    bigrams: DataFrame, n_symbols: int, n_classes: int, max_passes: int
) -> tuple[DataFrame, np.ndarray]:
    """Return a DataFrame mapping each ``symbol`` to its ``class``, and the class bigram counts.

    ``bigrams`` has `BLOCK_SCHEMA` and may split a block over any number of rows. Symbols are
    numbered by descending frequency, and class 0 is reserved for symbol 0, the text boundary.
    Iteration stops when a pass gains less than 0.001 nats per token; a pass that lowers the
    likelihood is discarded.
    """
    n_shards = shard_count(n_symbols)
    blocks = _merge_partial_blocks(bigrams, n_shards)
    classes = _initialize_classes(bigrams.sparkSession, n_symbols, n_classes)
    contexts = _build_shard_contexts(blocks, n_shards)
    counts = _count_class_bigrams(blocks, classes, n_classes)
    for _ in range(max_passes):
        new_classes = _run_exchange_pass(contexts, classes, counts)
        new_counts = _count_class_bigrams(blocks, new_classes, n_classes)
        gain = log_likelihood(new_counts) - log_likelihood(counts)
        if gain > 0:
            classes, counts = new_classes, new_counts
        if gain <= _MIN_GAIN * counts.sum():
            break

    def explode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            symbols = np.arange(row["shard"], n_symbols, n_shards)
            yield pa.record_batch(
                {"symbol": symbols, "class": _decode_classes(row["classes"], n_classes)}
            )

    return classes.rows.mapInArrow(explode_shards, "symbol long, class long"), counts


def log_likelihood(counts: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log-likelihood."""
    return float(_x_log_x(counts).sum() - 2 * _x_log_x(counts.sum(1)).sum())


def move_symbol(
    old_class: int, context: np.ndarray, self_count: float, counts: np.ndarray
) -> int:
    """Move a symbol to its best class and return that class, updating ``counts`` in place.

    ``context`` holds per-class counts of the symbol's successors, then of its predecessors. Both
    exclude the symbol itself; ``self_count`` is the number of times it follows itself.
    """
    n_classes = len(counts)
    successors = context[:n_classes]
    predecessors = context[n_classes:]
    symbol_count = successors.sum() + self_count
    class_totals = counts.sum(1)
    class_totals[old_class] -= symbol_count
    counts[old_class] -= successors
    counts[:, old_class] -= predecessors
    counts[old_class, old_class] -= self_count

    (nonzero_indices,) = context.nonzero()
    cells = np.concatenate((counts.T, counts))[nonzero_indices]
    gains = (_x_log_x(cells + context[nonzero_indices, None]) - _x_log_x(cells)).sum(0)
    # Same-class successors and predecessors share a diagonal cell, which the sum above treats as two.
    diagonal = counts.diagonal()
    with_successors = diagonal + successors
    diagonal_terms = (
        with_successors + predecessors + self_count,
        with_successors,
        diagonal + predecessors,
        diagonal,
    )
    gains += _MARGIN_WEIGHTS @ _x_log_x(
        np.array((*diagonal_terms, class_totals + symbol_count, class_totals))
    )

    new_class = 1 + gains[1:].argmax()
    counts[new_class] += successors
    counts[:, new_class] += predecessors
    counts[new_class, new_class] += self_count
    return new_class


def _x_log_x(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield from batch.slice(i, 1).to_pylist()


def _sum_pair_counts(table: pa.Table) -> pa.Table:
    pairs = table["pair"].to_numpy()
    order = np.argsort(pairs, kind="stable")
    starts, _ = runs(pairs[order])
    counts = np.add.reduceat(table["count"].to_numpy()[order], starts)
    return pa.table({"pair": pairs[order[starts]], "count": counts})


def _encode_blocks(table: pa.Table, n_shards: int) -> pa.RecordBatch:
    """Encode sorted pairs as `BLOCK_SCHEMA` rows, using the smallest dtype that fits the counts."""
    pairs = table["pair"].to_numpy()
    counts = table["count"].to_numpy()
    block_ids = pairs >> 2 * _LOCAL_INDEX_BITS
    cells = pairs & (_SYMBOLS_PER_SHARD**2 - 1)
    starts, lengths = runs(block_ids)
    first_shard, second_shard = np.divmod(block_ids[starts], n_shards)
    offsets = lengths_to_offsets(lengths)
    columns = {
        "first": first_shard.astype(np.int32),
        "second": second_shard.astype(np.int32),
        "cells": binary_array(cells.astype(np.int32), offsets),
        "counts": binary_array(
            counts.astype(np.min_scalar_type(counts.max())), offsets
        ),
    }
    return pa.record_batch(columns)


def _decode_cells(block: dict) -> tuple[np.ndarray, np.ndarray]:
    cells = np.frombuffer(block["cells"], np.int32).astype(np.int64)
    return cells, np.frombuffer(
        block["counts"], f"u{len(block['counts']) // len(cells)}"
    )


def _decode_bigrams(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shard-local indices of a block's first and second symbols, and the counts."""
    cells, counts = _decode_cells(block)
    return (
        cells >> _LOCAL_INDEX_BITS,
        cells & (_SYMBOLS_PER_SHARD - 1),
        counts.astype(np.float64),
    )


def _encode_class_row(
    shard: int, classes: np.ndarray, n_classes: int
) -> pa.RecordBatch:
    encoded = classes.astype(np.min_scalar_type(n_classes)).tobytes()
    return pa.record_batch(
        {"shard": pa.array([shard], pa.int32()), "classes": [encoded]}
    )


def _decode_classes(encoded: bytes, n_classes: int) -> np.ndarray:
    return np.frombuffer(encoded, np.min_scalar_type(n_classes)).astype(np.int64)


def _merge_partial_blocks(bigrams: DataFrame, n_shards: int) -> DataFrame:
    """Merge partial blocks and materialize one row per pair of shards that has bigrams."""

    def decode_pairs(partial_block: dict) -> pa.Table:
        (cells, counts), block_id = (
            _decode_cells(partial_block),
            partial_block["first"] * n_shards + partial_block["second"],
        )
        pairs = block_id << 2 * _LOCAL_INDEX_BITS | cells
        return pa.table({"pair": pairs, "count": counts.astype(np.int64)})

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, partial_blocks in groupby(_rows(batches), itemgetter("first", "second")):
            acc = []
            for table in coalesce_tables(
                map(decode_pairs, partial_blocks), _BUFFER_BYTES
            ):
                acc = [_sum_pair_counts(pa.concat_tables([*acc, table]))]
            yield _encode_blocks(*acc, n_shards)

    sorted_df = bigrams.repartition("first", "second").sortWithinPartitions(
        "first", "second"
    )
    return materialize_as_table(sorted_df.mapInArrow(merge_partition, BLOCK_SCHEMA))


def _build_shard_contexts(blocks: DataFrame, n_shards: int) -> DataFrame:
    """Materialize a partition per shard: its blocks on either ``side``, plus a null-side row."""
    stack_expr = "stack(2, first, second, 0, second, first, 1) AS (shard, other, side)"
    shards_df = blocks.sparkSession.range(n_shards).selectExpr(
        "int(id) AS shard", "int(id) AS other"
    )
    stacked_df = blocks.selectExpr(stack_expr, "cells", "counts")
    contexts = stacked_df.unionByName(shards_df, allowMissingColumns=True)
    return materialize_preserving_partitions(
        contexts.repartitionById(n_shards, "shard")
    )


def _initialize_classes(
    spark: SparkSession, n_symbols: int, n_classes: int
) -> Dimension:
    """Give each of the most frequent symbols its own class, and put the rest in the last class."""
    n_shards = shard_count(n_symbols)

    def assign_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            symbols = np.arange(row["id"], n_symbols, n_shards)
            yield _encode_class_row(
                row["id"], np.minimum(symbols, n_classes - 1), n_classes
            )

    classes = Dimension(spark.range(n_shards).mapInArrow(assign_classes, _CLASS_SCHEMA))
    # Broadcasting a symbol's class costs a byte or two; shuffling its bigrams costs thousands.
    classes.fits_broadcast |= n_symbols <= _BROADCAST_SYMBOLS
    return classes


def _count_class_bigrams(
    blocks: DataFrame, classes: Dimension, n_classes: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_classes**2)
        for block in _rows(batches):
            first, second, counts = _decode_bigrams(block)
            cells = (_decode_classes(block["first_classes"], n_classes) * n_classes)[
                first
            ]
            cells += _decode_classes(block["second_classes"], n_classes)[second]
            totals += np.bincount(cells, counts, len(totals))
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    joined_df = blocks
    for side in ("first", "second"):
        side_classes = classes.renamed(shard=side, classes=f"{side}_classes")
        joined_df = side_classes.join_to(joined_df, [side], skewed_like=blocks)
    totals_df = (
        joined_df.mapInArrow(count_partition, "cell long, count double")
        .groupBy("cell")
        .sum("count")
    )
    totals = np.zeros(n_classes**2)
    for cell, count in totals_df.collect():
        totals[cell] = count
    return totals.reshape(n_classes, n_classes)


def _run_exchange_pass(
    contexts: DataFrame, classes: Dimension, counts: np.ndarray
) -> Dimension:
    """Run one exchange pass with one task per shard.

    Each task receives its shard's classes, and its blocks joined to the other shard's classes.
    """

    def reassign_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _reassign_shard_classes(_rows(batches), counts.copy())

    joined_df = classes.renamed(shard="other").join_to(contexts, ["other"])
    if not classes.fits_broadcast:
        joined_df = joined_df.repartitionById(classes.n_rows, "shard")
    return classes.narrowed(
        materialize_as_table(joined_df.mapInArrow(reassign_partition, _CLASS_SCHEMA))
    )


def _reassign_shard_classes(rows: Iterable[dict], counts: np.ndarray) -> pa.RecordBatch:
    """Move each symbol of one shard to its best class.

    Neighbours in other shards are fixed during the pass, so their counts are pre-aggregated by
    class. Neighbours in this shard can move, so their current class is looked up each time.
    """
    n_classes, width = len(counts), 2 * len(counts)
    remote_context = np.zeros((_SYMBOLS_PER_SHARD, width))
    self_counts = np.zeros(_SYMBOLS_PER_SHARD)
    local_edges = [np.zeros((4, 0), np.int64)]
    for row in rows:
        if row["side"] is None:
            shard = row["shard"]
            classes = _decode_classes(row["classes"], n_classes)
            continue
        first, second, bigram_counts = _decode_bigrams(row)
        symbols, neighbours = (second, first) if row["side"] else (first, second)
        offset = row["side"] * n_classes
        if row["other"] == row["shard"]:
            is_self_loop = symbols == neighbours
            self_counts[symbols[is_self_loop]] = bigram_counts[is_self_loop]
            edges = (
                symbols,
                neighbours,
                np.full(len(symbols), offset),
                bigram_counts.astype(np.int64),
            )
            local_edges.append(np.array(edges)[:, ~is_self_loop])
        else:
            columns = (offset + _decode_classes(row["classes"], n_classes))[neighbours]
            np.add.at(
                remote_context.reshape(-1), symbols * width + columns, bigram_counts
            )

    edges = np.hstack(local_edges)
    symbols, neighbours, offsets, bigram_counts = edges.take(
        np.argsort(edges[0], kind="stable"), axis=1
    )
    n_edges = np.bincount(symbols, minlength=_SYMBOLS_PER_SHARD)
    bounds = lengths_to_offsets(n_edges).tolist()
    for index in np.flatnonzero(remote_context.sum(1) + self_counts + n_edges).tolist():
        if shard or index:
            edge_slice = slice(bounds[index], bounds[index + 1])
            context = np.bincount(
                offsets[edge_slice] + classes[neighbours[edge_slice]],
                bigram_counts[edge_slice],
                width,
            )
            context = context + remote_context[index]
            classes[index] = move_symbol(
                classes[index], context, self_counts[index], counts
            )
    return _encode_class_row(shard, classes, n_classes)
