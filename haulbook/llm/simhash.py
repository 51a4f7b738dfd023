"""SimHash near-duplicate detection, using the anchor points of a covering code as blocking keys.

Based on Afrati et al., "Anchor-points algorithms for Hamming and edit distances using MapReduce"
(2014). Every bit string is within the covering radius of some codeword, its *home* anchor.
Replicating it to all codewords within that radius plus the distance threshold guarantees that it
shares a block with each of its neighbours, at the neighbour's home anchor.

A code over all 64 bits that is selective enough for a large corpus would need thousands of replicas
of each fingerprint. Fingerprints are therefore split into enough parts that any matching pair
differs by at most one bit in some part, and each part is covered by a Hamming code of radius 1. For
distance 3, this gives two halves with 2^27 anchors each and at most 34 replicas.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bit_count,
    ceil,
    col,
    concat,
    count,
    count_if,
    explode,
    from_json,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from haulbook.llm.batches import concat_ranges, runs, slices, text_udf
from haulbook.llm.columns import text_or_empty, unique_column_name
from haulbook.operators.graphs import with_components
from haulbook.operators.joins import join_dimension, shuffle_join
from haulbook.workspace import materialize_as_table

SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 15
_PAIR_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class SimHashConfig:
    """Shingle size in words and maximum Hamming distance between matching fingerprints.

    To handle skew, a block with more than ``tile_rows`` fingerprints is split into tiles of that
    size and compared across multiple tasks. Tiling does not affect the results.
    """

    shingle_words: int = 3
    max_distance: int = 3
    tile_rows: int = 2048

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.tile_rows) < 1
            or not 0 <= self.max_distance <= 7
        ):
            raise ValueError("Needs positive sizes and a distance from 0 to 7.")

    @property
    def part_bits(self) -> int:
        """Bits per part, chosen so that a matching pair differs by at most one bit in some part."""
        return 32 if self.max_distance <= 3 else 16


def simhash_fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a SimHash as a long: the bits set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, the words of a shingle are joined by spaces, and duplicate shingles
    are counted. Text with too few words forms a single shingle. Null text and text without words
    have fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array(
            [_compute_fingerprint(raw, shingle_words) for raw in raw_texts], pa.int64()
        )

    return text_udf(fingerprint_batch, "long")(text)


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``text_hash`` and ``component_id`` for each row.

    ``component_id`` is the minimum id in the row's connected component. Texts without words share
    fingerprint 0 and are matched like any others. Duplicate rows are preserved. Rows with a null id
    are matched too but never supply the component id, so a component of only such rows has a null
    ``component_id``. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    fingerprinted = _fingerprint_documents(docs, settings)
    vertices = _assign_components(fingerprinted, settings)
    component_ids = vertices.groupBy("component").agg(
        F.min("first.doc_id").alias("component_id")
    )
    lookup = join_dimension(vertices, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return join_dimension(fingerprinted, lookup, ["fingerprint"]).select(
        *fingerprinted.columns, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each group from `find_near_duplicate_groups`.

    All columns are preserved. If a group has only null ids, or several rows share the minimum id,
    the lowest text hash breaks the tie. Empty input returns an empty DataFrame.
    """
    key_col = unique_column_name(docs, "row_key")
    rank_col = unique_column_name(docs, "place")
    groups = _assign_components(
        _fingerprint_documents(docs, settings), settings
    ).groupBy("component")
    canonical_keys = groups.agg(
        F.min("first").dropFields("unnamed").alias(key_col)
    ).select(key_col)
    keyed = docs.withColumn(key_col, struct("doc_id", _text_hash()))
    dedup_window = Window.partitionBy(key_col).orderBy(
        to_json(struct("*").dropFields("text"))
    )
    canonical_docs = shuffle_join(keyed, canonical_keys, [key_col], "semi")
    canonical_docs = canonical_docs.withColumn(
        rank_col, row_number().over(dedup_window)
    )
    return canonical_docs.filter(col(rank_col) == 1).drop(key_col, rank_col)


def link_fingerprints(
    vertices: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges ``(a, b)`` spanning the connected components of matching distinct fingerprints.

    Each task reduces its matches to a spanning forest, avoiding quadratic output for dense groups.
    """
    replicas = vertices.select(
        "fingerprint", inline(_compute_blocking_keys(col("fingerprint"), settings))
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            table = pa.concat_tables([*pending, pa.table(batch)])
            last_tile_start = runs(
                table["anchor"].to_numpy(), table["tile"].to_numpy()
            )[0][-1]
            pending = [table[last_tile_start:]]
            yield _find_spanning_edges(table[:last_tile_start], settings.max_distance)
        yield from (
            _find_spanning_edges(tile, settings.max_distance) for tile in pending
        )

    tiles = _tile_skewed_blocks(replicas, settings.tile_rows).repartition(
        "anchor", "tile"
    )
    return tiles.sortWithinPartitions("anchor", "tile").mapInArrow(
        compare_tiles, "a long, b long"
    )


def _fingerprint_documents(docs: DataFrame, settings: SimHashConfig) -> DataFrame:
    fingerprints = simhash_fingerprint(text_or_empty(), settings.shingle_words).alias(
        "fingerprint"
    )
    return materialize_as_table(docs.select("doc_id", fingerprints, _text_hash()))


def _assign_components(fingerprinted: DataFrame, settings: SimHashConfig) -> DataFrame:
    """Return each distinct fingerprint's ``component`` and its ``first`` row by id, nulls last."""
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    vertices = materialize_as_table(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = link_fingerprints(vertices.select("fingerprint"), settings)
    return materialize_as_table(with_components(vertices, "fingerprint", edges))


def _text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        shifted = (
            words[i : i + _SHINGLE_BATCH_SIZE] for i in range(start, start + width)
        )
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def _compute_blocking_keys(fingerprint: Column, settings: SimHashConfig) -> Column:
    """Return all codewords within two bits of each part (covering radius 1 plus threshold 1).

    A word's syndrome is the XOR of the positions of its set bits, and codewords are the words with
    syndrome 0. XORing a word with a mask that has the same syndrome therefore gives a codeword.
    """
    bits = settings.part_bits
    flip_masks = [[1 << position] for position in range(bits)]
    flip_masks[0].insert(0, 0)
    for low, high in combinations(range(bits), 2):
        flip_masks[low ^ high].append(1 << low | 1 << high)
    masks_by_syndrome = from_json(lit(str(flip_masks)), "array<array<long>>")

    def compute_part_keys(part: int) -> Column:
        word = shiftrightunsigned(fingerprint, part * bits).bitwiseAND((1 << bits) - 1)
        syndrome = lit(0)
        for parity_bit in range(bits.bit_length() - 1):
            parity_mask = sum(
                1 << position for position in range(bits) if position >> parity_bit & 1
            )
            syndrome += bit_count(word.bitwiseAND(parity_mask)) % 2 * (1 << parity_bit)
        return transform(
            masks_by_syndrome[syndrome],
            lambda mask, index: struct(
                (word.bitwiseXOR(mask) + (part << bits)).alias("anchor"),
                (index == 0).alias("home"),
            ),
        )

    return concat(*map(compute_part_keys, range(64 // bits)))


def _tile_skewed_blocks(replicas: DataFrame, tile_rows: int) -> DataFrame:
    """Split each skewed block's comparison matrix (home fingerprints by all replicas) into tiles.

    A replica is assigned to one column of tiles and, at its home anchor, also to one row of tiles.
    """
    grid_sizes = replicas.groupBy("anchor").agg(
        ceil(count_if("home") / tile_rows).alias("n_rows"),
        ceil(count("*") / tile_rows).alias("n_columns"),
    )
    with_grid = join_dimension(
        replicas, grid_sizes.filter("n_columns > 1"), ["anchor"], "left"
    )
    with_grid = with_grid.na.fill({"n_rows": 1, "n_columns": 1}).filter("n_rows > 0")
    salt = xxhash64("fingerprint")
    n_rows = col("n_rows")
    n_columns = col("n_columns")
    row_start = pmod(salt, n_rows) * n_columns
    row_end = row_start + n_columns - 1
    column_tiles = sequence(pmod(salt, n_columns), n_rows * n_columns - 1, n_columns)
    tiles = when(col("home"), array_union(column_tiles, sequence(row_start, row_end)))
    tiled = with_grid.withColumn("tile", explode(tiles.otherwise(column_tiles)))
    is_home_tile = col("home") & col("tile").between(row_start, row_end)
    return tiled.select("anchor", "tile", "fingerprint", is_home_tile.alias("home"))


def _find_spanning_edges(tiles: pa.Table, max_distance: int) -> pa.RecordBatch:
    """Compare each tile's home fingerprints with all its members and return a spanning forest."""
    fingerprints = tiles["fingerprint"].to_numpy()
    starts, sizes = runs(tiles["anchor"].to_numpy(), tiles["tile"].to_numpy())
    starts = np.repeat(starts, sizes)
    sizes = np.repeat(sizes, sizes)
    home_rows = np.flatnonzero(tiles["home"].to_numpy() & (sizes > 1))
    vertices, vertex_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(vertices))
    for chunk in slices(sizes[home_rows], _PAIR_BATCH_SIZE):
        rows = home_rows[chunk]
        left = np.repeat(rows, sizes[rows])
        right = concat_ranges(starts[rows], sizes[rows])
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        roots = _union_components(
            roots, vertex_ids[left[is_match]], vertex_ids[right[is_match]]
        )
    is_child = roots != np.arange(len(vertices))
    return pa.record_batch({"a": vertices[roots[is_child]], "b": vertices[is_child]})


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Add edges to a fully path-compressed union-find forest and return each vertex's root."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
