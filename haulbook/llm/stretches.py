"""Find the corpus segments that may contain duplicate substrings, and the keys to group them by.

A *window* is a substring of the minimum duplicate length. Its *anchor* is its minimizer: the lowest
hash among its shorter substrings (Schleimer, Wilkerson and Aiken, "Winnowing", 2003), so equal
windows have equal anchors. A *segment* is a run of consecutive windows with the same anchor. If
that anchor is unique, so are the segment's windows; otherwise the segment is a *candidate*. Hashes
are used only for filtering and partitioning, so collisions add work but never affect the results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from haulbook.llm.batches import (
    flatten_text_bytes,
    coalesce_tables,
    pack_by_bucket,
    concat_ranges,
    runs,
    unpack_buckets,
)
from haulbook.llm.columns import get_shuffle_partitions

# Capped so that a window's offset within its segment fits in one byte.
MAX_WINDOWS = 256

_BLOCK_BYTES = 1 << 16
_POSITION_MASK = np.uint64((1 << 22) - 1)
_BUFFER_BYTES = 16 << 20
_TEXT_BYTES_PER_BUCKET = 16 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEGMENT_FIELDS = {
    "anchor": "long",
    "doc_id": "long",
    "version": "int",
    "start": "int",
    "size": "short",
}


def find_candidate_segments(docs: DataFrame, length: int) -> DataFrame:
    """Return the segments of ``docs(doc_id, version, text)`` whose anchor occurs more than once.

    The output columns are ``anchor``, ``doc_id``, ``version``, ``start`` (offset of the first window)
    and ``size`` (number of windows). The bucket count scales with the corpus to bound bucket size.
    """
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = max(4 * get_shuffle_partitions(docs), n_bytes // _TEXT_BYTES_PER_BUCKET)

    def bucket_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = (
            table for batch in batches for table in _extract_segments(batch, length)
        )
        for segments in coalesce_tables(tables, _BUFFER_BYTES):
            yield _partition_segments(segments, n_buckets)

    def filter_candidates(bucket: pa.Table) -> pa.Table:
        segments = unpack_buckets(bucket)
        return segments.filter(_mark_repeats(segments)[0]).drop_columns("contested")

    array_fields = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in _SEGMENT_FIELDS.items()
    )
    buckets = docs.mapInArrow(
        bucket_segments, f"bucket long, {array_fields}, contested array<boolean>"
    )
    output_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in _SEGMENT_FIELDS.items()
    )
    return buckets.groupBy("bucket").applyInArrow(filter_candidates, output_schema)


def compute_window_hashes(text: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of every substring of ``width`` bytes."""
    hashes = text.astype(np.uint64)
    for step in _doubling_steps(width):
        hashes = (hashes[:-step] * _HASH_MULTIPLIER + hashes[step:]) * _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a span from one element to ``width`` by combining pairs of spans."""
    span = 1
    while span < width:
        yield (step := min(span, width - span))
        span += step


def _extract_segments(batch: pa.RecordBatch, length: int) -> Iterator[pa.Table]:
    """Yield all segments of a batch, processing the text in blocks that fit in the CPU cache."""
    text, offsets = flatten_text_bytes(batch["text"])
    for block_start in range(0, len(text) - length + 1, _BLOCK_BYTES):
        block = text[block_start : block_start + _BLOCK_BYTES + length - 1]
        doc_starts = np.maximum(offsets[:-1] - block_start, 0)
        counts = np.maximum(
            np.minimum(offsets[1:] - block_start, len(block)) - length + 1 - doc_starts,
            0,
        )
        rows = np.flatnonzero(counts)
        windows = concat_ranges(doc_starts[rows], counts[rows])
        rows = np.repeat(rows, counts[rows])
        anchors, positions = _compute_minimizers(block, windows, length)

        starts, sizes = runs(rows, anchors)
        n_chunks = -(-sizes // MAX_WINDOWS)
        starts = np.repeat(starts, n_chunks) + MAX_WINDOWS * concat_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        sizes = np.diff(starts, append=len(windows))
        rows = rows[starts]
        yield pa.table(
            {
                "anchor": anchors[starts].view(np.int64),
                "doc_id": batch["doc_id"].take(rows),
                "version": batch["version"].take(rows),
                "start": (block_start + windows[starts] - offsets[rows]).astype(
                    np.int32
                ),
                "size": sizes.astype(np.int16),
                # In periodic text, the anchor can repeat within a single segment.
                "contested": positions[starts] != positions[starts + sizes - 1],
            }
        )


def _compute_minimizers(
    block: np.ndarray, windows: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimizer and the block offset of its leftmost occurrence in the window."""
    width = max(1, length // 3 - 1)
    hashes = compute_window_hashes(block, width)
    min_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(length - width + 1):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
    positions = (min_keys[windows] & _POSITION_MASK).view(np.int64)
    return hashes[positions], positions


def _mark_repeats(segments: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of known candidate segments and the index of each anchor's first segment."""
    _, first_indices, inverse, counts = np.unique_all(segments["anchor"].to_numpy())
    return (counts[inverse] > 1) | segments["contested"].to_numpy(), first_indices


def _partition_segments(segments: pa.Table, n_buckets: int) -> pa.RecordBatch:
    """Assign segments to buckets, sending one representative per anchor to that anchor's bucket.

    The remaining segments are already flagged as candidates. They are partitioned by document to
    avoid skew when most documents share a passage.
    """
    is_candidate, representatives = _mark_repeats(segments)
    partition_keys = (
        segments["doc_id"].to_numpy().view(np.uint64) * _HASH_MULTIPLIER >> 32
    )
    partition_keys[representatives] = (
        segments["anchor"].to_numpy().view(np.uint64)[representatives]
    )
    flagged = segments.drop_columns("contested").append_column(
        "contested", pa.array(is_candidate)
    )
    return pack_by_bucket(flagged, partition_keys % n_buckets)
