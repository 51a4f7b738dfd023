"""Exact substring deduplication with sharded suffix arrays.

Implements Lee et al., "Deduplicating training data makes language models better" (2022), in four
Spark steps:

1. `find_candidate_segments` filters out text that is provably unique.
2. Each task splits its remaining text into shards and builds their suffix arrays. Longest common
   prefixes identify duplicates within a shard, and only first occurrences are kept in the array.
3. The arrays are split into sorted runs by anchor. Runs with the same anchor are merged by binary
   search on their bytes, first within each task and then across tasks after a shuffle.
4. Windows left after the merge are global first occurrences. All other candidates are duplicates.

Shards are never compared all-to-all, so the work scales linearly with corpus size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    lit,
    size,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from haulbook.llm.batches import (
    binary_array,
    flatten_text_bytes,
    coalesce_tables,
    list_array,
    list_lengths,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    runs,
    slices,
)
from haulbook.llm.columns import rename_columns_by_position, let, unique_column_name
from haulbook.llm.stretches import (
    MAX_WINDOWS,
    find_candidate_segments,
    compute_window_hashes,
)
from haulbook.llm.suffix_array import (
    MAX_SHARD_BYTES,
    find_first_occurrences,
    merge_runs,
)
from haulbook.operators.joins import join_dimension, shuffle_join
from haulbook.workspace import materialize_as_table

_RUN_SCHEMA = (
    "key long, doc_id long, version int, start int, text binary, suffixes binary"
)
_RUN_SORT_COLUMNS = ("key", "doc_id", "version", "start")
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_COMBINER_BYTES = 24 << 20


@dataclass(frozen=True)
class SuffixDedupConfig:
    """Settings for substring deduplication. ``length`` is the minimum duplicate length in bytes.

    The other settings bound memory usage and do not affect the results. An anchor with more than
    ``merge_windows`` windows is salted by the hash of the whole window to split up its merge.
    """

    length: int = 100
    shard_bytes: int = 1 << 19
    merge_windows: int = 1 << 17

    def __post_init__(self) -> None:
        if min(self.length, self.shard_bytes, self.merge_windows) < 1:
            raise ValueError("All sizes must be positive.")
        if self.shard_bytes + self.length + MAX_WINDOWS > MAX_SHARD_BYTES:
            raise ValueError(
                f"A shard and a window must fit in {MAX_SHARD_BYTES} bytes."
            )


def with_repeated_spans(
    docs: DataFrame, search: SuffixDedupConfig = SuffixDedupConfig()
) -> DataFrame:
    """Add ``repeated_spans`` to ``docs(doc_id, text, ...)``, replacing any column of that name.

    The spans are the maximal UTF-8 byte ranges ``[start, end)`` covered by substrings of
    ``search.length`` bytes that also occur earlier, either in a document with a smaller id or at a
    smaller offset in the same document. Matches never cross document boundaries.

    Null, empty and short texts have no spans. Rows with a null id are excluded from matching and
    have no spans. Rows with the same id and text count as one document and get the same spans.
    Different texts with the same id are ordered by their hash. Long texts are split across shards.
    Empty input returns an empty DataFrame.
    """
    docs = docs.drop("repeated_spans")
    doc_key = struct(
        col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("version")
    )
    keyed = rename_columns_by_position(docs, "doc_id", "text").withColumn(
        "origin", doc_key
    )
    texts = keyed.select("origin.*", "text").filter("doc_id IS NOT NULL")
    segments = _group_by_document(
        _with_salt_counts(texts, search), "start", "size", "anchor", "lanes"
    )
    with_candidates = shuffle_join(
        keyed, segments.toDF("origin", "contested"), ["origin"], "left"
    )

    def sort_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = (
            shard
            for batch in batches
            for shard in _build_shard_runs(
                batch["origin"], batch["text"], batch["contested"], search
            )
        )
        for table in coalesce_tables(shards, _COMBINER_BYTES):
            table = table.sort_by([(name, "ascending") for name in _RUN_SORT_COLUMNS])
            for merged in _merge_runs_in_chunks([table], search):
                yield from merged.to_batches()

    def merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for merged in _merge_runs_in_chunks(map(pa.table, batches), search):
            yield from _runs_to_window_ranges(merged).to_batches()

    # Both consumers of ``with_candidates`` read all its columns, so Spark shuffles the text only once.
    shard_runs = with_candidates.sortWithinPartitions(doc_key).mapInArrow(
        sort_shards, _RUN_SCHEMA
    )
    shuffled_runs = shard_runs.repartition("key").sortWithinPartitions(
        *_RUN_SORT_COLUMNS
    )
    first_occurrences = shuffled_runs.mapInArrow(
        merge_shards, "doc_id long, version int, start int, size int"
    )
    first_occurrences = _group_by_document(first_occurrences, "start", "size").toDF(
        "origin", "first"
    )

    def compute_spans(candidate_windows: pa.Array, first_windows: pa.Array) -> pa.Array:
        return _compute_repeated_spans(candidate_windows, first_windows, search.length)

    result = shuffle_join(with_candidates, first_occurrences, ["origin"], "left")
    result = result.withColumn(
        "repeated_spans", arrow_udf(compute_spans, _SPANS_TYPE)("contested", "first")
    )
    return result.drop("origin", "contested", "first").toDF(
        *docs.columns, "repeated_spans"
    )


def remove_repeats(
    docs: DataFrame, search: SuffixDedupConfig = SuffixDedupConfig()
) -> DataFrame:
    """Remove the spans found by `with_repeated_spans` from ``text``.

    Documents that become empty are dropped. Texts that were already null or empty are preserved.
    """
    backup_col = unique_column_name(docs, "own_spans")
    with_spans = with_repeated_spans(
        docs.withColumnRenamed("repeated_spans", backup_col), search
    )
    text = col("text")
    spans = col("repeated_spans")
    should_keep = (size(spans) == 0) | (text != "")
    # The explode blocks predicate pushdown, which would compute the spans a second time.
    deduped = with_spans.withColumn("repeated_spans", explode(array(spans)))
    deduped = deduped.withColumn("text", remove_spans_from_text(text, spans)).filter(
        should_keep
    )
    return deduped.drop("repeated_spans").withColumnRenamed(
        backup_col, "repeated_spans"
    )


def remove_spans_from_bytes(text: Column, spans: Column) -> Column:
    """Return the bytes of ``text`` outside ``spans``. Spans may split a multibyte character."""
    return _remove_spans(text, spans, lambda data, offset, direction: offset).cast(
        "binary"
    )


def remove_spans_from_text(text: Column, spans: Column) -> Column:
    """Remove every character of ``text`` that overlaps ``spans``."""

    def align_to_char_boundary(data: Column, offset: Column, direction: int) -> Column:
        positions = [offset + direction * distance for distance in range(4)]
        continuation_flags = [
            substring(data, pos + 1, 1).between(b"\x80", b"\xbf") for pos in positions
        ]
        return coalesce(
            *[when(~flag, pos) for pos, flag in zip(positions, continuation_flags)],
            offset,
        )

    return when(
        size(spans) > 0, _remove_spans(text, spans, align_to_char_boundary)
    ).otherwise(text)


def _remove_spans(
    text: Column, spans: Column, align_offset: Callable[[Column, Column, int], Column]
) -> Column:
    def concat_gaps(data: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            start = align_offset(data, start, 1)
            end = align_offset(data, end, -1)
            return substring(data, start + 1, end - start).cast("string")

        starts = concat(array(lit(0)), spans["end"])
        ends = concat(spans["start"], array(F.length(data)))
        return concat_ws("", zip_with(starts, ends, extract_gap))

    return let(text.cast("binary"), concat_gaps)


def _with_salt_counts(texts: DataFrame, search: SuffixDedupConfig) -> DataFrame:
    """Return the candidate segments, with each anchor's number of salt buckets in ``lanes``."""
    segments = materialize_as_table(find_candidate_segments(texts, search.length))
    n_salts = ceil(F.sum("size") / search.merge_windows).cast("int").alias("lanes")
    skewed_anchors = segments.groupBy("anchor").agg(n_salts).filter("lanes > 1")
    return join_dimension(segments, skewed_anchors, ["anchor"], "left").na.fill(
        {"lanes": 1}
    )


def _group_by_document(df: DataFrame, *fields: str) -> DataFrame:
    sorted_structs = sort_array(collect_set(struct(*fields)))
    return df.groupBy(struct("doc_id", "version")).agg(sorted_structs)


def _build_shard_runs(
    doc_keys: pa.Array, texts: pa.Array, candidates: pa.Array, search: SuffixDedupConfig
) -> Iterator[pa.Table]:
    """Concatenate a batch's candidate text into shards and yield each shard's sorted runs."""
    data, offsets = flatten_text_bytes(texts)
    rows = lengths_to_parent_indices(list_lengths(candidates))
    segments = pa.Table.from_struct_array(candidates.flatten())
    for name in ("doc_id", "version"):
        segments = segments.append_column(name, doc_keys.field(name).take(rows))
    starts = offsets[rows] + segments["start"].to_numpy()
    ends = starts + segments["size"].to_numpy() + search.length - 1
    n_new_bytes = np.minimum(ends - starts, np.diff(ends, prepend=0))
    for chunk in slices(n_new_bytes, search.shard_bytes):
        lengths = n_new_bytes[chunk].copy()
        lengths[0] = ends[chunk.start] - starts[chunk.start]
        shard = data[concat_ranges(ends[chunk] - lengths, lengths)]
        segment_offsets = np.cumsum(lengths) - (ends[chunk] - starts[chunk])
        yield _build_sorted_runs(shard, segment_offsets, segments[chunk], search.length)


def _build_sorted_runs(
    shard: np.ndarray, segment_offsets: np.ndarray, segments: pa.Table, length: int
) -> pa.Table:
    """Build the shard's deduplicated suffix array and split it into one run per segment and salt."""
    sizes = segments["size"].to_numpy().astype(np.int64)
    segment_by_offset = np.full(len(shard), -1)
    segment_by_offset[concat_ranges(segment_offsets, sizes)] = (
        lengths_to_parent_indices(sizes)
    )
    suffixes = find_first_occurrences(shard, segment_by_offset >= 0, length)

    run_ids = segment_by_offset[suffixes] << 32
    if (n_salts := segments["lanes"].to_numpy()).max() > 1:
        run_ids |= (
            compute_window_hashes(shard, length).view(np.int64)[suffixes]
            % n_salts[run_ids >> 32]
        )
    sort_order = np.argsort(run_ids, kind="stable")
    suffixes = suffixes[sort_order]
    run_ids = run_ids[sort_order]
    run_starts, counts = runs(run_ids)
    segment_ids, salts = np.divmod(run_ids[run_starts], 1 << 32)
    n_bytes = sizes[segment_ids] + length - 1
    suffix_offsets = (suffixes - segment_offsets[run_ids >> 32]).astype(np.uint8)
    return pa.table(
        {
            "key": segments["anchor"].to_numpy()[segment_ids] ^ salts,
            **{
                name: segments[name].take(segment_ids) for name in _RUN_SORT_COLUMNS[1:]
            },
            "text": binary_array(
                shard[concat_ranges(segment_offsets[segment_ids], n_bytes)],
                lengths_to_offsets(n_bytes),
            ),
            "suffixes": binary_array(suffix_offsets, lengths_to_offsets(counts)),
        }
    )


def _merge_runs_in_chunks(
    tables: Iterable[pa.Table], search: SuffixDedupConfig
) -> Iterator[pa.Table]:
    """Merge sorted runs in bounded chunks, carrying the last key's rows over to the next chunk."""
    pending = []
    for table in tables:
        for chunk in slices(
            pc.binary_length(table["suffixes"]).to_numpy(), search.merge_windows
        ):
            merged = _deduplicate_suffixes(
                pa.concat_tables([*pending, table[chunk]]), search.length
            )
            last_key_start = runs(merged["key"].to_numpy())[0][-1]
            pending = [merged[last_key_start:]]
            yield merged[:last_key_start]
    yield from pending


def _deduplicate_suffixes(table: pa.Table, length: int) -> pa.Table:
    """Drop suffixes that appear in an earlier run with the same key. Runs must already be sorted."""
    indexed = table.append_column("row", pa.array(np.arange(len(table))))
    grouped = indexed.group_by(["key", "text", "suffixes"], use_threads=False)
    table = table.take(
        np.sort(grouped.aggregate([("row", "min")])["row_min"].to_numpy())
    )

    text, offsets = flatten_text_bytes(table["text"])
    suffix_offsets, run_bounds = flatten_text_bytes(table["suffixes"])
    run_ids = lengths_to_parent_indices(np.diff(run_bounds))
    is_new = merge_runs(
        text,
        offsets[run_ids] + suffix_offsets,
        run_ids,
        table["key"].to_numpy(),
        length,
    )
    counts = np.bincount(run_ids[is_new], minlength=len(table))
    unique_suffixes = binary_array(suffix_offsets[is_new], lengths_to_offsets(counts))
    return (
        table.drop_columns("suffixes")
        .append_column("suffixes", unique_suffixes)
        .filter(counts > 0)
    )


def _runs_to_window_ranges(table: pa.Table) -> pa.Table:
    """Collapse each run's windows into ranges of consecutive start offsets."""
    suffix_offsets, run_bounds = flatten_text_bytes(table["suffixes"])
    windows = np.sort(
        lengths_to_parent_indices(np.diff(run_bounds)) << 32 | suffix_offsets
    )
    range_starts, sizes = runs(windows - np.arange(len(windows)))
    run_ids, range_offsets = np.divmod(windows[range_starts], 1 << 32)
    return pa.table(
        {
            "doc_id": table["doc_id"].take(run_ids),
            "version": table["version"].take(run_ids),
            "start": (table["start"].to_numpy()[run_ids] + range_offsets).astype(
                np.int32
            ),
            "size": sizes.astype(np.int32),
        }
    )


def _compute_repeated_spans(
    candidate_windows: pa.Array, first_windows: pa.Array, length: int
) -> pa.Array:
    """Return each document's byte spans covered by candidate windows that are not first occurrences."""

    def get_bounds(ranges: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        flat = ranges.flatten()
        starts = (
            lengths_to_parent_indices(list_lengths(ranges)) << 32
            | flat.field("start").to_numpy()
        )
        return starts, starts + flat.field("size").to_numpy()

    # First occurrences lie within candidate ranges, so each of their bounds ends or starts a duplicate.
    (candidate_starts, candidate_ends), (first_starts, first_ends) = get_bounds(
        candidate_windows
    ), get_bounds(first_windows)
    starts, ends = np.sort(np.append(candidate_starts, first_ends)), np.sort(
        np.append(candidate_ends, first_starts)
    )
    starts, ends = starts[starts < ends], ends[starts < ends] + length - 1
    overlaps = np.flatnonzero(starts[1:] <= ends[:-1])
    starts, ends = np.delete(starts, overlaps + 1), np.delete(ends, overlaps)
    fields = [starts.astype(np.int32), ends.astype(np.int32)]
    counts = np.bincount(starts >> 32, minlength=len(candidate_windows))
    return list_array(
        pa.StructArray.from_arrays(fields, ["start", "end"]), lengths_to_offsets(counts)
    )
