"""Byte-level BPE encoding and decoding with a pretrained vocabulary.

The distinct words of a batch are stored in one doubly linked list of symbols. A priority queue
yields the merge ranks in order, each with the positions where its pair occurred. Positions
invalidated by an earlier merge are skipped; the rest are merged in one vectorized step, and the
resulting pairs are enqueued.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from haulbook.llm.batches import (
    SLICE_BYTES,
    binary_array,
    flatten_text_bytes,
    list_array,
    list_lengths,
    lengths_to_offsets,
    runs,
    slices,
    text_udf,
)
from haulbook.llm.columns import text_or_empty, unique_column_name
from haulbook.llm.pair_table import PairTable
from haulbook.llm.word_splitter import word_bounds

_NONE = -1
# Larger batches deduplicate more words and merge more positions per rank.
_ENCODE_BATCH_BYTES = 8 << 20


class ByteBpe:
    """A byte-level BPE vocabulary. Its size is fixed, so it is serialized in the task closure."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[str, int],
    ):
        self.special = dict(special_tokens)
        id_to_token = {id_: token for token, id_ in ids.items()}
        id_to_token |= {id_: token.encode() for token, id_ in special_tokens.items()}
        self.strings = pa.array(
            [id_to_token.get(id_, b"") for id_ in range(max(id_to_token) + 1)]
        )
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        merge_ids = [
            (ids[left], ids[right], ids[left + right]) for left, right in merges
        ]
        self._merges = np.array(merge_ids, np.int32).reshape(-1, 3)
        self._ranks = PairTable(self._merges[:, 0], self._merges[:, 1])

        creation_ranks = np.full(len(self.strings), _NONE)
        np.maximum.at(creation_ranks, self._merges[:, 2], np.arange(len(merge_ids)))
        if (creation_ranks[self._merges[:, :2]].T >= np.arange(len(merge_ids))).any():
            raise ValueError(
                "A merge must rank after the merges that make its two parts."
            )

    @classmethod
    def from_file(cls, path: str | Path) -> ByteBpe:
        """Load a ``tokenizer.json``, rejecting unsupported settings that would change the ids."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or spec["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(model.get(option) for option in unsupported_options)
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary.")
        alphabet = _byte_alphabet()

        def to_bytes(token: str) -> bytes:
            return token.translate(alphabet).encode("latin-1")

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            {to_bytes(token): id_ for token, id_ in model["vocab"].items()},
            [(to_bytes(left), to_bytes(right)) for left, right in pairs],
            {token["content"]: token["id"] for token in added_tokens},
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids. Nulls count as empty; special tokens map to their ids."""
        data, offsets = flatten_text_bytes(texts)
        word_offsets = word_bounds(data, offsets, self.special)
        words = binary_array(data, word_offsets).dictionary_encode()
        ids, word_starts = flatten_text_bytes(
            self._merge(words.dictionary).take(words.indices)
        )
        return list_array(
            ids.view(np.int32), word_starts[np.searchsorted(word_offsets, offsets)] // 4
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. See `concatenate_strings`."""
        return concatenate_strings(self.strings, ids)

    def _merge(self, words: pa.Array) -> pa.Array:
        """Apply the BPE merges and return each word's 32-bit ids packed into one byte string."""
        data, offsets = flatten_text_bytes(words)
        symbols = _LinkedSymbolList(self._byte_ids[data], offsets)
        for token, id_ in self.special.items():
            if (word_index := words.index(token.encode()).as_py()) >= 0:
                symbols.replace_word(offsets[word_index], offsets[word_index + 1], id_)

        queue = _RankQueue()
        new_positions = np.flatnonzero(symbols.after != _NONE)
        while True:
            queue.push(
                self._ranks.find(*symbols.pairs_at(new_positions)), new_positions
            )
            if not queue:
                break
            rank, positions = queue.pop()
            new_positions = symbols.merge(positions, *self._merges[rank])
        is_active = symbols.ids != _NONE
        return binary_array(
            symbols.ids[is_active], lengths_to_offsets(is_active)[offsets]
        )


def encode_documents(docs: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Encode each row's full ``text`` into ``token_ids``, replacing any column of that name.

    Null and empty texts produce no tokens. Rows are encoded independently and without a shuffle:
    duplicates are preserved, other columns pass through, and empty input gives empty output.
    """
    encode_udf = text_udf(vocabulary.encode, "array<int>", _ENCODE_BATCH_BYTES)
    return docs.withColumn("token_ids", encode_udf(make_valid_utf8(text_or_empty())))


def encode_and_verify(docs: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Encode like `encode_documents` and add ``round_trips``: whether the ids decode to the text.

    Both steps run in one Python worker, whereas chaining `decode_token_ids` would use two per task.
    """

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        fields = {
            "token_ids": ids,
            "round_trips": pc.equal(vocabulary.decode(ids), texts),
        }
        return pa.record_batch(fields).to_struct_array()

    struct_col = unique_column_name(docs, "both")
    encode_udf = text_udf(
        round_trip, "token_ids array<int>, round_trips boolean", _ENCODE_BATCH_BYTES
    )
    encoded_df = docs.withColumn(
        struct_col, encode_udf(make_valid_utf8(text_or_empty()))
    )
    result_cols = {name: col(struct_col)[name] for name in ("token_ids", "round_trips")}
    return encoded_df.withColumns(result_cols).drop(struct_col)


def decode_token_ids(token_ids: Column, vocabulary: ByteBpe) -> Column:
    """Decode a column of token ids to text. See `concatenate_strings`."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for row_slice in slices(4 * list_lengths(ids), SLICE_BYTES):
                yield vocabulary.decode(ids[row_slice])

    return arrow_udf(decode, "string")(token_ids)


def concatenate_strings(strings: pa.Array, ids: pa.Array) -> pa.Array:
    """Look up each list of ids in ``strings`` and concatenate the results.

    Null and unknown ids are skipped, a null list gives an empty string, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    flat_ids = ids.flatten().fill_null(_NONE).to_numpy()
    known_ids = pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(strings)))
    data, offsets = flatten_text_bytes(strings.take(known_ids))
    texts = binary_array(data, offsets[lengths_to_offsets(list_lengths(ids))])
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )


class _LinkedSymbolList:
    """An array-backed doubly linked list of symbols. Links never cross word boundaries."""

    def __init__(self, ids: np.ndarray, offsets: np.ndarray):
        # Append a sentinel symbol, which is what a _NONE (-1) link indexes.
        self.ids = np.append(ids, np.int32(_NONE))
        self.before = np.arange(-1, len(ids), dtype=np.int32)
        self.after = np.arange(1, len(ids) + 2, dtype=np.int32)
        self.before[offsets] = self.after[offsets - 1] = _NONE

    def replace_word(self, start: int, end: int, id_: int) -> None:
        self.ids[start:end] = self.after[start:end] = _NONE
        self.ids[start] = id_

    def pairs_at(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.ids.take(positions), self.ids.take(self.after.take(positions))

    def merge(
        self, positions: np.ndarray, left_id: int, right_id: int, merged_id: int
    ) -> np.ndarray:
        """Merge the pair, skipping stale positions, and return the positions of the new pairs."""
        left_ids, right_ids = self.pairs_at(positions)
        positions = positions[(left_ids == left_id) & (right_ids == right_id)]
        if left_id == right_id:
            positions = self._without_overlaps(np.sort(positions))
        right_positions = self.after.take(positions)
        successors = self.after.take(right_positions)
        self.ids[positions], self.ids[right_positions] = merged_id, _NONE
        self.after[positions], self.before[successors] = successors, positions
        predecessors = self.before.take(positions)
        predecessors = predecessors[
            (predecessors != _NONE) & (self.ids.take(predecessors) != merged_id)
        ]
        return np.concatenate([predecessors, positions[successors != _NONE]])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of identical symbols, starting from the left."""
        index = np.arange(len(positions))
        is_run_start = (
            self.before.take(positions) != np.append(_NONE - 1, positions)[:-1]
        )
        return positions[(index - np.maximum.accumulate(index * is_run_start)) % 2 == 0]


class _RankQueue:
    """A min-heap of merge ranks, each mapped to the positions enqueued for it."""

    def __init__(self) -> None:
        self._heap: list[int] = []
        self._places: dict[int, list[np.ndarray]] = {}

    def __bool__(self) -> bool:
        return bool(self._heap)

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Enqueue the positions whose pair has a merge rank."""
        entries = np.sort((ranks << 32 | positions)[ranks != _NONE])
        if not len(entries):
            return
        ranks = entries >> 32
        positions = entries & 0xFFFFFFFF
        starts, sizes = runs(ranks)
        for rank, start, size in zip(
            ranks[starts].tolist(), starts.tolist(), sizes.tolist()
        ):
            if rank not in self._places:
                self._places[rank] = []
                heapq.heappush(self._heap, rank)
            self._places[rank].append(positions[start : start + size])

    def pop(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self._heap)
        return rank, np.concatenate(self._places.pop(rank))


def _byte_alphabet() -> dict[int, int]:
    """Map the code points from U+0100 to the non-printable bytes they encode in vocabularies."""
    non_printable = [
        byte
        for byte in range(256)
        if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
    ]
    return dict(enumerate(non_printable, 0x100))
