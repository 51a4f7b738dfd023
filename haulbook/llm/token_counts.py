"""Compute exact token counts for every prefix of a text with a SentencePiece BPE model.

A sequence of pieces is a valid BPE encoding if and only if every adjacent pair is compatible, that
is, encoding the pair on its own yields the same two pieces (Berglund and van der Merwe,
"Formalizing BPE tokenization", 2023). A prefix's last token is therefore the unique piece that ends
there and is compatible with the last token of the preceding prefix, and its count is that prefix's
count plus one. One pass of this recurrence builds a lookup table that answers truncation and token
budget queries without re-encoding.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    element_at,
    greatest,
    least,
    lit,
    make_valid_utf8,
    reverse,
    transform,
    when,
)
from sentencepiece import SentencePieceProcessor

from haulbook.llm.batches import (
    binary_array,
    flatten_text_bytes,
    list_array,
    lengths_to_offsets,
    text_udf,
)
from haulbook.llm.columns import text_or_empty
from haulbook.llm.pair_table import PairTable

SPACE_MARKER = "▁"

_NO_MERGE_PRIORITY = np.iinfo(np.int32).max
_MAX_VECTORIZED_CHARS = 48
_UTF8_LENGTH_BOUNDARIES = (0, 0x80, 0x800, 0x10000)


class PieceCounter:
    """Prefix token counter for a BPE model with byte fallback.

    Any two adjacent symbols that form a piece can merge. The lowest priority value merges first,
    and ties go to the leftmost pair.
    """

    def __init__(self, priorities: Mapping[str, int]):
        self._priorities = dict(priorities)
        if not set("".join(priorities)) <= set(priorities):
            raise ValueError("Every character of a piece must be a piece.")
        histories = {piece: list(self._history(piece)) for piece in priorities}
        self._pieces = [
            piece for piece, steps in histories.items() if steps[-1][0] == [piece]
        ]
        ids = {piece: id_ for id_, piece in enumerate(self._pieces)}
        self._sizes = np.array([len(piece) for piece in self._pieces], np.int32)

        # For each merge step of a piece: its first and last symbols and the next merge priority.
        steps = [
            (ids[s[0]], ids[s[-1]], priority)
            for piece in ids
            for s, priority in histories[piece]
        ]
        self._heads, self._tails, self._due = np.array(steps, np.int32).T.copy()
        self._first_step = lengths_to_offsets(self._sizes)
        merges = np.array(
            [
                (ids[piece[:split]], ids[piece[split:]], priority)
                for piece, priority in priorities.items()
                for split in range(1, len(piece))
                if piece[:split] in ids and piece[split:] in ids
            ]
        )
        self._merges = PairTable(merges[:, 0], merges[:, 1])
        self._merge_due = np.append(merges[:, 2], _NO_MERGE_PRIORITY)

        # Build a trie of the reversed pieces, with one node per suffix.
        suffixes = sorted(
            {piece[start:] for piece in ids for start in range(len(piece))}
        )
        nodes = {suffix: node for node, suffix in enumerate([*suffixes, ""])}
        self._trie = PairTable(
            *np.array([(nodes[s[1:]], ord(s[0])) for s in suffixes]).T
        )
        self._node_pieces = np.array(
            [ids.get(suffix, -1) for suffix in suffixes], np.int32
        )
        suffix_ids = (
            (ids[p[start:]] for start in range(1, len(p)) if p[start:] in ids)
            for p in ids
        )
        self._shorter = np.array(
            [next(candidates, -1) for candidates in suffix_ids], np.int32
        )
        bigrams = {pair for piece in ids for pair in pairwise(map(ord, piece))}
        self._neighbours = PairTable(*np.array(sorted(bigrams)).T)

    @classmethod
    def from_file(cls, path: str | Path) -> PieceCounter:
        """Load a ``.model`` file. The model must add a prefix space and not normalise the text."""
        model = SentencePieceProcessor(model_file=str(path))
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            id_
            for id_ in range(len(model))
            if not any(check(id_) for check in special_checks)
        ]
        priorities = np.unique_inverse(
            [-model.get_score(id_) for id_ in normal_ids]
        ).inverse_indices
        pieces = (
            model.id_to_piece(id_).replace(SPACE_MARKER, " ") for id_ in normal_ids
        )
        counter = cls(dict(zip(pieces, priorities.tolist())))
        probe = "Tokenizers  differ:\tＡﬁ é \U0001d538\n"
        expected = [len(model.encode(probe[:end])) for end in range(len(probe) + 1)]
        if counter.prefix_counts(pa.array([probe]))[0].as_py() != expected:
            raise ValueError(f"{path} is not a plain BPE model with byte fallback.")
        return counter

    def prefix_counts(self, texts: pa.Array) -> pa.Array:
        """Return the token counts of the first 0, 1, 2, ... characters of each text."""
        data, offsets = flatten_text_bytes(texts)
        data = np.insert(data, offsets[:-1], 0x20)
        offsets = offsets + np.arange(len(offsets))
        # Count each distinct word once per batch: split before every space that cannot merge with
        # the preceding character.
        ends_word = self._neighbours.find(np.arange(256), np.full(256, 0x20)) < 0
        ends_word[0x80:] = False
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == 0x20) & ends_word[data[:-1]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).dictionary_encode()

        deltas, word_starts = flatten_text_bytes(
            self._count_steps(words.dictionary).take(words.indices)
        )
        starts = word_starts[np.searchsorted(boundaries, offsets)]
        counts = np.cumsum(deltas.view(np.int8), dtype=np.int32)
        counts -= np.repeat(
            np.append(np.int32(0), counts[starts[1:-1] - 1]), np.diff(starts)
        )
        counts[starts[:-1]] = 0
        return list_array(counts, starts)

    def _count_steps(self, words: pa.Array) -> pa.Array:
        """Return the change in token count at each character of each word."""
        data, offsets = flatten_text_bytes(words)
        text = data.tobytes().decode().replace(SPACE_MARKER, " ")
        chars = np.frombuffer(text.encode("utf-32-le"), "<i4")
        offsets = lengths_to_offsets(data & 0xC0 != 0x80)[offsets]

        # Split into segments so that no token spans a segment boundary.
        is_segment_start = np.append(
            True, self._neighbours.find(chars[:-1], chars[1:]) < 0
        )
        is_segment_start[offsets[:-1]] = True
        starts = np.flatnonzero(is_segment_start)
        sizes = np.diff(starts, append=len(chars))
        last_pieces = self._longest_pieces(chars, is_segment_start)
        counts = np.zeros(len(chars), np.int32)
        counts[last_pieces < 0] = np.searchsorted(
            _UTF8_LENGTH_BOUNDARIES, chars[last_pieces < 0], "right"
        )
        is_short = (sizes <= _MAX_VECTORIZED_CHARS) & (last_pieces[starts] >= 0)
        self._fill_together(last_pieces, counts, starts[is_short], sizes[is_short])
        for start, size in zip(
            starts[sizes > _MAX_VECTORIZED_CHARS], sizes[sizes > _MAX_VECTORIZED_CHARS]
        ):
            counts[start : start + size] = self._fill_alone(
                last_pieces[start : start + size].tolist()
            )
        deltas = np.where(is_segment_start, counts, np.diff(counts, prepend=0))
        return binary_array(deltas.astype(np.int8), offsets)

    def _longest_pieces(
        self, chars: np.ndarray, is_segment_start: np.ndarray
    ) -> np.ndarray:
        """Return the id of the longest piece ending at each character, or -1 for byte fallback."""
        longest = np.full(len(chars), -1, np.int32)
        ends = np.arange(len(chars), dtype=np.int32)
        depth = 0
        nodes = np.full(len(chars), len(self._node_pieces))
        while len(ends):
            nodes = self._trie.find(nodes, chars[ends - depth])
            ends, nodes = ends[nodes >= 0], nodes[nodes >= 0]
            pieces = self._node_pieces[nodes]
            longest[ends[pieces >= 0]] = pieces[pieces >= 0]
            is_active = ~is_segment_start[ends - depth]
            ends = ends[is_active]
            nodes = nodes[is_active]
            depth = depth + 1
        return longest

    def _fill_together(
        self,
        last_pieces: np.ndarray,
        counts: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        """Run the recurrence in place, vectorized across segments, trying longer pieces first."""
        for offset in range(sizes.max(initial=0)):
            starts = starts[sizes > offset]
            sizes = sizes[sizes > offset]
            ends = starts + offset
            counts[ends] = 1
            ends = ends[self._sizes[last_pieces[ends]] <= offset]
            while len(ends):
                previous = ends - self._sizes[last_pieces[ends]]
                counts[ends] = counts[previous] + 1
                ends = ends[~self._stay_apart(last_pieces[previous], last_pieces[ends])]
                last_pieces[ends] = self._shorter[last_pieces[ends]]

    def _fill_alone(self, last_pieces: list[int]) -> list[int]:
        """Run the recurrence for one long segment, which would slow down the vectorized loop."""

        @lru_cache(maxsize=1 << 16)
        def is_compatible(left: int, right: int) -> bool:
            pair = [self._pieces[left], self._pieces[right]]
            return list(self._history("".join(pair)))[-1][0] == pair

        counts: list[int] = []
        for end, piece in enumerate(last_pieces):
            while (previous := end - len(self._pieces[piece])) >= 0:
                if is_compatible(last_pieces[previous], piece):
                    break
                piece = last_pieces[end] = int(self._shorter[piece])
            counts.append(counts[previous] + 1 if previous >= 0 else 1)
        return counts

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of pieces is compatible.

        Replays the merges of both pieces to check whether a cross-boundary merge applies first.
        """
        pair_indices, pairs = pd.factorize(
            left.astype(np.int64) * len(self._pieces) + right
        )
        a, b = (
            self._first_step[piece] for piece in np.divmod(pairs, len(self._pieces))
        )
        is_compatible = np.ones(len(pairs), bool)
        pending = np.arange(len(pairs))
        while len(pending):
            cross_priority = self._merge_due[
                self._merges.find(self._tails[a], self._heads[b])
            ]
            priority_a = self._due[a]
            priority_b = self._due[b]
            merges_across = (cross_priority < priority_a) & (
                cross_priority <= priority_b
            )
            is_compatible[pending[merges_across]] = False
            is_active = ~merges_across & (
                np.minimum(priority_a, priority_b) < _NO_MERGE_PRIORITY
            )
            a = (a + (priority_a <= priority_b))[is_active]
            b = (b + (priority_a > priority_b))[is_active]
            pending = pending[is_active]
        return is_compatible[pair_indices]

    def _history(self, text: str) -> Iterator[tuple[list[str], int]]:
        """Yield the symbols and the next merge priority at each BPE step of a short text."""
        symbols = list(text)
        while True:
            priorities = [
                self._priorities.get(a + b, _NO_MERGE_PRIORITY)
                for a, b in pairwise(symbols)
            ]
            min_priority = min(priorities, default=_NO_MERGE_PRIORITY)
            yield symbols, min_priority
            if min_priority == _NO_MERGE_PRIORITY:
                return
            i = priorities.index(min_priority)
            symbols = [*symbols[:i], symbols[i] + symbols[i + 1], *symbols[i + 2 :]]


def with_prefix_counts(docs: DataFrame, counter: PieceCounter) -> DataFrame:
    """Add the ``n_tokens`` and ``prefix_tokens`` columns, replacing any with the same names.

    ``prefix_tokens[n]`` is the token count of the first ``n`` characters. Null and empty texts get
    ``[0]``. Each row is counted in full and independently, without a shuffle. Duplicate rows are
    preserved, and empty input gives empty output.
    """
    prefix_counts = text_udf(counter.prefix_counts, "array<int>")(
        make_valid_utf8(text_or_empty())
    )
    counted_df = docs.withColumn("prefix_tokens", prefix_counts)
    return counted_df.withColumn(
        "n_tokens", element_at("prefix_tokens", -1).cast("long")
    )


def tokens_in_prefix(prefix_tokens: Column, n_chars: Column) -> Column:
    """Return the token count of a text truncated to at most ``n_chars`` characters."""
    return prefix_tokens[greatest(lit(0), least(n_chars, F.size(prefix_tokens) - 1))]


def chars_within(prefix_tokens: Column, budget: Column) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens.

    Appending a character can lower the count, so the result may lie beyond the point where the
    budget is first exceeded.
    """
    budget = greatest(budget, lit(0))
    fits_reversed = reverse(transform(prefix_tokens, lambda count: count <= budget))
    position_from_end = when(element_at(prefix_tokens, -1) <= budget, 1)
    return F.size(prefix_tokens) - position_from_end.otherwise(
        array_position(fits_reversed, True)
    )
