"""Encode conversations as token ids with a loss mask, for supervised fine-tuning.

Each turn is assembled from independently encoded segments::

    <|im_start|> role \\n text <|im_end|> \\n

The markers are reserved ids inserted after encoding, so no input text can produce them and no token
spans a mask boundary. Control strings inside roles and texts are also escaped, so turn boundaries
are unambiguous even in the decoded transcript.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    floor,
    format_string,
    length,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from haulbook.llm.batches import (
    SLICE_BYTES,
    list_array,
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
    slices,
)
from haulbook.llm.bpe import ByteBpe, concatenate_strings
from haulbook.llm.columns import text_or_empty
from haulbook.operators.joins import Dimension
from haulbook.operators.running import with_sorted_running_sums

_KEY_COLUMNS = ("conv_id", "part", "n_parts")
_KEY_SCHEMA = "conv_id long, part long, n_parts long"


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format whose start and end markers use the first two ids after the vocabulary.

    The loss mask covers the texts of ``trained_roles``, plus their end markers if ``train_on_end``
    is set. Conversations with more than ``turns_per_part`` turns are split at turn boundaries.
    """

    vocabulary: ByteBpe
    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = False
    turns_per_part: int = 1024

    def __post_init__(self) -> None:
        if not all(re.fullmatch(r"<[^<\\\n%]+", control) for control in self._controls):
            raise ValueError(
                "A control string starts with '<' and has no other '<', '\\' or '%'."
            )

    @property
    def start_id(self) -> int:
        """The token id of the start-of-turn marker."""
        return len(self.vocabulary.strings)

    @property
    def end_id(self) -> int:
        """The token id of the end-of-turn marker."""
        return self.start_id + 1

    def escape(self, texts: pa.Array) -> pa.Array:
        """Insert a backslash after the ``<`` of each control string, even if already escaped."""
        return pc.replace_substring_regex(texts, rf"<(\\*(?:{self._tails}))", r"<\\\1")

    def unescape(self, texts: pa.Array) -> pa.Array:
        """Undo `escape`."""
        return pc.replace_substring_regex(texts, rf"<\\(\\*(?:{self._tails}))", r"<\1")

    def render(self, ids: pa.Array) -> pa.Array:
        """Decode lists of token ids to text, keeping markers and escapes."""
        markers = pa.array([self.start, self.end], pa.binary())
        return concatenate_strings(
            pa.concat_arrays([self.vocabulary.strings, markers]), ids
        )

    def assemble(self, turns: pa.Array) -> dict[str, pa.Array]:
        """Build ``input_ids`` and ``loss_mask`` from lists of ``(role, text)`` turns."""
        roles, texts = (turns.flatten().field(name) for name in ("role", "text"))
        # The first line feed in a turn terminates the role, so percent-encode any inside the role.
        escaped_roles = pc.replace_substring(
            pc.replace_substring(roles, "%", "%25"), "\n", "%0A"
        )
        role_ids, text_ids = (
            self.vocabulary.encode(self.escape(values))
            for values in (escaped_roles, texts)
        )
        role_lengths = list_lengths(role_ids)
        text_lengths = list_lengths(text_ids)
        turn_offsets = lengths_to_offsets(role_lengths + text_lengths + 4)
        turn_starts = turn_offsets[:-1]
        text_starts = turn_starts + role_lengths + 2
        text_ends = text_starts + text_lengths

        ids = np.full(turn_offsets[-1], self._line_feed_id, np.int32)
        ids[turn_starts], ids[text_ends] = self.start_id, self.end_id
        ids[concat_ranges(turn_starts + 1, role_lengths)] = (
            role_ids.flatten().to_numpy()
        )
        ids[concat_ranges(text_starts, text_lengths)] = text_ids.flatten().to_numpy()

        is_trained = np.isin(roles.to_numpy(zero_copy_only=False), self.trained_roles)
        mask_deltas = np.zeros(len(ids), np.int8)
        mask_deltas[text_starts[is_trained]] += 1
        mask_deltas[text_ends[is_trained] + self.train_on_end] -= 1
        mask = np.cumsum(mask_deltas, dtype=np.int8) > 0
        row_offsets = turn_offsets[lengths_to_offsets(list_lengths(turns))]
        return {
            "input_ids": list_array(ids, row_offsets),
            "loss_mask": list_array(mask, row_offsets),
        }

    def take_apart(
        self, input_ids: pa.Array, loss_mask: pa.Array
    ) -> dict[str, pa.Array]:
        """Decode ``turns``, ``loss_texts`` and the ``formatted`` text from ids and mask alone."""
        ids = input_ids.flatten().to_numpy()
        row_offsets = lengths_to_offsets(list_lengths(input_ids))

        def decode_spans(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
            segments = list_array(
                ids[concat_ranges(starts, ends - starts)],
                lengths_to_offsets(ends - starts),
            )
            return self.unescape(self.render(segments))

        delimiter_ids = (self.start_id, self.end_id, self._line_feed_id)
        turn_starts, text_ends, line_feeds = (
            np.flatnonzero(ids == id_) for id_ in delimiter_ids
        )
        role_ends = line_feeds[np.searchsorted(line_feeds, turn_starts)]
        roles = pc.replace_substring(
            decode_spans(turn_starts + 1, role_ends), "%0A", "\n"
        )
        roles = pc.replace_substring(roles, "%25", "%")
        texts = decode_spans(role_ends + 1, text_ends)
        turns = pa.StructArray.from_arrays([roles, texts], ["role", "text"])
        mask = loss_mask.flatten().to_numpy(zero_copy_only=False)
        loss_starts, loss_ends = (
            np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
        )
        return {
            "turns": list_array(turns, np.searchsorted(turn_starts, row_offsets)),
            "loss_texts": list_array(
                decode_spans(loss_starts, loss_ends),
                np.searchsorted(loss_starts, row_offsets),
            ),
            "formatted": self.render(input_ids),
        }

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.start, self.end, *self.vocabulary.special

    @property
    def _tails(self) -> str:
        return "|".join(re.escape(control[1:]) for control in self._controls)

    @property
    def _line_feed_id(self) -> int:
        return self.vocabulary.strings.index(b"\n").as_py()


def format_conversations(df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Encode conversations as ``conv_id``, ``part``, ``n_parts``, ``input_ids`` and ``loss_mask``.

    ``df`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Each
    row is one turn, and duplicates are kept. Turns are ordered by ``turn`` (nulls last), then role
    and text. A null role or text is treated as empty, and rows with a null id form one
    conversation. Nothing is truncated: the parts of a long conversation, numbered from 0,
    concatenate to the full conversation. Empty input gives empty output.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_bytes = pc.binary_length(
                batch["turns"].flatten().field("text")
            ).to_numpy()
            row_bytes = np.diff(
                lengths_to_offsets(text_bytes)[
                    lengths_to_offsets(list_lengths(batch["turns"]))
                ]
            )
            for row_slice in slices(row_bytes, SLICE_BYTES):
                yield _build_keyed_batch(
                    batch[row_slice], template.assemble(batch["turns"][row_slice])
                )

    parts_df = _split_into_parts(df, template.turns_per_part)
    schema = f"{_KEY_SCHEMA}, input_ids array<int>, loss_mask array<boolean>"
    return parts_df.mapInArrow(encode_batches, schema)


def decode_conversations(formatted_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Decode each formatted part into the text a trainer sees. See `ChatTemplate.take_apart`."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(4 * list_lengths(batch["input_ids"]), SLICE_BYTES):
                chunk = batch[row_slice]
                yield _build_keyed_batch(
                    chunk, template.take_apart(chunk["input_ids"], chunk["loss_mask"])
                )

    text_schema = (
        "turns array<struct<role: string, text: string>>, loss_texts array<string>"
    )
    return formatted_df.mapInArrow(
        decode_batches, f"{_KEY_SCHEMA}, {text_schema}, formatted string"
    )


def compute_transcript_digests(parts_df: DataFrame) -> DataFrame:
    """Aggregate `decode_conversations` output per conversation, for validation against the source.

    ``turns_sha256`` covers each turn's role, line feed, text and line feed; ``loss_sha256`` covers
    the text selected by the loss mask. A conversation is hashed incrementally, one part at a time.
    """
    turn_lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    text_cols = {
        "transcript": concat_ws("", turn_lines),
        "loss": concat_ws("", "loss_texts"),
    }
    # Hash single-part conversations map-side, so only their digests are shuffled.
    is_single_part = col("n_parts") == 1
    summary_df = parts_df.select(
        *_KEY_COLUMNS,
        size("turns").alias("n_turns"),
        length(text_cols["loss"]).alias("loss_chars"),
        length("formatted").alias("formatted_chars"),
        *[
            when(is_single_part, sha2(text, 256)).otherwise(text).alias(name)
            for name, text in text_cols.items()
        ],
    )
    sorted_df = summary_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_df.mapInArrow(
        _digest_parts,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
        " formatted_chars long",
    )


def _build_keyed_batch(
    batch: pa.RecordBatch, columns: dict[str, pa.Array]
) -> pa.RecordBatch:
    return pa.record_batch({key: batch[key] for key in _KEY_COLUMNS} | columns)


def _split_into_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Collect each part's ``turns`` in order. Only long conversations are ranked, by range sort."""
    sort_cols = ["unnumbered", "turn", "role", "text"]
    turns_df = df.select(
        struct(col("conv_id").cast("long").alias("conv_id")).alias("key"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    turn_counts_df = turns_df.groupBy("key").count()
    long_conversations = Dimension(turn_counts_df.filter(col("count") > turns_per_part))
    parts_df = turns_df.withColumns(
        {"part": lit(0).cast("long"), "n_parts": lit(1).cast("long")}
    )
    if long_conversations.n_rows:
        distinct_turns = long_conversations.join_to(turns_df, ["key"]).groupBy(
            "key", "count", *sort_cols
        )
        distinct_turns = distinct_turns.agg(count("*").alias("copies"))
        cumulative_df = with_sorted_running_sums(
            distinct_turns, ["key"], sort_cols, {"through": col("copies")}
        )
        positions = sequence(col("through") - col("copies"), col("through") - 1)
        split_df = cumulative_df.withColumn("place", explode(positions)).select(
            *turns_df.columns,
            floor(col("place") / turns_per_part).alias("part"),
            ceil(col("count") / turns_per_part).alias("n_parts"),
        )
        parts_df = long_conversations.join_to(parts_df, ["key"], "anti").unionByName(
            split_df
        )
    sorted_turns = sort_array(collect_list(struct(*sort_cols))).alias("turns")
    grouped_df = parts_df.groupBy("key", "part", "n_parts").agg(sorted_turns)
    return grouped_df.select("key.conv_id", "part", "n_parts", "turns")


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest_sources = {"turns_sha256": "transcript", "loss_sha256": "loss"}
    output_cols = (
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )
    schema = pa.schema(
        {
            name: pa.string() if name in digest_sources else pa.int64()
            for name in output_cols
        }
    )
    output_rows = []
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, parts in groupby(rows, lambda row: row["conv_id"]):
        totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
        hashers = {name: hashlib.sha256() for name in digest_sources}
        digests = {}
        for part in parts:
            totals = {name: total + part[name] for name, total in totals.items()}
            for name, source in digest_sources.items():
                hashers[name].update(part[source].encode())
                digests[name] = (
                    part[source] if part["n_parts"] == 1 else hashers[name].hexdigest()
                )
        output_rows.append({"conv_id": conv_id, **totals, **digests})
        if len(output_rows) == 10_000:
            yield pa.RecordBatch.from_pylist(output_rows, schema)
            output_rows = []
    yield pa.RecordBatch.from_pylist(output_rows, schema)
