"""Queries that run each operator with its production settings on a full corpus table.

A corpus directory contains ``documents``, ``labels``, ``embeddings`` and ``conversations`` as
``<name>.parquet``. Vocabulary files are read from the directory set in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    asc_nulls_last,
    col,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from haulbook.llm.batches import list_lengths
from haulbook.llm.bpe import ByteBpe, encode_documents
from haulbook.llm.chat import (
    ChatTemplate,
    format_conversations,
    decode_conversations,
    compute_transcript_digests,
)
from haulbook.llm.class_lm import score_texts, train_class_model
from haulbook.llm.columns import assign_fold, text_or_empty
from haulbook.llm.mixing import Curriculum, SourceShare, assign_document_positions
from haulbook.llm.neighbours import find_nearest_neighbours
from haulbook.llm.quality import evaluate_quality
from haulbook.llm.simhash import find_near_duplicate_groups
from haulbook.llm.suffix_dedup import remove_spans_from_bytes, with_repeated_spans
from haulbook.llm.token_counts import PieceCounter, chars_within, with_prefix_counts
from haulbook.llm.toxicity import train_toxicity, with_toxicity

BYTE_VOCABULARY_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
TOXICITY_THRESHOLD = 0.7

# Late in training, the highest-weight sources are upweighted and the lowest-weight downweighted.
CURRICULUM = Curriculum(
    shares=(
        SourceShare(3, (0.5, 1.0, 1.5)),
        SourceShare(1, (2.0, 0.75, 0.5)),
        SourceShare(2),
    ),
    budget=1.5,
    max_epochs=2,
)


def read_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{corpus}/{name}.parquet")


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using per-language thresholds."""
    docs = read_table(spark, corpus, "documents")
    labels = read_table(spark, corpus, "labels")
    return evaluate_quality(docs, labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def suffix_array_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Return per-document removal stats after deduplicating 100-byte substrings (keep first)."""
    docs = read_table(spark, corpus, "documents").select(
        "doc_id", text_or_empty().alias("text")
    )
    text = col("text")
    spans = col("repeated_spans")
    n_removed = aggregate(
        spans, lit(0), lambda acc, span: acc + (span["end"] - span["start"])
    )
    return with_repeated_spans(docs).select(
        "doc_id",
        octet_length(text).cast("long").alias("n_bytes"),
        n_removed.cast("long").alias("n_removed"),
        size(spans).cast("long").alias("n_spans"),
        sha2(remove_spans_from_bytes(text, spans), 256).alias("kept_sha256"),
    )


def curriculum_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the number of words sampled from each document, ordered by first position in the mix."""
    docs = read_table(spark, corpus, "documents").select("doc_id", "text", "source")
    positions_df = assign_document_positions(docs, CURRICULUM).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * size("positions")).alias("taken"),
        "source",
        array_min("positions").alias("first_position"),
        array_max("positions").alias("last_position"),
    )
    return positions_df.orderBy(asc_nulls_last("first_position"), "doc_id")


def embedding_neighbours(spark: SparkSession, corpus: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, corpus, "embeddings")
    return find_nearest_neighbours(vectors.filter(col("vec_id") % 20 == 0), vectors)


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Encode and decode conversations, then hash the decoded turns and training text."""
    template = ChatTemplate(ByteBpe.from_file(get_tokenizer_path(BYTE_VOCABULARY_FILE)))
    return compute_transcript_digests(
        decode_conversations(format_conversations(conversations, template), template)
    )


def simhash_near_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's fingerprint and its component's minimum id (Hamming distance <= 3)."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    groups = find_near_duplicate_groups(read_table(spark, corpus, "documents"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def bpe_round_trip(spark: SparkSession, corpus: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    tokenizer = ByteBpe.from_file(get_tokenizer_path(BYTE_VOCABULARY_FILE))
    encoded = encode_documents(read_table(spark, corpus, "documents"), tokenizer)
    digests = _token_digests(col("token_ids"), tokenizer).alias("digests")
    return encoded.select("doc_id", digests).select("doc_id", "digests.*")


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score every document for toxicity, holding a third out of training for evaluation."""
    docs = read_table(spark, corpus, "documents").select(
        "doc_id", "text", _is_held_out(1, of=3)
    )
    model = train_toxicity(
        docs.filter("NOT held_out"), read_table(spark, corpus, "labels")
    )
    score = col("toxicity")
    predicted = (score >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return with_toxicity(docs, model).select(
        "doc_id", "held_out", score.alias("score"), predicted
    )


def class_lm_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score every document with a class bigram model trained on six of seven folds."""
    docs = read_table(spark, corpus, "documents")
    held_out = _is_held_out(2, of=7)
    model = train_class_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def token_counts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's token count and how many characters fit in the context window."""
    counter = PieceCounter.from_file(get_tokenizer_path(PIECE_MODEL_FILE))
    return with_prefix_counts(read_table(spark, corpus, "documents"), counter).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        chars_within(col("prefix_tokens"), lit(CONTEXT_TOKENS)).alias(
            "chars_within_limit"
        ),
    )


def _is_held_out(fold: int, of: int) -> Column:
    return assign_fold(col("doc_id"), of).eqNullSafe(fold).alias("held_out")


def _token_digests(token_ids: Column, tokenizer: ByteBpe) -> Column:
    """Compute ``n_tokens`` and SHA-256 digests of the ids (little-endian uint32) and decoded text.

    This is an iterator UDF, like the encoder, so that Spark runs both in one Python worker.
    """

    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            id_buffers = (row.values.to_numpy().astype("<u4") for row in ids)
            texts = (text.as_py().encode() for text in tokenizer.decode(ids))
            fields = {
                "n_tokens": list_lengths(ids),
                "ids_sha256": [
                    hashlib.sha256(buffer).hexdigest() for buffer in id_buffers
                ],
                "decoded_sha256": [hashlib.sha256(text).hexdigest() for text in texts],
            }
            yield pa.record_batch(fields).to_struct_array()

    return arrow_udf(
        compute_digests, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )(token_ids)
