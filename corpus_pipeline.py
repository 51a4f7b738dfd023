"""Five-stage pipeline that turns raw documents into a tokenized training sequence.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus directory. All but the last return the ``documents`` columns and ignore any
others. See each stage's operator for how it handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from haulbook.llm.bpe import ByteBpe, encode_and_verify
from haulbook.llm.mixing import mix_sources, with_sequence_no
from haulbook.llm.quality import drop_low_quality
from haulbook.llm.queries import (
    BYTE_VOCABULARY_FILE,
    CURRICULUM,
    read_table,
    get_tokenizer_path,
)
from haulbook.llm.simhash import SimHashConfig, drop_near_duplicates
from haulbook.llm.suffix_dedup import remove_repeats
from haulbook.workspace import materialize_as_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or certified thresholds, or have null or empty text."""
    return drop_low_quality(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "labels")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate with SimHash, keeping one row with the smallest id per near-duplicate group."""
    config = SimHashConfig(shingle_words=3, max_distance=3)
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), config)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages and recompute ``n_chars``. Documents left empty are dropped."""
    deduplicated_df = remove_repeats(docs.select(*DOCUMENT_COLUMNS).drop("n_chars"))
    return deduplicated_df.withColumn("n_chars", length("text").cast("long"))


def mix_curriculum(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, repeated as the mix requires, with their original ids."""
    return mix_sources(docs.select(*DOCUMENT_COLUMNS), CURRICULUM).select(
        *DOCUMENT_COLUMNS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids`` and check that it round-trips. Null text has no tokens.

    ``sequence_no`` records the training order, since reading Parquet does not preserve row order.
    """
    tokenizer = ByteBpe.from_file(get_tokenizer_path(BYTE_VOCABULARY_FILE))
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    sequenced_df = with_sequence_no(docs.select("doc_id", "source", "text"))
    encoded_df = encode_and_verify(sequenced_df, tokenizer)
    return encoded_df.select(
        "doc_id", "source", "token_ids", n_tokens, "round_trips", "sequence_no"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("curriculum_mix", mix_curriculum),
    ("bpe_round_trip", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
