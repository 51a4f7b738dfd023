"""Test encoding, decoding and token counts against the reference tokenizers and SentencePiece libraries."""

import hashlib
import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit, sequence
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from haulbook.llm import queries
from haulbook.llm.bpe import ByteBpe, decode_token_ids, encode_documents
from haulbook.llm.queries import (
    BYTE_VOCABULARY_FILE,
    PIECE_MODEL_FILE,
    get_tokenizer_path,
)
from haulbook.llm.token_counts import (
    PieceCounter,
    chars_within,
    tokens_in_prefix,
    with_prefix_counts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    read_parquet_rows,
    with_extra_columns,
)
from tests.support import create_df, rows

FRAGMENTS = [
    *"aes '\n\t\r=-01é▁",
    "ll",
    "re",
    "the",
    "ing",
    "  ",
    "　",
    "<s>",
    "<|endoftext|>",
]
FRAGMENT_STRATEGY = st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")
TEXT_STRATEGY = st.lists(FRAGMENT_STRATEGY, max_size=24).map("".join)
LONG_TEXTS = [
    generate_text(0, 60_000),
    "a" * 20_001,
    " " * 5_003 + "x",
    "".join(random.Random(0).choices("acgt", k=30_000)),
]


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.from_file(get_tokenizer_path(BYTE_VOCABULARY_FILE))


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(get_tokenizer_path(BYTE_VOCABULARY_FILE)))


@pytest.fixture(scope="module")
def counter():
    return PieceCounter.from_file(get_tokenizer_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(model_file=str(get_tokenizer_path(PIECE_MODEL_FILE)))


@settings(deadline=None)
@given(st.lists(TEXT_STRATEGY, max_size=20))
def test_batch_encoding_matches_reference_and_round_trips(vocabulary, tokenizer, texts):
    token_ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [tokenizer.encode(text).ids for text in texts]
    assert vocabulary.decode(token_ids).to_pylist() == texts


@settings(deadline=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=20))
def test_prefix_counts_match_reference(counter, pieces, texts):
    expected = [
        [len(pieces.encode(text[:end])) for end in range(len(text) + 1)]
        for text in texts
    ]
    assert counter.prefix_counts(pa.array(texts)).to_pylist() == expected


def test_prefix_counts_match_reference_for_long_words(counter, pieces):
    for text in (text[:300] for text in LONG_TEXTS):
        expected = [len(pieces.encode(text[:end])) for end in range(len(text) + 1)]
        assert counter.prefix_counts(pa.array([text])).to_pylist() == [expected]


def test_edge_case_rows_are_encoded_and_counted_without_truncation(
    spark, vocabulary, tokenizer, counter, pieces
):
    texts = [*EDGE_CASE_TEXTS, *LONG_TEXTS, "twice", "twice"]
    docs = create_documents_df(spark, texts, ids=[*range(len(texts) - 2), None, None])
    docs = with_extra_columns(docs, "token_ids", "prefix_tokens", "n_tokens")
    actual = with_prefix_counts(encode_documents(docs, vocabulary), counter).collect()
    assert len(actual) == len(texts)
    for row in actual:
        assert row.token_ids == tokenizer.encode(row.text or "").ids
        assert row.n_tokens == len(pieces.encode(row.text or ""))
        assert len(row.prefix_tokens) == len(row.text or "") + 1


def test_invalid_token_ids_decode_like_reference(spark, vocabulary, tokenizer):
    truncated_ids = tokenizer.encode("a\N{GRINNING FACE}").ids[:-1]
    id_lists = [truncated_ids, [64, 999_999, None, -5, 50256], [], None]
    ids_df = create_df(spark, "n int, ids array<int>", enumerate(id_lists))
    texts = [
        text
        for _, text in rows(
            ids_df.select("n", decode_token_ids(col("ids"), vocabulary))
        )
    ]
    assert texts == [tokenizer.decode(truncated_ids), "a<|endoftext|>", "", ""]


def test_budget_lookups_on_prefix_counts_match_reference(spark, counter, pieces):
    text = "Unquestionably international \N{SNOWMAN} understanding"
    counts = [len(pieces.encode(text[:end])) for end in range(len(text) + 1)]
    assert counts != sorted(counts)
    prefix_counts_df = with_prefix_counts(create_documents_df(spark, [text]), counter)
    budgets_df = prefix_counts_df.withColumn("n", explode(sequence(lit(0), lit(60))))
    lookup_cols = [
        lookup(col("prefix_tokens"), col("n"))
        for lookup in (chars_within, tokens_in_prefix)
    ]
    for n, n_chars, n_tokens in rows(budgets_df.select("n", *lookup_cols)):
        assert n_chars == max(end for end, count in enumerate(counts) if count <= n)
        assert n_tokens == len(pieces.encode(text[:n]))


def test_corpus_results_match_both_reference_tokenizers(
    spark, archive, tokenizer, pieces
):
    encoded_by_id = collect_by_id(queries.bpe_round_trip(spark, archive))
    counts_by_id = collect_by_id(queries.token_counts(spark, archive))
    for doc in read_parquet_rows(archive, "documents"):
        token_ids, text_bytes = tokenizer.encode(doc["text"]).ids, doc["text"].encode()
        packed_ids = struct.pack(f"<{len(token_ids)}I", *token_ids)
        digests = [
            hashlib.sha256(payload).hexdigest() for payload in (packed_ids, text_bytes)
        ]
        assert encoded_by_id[doc["doc_id"]][1:] == (len(token_ids), *digests)
        n_tokens = len(pieces.encode(doc["text"]))
        assert counts_by_id[doc["doc_id"]][1:4] == (
            len(text_bytes),
            n_tokens,
            n_tokens > 4096,
        )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        ByteBpe.from_file(get_tokenizer_path("word_bpe_49k.json"))


def test_empty_input_returns_no_rows(spark, vocabulary, counter):
    encoded_df = encode_documents(create_documents_df(spark, []), vocabulary)
    assert not with_prefix_counts(encoded_df, counter).collect()
