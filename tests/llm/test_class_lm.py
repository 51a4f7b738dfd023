"""Test the class-based language model against a per-token reference and on held-out texts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from haulbook.llm import queries
from haulbook.llm.class_lm import ClassModelConfig, score_texts, train_class_model
from haulbook.llm.exchange import log_likelihood, move_symbol, shard_count
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    create_documents_df,
    generate_text,
    read_parquet_rows,
    with_extra_columns,
    split_words,
)

GRAMMAR = [
    ["the", "a", "one"],
    ["cat", "dog", "hen", "owl"],
    ["sees", "hears", "likes", "bites"],
]


def tokenize_text(text):
    return [*split_words(ascii_lower(text)), ""]


def generate_sentences(n_texts):
    rng = random.Random(0)
    return [
        " ".join(rng.choice(words) for words in GRAMMAR * 8) for _ in range(n_texts)
    ]


def get_word_classes(model, words):
    encoded = pa.array([word.encode() for word in words], pa.binary())
    cached_classes = model.classes[model.lexicon.symbols(encoded)].tolist()
    joined_classes = {
        row.word.decode(): row["class"] for row in model.joined_classes.rows.collect()
    }
    return list(map(joined_classes.get, words, cached_classes))


def test_move_symbol_selects_maximum_likelihood_class():
    rng = np.random.default_rng(0)
    bigrams = rng.poisson(2, (12, 12))
    bigrams = bigrams + bigrams.T + 7 * np.roll(np.eye(12, dtype=int), 1, axis=1)
    classes = np.append(0, rng.integers(1, 4, 11))

    def count_class_bigrams(assignment):
        return np.eye(4)[assignment].T @ bigrams @ np.eye(4)[assignment]

    counts = count_class_bigrams(classes)
    for symbol in range(1, 12):
        candidates = [
            np.where(np.arange(12) == symbol, class_id, classes)
            for class_id in (1, 2, 3)
        ]
        max_log_likelihood = max(
            log_likelihood(count_class_bigrams(candidate)) for candidate in candidates
        )
        masked_one_hot = np.eye(4)[classes] * (np.arange(12) != symbol)[:, None]
        context = np.append(
            bigrams[symbol] @ masked_one_hot, bigrams[:, symbol] @ masked_one_hot
        )
        classes[symbol] = move_symbol(
            classes[symbol], context, bigrams[symbol, symbol], counts
        )
        assert (counts == count_class_bigrams(classes)).all()
        assert log_likelihood(counts) == pytest.approx(max_log_likelihood)


def test_assigns_parts_of_speech_to_different_classes(spark):
    model = train_class_model(
        create_documents_df(spark, generate_sentences(200)), ClassModelConfig(classes=8)
    )
    class_sets = [set(get_word_classes(model, words)) for words in GRAMMAR]
    assert sum(map(len, class_sets)) == len(set().union(*class_sets))
    scores = collect_by_id(
        score_texts(create_documents_df(spark, ["the cat sees", "sees cat the"]), model)
    )
    assert scores[0].base_score == pytest.approx(scores[1].base_score)
    assert scores[0].score > scores[0].base_score > scores[1].score


def test_large_vocabulary_with_shared_suffix_is_clustered_by_context(spark):
    nouns, verbs = (
        [f"{prefix}{number:04d}ing" for number in range(4500)] for prefix in "nv"
    )
    texts = [f"the {noun} falls" for noun in nouns] + [
        f"we {verb} gladly" for verb in verbs
    ]
    model = train_class_model(
        create_documents_df(spark, [f"{text} " * 20 for text in texts])
    )
    eval_texts = [f"the {nouns[-1]} falls", f"the {verbs[-1]} falls"]
    scores = collect_by_id(score_texts(create_documents_df(spark, eval_texts), model))
    assert scores[0].score > scores[1].score + 2
    assert not set(get_word_classes(model, nouns)) & set(get_word_classes(model, verbs))


def test_frequent_words_score_the_same_whether_cached_or_joined(spark):
    train_df = create_documents_df(
        spark, [*generate_sentences(30), "cat cat cat", generate_text(0, 40_000, 900)]
    )
    docs = create_documents_df(
        spark, [*EDGE_CASE_TEXTS, *generate_sentences(2), generate_text(1, 4000, 1200)]
    )
    cached_model, joined_model = (
        train_class_model(
            train_df, ClassModelConfig(classes=8, max_passes=2, cached_words=cache_size)
        )
        for cache_size in (10_000, 3)
    )
    assert joined_model.lexicon.n_joined > cached_model.lexicon.n_joined == 0
    assert (joined_model.log_steps == cached_model.log_steps).all()
    expected = collect_by_id(score_texts(docs, cached_model))
    for id_, row in collect_by_id(score_texts(docs, joined_model)).items():
        assert tuple(row) == pytest.approx(tuple(expected[id_]), rel=1e-11)


def test_shard_count_scales_with_vocabulary_size():
    assert shard_count(1 << 26) == 64 * shard_count(1 << 20)


def test_edge_case_scores_match_reference_when_most_words_are_joined(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr("haulbook.llm.exchange._BROADCAST_SYMBOLS", 0)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *generate_sentences(30),
        generate_text(0, 40_000, 900),
    ]
    config = ClassModelConfig(classes=5, endings=7, cached_words=9, max_passes=1)
    model = train_class_model(create_documents_df(spark, train_texts), config)
    train_tokens = [token for text in train_texts for token in tokenize_text(text)]
    word_counts = Counter(train_tokens)
    train_classes = get_word_classes(model, train_tokens)
    class_counts = Counter(train_classes)
    transition_counts = Counter(zip([0, *train_classes], train_classes))
    class_vocab_sizes = Counter(get_word_classes(model, word_counts))

    def compute_probability(prev_class, curr_class, word):
        prior = 5 * (class_counts[curr_class] + 1) / (len(train_tokens) + 5)
        emission = (word_counts[word] + 0.5) / (
            class_counts[curr_class] + 0.5 * (class_vocab_sizes[curr_class] + 1)
        )
        transition = (transition_counts[prev_class, curr_class] + prior) / (
            class_counts[prev_class] + 5
        )
        return transition * emission if word else transition

    texts = [*EDGE_CASE_TEXTS, "the unseen unseen CAT", generate_text(1, 40_000, 1200)]
    docs = with_extra_columns(
        create_documents_df(spark, texts), "row", "word", "score", "count"
    )
    scored_rows = score_texts(docs.union(docs), model).collect()
    assert Counter(row.doc_id for row in scored_rows) == dict.fromkeys(
        range(len(texts)), 2
    )
    for row in scored_rows:
        tokens = tokenize_text(texts[row.doc_id])
        token_classes = get_word_classes(model, tokens)
        expected_score = sum(
            map(
                math.log10,
                map(compute_probability, [0, *token_classes], token_classes, tokens),
            )
        )
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(t in word_counts for t in tokens),
        )
        assert row.score == pytest.approx(expected_score, rel=1e-11)
        assert row.perplexity == pytest.approx(10 ** (-expected_score / len(tokens)))


def test_corpus_counts_are_exact_and_held_out_scores_beat_unigram_baseline(
    spark, archive
):
    tokens_by_id = {
        doc["doc_id"]: tokenize_text(doc["text"])
        for doc in read_parquet_rows(archive, "documents")
    }
    held_out_ids = {
        id_ for id_ in tokens_by_id if zlib.crc32(str(id_).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for id_ in tokens_by_id.keys() - held_out_ids
        for token in tokens_by_id[id_]
    )
    total = counts.total()
    scores = collect_by_id(queries.class_lm_scores(spark, archive))
    for id_, tokens in tokens_by_id.items():
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        expected = (
            id_ in held_out_ids,
            len(tokens),
            n_known,
            total,
            pytest.approx(base_score, rel=1e-11),
        )
        assert scores[id_][1:6] == expected
    assert (
        np.mean([scores[id_].score > scores[id_].base_score for id_ in held_out_ids])
        > 0.85
    )


def test_handles_empty_training_and_scoring_input(spark):
    model = train_class_model(create_documents_df(spark, []))
    assert score_texts(create_documents_df(spark, []), model).isEmpty()
    (row,) = score_texts(
        create_documents_df(spark, ["all new"], ids=[None]), model
    ).collect()
    assert row[:4] == (None, 3, 0, 0) and -math.inf < row.score < 0
