"""Test quality metrics against a pure-Python reference, and cutoffs against their risk bound."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from haulbook.llm import queries
from haulbook.llm.binomial import clopper_pearson_upper_bound
from haulbook.llm.quality import (
    RiskPolicy,
    calibrate_cutoffs,
    drop_low_quality,
    evaluate_quality,
    compute_text_metrics,
)
from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    read_parquet_rows,
    with_extra_columns,
    split_words,
)
from tests.support import create_df, rows

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    n_repeat_words = len({start + i for start in repeat_starts for i in range(3)})
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def generate_text_with_symbols(seed, n_symbols):
    return generate_text(seed, 100) + "#" * n_symbols


def create_labelled_corpus(spark, groups):
    """Build documents and labels from ``(language, quality, symbols per 100 words, document count)`` tuples."""
    cases = [case[:3] for case in groups for _ in range(case[3])]
    texts = [
        generate_text_with_symbols(seed, n_symbols)
        for seed, (_, _, n_symbols) in enumerate(cases)
    ]
    labels = create_df(
        spark, LABELS_SCHEMA, [(id_, case[1], 0) for id_, case in enumerate(cases)]
    )
    return create_documents_df(spark, texts, groups=[case[0] for case in cases]), labels


def test_metrics_match_reference_for_edge_case_and_long_texts(spark):
    half_repeated = " ".join(
        [generate_text(1, 25), generate_text(2, 50), generate_text(1, 25)]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 49),
        generate_text(0, 50),
        half_repeated,
        generate_text(3, 150_000, 60),
    ]
    metrics_df = compute_text_metrics(create_documents_df(spark, texts), "lang")
    assert rows(metrics_df, "doc_id", *BASE_METRIC_COLUMNS) == [
        (i, *compute_expected_metrics(text)) for i, text in enumerate(texts)
    ]


def test_corpus_metrics_match_reference_and_false_rejections_are_bounded(
    spark, archive
):
    results_by_id = collect_by_id(queries.quality_rules(spark, archive))
    for doc in read_parquet_rows(archive, "documents"):
        assert tuple(
            results_by_id[doc["doc_id"]][name] for name in BASE_METRIC_COLUMNS
        ) == compute_expected_metrics(doc["text"])
    assert not any(row.kept for row in results_by_id.values() if row.base_failed)
    confusion_matrix = Counter(
        (label["quality"], results_by_id[label["doc_id"]].kept)
        for label in read_parquet_rows(archive, "labels")
        if not results_by_id[label["doc_id"]].base_failed
    )
    assert confusion_matrix[1, False] <= 0.05 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > 0


def test_clopper_pearson_tail_probability_equals_alpha(spark):
    cases = [(0, 1), (0, 59), (3, 20), (19, 20), (21, 400), (2500, 90_000)]
    counts_df = create_df(spark, "k long, n long", [*cases, (0, 0), (7, 7)])
    bound = clopper_pearson_upper_bound(col("k"), col("n"), lit(0.001))
    bounds = {(k, n): rate for k, n, rate in counts_df.select("*", bound).collect()}
    assert bounds[0, 0] == bounds[7, 7] == 1
    for k, n in cases:
        log_p, log_q = math.log(bounds[k, n]), math.log1p(-bounds[k, n])
        log_n_factorial = math.lgamma(n + 1)
        log_coeffs = [
            log_n_factorial - math.lgamma(i + 1) - math.lgamma(n - i + 1)
            for i in range(k + 1)
        ]
        tail = sum(
            math.exp(log_coeff + i * log_p + (n - i) * log_q)
            for i, log_coeff in enumerate(log_coeffs)
        )
        assert tail == pytest.approx(0.001, rel=1e-6)


def test_calibrates_cutoffs_per_stratum_only_with_sufficient_labels(spark):
    plain_groups = [(None, 1, 0, 200), (None, 0, 30, 20)]
    code_groups = [
        ("code", 1, 0, 170),
        ("code", 1, 30, 30),
        ("code", 0, 30, 90),
        ("code", 0, 60, 9),
    ]
    rare_groups = [("rare", 1, 0, 20), ("rare", 0, 60, 20)]
    docs, labels = create_labelled_corpus(
        spark, plain_groups + code_groups + rare_groups
    )
    cutoffs_df = calibrate_cutoffs(
        compute_text_metrics(docs, "lang"), labels, RiskPolicy()
    )
    actual = rows(cutoffs_df, "stratum", "rule", "cutoff", "risk")
    assert [row[:3] for row in actual] == [
        (None, "symbols", 0.25),
        ("code", "symbols", 0.5),
    ]
    n_tests = 3 * sum(len(rule.cutoffs) for rule in RiskPolicy().rules)
    assert actual[0][3] == pytest.approx(1 - (0.05 / n_tests) ** (1 / 200))
    rejected_counts_df = (
        evaluate_quality(docs, labels).filter("NOT kept").groupBy("stratum").count()
    )
    assert rows(rejected_counts_df) == [(None, 20), ("code", 9)]


def test_duplicate_rows_do_not_inflate_calibration_sample(spark):
    docs, labels = create_labelled_corpus(spark, [("en", 1, 0, 70), ("en", 0, 60, 20)])
    duplicated_metrics_df = compute_text_metrics(docs.union(docs), "lang")
    assert calibrate_cutoffs(
        duplicated_metrics_df, labels.union(labels), RiskPolicy()
    ).isEmpty()


def test_filter_handles_duplicate_and_null_ids_and_preserves_columns(spark, as_if_huge):
    good_text = generate_text(0, 80)
    docs = create_documents_df(
        spark,
        [good_text, good_text, "short", good_text, None],
        ids=[1, 1, 1, None, None],
    )
    docs = with_extra_columns(docs, "row_key", "kept", "stratum", "words", "quality")
    filtered_df = drop_low_quality(
        docs, create_df(spark, LABELS_SCHEMA, [(1, None, None), (None, 0, 0)])
    )
    assert filtered_df.columns == docs.columns
    assert rows(filtered_df, "doc_id", "text", "kept") == [
        (id_, good_text, "extra") for id_ in (None, 1, 1)
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(
        create_documents_df(spark, []), create_df(spark, LABELS_SCHEMA, [])
    ).isEmpty()
