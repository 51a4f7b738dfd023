"""Test the toxicity classifier on held-out labels. The insults in the small corpora are synthetic."""

import zlib

import numpy as np
import pytest

from haulbook.llm import queries
from haulbook.llm.toxicity import PuTrainingConfig, train_toxicity, with_toxicity
from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    read_parquet_rows,
    with_extra_columns,
)
from tests.support import create_df, rows


def generate_toxicity_sample(seed, is_toxic, n_words=100):
    return generate_text(seed, n_words, 300) + " Blorgheads! snarfling" * is_toxic * (
        n_words // 100
    )


@pytest.fixture(scope="module")
def model(spark):
    """Train on positive-unlabelled data: 20% of texts are toxic, 25% of those are labelled, and no label is negative."""
    docs = create_documents_df(
        spark, [generate_toxicity_sample(id_, id_ % 5 == 0) for id_ in range(1000)]
    )
    positive_labels = [(id_, None, 1) for id_ in range(0, 1000, 20)]
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [*positive_labels, *positive_labels[:9], (None, 1, 1), (3, 1, None)],
    )
    return train_toxicity(
        with_extra_columns(docs, "toxic", "confirmed"),
        labels,
        PuTrainingConfig(prior=0.2),
    )


def test_unlabelled_toxic_texts_are_not_treated_as_negatives(spark, model):
    texts = [
        generate_toxicity_sample(5000 + n, n % 2, 50_000 if n < 2 else 100)
        for n in range(100)
    ]
    scores = rows(
        with_toxicity(create_documents_df(spark, texts), model), "doc_id", "toxicity"
    )
    assert all(score >= 0.7 if id_ % 2 else score < 0.3 for id_, score in scores)


def test_edge_case_scores_are_low_and_depend_only_on_text(spark, model):
    n = len(EDGE_CASE_TEXTS)
    docs = create_documents_df(
        spark, EDGE_CASE_TEXTS * 2, [*range(n), *[None] * n], ["en"] * n + [None] * n
    )
    scores = rows(
        with_toxicity(with_extra_columns(docs, "toxicity"), model), "text", "toxicity"
    )
    assert len(scores) == 2 * len(set(scores)) == 2 * n
    assert all(0 <= score < 0.3 for _, score in scores)


@pytest.mark.parametrize(("scale", "least_recall"), [("sf0.01", 0.7), ("sf0.1", 0.9)])
def test_held_out_precision_and_recall(spark, test_data, scale, least_recall):
    corpus = str(test_data / scale)
    scores_by_id = collect_by_id(queries.toxicity_scores(spark, corpus))
    for id_, row in scores_by_id.items():
        assert row.held_out == (zlib.crc32(str(id_).encode()) % 3 == 1)
        assert row.predicted == (row.score >= 0.7)
    labelled_rows = [
        (label["toxic"], scores_by_id[label["doc_id"]])
        for label in read_parquet_rows(corpus, "labels")
    ]
    y_true, y_pred = np.array(
        [(toxic, row.predicted) for toxic, row in labelled_rows if row.held_out]
    ).T
    assert y_pred[y_true == 1].mean() >= least_recall
    assert y_true[y_pred == 1].mean() >= 0.95


def test_held_out_labels_do_not_leak_into_scores(spark, archive, tmp_path):
    queries.read_table(spark, archive, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_labels = [
        (
            row["doc_id"],
            1,
            row["toxic"] ^ (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1),
        )
        for row in read_parquet_rows(archive, "labels")
    ]
    create_df(spark, LABELS_SCHEMA, flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    scores = [
        rows(queries.toxicity_scores(spark, corpus))
        for corpus in (archive, str(tmp_path))
    ]
    assert scores[0] == scores[1]


def test_handles_empty_tables(spark):
    model = train_toxicity(
        create_documents_df(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert not with_toxicity(create_documents_df(spark, []), model).collect()
    assert rows(
        with_toxicity(create_documents_df(spark, ["anything"]), model), "toxicity"
    ) == [(0.5,)]
