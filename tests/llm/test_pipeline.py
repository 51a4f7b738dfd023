"""Test that every pipeline stage takes effect on typical, edge-case and empty corpora."""

from collections import Counter

import corpus_pipeline
from haulbook.workspace import materialize_as_table
from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import create_df, rows


def write_unlabelled_corpus(spark, corpus_dir):
    create_df(spark, LABELS_SCHEMA, []).write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_changes_only_targeted_documents(spark, tmp_path):
    corpus = write_unlabelled_corpus(spark, tmp_path)
    passage = generate_text(99, 60)
    clean_texts = [generate_text(seed, 400) for seed in range(8)] + [
        f"{generate_text(8, 300)}({passage})"
    ]
    texts = [
        *clean_texts,
        "too short",
        clean_texts[0].upper(),
        f"{generate_text(9, 300)}[{passage}]",
    ]
    docs = input_df = create_documents_df(spark, texts, groups="ab" * 6)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize_as_table(stage(spark, docs, corpus))
        results.append(docs)
    filtered_df, deduped_df, trimmed_df, mixed_df, encoded_df = results

    assert all(result.dtypes == input_df.dtypes for result in results[:-1])
    assert set(collect_by_id(filtered_df)) == set(range(12)) - {9}
    assert set(collect_by_id(deduped_df)) == set(range(12)) - {9, 10}
    expected = [*enumerate(clean_texts), (11, f"{generate_text(9, 300)}[]")]
    assert rows(trimmed_df, "doc_id", "text", "n_chars") == [
        (id_, text, len(text)) for id_, text in expected
    ]
    assert set(rows(mixed_df)) <= set(rows(trimmed_df))
    assert set(Counter(rows(mixed_df, "doc_id")).values()) == {1, 2}
    assert rows(encoded_df, "doc_id", "round_trips") == [
        (*id_, True) for id_ in rows(mixed_df, "doc_id")
    ]


def test_tokenize_preserves_curriculum_order(spark, as_if_huge, tmp_path):
    docs = create_documents_df(
        spark, [generate_text(n, 5 + n % 40) for n in range(300)], groups="abc" * 100
    )
    mixed_df = corpus_pipeline.mix_curriculum(spark, docs, str(tmp_path))
    encoded_df = corpus_pipeline.tokenize(
        spark, materialize_as_table(mixed_df), str(tmp_path)
    )
    ordered_ids = [row.doc_id for row in mixed_df.collect()]
    assert rows(encoded_df, "sequence_no", "doc_id") == list(enumerate(ordered_ids))


def test_stages_handle_edge_cases_and_column_name_collisions(spark, tmp_path):
    corpus = write_unlabelled_corpus(spark, tmp_path)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        generate_text(1, 70),
        generate_text(1, 70),
        generate_text(2, 70),
    ]
    docs = create_documents_df(spark, texts, [*range(9), 9, 9, None], [None, "en"] * 6)
    colliding_df = with_extra_columns(
        docs, "kept", "size", "position", "token_ids", "repeated_spans"
    )
    results = [
        stage(spark, colliding_df, corpus) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    n_filtered, n_deduped, n_trimmed, n_mixed, n_encoded = (
        len(result.collect()) for result in results
    )
    assert (n_filtered, n_deduped, n_trimmed, n_encoded) == (
        4,
        9,
        12,
        12,
    ) and 12 <= n_mixed <= 24


def test_pipeline_end_to_end(spark, test_data):
    encoded_rows = corpus_pipeline.run(spark, str(test_data / "sf0.001")).collect()
    assert 100 < len({row.doc_id for row in encoded_rows}) < len(encoded_rows)
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0
        for row in encoded_rows
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(
        spark, write_unlabelled_corpus(spark, tmp_path)
    ).isEmpty()
