"""Test suffix arrays against a naive sort, and substring deduplication against a brute-force search."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from haulbook.llm import queries
from haulbook.llm.suffix_array import compute_lcp_array, merge_runs, build_suffix_array
from haulbook.llm.suffix_dedup import (
    SuffixDedupConfig,
    remove_repeats,
    with_repeated_spans,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    read_parquet_rows,
    with_extra_columns,
)
from tests.support import rows

BYTES_STRATEGY = st.lists(st.sampled_from([0, 1, 255]), min_size=3, max_size=70).map(
    bytes
)


def repeated_spans(texts, window_length):
    seen = set()
    for text in texts:
        data = (text or "").encode()
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - window_length + 1):
            if (window := data[start : start + window_length]) in seen:
                repeat_mask[start : start + window_length] = b"x" * window_length
            seen.add(window)
        yield [match.span() for match in re.finditer(b"x+", repeat_mask)]


def collect_repeated_spans(docs, config=SuffixDedupConfig()):
    span_rows = rows(with_repeated_spans(docs, config), "doc_id", "repeated_spans")
    return [list(map(tuple, spans)) for _, spans in span_rows]


@given(BYTES_STRATEGY, st.integers(1, 40))
def test_suffix_and_lcp_arrays_match_reference(data, depth):
    text = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(text, depth)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda i: data[i : i + depth]
    )
    prefixes = [data[i : i + depth] for i in suffix_array]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert compute_lcp_array(text, suffix_array, depth).tolist() == expected_lcp


@given(st.lists(st.tuples(st.integers(0, 2), BYTES_STRATEGY), min_size=1, max_size=12))
def test_merge_runs_keeps_first_occurrence_per_key(chunks):
    chunks.sort(key=lambda chunk: chunk[0])
    text, seen, suffixes = b"", set(), []
    for run_id, (key, data) in enumerate(chunks):
        for window, offset in sorted(
            {
                data[offset : offset + 3]: offset for offset in range(len(data) - 2)
            }.items()
        ):
            suffixes.append((len(text) + offset, run_id, (key, window) not in seen))
            seen.add((key, window))
        text += data
    starts, run_ids, is_new = np.array(suffixes).T
    keys = np.array([key for key, _ in chunks])
    assert (
        merge_runs(np.frombuffer(text, np.uint8), starts, run_ids, keys, 3) == is_new
    ).all()


@pytest.mark.parametrize(
    "search",
    [
        SuffixDedupConfig(),
        SuffixDedupConfig(100, 900, 300),
        SuffixDedupConfig(7, 9000, 999),
        SuffixDedupConfig(450),
    ],
    ids=["default", "many shards and lanes", "short windows", "long windows"],
)
def test_spans_match_brute_force_search(spark, as_if_huge, search):
    rng = random.Random(1)
    source_text = generate_text(0, 300).replace("a", "ż")

    def sample_excerpt():
        start = rng.randrange(len(source_text))
        return source_text[start : start + rng.choice([40, 99, 100, 101, 260, 700])]

    texts = [
        f"{sample_excerpt()}{generate_text(n, 3)}{source_text[:70]}{generate_text(-n, 9)}{sample_excerpt()}"
        for n in range(120)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "q" * 100,
        "r" * 101,
        "ab" * 800,
        "\x00" * 300,
        source_text[:60],
        source_text[60:],
    ]
    texts += [generate_text(5, 16_000) + source_text + generate_text(5, 40), texts[3]]
    expected = list(repeated_spans(texts, search.length))
    assert collect_repeated_spans(create_documents_df(spark, texts), search) == expected


def test_corpus_dedup_removes_exactly_the_repeated_spans(spark, test_data):
    corpus = str(test_data / "sf0.001")
    docs = sorted(read_parquet_rows(corpus, "documents"), key=lambda doc: doc["doc_id"])
    results_by_id = collect_by_id(queries.suffix_array_dedup(spark, corpus))
    for doc, spans in zip(docs, repeated_spans([doc["text"] for doc in docs], 100)):
        deduped = original = doc["text"].encode()
        for start, end in reversed(spans):
            deduped = deduped[:start] + deduped[end:]
        expected = (
            len(original),
            len(original) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        assert results_by_id[doc["doc_id"]][1:] == expected
    assert sum(row.n_spans for row in results_by_id.values()) > 10


def test_treats_duplicate_rows_as_one_document_and_ignores_null_ids(spark):
    text = generate_text(0, 60)
    docs = create_documents_df(spark, [text] * 5, ids=[None, -4, -4, 7, 7])
    assert collect_repeated_spans(docs) == [
        [],
        [],
        [],
        [(0, len(text))],
        [(0, len(text))],
    ]
    versions_df = create_documents_df(spark, [text + "!", text + "?"], ids=[1, 1])
    assert collect_repeated_spans(versions_df) == [[], [(0, len(text))]]


def test_remove_repeats_preserves_utf8_boundaries_and_other_columns(spark):
    shared_text = generate_text(0, 60)
    # The characters before the shared text have the same last UTF-8 byte, and those after it the same first byte.
    texts = [f"é{shared_text}ą", f"before ĩ{shared_text}ć after", shared_text, None, ""]
    docs = with_extra_columns(
        create_documents_df(spark, texts),
        "origin",
        "version",
        "first",
        "repeated_spans",
    )
    deduped_df = remove_repeats(docs)
    assert deduped_df.columns == docs.columns
    expected = [(0, texts[0]), (1, "before  after"), (3, None), (4, "")]
    assert rows(deduped_df, "doc_id", "text", "repeated_spans") == [
        (*row, "extra") for row in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_documents_df(spark, [])).isEmpty()
