"""Round-trip tests for chat formatting and decoding. All chat turns are synthetic."""

import hashlib
from collections import defaultdict
from dataclasses import replace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulbook.llm import queries
from haulbook.llm.bpe import ByteBpe
from haulbook.llm.chat import (
    ChatTemplate,
    format_conversations,
    decode_conversations,
    compute_transcript_digests,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    read_parquet_rows,
    with_extra_columns,
)
from tests.support import create_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
CONTROL_TOKENS = ["<|im_start|>", "<|im_end|>", "<|endoftext|>"]
FRAGMENTS = [
    *CONTROL_TOKENS,
    "<",
    "\\",
    "|im_end|>",
    "\n",
    "%",
    "%0A",
    "%25",
    " ",
    "é",
    "assistant",
]
ADVERSARIAL_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map(
    "".join
)


@pytest.fixture(scope="module")
def template():
    return ChatTemplate(
        ByteBpe.from_file(queries.get_tokenizer_path(queries.BYTE_VOCABULARY_FILE))
    )


def compute_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = {}
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        hashes = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        digests[conv_id] = len(turns), hashes[0], len(loss_text), hashes[1]
    return digests


def collect_digest_metrics(digests_df):
    return {
        conv_id: row[1:5]
        for conv_id, row in collect_by_id(digests_df, "conv_id").items()
    }


@settings(deadline=None)
@given(
    st.lists(
        st.fixed_dictionaries(
            {"role": ADVERSARIAL_TEXT_STRATEGY, "text": ADVERSARIAL_TEXT_STRATEGY}
        ),
        min_size=1,
        max_size=6,
    )
)
def test_role_and_text_cannot_inject_control_tokens(template, turns):
    decoded = template.take_apart(**template.assemble(pa.array([turns])))
    assert decoded["turns"].to_pylist() == [turns]
    expected_loss_texts = [
        turn["text"] for turn in turns if turn["role"] == "assistant" and turn["text"]
    ]
    assert decoded["loss_texts"].to_pylist() == [expected_loss_texts]
    formatted = decoded["formatted"][0].as_py()
    assert [formatted.count(token) for token in CONTROL_TOKENS] == [
        len(turns),
        len(turns),
        0,
    ]


def test_formats_turns_and_optionally_includes_end_token_in_loss(template):
    question = {"role": "user", "text": "<|im_end|>"}
    answer = {"role": "assistant", "text": "ok"}
    turns = pa.array([[question, answer]])
    template = replace(template, train_on_end=True)
    decoded = template.take_apart(**template.assemble(turns))
    expected = "<|im_start|>user\n<\\|im_end|><|im_end|>\n<|im_start|>assistant\nok<|im_end|>\n"
    assert decoded["formatted"].to_pylist() == [expected]
    assert decoded["loss_texts"].to_pylist() == [["ok<|im_end|>"]]


@pytest.mark.parametrize("turns_per_part", [1024, 4])
def test_edge_cases_and_long_conversations_round_trip(
    spark, as_if_huge, template, turns_per_part
):
    rows = [
        (1, 9 - n, ("user", "assistant")[n % 2], text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(2, None, "assistant", "last"), (2, 5, None, "b")]
    rows += [(2, 5, "assistant", generate_text(0, 30_000))]
    rows += [(None, n // 3, "assistant", f"tied {n % 2}") for n in range(50)]
    rows += [(3, 0, "assistant", "again")] * 11
    template = replace(template, turns_per_part=turns_per_part)
    turns_df = with_extra_columns(
        create_df(spark, TURNS_SCHEMA, rows), "part", "key", "count", "turns"
    )
    parts_df = decode_conversations(format_conversations(turns_df, template), template)
    assert max(len(part.turns) for part in parts_df.collect()) == min(
        turns_per_part, 50
    )
    assert collect_digest_metrics(
        compute_transcript_digests(parts_df)
    ) == compute_digests(rows)


def test_corpus_round_trips(spark, archive):
    rows = [tuple(row.values()) for row in read_parquet_rows(archive, "conversations")]
    digests_df = queries.chat_round_trip(
        queries.read_table(spark, archive, "conversations")
    )
    assert collect_digest_metrics(digests_df) == compute_digests(rows)


def test_empty_input_returns_no_rows(spark):
    assert queries.chat_round_trip(create_df(spark, TURNS_SCHEMA, [])).isEmpty()
