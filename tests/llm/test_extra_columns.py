"""Test that extra columns of any name or type pass through without affecting operator results."""

import numpy as np
import pytest
from pyspark.sql.functions import create_map, lit

from haulbook.llm.bpe import ByteBpe, encode_and_verify
from haulbook.llm.mixing import mix_sources, with_sequence_no
from haulbook.llm.quality import drop_low_quality
from haulbook.llm.queries import (
    BYTE_VOCABULARY_FILE,
    CURRICULUM,
    PIECE_MODEL_FILE,
    get_tokenizer_path,
)
from haulbook.llm.simhash import drop_near_duplicates
from haulbook.llm.suffix_dedup import remove_repeats
from haulbook.llm.token_counts import PieceCounter, with_prefix_counts
from haulbook.llm.toxicity import ToxicityModel, with_toxicity
from tests.llm.corpus import (
    LABELS_SCHEMA,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import create_df

EXTRA_COLUMN_NAMES = (
    "_key",
    "_salt",
    "_salts",
    "ORIGIN",
    "Row_Key",
    "FILE",
    "count",
    "meta.url",
    "two words",
)

OPERATORS = {
    "quality": lambda docs: drop_low_quality(
        docs, create_df(docs.sparkSession, LABELS_SCHEMA, [])
    ),
    "simhash": drop_near_duplicates,
    "suffix_dedup": remove_repeats,
    "mixing": lambda docs: mix_sources(docs, CURRICULUM),
    "sequence": with_sequence_no,
    "bpe": lambda docs: encode_and_verify(
        docs, ByteBpe.from_file(get_tokenizer_path(BYTE_VOCABULARY_FILE))
    ),
    "toxicity": lambda docs: with_toxicity(
        docs, ToxicityModel(np.array([1]), np.ones(1), 0.0)
    ),
    "token_counts": lambda docs: with_prefix_counts(
        docs, PieceCounter.from_file(get_tokenizer_path(PIECE_MODEL_FILE))
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_pass_through(spark, as_if_huge, name):
    texts = [generate_text(seed, 60) for seed in range(4)]
    docs = with_extra_columns(create_documents_df(spark, texts), *EXTRA_COLUMN_NAMES)
    docs = docs.withColumn("tags", create_map(lit("id"), "doc_id"))
    result = OPERATORS[name](docs).collect()
    assert {(row.doc_id, row.text) for row in result} == set(enumerate(texts))
    assert all(row.tags == {"id": row.doc_id} for row in result)
    assert {row[column] for row in result for column in EXTRA_COLUMN_NAMES} == {"extra"}
