"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two Words",
    "ÉCOLE école İ ß \N{GRINNING FACE} e\N{COMBINING ACUTE ACCENT} 漢字",
    "no\N{NO-BREAK SPACE}break\x1cfile\x85next\N{LINE SEPARATOR}line \x00 nul",
    "a a a a\r\na a a a\r\n\n \n \na a a a\r\n#*$%&|<>",
)


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size):x}" for _ in range(n_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def create_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
    groups: Iterable[str | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame, using ``groups`` for both ``lang`` and ``source``."""
    rows = zip(
        ids or range(len(texts)), texts, groups or ["en"] * len(texts), strict=True
    )
    data = [
        (id_, text, group, group, len(text) if text else None)
        for id_, text, group in rows
    ]
    return create_df(spark, DOCUMENTS_SCHEMA, data).repartition(3)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in names})


def read_parquet_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
