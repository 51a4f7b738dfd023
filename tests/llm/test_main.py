"""Test the command-line interface for the corpus operators."""

from haulbook.llm.__main__ import main
from tests.llm.corpus import read_parquet_rows


def test_writes_all_query_rows(spark, test_data, tmp_path):
    corpus_dir = str(test_data / "sf0.001")
    main(["token_counts", corpus_dir, str(tmp_path / "counts.parquet")])
    assert len(read_parquet_rows(str(tmp_path), "counts")) == len(
        read_parquet_rows(corpus_dir, "documents")
    )
