"""Run one corpus operator on a corpus folder and save its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from haulbook.llm import queries
from haulbook.session import build_session


def chat_round_trip(spark: SparkSession, corpus: str) -> DataFrame:
    """Run `queries.chat_round_trip` on the corpus's ``conversations`` table."""
    return queries.chat_round_trip(queries.read_table(spark, corpus, "conversations"))


QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_rules,
        queries.simhash_near_dedup,
        queries.suffix_array_dedup,
        queries.curriculum_mix,
        queries.bpe_round_trip,
        queries.token_counts,
        queries.toxicity_scores,
        queries.class_lm_scores,
        queries.embedding_neighbours,
        chat_round_trip,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the query."""
    parser = ArgumentParser(prog="python -m haulbook.llm", description=__doc__)
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument("corpus", help="the folder that holds the tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.name](build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
