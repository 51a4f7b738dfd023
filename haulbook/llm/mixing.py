"""Mix data sources according to target weights that vary during training.

Each source has a target word count and a schedule: its relative weight at evenly spaced points from
the start of training to the end, linearly interpolated. The schedule's integral, scaled to the
target, is the source's cumulative demand in words. In each epoch, the source's documents are taken
in a seeded random order, and each is positioned where the cumulative demand reaches its midpoint.
No step assigns documents sequentially.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    length,
    lit,
    posexplode_outer,
    shiftright,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from haulbook.llm.columns import (
    rename_columns_by_position,
    let,
    get_shuffle_partitions,
    text_or_empty,
    unique_column_name,
    words,
)
from haulbook.operators.joins import join_dimension, shuffle_join
from haulbook.operators.running import with_row_number, with_sorted_running_sums
from haulbook.workspace import materialize, materialize_as_table


@dataclass(frozen=True)
class SourceShare:
    """A source's overall ``weight``, and the ``schedule`` that distributes it over training."""

    weight: float
    schedule: Sequence[float] = (1.0, 1.0)

    def __post_init__(self) -> None:
        if (
            len(self.schedule) < 2
            or min(self.weight, *self.schedule) < 0
            or not any(self.schedule)
        ):
            raise ValueError(
                "Needs no negative weight, and two or more moments, not all zero."
            )

    def rates(self, n_phases: int) -> list[float]:
        """Return the demand rate at each boundary of ``n_phases`` equal phases.

        Rates are expressed as a fraction of the target per phase.
        """
        phases_per_segment = n_phases // (len(self.schedule) - 1)
        segments = pairwise(self.schedule)
        rates = [
            a + (b - a) * i / phases_per_segment
            for a, b in segments
            for i in range(phases_per_segment)
        ]
        rates.append(self.schedule[-1])
        total = _integrate_rates(rates)[-1]
        return [rate / total for rate in rates]


@dataclass(frozen=True)
class Curriculum:
    """Configuration for how much data to sample from each source.

    ``shares`` are assigned round-robin to sources in code point order, nulls last; ``named``
    overrides the share of specific sources. The total, ``budget`` times the corpus word count, is
    split by weight. Each source is capped at ``max_epochs`` times its own word count, and any
    excess is redistributed to the other sources.
    """

    shares: Sequence[SourceShare]
    budget: float = 1.0
    max_epochs: int = 1
    named: Sequence[tuple[str | None, SourceShare]] = ()
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.shares or self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "Needs a share, a budget of 0 or more and at least one epoch."
            )

    @property
    def n_phases(self) -> int:
        """The minimum number of equal phases such that every schedule is linear within each."""
        shares = [*self.shares, *dict(self.named).values()]
        return math.lcm(*[len(share.schedule) - 1 for share in shares])


def assign_document_positions(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``positions`` to ``docs(doc_id, text, source)``.

    Documents are sampled whole, with one position per occurrence: the cumulative demand in words
    across all sources at that point in training. Each source is within half a document of its
    target. The result depends on the seed, but not on how ``docs`` is partitioned.

    Null or empty text has size 0; it uses no budget and is sampled in its normal order, but a source
    with no words is never sampled. A null source is treated as a separate source. Duplicate rows
    and rows with a null id are treated as ordinary documents. Existing columns with the output
    names are overwritten. Empty input returns an empty result.
    """
    sort_key_col, block_col, plan_col, offset_col = (
        unique_column_name(docs, n) for n in ("lot", "block", "plan", "before")
    )
    # Blocks are ranges of the random sort key, so even the largest source is spread over all tasks.
    block_bits = (4 * get_shuffle_partitions(docs)).bit_length()
    source = struct(col("source").cast("string").alias("name")).alias("source")
    keyed_df = docs.withColumns(
        {
            "size": size(words(text_or_empty())).cast("long"),
            sort_key_col: xxhash64(lit(curriculum.seed), "doc_id", "text"),
        }
    ).withColumn(
        block_col,
        struct(source, shiftright(sort_key_col, 64 - block_bits).alias("range")),
    )

    blocks = materialize(
        keyed_df.groupBy(block_col).agg(F.sum("size")).toDF("block", "size")
    )
    blocks = blocks.withColumn("source", col("block.source"))
    sources = _plan_sources(
        blocks.groupBy("source").agg(F.sum("size").alias("total")), curriculum
    )
    source_window = Window.partitionBy("source").orderBy("block.range")
    blocks = blocks.withColumn(
        "offset", F.sum("size").over(source_window) - col("size")
    )
    plan_struct = struct("offset", "total", "target", "rates", "demand")
    plans = (
        shuffle_join(blocks, sources, ["source"])
        .select("block", plan_struct)
        .toDF(block_col, plan_col)
    )

    block_window = Window.partitionBy(block_col).orderBy(sort_key_col, "doc_id")
    running_size = F.sum("size").over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    planned_df = shuffle_join(keyed_df, plans, [block_col], "left")
    planned_df = planned_df.withColumn(
        offset_col, col(plan_col)["offset"] + running_size - col("size")
    )
    midpoint = col(offset_col) + col("size") / 2
    positions = _compute_positions(
        midpoint, col(plan_col), _sum_phase_rates(sources, curriculum), curriculum
    )
    positioned_df = planned_df.withColumns(
        {
            "source_size": col(plan_col)["total"],
            "target": col(plan_col)["target"],
            "positions": positions,
        }
    )
    return positioned_df.drop(sort_key_col, block_col, plan_col, offset_col)


def mix_sources(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return the training sequence, range-partitioned and sorted by ``position``.

    The output of `assign_document_positions` is exploded to one row per position. ``epoch`` is the
    number of earlier occurrences of the document. Ties are broken by source and id.
    """
    positioned_df = assign_document_positions(
        docs.drop("epoch", "position"), curriculum
    )
    # With a non-outer explode, Spark would infer a filter that recomputes the positions.
    exploded_df = positioned_df.select(
        "*", posexplode_outer("positions").alias("epoch", "position")
    )
    exploded_df = exploded_df.filter("position IS NOT NULL").drop("positions")
    return exploded_df.orderBy("position", "source", "doc_id", "epoch")


def with_sequence_no(sequence: DataFrame) -> DataFrame:
    """Add ``sequence_no``: each row's zero-based index in the order it was written to Parquet.

    Spark reads the largest files first, so saved `mix_sources` output is read back out of order.
    The order is recovered from the part file names and row indices. Input that is not file-backed
    is materialized first. An existing ``sequence_no`` column is overwritten, and empty input
    returns an empty result.
    """
    sequence = sequence.drop("sequence_no")
    try:
        metadata = sequence.metadataColumn("_metadata")
    except AnalysisException:
        return with_sequence_no(materialize_as_table(sequence))
    location_columns = {"file": metadata["file_path"], "row": metadata["row_index"]}
    indexed_df = rename_columns_by_position(sequence).withColumns(location_columns)
    files = indexed_df.groupBy("file").agg((F.max("row") + 1).alias("n_rows"))
    # Sort by length first, because part numbers above 99999 produce longer file names.
    files = with_sorted_running_sums(
        files, [], [length("file"), "file"], {"through": col("n_rows")}
    )
    file_offsets = files.select("file", (col("through") - col("n_rows")).alias("start"))
    numbered_df = join_dimension(indexed_df, file_offsets, ["file"]).withColumn(
        "row", col("start") + col("row")
    )
    return numbered_df.drop("file", "start").toDF(*sequence.columns, "sequence_no")


def _integrate_rates(rates: Sequence[float]) -> list[float]:
    """Return the cumulative integral of a piecewise linear rate at each phase boundary."""
    return list(accumulate(((a + b) / 2 for a, b in pairwise(rates)), initial=0.0))


def _plan_sources(totals: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Add each source's ``weight``, ``rates``, cumulative ``demand`` and ``target``."""

    def to_struct(share: SourceShare) -> Column:
        rates = share.rates(curriculum.n_phases)
        fields = {
            "weight": float(share.weight),
            "rates": rates,
            "demand": _integrate_rates(rates),
        }
        return struct(*[lit(value).alias(name) for name, value in fields.items()])

    name = col("source.name")
    default_shares = array(*map(to_struct, curriculum.shares))
    share = default_shares[((col("turn") - 1) % len(curriculum.shares)).cast("int")]
    for source, override in curriculum.named:
        share = when(name.eqNullSafe(lit(source)), to_struct(override)).otherwise(share)
    sources = with_row_number(totals, [], [name.asc_nulls_last()], "turn").withColumn(
        "share", share
    )
    sources = materialize(sources.select("source", "total", "share.*"))
    max_words = col("total") * curriculum.max_epochs
    words_per_weight = _solve_words_per_weight(sources, max_words, curriculum.budget)
    target = when(
        col("weight") > 0, least(col("weight") * words_per_weight, max_words)
    ).otherwise(0.0)
    return sources.withColumn("target", target)


def _solve_words_per_weight(
    sources: DataFrame, max_words: Column, budget: float
) -> float:
    """Redistribute the excess from capped sources until no further source reaches its cap."""
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = col("weight") * words_per_weight >= max_words
        n_capped, total_words, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("total"),
            F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, col("weight").cast("decimal(38, 18)"))),
        ).first()
        if not uncapped_weight:
            return math.inf
        if n_capped <= prev_n_capped:
            return words_per_weight
        words_per_weight = (budget * total_words - capped_words) / float(
            uncapped_weight
        )
        prev_n_capped = n_capped


def _sum_phase_rates(sources: DataFrame, curriculum: Curriculum) -> list[float]:
    """Sum the sources' demand rates, in words per phase. Decimals keep the sums deterministic."""
    rates = [
        col("target") * col("rates")[boundary]
        for boundary in range(curriculum.n_phases + 1)
    ]
    sums = sources.agg(*[F.sum(rate.cast("decimal(38, 9)")) for rate in rates]).first()
    return [float(total or 0) for total in sums]


def _compute_positions(
    midpoint: Column, plan: Column, total_rates: list[float], curriculum: Curriculum
) -> Column:
    """Invert the source's demand at each epoch's ``midpoint`` and evaluate total demand there."""
    rates, demand = plan["rates"], plan["demand"]

    def compute_position(fraction: Column) -> Column:
        inner_bounds = F.slice(demand, 2, curriculum.n_phases - 1)
        phase = size(F.filter(inner_bounds, lambda bound: bound <= fraction))
        return let(
            phase, lambda phase: interpolate_position(phase, fraction - demand[phase])
        )

    def interpolate_position(phase: Column, area: Column) -> Column:
        rate = rates[phase]
        slope = rates[phase + 1] - rates[phase]
        final_rate = sqrt(greatest(rate * rate + 2 * slope * area, lit(0.0)))
        time = coalesce(try_divide(2 * area, rate + final_rate), lit(0.0))
        start_rate = lit(total_rates)[phase]
        end_rate = lit(total_rates)[phase + 1]
        return lit(_integrate_rates(total_rates))[phase] + time * (
            start_rate + (end_rate - start_rate) * time / 2
        )

    epochs = F.sequence(lit(0), lit(curriculum.max_epochs - 1))
    midpoints = transform(epochs, lambda epoch: epoch * plan["total"] + midpoint)
    sampled_midpoints = F.filter(
        midpoints, lambda offset: (offset <= plan["target"]) & (plan["target"] > 0)
    )
    return transform(
        sampled_midpoints, lambda offset: compute_position(offset / plan["target"])
    )
