"""Exact set-similarity join to find pairs of statements that bill mostly the same shipments.

Three optimizations keep the cost proportional to the output size rather than to all pairs:

1. Reports with identical shipment sets are deduplicated to one canonical report.
2. Shipments billed by the same set of reports are collapsed into one weighted group. Shipments
   billed by only one report are dropped.
3. Candidate pairs are generated only from each report's rarest groups (prefix and positional
   filtering: Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection",
   WWW 2008). A shipment number that occurs in every report therefore generates no candidates.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, least, lit

from haulbook.functions.digests import group_fingerprint
from haulbook.operators.expansion import repartition_for_explode
from haulbook.operators.joins import join_dimension, shuffle_join
from haulbook.operators.running import with_sorted_running_sums
from haulbook.workspace import materialize

_PAIR_COLUMNS = ("small", "small_size", "large", "large_size")


def find_overlapping_reports(
    shipments: DataFrame, min_overlap: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Find all report pairs whose shipment sets have Jaccard similarity >= ``min_overlap``.

    ``shipments`` has the columns ``report_id`` and ``nr``.
    """
    shipments = materialize(shipments.distinct())
    canonical_mapping = materialize(_with_canonical_report(shipments))
    canonical_reports = canonical_mapping.filter(
        col("report_id") == col("original")
    ).select("report_id", "size")
    shipment_groups = materialize(
        _group_shared_shipments(
            join_dimension(shipments, canonical_reports, ["report_id"])
        )
    )

    similar_pairs = _count_shared_shipments(
        _generate_candidate_pairs(shipment_groups, min_overlap), shipment_groups
    )
    n_shared = col("n_shared")
    size_sum = col("small_size") + col("large_size")
    similar_pairs = similar_pairs.filter(
        _meets_min_overlap(n_shared, size_sum, min_overlap)
    ).select(
        "small",
        "large",
        "n_shared",
        (n_shared / (size_sum - n_shared)).alias("overlap"),
    )
    return _expand_duplicate_pairs(similar_pairs, canonical_mapping)


def _meets_min_overlap(
    n_shared: Column, size_sum: Column, min_overlap: Fraction
) -> Column:
    return (
        n_shared * min_overlap.denominator
        >= (size_sum - n_shared) * min_overlap.numerator
    )


def _with_canonical_report(shipments: DataFrame) -> DataFrame:
    """Return each report's shipment count ``size`` and canonical report ``original``.

    The canonical report has the lowest ID among reports with the same shipment set.
    """
    fingerprints = materialize(
        shipments.groupBy("report_id").agg(group_fingerprint("nr").alias("content"))
    )
    canonical_reports = fingerprints.groupBy("content").agg(
        F.min("report_id").alias("original")
    )
    return join_dimension(fingerprints, canonical_reports, ["content"]).select(
        "report_id", "original", col("content.n_rows").alias("size")
    )


def _group_shared_shipments(shipments: DataFrame) -> DataFrame:
    """Return each report's weighted shipment groups, keyed by their lowest ``nr``.

    ``reach`` is the cumulative weight of a group and the report's more frequent groups. It is an
    upper bound on the shipments shared with another report if this is their rarest common group.
    """
    report_sets = shipments.groupBy("nr").agg(
        group_fingerprint("report_id").alias("billers")
    )
    shipment_groups = (
        report_sets.filter(col("billers.n_rows") > 1)
        .groupBy("billers")
        .agg(F.min("nr").alias("nr"), count("*").alias("weight"))
        .select("nr", "weight", col("billers.n_rows").alias("n_billers"))
    )
    groups_by_report = materialize(join_dimension(shipments, shipment_groups, ["nr"]))
    frequency_order = [desc("n_billers"), "nr"]
    return with_sorted_running_sums(
        groups_by_report, ["report_id"], frequency_order, {"reach": col("weight")}
    )


def _generate_candidate_pairs(
    shipment_groups: DataFrame, min_overlap: Fraction
) -> DataFrame:
    max_shared, size = col("reach"), col("size")

    def select_prefix(side: str, min_other_size: Column) -> DataFrame:
        return shipment_groups.filter(
            _meets_min_overlap(max_shared, size + min_other_size, min_overlap)
        ).select(
            "nr",
            col("report_id").alias(side),
            size.alias(f"{side}_size"),
            max_shared.alias(f"{side}_reach"),
        )

    small_size = col("small_size")
    large_size = col("large_size")
    is_ordered = (small_size < large_size) | (
        (small_size == large_size) & (col("small") < col("large"))
    )
    positional_filter = _meets_min_overlap(
        least("small_reach", "large_reach"), small_size + large_size, min_overlap
    )
    prefix_matches = join_dimension(
        repartition_for_explode(select_prefix("large", max_shared), "large", "nr"),
        select_prefix("small", size),
        ["nr"],
    )
    return (
        prefix_matches.filter(is_ordered & positional_filter)
        .select(*_PAIR_COLUMNS)
        .distinct()
    )


def _count_shared_shipments(
    candidates: DataFrame, shipment_groups: DataFrame
) -> DataFrame:
    small_report_groups = shipment_groups.select(
        col("report_id").alias("small"), "nr", "weight"
    )
    large_report_groups = shipment_groups.select(col("report_id").alias("large"), "nr")
    candidate_groups = join_dimension(small_report_groups, candidates, ["small"])
    shared_groups = shuffle_join(
        candidate_groups, large_report_groups, ["large", "nr"], "semi"
    )
    return shared_groups.groupBy(*_PAIR_COLUMNS).agg(F.sum("weight").alias("n_shared"))


def _expand_duplicate_pairs(
    similar_pairs: DataFrame, canonical_mapping: DataFrame
) -> DataFrame:
    """Expand canonical report pairs to their duplicates, and add pairs within duplicate groups."""
    duplicates = canonical_mapping.filter(col("report_id") != col("original"))
    self_pairs = duplicates.select("original", "original", "size", lit(1.0)).toDF(
        *similar_pairs.columns
    )
    pairs = similar_pairs.unionByName(self_pairs.distinct())

    def select_members(side: str) -> DataFrame:
        return canonical_mapping.select(
            col("original").alias(side), col("report_id").alias(f"{side}_id")
        )

    small_expanded = repartition_for_explode(
        join_dimension(select_members("small"), pairs, ["small"]), "small_id", "large"
    )
    report_pairs = join_dimension(small_expanded, select_members("large"), ["large"])
    is_unique_pair = (col("small") != col("large")) | (
        col("small_id") < col("large_id")
    )
    return report_pairs.filter(is_unique_pair).select(
        least("small_id", "large_id").alias("report_a"),
        greatest("small_id", "large_id").alias("report_b"),
        "n_shared",
        "overlap",
    )
