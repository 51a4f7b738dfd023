"""Quality filters with cutoffs calibrated to bound the false rejection rate.

Two base rules are fixed. Every other rule has a grid of candidate cutoffs, and a labelled holdout
set determines which of them each stratum may use ("Learn then Test", Angelopoulos et al., 2021).
Only built-in Spark functions are used, and computing text metrics requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    map_from_entries,
    octet_length,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from haulbook.llm.binomial import clopper_pearson_upper_bound
from haulbook.llm.columns import has_word, text_or_empty, unique_column_name, words
from haulbook.operators.joins import join_dimension, shuffle_join
from haulbook.workspace import materialize, materialize_as_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "[#*$%&|<>]"
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)


@dataclass(frozen=True)
class QualityRule:
    """A rule that rejects a document if the ratio of two metrics is beyond a cutoff."""

    name: str
    measure: str
    per: str
    cutoffs: tuple[float, ...]
    rejects_high: bool = True

    def rejects(self, cutoff: Column) -> Column:
        """Return whether a document fails; false if the cutoff is null or the ratio undefined."""
        ratio = try_divide(self.measure, self.per)
        return coalesce(
            ratio > cutoff if self.rejects_high else ratio < cutoff, lit(False)
        )


RULES = (
    QualityRule(
        "symbols", "n_symbols", "n_words", (0.02, 0.05, 0.1, 0.25, 0.5, 1.0, 2.0)
    ),
    QualityRule(
        "duplicate_lines", "n_dup_lines", "n_lines", (0.1, 0.2, 0.3, 0.4, 0.6, 0.8)
    ),
    QualityRule("repeated_words", "n_repeat_words", "n_words", (0.1, 0.2, 0.3, 0.4)),
    QualityRule("long_words", "word_chars", "n_words", (7.0, 8.0, 10.0, 12.0, 20.0)),
    QualityRule(
        "short_words", "word_chars", "n_words", (2.0, 3.0, 3.5, 4.0), rejects_high=False
    ),
)


@dataclass(frozen=True)
class RiskPolicy:
    """The statistical guarantee that calibrated cutoffs must satisfy.

    With probability ``1 - error`` over the labelled sample, simultaneously in all strata, the
    combined rules reject at most a ``false_rejection`` fraction of the good documents that pass
    the base rules.
    """

    stratum: str = "lang"
    false_rejection: float = 0.05
    error: float = 0.05
    rules: Sequence[QualityRule] = RULES

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0 < self.error < 0.5 and self.rules):
            raise ValueError(
                "Needs 0 < false_rejection < 1, 0 < error < 0.5 and a rule."
            )


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Evaluate each row of ``docs`` against cutoffs calibrated on ``labels(doc_id, quality)``.

    Returns the columns of `compute_text_metrics` plus ``failed_rules`` and ``kept``. Null or empty
    text has no words and fails the base rules. Null is treated as a separate stratum, and a stratum
    with too few labels to certify a cutoff uses only the base rules. Duplicate rows are each
    evaluated, a ratio equal to its cutoff passes, and other columns are ignored. Empty input
    returns an empty result.
    """
    metrics_df = materialize_as_table(compute_text_metrics(docs, policy.stratum))
    cutoff_by_rule = map_from_entries(collect_list(struct("rule", "cutoff")))
    cutoffs = calibrate_cutoffs(metrics_df, labels, policy).groupBy(
        struct("stratum").alias("key")
    )
    cutoffs = cutoffs.agg(
        array(*[cutoff_by_rule[rule.name] for rule in policy.rules]).alias("cutoffs")
    )
    evaluated_df = join_dimension(
        metrics_df.withColumn("key", struct("stratum")), cutoffs, ["key"], "left"
    )
    failed_rules = [
        when(rule.rejects(col("cutoffs")[i]), rule.name)
        for i, rule in enumerate(policy.rules)
    ]
    evaluated_df = evaluated_df.withColumn(
        "failed_rules", array_compact(array(*failed_rules))
    )
    passes_all_rules = ~col("base_failed") & (size("failed_rules") == 0)
    return evaluated_df.withColumn("kept", passes_all_rules).drop("key", "cutoffs")


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Return the rows of ``docs`` that pass `evaluate_quality`, with all their columns."""
    key_col = unique_column_name(docs, "row_key")
    rejected_df = evaluate_quality(docs, labels, policy).filter("NOT kept")
    keyed_df = docs.withColumn(key_col, _row_key(policy.stratum))
    return shuffle_join(
        keyed_df, rejected_df.select("row_key").toDF(key_col), [key_col], "anti"
    ).drop(key_col)


def compute_text_metrics(docs: DataFrame, stratum: str) -> DataFrame:
    """Return each row's ``doc_id``, ``stratum``, ``row_key``, `METRIC_COLUMNS` and ``base_failed``.

    Blank lines are ignored, and a line is a duplicate if it equals an earlier line. A word counts
    as repeated if it is part of a trigram that occurs more than once in the text.
    """
    text = text_or_empty()
    id_columns = ["doc_id", "stratum", "row_key"]
    tokenized_df = docs.select(
        "doc_id",
        col(stratum).cast("string").alias("stratum"),
        _row_key(stratum).alias("row_key"),
        words(text).alias("words"),
        F.filter(split(text, "\n"), has_word).alias("lines"),
        (octet_length(text) - octet_length(regexp_replace(text, SYMBOLS, ""))).alias(
            "marks"
        ),
    )
    tokenized_df = tokenized_df.withColumn("windows", _sorted_trigrams(col("words")))
    metrics = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("marks"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("windows")),
        "n_lines": size("lines"),
    }
    metrics_df = tokenized_df.select(
        *id_columns, *[metrics[m].cast("long").alias(m) for m in METRIC_COLUMNS]
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return metrics_df.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def calibrate_cutoffs(
    metrics_df: DataFrame, labels: DataFrame, policy: RiskPolicy
) -> DataFrame:
    """Return the selected cutoffs: ``stratum``, ``rule``, ``cutoff``, ``risk`` and holdout counts.

    ``risk`` is the exact binomial upper bound on the fraction of good documents that a cutoff
    rejects. A Bonferroni correction over all strata and candidates makes the bounds hold
    simultaneously, so any selection among them preserves the guarantee. Each rule uses the
    certified cutoff with the highest gain (bad minus good documents rejected), with ties going to
    the most lenient. Rules are then selected in descending order of gain while their cumulative
    risk stays within ``policy.false_rejection``.
    """
    counts_df = materialize(
        _count_candidate_rejections(metrics_df, labels, policy.rules)
    )
    corrected_alpha = lit(policy.error / max(counts_df.count(), 1))
    candidates_df = counts_df.withColumn(
        "gain", col("bad_rejected") - col("good_rejected")
    )
    candidates_df = candidates_df.filter("gain > 0")
    risk_df = candidates_df.withColumn(
        "risk",
        clopper_pearson_upper_bound(col("good_rejected"), col("good"), corrected_alpha),
    )
    certified_df = risk_df.filter(col("risk") <= policy.false_rejection)

    rule_window = Window.partitionBy("stratum", "rule").orderBy(
        desc("gain"), desc("leniency")
    )
    best_per_rule_df = certified_df.withColumn(
        "place", row_number().over(rule_window)
    ).filter("place = 1")
    stratum_window = Window.partitionBy("stratum").orderBy(desc("gain"), "rule")
    selected_df = best_per_rule_df.withColumn(
        "spent", F.sum("risk").over(stratum_window)
    )
    selected_df = selected_df.filter(col("spent") <= policy.false_rejection)
    return selected_df.drop("leniency", "gain", "place", "spent")


def _count_candidate_rejections(
    metrics_df: DataFrame, labels: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    """Count the rejections for each candidate cutoff. Duplicate rows count as a single trial.

    Null labels are ignored, and a document with conflicting labels counts as good.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("is_good")
    )
    holdout_df = shuffle_join(
        metrics_df.filter("NOT base_failed"), valid_labels, ["doc_id"]
    ).distinct()
    candidates = [
        struct(
            lit(rule.name).alias("rule"),
            lit(float(cutoff)).alias("cutoff"),
            lit(float(cutoff if rule.rejects_high else -cutoff)).alias("leniency"),
            rule.rejects(lit(cutoff)).alias("rejected"),
        )
        for rule in rules
        for cutoff in rule.cutoffs
    ]
    trials_df = holdout_df.select("stratum", "is_good", inline(array(*candidates)))
    is_good = col("is_good")
    is_rejected = col("rejected")
    return trials_df.groupBy("stratum", "rule", "cutoff", "leniency").agg(
        count_if(is_good).alias("good"),
        count_if(is_good & is_rejected).alias("good_rejected"),
        count_if(~is_good & is_rejected).alias("bad_rejected"),
    )


def _row_key(stratum: str) -> Column:
    """Build a key to distinguish rows with a duplicate or null id, whose results may differ."""
    return struct("doc_id", xxhash64("text", stratum).alias("content"))


def _sorted_trigrams(tokens: Column) -> Column:
    """Return all word trigrams with their start positions, sorted so duplicates are adjacent."""
    n_trigrams = greatest(size(tokens) - 2, lit(0))
    shifted = [
        F.slice(tokens, shift, n_trigrams).alias(name)
        for shift, name in enumerate("abc", 1)
    ]
    positions = F.slice(sequence(lit(0), n_trigrams), 1, n_trigrams).alias("place")
    return sort_array(arrays_zip(*shifted, positions))


def _count_repeated_words(trigrams: Column) -> Column:
    def is_duplicate(trigram: Column, index: Column) -> Column:
        def equals(other: Column) -> Column:
            c, b, a = (trigram[field] == other[field] for field in "cba")
            return c & b & a

        return equals(get(trigrams, index + 1)) | equals(get(trigrams, index - 1))

    starts = F.filter(trigrams, is_duplicate)["place"]
    repeated_positions = flatten(
        transform(starts, lambda start: array(start, start + 1, start + 2))
    )
    return size(array_distinct(repeated_positions))
