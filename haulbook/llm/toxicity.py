"""A toxicity classifier trained on positive (confirmed toxic) and unlabelled texts.

Moderation confirms toxic documents but rarely labels the rest as clean. Non-negative PU learning
(Kiryo et al., 2017) needs no negative examples: it estimates the loss on clean texts as the loss on
unlabelled texts minus the contribution of toxic texts. The estimate is constrained to be
non-negative, because below zero the model starts to overfit the positive examples.

Features are the densities of lower-cased words and their byte prefixes, which match inflections.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    lit,
    sqrt,
    xxhash64,
)

from haulbook.llm.batches import (
    flatten_text_bytes,
    list_array,
    list_lengths,
    lengths_to_offsets,
    lengths_to_parent_indices,
    iter_text_slices,
    text_udf,
)
from haulbook.llm.columns import text_or_empty
from haulbook.operators.joins import shuffle_join
from haulbook.workspace import materialize, materialize_as_table

_HASH_BITS = 24
_STEM_BYTES = range(4, 9)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_DENSITIES_TYPE = "array<struct<column: int, value: float>>"


@dataclass(frozen=True)
class PuTrainingConfig:
    """Training parameters for the classifier.

    Training uses a deterministic sample of at most ``max_positives`` positive and
    ``max_unlabelled`` unlabelled documents, and the ``max_features`` features most associated with
    the positives. ``prior`` is the fraction of toxic documents. By default it is estimated from the
    fraction of the given labels that are 1.
    """

    prior: float | None = None
    max_positives: int = 8_000
    max_unlabelled: int = 24_000
    max_features: int = 512
    penalty: float = 2e-5
    steps: int = 400
    learning_rate: float = 0.1

    def __post_init__(self) -> None:
        if self.prior is not None and not 0 < self.prior < 1:
            raise ValueError("The prior must lie between 0 and 1.")


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over hashed ``features``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        examples = SparseRows(
            _compute_feature_densities(texts, self.features), len(self.features)
        )
        return pa.array(_sigmoid(examples.times(self.weights) + self.bias))


class SparseRows:
    """A sparse matrix built from one list of ``(column, value)`` entries per row."""

    def __init__(self, row_entries: pa.Array, n_columns: int):
        self.shape = len(row_entries), n_columns
        self._rows = lengths_to_parent_indices(list_lengths(row_entries))
        self._columns = (
            row_entries.flatten().field("column").to_numpy().astype(np.int64)
        )
        self._values = row_entries.flatten().field("value").to_numpy()

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X @ weights``."""
        return np.bincount(
            self._rows, self._values * weights[self._columns], self.shape[0]
        )

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X.T @ weights``."""
        return np.bincount(
            self._columns, self._values * weights[self._rows], self.shape[1]
        )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: PuTrainingConfig = PuTrainingConfig()
) -> ToxicityModel:
    """Train on ``docs(doc_id, text)``, where a 1 in ``labels(doc_id, toxic)`` marks a positive.

    Null labels and labels for unknown documents are ignored, and 0 only affects the default prior.
    Duplicate ids count once. If there are no positives, the model scores every text as
    ``min(prior, 0.5)``.
    """
    ids_df = docs.select("doc_id").filter("doc_id IS NOT NULL").distinct()
    valid_labels_df = labels.filter(col("toxic").isin(0, 1))
    valid_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")
    )
    ids_df = materialize(shuffle_join(ids_df, valid_labels_df, ["doc_id"], "left"))
    n_toxic, n_labelled = ids_df.agg(
        count_if(col("toxic") == 1), count("toxic")
    ).first()
    prior = config.prior or (n_toxic + 0.5) / (n_labelled + 1)
    if not n_toxic:
        return ToxicityModel(
            np.zeros(0, np.int64), np.zeros(0), _logit(min(prior, 0.5))
        )

    sample_df = _sample_training_data(docs, ids_df, config)
    features = _select_features(sample_df, config.max_features)
    densities = text_udf(
        lambda texts: _compute_feature_densities(texts, features), _DENSITIES_TYPE
    )(col("text"))
    examples = sample_df.select(
        "doc_id", "confirmed", densities.alias("densities")
    ).toArrow()
    examples = examples.sort_by([("doc_id", "ascending"), ("confirmed", "ascending")])
    matrix = SparseRows(examples["densities"].combine_chunks(), len(features))
    return ToxicityModel(
        features, *fit_pu(matrix, examples["confirmed"].to_numpy(), prior, config)
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, replacing any column of that name.

    The score depends only on the full ``text``, so identical texts get the same score. Null and
    empty texts have no features and are scored on the bias alone. Empty input gives empty output.
    """
    return docs.withColumn("toxicity", text_udf(model.score, "double")(text_or_empty()))


def fit_pu(
    examples: SparseRows,
    is_positive: np.ndarray,
    prior: float,
    config: PuTrainingConfig,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias by minimising the non-negative PU risk with logistic loss, using Adam.

    The risk is ``prior * toxic_loss(P) + max(0, clean_loss(U) - prior * clean_loss(P))``. While
    the second estimate is negative, each step does gradient ascent on it instead of lowering the
    risk. Weights are clipped at 0, since every feature was selected as an indicator of toxicity.
    """
    toxic_loss_weights = is_positive * prior / is_positive.sum()
    clean_loss_weights = ~is_positive / (~is_positive).sum() - toxic_loss_weights
    theta = np.append(np.zeros(examples.shape[1]), _logit(prior))
    first_moment = np.zeros_like(theta)
    second_moment = np.zeros_like(theta)
    for step in range(1, config.steps + 1):
        logits = examples.times(theta[:-1]) + theta[-1]
        probs = _sigmoid(logits)
        if (clean_loss_weights * np.logaddexp(0, logits)).sum() < 0:
            logit_grads = -clean_loss_weights * probs
        else:
            logit_grads = clean_loss_weights * probs + toxic_loss_weights * (probs - 1)
        gradient = examples.transposed_times(logit_grads) + config.penalty * theta[:-1]
        gradient = np.append(gradient, logit_grads.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        theta -= config.learning_rate * (1 - step / config.steps) * direction
        theta[:-1] = np.maximum(theta[:-1], 0)
    return theta[:-1], float(theta[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _logit(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))


def _sample_training_data(
    docs: DataFrame, ids_df: DataFrame, config: PuTrainingConfig
) -> DataFrame:
    """Sample positive texts, plus an unlabelled set drawn from all texts regardless of label.

    Only the sampled ids are broadcast.
    """

    def sample_ids(
        candidates_df: DataFrame, limit: int, is_positive: bool
    ) -> DataFrame:
        selected_df = candidates_df.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
        return selected_df.select("doc_id", lit(is_positive).alias("confirmed"))

    positives_df = sample_ids(ids_df.filter("toxic = 1"), config.max_positives, True)
    sampled_ids_df = positives_df.union(
        sample_ids(ids_df, config.max_unlabelled, False)
    )
    texts_df = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_ids_df), "doc_id"
    )
    deduplicated_df = texts_df.groupBy("doc_id", "confirmed").agg(
        F.max("text").alias("text")
    )
    return materialize_as_table(deduplicated_df)


def _select_features(sample_df: DataFrame, limit: int) -> np.ndarray:
    """Select the top features by two-proportion z-score among those in at least two positives."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                rows, hash_arrays = _hash_word_features(batch["text"][text_slice])
                pairs = np.unique_counts(
                    np.concatenate([hashes << 32 | rows for hashes in hash_arrays])
                )[0]
                is_positive = batch["confirmed"][text_slice].to_numpy(
                    zero_copy_only=False
                )
                features, starts = np.unique(pairs >> 32, return_index=True)
                p = np.add.reduceat(
                    is_positive[pairs & 0xFFFFFFFF].astype(np.int64), starts
                )
                u = np.diff(starts, append=len(pairs)) - p
                yield pa.record_batch({"feature": features, "p": p, "u": u})

    n_p, n_u = sample_df.agg(count_if("confirmed"), count_if(~col("confirmed"))).first()
    counts = sample_df.mapInArrow(
        count_doc_frequencies, "feature long, p long, u long"
    ).groupBy("feature")
    p, u = F.sum("p"), F.sum("u")
    z = (p / n_p - u / n_u) / sqrt((p + u) / (n_p * n_u))
    selected_df = counts.agg(z.alias("z"), p.alias("p")).filter("z > 0 AND p > 1")
    selected_df = selected_df.orderBy(desc("z"), "feature").limit(limit)
    return np.array([row.feature for row in selected_df.collect()], np.int64)


def _hash_word_features(texts: pa.Array) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return each word's row index, and one array of word hashes per feature type.

    The hash is 0 where a word is too short for the feature type.
    """
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    data, offsets = flatten_text_bytes(normalised)
    data = np.append(np.insert(data, offsets[1:], 0), np.zeros(8, np.uint8))
    in_word = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    rows = lengths_to_parent_indices(
        np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    )
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    prefixes = uint64_windows[starts]

    def hash_values(values: np.ndarray) -> np.ndarray:
        values = (values ^ values >> 29) * _HASH_MULTIPLIER
        return ((values ^ values >> 32) * _HASH_MULTIPLIER >> 64 - _HASH_BITS).view(
            np.int64
        )

    def iter_feature_hashes() -> Iterator[np.ndarray]:
        unused_bits = (64 - 8 * np.minimum(lengths, 8)).astype(np.uint64)
        suffixes = uint64_windows[starts + np.maximum(lengths - 8, 0)] << unused_bits
        yield hash_values(
            (prefixes << unused_bits) * _HASH_MULTIPLIER
            + suffixes
            + lengths.astype(np.uint64)
        )
        for size in _STEM_BYTES:
            yield hash_values(prefixes << 64 - 8 * size) * (lengths >= size)

    return rows, iter_feature_hashes()


def _compute_feature_densities(texts: pa.Array, features: np.ndarray) -> pa.Array:
    """Return the log-scaled frequency per 100 words of each feature in each text."""
    is_feature = np.zeros(1 << _HASH_BITS, bool)
    is_feature[features] = True
    is_feature[0] = False
    rows, hash_arrays = _hash_word_features(texts)
    matches = [(rows << 32 | hashes)[is_feature[hashes]] for hashes in hash_arrays]
    pairs, counts = np.unique(np.concatenate(matches), return_counts=True)
    n_words = np.bincount(rows, minlength=len(texts))
    sort_order = np.argsort(features)
    columns = sort_order[
        np.searchsorted(features, pairs & 0xFFFFFFFF, sorter=sort_order)
    ]
    values = np.log1p(100 * counts / n_words[pairs >> 32])
    entries = pa.record_batch(
        {"column": columns.astype(np.int32), "value": values.astype("f4")}
    )
    entries_per_text = np.bincount(pairs >> 32, minlength=len(texts))
    return list_array(entries.to_struct_array(), lengths_to_offsets(entries_per_text))
