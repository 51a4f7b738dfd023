"""Perplexity under a class-based bigram model (Brown et al., 1992).

    P(word | previous word) = P(class | previous class) * P(word | class)

Classes are assigned by exchange clustering: frequent words individually, based on their contexts,
and rare and unseen words by suffix. Emissions use the exact count of every word in the training
texts. The word count and class tables grow with the corpus, so only the most frequent words are
cached in the tasks. The remaining (overflow) words are looked up with a join.

Texts are split on ASCII whitespace, A to Z are lower-cased, and each text gets one end token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
)

from haulbook.llm.batches import (
    binary_array,
    flatten_text_bytes,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    iter_text_slices,
    text_udf,
)
from haulbook.llm.columns import text_or_empty
from haulbook.llm.exchange import (
    BLOCK_SCHEMA,
    block_rows,
    cluster_symbols,
    count_pairs,
    shard_count,
)
from haulbook.operators.joins import Dimension, shuffle_join
from haulbook.operators.running import with_row_number
from haulbook.workspace import materialize_as_table

# The end token is the empty string, which cannot collide with a real word.
_END_TOKEN = b""
_SUFFIX_BYTES = 3
_FILTER_BITS = 24
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A pair of symbols or classes. If a side's word is set and its lookup matches, the looked-up value
# overrides that side.
_UNRESOLVED_PAIR_SCHEMA = (
    "first long, first_word binary, second long, second_word binary"
)
_PARTIAL_SCORES_SCHEMA = (
    "n_tokens long, n_known long, base double, score double, rest array<binary>, "
    f"steps array<struct<{_UNRESOLVED_PAIR_SCHEMA}>>"
)


@dataclass(frozen=True)
class ClassModelConfig:
    """Hyperparameters of the class-based model.

    Words that occur at least ``min_count`` times are clustered individually; the rest are grouped
    into ``endings`` suffix buckets. ``smoothing`` is added to each word's count and to the count of
    each class's unknown word. ``cached_words`` limits task memory and does not affect scores.
    """

    classes: int = 64
    min_count: int = 20
    endings: int = 1021
    smoothing: float = 0.5
    max_passes: int = 8
    cached_words: int = 1 << 18

    def __post_init__(self) -> None:
        if self.classes < 2 or self.endings < 1 or self.smoothing <= 0:
            raise ValueError("Needs two classes, one ending and positive smoothing.")
        if self.cached_words < 0:
            raise ValueError("The number of cached words cannot be negative.")


@dataclass(frozen=True)
class Lexicon:
    """An in-memory cache of the end token and the most frequent words, with their counts.

    The first ``n_own`` words have their own clustering symbol, as do ``n_joined`` overflow words
    that did not fit in the cache. ``joined_bits`` is a single-hash Bloom filter over the overflow
    words, which lets most rare words skip the lookup join.
    """

    words: pa.Array
    counts: np.ndarray
    n_own: int
    n_endings: int
    n_joined: int = 0
    joined_bits: np.ndarray | None = None

    def find(self, words: pa.Array, limit: int | None = None) -> np.ndarray:
        """Return each word's index in the first ``limit`` entries (default: all), or -1."""
        return pc.index_in(words, self.words[:limit]).fill_null(-1).to_numpy()

    def symbols(self, words: pa.Array) -> np.ndarray:
        """Map each word to its own symbol or its suffix bucket. Overflow words are not resolved."""
        data, offsets = flatten_text_bytes(words)
        suffixes = np.zeros(len(words), np.int64)
        for from_end in range(1, _SUFFIX_BYTES + 1):
            long_enough = np.diff(offsets) >= from_end
            suffixes[long_enough] = (
                suffixes[long_enough] << 8 | data[offsets[1:][long_enough] - from_end]
            )
        indices = self.find(words, self.n_own)
        return np.where(indices >= 0, indices, self.n_own + suffixes % self.n_endings)

    def numbers(self, words: pa.Array) -> np.ndarray:
        """Return `symbols` renumbered for clustering, with overflow words before suffix buckets."""
        symbols = self.symbols(words)
        return symbols + self.n_joined * (symbols >= self.n_own)

    def may_be_joined(self, words: pa.Array) -> np.ndarray:
        """Flag possible overflow words, with a few false positives but no false negatives."""
        if not self.n_joined:
            return np.zeros(len(words), bool)
        slots = _slots(words)
        is_match = (self.joined_bits[slots >> 6] >> (slots & 63) & 1).astype(bool)
        is_match[is_match] = self.find(words.filter(is_match)) < 0
        return is_match


@dataclass(frozen=True)
class ClassModel:
    """A trained model. Its size is bounded, apart from the two materialized tables.

    ``vocabulary(word, count)`` contains every word. ``classes`` maps the lexicon's symbols to
    classes, and ``joined_classes(word, class)`` does the same for the frequent overflow words.

    ``log_steps[c, d]`` is log10 of P(class d | class c) divided by the smoothed word count of d, so
    adding log10 of a word's own smoothed count gives its log probability.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_types: int
    lexicon: Lexicon
    classes: np.ndarray
    joined_classes: Dimension
    log_steps: np.ndarray
    smoothing: float


def train_class_model(
    docs: DataFrame, config: ClassModelConfig = ClassModelConfig()
) -> ClassModel:
    """Train on the full ``text`` of every row, counting duplicates and treating nulls as empty.

    Empty input gives a model with no known words, which still assigns every text a finite score.
    """
    texts_df = docs.select(text_or_empty().alias("text"))
    counts_by_word = texts_df.mapInArrow(
        _count_words, "word binary, count long"
    ).groupBy("word")
    vocabulary = materialize_as_table(counts_by_word.agg(F.sum("count").alias("count")))
    lexicon, overflow_df = _mark_overflow_words(
        _build_lexicon(vocabulary, config), vocabulary, config
    )

    n_symbols = lexicon.n_own + lexicon.n_joined + lexicon.n_endings
    bigrams_df = _count_bigrams(texts_df, lexicon, overflow_df, shard_count(n_symbols))
    assignments_df, transition_counts = cluster_symbols(
        bigrams_df, n_symbols, config.classes, config.max_passes
    )
    is_overflow = col("symbol").between(
        lexicon.n_own, lexicon.n_own + lexicon.n_joined - 1
    )
    classes = (
        assignments_df.filter(~is_overflow)
        .toArrow()
        .sort_by("symbol")["class"]
        .to_numpy()
    )
    overflow_classes = shuffle_join(
        overflow_df, assignments_df.filter(is_overflow), ["symbol"]
    ).drop("symbol")
    overflow_classes = Dimension(materialize_as_table(overflow_classes), stored=True)

    token_counts = transition_counts.sum(1)
    type_counts = _count_types_per_class(
        vocabulary, lexicon, classes, overflow_classes, config.classes
    )
    prior = config.classes * (token_counts + 1) / (token_counts + 1).sum()
    transition_probs = (transition_counts + prior) / (
        token_counts[:, None] + config.classes
    )
    smoothed_totals = token_counts + config.smoothing * (type_counts + 1)
    smoothed_totals[0] = token_counts[0] + config.smoothing
    log_transitions = np.log10(transition_probs / smoothed_totals)
    n_tokens = int(token_counts.sum())
    n_types = int(type_counts.sum())
    return ClassModel(
        vocabulary,
        n_tokens,
        n_types,
        lexicon,
        classes,
        overflow_classes,
        log_transitions,
        config.smoothing,
    )


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

    ``score`` is the model's log10 probability of the full text, and ``base_score`` that of an
    add-one unigram baseline. A null or empty text consists of just the end token. Every row is
    scored, including duplicates and rows with a null id. Other columns are ignored, and empty input
    gives empty output.
    """
    lexicon = model.lexicon
    classes = model.classes
    log_transitions = model.log_steps
    smoothing = model.smoothing

    def score_cached(texts: pa.Array) -> pa.Array:
        tokens, offsets = _tokenize(texts)
        word_ids = tokens.indices.to_numpy()
        lexicon_indices = lexicon.find(tokens.dictionary)
        is_cached = lexicon_indices >= 0
        counts = lexicon.counts[lexicon_indices]
        token_classes = classes[lexicon.symbols(tokens.dictionary)][word_ids]
        emissions = (is_cached * np.log10(counts + smoothing))[word_ids]
        is_uncached = ~is_cached[word_ids]
        is_unresolved, unresolved_pairs = _find_unresolved_pairs(
            tokens, token_classes, lexicon
        )
        transitions = np.where(
            is_unresolved, 0, log_transitions[np.roll(token_classes, 1), token_classes]
        )
        fields = {
            "n_tokens": np.diff(offsets),
            "n_known": np.add.reduceat(
                (is_cached & (counts > 0))[word_ids], offsets[:-1]
            ),
            "base": np.add.reduceat(
                (is_cached * np.log10(counts + 1))[word_ids], offsets[:-1]
            ),
            "score": np.add.reduceat(transitions + emissions, offsets[:-1]),
            "rest": list_array(
                tokens.dictionary.take(word_ids[is_uncached]),
                lengths_to_offsets(is_uncached)[offsets],
            ),
            "steps": list_array(
                unresolved_pairs.to_struct_array(),
                lengths_to_offsets(is_unresolved)[offsets],
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    partial_scores = text_udf(score_cached, _PARTIAL_SCORES_SCHEMA)(
        text_or_empty()
    ).alias("scores")
    row_id = monotonically_increasing_id().alias("row")
    partial_df = materialize_as_table(
        docs.select("doc_id", partial_scores).select(row_id, "doc_id", "scores.*")
    )

    uncached_df = partial_df.select("row", explode("rest").alias("word"))
    uncached_df = Dimension(model.vocabulary, stored=True).join_to(
        uncached_df, ["word"], "left"
    )
    count = coalesce("count", lit(0))
    uncached_df = uncached_df.withColumns(
        {"base": log10(count + 1), "score": log10(count + smoothing)}
    )
    if lexicon.n_joined:
        uncached_df = uncached_df.unionByName(
            _score_unresolved_bigrams(partial_df, model), allowMissingColumns=True
        )
    uncached_df = uncached_df.groupBy("row").agg(
        F.count("count").alias("rest_known"),
        _sum_of_logs("base").alias("rest_base"),
        _sum_of_logs("score").alias("rest_score"),
    )
    joined_df = shuffle_join(
        partial_df.drop("rest", "steps"), uncached_df, ["row"], "left"
    )
    joined_df = joined_df.na.fill(0, uncached_df.columns[1:])
    log_unigram_total = float(np.log10(model.n_tokens + model.n_types + 1))
    score = col("score") + col("rest_score")
    return joined_df.select(
        "doc_id",
        "n_tokens",
        (col("n_known") + col("rest_known")).alias("n_known"),
        (col("base") + col("rest_base") - col("n_tokens") * log_unigram_total).alias(
            "base_score"
        ),
        score.alias("score"),
        F.pow(10, -score / col("n_tokens")).alias("perplexity"),
    )


def _score_unresolved_bigrams(partial_df: DataFrame, model: ClassModel) -> DataFrame:
    """Return ``row`` and ``score`` for each bigram whose classes the cache could not resolve."""
    bigrams_df = _resolve_pairs(
        partial_df.select("row", inline("steps")), model.joined_classes, "class"
    )
    first, second = np.indices(model.log_steps.shape).reshape(2, -1)
    transition_scores = pa.table(
        {"first": first, "second": second, "score": model.log_steps.ravel()}
    )
    transition_scores = broadcast(
        partial_df.sparkSession.createDataFrame(transition_scores)
    )
    return bigrams_df.join(transition_scores, ["first", "second"]).select(
        "row", "score"
    )


def _sum_of_logs(col_name: str) -> Column:
    """Sum a column as decimals, so the result does not depend on row order."""
    return F.sum(col(col_name).cast("decimal(18, 15)")).cast("double")


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all tokens and per-text offsets. An end token is also the next text's start token."""
    data, offsets = flatten_text_bytes(pc.ascii_lower(texts))
    data = np.insert(data, offsets[1:], 0x20)
    offsets = offsets + np.arange(len(offsets))
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    words_before = np.searchsorted(boundaries[::2], offsets)
    lengths = np.insert(boundaries[1::2] - boundaries[::2], words_before[1:], 0)
    tokens = binary_array(
        data[in_word], lengths_to_offsets(lengths)
    ).dictionary_encode()
    return tokens, words_before + np.arange(len(offsets))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            tokens, _ = _tokenize(batch["text"][row_slice])
            counts = np.bincount(tokens.indices.to_numpy())
            yield pa.record_batch({"word": tokens.dictionary, "count": counts})


def _build_lexicon(vocabulary: DataFrame, config: ClassModelConfig) -> Lexicon:
    sorted_df = vocabulary.orderBy(col("word") != _END_TOKEN, desc("count"), "word")
    top_words = sorted_df.limit(config.cached_words + 1).toArrow()
    if not len(top_words):
        top_words = pa.table({"word": [_END_TOKEN], "count": [0]})
    counts = top_words["count"].to_numpy()
    n_own = 1 + int((counts[1:] >= config.min_count).sum())
    return Lexicon(
        top_words["word"].combine_chunks().cast(pa.binary()),
        counts,
        n_own,
        config.endings,
    )


def _slots(words: pa.Array) -> np.ndarray:
    """Hash each full word to a Bloom filter slot of `_FILTER_BITS` bits."""
    data, offsets = flatten_text_bytes(words)
    byte_positions = concat_ranges(np.zeros(len(words), np.int64), np.diff(offsets))
    mixed = (byte_positions << 8 | data).astype(np.uint64) * _HASH_MULTIPLIER
    prefix_sums = np.append(
        np.uint64(0), np.cumsum((mixed ^ mixed >> 29) * _HASH_MULTIPLIER)
    )
    return (np.diff(prefix_sums[offsets]) >> (64 - _FILTER_BITS)).astype(np.int64)


def _mark_overflow_words(
    lexicon: Lexicon, vocabulary: DataFrame, config: ClassModelConfig
) -> tuple[Lexicon, DataFrame]:
    """Add a Bloom filter of uncached frequent words, and return each ``word`` and ``symbol``."""
    frequent_df = vocabulary.filter(
        (col("count") >= config.min_count) & (col("word") != _END_TOKEN)
    )
    n_overflow = frequent_df.count() + 1 - lexicon.n_own
    if not n_overflow:
        return lexicon, frequent_df.select(
            "word", lit(0).cast("long").alias("symbol")
        ).limit(0)
    ranked_df = with_row_number(
        frequent_df, [], [desc("count"), "word"], "symbol"
    ).select("word", "symbol")
    overflow_df = materialize_as_table(ranked_df.filter(col("symbol") >= lexicon.n_own))

    slot_udf = text_udf(lambda words: pa.array(_slots(words)), "long")
    grouped_slots = overflow_df.select(slot_udf(col("word")).alias("slot")).groupBy(
        expr("slot div 64")
    )
    indices, bitmasks = (
        grouped_slots.agg(expr("bit_or(shiftleft(1L, int(slot % 64)))"))
        .toArrow()
        .columns
    )
    bitset = np.zeros(1 << (_FILTER_BITS - 6), np.int64)
    bitset[indices.to_numpy()] = bitmasks.to_numpy()
    return replace(lexicon, n_joined=n_overflow, joined_bits=bitset), overflow_df


def _find_unresolved_pairs(
    tokens: pa.DictionaryArray, values: np.ndarray, lexicon: Lexicon
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Find the bigrams that may contain an overflow word.

    Returns a mask of the tokens that end one, and the bigrams as `_UNRESOLVED_PAIR_SCHEMA` rows.
    """
    word_ids = tokens.indices.to_numpy()
    needs_lookup = lexicon.may_be_joined(tokens.dictionary)[word_ids]
    is_unresolved = needs_lookup | np.roll(needs_lookup, 1)
    ends, fields = np.flatnonzero(is_unresolved), {}
    for side, positions in (("first", ends - 1), ("second", ends)):
        fields[side] = values[positions]
        fields[f"{side}_word"] = tokens.dictionary.take(
            pa.array(word_ids[positions], mask=~needs_lookup[positions])
        )
    return is_unresolved, pa.record_batch(fields)


def _resolve_pairs(
    pairs_df: DataFrame, word_lookup: Dimension, value_col: str
) -> DataFrame:
    """Set each side of an unresolved pair to its word's ``value_col``, if the lookup matches."""
    resolved_df = pairs_df
    for side in ("first", "second"):
        join_key = f"{side}_word"
        resolved_df = word_lookup.renamed(word=join_key).join_to(
            resolved_df, [join_key], "left", skewed_like=pairs_df
        )
        resolved_df = resolved_df.withColumn(side, coalesce(value_col, side)).drop(
            value_col
        )
    return resolved_df.drop("first_word", "second_word")


def _count_bigrams(
    texts_df: DataFrame, lexicon: Lexicon, overflow_df: DataFrame, n_shards: int
) -> DataFrame:
    """Count bigrams as `BLOCK_SCHEMA` rows. Those with possible overflow words need a second scan."""

    def iter_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                tokens, _ = _tokenize(batch["text"][row_slice])
                symbols = lexicon.numbers(tokens.dictionary)[tokens.indices.to_numpy()]
                yield symbols, *_find_unresolved_pairs(tokens, symbols, lexicon)

    def count_cached(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for symbols, is_unresolved, _ in iter_symbols(batches):
            yield count_pairs(
                np.roll(symbols, 1)[~is_unresolved], symbols[~is_unresolved], n_shards
            )

    def count_overflow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            yield count_pairs(
                batch["first"].to_numpy(), batch["second"].to_numpy(), n_shards
            )

    cached_counts_df = texts_df.mapInArrow(
        lambda batches: block_rows(count_cached(batches), n_shards), BLOCK_SCHEMA
    )
    if not lexicon.n_joined:
        return cached_counts_df
    pairs_df = texts_df.mapInArrow(
        lambda batches: (pairs for *_, pairs in iter_symbols(batches)),
        _UNRESOLVED_PAIR_SCHEMA,
    )
    pairs_df = _resolve_pairs(
        materialize_as_table(pairs_df), Dimension(overflow_df, stored=True), "symbol"
    )
    overflow_counts_df = pairs_df.mapInArrow(
        lambda batches: block_rows(count_overflow(batches), n_shards), BLOCK_SCHEMA
    )
    return cached_counts_df.union(overflow_counts_df)


def _count_types_per_class(
    vocabulary: DataFrame,
    lexicon: Lexicon,
    classes: np.ndarray,
    overflow_classes: Dimension,
    n_classes: int,
) -> np.ndarray:
    class_udf = text_udf(
        lambda words: pa.array(classes[lexicon.symbols(words)]), "long"
    )
    words_df = overflow_classes.join_to(vocabulary, ["word"], "left")
    words_df = words_df.withColumn("class", coalesce("class", class_udf(col("word"))))
    type_counts = np.zeros(n_classes)
    for word_class, count in words_df.groupBy("class").count().collect():
        type_counts[word_class] = count
    return type_counts
