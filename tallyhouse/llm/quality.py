"""Rank texts by quality with a Bradley-Terry model and filter them at a corpus-wide quantile.

The model is trained on preference pairs: the probability that one text is preferred is the sigmoid of the score
difference, and scores are linear in the text features. Scores are only defined up to an additive constant, so the
rejection cutoff is a quantile of the corpus's scores rather than an absolute value.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    sort_segments,
    segment_sums,
)
from tallyhouse.llm.cluster import materialize_and_clean_shuffle
from tallyhouse.llm.logistic import fit_logistic
from tallyhouse.llm.rows import select_id_and_text
from tallyhouse.llm.texts import WordIndex, text_udf, hash_windows

# Scores are rescaled so that the quantile cutoff maps to this value.
THRESHOLD = 0.7
# Limits on the number of training pairs, and on the labels per class used to build them.
MAX_PAIRS = 40_000
MAX_LABELS = 10_000
PAIRS_PER_LABEL = 4
L2_PENALTY = 1.0
# Quantiles come from a score histogram with this many bins per unit; out-of-range scores go in the end bins.
BINS_PER_UNIT, MAX_SCORE = 64, 256

# Character classes whose relative frequencies in a text are used as features.
CHARACTER_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "sentence_marks": ".?",
    "commas": ",;:",
    "exclamations": "!",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": "\n",
}
FEATURES = (
    *CHARACTER_CLASSES,
    "repeated_words",
    "commonest_word",
    "repeated_phrases",
    "short_words",
    "long_words",
    "words_without_letters",
    "word_length",
    "log_words",
    "empty",
)


@dataclass(frozen=True)
class RankingModel:
    """Linear model over the features and their square roots, which let the first few occurrences weigh more."""

    weights: tuple[float, ...]

    def raw_score(self, features: Column) -> Column:
        sqrt_terms = [sqrt(features[i]) for i in range(len(FEATURES))]
        terms = [
            *(features[i].cast("double") for i in range(len(FEATURES))),
            *sqrt_terms,
        ]
        return sum(
            (term * weight for term, weight in zip(terms, self.weights)), lit(0.0)
        )


def extract_quality_features(
    docs: DataFrame, *, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return each row's ``id`` and ``features``, materialized so texts are read once. Texts are never truncated."""

    def featurize(texts: pa.Array) -> pa.Array:
        return to_list_array(
            compute_text_features(texts).astype(np.float32).ravel(),
            np.arange(len(texts) + 1) * len(FEATURES),
        )

    features_col = text_udf(docs.sparkSession, featurize, "array<float>")("text").alias(
        "features"
    )
    return materialize_and_clean_shuffle(
        select_id_and_text(docs, id_column, text).select("id", features_col)
    )


def build_preference_pairs(
    labels: DataFrame, max_labels: int = MAX_LABELS
) -> DataFrame:
    """Build (``better``, ``worse``) id pairs from ``labels``, whose columns are an id and a label (1 good, 0 bad).

    Samples up to ``max_labels`` ids per class and pairs each cyclically with a few ids of the other class.
    """
    labels_by_id = (
        labels.toDF("id", "label")
        .dropna()
        .groupBy("id")
        .agg((F.max("label") == 1).alias("good"))
    )
    sort_keys = xxhash64("id"), col("id")
    ids_by_class = [
        labels_by_id.filter(class_filter)
        .orderBy(*sort_keys)
        .limit(max_labels)
        .toArrow()["id"]
        .to_numpy()
        for class_filter in (col("good"), ~col("good"))
    ]
    indices = np.arange(
        max(map(len, ids_by_class)) if min(map(len, ids_by_class)) else 0
    )
    better = ids_by_class[0].take(np.tile(indices, PAIRS_PER_LABEL), mode="wrap")
    worse = ids_by_class[1].take(
        np.add.outer(np.arange(PAIRS_PER_LABEL), indices).ravel(), mode="wrap"
    )
    pairs = pa.table(
        {"better": pa.array(better, pa.int64()), "worse": pa.array(worse, pa.int64())}
    )
    return labels.sparkSession.createDataFrame(pairs)


def train_ranking_model(
    features: DataFrame, pairs: DataFrame, max_pairs: int = MAX_PAIRS
) -> RankingModel:
    """Fit the model on a hash-based sample of at most ``max_pairs`` distinct (better, worse) id pairs.

    Self-pairs and pairs with a null or unknown id are ignored. With no pairs, all texts get the same score.
    """
    pairs = (
        pairs.toDF("better", "worse").filter(col("better") != col("worse")).distinct()
    )
    sample = (
        pairs.orderBy(xxhash64("better", "worse"), "better", "worse")
        .limit(max_pairs)
        .toArrow()
    )
    sample_ids = pa.table(
        {
            "id": pa.chunked_array(
                sample["better"].chunks + sample["worse"].chunks, sample.schema[0].type
            )
        }
    )
    matched_df = features.join(
        broadcast(features.sparkSession.createDataFrame(sample_ids)), "id", "left_semi"
    )
    feature_table = (
        matched_df.groupBy("id").agg(F.min("features").alias("features")).toArrow()
    )

    values = (
        feature_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
        .astype(float)
    )
    terms = np.hstack([values, np.sqrt(values)])
    row_by_id = {
        doc_id: row for row, doc_id in enumerate(feature_table["id"].to_pylist())
    }
    row_indices = np.array(
        [
            [row_by_id.get(doc_id, -1) for doc_id in column.to_pylist()]
            for column in sample.columns
        ],
        np.int64,
    )
    better, worse = row_indices[:, (row_indices >= 0).all(axis=0)]
    differences = terms[better] - terms[worse]
    scales = np.sqrt((differences**2).sum(axis=0) / max(len(differences), 1)) + 0.01
    weights = (
        fit_logistic(differences / scales, np.ones(len(differences)), L2_PENALTY)
        / scales
    )
    return RankingModel(tuple(weights.tolist()))


def score_quality(
    features: DataFrame,
    model: RankingModel,
    *,
    reject_share: float | None = None,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Return ``id``, a ``score`` from 0 to 1 and a ``kept`` flag for each row of ``extract_quality_features``.

    Texts below the ``reject_share`` quantile of all scores are rejected; the rest score at least ``THRESHOLD``.
    If ``reject_share`` is omitted, the quantile that misclassifies the fewest ``labels`` is used; if both are
    omitted, all texts are kept. Ties, such as duplicate rows, are never split: a tie spanning the quantile is kept.
    Null texts are scored as empty strings, and empty input produces an empty result.
    """
    scored_df = features.select("id", model.raw_score(col("features")).alias("raw"))
    clipped_score = least(greatest("raw", lit(-MAX_SCORE)), lit(MAX_SCORE))
    scored_df = scored_df.withColumn("bin", floor(clipped_score * BINS_PER_UNIT))
    histogram = _compute_score_histogram(scored_df)
    if reject_share is None:
        reject_share = (
            _fit_reject_fraction(scored_df, labels, histogram)
            if labels is not None
            else 0.0
        )
    cutoff = _find_quantile_threshold(histogram, reject_share)
    score = 1 / (1 + exp(cutoff - col("raw")) * ((1 - THRESHOLD) / THRESHOLD))
    is_kept = clipped_score >= cutoff
    final_score = when(is_kept, greatest(score, lit(THRESHOLD))).otherwise(
        least(score, lit(THRESHOLD - 1e-12))
    )
    return scored_df.select("id", final_score.alias("score"), is_kept.alias("kept"))


def compute_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Most are normalized by byte or word count to remove length effects."""
    words = WordIndex(texts)
    byte_counts = np.maximum(np.diff(words.text_offsets) - 1, 1)
    word_counts = np.maximum(words.counts, 1)

    def build_byte_mask(characters: bytes) -> np.ndarray:
        return np.frombuffer(
            words.data.translate(bytes(byte in characters for byte in range(256))), bool
        )

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return segment_sums(values, words.firsts) / word_counts

    features = {
        name: segment_sums(build_byte_mask(chars.encode()), words.text_offsets)
        for name, chars in CHARACTER_CLASSES.items()
    }
    features["line_breaks"] -= 1
    features = {name: count / byte_counts for name, count in features.items()}

    trigram_starts, trigram_offsets = words.windows(3)
    is_new_trigram = sort_segments(
        hash_windows(words.hashes, 3)[trigram_starts], trigram_offsets
    )
    is_new_word = sort_segments(words.hashes.copy(), words.firsts)
    repeats = np.diff(np.flatnonzero(is_new_word), append=len(is_new_word)) - 1
    max_repeats = np.zeros(len(texts))
    has_words = words.counts > 0
    max_repeats[has_words] = np.maximum.reduceat(
        repeats,
        lengths_to_offsets(segment_sums(is_new_word, words.firsts))[:-1][has_words],
    )
    word_lengths = words.ends - words.starts
    is_letter = build_byte_mask(string.ascii_letters.encode() + bytes(range(128, 256)))
    features |= {
        "repeated_words": average_over_words(~is_new_word),
        "commonest_word": max_repeats / word_counts,
        "repeated_phrases": segment_sums(~is_new_trigram, trigram_offsets)
        / word_counts,
        "short_words": average_over_words(word_lengths <= 3),
        "long_words": average_over_words(word_lengths > 24),
        "words_without_letters": average_over_words(
            ~np.logical_or.reduceat(is_letter, words.starts)
        ),
        "word_length": np.log1p(average_over_words(word_lengths)),
        "log_words": np.log1p(words.counts) / 10,
        "empty": ~has_words,
    }
    return np.column_stack([features[name] for name in FEATURES])


def _compute_score_histogram(scored_df: DataFrame) -> np.ndarray:
    """Return the row count of each score bin, starting from the lowest possible bin."""
    histogram = np.zeros(2 * MAX_SCORE * BINS_PER_UNIT + 1, np.int64)
    bins, counts = scored_df.groupBy("bin").count().toArrow().columns
    histogram[bins.to_numpy() + MAX_SCORE * BINS_PER_UNIT] = counts.to_numpy()
    return histogram


def _fit_reject_fraction(
    scored_df: DataFrame, labels: DataFrame, histogram: np.ndarray
) -> float:
    """Return the fraction of texts below the cutoff that misclassifies the fewest labels (the median one on ties)."""
    labels_by_id = (
        labels.toDF("id", "label")
        .dropna()
        .groupBy("id")
        .agg((F.max("label") == 1).alias("good"))
    )
    labelled_df = scored_df.join(labels_by_id, "id")
    good_counts = _compute_score_histogram(labelled_df.filter("good"))
    bad_counts = _compute_score_histogram(labelled_df.filter(~col("good")))
    if not good_counts.any() or not bad_counts.any():
        return 0.0
    errors = lengths_to_offsets(good_counts) - lengths_to_offsets(bad_counts)
    best_edges = np.flatnonzero(errors == errors.min())
    return (
        lengths_to_offsets(histogram)[best_edges[len(best_edges) // 2]]
        / histogram.sum()
    )


def _find_quantile_threshold(histogram: np.ndarray, fraction: float) -> float:
    """Return the highest cutoff with at most ``fraction`` of the scores below it, centered in any gap between scores."""
    if not 0 <= fraction <= 1:
        raise ValueError("a share lies between 0 and 1")
    cumulative = lengths_to_offsets(histogram)
    num_rejected = cumulative[
        cumulative <= math.floor(fraction * cumulative[-1] + 1e-6)
    ][-1]
    edges = np.flatnonzero(cumulative == num_rejected)
    cutoff_edge = (
        edges[-1]
        if num_rejected == 0
        else edges[0] if num_rejected == cumulative[-1] else edges[len(edges) // 2]
    )
    return float(cutoff_edge / BINS_PER_UNIT - MAX_SCORE)
