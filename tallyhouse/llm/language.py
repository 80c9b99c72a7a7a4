"""Identify the language of texts by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all distinct texts. The weights are fitted on a bounded sample with
FTRL-Proximal (McMahan et al., 2013), whose elastic-net penalty leaves most of them at exactly zero. Probabilities
are then calibrated by temperature scaling on a held-out part of the sample (Guo et al., 2017).
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    isnotnull,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    mark_run_starts,
    lengths_to_offsets,
    lengths_to_parent_indices,
    pack_binary,
    to_struct_array,
    unpack,
)
from tallyhouse.llm.cluster import ship_library
from tallyhouse.llm.rows import deduplicate_rows
from tallyhouse.llm.texts import chunks, decode_texts, text_udf

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
# N-grams are hashed to this many bits. The remaining bits of the 32-bit key hold the row index within the chunk.
BUCKET_BITS = 18
# Long texts are processed in segments of this many characters.
SEGMENT_CHARACTERS = 1 << 20
# Maximum sample size for fitting the weights and the temperature, split evenly across languages.
MAX_EXAMPLES = 4_000
CALIBRATION_FRACTION = 0.2

_PREDICTION_SCHEMA = "struct<lang: string, score: double>"
_NON_LETTER_BYTES = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters
)
_NON_LETTER_TO_SPACE = bytes.maketrans(_NON_LETTER_BYTES, b" " * len(_NON_LETTER_BYTES))
# 32-bit golden ratio constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_NUM_BUCKETS = 1 << BUCKET_BITS


@dataclass(frozen=True)
class FtrlParams:
    """FTRL-Proximal hyperparameters.

    The per-weight learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3

    def fit(
        self,
        rows: list[tuple[np.ndarray, np.ndarray]],
        labels: np.ndarray,
        shape: tuple[int, int],
    ) -> np.ndarray:
        """Fit a feature-by-class weight matrix on sparse rows of (feature indices, values).

        ``z`` and ``n`` follow the paper's notation: the accumulated adjusted gradients and squared gradients.
        """
        z = np.zeros(shape, np.float32)
        n = np.zeros(shape, np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for row_idx in rng.permutation(len(rows)).tolist():
                features, values = rows[row_idx]
                active_z, active_n = z[features], n[features]
                weights = self._weights(active_z, active_n)
                errors = softmax(values @ weights)
                errors[labels[row_idx]] -= 1
                gradient = np.outer(values, errors)
                updated_n = active_n + gradient**2
                z[features] = (
                    active_z
                    + gradient
                    - (np.sqrt(updated_n) - np.sqrt(active_n)) / self.alpha * weights
                )
                n[features] = updated_n
        return self._weights(z, n)

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier whose size is bounded by the number of buckets times the number of languages."""

    languages: tuple[str, ...]
    idf: np.ndarray
    # The buckets with at least one nonzero weight, and their per-language weights.
    buckets: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, texts: pa.Array) -> pa.Array:
        if not self.languages:
            return to_struct_array(
                lang=pa.repeat(UNDETERMINED, len(texts)), score=np.zeros(len(texts))
            )
        probs = softmax(self.logits(*count_ngrams(texts)) / self.temperature)
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        top_lang = pa.array(self.languages).take(probs.argmax(axis=1))
        return to_struct_array(
            lang=pc.if_else(has_letter, top_lang, UNDETERMINED),
            score=pc.if_else(has_letter, probs.max(axis=1), 0.0),
        )

    def logits(
        self, offsets: np.ndarray, buckets: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        values = tf_idf(offsets, buckets, counts, self.idf)
        feature_ids = np.full(_NUM_BUCKETS, -1, np.int32)
        feature_ids[self.buckets] = np.arange(len(self.buckets))
        feature_ids = feature_ids[buckets]
        in_model = feature_ids >= 0
        rows, feature_ids, values = (
            lengths_to_parent_indices(np.diff(offsets))[in_model],
            feature_ids[in_model],
            values[in_model],
        )
        return np.column_stack(
            [
                np.bincount(rows, lang_weights[feature_ids] * values, len(offsets) - 1)
                for lang_weights in self.weights.T
            ]
        )


def train_language_model(
    docs: DataFrame,
    *,
    text: str = "text",
    lang: str = "lang",
    max_examples: int = MAX_EXAMPLES,
    ftrl: FtrlParams = FtrlParams(),
) -> LanguageModel:
    """Train a language classifier on the rows that have a language label and at least one letter.

    Rows are deduplicated first, so duplicates do not affect the model. If no rows qualify, the model predicts
    ``und`` for every text.
    """
    ship_library(docs.sparkSession)
    labelled_df = docs.select(
        docs[text].alias("text"), docs[lang].cast("string").alias("lang")
    )
    labelled_df = deduplicate_rows(
        labelled_df.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    )
    sizes = dict(sorted(map(tuple, labelled_df.groupBy("lang").count().collect())))
    doc_frequencies = np.zeros(_NUM_BUCKETS)
    partial_counts_df = labelled_df.select("text").mapInArrow(
        _count_document_frequencies, "bucket long, texts long"
    )
    buckets, doc_counts = (
        partial_counts_df.groupBy("bucket").sum("texts").toArrow().columns
    )
    doc_frequencies[buckets.to_numpy()] = doc_counts.to_numpy()
    idf = (1 + np.log((1 + sum(sizes.values())) / (1 + doc_frequencies))).astype(
        np.float32
    )
    if not sizes:
        return LanguageModel((), idf, np.zeros(0, np.int64), np.zeros((0, 0)))

    sample = _sample_by_language(labelled_df, sizes, max_examples)
    labels = pc.index_in(sample["lang"], pa.array(list(sizes))).to_numpy()
    (buckets, offsets), (counts, _) = unpack(sample["buckets"], np.uint32), unpack(
        sample["counts"], np.uint32
    )
    unique_buckets, feature_ids = np.unique(buckets, return_inverse=True)
    rows = list(
        zip(
            *(
                np.split(flat, offsets[1:-1])
                for flat in (feature_ids, tf_idf(offsets, buckets, counts, idf))
            )
        )
    )
    is_holdout = np.zeros(len(rows), bool)
    for label in range(len(sizes)):
        label_indices = np.flatnonzero(labels == label)
        is_holdout[label_indices[: int(len(label_indices) * CALIBRATION_FRACTION)]] = (
            True
        )

    weights = ftrl.fit(
        [rows[i] for i in np.flatnonzero(~is_holdout)],
        labels[~is_holdout],
        (len(unique_buckets), len(sizes)),
    )
    logits = np.array(
        [rows[i][1] @ weights[rows[i][0]] for i in np.flatnonzero(is_holdout)]
    )
    nonzero = weights.any(axis=1)
    return LanguageModel(
        tuple(sizes),
        idf,
        unique_buckets[nonzero],
        weights[nonzero],
        fit_temperature(logits, labels[is_holdout]),
    )


def with_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    output: str = "language",
) -> DataFrame:
    """Add a struct column with each text's most likely ``lang`` and its calibrated probability, ``score``.

    Null texts and texts without letters get ``und`` with score 0. Ties go to the language that sorts first.
    Long texts are processed in segments and never truncated. Duplicate rows get the same prediction, and empty
    input gives an empty result. Other columns are preserved, except that an existing ``output`` column is replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predict_udf = text_udf(
        docs.sparkSession,
        lambda texts: broadcast_model.value.predict(texts),
        _PREDICTION_SCHEMA,
    )
    return docs.withColumn(output, predict_udf(docs[text]))


def count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each text's hashed character n-grams and return (offsets, buckets, counts) in CSR layout.

    Texts are lowercased and padded with spaces at both ends. ASCII non-letters are replaced with spaces.
    """
    padding = " " * (MAX_NGRAM_LENGTH - 1)
    padded_texts = [f" {text.lower()}{padding}" for text in decode_texts(texts)]
    concatenated = (
        ("".join(padded_texts) + padding)
        .encode()
        .translate(_NON_LETTER_TO_SPACE)
        .decode()
    )
    text_offsets = lengths_to_offsets(np.array(list(map(len, padded_texts)), np.int64))
    row_bits = np.arange(len(texts), dtype=np.uint32) << np.uint32(BUCKET_BITS)

    segment_counts = [(row_bits[:0], np.zeros(0, np.int64))]
    for start in range(0, text_offsets[-1], SEGMENT_CHARACTERS):
        end = min(start + SEGMENT_CHARACTERS, text_offsets[-1])
        code_points = np.frombuffer(
            concatenated[start : end + len(padding)].encode("utf-32-le"), np.uint32
        )
        rows = np.repeat(row_bits, np.diff(np.clip(text_offsets, start, end)))
        # Skip n-grams that start in a text's trailing padding, since they would extend into the next text.
        is_valid = np.ones(end - start, bool)
        for distance in range(1, MAX_NGRAM_LENGTH):
            pad_positions = text_offsets[1:] - distance
            is_valid[
                pad_positions[(pad_positions >= start) & (pad_positions < end)] - start
            ] = False
        hashes = np.zeros(end - start, np.uint32)
        keys = []
        for step in range(MAX_NGRAM_LENGTH):
            hashes = (
                hashes
                ^ hashes >> np.uint32(15)
                ^ code_points[step : step + end - start]
            ) * _HASH_MULTIPLIER
            keys.append((rows | hashes >> np.uint32(32 - BUCKET_BITS))[is_valid])
        segment_counts.append(np.unique(np.concatenate(keys), return_counts=True))

    keys, counts = map(np.concatenate, zip(*segment_counts))
    if len(segment_counts) > 2:
        order = np.argsort(keys, kind="stable")
        run_starts = np.flatnonzero(mark_run_starts(keys[order]))
        keys = keys[order][run_starts]
        counts = np.add.reduceat(counts[order], run_starts)
    offsets = np.append(np.searchsorted(keys, row_bits), len(keys))
    return offsets, keys & np.uint32(_NUM_BUCKETS - 1), counts.astype(np.uint32)


def tf_idf(
    offsets: np.ndarray, buckets: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Return sublinear term frequencies multiplied by ``idf``, L2-normalized per text."""
    values = (1 + np.log(counts, dtype=np.float32)) * idf[buckets]
    rows = lengths_to_parent_indices(np.diff(offsets))
    return values / np.sqrt(np.bincount(rows, values**2)).astype(np.float32)[rows]


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss.

    Labels are smoothed as if one were wrong. Otherwise, perfect predictions would drive the temperature to zero.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - smoothing) + smoothing / logits.shape[1]
    )
    temperatures = np.geomspace(1 / 32, 32, 201)
    losses = [
        -np.sum(targets * np.log(softmax(logits.astype(float) / t) + 1e-300))
        for t in temperatures
    ]
    return float(temperatures[np.argmin(losses)])


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(_NUM_BUCKETS, np.int64)
    for batch in batches:
        for chunk in chunks(batch["text"]):
            totals += np.bincount(
                count_ngrams(batch["text"][chunk])[1], minlength=_NUM_BUCKETS
            )
    yield pa.record_batch(
        {"bucket": np.flatnonzero(totals), "texts": totals[totals > 0]}
    )


def _sample_by_language(
    labelled_df: DataFrame, sizes: dict[str, int], max_examples: int
) -> pa.Table:
    """Return the n-gram counts of a hash-based sample, stratified by language.

    Each language contributes about the same number of texts. Rare languages contribute all of theirs.
    """

    def pack_ngram_counts(texts: pa.Array) -> pa.Array:
        offsets, buckets, counts = count_ngrams(texts)
        return to_struct_array(
            buckets=pack_binary(buckets, offsets), counts=pack_binary(counts, offsets)
        )

    lang_size = create_map(*[lit(item) for pair in sizes.items() for item in pair])[
        col("lang")
    ]
    hashed_df = labelled_df.withColumn(
        "draw", shiftrightunsigned(xxhash64("text"), 1) / 2.0**63 * lang_size
    )
    sampled_df = hashed_df.filter(col("draw") < max_examples / len(sizes))
    counts = text_udf(
        labelled_df.sparkSession,
        pack_ngram_counts,
        "struct<buckets: binary, counts: binary>",
    )("text")
    ngrams_df = sampled_df.select("draw", "lang", counts.alias("ngrams")).select(
        "draw", "lang", "ngrams.*"
    )
    return ngrams_df.orderBy("draw", "lang").limit(max_examples).toArrow()
