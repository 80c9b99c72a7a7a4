"""Score texts for toxicity by matching their clauses against a weighted grammar.

``lexicon`` maps words to symbol classes, and the composed transducer from ``transducers`` assigns each clause a
weight. A logistic regression, fitted on the same labels as the lexicon, converts clause weights to a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallyhouse.llm.cluster import materialize_and_clean_shuffle
from tallyhouse.llm.jaccard import SHINGLE_WORDS, compute_shingle_hashes
from tallyhouse.llm.lexicon import (
    ADVERB_ENDING,
    SEED_PHRASES,
    STEM_LENGTHS,
    WORD_PATTERN,
    get_candidate_entries,
    folded,
    learn_lexicon,
    names_in,
    seed_lexicon,
)
from tallyhouse.llm.logistic import fit_logistic, sigmoid
from tallyhouse.llm.rows import select_id_and_text, sample_labelled_rows
from tallyhouse.llm.texts import decode_texts, text_udf
from tallyhouse.llm.transducers import HARMFUL_SYMBOLS, Grammar, Symbol, clause_machine
from tallyhouse.sources.scratch import release_materialized

THRESHOLD = 0.5
# Maximum number of labelled texts used for training.
MAX_EXAMPLES = 20_000
# Prior coefficients for the features from ``terms``, chosen so that one plain insult just reaches the threshold.
CALIBRATION_PRIOR = (-4.0, 2.0, 3.0, 0.0)
CALIBRATION_PENALTY = 0.3
# Harmful lexicon entries are split across multiple regexes when there are too many for one.
MAX_ENTRIES_PER_PATTERN = 1_000

_CLAUSE_DELIMITERS = ",;:().!?"
_PHRASES = "|".join(phrase for phrases in SEED_PHRASES.values() for phrase in phrases)
_TOKEN = re.compile(rf"(?:{_PHRASES})\b|{WORD_PATTERN.pattern}|[{_CLAUSE_DELIMITERS}]")
# A quotation must open and close on the same line. It may contain several sentences and is part of the enclosing one.
_QUOTED = '"[^"\n]*"|“[^“”\n]*”|„[^„“\n]*“|«[^«»\n]*»'
_QUOTATION = re.compile(f"({_QUOTED})")
_SENTENCE = re.compile(f'(?:[^.!?\n"“„«]+|{_QUOTED}|["“„«])++')


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier with a lexicon, grammar and logistic coefficients. Defaults work untrained for English."""

    lexicon: Mapping[str, Symbol] = field(default_factory=seed_lexicon)
    grammar: Grammar = Grammar()
    curve: tuple[float, ...] = CALIBRATION_PRIOR

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that each full text is toxic. Null, empty and unmatched texts score lowest."""
        return text_udf(
            spark,
            lambda texts: pa.array(sigmoid(self.terms(texts) @ self.curve)),
            "double",
        )(text)

    def clauses(self, text: str) -> Iterator[tuple[str, float]]:
        """Yield ``(sentence, weight)`` for every matched clause."""
        for sentence in _SENTENCE.findall(text):
            yield from (
                (sentence, weight) for weight in self._weights(sentence) if weight
            )

    def terms(self, texts: pa.Array) -> np.ndarray:
        """Build the feature matrix: intercept, match indicator, log total clause weight and log length if matched.

        Length is included because long texts are more likely to contain a harmless word that matches a lexicon entry.
        A recurring ambiguous word is usually the text's topic, as in a manual on garbage collection, so sentences
        weighted below an insult are deduplicated within each text by their harmful words and weight.
        """
        decoded = decode_texts(texts)
        sentences = [
            (row, candidate)
            for row in self._suspects(decoded)
            for candidate in _SENTENCE.findall(decoded[row])
        ]
        weights = np.zeros(len(decoded))
        lengths = np.array(list(map(len, decoded)))
        weak_matches = set()
        for row, sentence in map(
            sentences.__getitem__,
            self._suspects([candidate for _, candidate in sentences]),
        ):
            if 0 < (weight := sum(self._weights(sentence))) < self.grammar.insult:
                weak_matches.add((row, weight, self._harmful_words(sentence)))
            else:
                weights[row] += weight
        for row, weight, _ in sorted(weak_matches):
            weights[row] += weight
        features = (
            np.minimum(weights, 1),
            np.log1p(weights),
            np.log1p(lengths / 1000) * (weights > 0),
        )
        return np.column_stack([np.ones(len(decoded)), *features])

    @cached_property
    def _triggers(self) -> list[str]:
        harmful_entries = sorted(
            entry for entry, symbol in self.lexicon.items() if symbol in HARMFUL_SYMBOLS
        )
        patterns = [
            (
                re.escape(entry[:-1])
                if entry.endswith("*")
                else f"{re.escape(entry)}(?:$|[^a-z])"
            )
            for entry in harmful_entries
        ]
        batches = (
            patterns[i : i + MAX_ENTRIES_PER_PATTERN]
            for i in range(0, len(patterns), MAX_ENTRIES_PER_PATTERN)
        )
        return [f"(?:^|[^a-z])(?:{'|'.join(batch)})" for batch in batches]

    def _suspects(self, texts: list[str]) -> list[int]:
        """Return the indices of texts that may contain a harmful word. The transducer gives all others zero weight."""
        normalized = pa.array(list(map(folded, texts)), pa.large_string())
        is_candidate = np.zeros(len(texts), bool)
        for pattern in self._triggers:
            is_candidate |= pc.match_substring_regex(normalized, pattern).to_numpy(
                zero_copy_only=False
            )
        return np.flatnonzero(is_candidate).tolist()

    def _harmful_words(self, sentence: str) -> tuple[str, ...]:
        return tuple(
            sorted(
                {
                    word
                    for word in WORD_PATTERN.findall(folded(sentence))
                    if self._symbol(word, False) in HARMFUL_SYMBOLS
                }
            )
        )

    def _weights(self, sentence: str) -> Iterator[float]:
        return clause_machine(self.grammar).clause_weights(self._symbols(sentence))

    def _symbols(self, sentence: str) -> Iterator[Symbol]:
        """Yield a sentence's symbols. Unpaired quotation marks are ignored so that they cannot mask abuse."""
        names = names_in(sentence)
        for index, part in enumerate(_QUOTATION.split(folded(sentence))):
            if index:
                yield Symbol.QUOTE
            for token in _TOKEN.findall(part):
                head, apostrophe, tail = token.partition("'")
                for word in (
                    [head, apostrophe + tail]
                    if apostrophe and token not in self.lexicon
                    else [token]
                ):
                    yield self._symbol(word, word in names)

    def _symbol(self, token: str, is_name: bool) -> Symbol:
        if token in _CLAUSE_DELIMITERS:
            return Symbol.BREAK
        entries = (
            get_candidate_entries(token)
            if token[: STEM_LENGTHS[0]] in self._stem_starts
            else [token]
        )
        default_symbol = (
            Symbol.NAME
            if is_name
            else Symbol.LINK if token.endswith(ADVERB_ENDING) else Symbol.OTHER
        )
        return next(filter(None, map(self.lexicon.get, entries)), default_symbol)

    @cached_property
    def _stem_starts(self) -> set[str]:
        return {
            entry[: STEM_LENGTHS[0]] for entry in self.lexicon if entry.endswith("*")
        }


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    initial_model: ToxicityModel | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Extend a model's lexicon and fit its coefficients on at most ``max_examples`` labelled documents.

    ``labels`` has an id column followed by a label column (1 for toxic, 0 otherwise). Null labels and blank texts
    are ignored, and exact and near-duplicates are approximately deduplicated by MinHash. If there are no labels,
    the initial model is returned unchanged.
    """
    spark = docs.sparkSession
    initial_model = initial_model or ToxicityModel()
    sample = sample_labelled_rows(
        select_id_and_text(docs, id_column, text), labels, max_examples
    )
    # Filtering on the hash instead would make Spark compute it twice, in two Python workers per core.
    sample = sample.filter(col("text").rlike(r"\S"))
    sample = sample.withColumn(
        "min_hash", text_udf(spark, _compute_min_hashes, "long")("text")
    )
    example = struct((col("label") == 1).alias("toxic"), "text")
    examples = materialize_and_clean_shuffle(
        sample.groupBy("min_hash").agg(F.max(example).alias("one")).select("one.*")
    )

    model = replace(
        initial_model, lexicon=learn_lexicon(examples, initial_model.lexicon)
    )
    features_udf = text_udf(
        spark,
        lambda texts: pa.array(list(model.terms(texts)), pa.list_(pa.float64())),
        "array<double>",
    )
    training_data = examples.select(
        "toxic", features_udf("text").alias("terms")
    ).toArrow()
    release_materialized(examples)
    features = np.array(training_data["terms"].to_pylist()).reshape(
        -1, len(CALIBRATION_PRIOR)
    )
    coefficients = fit_logistic(
        features,
        training_data["toxic"].to_numpy().astype(float),
        CALIBRATION_PENALTY,
        np.array(initial_model.curve),
    )
    return replace(model, curve=tuple(coefficients.tolist()))


def with_toxicity_score(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text: str = "text",
    output: str = "toxicity",
) -> DataFrame:
    """Add a toxicity score computed from each row's full, untruncated text. Null and empty texts score lowest.

    Duplicate rows get the same score, and empty input gives an empty result. An existing ``output`` column is
    replaced; all other columns are preserved.
    """
    return docs.withColumn(output, model.score(docs.sparkSession, docs[text]))


def drop_toxic_rows(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(model.score(docs.sparkSession, docs[text]) < threshold)


def _compute_min_hashes(texts: pa.Array) -> pa.Array:
    hashes, offsets = compute_shingle_hashes(texts, SHINGLE_WORDS)
    return pa.array(hashes[offsets[:-1]].view(np.int64))
