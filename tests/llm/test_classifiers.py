"""Tests for the language and quality classifiers: dense reference implementations, small inputs and edge cases."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import language, quality
from tallyhouse.llm.language import (
    FtrlParams,
    fit_temperature,
    count_ngrams,
    softmax,
    train_language_model,
    with_language,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    LABEL_SCHEMA,
    EDGE_CASE_TEXTS,
    random_gibberish,
    documents,
    with_conflicting_columns,
)
from tests.snapshots import make_df


def test_ngram_counts_are_independent_of_batch_and_segment_size(monkeypatch):
    texts = ["abab ab", None, "Éa", "", "ba" * 40]

    def get_bucket_counts(batch: list) -> list[dict]:
        offsets, buckets, counts = count_ngrams(pa.array(batch, pa.string()))
        return [
            dict(zip(buckets[start:end], counts[start:end]))
            for start, end in zip(offsets, offsets[1:])
        ]

    batch_counts = get_bucket_counts(texts)
    expected_ngrams = Counter(
        " abab ab  "[i : i + size] for size in (1, 2, 3) for i in range(8)
    )
    assert sorted(batch_counts[0].values()) == sorted(expected_ngrams.values())
    monkeypatch.setattr(language, "SEGMENT_CHARACTERS", 7)
    assert (
        batch_counts
        == get_bucket_counts(texts)
        == [get_bucket_counts([text])[0] for text in texts]
    )


def test_l1_penalty_zeroes_weights_and_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 3, 600)
    rows = [
        (np.array([label, 3 + rng.integers(500)]), np.array([1, 0.1], np.float32))
        for label in labels
    ]
    weights = FtrlParams(l1=0.1).fit(rows, labels, (503, 3))
    assert (
        weights[:3].argmax(axis=1).tolist() == [0, 1, 2]
        and np.count_nonzero(weights[3:]) < 15
    )
    logits = rng.normal(size=(4_000, 3))
    sampled_labels = np.array([rng.choice(3, p=probs) for probs in softmax(logits)])
    assert fit_temperature(4 * logits, sampled_labels) == pytest.approx(4, rel=0.15)


def test_sparse_ftrl_matches_dense_update_rule():
    rng = np.random.default_rng(1)
    ftrl = FtrlParams(l1=0.2, l2=0.5)
    dense = rng.uniform(size=(40, 12)) * (rng.uniform(size=(40, 12)) < 0.3)
    labels = rng.integers(0, 3, 40)
    z, n = np.zeros((12, 3)), np.zeros((12, 3))

    def compute_weights() -> np.ndarray:
        closed_form = -(z - np.sign(z) * ftrl.l1) / (
            (ftrl.beta + np.sqrt(n)) / ftrl.alpha + ftrl.l2
        )
        return np.where(np.abs(z) <= ftrl.l1, 0, closed_form)

    shuffle_rng = np.random.default_rng(0)
    for row in np.concatenate(
        [shuffle_rng.permutation(40) for _ in range(ftrl.epochs)]
    ):
        weights = compute_weights()
        probs = np.exp(dense[row] @ weights) / np.exp(dense[row] @ weights).sum()
        gradient = np.outer(dense[row], probs - np.eye(3)[labels[row]])
        z += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / ftrl.alpha * weights
        n += gradient**2
    sparse_rows = [(np.flatnonzero(row), row[row > 0]) for row in dense]
    assert ftrl.fit(sparse_rows, labels, (12, 3)) == pytest.approx(
        compute_weights(), abs=1e-4
    )


def test_predictions_match_dense_tf_idf_and_ignore_duplicate_training_rows(spark):
    rng = random.Random(5)
    alphabets = {"aa": "abcdef", "bb": "defghi"}
    rows = [
        (random_gibberish(rng, alphabets[lang], 12), lang)
        for lang in ["aa"] * 200 + ["bb"] * 30
    ]
    train_df = make_df(spark, "text string, lang string", rows)
    duplicates_df = spark.range(300_000).select(lit(rows[-1][0]), lit("bb"))
    model, model_with_duplicates = (
        train_language_model(df, max_examples=100)
        for df in (train_df, train_df.union(duplicates_df))
    )

    def get_term_counts(text: str) -> np.ndarray:
        _, buckets, counts = count_ngrams(pa.array([text]))
        return np.bincount(buckets, counts, len(model.idf))

    idf = 1 + np.log(
        (1 + len(rows)) / (1 + sum(get_term_counts(text) > 0 for text, _ in rows))
    )
    for lang, alphabet in alphabets.items():
        text = random_gibberish(rng, alphabet, 3)
        tf_idf = (
            np.where(
                get_term_counts(text) > 0,
                1 + np.log(np.maximum(get_term_counts(text), 1)),
                0,
            )
            * idf
        )
        exp_logits = np.exp(
            (tf_idf / np.linalg.norm(tf_idf))[model.buckets]
            @ model.weights
            / model.temperature
        )
        expected = [
            {
                "lang": lang,
                "score": pytest.approx(exp_logits.max() / exp_logits.sum(), abs=1e-5),
            }
        ]
        assert model.predict(pa.array([text])).to_pylist() == expected
        assert model_with_duplicates.predict(pa.array([text])) == model.predict(
            pa.array([text])
        )


def test_language_model_trains_on_bounded_sample_and_handles_edge_cases(spark):
    rng = random.Random(1)
    alphabets = {"aa": "abcdef", "bb": "defghi", "zh": "霧沢原村"}
    rows = [
        (random_gibberish(rng, alphabets[lang], 30), lang)
        for lang in ["aa"] * 400 + ["bb"] * 40 + ["zh"] * 3
    ]
    train_df = make_df(
        spark,
        "text string, lang string",
        [*rows, (None, "aa"), ("abc", None), ("123", "digits")],
    )
    model = train_language_model(train_df, max_examples=90)
    assert model.languages == ("aa", "bb", "zh")

    texts = [
        random_gibberish(rng, alphabet, 20).upper() for alphabet in alphabets.values()
    ] + [None, "", "12 ?! 🙂"]
    docs_df = with_conflicting_columns(
        documents(spark, list(enumerate([*texts, "ghi " * 600_000, *EDGE_CASE_TEXTS])))
    )
    predictions = [
        row[1]
        for row in collect_sorted_rows(
            with_language(docs_df, model, output="label").select("doc_id", "label")
        )
    ]
    assert [row["lang"] for row in predictions[:7]] == [
        "aa",
        "bb",
        "zh",
        "und",
        "und",
        "und",
        "bb",
    ]
    assert all(0 <= row["score"] <= 1 for row in predictions)
    untrained_model = train_language_model(train_df.limit(0))
    assert collect_sorted_rows(
        with_language(docs_df, untrained_model).select("language.*").distinct()
    ) == [("und", 0.0)]
    assert with_language(docs_df.limit(0), model).collect() == []


def test_text_features_are_fractions_of_full_text():
    features = quality.compute_text_features(pa.array(["A a a a 12 #!\nb", None, "b"]))
    features_by_name = dict(zip(quality.FEATURES, features[0]))
    assert [
        features_by_name[name] * 15
        for name in ("upper_case", "digits", "symbols", "line_breaks")
    ] == [1, 2, 1, 1]
    assert [
        features_by_name[name] * 7
        for name in ("repeated_words", "commonest_word", "words_without_letters")
    ] == [2, 2, 2]
    assert (
        features[1].tolist() == [0] * (len(quality.FEATURES) - 1) + [1]
        and features[2, -1] == 0
    )


def test_learns_ranking_from_preference_pairs_and_applies_quantile_cutoff(spark):
    rng = random.Random(2)
    texts = [
        " ".join(
            random_gibberish(rng, "abcdefgh", 1) if i >= n else "#$%"
            for i in range(200)
        )
        for n in range(100)
    ]
    features_df = quality.extract_quality_features(
        with_conflicting_columns(documents(spark, list(enumerate(texts))))
    )
    pairs = [tuple(sorted(rng.sample(range(0, 100, 2), 2))) for _ in range(400)] + [
        (1, 1),
        (None, 3),
        (4, 999),
    ]
    model = quality.train_ranking_model(
        features_df, make_df(spark, "better long, worse long", pairs)
    )
    scored_rows = collect_sorted_rows(
        quality.score_quality(features_df, model, reject_share=0.3)
    )
    held_out_scores = [score for _, score, _ in scored_rows[1::2]]
    assert np.mean(np.diff(held_out_scores[::3]) < 0) > 0.9
    assert sum(is_kept for *_, is_kept in scored_rows) == 70 and all(
        is_kept == (score >= 0.7) for _, score, is_kept in scored_rows
    )


def test_ranking_model_matches_reference_gradient_descent(spark):
    rng = np.random.default_rng(3)
    features = (
        rng.uniform(size=(60, len(quality.FEATURES))).astype(np.float32).astype(float)
    )
    true_scores = features[:, 0] - features[:, 1] + rng.normal(0, 0.2, 60)
    pairs = [
        sorted(rng.choice(60, 2, replace=False).tolist(), key=lambda i: -true_scores[i])
        for _ in range(150)
    ]
    pairs = sorted(set(map(tuple, pairs)))
    design_matrix = np.hstack([features, np.sqrt(features)])
    differences = np.array(
        [design_matrix[better] - design_matrix[worse] for better, worse in pairs]
    )
    scales = np.sqrt((differences**2).mean(axis=0)) + 0.01
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(20_000):
        neg_gradient = (differences / scales).T @ (
            1 / (1 + np.exp(differences / scales @ weights))
        )
        weights += 0.002 * (neg_gradient - quality.L2_PENALTY * weights)

    features_df = make_df(
        spark, "id long, features array<float>", list(enumerate(features.tolist()))
    )
    model = quality.train_ranking_model(
        features_df, make_df(spark, "better long, worse long", pairs)
    )
    assert model.weights == pytest.approx(weights / scales, abs=1e-4)
    kept_ids = [
        doc_id
        for doc_id, _, is_kept in collect_sorted_rows(
            quality.score_quality(features_df, model, reject_share=0.25)
        )
        if is_kept
    ]
    assert kept_ids == sorted(np.argsort(design_matrix @ (weights / scales))[15:])


def test_scores_outside_histogram_range_preserve_order(spark):
    features_df = make_df(
        spark,
        "id long, features array<float>",
        [(n, [n / 10] * len(quality.FEATURES)) for n in range(8)],
    )
    model = quality.RankingModel((-700.0, *[0.0] * (2 * len(quality.FEATURES) - 1)))
    scores = [
        score
        for _, score, _ in collect_sorted_rows(
            quality.score_quality(features_df, model, reject_share=0.9)
        )
    ]
    assert scores == sorted(set(scores), reverse=True)
    assert quality.score_quality(features_df, model).filter("NOT kept").isEmpty()


def test_feature_extraction_does_not_truncate_large_text(spark):
    features_df = quality.extract_quality_features(
        documents(spark, [(1, "word " * 600_000 + "1234 " * 200_000)])
    )
    assert dict(zip(quality.FEATURES, features_df.first().features))[
        "digits"
    ] == pytest.approx(0.2)


def test_quality_scoring_handles_missing_labels_ties_and_empty_input(spark):
    docs_df = documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "one"), (3, "one")])
    features_df = quality.extract_quality_features(docs_df)
    for labels in ([], [(1, 1), (2, None), (None, 0)]):
        labels_df = make_df(spark, LABEL_SCHEMA, labels)
        model = quality.train_ranking_model(
            features_df, quality.build_preference_pairs(labels_df)
        )
        assert (
            collect_sorted_rows(
                quality.score_quality(features_df, model, labels=labels_df).drop("id")
            )
            == [(0.7, True)] * 14
        )
    assert collect_sorted_rows(
        quality.score_quality(features_df, model, reject_share=0.5)
        .select("kept")
        .distinct()
    ) == [(True,)]
    assert (
        quality.score_quality(
            quality.extract_quality_features(docs_df.limit(0)), model, labels=labels_df
        ).collect()
        == []
    )
