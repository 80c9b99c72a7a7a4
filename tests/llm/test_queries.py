"""Tests for the operators and pipeline on sample tables, using reference SQL, held-out rows and injected cases."""

from __future__ import annotations

import html
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, when

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.llm.cluster import (
    SHUFFLE_CLEANUP_SETTING,
    materialize_and_clean_shuffle,
)
from tallyhouse.llm.queries import read_table
from tests.compare import assert_matches_spec, assert_same_rows, collect_sorted_rows
from tests.llm.corpora import apply_random_edits, random_words, with_conflicting_columns
from tests.snapshots import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.exact_duplicate_groups,
        queries.language_collocations,
        queries.near_duplicate_groups,
        queries.repeated_passage_removal,
    ],
)
def test_query_matches_reference_sql(spark, medium_dir, query):
    assert_matches_spec(query(spark, medium_dir), query.__name__, medium_dir)


def test_paragraph_token_counts_sum_to_document_total(spark, medium_dir):
    counts_by_doc = queries.paragraph_token_counts(spark, medium_dir).groupBy(
        "doc_id", "doc_tokens", "doc_tokens_outside"
    )
    sums = collect_sorted_rows(counts_by_doc.sum("n_tokens"))
    assert len(sums) == read_table(spark, medium_dir, "documents").count()
    assert all(total == outside + inside > 0 for _, total, outside, inside in sums)


@pytest.mark.parametrize(
    ("query", "table", "right", "bar"),
    [
        (queries.language_predictions, "documents", "lang_pred = lang", 0.99),
        (queries.quality_scores, "labels", "predicted = quality", 0.97),
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.95),
    ],
)
def test_model_meets_accuracy_threshold_on_held_out_documents(
    spark, medium_dir, query, table, right, bar
):
    scored_df = query(spark, medium_dir)
    assert (
        scored_df.filter(col("score").between(0, 1)).count()
        == read_table(spark, medium_dir, "documents").count()
    )
    held_out_df = scored_df.filter("held_out").join(
        read_table(spark, medium_dir, table), "doc_id"
    )
    assert held_out_df.agg(avg(expr(right).cast("int"))).first()[0] >= bar


def test_toxicity_precision_and_recall_on_held_out_documents(spark, data_root):
    large_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, large_dir).filter("held_out")
    held_out_df = scored_df.join(read_table(spark, large_dir, "labels"), "doc_id")
    true_positives, n_predicted, n_toxic = held_out_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert true_positives >= 0.97 * n_predicted and true_positives >= 0.92 * n_toxic


@pytest.mark.parametrize(
    "query",
    [queries.language_predictions, queries.quality_scores, queries.toxicity_scores],
)
def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path, query):
    scored_df = query(spark, small_dir)
    is_held_out = col("doc_id").isin(
        [row.doc_id for row in scored_df.filter("held_out").collect()]
    )
    docs, labels = (
        read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    relabeled_df = docs.withColumn(
        "lang", when(is_held_out, "xx").otherwise(col("lang"))
    )
    relabeled_df.write.parquet(f"{tmp_path}/documents.parquet")
    flipped_labels = {
        name: when(is_held_out, 1 - col(name)).otherwise(col(name))
        for name in ("quality", "toxic")
    }
    labels.withColumns(flipped_labels).write.parquet(f"{tmp_path}/labels.parquet")
    rounded_dfs = [
        df.withColumn("score", F.round("score", 6))
        for df in (scored_df, query(spark, str(tmp_path)))
    ]
    assert_same_rows(*rounded_dfs)


def test_extracts_article_text_from_sample_pages(spark, medium_dir):
    def extract_article(markup: str) -> str:
        blocks = re.split(
            "</?p>|</?h1>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = collect_sorted_rows(read_table(spark, medium_dir, "pages"))
    expected = [
        (key, url, extract_article(page), len(extract_article(page)))
        for key, url, page in pages
    ]
    assert collect_sorted_rows(queries.page_main_texts(spark, medium_dir)) == expected


def test_each_stage_removes_only_its_injected_cases(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [random_words(rng, 200) for _ in range(6)]
    benchmark_words = random_words(rng, 12)
    injected_by_stage = {
        # The abusive text is synthetic test data.
        "toxicity": {0: " ".join(clean_texts[0]) + ". You are a stupid idiot."},
        "exact_dedup": {20: "\n".join(clean_texts[1]), 21: ""},
        "near_dedup": {22: " ".join(apply_random_edits(rng, clean_texts[2], 2))},
        "decontamination": {
            23: " ".join(
                random_words(rng, 50) + benchmark_words[1:11] + random_words(rng, 50)
            )
        },
    }
    retained = {10 + i: " ".join(words) for i, words in enumerate(clean_texts)} | {
        16: None,
        17: " ".join(benchmark_words[:9]),
    }
    retained[18] = " ".join(random_words(rng, 500_000))
    texts = retained | {
        doc_id: text
        for cases in injected_by_stage.values()
        for doc_id, text in cases.items()
    }
    docs = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [
            (doc_id, text, None, f"s{doc_id % 2}", None)
            for doc_id, text in texts.items()
        ],
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, "doc_id long, quality int, toxic int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    make_df(
        spark, "item_id long, text string", [(1, " ".join(benchmark_words))]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = with_conflicting_columns(
        docs.union(make_df(spark, DOCUMENT_SCHEMA, [(None,) * 5]))
    )
    columns = docs.columns
    expected_ids = {*texts, None}
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).collect() == []
        docs, expected_ids = materialize_and_clean_shuffle(
            stage(spark, docs, str(tmp_path))
        ), expected_ids - set(injected_by_stage.get(name, ()))
        assert {row.doc_id for row in docs.collect()} == expected_ids
        assert name == "packing" or docs.columns == columns
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == set(retained)
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
