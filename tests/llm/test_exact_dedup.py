"""Tests for tree-merge exact deduplication against a reference that groups by text."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from tallyhouse.llm import bloom, exact_dedup
from tallyhouse.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    merged_levels,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_random_ids,
    random_words,
    join_with_random_whitespace,
    with_conflicting_columns,
)


def reference_exact_dedup(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sorted(
        (doc_id, min(ids), len(ids), doc_id == min(ids))
        for ids in ids_by_text.values()
        for doc_id in ids
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    originals = [random_words(rng, rng.randint(1, 6)) for _ in range(80)]
    duplicates = [
        join_with_random_whitespace(
            rng, originals[0] if rng.random() < 0.33 else rng.choice(originals)
        )
        for _ in range(300)
    ]
    return assign_random_ids(rng, duplicates + EDGE_CASE_TEXTS * 2)


@pytest.mark.parametrize(("partitions", "fan_in"), [(1, 8), (11, 2)])
def test_tree_merge_matches_group_by_text(either_spark, rows, partitions, fan_in):
    result_df = find_exact_duplicates(
        documents(either_spark, rows, partitions), fan_in=fan_in
    )
    assert collect_sorted_rows(result_df.drop("digest")) == reference_exact_dedup(rows)


@pytest.mark.parametrize("max_filter_bytes", [0, 1 << 20])
def test_digest_collisions_do_not_drop_documents(
    spark, rows, monkeypatch, max_filter_bytes
):
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", max_filter_bytes)
    result_df = find_exact_duplicates(
        documents(spark, rows),
        fan_in=2,
        digest=lambda text: text.substr(1, 2).cast("binary"),
    )
    assert collect_sorted_rows(result_df.drop("digest")) == reference_exact_dedup(rows)


def test_runs_are_sort_merged_in_logarithmic_rounds_and_verified_at_each_level(spark):
    entries_df = spark.range(54).selectExpr(
        "id", "id div 2 AS run", "X'00' AS digest", "string(id % 2) AS text"
    )
    levels = list(merged_levels(entries_df, 3))
    plan = levels[-1]._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("Exchange") == 3
        and "HashAggregate" not in plan
        and "Python" not in plan
    )
    for level_df, group_size in zip(levels, (3, 9, 27), strict=True):
        expected = [
            (str(parity), first_id + parity, group_size)
            for parity in range(2)
            for first_id in range(0, 54, 2 * group_size)
        ]
        assert collect_sorted_rows(level_df.drop("digest")) == expected


def test_unique_texts_are_filtered_out_before_merge(spark, monkeypatch):
    merge_calls = []

    def spy_merged_levels(entries_df, fan_in):
        merge_calls.append(("text" in entries_df.columns, entries_df.count()))
        return merged_levels(entries_df, fan_in)

    monkeypatch.setattr(exact_dedup, "merged_levels", spy_merged_levels)
    monkeypatch.setattr(bloom, "PAGE_WORDS", 16)
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "string(if(id < 1000, id % 10, id)) AS text"
    )
    assert find_exact_duplicates(docs_df).filter("NOT kept").count() == 990
    assert (
        merge_calls[0] == (False, 20_000)
        and merge_calls[1][0]
        and 1_000 <= merge_calls[1][1] < 1_200
    )


def test_comparison_does_not_truncate_large_texts(spark):
    long_text = "word " * 700_000
    docs_df = documents(
        spark, [(1, long_text + "a"), (2, long_text + "b"), (3, long_text + "\na")]
    )
    assert collect_sorted_rows(
        find_exact_duplicates(docs_df).select("doc_id", "keep_id")
    ) == [(1, 1), (2, 2), (3, 1)]


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark, [(1, "a"), (1, "a"), (2, "a"), (None, "a"), (3, "a"), (3, "b")]
        )
    )
    assert collect_sorted_rows(find_exact_duplicates(docs_df).drop("digest")) == [
        (None, None, 1, True),
        (1, 1, 4, True),
        (1, 1, 4, True),
        (2, 1, 4, False),
        (3, 1, 4, False),
        (3, 3, 1, True),
    ]
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and collect_sorted_rows(
        deduped_df.select("doc_id")
    ) == [(None,), (1,), (1,), (3,), (3,)]
    assert find_exact_duplicates(docs_df.limit(0)).collect() == []
