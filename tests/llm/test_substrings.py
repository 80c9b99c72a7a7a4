"""Tests for suffix-tree substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import random

import pytest

from tallyhouse.llm import fingerprints, substrings
from tallyhouse.llm.substrings import remove_repeated_passages, find_repeats_in_subtrees
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    assign_random_ids,
    random_words,
    join_with_random_whitespace,
    with_conflicting_columns,
    split_words,
)
from tests.snapshots import make_df


def reference_substring_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, removed = split_words(text), set()
        for i in range(len(words) - window_size + 1):
            if (window := tuple(words[i : i + window_size])) in seen:
                removed.update(range(i, i + window_size))
            seen.add(window)
        results.append(
            (
                doc_id,
                len(words),
                sorted(removed),
                [word for i, word in enumerate(words) if i not in removed],
            )
        )
    return results


@pytest.mark.parametrize(
    ("size", "shard_bytes"), [(20, 10_000), (20, 1 << 20), (6, 10_000), (1, 10_000)]
)
def test_substring_dedup_matches_sliding_window_reference(
    spark_at_scale, monkeypatch, size, shard_bytes
):
    monkeypatch.setattr(fingerprints, "SHARD_BYTES", shard_bytes)
    rng = random.Random(size)
    source = random_words(rng, 400)
    hot_passage = random_words(rng, 30)
    slice_bounds = [
        (start, start + rng.randint(15, 70)) for start in rng.choices(range(380), k=150)
    ]
    texts = [
        random_words(rng, 3)
        + source[slice(*rng.choice(slice_bounds))]
        + source[slice(*bounds)]
        for bounds in slice_bounds
    ]
    texts += [
        apply_random_edits(rng, source[:100], rng.randint(0, 4)) for _ in range(30)
    ]
    texts += [hot_passage * 40 + random_words(rng, 2, 2) for _ in range(30)] + [
        ["a"] * 19,
        ["a"] * 21,
        random_words(rng, 3_000, 2),
    ]
    rows = assign_random_ids(
        rng,
        [join_with_random_whitespace(rng, words) for words in texts]
        + EDGE_CASE_TEXTS * 2,
    )

    actual = collect_sorted_rows(
        remove_repeated_passages(documents(spark_at_scale, rows), min_words=size)
    )
    expanded = [
        (
            doc_id,
            n_words,
            [
                span["start"] + offset
                for span in spans
                for offset in range(span["length"])
            ],
            split_words(deduped_text),
        )
        for doc_id, n_words, _, spans, deduped_text in actual
    ]
    assert expanded == reference_substring_dedup(rows, size)
    assert [row[2] for row in actual] == [len(row[2]) for row in expanded]


def test_nodes_reaching_min_depth_keep_earliest_occurrence():
    suffixes = [
        (5, b"a b c d "),
        (2, b"a b c d "),
        (3, b"a b c e "),
        (1, b"a b cc "),
        (0, b"a x y "),
    ]
    assert sorted(find_repeats_in_subtrees(suffixes, 2)) == [(2, 2), (3, 3), (5, 4)]
    assert sorted(find_repeats_in_subtrees(suffixes, 4)) == [(5, 4)]


def test_skewed_prefix_is_extended_until_partitions_are_small(spark):
    skewed_rows = [(f"the same start of {n} ".encode(),) for n in range(900)]
    suffixes_df = make_df(
        spark,
        "suffix binary",
        skewed_rows
        + [(f"w{n // 2} and {n} more words ".encode(),) for n in range(100)],
    )
    partition_sizes_df = suffixes_df.groupBy(
        substrings._choose_partition_prefix(suffixes_df, 5)
    ).count()
    assert collect_sorted_rows(partition_sizes_df.select("count").distinct()) == [
        (1,),
        (2,),
    ]


def test_handles_whitespace_null_ids_duplicate_rows_and_extra_columns(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, " x\n a  b\tc\n\ny "),
        (None, "a b c"),
        (3, None),
        (4, "a b c\n"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert collect_sorted_rows(
        remove_repeated_passages(docs, min_words=3).drop("removed")
    ) == [
        (None, 3, 0, "a b c"),
        (1, 3, 0, "a b c"),
        (2, 5, 3, " x\n y "),
        (3, 0, 0, ""),
        (4, 3, 3, ""),
    ]
    assert remove_repeated_passages(docs.limit(0)).collect() == []


def test_removes_repeat_at_end_of_multi_megabyte_text(spark):
    words = [f"w{n}" for n in range(500_000)]
    docs = documents(
        spark, [(1, " ".join(words + words[:25])), (2, " ".join(words[-30:]))]
    )
    result_df = remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed")
    assert collect_sorted_rows(result_df) == [(1, 500_025, 25), (2, 30, 30)]
