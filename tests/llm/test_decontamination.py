"""Tests for Wu-Manber search against a brute-force reference that tries every pattern at every position."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import decontamination
from tallyhouse.llm.decontamination import (
    BenchmarkMatcher,
    drop_contaminated,
    with_contamination,
)
from tallyhouse.llm.texts import NOT_ALPHANUMERIC, WordIndex
from tallyhouse.sources.scratch import materialize
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.snapshots import make_df

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_contamination(text: str | None, items: list[tuple], window: int) -> dict:
    def tokenize(raw_text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(raw_text))

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        size = min(window, len(item_words))
        patterns = {
            tuple(item_words[i : i + size])
            for i in range(len(item_words) - size + 1)
            if item_words
        }
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in patterns:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return {
        "n_words": len(words),
        "hit_words": sorted(hit_positions),
        "item_ids": sorted(map(str, matched_ids - {None})),
    }


@pytest.mark.parametrize(
    ("window", "max_pass_bytes"), [(10, 1 << 20), (3, 400), (1, 1 << 20)]
)
def test_search_matches_brute_force(spark, window, max_pass_bytes):
    rng = random.Random(window)
    items = [
        (n % 25, " ".join(random_words(rng, rng.choice([2, 4, 9, 10, 11, 30]), 12)))
        for n in range(30)
    ]
    items += [
        (None, "only here"),
        (90, None),
        (91, "?!"),
        (100, "ÉCOLE, École"),
        (101, "x" * 5_000 + "y"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "ONLY-here",
        "only",
        "here",
        " ".join(random_words(rng, 3_000, 12)),
    ]
    for _ in range(60):
        passage = rng.choice(items[:30])[1].split()[rng.randint(0, 3) :]
        texts.append(
            rng.choice([" ", ", ", "_"])
            .join(random_words(rng, rng.randint(0, 20), 12) + passage)
            .upper()
        )

    docs_df = documents(spark, list(enumerate(texts)))
    result_df = with_contamination(
        docs_df,
        make_df(spark, BENCHMARK_SCHEMA, items),
        window=window,
        max_pass_bytes=max_pass_bytes,
    )
    assert collect_sorted_rows(result_df) == [
        (doc_id, text, reference_contamination(text, items, window))
        for doc_id, text in enumerate(texts)
    ]


def test_shift_table_skips_most_positions():
    rng = random.Random(1)
    matcher = BenchmarkMatcher(["1"], [" ".join(random_words(rng, 500)).encode()], 10)
    (table,), words = matcher.tables, WordIndex(
        pa.array([" ".join(random_words(rng, 20_000))]), NOT_ALPHANUMERIC
    )
    assert np.mean(table.shifts) > 7 and len(table.stops(words.hashes)) < 400


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        WordIndex,
        "hashes",
        property(lambda self: np.zeros(len(self.starts), np.uint64)),
    )
    matches = BenchmarkMatcher(["1", "2"], [b"a b c", b"c d e"], 10).search(
        pa.array(["a b d", "x c d e", "a b", "c"])
    )
    assert [row["item_ids"] for row in matches.to_pylist()] == [[], ["2"], [], []]


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(1, "a secret answer"), (2, None), (None, "fine"), (2, None)])
    )
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, [(1, "Secret answer.")])
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and collect_sorted_rows(
        clean_df.select("doc_id")
    ) == [(None,), (2,), (2,)]
    assert (
        with_contamination(docs_df, benchmark_df, output="size").columns
        == docs_df.columns
    )
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 4
    assert with_contamination(docs_df.limit(0), benchmark_df).collect() == []


def test_single_pass_evaluates_udf_once_without_shuffle(spark, capsys):
    docs_df = materialize(documents(spark, [(1, "a secret answer")]))
    drop_contaminated(
        docs_df, make_df(spark, BENCHMARK_SCHEMA, [(1, "Secret answer.")])
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_multi_pass_materializes_hits_per_distinct_text_without_text_column(
    spark_at_scale, monkeypatch
):
    materialized_rows = []

    def spy_materialize(df):
        result_df = materialize(df)
        materialized_rows.append([row[1:] for row in collect_sorted_rows(result_df)])
        return result_df

    monkeypatch.setattr(decontamination, "materialize", spy_materialize)
    rows = [(doc_id, "one two, three four") for doc_id in range(300)] + [
        (None, "five six"),
        (1, None),
        (1, None),
        (None, "ok"),
    ]
    docs_df = with_conflicting_columns(documents(spark_at_scale, rows))
    benchmark_df = make_df(
        spark_at_scale,
        BENCHMARK_SCHEMA,
        [(1, "one two"), (2, "two three"), (3, "five six")],
    )
    clean_df = drop_contaminated(docs_df, benchmark_df, max_pass_bytes=1)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df.select("doc_id", "text")) == [
        (None, "ok"),
        (1, None),
        (1, None),
    ]
    assert materialized_rows[:2] == [[([0, 1], ["1"])], [([1, 2], ["2"])]] and list(
        map(len, materialized_rows[2:])
    ) == [1]
    assert (
        with_contamination(docs_df.limit(0), benchmark_df, max_pass_bytes=1).collect()
        == []
    )


def test_search_does_not_truncate_large_text(spark):
    docs_df = documents(spark, [(1, "a secret " * 400_000 + "answer")])
    result_df = with_contamination(
        docs_df, make_df(spark, BENCHMARK_SCHEMA, [(1, "Secret answer.")])
    )
    assert collect_sorted_rows(result_df.select("contamination.*")) == [
        (800_001, [799_999, 800_000], ["1"])
    ]
