"""Tests for quicksort-based prefix counting and collocation extraction against brute-force n-gram counts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.phrases import routing
from tallyhouse.llm.phrases.collocations import _select_weakest_split, find_collocations
from tallyhouse.llm.phrases.quicksort import find_frequent_prefixes
from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, ascii_lower, with_conflicting_columns
from tests.snapshots import make_df

TEXT_SCHEMA = "lang string, text string"


def reference_top_phrases(
    rows: list[tuple], max_words: int, min_count: int, top_k: int
) -> list[tuple]:
    counts_by_lang = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            for size in range(1, max_words + 1):
                counts_by_lang["und" if lang is None else lang].update(
                    zip(*(words[i:] for i in range(size)))
                )
    result = []
    for lang, freq in counts_by_lang.items():
        candidates = [
            words
            for words, count in freq.items()
            if len(words) > 1 and count >= min_count
        ]
        subsumed = {
            words[start:end]
            for words in candidates
            for start in range(len(words))
            for end in range(start + 2, len(words) + 1)
            if end - start < len(words) and 2 * freq[words] >= freq[words[start:end]]
        }
        total, scored = (
            sum(count for words, count in freq.items() if len(words) == 1),
            [],
        )
        for words in set(candidates) - subsumed:
            splits = [
                (i, freq[words[:i]], freq[words[i:]]) for i in range(1, len(words))
            ]
            score, _, left, right = min(
                (10**6 * freq[words] ** 2 // (n_left * n_right), i, n_left, n_right)
                for i, n_left, n_right in splits
            )
            scored.append((" ".join(words), freq[words], left, right, total, score))
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        result += [(lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return skewed texts: one bigram makes up a third of the words; the rest range from common to rare, with ties."""
    rng = random.Random(1)
    words = [
        "of the",
        "É",
        "é",
        "New York City",
        "a\x00",
        "a",
        "𠮷",
        "\uffff",
        *(f"w{n}" for n in range(60)),
    ]
    weights = [2.5] + [1 / rank for rank in range(1, len(words))]

    def generate_text() -> str:
        separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\v", "?!"]
        return "".join(
            word + rng.choice(separators)
            for word in rng.choices(words, weights, k=rng.randint(0, 120))
        )

    texts = [generate_text() for _ in range(300)] + EDGE_CASE_TEXTS * 4 + ["la " * 50]
    return [(rng.choice(["en", "en", "de", "", "und", None]), text) for text in texts]


@pytest.mark.parametrize("size", [0, 1, 40, 3_000])
def test_frequent_prefixes_match_brute_force_counts(size):
    rng = np.random.default_rng(size)
    suffixes = np.minimum(rng.zipf(1.6, (size, 4)), 50)
    weights = rng.integers(1, 7, size)
    suffixes[np.arange(4) >= rng.integers(1, 5, (size, 1))] = 0
    counts = Counter()
    for row, weight in zip(suffixes.tolist(), weights.tolist()):
        counts.update(
            {tuple(row[:length]): weight for length in range(1, 5) if row[length - 1]}
        )
    prefixes = find_frequent_prefixes(suffixes, weights, min_count=5, end=0)
    actual = [
        (tuple(suffixes[row, :length]), count) for row, length, count in zip(*prefixes)
    ]
    assert sorted(actual) == sorted(item for item in counts.items() if item[1] >= 5)


@pytest.mark.parametrize(
    ("max_words", "min_count", "bucket_suffixes"), [(3, 10, 400_000), (4, 3, 150)]
)
def test_collocations_match_reference(
    spark_at_scale, rows, max_words, min_count, bucket_suffixes
):
    docs = with_conflicting_columns(
        make_df(spark_at_scale, TEXT_SCHEMA, rows).repartition(3)
    )
    collocations_df = find_collocations(
        docs,
        max_words=max_words,
        min_count=min_count,
        top=60,
        bucket_suffixes=bucket_suffixes,
    )
    assert collect_sorted_rows(collocations_df) == reference_top_phrases(
        rows, max_words, min_count, 60
    )


def test_hot_prefixes_do_not_skew_buckets():
    text = " ".join(f"of the w{n}" for n in range(5_000))
    shard = routing._SuffixShard(
        pa.record_batch({"group": ["en"], "seed": [1], "text": [text]}), 3
    )
    hot_slots = np.zeros(routing.COMMON_SLOTS, bool)
    for length in (1, 2):
        keys, counts = np.unique(
            shard.keys(np.arange(14_000), length), return_counts=True
        )
        hot_slots[keys[counts > 100] % np.uint64(routing.COMMON_SLOTS)] = True
    bucket_sizes = Counter()
    for message in shard.messages(hot_slots, 30).to_pylist():
        bucket_sizes[message["bucket"]] += len(message["weights"]) // 4
    assert max(bucket_sizes.values()) < 1.3 * 15_000 / 30


@pytest.mark.parametrize("shard_bytes", [1, 7, 200])
def test_sharding_preserves_phrase_counts(rows, monkeypatch, shard_bytes):
    texts = [
        text
        for _, text in rows[:8] + rows[-len(EDGE_CASE_TEXTS) - 1 :]
        if len(text or "") < 2_000
    ]
    batch = pa.record_batch(
        {"group": ["en"] * len(texts), "seed": [1] * len(texts), "text": texts}
    )
    expected = Counter()
    for segment in re.split(r"[.,;:!?\x0A-\x0D]", ".".join(map(ascii_lower, texts))):
        words = re.findall(r"[^\x20\x09]+", segment)
        expected.update(
            " ".join(words[i : i + size])
            for size in (1, 2, 3)
            for i in range(len(words) - size + 1)
        )

    monkeypatch.setattr(routing, "SHARD_BYTES", shard_bytes)
    shards = list(routing._iter_shards([batch], 3))
    hot_slots = np.arange(routing.COMMON_SLOTS) % 2 == 0
    actual = routing._count_bucket(
        pa.Table.from_batches([shard.messages(hot_slots, 1) for shard in shards]), 3, 1
    )
    assert {
        row["phrase"].decode(): row["count"] for row in actual.to_pylist()
    } == expected
    assert max(len(shard.reach) for shard in shards) <= shard_bytes // 2 + 1


def test_scores_are_exact_beyond_64_bits(spark):
    count = 10**14 + 1
    left = 10**14 + 2
    right = 3 * 10**14 + 7
    phrase_rows = [("en", "a b", 2, count), ("en", "a", 1, left), ("en", "b", 1, right)]
    phrases_df = make_df(
        spark, "group string, phrase string, length int, count long", phrase_rows
    )
    assert _select_weakest_split(
        phrases_df, phrases_df
    ).first().score == 10**6 * count**2 // (left * right)


def test_handles_very_long_text_and_empty_input(spark):
    docs = make_df(
        spark,
        TEXT_SCHEMA,
        [("en", "one two three four " * 300_000 + "last words. " * 10), ("de", None)],
    )
    counts = {row[1]: row[2] for row in collect_sorted_rows(find_collocations(docs))}
    assert (
        counts["one two three"] == 300_000
        and counts["four one two"] == 299_999
        and counts["last words"] == 10
    )
    assert "one two" not in counts
    assert find_collocations(docs.limit(0), top=5).collect() == []
