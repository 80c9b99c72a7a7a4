"""Tests for distributed corpus-wide fingerprint counts against a local reference count."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.fingerprints import assign_shards, with_corpus_counts
from tallyhouse.llm.rows import select_id_and_text
from tallyhouse.llm.texts import WordIndex, hash_windows_at, hash_windows
from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_words, split_words


def test_word_hashes_match_only_for_equal_words():
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(
            "a" * size + suffix for size in range(70) for suffix in ("\0", "a", "b")
        ),
    ]
    word_index = WordIndex(pa.array(texts))
    words = [word for text in texts for word in split_words(text)]
    assert word_index.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words, word_index.hashes.tolist())))
        == len(set(words))
        == len(set(word_index.hashes.tolist()))
    )


@pytest.mark.parametrize("size", [1, 2, 5, 20, 21])
def test_hash_windows_matches_per_window_hashing(size):
    hashes = np.random.default_rng(0).integers(0, 2**63, 50).astype(np.uint64)
    assert (
        hash_windows(hashes, size).tolist()
        == hash_windows_at(hashes, np.arange(51 - size), size).tolist()
    )


@pytest.mark.parametrize("full_keys", [False, True])
@pytest.mark.parametrize("shards", [1, 7, 300])
def test_every_shard_receives_corpus_wide_counts(spark, shards, full_keys):
    rng = random.Random(shards)
    texts = [
        " ".join(["hot"] * rng.randint(0, 9) + random_words(rng, 20, 3_000))
        for _ in range(150)
    ] + [None]

    def compute_fingerprints(shard: pa.Table) -> np.ndarray:
        return WordIndex(shard["text"]).hashes

    def build_word_counts(shard: pa.Table, lookup_counts) -> pa.Table:
        words = [
            word for text in shard["text"].to_pylist() for word in (text or "").split()
        ]
        return pa.table(
            {
                "word": pa.array(words, pa.string()),
                "seen": lookup_counts(compute_fingerprints(shard)).astype(int),
            }
        )

    sharded_df = assign_shards(
        select_id_and_text(documents(spark, list(enumerate(texts))), "doc_id", "text"),
        shards,
    )
    counts_df = with_corpus_counts(
        sharded_df,
        shards,
        compute_fingerprints,
        build_word_counts,
        "word string, seen long",
        full_keys=full_keys,
    )
    assert collect_sorted_rows(counts_df.distinct()) == sorted(
        Counter(word for text in texts for word in split_words(text)).items()
    )
