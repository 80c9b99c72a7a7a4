"""Tests for the signature-tree Jaccard similarity join against a brute-force all-pairs reference."""

from __future__ import annotations

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from tallyhouse.llm import fingerprints, jaccard, signature_tiles
from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.cluster import ship_library
from tallyhouse.llm.jaccard import drop_near_duplicates, find_jaccard_components
from tallyhouse.llm.signature_tree import SignatureJoin
from tests.compare import reference_connected_components, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    apply_random_edits,
    assign_random_ids,
    random_words,
    join_with_random_whitespace,
    with_conflicting_columns,
    split_words,
)
from tests.snapshots import make_df


def reference_jaccard_clusters(
    rows: list[tuple], shingle_words: int = 5, threshold: Fraction = Fraction(3, 4)
) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in rows:
        words = split_words(ascii_lower(text))
        shingle_sets[doc_id] = {
            tuple(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, 1))
            if words
        }
    edges = [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in itertools.combinations(
            shingle_sets.items(), 2
        )
        if left_set
        and len(left_set & right_set) >= threshold * len(left_set | right_set)
    ]
    roots = reference_connected_components(edges)
    return sorted(
        (doc_id, len(shingles), roots.get(doc_id, doc_id))
        for doc_id, shingles in shingle_sets.items()
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return a dense cluster near the threshold, an edit chain, texts with shared passages, duplicates and edge cases."""
    rng = random.Random(2)
    base = random_words(rng, 90)
    passages = [random_words(rng, 25) for _ in range(5)]
    chain = [random_words(rng, 70)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [
        apply_random_edits(rng, base, rng.randint(0, 6)) for _ in range(120)
    ] + chain
    texts += [
        sum(
            rng.choices(passages, k=rng.randint(1, 4)),
            random_words(rng, rng.randint(0, 9)),
        )
        for _ in range(90)
    ]
    texts += [random_words(rng, rng.randint(1, 7), 2) for _ in range(60)]
    return assign_random_ids(
        rng,
        [join_with_random_whitespace(rng, words) for words in texts]
        + EDGE_CASE_TEXTS * 2,
    )


@pytest.mark.parametrize("tile_shingles", [250_000, 1_500])
def test_components_match_all_pairs_reference(
    spark_at_scale, rows, monkeypatch, tile_shingles
):
    monkeypatch.setattr(fingerprints, "SHARD_BYTES", 20_000)
    components_df = find_jaccard_components(
        documents(spark_at_scale, rows), tile_shingles=tile_shingles
    )
    assert collect_sorted_rows(components_df) == reference_jaccard_clusters(rows)


def test_custom_shingle_size_and_threshold(spark, rows):
    components_df = find_jaccard_components(
        documents(spark, rows), shingle_words=2, threshold=0.9, tile_shingles=2_000
    )
    assert collect_sorted_rows(components_df) == reference_jaccard_clusters(
        rows, 2, Fraction(9, 10)
    )


def test_handles_threshold_ties_null_ids_duplicate_rows_and_extra_columns(spark):
    # Documents 1 and 2 share exactly three of four shingles; document 3 is below the threshold with both.
    rows = [
        (1, "a b c d e f g"),
        (2, "A b c d e f g h"),
        (3, "b c d e f g h i"),
        (None, "a b c d e f g"),
        (4, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (3, "b c d e f g h i"), (3, "zzz"), (5, " ")])
    )
    assert collect_sorted_rows(find_jaccard_components(docs)) == [
        (None, 3, None),
        (1, 3, 1),
        (2, 4, 1),
        (3, 4, 3),
        (4, 0, 4),
        (5, 0, 5),
    ]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and [
        row[0] for row in collect_sorted_rows(deduped_df)
    ] == [None, 1, 3, 3, 3, 4, 5]
    assert find_jaccard_components(docs.limit(0)).collect() == []


def generate_templated_docs(count: int, seed: int = 0) -> list[tuple]:
    """Generate documents from 8 of 24 boilerplate passages. Few match by chance; about 5% get an injected near-duplicate."""
    rng = random.Random(seed)
    passages, texts = [
        random_words(rng, rng.randint(36, 44), 10**9) for _ in range(24)
    ], []
    while len(texts) < count:
        sampled = rng.sample(passages, 9)
        texts += [sampled[:8], sampled[1:]][: 1 + (rng.random() < 0.05)]
    return assign_random_ids(
        rng, [" ".join(itertools.chain(*parts)) for parts in texts]
    )


def test_templated_docs_keep_full_recall_with_stable_replication_factor(
    spark, monkeypatch
):
    shuffled_counts = []
    original_links = jaccard._links
    monkeypatch.setattr(
        jaccard,
        "_links",
        lambda cells, *args: shuffled_counts.append(cells.count())
        or original_links(cells, *args),
    )
    monkeypatch.setattr(fingerprints, "SHARD_BYTES", 200_000)
    replication_factors = []
    for count in (400, 1_600):
        shuffled_counts.clear()
        actual = collect_sorted_rows(
            find_jaccard_components(
                documents(spark, generate_templated_docs(count)), tile_shingles=8_000
            )
        )
        assert count > 400 or actual == reference_jaccard_clusters(
            generate_templated_docs(count)
        )
        assert sum(doc_id != component for doc_id, _, component in actual) > count / 40
        replication_factors.append(sum(shuffled_counts) / count)
    assert replication_factors[1] < 1.6 * replication_factors[0]


@pytest.mark.parametrize("united", [False, True])
def test_upper_levels_prune_dissimilar_and_already_connected_tiles(
    spark, monkeypatch, united
):
    """Use twelve clusters that share half of their tokens, each with four tiles of mutually matching sets."""
    ship_library(spark)
    monkeypatch.setattr(signature_tiles, "FAN_OUT", 4)
    tokens = np.random.default_rng(0).integers(1 << 62, size=(13, 50))
    rows = [
        (n, 100, n % 12, np.concatenate([tokens[12], tokens[n % 12]]).tobytes())
        for n in range(240)
    ]
    sets_df = make_df(
        spark, "id long, size long, least_token long, tokens binary", rows
    )
    members_df = sets_df.selectExpr(
        "0L AS cell", "id", f"id % {12 if united else 240} AS label", "100L AS weight"
    )
    cells_df = (
        signature_tiles.build_tile_pairs(members_df, sets_df, Fraction(3, 4), 500)
        .groupBy("cell")
        .agg({"id": "collect_set"})
    )
    candidate_pairs = {
        pair
        for _, ids in cells_df.collect()
        for pair in itertools.combinations(sorted(ids), 2)
    }
    similar_pairs = {
        (left, right)
        for left, right in itertools.combinations(range(240), 2)
        if left % 12 == right % 12
    }
    assert candidate_pairs == (set() if united else similar_pairs)


def test_multi_megabyte_texts_are_compared_on_all_shingles(spark):
    words = [f"w{n}" for n in range(450_000)]
    texts = [" ".join(words[start : start + 350_004]) for start in (0, 50_000)] + [
        " ".join(words[:262_503])
    ]
    expected = [(0, 350_000, 0), (1, 350_000, 0), (2, 262_499, 2)]
    assert (
        collect_sorted_rows(
            find_jaccard_components(documents(spark, list(enumerate(texts))))
        )
        == expected
    )


def joined(sets: list[set[int]]) -> SignatureJoin:
    tokens = np.array([token for token_set in sets for token in token_set], np.uint64)
    sizes = list(map(len, sets))
    return SignatureJoin(
        tokens,
        lengths_to_offsets(np.array(sizes)),
        sizes,
        list(range(len(sets))),
        Fraction(3, 4),
    )


def test_traversal_prunes_dissimilar_and_already_connected_sets():
    rng = random.Random(3)
    near_duplicates = joined([set(rng.sample(range(100), 96)) for _ in range(2_000)])
    assert (
        len({near_duplicates.root(member) for member in range(2_000)}) == 1
        and near_duplicates.visits < 40_000
    )
    pairs = joined(
        [set(range(n // 2 * 50, n // 2 * 50 + 50)) | {10**6} for n in range(2_000)]
    )
    assert (
        len({pairs.root(member) for member in range(2_000)}) == 1_000
        and pairs.visits < 40_000
    )
