"""Tests for sharded k-means against a reference Lloyd's algorithm on unsharded vectors of Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from tallyhouse.llm import clustering, queries
from tallyhouse.llm.clustering import cluster_vectors
from tests.compare import collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns
from tests.snapshots import make_df

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_kmeans(
    rows: list[tuple],
    num_clusters: int,
    dimensions: int,
    num_iterations: int,
    seed: int = 0,
) -> tuple[list, list]:
    points = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if vector
        and len(vector) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    centroids = [
        point
        for _, point in sorted(
            (sha256(f"{seed}:{vec_id}"), point) for vec_id, point in points
        )[:num_clusters]
    ]

    def find_nearest_centroid(point: list[int]) -> tuple[int, int]:
        return min(
            (sum((x - c) ** 2 for x, c in zip(point, centroid)), i)
            for i, centroid in enumerate(centroids)
        )[::-1]

    for _ in range(num_iterations):
        labels = [find_nearest_centroid(point)[0] for _, point in points]
        for cluster in set(labels):
            members = [
                point for (_, point), label in zip(points, labels) if label == cluster
            ]
            centroids[cluster] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return (
        sorted((vec_id, *find_nearest_centroid(point)) for vec_id, point in points),
        centroids,
    )


@pytest.mark.parametrize("shard_columns", [3, 16])
def test_sharded_kmeans_matches_reference(spark_at_scale, monkeypatch, shard_columns):
    rng = random.Random(1)
    # A third of the vectors are identical, so initial centroids tie and some clusters stay empty.
    vectors = [[rng.gauss(n % 3 - 1, 0.4) for _ in range(7)] for n in range(120)] + [
        [0.25] * 7
    ] * 60
    vectors += [
        None,
        [],
        [1.0] * 6,
        [1.0] * 8,
        *([0.0] * 6 + [invalid] for invalid in (None, math.nan, math.inf, -math.inf)),
    ]
    rows = [*enumerate(vectors), (5, vectors[5])]
    monkeypatch.setattr(clustering, "BLOCK_CELLS", 200)
    vectors_df = with_conflicting_columns(
        make_df(spark_at_scale, VECTOR_SCHEMA, rows).repartition(2)
    )
    result = cluster_vectors(
        vectors_df, clusters=9, dimensions=7, rounds=3, shard_columns=shard_columns
    )
    assignments, centroids = reference_kmeans(rows, 9, 7, 3)
    assert collect_sorted_rows(result.assignments) == assignments
    distances_by_cluster = [
        [distance for _, cluster, distance in assignments if cluster == i]
        for i in range(9)
    ]
    assert collect_sorted_rows(result.clusters) == [
        (i, centroids[i], len(distances), sum(distances))
        for i, distances in enumerate(distances_by_cluster)
    ]


def test_large_components_are_compared_exactly(spark):
    rows = list(
        enumerate(
            [
                [4e15, 0.0],
                [4e15, 0.5],
                [-4e15, 1.0],
                [-3e15, 0.0],
                [0.0, 2e6],
                [4e15, 0.25],
            ]
        )
    )
    vectors_df = make_df(spark, VECTOR_SCHEMA, [*rows, (9, [1e300, 0.0])])
    result = cluster_vectors(
        vectors_df, clusters=3, dimensions=2, rounds=2, shard_columns=1
    )
    expected = [
        (vec_id, cluster, distance if distance < 2**63 else None)
        for vec_id, cluster, distance in reference_kmeans(rows, 3, 2, 2)[0]
    ]
    assert collect_sorted_rows(result.assignments) == expected and any(
        row[2] is None for row in expected
    )


def test_handles_fewer_vectors_than_clusters_null_ids_and_empty_input(spark):
    vectors_df = make_df(spark, VECTOR_SCHEMA, [(None, [1.0]), (7, [-0.0001])])
    result = cluster_vectors(vectors_df, clusters=4, dimensions=1, rounds=1)
    assert collect_sorted_rows(result.assignments) == [(None, 1, 0), (7, 0, 0)]
    assert collect_sorted_rows(result.clusters) == [(0, [-1], 1, 0), (1, [1024], 1, 0)]
    empty_result = cluster_vectors(
        vectors_df.limit(0), clusters=4, dimensions=1, rounds=1
    )
    assert empty_result.assignments.collect() == empty_result.clusters.collect() == []


def test_embedding_clusters_query_matches_reference_on_sample_data(spark, small_dir):
    rows = collect_sorted_rows(
        queries.read_table(spark, small_dir, "embeddings").select("vec_id", "embedding")
    )
    assignments, centroids = reference_kmeans(rows, 8, 64, 10, seed=3)
    inertias = [
        sum(distance for _, cluster, distance in assignments if cluster == i)
        for i in range(8)
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (vec_id, cluster, distance, inertias[cluster], sum(inertias), digests[cluster])
        for vec_id, cluster, distance in assignments
    ]
    assert collect_sorted_rows(queries.embedding_clusters(spark, small_dir)) == expected
