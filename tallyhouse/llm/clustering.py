"""K-means clustering (Lloyd's algorithm), sharded by dimension and computed in exact integer arithmetic.

The input matrix is split once into tiles, each a block of rows by a shard of columns. Squared distance is a sum
over the columns, so each iteration has three steps:

1. Each tile computes partial distances from its rows to its shard's slice of the centroids.
2. ``reduceByKey`` sums the partial distances per block, and each row is assigned to the nearest centroid.
3. The labels are joined back to the block's tiles, and each shard averages its columns to update its slice.

No task in an iteration needs a full vector or centroid. Tiles stay cached in place; only distances, labels and
sums are shuffled. Blocks are consecutive input rows, so large clusters and duplicate vectors do not cause skew.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    forall,
    inline,
    isnull,
    lit,
    sequence,
    sha2,
    size,
    transform,
    try_sum,
    when,
)

from tallyhouse.llm.arrays import mark_run_starts
from tallyhouse.llm.cluster import ship_library
from tallyhouse.sources.scratch import materialize, release_materialized
from tallyhouse.sources.sizes import get_shuffle_partitions

SCALE = 1024
SHARD_COLUMNS = 16
# Maximum number of elements in a block's vector matrix, and in its matrix of distances to all centroids.
BLOCK_CELLS = 1 << 20
# Centroids are collected to the driver between iterations, so their total number of components is capped.
MAX_CENTROID_CELLS = 1 << 24

_TILE_SCHEMA = "block long, shard int, ids array<long>, cells binary"
_CLUSTER_SUM_SCHEMA = (
    "shard int, cluster int, position int, total decimal(38,0), members long"
)
_INT64_LIMIT = 1 << 63


@dataclass(frozen=True)
class ClusteringResult:
    """Cluster assignments and per-cluster statistics.

    ``assignments`` has each vector's id, ``cluster`` and squared ``distance``, with components in units of 1 / scale.
    ``clusters`` has one row per ``cluster``: its ``centroid``, size (``members``) and summed distance (``inertia``).
    """

    assignments: DataFrame
    clusters: DataFrame


def cluster_vectors(
    vectors: DataFrame,
    *,
    clusters: int,
    dimensions: int,
    rounds: int = 10,
    id_column: str = "vec_id",
    vector: str = "embedding",
    scale: int = SCALE,
    seed: int = 0,
    shard_columns: int = SHARD_COLUMNS,
) -> ClusteringResult:
    """Quantize components to ``floor(scale * x)``, run ``rounds`` k-means iterations, then do a final assignment.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<id>``, numbered in that order. If
    there are fewer vectors than ``clusters``, fewer clusters are returned. Ties go to the lowest cluster number.
    Each centroid is updated to the floor of its members' mean; an empty cluster keeps its centroid. The result is
    independent of the partitioning.

    A vector is dropped if it is null, its length differs from ``dimensions``, or any component is null, non-finite
    or outside the int64 range after scaling. Distances are compared exactly at any magnitude; one that overflows
    int64 is reported as null, as is its cluster's inertia. Duplicate rows are counted individually. Rows with a
    null id are included, but are chosen last as initial centroids. Other columns are not read, and empty input
    produces empty results.
    """
    if min(clusters, dimensions, scale, shard_columns) < 1 or rounds < 0:
        raise ValueError(
            "the numbers of clusters, dimensions and columns, and the scale, are positive"
        )
    if clusters * dimensions > MAX_CENTROID_CELLS:
        raise ValueError(
            f"the centroids may have {MAX_CENTROID_CELLS} components in all"
        )
    spark = vectors.sparkSession
    ship_library(spark)
    points = _quantize_vectors(vectors, id_column, vector, dimensions, scale)
    shard_bounds = range(shard_columns, dimensions, shard_columns)
    centroid_slices = np.hsplit(
        _init_centroids(points, clusters, seed).reshape(-1, dimensions), shard_bounds
    )

    stored = materialize(
        _build_tiles(
            points,
            dimensions,
            shard_bounds,
            max(BLOCK_CELLS // max(clusters, dimensions), 1),
        )
    )
    num_partitions = max(min(get_shuffle_partitions(spark), stored.count()), 1)
    # If an executor is lost, its cached partitions are recomputed from the materialized tiles.
    tiles = stored.drop("ids").repartition(num_partitions, "block", "shard").persist()
    try:
        for iteration in range(rounds + 1):
            slice_broadcasts = [
                spark.sparkContext.broadcast(centroid_slice)
                for centroid_slice in centroid_slices
            ]
            distances = _compute_distances(tiles, slice_broadcasts, num_partitions)
            if iteration < rounds:
                centroid_slices = _update_centroid_slices(
                    tiles, distances, centroid_slices
                )
            else:
                assignments = materialize(_assign_clusters(stored, distances))
            distances.cleanShuffleDependencies()
            for slice_broadcast in slice_broadcasts:
                slice_broadcast.destroy()
    finally:
        tiles.unpersist()
    release_materialized(stored)
    return ClusteringResult(
        assignments.withColumnRenamed("id", id_column),
        _summarize_clusters(assignments, np.hstack(centroid_slices)),
    )


def compute_partial_distances(tile: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances from a tile's rows to a slice of the centroids, with one column per centroid."""
    dtype = _select_safe_dtype(
        tile.shape[1] * (_max_abs(tile) + _max_abs(centroids)) ** 2
    )
    tile = tile.astype(dtype)
    centroids = centroids.astype(dtype)
    squared_norms = (tile * tile).sum(axis=1)[:, None] + (centroids * centroids).sum(
        axis=1
    )
    return _downcast(squared_norms - 2 * (tile @ centroids.T))


def _quantize_vectors(
    vectors: DataFrame, id_column: str, vector: str, dimensions: int, scale: int
) -> DataFrame:
    scaled = transform(vectors[vector], lambda x: x.cast("double") * scale)
    scaled_df = vectors.select(
        vectors[id_column].cast("long").alias("id"), scaled.alias("point")
    )
    # Spark orders NaN above every number, so this range check also rejects NaN.
    fits_int64 = forall(
        "point", lambda x: coalesce(F.abs(x) < float(_INT64_LIMIT), lit(False))
    )
    valid_df = scaled_df.filter((size("point") == dimensions) & fits_int64)
    return valid_df.withColumn("point", transform("point", lambda x: floor(x)))


def _init_centroids(points: DataFrame, clusters: int, seed: int) -> np.ndarray:
    sort_key = sha2(concat(lit(f"{seed}:"), col("id").cast("string")), 256)
    return np.array(
        [
            row.point
            for row in points.orderBy(sort_key.asc_nulls_last(), "point").take(clusters)
        ],
        np.int64,
    )


def _build_tiles(
    points: DataFrame, dimensions: int, shard_bounds: range, rows_per_block: int
) -> DataFrame:
    """Split each partition into row blocks and each block into tiles. A block's first tile stores its ids."""

    def split_into_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch.slice(start, rows_per_block)
            for batch in batches
            for start in range(0, len(batch), rows_per_block)
        )
        for block_id, block in enumerate(blocks, TaskContext.get().partitionId() << 32):
            tiles = np.hsplit(
                block["point"].flatten().to_numpy().reshape(-1, dimensions),
                shard_bounds,
            )
            yield pa.record_batch(
                {
                    "block": np.full(len(tiles), block_id, np.int64),
                    "shard": np.arange(len(tiles), dtype=np.int32),
                    "ids": pa.ListArray.from_arrays(
                        [0] + [len(block)] * len(tiles), block["id"]
                    ),
                    "cells": [_serialize_array(tile) for tile in tiles],
                }
            )

    return points.mapInArrow(split_into_tiles, _TILE_SCHEMA)


def _compute_distances(
    tiles: DataFrame, slice_broadcasts: list[Broadcast], num_partitions: int
) -> RDD:
    """Return each block's squared distances to all centroids. Tasks fetch only the broadcast slices they need."""

    def add_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        dtype = _select_safe_dtype(_max_abs(left) + _max_abs(right))
        return _downcast(left.astype(dtype) + right.astype(dtype))

    partial_distances = tiles.rdd.map(
        lambda tile: (
            tile.block,
            compute_partial_distances(
                _deserialize_array(tile.cells), slice_broadcasts[tile.shard].value
            ),
        )
    )
    return partial_distances.reduceByKey(
        add_distances,
        num_partitions,
        lambda block_id: (block_id >> 32) + (block_id & 0xFFFFFFFF),
    )


def _update_centroid_slices(
    tiles: DataFrame, distances: RDD, centroid_slices: list[np.ndarray]
) -> list[np.ndarray]:
    """Cogroup each block's cluster labels with its tiles and recompute the per-cluster means of every shard."""

    def sum_by_cluster(tile: pa.Table, label_table: pa.Table) -> pa.Table:
        values = _deserialize_array(tile["cells"][0].as_py())
        labels = _deserialize_array(label_table["labels"][0].as_py())
        order = np.argsort(labels, kind="stable")
        width = values.shape[1]
        group_starts = np.flatnonzero(mark_run_starts(labels[order]))
        totals = np.add.reduceat(
            values[order].astype(_select_safe_dtype(len(values) * _max_abs(values))),
            group_starts,
        )
        return pa.table(
            {
                "shard": pa.repeat(tile["shard"][0], totals.size),
                "cluster": np.repeat(labels[order[group_starts]], width).astype(
                    np.int32
                ),
                "position": np.tile(
                    np.arange(width, dtype=np.int32), len(group_starts)
                ),
                "total": pa.array(totals.ravel().tolist(), pa.decimal128(38, 0)),
                "members": np.repeat(np.diff(group_starts, append=len(labels)), width),
            }
        )

    labels_rdd = distances.mapValues(
        lambda block_distances: _serialize_array(block_distances.argmin(axis=1))
    )
    labels_df = tiles.sparkSession.createDataFrame(
        labels_rdd, "block long, labels binary"
    )
    labels_df = labels_df.withColumn(
        "shard", explode(sequence(lit(0), lit(len(centroid_slices) - 1)))
    )
    partial_sums = (
        tiles.groupBy("block", "shard")
        .cogroup(labels_df.groupBy("block", "shard"))
        .applyInArrow(sum_by_cluster, _CLUSTER_SUM_SCHEMA)
    )
    floored_mean = expr(
        "(sum(total) - pmod(sum(total), sum(members))) div sum(members)"
    )
    means = (
        partial_sums.groupBy("shard", "cluster", "position").agg(floored_mean).toArrow()
    )
    shard, cluster, position, mean = (column.to_numpy() for column in means.columns)
    updated_slices = [centroid_slice.copy() for centroid_slice in centroid_slices]
    for shard_id, centroid_slice in enumerate(updated_slices):
        centroid_slice[cluster[shard == shard_id], position[shard == shard_id]] = mean[
            shard == shard_id
        ]
    return updated_slices


def _assign_clusters(stored: DataFrame, distances: RDD) -> DataFrame:
    def find_nearest_centroids(block_id: int, block_distances: np.ndarray) -> tuple:
        min_distances = [
            distance if distance < _INT64_LIMIT else None
            for distance in block_distances.min(axis=1).tolist()
        ]
        return block_id, block_distances.argmin(axis=1).tolist(), min_distances

    schema = "block long, cluster array<int>, distance array<long>"
    nearest_df = stored.sparkSession.createDataFrame(
        distances.map(lambda pair: find_nearest_centroids(*pair)),
        schema,
        verifySchema=False,
    )
    ids_df = stored.filter(col("shard") == 0).select("block", col("ids").alias("id"))
    return ids_df.join(nearest_df, "block").select(
        inline(arrays_zip("id", "cluster", "distance"))
    )


def _summarize_clusters(assignments: DataFrame, centroids: np.ndarray) -> DataFrame:
    cluster_ids = np.arange(len(centroids), dtype=np.int32)
    centroid_array = pa.array(list(centroids), pa.list_(pa.int64()))
    centroids_df = assignments.sparkSession.createDataFrame(
        pa.table({"cluster": cluster_ids, "centroid": centroid_array})
    )
    inertia = when(count("distance") == count("*"), try_sum("distance"))
    stats_df = assignments.groupBy("cluster").agg(
        count("*").alias("members"), inertia.alias("inertia")
    )
    zero_filled = {
        name: when(isnull("members"), 0).otherwise(col(name))
        for name in ("members", "inertia")
    }
    return centroids_df.join(stats_df, "cluster", "left").withColumns(zero_filled)


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max()), -int(values.min()))


def _select_safe_dtype(bound: int) -> type:
    """Return int64 if it can hold values up to ``bound``, otherwise ``object`` for arbitrary-precision integers."""
    return np.int64 if bound < _INT64_LIMIT else object


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(-_max_abs(values) - 1))


def _serialize_array(values: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, _downcast(values), allow_pickle=False)
    return buffer.getvalue()


def _deserialize_array(data: bytes) -> np.ndarray:
    return np.load(io.BytesIO(data))
