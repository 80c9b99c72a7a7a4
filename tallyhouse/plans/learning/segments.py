"""Segment active customers by transaction count, mean transaction amount and account balance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    count,
    floor,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions import stored_money
from tallyhouse.model.snapshot import Snapshot
from tallyhouse.parallel import run_concurrently
from tallyhouse.sources.scratch import materialize, get_output_dir
from tallyhouse.sources.store import TableStore

FEATURES = ["log_count", "log_amount", "log_balance"]
# Side length of a grid cell, in standard deviations.
GRID_CELL_SIZE = 0.1
SEEDS = (1, 2, 3)
# Clustering has converged when at most this fraction of customers would be reassigned.
CONVERGENCE_THRESHOLD = 0.005
MAX_ITERATIONS = 100

Point = Sequence[float]


def build_spending_features(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the log-scaled transaction count, mean amount and balance of each customer with transactions."""
    spending = transactions.groupBy("customer_id").agg(
        count("*").alias("transactions"),
        F.sum(F.abs(stored_money("transaction_amount"))).alias("spend"),
        count(stored_money("transaction_amount")).alias("amounts"),
    )
    return customers.join(spending, "customer_id").select(
        "customer_id",
        log1p("transactions").alias("log_count"),
        log1p(
            coalesce(try_divide(F.col("spend").cast("double"), "amounts"), lit(0.0))
        ).alias("log_amount"),
        log1p(greatest(stored_money("account_balance"), lit(0))).alias("log_balance"),
    )


def with_segments(features: DataFrame, segments: int = 4) -> DataFrame:
    """Add a ``segment`` column by running k-means on features scaled to unit standard deviation.

    K-means makes many passes, so it is fitted on weighted grid cells, whose number does not grow with
    the customer count. A few passes over the full data then refine the centroids.
    """
    stddevs = features.agg(
        *[when(F.min(name) < F.max(name), stddev_pop(name)) for name in FEATURES]
    ).first()
    scaled_cols = [
        F.col(name) / stddev for name, stddev in zip(FEATURES, stddevs) if stddev
    ]
    if not scaled_cols:
        return features.withColumn("segment", lit(0))
    points = features.select(
        *[col.alias(f"axis_{i}") for i, col in enumerate(scaled_cols)]
    )
    centroids = _refine_centroids(
        points, _fit_grid_centroids(points, segments), segments
    )
    return features.withColumn(
        "segment", _find_nearest_centroid(scaled_cols, sorted(centroids))["segment"]
    )


def customer_segments(
    spark: SparkSession, data_dir: str, target: str | None = None, segments: int = 4
) -> DataFrame:
    """Segment the customers with transactions, and write the assignments and the segment means."""
    snapshot = Snapshot(spark, data_dir)
    store = TableStore(spark, get_output_dir(spark, target))
    assignments = with_segments(
        materialize(build_spending_features(snapshot.customers, snapshot.transactions)),
        segments,
    )
    means = assignments.groupBy("segment").agg(
        count("*").alias("customers"), *[avg(name).alias(name) for name in FEATURES]
    )
    store.replace({"customer_segments": assignments, "segment_means": means})
    return store.read("customer_segments")


def _fit_grid_centroids(points: DataFrame, num_segments: int) -> list[Point]:
    """Return the centroids of the lowest-cost k-means run, since a single run can waste a centroid on outliers."""
    cells = points.groupBy(
        *[floor(F.col(axis) / GRID_CELL_SIZE) for axis in points.columns]
    ).agg(
        count("*").alias("weight"), *[avg(axis).alias(axis) for axis in points.columns]
    )
    weighted_cells = materialize(cells.select("weight", *points.columns))
    vectors = VectorAssembler(inputCols=points.columns, outputCol="features").transform(
        weighted_cells
    )

    def fit(seed: int):
        return KMeans(
            k=num_segments, weightCol="weight", seed=seed, maxIter=25, tol=0.005
        ).fit(vectors)

    best_model = min(
        run_concurrently(points.sparkSession, fit, SEEDS),
        key=lambda model: model.summary.trainingCost,
    )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _refine_centroids(
    points: DataFrame, centroids: list[Point], num_segments: int
) -> list[Point]:
    """Run Lloyd's algorithm until the fraction of reassigned points is within the convergence threshold.

    While there are too few non-empty segments, the point farthest from its centroid seeds a new one,
    unless every point coincides with its centroid.
    """
    feature_cols = [F.col(name) for name in points.columns]
    for _ in range(MAX_ITERATIONS):
        assignments = points.select(
            "*", _find_nearest_centroid(feature_cols, centroids).alias("nearest")
        )
        segment_stats = (
            assignments.groupBy("nearest.segment")
            .agg(
                count("*").alias("points"),
                array(*map(avg, feature_cols)).alias("mean"),
                F.max(
                    struct("nearest.distance", array(*feature_cols).alias("point"))
                ).alias("farthest"),
            )
            .collect()
        )
        centroids, means = [centroids[row.segment] for row in segment_stats], [
            row.mean for row in segment_stats
        ]
        farthest = max(row.farthest for row in segment_stats)
        if len(centroids) < num_segments and farthest.distance > 0:
            centroids.append(farthest.point)
            continue
        reassigned_count = points.filter(
            _find_nearest_centroid(feature_cols, centroids)["segment"]
            != _find_nearest_centroid(feature_cols, means)["segment"]
        ).count()
        if reassigned_count <= CONVERGENCE_THRESHOLD * sum(
            row.points for row in segment_stats
        ):
            break
        centroids = means
    return centroids


def _find_nearest_centroid(
    feature_cols: Sequence[Column], centroids: Sequence[Point]
) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``segment``."""

    def build_distance_struct(segment: int, centroid: Point) -> Column:
        distance = sum(
            F.pow(col - coordinate, 2)
            for col, coordinate in zip(feature_cols, centroid)
        )
        return struct(distance.alias("distance"), lit(segment).alias("segment"))

    return array_min(
        array(
            *[
                build_distance_struct(segment, centroid)
                for segment, centroid in enumerate(centroids)
            ]
        )
    )
