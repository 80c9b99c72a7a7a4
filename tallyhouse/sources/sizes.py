"""Size estimates from Spark's optimizer, for tuning decisions that Spark does not make automatically."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the planner's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def estimate_rows_per_file(rows: DataFrame) -> int:
    """Return a row limit per file that lets even a small table be read back in parallel."""
    return 20_000 if fits_broadcast(rows) else 1_000_000
