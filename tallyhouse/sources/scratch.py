"""Scratch storage in the cluster-wide shared directory configured by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import threading
import uuid
import weakref

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when

from tallyhouse.sources.files import HadoopFileSystem

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_temporary_roots: dict[str, str] = {}
_materialized_paths: weakref.WeakKeyDictionary[DataFrame, str] = (
    weakref.WeakKeyDictionary()
)
_lock = threading.RLock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's shared directory. It must be configured unless Spark is running in local mode."""
    sc = spark.sparkContext
    with _lock:
        if (
            shared_dir := spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
            or sc.getCheckpointDir()
        ):
            return shared_dir.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
        return sc.getCheckpointDir()


def get_output_dir(spark: SparkSession, target: str | None = None) -> str:
    """Return a job's output directory: ``target`` if given, otherwise a new path that outlives the application."""
    return (
        target.rstrip("/")
        if target
        else f"{get_shared_dir(spark)}/tallyhouse/output-{uuid.uuid4().hex}"
    )


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique path for intermediate files, which are deleted when the application exits."""
    parent = f"{get_shared_dir(spark)}/tallyhouse"
    with _lock:
        if parent not in _temporary_roots:
            _temporary_roots[parent] = HadoopFileSystem(spark).make_temporary_folder(
                parent
            )
        return HadoopFileSystem(spark).new_folder(_temporary_roots[parent])


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back. ``options`` are passed to the Parquet writer.

    This truncates the lineage in a way that survives executor loss, enables column pruning downstream,
    and gives the optimizer accurate size statistics.
    """
    path = new_temp_path(df.sparkSession)
    df.write.options(**options).parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    with _lock:
        _materialized_paths[materialized_df] = path
    return materialized_df


def materialize_split(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Materialize a DataFrame in one pass and return two results: rows matching ``condition``, and all others."""
    flagged_df = df.withColumn("_side", when(condition, 1).otherwise(0))
    path = new_temp_path(df.sparkSession)
    flagged_df.write.partitionBy("_side").parquet(path)
    materialized_df = df.sparkSession.read.schema(flagged_df.schema).parquet(path)
    return materialized_df.filter("_side = 1").drop("_side"), materialized_df.filter(
        "_side = 0"
    ).drop("_side")


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        with _lock:
            path = _materialized_paths.pop(df, None)
        if path:
            HadoopFileSystem(df.sparkSession).remove(path)
