"""Cluster utilities for the text operators: shipping the library to executors and cleaning up shuffle files."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.sources.scratch import materialize, new_temp_path

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shipped_app_ids: set[str] = set()
_active_materializations: dict[SparkSession, tuple[int, str]] = {}
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable in the application's Python workers, whether or not it is installed there."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent.parent
    with _lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module_path in sorted(package_dir.rglob("*.py")):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        zip_path = f"{new_temp_path(spark)}/{package_dir.name}.zip"
        HadoopFileSystem(spark).create(zip_path, zip_buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame with zstd compression and delete its shuffle files immediately.

    Intended for steps that shuffle full document text. Spark otherwise keeps shuffle files until the next garbage
    collection, so a multi-step operator would need disk space for all of its shuffles at once. The session's
    original cleanup setting is restored once the last concurrent call finishes.
    """
    spark = df.sparkSession
    with _lock:
        active_count, original_setting = _active_materializations.get(
            spark, (0, spark.conf.get(SHUFFLE_CLEANUP_SETTING))
        )
        _active_materializations[spark] = active_count + 1, original_setting
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df, compression="zstd")
    finally:
        with _lock:
            active_count, original_setting = _active_materializations.pop(spark)
            if active_count > 1:
                _active_materializations[spark] = active_count - 1, original_setting
            else:
                spark.conf.set(SHUFFLE_CLEANUP_SETTING, original_setting)
