"""Versioned, file-based tables that are updated by staging data and then publishing it atomically.

Spark's overwrite mode clears a directory before writing, so a failed job loses the old table and a job
cannot read the table it is replacing. Here, every write goes to a new directory, and a small manifest
listing each table's current directories is created last. Commits are atomic, even across multiple tables.
Replaced directories are kept until ``purge`` is called, so concurrent readers are unaffected.

Only one application may write to a store at a time.
"""

from __future__ import annotations

import copy
import dataclasses
import itertools
import json
import posixpath
import re
import threading
import time
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import backticked
from tallyhouse.parallel import run_concurrently
from tallyhouse.sources.files import HadoopFileSystem


@dataclass(frozen=True)
class TableLayout:
    """A table's file format, format options and partition column."""

    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    partition_by: str | None = None

    def write(self, df: DataFrame, path: str) -> None:
        partition_col = self.partition_by
        # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
        writer = (
            df.hint("rebalance", partition_col).write.partitionBy(partition_col)
            if partition_col
            else df.write
        )
        writer.format(self.format).options(**self.options).save(path)


PARQUET_LAYOUT = TableLayout()
# Matches the names of the data directories that the store creates.
_DATA_DIR_PATTERN = re.compile("[0-9a-f]{32}")


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table: its schema and the fully written directories that contain its data."""

    schema: StructType
    folders: tuple[str, ...] = ()
    layout: TableLayout = PARQUET_LAYOUT

    def without(self, *columns: str) -> TableVersion:
        """Return a version with the same files and the given columns dropped from the schema."""
        return dataclasses.replace(
            self, schema=StructType([f for f in self.schema if f.name not in columns])
        )

    def with_folders(self, paths: Iterable[str]) -> TableVersion:
        return dataclasses.replace(self, folders=tuple(paths))


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = HadoopFileSystem(spark)
        self.root = self._files.qualified(root)
        self._lock = threading.RLock()
        self._latest: dict | None = None

    def __contains__(self, name: str) -> bool:
        return name in self._manifest()["tables"]

    def version(self, name: str) -> TableVersion:
        tables = self._manifest()["tables"]
        if name not in tables:
            raise KeyError(f"no table {name!r} in {self.root}")
        entry = tables[name]
        return TableVersion(
            StructType.fromJson(entry["schema"]),
            tuple(entry["folders"]),
            TableLayout(**entry["layout"]),
        )

    def mark(self, name: str) -> str | int | None:
        """Return a progress marker that was published with a table update, or None if it is not set."""
        return self._manifest()["marks"].get(name)

    def read(self, name: str) -> DataFrame:
        """Read a table's current version. Later commits do not affect the returned DataFrame."""
        return self.read_version(self.version(name))

    def read_version(self, version: TableVersion) -> DataFrame:
        layout = version.layout
        if not version.folders:
            null_exprs = [
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {backticked(f.name)}"
                for f in version.schema
            ]
            return self.spark.range(0).selectExpr(null_exprs)

        def build_reader():
            return (
                self.spark.read.format(layout.format)
                .options(**layout.options)
                .schema(version.schema)
            )

        if not layout.partition_by:
            return build_reader().load(list(version.folders))
        paths_by_base = itertools.groupby(sorted(version.folders), posixpath.dirname)
        dfs = [
            build_reader().option("basePath", base_path).load(list(paths))
            for base_path, paths in paths_by_base
        ]
        return reduce(DataFrame.unionByName, dfs).select(*version.schema.names)

    def stage(
        self, name: str, df: DataFrame, layout: TableLayout = PARQUET_LAYOUT
    ) -> TableVersion:
        """Write a DataFrame to a new directory. Readers do not see it until the returned version is published."""
        data_dir = self._new_folder(name)
        layout.write(df, data_dir)
        partition_col = layout.partition_by
        paths = (
            [f"{data_dir}/{partition}" for partition in self._files.names_in(data_dir)]
            if partition_col
            else [data_dir]
        )
        return TableVersion(df.schema, tuple(paths), layout)

    def stage_append(self, name: str, df: DataFrame) -> TableVersion:
        """Stage an append using the table's existing layout, without rewriting existing data."""
        if name not in self:
            return self.stage(name, df)
        current = self.version(name)
        return self.extended(
            name, self.stage(name, df.to(current.schema), current.layout)
        )

    def extended(self, name: str, staged: TableVersion) -> TableVersion:
        """Return the table's next version with ``staged`` appended. The schema and layout must match."""
        existing_paths = self.version(name).folders if name in self else ()
        return staged.with_folders(existing_paths + staged.folders)

    def stage_split(
        self, name: str, df: DataFrame, condition: Column
    ) -> tuple[TableVersion, TableVersion]:
        """Stage a DataFrame in one pass as two versions: rows matching ``condition``, and all others."""
        data_dir = self._new_folder(name)
        df.withColumn("side", when(condition, "in").otherwise("out")).write.partitionBy(
            "side"
        ).parquet(data_dir)
        partitions = self._files.names_in(data_dir)
        matched, unmatched = (
            [f"{data_dir}/{side}"] if side in partitions else []
            for side in ("side=in", "side=out")
        )
        return TableVersion(df.schema, tuple(matched)), TableVersion(
            df.schema, tuple(unmatched)
        )

    def publish(
        self,
        versions: Mapping[str, TableVersion],
        marks: Mapping[str, str | int] | None = None,
    ) -> None:
        """Atomically commit the given table versions and progress markers."""
        with self._lock:
            manifest = copy.deepcopy(self._manifest())
            manifest["marks"].update(marks or {})
            for name, version in versions.items():
                manifest["tables"][name] = {
                    "schema": version.schema.toNullable().jsonValue(),
                    "folders": version.folders,
                    "layout": dataclasses.asdict(version.layout),
                }
            self._make_current(manifest)

    @contextmanager
    def publishing(self, versions: Mapping[str, TableVersion]) -> Iterator[None]:
        """Publish versions that accompany an external change, and roll them back if the ``with`` block fails."""
        previous_manifest = self._manifest()
        self.publish(versions)
        try:
            yield
        except BaseException:
            self._make_current(previous_manifest)
            raise

    def stage_all(self, tables: Mapping[str, DataFrame]) -> dict[str, TableVersion]:
        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, lambda name: self.stage(name, tables[name]), tables
                ),
            )
        )

    def replace(
        self,
        tables: Mapping[str, DataFrame],
        marks: Mapping[str, str | int] | None = None,
    ) -> None:
        self.publish(self.stage_all(tables), marks)

    def stage_appends(self, tables: Mapping[str, DataFrame]) -> dict[str, TableVersion]:
        versions = run_concurrently(
            self.spark, lambda name: self.stage_append(name, tables[name]), tables
        )
        return dict(zip(tables, versions))

    def append(self, tables: Mapping[str, DataFrame]) -> None:
        self.publish(self.stage_appends(tables))

    def save(
        self, name: str, df: DataFrame, layout: TableLayout = PARQUET_LAYOUT
    ) -> DataFrame:
        """Replace one table and read it back."""
        version = self.stage(name, df, layout)
        self.publish({name: version})
        return self.read_version(version)

    def compact(self, name: str) -> None:
        """Rewrite a table to consolidate the directories created by repeated appends."""
        version = self.version(name)
        df = self.read_version(version)
        self.save(
            name,
            df if version.layout.partition_by else df.hint("rebalance"),
            version.layout,
        )

    def replace_partitions(self, name: str, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` and leave the others unchanged."""
        current = self.version(name)
        if not current.layout.partition_by:
            raise ValueError(f"table {name!r} has no partitions")
        staged_paths = self.stage(name, df.to(current.schema), current.layout).folders
        replaced_partitions = {posixpath.basename(path) for path in staged_paths}
        unchanged_paths = [
            path
            for path in current.folders
            if posixpath.basename(path) not in replaced_partitions
        ]
        self.publish({name: current.with_folders([*unchanged_paths, *staged_paths])})

    def attach(self, paths: Mapping[str, str]) -> None:
        """Register existing Parquet data as tables without copying it. The source files are never modified."""
        versions = {
            name: TableVersion(
                self.spark.read.parquet(path).schema, (self._files.qualified(path),)
            )
            for name, path in paths.items()
        }
        self.publish(versions)

    def written_folders(self, name: str) -> list[str]:
        """List all data directories written for a table, whether current, replaced or never published."""
        table_dir = f"{self.root}/{name}"
        return [
            f"{table_dir}/{entry}"
            for entry in self._files.names_in(table_dir)
            if _DATA_DIR_PATTERN.fullmatch(entry)
        ]

    def read_written(self, name: str, schema: StructType) -> DataFrame:
        """Read all ``written_folders`` of an unpartitioned Parquet table."""
        return self.read_version(
            TableVersion(schema, tuple(self.written_folders(name)))
        )

    def retired_folders(self, retention: timedelta = timedelta(0)) -> list[str]:
        """List replaced and orphaned directories that no table has referenced within the ``retention`` period."""
        cutoff, manifest, referenced = (
            time.time() - retention.total_seconds(),
            self._manifest(),
            set(),
        )
        while True:
            referenced |= {
                path
                for entry in manifest["tables"].values()
                for path in entry["folders"]
            }
            if manifest["number"] <= 1 or manifest.get("published_at", 0) <= cutoff:
                break
            manifest = json.loads(
                self._files.read_text(self._manifest_path(manifest["number"] - 1))
            )
        referenced_parents, unreferenced = {
            posixpath.dirname(path) for path in referenced
        }, []
        for name in self._files.names_in(self.root):
            for data_dir in self.written_folders(name):
                partitions = (
                    self._files.names_in(data_dir)
                    if data_dir in referenced_parents
                    else []
                )
                unreferenced += [
                    path
                    for path in [f"{data_dir}/{part}" for part in partitions]
                    or [data_dir]
                    if path not in referenced
                ]
        return [
            path
            for path in unreferenced
            if not retention or self._files.modified_at(path) <= cutoff
        ]

    def purge(self, retention: timedelta = timedelta(0)) -> list[str]:
        """Delete the ``retired_folders`` written by this run, and return those of other runs without deleting them.

        Current tables and attached inputs are never deleted, so a purge is safe to interrupt. The retention period
        should be longer than any in-progress read or unpublished write.
        """
        expired_paths = self.retired_folders(retention)
        skipped_paths = [path for path in expired_paths if not self._files.is_own(path)]
        for path in filter(self._files.is_own, expired_paths):
            self._files.remove(path)
        return skipped_paths

    def _new_folder(self, name: str) -> str:
        return self._files.new_folder(f"{self.root}/{name}")

    def _make_current(self, manifest: dict) -> None:
        with self._lock:
            next_manifest = manifest | {
                "number": self._manifest()["number"] + 1,
                "published_at": time.time(),
            }
            self._files.create_text(
                self._manifest_path(next_manifest["number"]), json.dumps(next_manifest)
            )

    def _manifest_path(self, number: int) -> str:
        return f"{self.root}/_manifests/{number:012d}.json"

    def _manifest(self) -> dict:
        """Return the latest manifest. The directory is listed once; later calls only check for the next number."""
        with self._lock:
            if self._latest is None:
                file_names = self._files.names_in(f"{self.root}/_manifests")
                number = (
                    int(file_names[-1].removesuffix(".json")) - 1 if file_names else 0
                )
                self._latest = {"number": number, "tables": {}, "marks": {}}
            while self._files.exists(
                next_path := self._manifest_path(self._latest["number"] + 1)
            ):
                self._latest = json.loads(self._files.read_text(next_path))
            return self._latest
