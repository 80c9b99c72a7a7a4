"""Tables for external tools. Each is a plain directory at a fixed path that contains only the current data."""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import backticked
from tallyhouse.parallel import run_concurrently
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.sources.store import PARQUET_LAYOUT, TableLayout


class PlainTableStore:
    """Stores tables at ``<root>/<name>``. New data is staged under ``_work`` and then swapped in.

    Tables are swapped one at a time with two renames each, so a concurrent reader may need to retry. Use a
    ``TableStore`` if reads must never be interrupted. All renames are recorded in a journal before the first one
    runs, so a later run can complete or roll back an interrupted swap. Only one application may publish at a time.
    """

    def __init__(
        self, spark: SparkSession, root: str, layout: TableLayout = PARQUET_LAYOUT
    ):
        self.spark, self.layout = spark, layout
        self._files = HadoopFileSystem(spark)
        self.root = self._files.qualified(root)
        self._journal = f"{self.root}/_swaps/open.json"

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table as an external reader would. ``schema`` is only needed for formats that do not store one."""
        reader = self.spark.read.format(self.layout.format).options(
            **self.layout.options
        )
        return (reader.schema(schema) if schema else reader).load(self.location(name))

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Stage all tables, then swap them in. On failure, the previous tables are left in place or restored.

        A pending swap from an earlier run is completed first. Replaced tables are deleted if this run wrote them,
        and are otherwise kept under ``_replaced``.
        """
        fs = self._files
        self.recover()
        staging_dirs = {name: fs.new_folder(f"{self.root}/_work") for name in tables}
        write_ids = {
            name: posixpath.basename(directory)
            for name, directory in staging_dirs.items()
        }
        try:
            run_concurrently(
                self.spark,
                lambda name: self.layout.write(tables[name], staging_dirs[name]),
                tables,
            )
            fs.create_text(self._journal, json.dumps(write_ids))
            self.recover()
        except BaseException:
            self.recover(undo=True)
            for directory in filter(fs.is_own, staging_dirs.values()):
                fs.remove(directory)
            raise
        for directory in filter(
            fs.is_own, (self._aside(*entry) for entry in write_ids.items())
        ):
            fs.remove(directory)

    def recover(self, *, undo: bool = False) -> bool:
        """Complete the pending swap, or roll it back if ``undo`` is set, and return whether there was one.

        Nothing is deleted. Each table's progress is inferred from which of its directories exist, so recovery
        can itself be interrupted at any point and rerun in either direction.
        """
        fs = self._files
        if not fs.exists(self._journal):
            return False
        for name, write_id in json.loads(fs.read_text(self._journal)).items():
            table_dir = self.location(name)
            staging_dir = f"{self.root}/_work/{write_id}"
            backup_dir = self._aside(name, write_id)
            if undo:
                if not fs.exists(staging_dir):
                    fs.move(table_dir, staging_dir)
                if fs.exists(backup_dir):
                    fs.move(backup_dir, table_dir)
            elif fs.exists(staging_dir):
                if fs.exists(table_dir):
                    fs.move(table_dir, backup_dir)
                fs.move(staging_dir, table_dir)
        fs.move(
            self._journal,
            f"{self.root}/_swaps/{'undone' if undo else 'done'}-{uuid.uuid4().hex}.json",
        )
        return True

    def register(self, name: str, database: str | None = None) -> None:
        """Register a table as a temporary view, or as an external table in ``database`` if one is given."""
        if database is None:
            self.read(name).createOrReplaceTempView(name)
            return
        qualified_name = f"{backticked(database)}.{backticked(name)}"
        if not self.spark.catalog.tableExists(qualified_name):
            self.spark.catalog.createTable(
                qualified_name,
                self.location(name),
                self.layout.format,
                **self.layout.options,
            )
        self.spark.catalog.refreshTable(qualified_name)

    def _aside(self, name: str, write_id: str) -> str:
        return f"{self.root}/_replaced/{name}/{write_id}"
