"""Warehouse implementations backed by Parquet tables in a folder or by a relational database."""

from __future__ import annotations

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model.schema import TABLES
from tallyhouse.operators.constraints import cascade_delete
from tallyhouse.operators.tables import (
    Field,
    Table,
    conform_to_schema,
    trim_excess_padding,
    group_by_dependency_level,
    with_dependents,
    with_serial_key,
)
from tallyhouse.parallel import run_concurrently
from tallyhouse.sources.database import Database, is_duplicate_key, literal, quote_table
from tallyhouse.sources.store import TableStore, TableVersion

log = logging.getLogger(__name__)


class Warehouse(ABC):
    """Base class for warehouse storage backends. Every write is atomic."""

    def __init__(self, spark: SparkSession, tables: Sequence[Table]):
        self.spark = spark
        self.tables = tuple(tables)

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Return the table's stored rows."""

    @abstractmethod
    def staged(
        self, table_dfs: Mapping[Table, DataFrame], emptied: Sequence[Table] = ()
    ) -> AbstractContextManager[Callable[[], None]]:
        """Stage the data for a ``replace`` and yield a callback that publishes it."""

    @abstractmethod
    def insert(self, table: Table, df: DataFrame) -> None:
        """Insert rows that already conform to the table's schema."""

    def replace(
        self, table_dfs: Mapping[Table, DataFrame], emptied: Sequence[Table] = ()
    ) -> None:
        """Overwrite the given tables, parents first, and truncate the tables in ``emptied``.

        Any other table that references one of them is also truncated to preserve referential integrity.
        """
        with self.staged(table_dfs, emptied) as publish:
            publish()

    def truncate(self, table: Table) -> None:
        """Remove all rows from a table and from every dependent table, keeping their definitions."""
        self.replace({}, emptied=[table])

    def append(self, table: Table, batch_df: DataFrame, load_time: datetime) -> None:
        """Append a batch, matching columns by name.

        Missing audit timestamps default to ``load_time``. Missing serial keys continue from the current maximum.
        """
        if table.serial_key and table.key not in batch_df.columns:
            batch_df = with_serial_key(
                batch_df,
                table,
                after=self.read(table).agg(F.max(table.key)).first()[0] or 0,
            )
        self.insert(
            table,
            conform_to_schema(trim_excess_padding(batch_df, table), table, load_time),
        )


class FolderWarehouse(Warehouse):
    """Warehouse stored as Parquet tables under a single folder."""

    def __init__(
        self, spark: SparkSession, folder: str, tables: Sequence[Table] = TABLES
    ):
        super().__init__(spark, tables)
        self.store = TableStore(spark, folder)

    def read(self, table: Table) -> DataFrame:
        return self.store.read_version(self._version(table))

    @contextmanager
    def staged(
        self, table_dfs: Mapping[Table, DataFrame], emptied: Sequence[Table] = ()
    ) -> Iterator[Callable]:
        affected_tables = with_dependents([*table_dfs, *emptied], self.tables)
        versions = {
            table.name: self._version(table).with_folders([])
            for table in affected_tables
        }
        for level in group_by_dependency_level(table_dfs):
            staged_versions = run_concurrently(
                self.spark, lambda table: self.write(table, table_dfs[table]), level
            )
            versions.update(zip([table.name for table in level], staged_versions))
        yield lambda: self.store.publish(versions)

    def write(self, table: Table, df: DataFrame) -> TableVersion:
        log.info("writing %s", table.name)
        return self.store.stage(table.name, df)

    def insert(self, table: Table, df: DataFrame) -> None:
        self.store.append({table.name: df})

    def delete(self, keys_to_delete: Mapping[Table, DataFrame]) -> None:
        """Atomically delete the rows with the given keys, cascading to all rows that reference them."""
        table_dfs = {
            table: self.read(table)
            for table in with_dependents(keys_to_delete, self.tables)
        }
        self.store.replace(
            {
                table.name: df
                for table, df in cascade_delete(table_dfs, keys_to_delete).items()
            }
        )

    def _version(self, table: Table) -> TableVersion:
        return (
            self.store.version(table.name)
            if table.name in self.store
            else TableVersion(table.schema)
        )


class DatabaseWarehouse(Warehouse):
    """Warehouse stored in a relational database. By default, missing tables are created with their constraints.

    Executors insert into staging tables, and a single transaction then copies the rows into the target tables.
    """

    ATTEMPTS = 3

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        tables: Sequence[Table] = TABLES,
        schema: str | None = None,
        *,
        create_missing: bool = True,
    ):
        super().__init__(spark, tables)
        self.database = database
        self._prefix = f"{schema}." if schema else ""
        for table in with_dependents(self.tables, self.tables):
            if create_missing and not database.has_table(spark, self._name(table)):
                self._create(table)

    def read(self, table: Table) -> DataFrame:
        return self.database.read(self.spark, self._name(table), split_by=table.key)

    @contextmanager
    def staged(
        self, table_dfs: Mapping[Table, DataFrame], emptied: Sequence[Table] = ()
    ) -> Iterator[Callable]:
        children_first = [
            self._name(table)
            for table in reversed(with_dependents([*table_dfs, *emptied], self.tables))
        ]
        with self._staging(table_dfs) as copy_statements:
            yield lambda: self.database.execute(
                self.spark, *self.database.emptying(children_first), *copy_statements
            )

    def insert(self, table: Table, df: DataFrame) -> None:
        with self._staging({table: df}) as copy_statements:
            self.database.execute(self.spark, *copy_statements)

    @contextmanager
    def _staging(self, table_dfs: Mapping[Table, DataFrame]) -> Iterator[list[str]]:
        """Load one staging table per target and yield the SQL statements that copy them over, parents first."""
        staging_names: dict[Table, str] = {}
        try:
            for table in table_dfs:
                name = f"{self._prefix}staging_{uuid.uuid4().hex}"
                columns = {
                    f.name: self.database.staging_type(f.type, f.name == table.key)
                    for f in table.fields
                }
                self.database.create_table(self.spark, name, columns, table.key)
                staging_names[table] = name
            run_concurrently(
                self.spark,
                lambda table: self._fill(staging_names[table], table_dfs[table]),
                table_dfs,
            )
            parents_first = [
                table
                for level in group_by_dependency_level(table_dfs)
                for table in level
            ]
            yield [
                self.database.copying(staging_names[t], self._name(t), self._columns(t))
                for t in parents_first
            ]
        finally:
            for name in staging_names.values():
                self.database.execute(self.spark, f"DROP TABLE {quote_table(name)}")

    def _fill(self, staging_table: str, df: DataFrame) -> None:
        """Load a staging table, retrying on duplicate key errors.

        If an executor is lost just after a commit, its task is retried and violates the primary key.
        The table is then truncated and reloaded, so no row is lost or duplicated.
        """
        for attempt in range(1, self.ATTEMPTS + 1):
            try:
                return self.database.insert(df, staging_table)
            except Exception as error:
                if attempt == self.ATTEMPTS or not is_duplicate_key(error):
                    raise
            log.warning(
                "a key was inserted twice; starting over (attempt %d)", attempt + 1
            )
            self.database.execute(self.spark, *self.database.emptying([staging_table]))

    def _name(self, table: Table) -> str:
        return self._prefix + table.name

    def _compared(self, table: Table) -> list[Field]:
        return [
            f
            for f in table.fields
            if f.name == table.key
            or f.unique
            or f.allowed
            or f.references in self.tables
        ]

    def _columns(self, table: Table) -> dict[str, str]:
        constrained_fields = self._compared(table)
        return {
            f.name: self.database.column_type(
                f.type, f.max_length, f in constrained_fields
            )
            for f in table.fields
        }

    def _create(self, table: Table) -> None:
        columns, constraints = self._columns(table), []
        for field in self._compared(table):
            column = self.database.compared_as(field.name, columns[field.name])
            if field.unique:
                constraints.append(f"UNIQUE ({column})")
            if field.allowed:
                allowed = [
                    self.database.compared_value(value) for value in field.allowed
                ]
                constraints.append(
                    f"CHECK ({column} IN ({', '.join(map(literal, allowed))}))"
                )
            if field.references in self.tables:
                parent = quote_table(self._name(field.references))
                constraints.append(
                    f"FOREIGN KEY ({column}) REFERENCES {parent} ON DELETE CASCADE"
                )
        self.database.create_table(
            self.spark, self._name(table), columns, table.key, constraints
        )
