"""Full refresh: map the sources, validate every row, and overwrite the warehouse tables.

Nothing is published until all tables and rejected rows are written, so a missing column, an unreadable source,
a failed write or a strict-mode violation leaves the warehouse unchanged. An interrupted refresh is safe to rerun.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.functions import LATEST_YEAR
from tallyhouse.model.feed import read_feed
from tallyhouse.model.mappings import (
    CONFLICTING_COLUMN,
    FEED_SOURCE,
    SOURCE_BY_TABLE,
    SOURCE_ROWS_COLUMN,
    map_table,
)
from tallyhouse.model.schema import (
    CAMPAIGN,
    CUSTOMERS,
    EDUCATION,
    MARITAL,
    TABLES,
    TRANSACTIONS,
)
from tallyhouse.model.warehouse import Warehouse
from tallyhouse.operators.audit import union_by_name
from tallyhouse.operators.constraints import (
    REASONS_COLUMN,
    faulty_rows,
    filter_valid_rows,
    with_rejection_reasons,
)
from tallyhouse.operators.tables import (
    Table,
    conform_to_schema,
    group_by_dependency_level,
)
from tallyhouse.parallel import run_steps, run_concurrently
from tallyhouse.sources.database import Database
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore, TableVersion

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableLoad:
    """A table's mapped rows, each with its ``source_rows`` count and, once validated, its rejection ``reasons``."""

    mapped: DataFrame
    screened: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return filter_valid_rows(self.screened).drop(
            SOURCE_ROWS_COLUMN, CONFLICTING_COLUMN
        )

    @property
    def rejected(self) -> DataFrame:
        return faulty_rows(self.screened).drop(CONFLICTING_COLUMN)


class ConstraintViolation(Exception):
    """Raised when a strict refresh finds invalid rows. ``violations`` counts them per table and set of reasons."""

    def __init__(
        self,
        violations: Mapping[tuple[str, str], int],
        loads: Mapping[Table, TableLoad],
    ):
        summary = "; ".join(
            f"{table}: {count} with {reasons}"
            for (table, reasons), count in sorted(violations.items())
        )
        super().__init__(
            f"nothing was published, because rows break constraints: {summary}"
        )
        self.violations = violations
        self.loads = loads


def read_sources(
    spark: SparkSession,
    marketing: Database | str,
    feed_dir: str,
    *,
    schema: str | None = None,
    **csv_options: str,
) -> dict[str, DataFrame]:
    """Read the four sources: three marketing tables from a database or Parquet directory, and the CSV feed.

    Database tables and the feed are materialized to shared storage, so each is read and parsed once and cannot
    change during the run.
    """

    def read_marketing_table(table: Table) -> DataFrame:
        if isinstance(marketing, str):
            return spark.read.parquet(f"{marketing}/{table.name}.parquet")
        qualified_name = f"{schema}.{table.name}" if schema else table.name
        return materialize(marketing.read(spark, qualified_name, split_by=table.key))

    with _log_stage("read the sources"):
        tables = [EDUCATION, MARITAL, CAMPAIGN]
        raw_feed_df = read_feed(spark, feed_dir, **csv_options)
        marketing_dfs, feed_df = run_steps(
            spark,
            lambda: run_concurrently(spark, read_marketing_table, tables),
            lambda: materialize(raw_feed_df),
        )
        return dict(zip([table.name for table in tables], marketing_dfs)) | {
            FEED_SOURCE: feed_df
        }


def map_and_validate(
    sources: Mapping[str, DataFrame],
    tables: Sequence[Table] = TABLES,
    *,
    strict: bool = False,
    latest_year: int = LATEST_YEAR,
    stored: Warehouse | None = None,
) -> dict[Table, TableLoad]:
    """Map each table from its source and validate every row against the table's constraints.

    A foreign key must match an accepted parent row, or a row in ``stored`` if the parent is not being loaded.
    ``strict`` validates rows as a database would validate inserts: duplicates are kept, and all count as
    violations. Tables derived from the feed are mapped once, into staging files shared by all checks.
    """
    spark = next(iter(sources.values())).sparkSession
    with _log_stage("map and stage the rows"):
        mapped = {
            table: map_table(
                table, sources, latest_year=latest_year, keep_repeats=strict
            )
            for table in tables
        }
        feed_tables = [
            table for table in tables if SOURCE_BY_TABLE[table] == FEED_SOURCE
        ]
        mapped.update(
            zip(
                feed_tables,
                run_concurrently(
                    spark, lambda table: materialize(mapped[table]), feed_tables
                ),
            )
        )

    loads: dict[Table, TableLoad] = {}

    def get_parent_df(parent: Table) -> DataFrame:
        if parent in loads:
            return loads[parent].mapped if strict else loads[parent].accepted
        if stored is None:
            raise ValueError(
                f"{parent.name} must be loaded too, or come from a stored warehouse"
            )
        return stored.read(parent)

    def validate_table(table: Table) -> TableLoad:
        parent_dfs = {
            field.references: get_parent_df(field.references)
            for field in table.foreign_keys
        }
        is_duplicate = {
            CUSTOMERS: lit(False),
            TRANSACTIONS: None if strict else col(CONFLICTING_COLUMN),
        }.get(table)
        validated_df = with_rejection_reasons(
            mapped[table],
            table,
            parent_dfs,
            first_value_wins=not strict,
            key_is_repeated=is_duplicate,
        )
        return TableLoad(mapped[table], validated_df)

    with _log_stage("check the constraints"):
        for level_tables in group_by_dependency_level(tables):
            loads.update(
                zip(level_tables, run_concurrently(spark, validate_table, level_tables))
            )
    return {table: loads[table] for table in tables}


def refresh(
    sources: Mapping[str, DataFrame],
    warehouse: Warehouse,
    rejects: TableStore,
    tables: Sequence[Table] = TABLES,
    *,
    strict: bool = False,
    load_time: datetime | None = None,
    latest_year: int = LATEST_YEAR,
) -> dict[Table, TableLoad]:
    """Overwrite ``tables`` with their valid rows, and write invalid rows with their reasons to ``rejects``.

    With ``strict``, any invalid row raises ``ConstraintViolation`` instead and the warehouse is left
    unchanged. The first error aborts the refresh; it is logged and re-raised with the name of the failed stage.
    """
    load_time = load_time or datetime.now()
    loads = map_and_validate(
        sources, tables, strict=strict, latest_year=latest_year, stored=warehouse
    )

    def stage_rejects() -> dict[str, TableVersion]:
        with _log_stage("set the faulty rows aside"):
            versions = rejects.stage_all(
                {table.name: load.rejected for table, load in loads.items()}
            )
            if strict and (
                violations := count_violations(
                    {n: rejects.read_version(v) for n, v in versions.items()}
                )
            ):
                rejects.publish(versions)
                raise ConstraintViolation(violations, loads)
            return versions

    def stage_tables() -> Callable[[], None]:
        with _log_stage("write the tables"):
            table_dfs = {
                table: conform_to_schema(load.accepted, table, load_time)
                for table, load in loads.items()
            }
            return stack.enter_context(warehouse.staged(table_dfs))

    with ExitStack() as stack:
        if strict:
            reject_versions, publish_tables = stage_rejects(), stage_tables()
        else:
            reject_versions, publish_tables = run_steps(
                warehouse.spark, stage_rejects, stage_tables
            )
        with _log_stage("publish"), rejects.publishing(reject_versions):
            publish_tables()
    return loads


def count_violations(
    rejected_dfs: Mapping[str, DataFrame],
) -> dict[tuple[str, str], int]:
    """Count rejected rows per table and set of reasons. There are few such sets, so the result is safe to collect."""
    reasons_df = union_by_name(
        df.select(lit(name).alias("table"), REASONS_COLUMN)
        for name, df in rejected_dfs.items()
    )
    return {
        (table, reasons): count
        for table, reasons, count in reasons_df.groupBy("table", REASONS_COLUMN)
        .count()
        .collect()
    }


@contextmanager
def _log_stage(name: str) -> Iterator[None]:
    log.info("%s: started", name)
    start_time = time.monotonic()
    try:
        yield
    except Exception as error:
        log.error("%s: failed: %s", name, error)
        error.add_note(f"The refresh stopped at the stage: {name}.")
        raise
    log.info("%s: done in %.1f s", name, time.monotonic() - start_time)
