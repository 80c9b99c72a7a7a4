"""Refresh the whole warehouse, or individual tables, from a snapshot."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
)

from tallyhouse.functions import money_sum, stored_money
from tallyhouse.model.mappings import FEED_SOURCE, SOURCE_ROWS_COLUMN
from tallyhouse.model.schema import (
    CAMPAIGN,
    CUSTOMERS,
    EDUCATION,
    MARITAL,
    TABLES,
    TRANSACTIONS,
)
from tallyhouse.model.snapshot import SNAPSHOT_LOAD_TIME, Snapshot
from tallyhouse.model.warehouse import FolderWarehouse, Warehouse
from tallyhouse.operators.audit import count_table_rows, combine_metrics, union_by_name
from tallyhouse.operators.skew import lookup_join
from tallyhouse.operators.tables import Table
from tallyhouse.plans.loads.refresh import (
    ConstraintViolation,
    TableLoad,
    read_sources,
    refresh,
)
from tallyhouse.sources.csv import LOSSLESS_CSV_OPTIONS
from tallyhouse.sources.scratch import materialize, get_output_dir
from tallyhouse.sources.store import TableStore, TableVersion

log = logging.getLogger(__name__)

# The monetary column of each table, summed as a control total to verify that the load is complete.
MONEY_COLUMNS = {
    CAMPAIGN: "balance",
    CUSTOMERS: "account_balance",
    TRANSACTIONS: "transaction_amount",
}


def open_target(
    spark: SparkSession, target: str | None
) -> tuple[FolderWarehouse, TableStore]:
    """Return the warehouse and the store for rejected rows under ``target``."""
    output_dir = get_output_dir(spark, target)
    return FolderWarehouse(spark, f"{output_dir}/warehouse"), TableStore(
        spark, f"{output_dir}/rejects"
    )


def seed_from_snapshot(
    snapshot: Snapshot, warehouse: FolderWarehouse, *tables: Table
) -> None:
    """Attach the snapshot's stored data for any ``tables`` missing from the warehouse, without copying it."""
    if missing_tables := [
        table for table in tables if table.name not in warehouse.store
    ]:
        warehouse.store.attach(snapshot.stored_paths(*missing_tables))


def read_delivered_sources(
    snapshot: Snapshot, cutoff_date: date | None = None
) -> dict[str, DataFrame]:
    """Read the four sources, limiting the feed to CSV files delivered by ``cutoff_date`` if one is given."""
    return read_sources(
        snapshot.spark,
        snapshot.folder,
        snapshot.feed_as_files(cutoff_date),
        **LOSSLESS_CSV_OPTIONS,
    )


def compute_table_metrics(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return a single row with the table's name, ``stored_rows`` count and ``money_total``."""
    money_total = money_sum(
        stored_money(MONEY_COLUMNS[table]) if table in MONEY_COLUMNS else lit(0)
    ).alias("money_total")
    return warehouse.read(table).agg(
        lit(table.name).alias("table_name"),
        count("*").alias("stored_rows"),
        money_total,
    )


def build_load_report(
    loads: Mapping[Table, TableLoad], warehouse: Warehouse, rejects: TableStore
) -> DataFrame:
    """Report each table's source and rejected row counts, and the row count and control total in the warehouse."""

    def compute_metrics(table: Table) -> list[DataFrame]:
        name_col = lit(table.name).alias("table_name")
        return [
            loads[table].mapped.agg(
                name_col, F.sum(SOURCE_ROWS_COLUMN).alias("source_rows")
            ),
            compute_table_metrics(warehouse, table),
            rejects.read(table.name).agg(name_col, count("*").alias("rejected_rows")),
        ]

    report = combine_metrics(
        [df for table in loads for df in compute_metrics(table)], "table_name"
    )
    return report.select(
        "table_name", "source_rows", "stored_rows", "rejected_rows", "money_total"
    )


def build_integrity_report(warehouse: Warehouse) -> DataFrame:
    """Count each stored table's rows, distinct keys, and orphan rows whose foreign key has no matching parent."""

    def compute_metrics(table: Table) -> DataFrame:
        df = warehouse.read(table).select(
            table.key, *[field.name for field in table.foreign_keys]
        )
        is_orphan = lit(False)
        for field in table.foreign_keys:
            parent = field.references
            match_column = f"_found_{field.name}"
            parent_keys = warehouse.read(parent).select(
                col(parent.key).alias(field.name), lit(True).alias(match_column)
            )
            df = lookup_join(df, parent_keys.distinct(), field.name)
            is_orphan |= isnotnull(field.name) & isnull(match_column)
        return df.agg(
            lit(table.name).alias("table_name"),
            count("*").alias("stored_rows"),
            count_distinct(table.key).alias("distinct_keys"),
            count_if(is_orphan).alias("orphan_rows"),
        )

    return union_by_name(map(compute_metrics, warehouse.tables))


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    load_time: datetime = SNAPSHOT_LOAD_TIME,
) -> DataFrame:
    """Reload all five tables from the four sources, quarantine invalid rows, and report counts and control totals."""
    snapshot, (warehouse, rejects) = Snapshot(spark, data_dir), open_target(
        spark, target
    )
    seed_from_snapshot(snapshot, warehouse, CUSTOMERS, TRANSACTIONS)
    loads = refresh(
        read_delivered_sources(snapshot), warehouse, rejects, load_time=load_time
    )
    return build_load_report(loads, warehouse, rejects)


def refresh_warehouse_strict(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    load_time: datetime = SNAPSHOT_LOAD_TIME,
) -> DataFrame:
    """Refresh only if no row in any table violates a constraint, and report row counts and the publish status."""
    snapshot, (warehouse, rejects) = Snapshot(spark, data_dir), open_target(
        spark, target
    )
    seed_from_snapshot(snapshot, warehouse, CUSTOMERS, TRANSACTIONS)
    try:
        loads = refresh(
            snapshot.sources(*TABLES),
            warehouse,
            rejects,
            strict=True,
            load_time=load_time,
        )
        published = True
    except ConstraintViolation as error:
        loads, published = error.loads, False

    count_dfs = [
        count_table_rows(
            {table.name: load.mapped for table, load in loads.items()},
            name="mapped_rows",
        ),
        count_table_rows(
            {table.name: rejects.read(table.name) for table in loads}, name="bad_rows"
        ),
        count_table_rows(
            {table.name: warehouse.read(table) for table in loads}, name="rows_after"
        ),
    ]
    report = combine_metrics(count_dfs, "table_name")
    return report.select(
        "table_name",
        "mapped_rows",
        "bad_rows",
        lit(published).alias("published"),
        "rows_after",
    )


class SimulatedFailureError(Exception):
    """Raised to interrupt a refresh during a recovery drill."""


class _FailingWarehouse(FolderWarehouse):
    """A warehouse that writes the parent tables and then fails before writing the transactions."""

    def write(self, table: Table, df: DataFrame) -> TableVersion:
        if table == TRANSACTIONS:
            raise SimulatedFailureError(
                "stopped after writing customers and before transactions"
            )
        return super().write(table, df)


def restart_stopped_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    load_time: datetime = SNAPSHOT_LOAD_TIME,
) -> DataFrame:
    """Run a recovery drill: interrupt a refresh, rerun it, purge orphaned files, and check primary and foreign keys."""
    snapshot, (warehouse, rejects) = Snapshot(spark, data_dir), open_target(
        spark, target
    )
    seed_from_snapshot(snapshot, warehouse, CUSTOMERS, TRANSACTIONS)
    sources = read_delivered_sources(snapshot)
    try:
        refresh(
            sources,
            _FailingWarehouse(spark, warehouse.store.root),
            rejects,
            load_time=load_time,
        )
    except SimulatedFailureError as error:
        log.warning("the first run %s; running it again", error)
    refresh(sources, warehouse, rejects, load_time=load_time)
    for store in (warehouse.store, rejects):
        store.purge()
    return build_integrity_report(warehouse)


def load_education_status(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Reload the education lookup, which truncates the campaign table. Duplicate labels keep the lowest id."""
    return _refresh_and_read(
        spark, Snapshot(spark, data_dir).sources(EDUCATION), [EDUCATION], target
    )


def load_marital_status(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Reload the marital lookup, which truncates the campaign table. Duplicate labels keep the lowest id."""
    return _refresh_and_read(
        spark, Snapshot(spark, data_dir).sources(MARITAL), [MARITAL], target
    )


def load_campaign_deposits(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Reload the campaign table and its lookups, rejecting rows that violate length or foreign key constraints."""
    tables = [EDUCATION, MARITAL, CAMPAIGN]
    return _refresh_and_read(
        spark, Snapshot(spark, data_dir).sources(*tables), tables, target
    )


def load_customers(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    load_time: datetime = SNAPSHOT_LOAD_TIME,
) -> DataFrame:
    """Reload the customers with one cleaned row per id in the feed, which truncates the transactions table."""
    return _refresh_and_read(
        spark,
        {FEED_SOURCE: Snapshot(spark, data_dir).feed_from_files()},
        [CUSTOMERS],
        target,
        load_time,
    )


def load_transactions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    load_time: datetime = SNAPSHOT_LOAD_TIME,
) -> DataFrame:
    """Reload the transactions and their customers from the feed.

    Identical rows are deduplicated. Rows with a missing id, conflicting values for the same id, or an unknown
    customer are rejected.
    """
    sources = {FEED_SOURCE: materialize(Snapshot(spark, data_dir).feed_from_files())}
    return _refresh_and_read(
        spark, sources, [CUSTOMERS, TRANSACTIONS], target, load_time
    )


def _refresh_and_read(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    tables: Sequence[Table],
    target: str | None,
    load_time: datetime = SNAPSHOT_LOAD_TIME,
) -> DataFrame:
    """Refresh ``tables`` and read the last one back from the warehouse."""
    warehouse, rejects = open_target(spark, target)
    refresh(sources, warehouse, rejects, tables, load_time=load_time)
    return warehouse.read(tables[-1])
