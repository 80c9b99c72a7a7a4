"""Database-style table maintenance: append, truncate, cascading delete, purge, and serial key assignment."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from tallyhouse.functions import money_sum, stored_money
from tallyhouse.model.mappings import map_transactions
from tallyhouse.model.schema import (
    CAMPAIGN,
    CUSTOMERS,
    EDUCATION,
    MARITAL,
    TABLES,
    TRANSACTIONS,
)
from tallyhouse.model.snapshot import SNAPSHOT_LOAD_TIME, Snapshot
from tallyhouse.model.warehouse import FolderWarehouse
from tallyhouse.operators.audit import count_table_rows, combine_metrics, union_by_name
from tallyhouse.operators.ordering import number_rows
from tallyhouse.operators.skew import lookup_join
from tallyhouse.operators.tables import Table
from tallyhouse.plans.loads.warehouse import (
    open_target,
    seed_from_snapshot,
    compute_table_metrics,
)
from tallyhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

SAMPLE_SEED = 20_240_701


def append_by_name(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    load_time: datetime = SNAPSHOT_LOAD_TIME,
) -> DataFrame:
    """Append every feed row to the stored transactions without validation, and return the full table.

    The batch has its columns in reverse order and no audit timestamps; columns are resolved by name.
    """
    snapshot, (warehouse, _) = Snapshot(spark, data_dir), open_target(spark, target)
    seed_from_snapshot(snapshot, warehouse, TRANSACTIONS)
    batch_df = map_transactions(snapshot.feed)
    warehouse.append(
        TRANSACTIONS, batch_df.select(*reversed(batch_df.columns)), load_time
    )
    return warehouse.read(TRANSACTIONS)


def truncate_cascade(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tables: Sequence[Table] = (EDUCATION, CUSTOMERS),
) -> DataFrame:
    """Truncate each table in order, cascading to its dependents, and report row counts before and after each step."""
    warehouse = _ensure_warehouse_copy(Snapshot(spark, data_dir), target, *TABLES)

    def count_rows(step: int, count_column: str) -> DataFrame:
        table_dfs = {table.name: warehouse.read(table) for table in TABLES}
        return count_table_rows(table_dfs, name=count_column).withColumn(
            "step", lit(step)
        )

    count_dfs = []
    for step, table in enumerate(tables, start=1):
        counts_before = count_rows(step, "rows_before")
        warehouse.truncate(table)
        count_dfs += [counts_before, count_rows(step, "rows_after")]
    return combine_metrics(count_dfs, "step", "table_name")


def delete_customers_cascade(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Delete the customers with deletion requests, cascade to their transactions, and return the remaining rows."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = _ensure_warehouse_copy(snapshot, target, CUSTOMERS, TRANSACTIONS)
    warehouse.delete({CUSTOMERS: snapshot.deletion_requests})
    return union_by_name(
        warehouse.read(table).select(
            lit(table.name).alias("table_name"),
            col(table.key).alias("row_id"),
            "customer_id",
        )
        for table in (CUSTOMERS, TRANSACTIONS)
    )


def find_unpurged_customers(
    warehouse: FolderWarehouse, deletion_requests: DataFrame
) -> DataFrame:
    """Return the ids in ``deletion_requests`` that were deleted from a table but still exist in its data files."""

    def find_unpurged_ids(table: Table) -> DataFrame:
        file_ids = (
            warehouse.store.read_written(table.name, table.schema)
            .select(CUSTOMERS.key)
            .distinct()
        )
        current_ids = warehouse.read(table).select(CUSTOMERS.key).distinct()
        return file_ids.join(deletion_requests, CUSTOMERS.key, "left_semi").join(
            current_ids, CUSTOMERS.key, "left_anti"
        )

    return (
        find_unpurged_ids(CUSTOMERS).union(find_unpurged_ids(TRANSACTIONS)).distinct()
    )


def purge_replaced_data(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    retention: timedelta = timedelta(0),
) -> DataFrame:
    """Delete the requested customers, purge superseded files, and report any of their rows still in storage.

    One rewrite is deliberately left unpublished to show that orphaned files from interrupted runs are purged too.
    Residual rows are counted directly from the data files, so those left by earlier deletions are also reported.
    """
    snapshot = Snapshot(spark, data_dir)
    tables = (CUSTOMERS, TRANSACTIONS)
    warehouse = _ensure_warehouse_copy(snapshot, target, *tables)
    counts_before = materialize(
        count_table_rows(
            {table.name: warehouse.read(table) for table in tables}, name="rows_before"
        )
    )
    warehouse.delete({CUSTOMERS: snapshot.deletion_requests})
    warehouse.store.stage_all({table.name: warehouse.read(table) for table in tables})
    if stale_dirs := warehouse.store.purge(retention):
        log.warning(
            "these folders of other runs are no longer needed, but were left: %s",
            ", ".join(stale_dirs),
        )
    unpurged_ids = materialize(
        find_unpurged_customers(warehouse, snapshot.deletion_requests).withColumn(
            "trace", lit(True)
        )
    )

    def compute_metrics(table: Table) -> list[DataFrame]:
        file_ids = warehouse.store.read_written(table.name, table.schema).select(
            CUSTOMERS.key
        )
        count_exprs = count("*").alias("file_rows"), count("trace").alias("trace_rows")
        file_metrics = lookup_join(file_ids, unpurged_ids, CUSTOMERS.key).agg(
            lit(table.name).alias("table_name"), *count_exprs
        )
        return [compute_table_metrics(warehouse, table), file_metrics]

    report = combine_metrics(
        [counts_before, *[df for table in tables for df in compute_metrics(table)]],
        "table_name",
    )
    deleted_rows = (col("rows_before") - col("stored_rows")).alias("deleted_rows")
    return report.select(
        "table_name",
        deleted_rows,
        "stored_rows",
        "money_total",
        "file_rows",
        "trace_rows",
    )


def delete_lookup_cascade(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    labels: Sequence[str | None] = (None, "not stated"),
) -> DataFrame:
    """Delete lookup rows with the given labels, cascade to the campaign table, and return its remaining rows."""
    warehouse = _ensure_warehouse_copy(
        Snapshot(spark, data_dir), target, EDUCATION, MARITAL, CAMPAIGN
    )
    label_col = col("status_value")
    should_delete = label_col.isin([label for label in labels if label is not None]) | (
        label_col.isNull() & lit(None in labels)
    )
    warehouse.delete(
        {
            lookup: warehouse.read(lookup).filter(should_delete)
            for lookup in (EDUCATION, MARITAL)
        }
    )
    return warehouse.read(CAMPAIGN).select("loan_data_id", "education_id", "marital_id")


def assign_serial_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids from 1 to the campaign rows, ordered by creation time (nulls last) and then by id."""
    campaign_df = Snapshot(spark, data_dir).campaign.select(
        "loan_data_id", "created_at"
    )
    return number_rows(
        campaign_df, [asc_nulls_last("created_at"), "loan_data_id"], "serial_id"
    )


def is_in_sample(id_column: str, rate: float, seed: int = SAMPLE_SEED) -> Column:
    """Return a deterministic sampling predicate based on a hash of the id. A higher rate yields a superset."""
    normalized_hash = shiftrightunsigned(xxhash64(lit(seed), id_column), 11) / float(
        1 << 53
    )
    return normalized_hash < rate


def sample_warehouse(
    spark: SparkSession, data_dir: str, target: str | None = None, rate: float = 0.1
) -> DataFrame:
    """Write a deterministic sample of customers with all their transactions, and return spend per customer."""
    snapshot, (warehouse, _) = Snapshot(spark, data_dir), open_target(spark, target)
    is_sampled = is_in_sample("customer_id", rate)
    customers = snapshot.customers.filter(is_sampled)
    # Pre-filter the transactions with the same predicate so that only sampled rows reach the join.
    transactions = lookup_join(
        snapshot.transactions.filter(is_sampled),
        customers.select("customer_id"),
        "customer_id",
        "left_semi",
    )
    warehouse.replace(
        {
            CUSTOMERS: customers,
            TRANSACTIONS: transactions.select(*snapshot.transactions.columns),
        }
    )

    spend_df = (
        warehouse.read(TRANSACTIONS)
        .groupBy("customer_id")
        .agg(
            count("*").alias("transactions"),
            money_sum(stored_money("transaction_amount")).alias("total_amount"),
        )
    )
    return (
        warehouse.read(CUSTOMERS)
        .select("customer_id", "gender")
        .join(spend_df, "customer_id", "left")
        .fillna(0)
    )


def _ensure_warehouse_copy(
    snapshot: Snapshot, target: str | None, *tables: Table
) -> FolderWarehouse:
    """Open the warehouse under ``target``, copying any missing ``tables`` from the snapshot."""
    warehouse, _ = open_target(snapshot.spark, target)
    warehouse.store.replace(
        {
            table.name: snapshot.stored(table)
            for table in tables
            if table.name not in warehouse.store
        }
    )
    return warehouse
