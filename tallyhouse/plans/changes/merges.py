"""Merge batches and change logs into stored tables. A failed merge leaves the target table unchanged."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from tallyhouse.functions import stored_money
from tallyhouse.model.feed import transaction_columns
from tallyhouse.model.mappings import SOURCE_ROWS_COLUMN
from tallyhouse.model.schema import CAMPAIGN, CUSTOMERS, TRANSACTIONS
from tallyhouse.model.snapshot import SNAPSHOT_LOAD_TIME, Snapshot
from tallyhouse.model.warehouse import FolderWarehouse
from tallyhouse.operators.constraints import (
    REASONS_COLUMN,
    faulty_rows,
    filter_valid_rows,
)
from tallyhouse.operators.dedup import keep_last
from tallyhouse.operators.merge import diff_by_key, upsert
from tallyhouse.operators.tables import Table, apply_mapping
from tallyhouse.parallel import run_steps
from tallyhouse.plans.loads.verification import get_valid_customers, validate_customers
from tallyhouse.plans.loads.warehouse import open_target, seed_from_snapshot
from tallyhouse.sources.scratch import materialize, get_output_dir
from tallyhouse.sources.store import TableStore

CUSTOMER_ATTRIBUTES = ["birth_date", "gender", "location", "account_balance"]
# Normalise stored doubles to money before comparing, so floating-point noise does not count as a change.
MONEY_NORMALIZERS = {
    "account_balance": stored_money,
    "transaction_amount": stored_money,
}


def compute_merged_rows(
    target_df: DataFrame, batch_df: DataFrame, table: Table, load_time: datetime
) -> DataFrame:
    """Upsert a batch with unique keys into ``target_df`` and return all rows with their merge ``action``."""
    typed_df = batch_df.withColumns(
        {name: col(name).cast(table.field(name).type) for name in batch_df.columns}
    )
    return upsert(target_df, typed_df, table.key, load_time, MONEY_NORMALIZERS)


def merge_into(
    warehouse: FolderWarehouse,
    table: Table,
    batch_df: DataFrame,
    load_time: datetime,
    reject_store: TableStore,
    rejected_df: DataFrame,
) -> DataFrame:
    """Merge a batch with unique keys into a table and return the table with each row's ``action``.

    ``rejected_df`` holds the rows excluded from the batch and is written to ``reject_store``. Neither output is
    published until both are written. ``action`` stays in the data files for auditing but is not a table column.
    """
    merged_version, rejected_version = run_steps(
        warehouse.spark,
        lambda: warehouse.write(
            table,
            compute_merged_rows(warehouse.read(table), batch_df, table, load_time),
        ),
        lambda: reject_store.stage(table.name, rejected_df),
    )
    with reject_store.publishing({table.name: rejected_version}):
        warehouse.store.publish({table.name: merged_version.without("action")})
    return warehouse.store.read_version(merged_version)


def get_latest_transactions(feed_df: DataFrame) -> DataFrame:
    """Return the most recently delivered row for each transaction ID, breaking ties by the highest values."""
    transactions_df = apply_mapping(
        feed_df.filter(isnotnull("transactionid")),
        transaction_columns() | {"delivery_date": "delivery_date"},
    )
    order_by = [
        "delivery_date",
        "transaction_amount",
        "transaction_date",
        "transaction_time",
        "customer_id",
    ]
    return keep_last(transactions_df, [TRANSACTIONS.key], order_by).drop(
        "delivery_date"
    )


def apply_changes(target_df: DataFrame, changes_df: DataFrame, key: str) -> DataFrame:
    """Apply a CDC log to a table, using the highest ``change_id`` per key and recording it as ``last_change_id``."""
    latest_df = materialize(keep_last(changes_df, [key], ["change_id"]))
    upserts_df = (
        latest_df.filter(~col("is_delete"))
        .drop("is_delete")
        .withColumnRenamed("change_id", "last_change_id")
    )
    unchanged_df = target_df.join(latest_df.select(key), key, "left_anti")
    return unchanged_df.unionByName(upserts_df, allowMissingColumns=True)


def upsert_customers(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    load_time: datetime = SNAPSHOT_LOAD_TIME,
) -> DataFrame:
    """Upsert the feed's valid customers, updating audit timestamps only for rows that changed."""
    snapshot, (warehouse, reject_store) = Snapshot(spark, data_dir), open_target(
        spark, target
    )
    seed_from_snapshot(snapshot, warehouse, CUSTOMERS)
    validated_df = materialize(validate_customers(snapshot.feed))
    valid_df = filter_valid_rows(validated_df).drop(SOURCE_ROWS_COLUMN)
    return merge_into(
        warehouse,
        CUSTOMERS,
        valid_df,
        load_time,
        reject_store,
        faulty_rows(validated_df),
    )


def merge_transactions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    load_time: datetime = SNAPSHOT_LOAD_TIME,
) -> DataFrame:
    """Upsert new, resent and corrected feed transactions, keeping the latest delivery of each."""
    snapshot, (warehouse, reject_store) = Snapshot(spark, data_dir), open_target(
        spark, target
    )
    seed_from_snapshot(snapshot, warehouse, TRANSACTIONS)
    null_key_df = snapshot.feed.filter(isnull("transactionid")).withColumn(
        REASONS_COLUMN, lit(f"null_{TRANSACTIONS.key}")
    )
    merged_df = merge_into(
        warehouse,
        TRANSACTIONS,
        get_latest_transactions(snapshot.feed),
        load_time,
        reject_store,
        null_key_df,
    )
    return merged_df.drop("created_at", "updated_at")


def diff_customer_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a full customer refresh: the rows it would add, remove or change, and the changed columns."""
    snapshot = Snapshot(spark, data_dir)
    existing_df = snapshot.customers.select(
        CUSTOMERS.key, *CUSTOMER_ATTRIBUTES
    ).withColumn("account_balance", stored_money("account_balance"))
    change_kind = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(isnotnull("changed_columns"), "changed")
    )
    return (
        diff_by_key(
            existing_df,
            get_valid_customers(snapshot.feed),
            CUSTOMERS.key,
            CUSTOMER_ATTRIBUTES,
        )
        .select(
            CUSTOMERS.key,
            change_kind.alias("change_kind"),
            "changed_columns",
            col("old.account_balance").alias("old_balance"),
            col("new.account_balance").alias("new_balance"),
        )
        .filter(isnotnull("change_kind"))
    )


def apply_campaign_changes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply the CDC log of inserts, updates and deletes to a stored copy of the raw campaign table."""
    snapshot = Snapshot(spark, data_dir)
    store = TableStore(spark, get_output_dir(spark, target))
    if CAMPAIGN.name not in store:
        store.attach(snapshot.stored_paths(CAMPAIGN))
    return store.save(
        CAMPAIGN.name,
        apply_changes(
            store.read(CAMPAIGN.name), snapshot.campaign_changes, CAMPAIGN.key
        ),
    )
