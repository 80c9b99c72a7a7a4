"""Build a star schema of transaction facts with a date dimension and an SCD Type 2 customer dimension."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    day,
    isnotnull,
    isnull,
    lit,
    month,
    weekday,
    year,
)

from tallyhouse.functions import clock_moment, stored_money
from tallyhouse.model.schema import TRANSACTIONS
from tallyhouse.model.snapshot import SNAPSHOT_LOAD_TIME, Snapshot
from tallyhouse.operators.audit import count_table_rows
from tallyhouse.operators.constraints import (
    find_missing_references,
    find_duplicate_values,
)
from tallyhouse.operators.groups import GroupOperations, apply_per_group
from tallyhouse.operators.ordering import ScanSpec, number_rows
from tallyhouse.operators.skew import lookup_join
from tallyhouse.parallel import run_steps
from tallyhouse.plans.changes.history import TRACKED_ATTRIBUTES, build_customer_versions
from tallyhouse.plans.changes.merges import get_latest_transactions, compute_merged_rows
from tallyhouse.sources.scratch import materialize, get_output_dir, release_materialized
from tallyhouse.sources.store import TableStore

FACTS = "fact_transaction"
CUSTOMER_DIMENSION = "dim_customer"
DATE_DIMENSION = "dim_date"
DIMENSION_KEYS = {CUSTOMER_DIMENSION: "customer_key", DATE_DIMENSION: "date_key"}
# Surrogate key of the unknown member, used when a fact's customer or date cannot be resolved.
UNKNOWN = 0


def build_customer_dimension(versions: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the customer dimension from ``versions``, each stored customer as version 0, and the unknown member.

    Validity intervals include ``valid_from`` and exclude ``valid_to``; a null bound is open-ended. Surrogate keys
    are assigned from 1 in customer id and version order, so they are deterministic for a given input.
    """
    first_changes_df = versions.filter(col("version_no") == 1).selectExpr(
        "customer_id", "valid_from AS valid_to"
    )
    stored_df = customers.withColumns(
        {"version_no": lit(0), "account_balance": stored_money("account_balance")}
    )
    initial_versions_df = stored_df.select(
        "customer_id", "version_no", *TRACKED_ATTRIBUTES
    ).join(first_changes_df, "customer_id", "left")
    members_df = versions.unionByName(initial_versions_df, allowMissingColumns=True)
    unknown_member_df = versions.sparkSession.range(
        UNKNOWN, UNKNOWN + 1, numPartitions=1
    ).toDF("customer_key")
    keyed_df = number_rows(
        members_df, ["customer_id", "version_no"], "customer_key", start=UNKNOWN + 1
    )
    return unknown_member_df.unionByName(keyed_df, allowMissingColumns=True)


def date_dimension(transactions: DataFrame) -> DataFrame:
    """Return the distinct transaction dates with their date parts. Monday is weekday 1."""
    date_col = col("transaction_date")
    date_parts = {
        "calendar_date": date_col,
        "year": year(date_col),
        "month": month(date_col),
        "weekday": weekday(date_col) + 1,
    }
    return (
        transactions.select(date_col)
        .distinct()
        .select(_date_key(), *[part.alias(name) for name, part in date_parts.items()])
    )


def build_transaction_facts(
    transactions: DataFrame, customer_dim: DataFrame
) -> DataFrame:
    """Build one fact per transaction, with the key of the ``customer_dim`` row valid at the transaction time.

    The as-of join unions versions and transactions, orders them by time per customer and forward-fills the key.
    A range join would instead pair all of a high-volume customer's transactions with all of their versions.
    """
    facts_df = transactions.select(
        "transaction_id",
        "customer_id",
        _date_key(),
        clock_moment("transaction_date", "transaction_time").alias("moment"),
        stored_money("transaction_amount").alias("amount"),
    )
    version_starts_df = customer_dim.select(
        "customer_id",
        col("valid_from").alias("moment"),
        col("customer_key").alias("begins"),
    )

    def forward_fill_customer_key(
        df: DataFrame, group_ops: GroupOperations
    ) -> DataFrame:
        # Version rows have a null transaction_id, so they sort before transactions with the same timestamp.
        return group_ops.with_scan(
            df,
            ["moment", "transaction_id"],
            ScanSpec(last_seen={"valid": col("begins")}),
        )

    has_join_keys = isnotnull("customer_id") & isnotnull("moment")
    events_df = facts_df.filter(has_join_keys).unionByName(
        version_starts_df, allowMissingColumns=True
    )
    keyed_df = apply_per_group(
        events_df, ["customer_id"], forward_fill_customer_key
    ).filter(isnull("begins"))
    customer_key = coalesce("valid", lit(UNKNOWN)).alias("customer_key")
    all_facts_df = keyed_df.unionByName(
        facts_df.filter(~has_join_keys), allowMissingColumns=True
    )
    return all_facts_df.select(
        "transaction_id", "customer_id", customer_key, "date_key", "amount"
    )


def publish_star_schema(
    transactions: DataFrame,
    versions: DataFrame,
    customers: DataFrame,
    store: TableStore,
) -> None:
    """Stage the dimensions, then the facts, and publish all three atomically if every key matches exactly one row."""
    staged = store.stage_all(
        {
            CUSTOMER_DIMENSION: build_customer_dimension(versions, customers),
            DATE_DIMENSION: date_dimension(transactions),
        }
    )
    dimensions = {name: store.read_version(version) for name, version in staged.items()}
    staged[FACTS] = store.stage(
        FACTS, build_transaction_facts(transactions, dimensions[CUSTOMER_DIMENSION])
    )
    _validate_dimension_keys(store.read_version(staged[FACTS]), dimensions)
    store.publish(staged)


def build_transaction_star(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the merged transactions as a star schema and return the facts joined to both dimensions."""
    snapshot = Snapshot(spark, data_dir)
    store = TableStore(spark, get_output_dir(spark, target))
    merged_df = compute_merged_rows(
        snapshot.transactions,
        get_latest_transactions(snapshot.feed),
        TRANSACTIONS,
        SNAPSHOT_LOAD_TIME,
    )
    inputs = run_steps(
        spark,
        lambda: materialize(merged_df),
        lambda: materialize(build_customer_versions(snapshot.feed)),
    )
    publish_star_schema(*inputs, snapshot.customers, store)
    release_materialized(*inputs)

    facts_df = store.read(FACTS)
    customer_attributes = ["version_no", "location", "account_balance"]
    with_weekday_df = lookup_join(
        facts_df, store.read(DATE_DIMENSION).select("date_key", "weekday"), "date_key"
    )
    enriched_df = lookup_join(
        with_weekday_df,
        store.read(CUSTOMER_DIMENSION).select("customer_key", *customer_attributes),
        "customer_key",
    )
    return enriched_df.select(*facts_df.columns, "weekday", *customer_attributes)


def _date_key() -> Column:
    date_col = col("transaction_date")
    return coalesce(
        year(date_col) * 10_000 + month(date_col) * 100 + day(date_col), lit(UNKNOWN)
    ).alias("date_key")


def _validate_dimension_keys(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> None:
    violations = {}
    for name, dim_df in dimensions.items():
        violations[f"keys repeated in {name}"] = find_duplicate_values(
            dim_df, DIMENSION_KEYS[name]
        )
        violations[f"keys missing from {name}"] = find_missing_references(
            facts, DIMENSION_KEYS[name], dim_df, DIMENSION_KEYS[name]
        )
    if errors := [
        f"{count} {violation}"
        for violation, count in count_table_rows(violations).collect()
        if count
    ]:
        raise ValueError(f"the star was not published: {', '.join(errors)}")
