"""Customer attribute history (SCD Type 2) and point-in-time balances."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.functions import read_money, stored_money
from tallyhouse.model.feed import (
    CUSTOMER_ROW_ORDER,
    customer_columns,
    parse_feed_timestamp,
)
from tallyhouse.model.snapshot import Snapshot
from tallyhouse.operators.dedup import keep_first
from tallyhouse.operators.groups import GroupOperations, apply_per_group
from tallyhouse.operators.ordering import ScanSpec
from tallyhouse.operators.tables import apply_mapping, with_non_null_columns
from tallyhouse.sources.scratch import get_output_dir
from tallyhouse.sources.store import TableStore

MONTH_ENDS = (date(2024, 7, 31), date(2024, 8, 31), date(2024, 9, 30))
TRACKED_ATTRIBUTES = ["birth_date", "gender", "location", "account_balance"]


def build_customer_versions(feed_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per period of unchanged attributes, numbered chronologically from 1.

    ``valid_to`` is the next version's ``valid_from``, or null for the current version.
    """
    keyed_df = feed_df.filter(isnotnull("customerid"))
    events_df = with_non_null_columns(keyed_df, moment=parse_feed_timestamp()).select(
        "customerid", "moment", *CUSTOMER_ROW_ORDER
    )

    def build_versions(df: DataFrame, group_ops: GroupOperations) -> DataFrame:
        deduped_df = keep_first(
            group_ops.gathered(df), ["customerid", "moment"], CUSTOMER_ROW_ORDER
        )
        mapped_df = apply_mapping(
            deduped_df,
            customer_columns() | {"customerid": "customerid", "valid_from": "moment"},
        )
        states_df = mapped_df.select(
            "customerid", "valid_from", struct(*TRACKED_ATTRIBUTES).alias("state")
        )
        states_df = group_ops.with_scan(
            states_df, ["valid_from"], ScanSpec(previous={"before": col("state")})
        )
        changes_df = states_df.filter(~col("state").eqNullSafe(col("before"))).drop(
            "before"
        )
        return group_ops.with_scan(
            changes_df,
            ["valid_from"],
            ScanSpec(
                running={"number": lit(1)}, following={"valid_to": col("valid_from")}
            ),
        )

    return apply_per_group(
        events_df, ["customerid"], build_versions, keys_from=keyed_df
    ).select(
        col("customerid").alias("customer_id"),
        col("number").cast("int").alias("version_no"),
        "valid_from",
        "valid_to",
        "state.*",
    )


def get_balances_as_of(
    feed_df: DataFrame, customers_df: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Return each customer's latest reported balance as of the end of each date, falling back to the stored one.

    Reported and stored balances are unioned and aggregated once, with one expression per date, which avoids
    a join or window.
    """
    keyed_df = feed_df.filter(isnotnull("customerid"))
    parsed_df = with_non_null_columns(
        keyed_df,
        reported_at=parse_feed_timestamp(),
        balance=read_money("custaccountbalance"),
    )
    reported_df = parsed_df.select(
        col("customerid").alias("customer_id"), "reported_at", "balance"
    )
    stored_df = customers_df.select(
        "customer_id", stored_money("account_balance").alias("balance")
    )

    def get_latest_balance(as_of: date):
        # Stored balances have a null timestamp, so any reported balance takes precedence.
        is_eligible = isnull("reported_at") | (col("reported_at").cast("date") <= as_of)
        return struct(
            lit(as_of).alias("month_end"),
            F.max(when(is_eligible, struct("reported_at", "balance"))).alias("last"),
        )

    balances_df = (
        reported_df.unionByName(stored_df, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(array(*map(get_latest_balance, sorted(set(as_of_dates)))).alias("days"))
        .select("customer_id", inline("days"))
    )
    return balances_df.filter(isnotnull("last")).select(
        "customer_id", "month_end", "last.balance", "last.reported_at"
    )


def customer_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write every version of each customer's attributes in the feed, with its validity period."""
    store = TableStore(spark, get_output_dir(spark, target))
    return store.save(
        "customer_history", build_customer_versions(Snapshot(spark, data_dir).feed)
    )


def month_end_balances(
    spark: SparkSession, data_dir: str, month_ends: Sequence[date] = MONTH_ENDS
) -> DataFrame:
    """Return each customer's last known balance at every month end, forward-filling earlier values."""
    snapshot = Snapshot(spark, data_dir)
    return get_balances_as_of(snapshot.feed, snapshot.customers, month_ends)
