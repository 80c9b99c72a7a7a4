"""Audits of the stored tables: validation rules, value ranges, frequencies and duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, year

from tallyhouse.functions import (
    LATEST_YEAR,
    is_clock_time,
    read_dollars,
    share,
    stored_money,
)
from tallyhouse.model.schema import CAMPAIGN, UNKNOWN_BIRTH_DATE
from tallyhouse.model.snapshot import Snapshot
from tallyhouse.operators.audit import (
    compute_column_ranges,
    count_rule_outcomes,
    union_by_name,
    value_counts,
)
from tallyhouse.operators.groups import GroupOperations, apply_per_group
from tallyhouse.operators.skew import lookup_join


def compute_value_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count and share of all rows for each distinct value of each column, including null."""
    total_rows = df.agg(count("*")).scalar()
    counts_df = value_counts(df, columns).withColumnRenamed("value", "category")
    return counts_df.withColumn("share", share("row_count", total_rows))


def find_duplicate_rows(
    df: DataFrame, key: str, ignored: Sequence[str] = ()
) -> DataFrame:
    """Find rows that are duplicates on all columns except ``key`` and ``ignored``.

    The row with the smallest key in each group is treated as the original, and its key is reported as ``kept_id``.
    """
    compared_columns = [
        name for name in df.columns if name != key and name not in ignored
    ]

    def select_duplicates(
        subset_df: DataFrame, group_ops: GroupOperations
    ) -> DataFrame:
        grouped_df = group_ops.with_aggregates(
            subset_df, {"kept_id": F.min(key), "group_size": count("*")}
        )
        return grouped_df.filter(col(key) != col("kept_id")).select(
            key, "kept_id", "group_size"
        )

    return apply_per_group(df, compared_columns, select_duplicates)


def audit_rules(
    spark: SparkSession, data_dir: str, latest_year: int = LATEST_YEAR
) -> DataFrame:
    """Count the rows that pass, fail or cannot be evaluated for each validation rule."""
    snapshot = Snapshot(spark, data_dir)
    customer_rules = {
        "birth_year": year("birth_date") <= latest_year,
        "birth_known": col("birth_date") != UNKNOWN_BIRTH_DATE,
    }
    transaction_rules = {
        "transaction_year": year("transaction_date") <= latest_year,
        "time_format": is_clock_time("transaction_time"),
        "born_before": col("birth_date") <= col("transaction_date"),
    }
    campaign_rules = {"audit_order": col("updated_at") >= col("created_at")}
    transactions_df = snapshot.transactions.select(
        "customer_id", "transaction_date", "transaction_time"
    )
    with_birth_date_df = lookup_join(
        transactions_df,
        snapshot.customers.select("customer_id", "birth_date"),
        "customer_id",
    )
    return union_by_name(
        [
            count_rule_outcomes(snapshot.customers, customer_rules),
            count_rule_outcomes(with_birth_date_df, transaction_rules),
            count_rule_outcomes(snapshot.campaign, campaign_rules),
        ]
    )


def audit_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the minimum, maximum and null count of the numeric and date columns."""
    snapshot = Snapshot(spark, data_dir)
    campaign_df = snapshot.campaign.withColumn("balance", read_dollars("balance"))
    customers_df = snapshot.customers.withColumn(
        "account_balance", stored_money("account_balance")
    )
    transactions_df = snapshot.transactions.withColumn(
        "transaction_amount", stored_money("transaction_amount")
    )
    return union_by_name(
        [
            compute_column_ranges(
                campaign_df,
                numbers=["age", "balance", "duration", "campaign", "pdays", "previous"],
            ),
            compute_column_ranges(
                customers_df, numbers=["account_balance"], dates=["birth_date"]
            ),
            compute_column_ranges(
                transactions_df,
                numbers=["transaction_amount"],
                dates=["transaction_date"],
            ),
        ]
    )


def audit_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report value frequencies for the categorical columns of the customer and campaign tables."""
    snapshot = Snapshot(spark, data_dir)
    return union_by_name(
        [
            compute_value_shares(snapshot.customers, ["gender", "location"]),
            compute_value_shares(
                snapshot.campaign, ["job", "contact", "contact_month", "poutcome"]
            ),
        ]
    )


def campaign_double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaign rows duplicated under a different id, which the primary key constraint does not catch."""
    return find_duplicate_rows(
        Snapshot(spark, data_dir).campaign,
        CAMPAIGN.key,
        ignored=["created_at", "updated_at"],
    )
