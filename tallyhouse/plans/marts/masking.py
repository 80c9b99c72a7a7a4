"""Build masked customer and transaction tables with joinable id tokens and rare quasi-identifiers suppressed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, pmod, struct, when, year

from tallyhouse.functions import hmac_sha256, money_sum, stored_money
from tallyhouse.model.schema import UNKNOWN_BIRTH_DATE
from tallyhouse.model.snapshot import Snapshot
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.plain import PlainTableStore
from tallyhouse.sources.scratch import materialize, get_output_dir

MASKED_CUSTOMERS = "masked_customers"
MASKED_TRANSACTIONS = "masked_transactions"
# Listed in suppression order: mask level n suppresses the first n columns.
QUASI_IDENTIFIERS = ("location", "birth_decade", "gender")
MIN_GROUP_SIZE = 10
# Placeholder for trying out the job; it provides no security.
EXAMPLE_SECRET = "example-key"


def mask_customers(
    customers: DataFrame, secret: str, min_group: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Return each customer's token, ``mask_level`` and the ``QUASI_IDENTIFIERS`` left unsuppressed at that level.

    All customers start at level 0. Within a level, any group of fewer than ``min_group`` customers with the same
    visible values moves to the next level, until all quasi-identifiers are suppressed. Nulls compare as equal.
    """
    birth_year = year(nullif("birth_date", lit(UNKNOWN_BIRTH_DATE)))
    customers_df = customers.withColumn(
        "birth_decade", birth_year - pmod(birth_year, 10)
    )
    customers_df = customers_df.select(
        hmac_sha256("customer_id", secret).alias("customer_token"),
        struct(*QUASI_IDENTIFIERS).alias("own"),
    )
    with_levels_df = lookup_join(
        customers_df, _compute_mask_levels(customers_df, min_group), "own"
    )

    def mask_column(name: str) -> Column:
        return when(
            col("mask_level") <= QUASI_IDENTIFIERS.index(name), col("own")[name]
        ).alias(name)

    return with_levels_df.select(
        "customer_token",
        *map(mask_column, ("birth_decade", "gender", "location")),
        "mask_level",
    )


def mask_transactions(transactions: DataFrame, secret: str) -> DataFrame:
    return transactions.select(
        hmac_sha256("transaction_id", secret).alias("transaction_token"),
        hmac_sha256("customer_id", secret).alias("customer_token"),
        "transaction_date",
        stored_money("transaction_amount").alias("transaction_amount"),
    )


def publish_masked(
    customers: DataFrame,
    transactions: DataFrame,
    store: PlainTableStore,
    secret: str,
    min_group: int = MIN_GROUP_SIZE,
) -> None:
    """Overwrite the masked tables. Files are sorted by token because row order could leak the original ids."""
    store.replace(
        {
            MASKED_CUSTOMERS: mask_customers(
                customers, secret, min_group
            ).sortWithinPartitions("customer_token"),
            MASKED_TRANSACTIONS: mask_transactions(
                transactions, secret
            ).sortWithinPartitions("transaction_token"),
        }
    )


def publish_masked_warehouse(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    secret: str = EXAMPLE_SECRET,
    min_group: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Publish the masked tables, then read them back and return transaction totals per masked customer."""
    snapshot = Snapshot(spark, data_dir)
    store = PlainTableStore(spark, get_output_dir(spark, target))
    publish_masked(snapshot.customers, snapshot.transactions, store, secret, min_group)
    aggregates = count("*").alias("transactions"), money_sum(
        "transaction_amount"
    ).alias("total_amount")
    spend_df = (
        store.read(MASKED_TRANSACTIONS).groupBy("customer_token").agg(*aggregates)
    )
    return (
        store.read(MASKED_CUSTOMERS)
        .join(spend_df, "customer_token", "left")
        .fillna(0, spend_df.columns[1:])
    )


def _compute_mask_levels(customers: DataFrame, min_group: int) -> DataFrame:
    """Compute the mask level per distinct quasi-identifier combination, since its customers always share a level."""
    counts_df = customers.groupBy("own").agg(count("*").alias("people"))
    combinations_df = materialize(
        counts_df.withColumn("mask_level", (col("people") < min_group).cast("int"))
    )
    for level in range(1, len(QUASI_IDENTIFIERS)):
        visible_df = combinations_df.withColumn(
            "shown", struct(*[f"own.{name}" for name in QUASI_IDENTIFIERS[level:]])
        )
        is_at_level = col("mask_level") == level
        group_sizes_df = (
            visible_df.filter(is_at_level)
            .groupBy("shown")
            .agg(F.sum("people").alias("alike"))
        )
        updated_level = when(
            is_at_level & (col("alike") < min_group), level + 1
        ).otherwise(col("mask_level"))
        joined_df = lookup_join(visible_df, group_sizes_df, "shown")
        combinations_df = materialize(
            joined_df.select("own", "people", updated_level.alias("mask_level"))
        )
    return combinations_df.drop("people")
