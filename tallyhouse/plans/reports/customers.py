"""Customer reports built from the stored tables.

Where possible, transactions are aggregated per customer before they are joined to the customer table,
which reduces the join size and removes key skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    grouping_id,
    isnotnull,
    row_number,
    struct,
    trunc,
    when,
    year,
)

from tallyhouse.functions import completed_years, money_sum, share, stored_money
from tallyhouse.model.schema import UNKNOWN_BIRTH_DATE
from tallyhouse.model.snapshot import Snapshot
from tallyhouse.operators.groups import compute_exact_medians
from tallyhouse.operators.skew import lookup_join
from tallyhouse.operators.tables import with_non_null_columns
from tallyhouse.sources.scratch import materialize, get_output_dir
from tallyhouse.sources.store import TableStore


def summarize_customers(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute recency, frequency and spend per customer. Recency is relative to the latest transaction overall."""
    daily_totals = transactions.groupBy("customer_id", "transaction_date").agg(
        *_volume_aggregates()
    )
    activity = daily_totals.groupBy("customer_id").agg(
        *_volume_rollup_aggregates(),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        count("transaction_date").alias("active_days"),
    )
    latest_date = transactions.agg(F.max("transaction_date")).scalar()
    summary = (
        customers.select("customer_id").join(activity, "customer_id", "left").fillna(0)
    )
    return summary.withColumn("days_since_last", datediff(latest_date, "last_date"))


def rollup_by_location(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Roll up transactions, customers and spend by location and month (level 0), location (1) and overall (3).

    Each customer has one location, so flagging each customer's first month makes the distinct counts additive.
    """
    month = trunc("transaction_date", "month").alias("month_start")
    is_first = (
        row_number().over(Window.partitionBy("customer_id").orderBy("month_start")) == 1
    )
    monthly_df = (
        transactions.groupBy("customer_id", month)
        .agg(*_volume_aggregates())
        .withColumn("is_first", is_first)
    )
    joined_df = monthly_df.join(
        customers.select("customer_id", "location"), "customer_id", "left"
    )
    totals_df = joined_df.groupBy("location", "month_start").agg(
        *_volume_rollup_aggregates(),
        count("customer_id").alias("customers"),
        count_if(col("is_first") & isnotnull("customer_id")).alias("newcomers"),
    )
    # A rollup of empty input has no grand total, so add a placeholder row and filter out its finer levels below.
    placeholder_df = totals_df.sparkSession.range(0, 1, 1, 1).select()
    totals_df = totals_df.unionByName(placeholder_df, allowMissingColumns=True).fillna(
        0
    )
    rollup_df = totals_df.rollup("location", "month_start").agg(
        grouping_id().cast("int").alias("rollup_level"),
        *_volume_rollup_aggregates(),
        when(grouping_id() == 0, F.sum("customers"))
        .otherwise(F.sum("newcomers"))
        .alias("customers"),
    )
    report = rollup_df.filter((col("transactions") > 0) | (col("rollup_level") == 3))
    return report.select(
        "rollup_level",
        "location",
        "month_start",
        "transactions",
        "customers",
        "total_amount",
    )


def summarize_spend_by_demographics(
    customers: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute the total and exact median amount by gender and ten-year age band, as of the transaction date."""
    valid_df = with_non_null_columns(
        transactions, amount=stored_money("transaction_amount")
    )
    payments = valid_df.select("customer_id", "transaction_date", "amount")
    joined_df = lookup_join(
        payments,
        customers.select("customer_id", "birth_date", "gender"),
        "customer_id",
        "inner",
    )
    birth_date = col("birth_date")
    has_valid_birth_date = (birth_date != UNKNOWN_BIRTH_DATE) & (
        birth_date <= col("transaction_date")
    )
    age = when(has_valid_birth_date, completed_years(birth_date, "transaction_date"))
    # Both the totals and the medians read this result, so materialize it to run the join only once.
    banded_df = materialize(
        joined_df.select(
            (age - age % 10).alias("age_band"), "gender", "customer_id", "amount"
        )
    )

    group_keys = ["age_band", "gender"]
    totals = banded_df.groupBy(*group_keys).agg(
        count("*").alias("transactions"),
        count_distinct("customer_id").alias("customers"),
        money_sum("amount").alias("total_amount"),
    )
    medians = compute_exact_medians(banded_df, group_keys, "amount").select(
        struct(*group_keys).alias("group"), "median"
    )
    report = totals.withColumn("group", struct(*group_keys)).join(medians, "group")
    return report.select(
        *totals.columns, col("median").cast("double").alias("median_amount")
    )


def rank_top_spenders(
    customers: DataFrame, transactions: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each location's top spenders with their share of its spend, breaking ties by lowest customer ID.

    Spark applies the per-location limit before the window shuffle, so a large location is not a bottleneck.
    """
    amount = stored_money("transaction_amount")
    spend = transactions.groupBy("customer_id").agg(
        F.sum(amount.cast("decimal(38,2)")).alias("total_amount")
    )
    joined_df = materialize(
        customers.select("customer_id", "location").join(spend, "customer_id").dropna()
    )
    rank = row_number().over(
        Window.partitionBy("location").orderBy(desc("total_amount"), "customer_id")
    )
    top_spenders = joined_df.withColumn("place", rank).filter(col("place") <= top_n)
    location_totals = joined_df.groupBy("location").agg(
        F.sum("total_amount").alias("location_amount")
    )
    return top_spenders.join(location_totals, "location").select(
        "location",
        "place",
        "customer_id",
        "total_amount",
        share("total_amount", "location_amount").alias("location_share"),
    )


def compute_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts, defined by the month of their first transaction."""
    valid_df = transactions.dropna(subset=["customer_id", "transaction_date"])
    active_months = valid_df.select(
        "customer_id", trunc("transaction_date", "month").alias("month")
    ).distinct()
    cohorts = active_months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    months_since = (
        12 * (year("month") - year("cohort_month"))
        + F.month("month")
        - F.month("cohort_month")
    )
    active_counts = cohorts.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(count("*").alias("active_customers"))
    # Every customer is active in the cohort's first month, so the maximum count is the cohort size.
    report = active_counts.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    return report.withColumn("retention", share("active_customers", "cohort_size"))


def customer_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save one row per customer with recency, frequency and spend, including customers with no transactions."""
    snapshot = Snapshot(spark, data_dir)
    store = TableStore(spark, get_output_dir(spark, target))
    return store.save(
        "customer_summary",
        summarize_customers(snapshot.customers, snapshot.transactions),
    )


def location_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transactions, customers and spend per location and month, with subtotals and a grand total."""
    snapshot = Snapshot(spark, data_dir)
    return rollup_by_location(snapshot.customers, snapshot.transactions)


def spend_by_age_and_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare total and exact median transaction amounts across age bands and genders."""
    snapshot = Snapshot(spark, data_dir)
    return summarize_spend_by_demographics(snapshot.customers, snapshot.transactions)


def top_customers_per_location(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """List the top spenders in each location with their share of its spend."""
    snapshot = Snapshot(spark, data_dir)
    return rank_top_spenders(snapshot.customers, snapshot.transactions, places)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each monthly customer cohort that is active in later months."""
    return compute_cohort_retention(Snapshot(spark, data_dir).transactions)


def _volume_aggregates() -> list[Column]:
    return [
        count("*").alias("transactions"),
        money_sum(stored_money("transaction_amount")).alias("total_amount"),
    ]


def _volume_rollup_aggregates() -> list[Column]:
    return [
        F.sum("transactions").alias("transactions"),
        money_sum("total_amount").alias("total_amount"),
    ]
