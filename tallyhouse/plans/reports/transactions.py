"""Time-series and anomaly detection reports on the stored transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tallyhouse.functions import clock_moment, epoch_seconds, money_sum, stored_money
from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE
from tallyhouse.model.snapshot import Snapshot
from tallyhouse.operators.groups import GroupOperations, apply_per_group
from tallyhouse.operators.ordering import ScanSpec
from tallyhouse.operators.tables import with_non_null_columns

SECONDS_PER_DAY = 86_400


def select_customer_transactions(
    transactions: DataFrame, *required_columns: str
) -> DataFrame:
    """Derive ``amount`` and ``moment``, dropping rows with a null customer ID or a null in ``required_columns``."""
    derived_columns = {
        "amount": stored_money("transaction_amount"),
        "moment": clock_moment("transaction_date", "transaction_time"),
    }
    with_customer_df = transactions.filter(isnotnull("customer_id"))
    valid_df = with_non_null_columns(
        with_customer_df,
        **{name: derived_columns.pop(name) for name in required_columns},
    )
    return valid_df.withColumns(derived_columns).select(
        "transaction_id", "customer_id", "amount", "moment"
    )


def compute_daily_trend(transactions: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute volume and distinct customers per day and over a trailing window of ``window_days``.

    A customer's active day contributes to later windows only until that customer's next active day.
    Each customer is therefore counted once per window, which makes the distinct counts additive.
    """
    customer_days = (
        transactions.filter(isnotnull("transaction_date"))
        .groupBy("customer_id", "transaction_date")
        .agg(
            count("*").alias("rows"),
            money_sum(stored_money("transaction_amount")).alias("amount"),
        )
    )
    next_active_date = lead("transaction_date").over(
        Window.partitionBy("customer_id").orderBy("transaction_date")
    )
    span_totals = (
        customer_days.withColumn(
            "counts_for",
            least(datediff(next_active_date, "transaction_date"), lit(window_days)),
        )
        .groupBy("transaction_date", "counts_for")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("amount").alias("amount"),
            count("customer_id").alias("people"),
        )
    )
    exploded_df = span_totals.withColumn(
        "age", explode(sequence(lit(0), lit(window_days - 1)))
    )
    is_same_day = col("age") == 0
    report = exploded_df.groupBy(
        date_add("transaction_date", "age").alias("transaction_date")
    ).agg(
        F.sum(when(is_same_day, col("rows"))).alias("transactions"),
        money_sum(when(is_same_day, col("amount"))).alias("total_amount"),
        F.sum(when(is_same_day, col("people"))).alias("customers"),
        F.sum("rows").alias("week_transactions"),
        money_sum("amount").alias("week_amount"),
        F.sum(when(col("age") < col("counts_for"), col("people")).otherwise(0)).alias(
            "week_customers"
        ),
    )
    return report.filter(isnotnull("transactions"))


def compute_running_spend(
    transactions: DataFrame, window_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Return each timestamped transaction with its customer's running total and trailing-window count and sum.

    A sliding window frame would re-aggregate its rows for every transaction. Instead, each transaction emits an
    entry event at its timestamp and an exit event ``window_seconds`` later, so all three metrics are running sums.
    """
    payments = select_customer_transactions(transactions, "moment")
    sign = col("sign")
    amount = coalesce("amount", lit(0))
    is_entry = sign == 1
    events = payments.withColumn("sign", explode(lit([1, -1]))).select(
        when(is_entry, col("transaction_id")).alias("transaction_id"),
        "customer_id",
        when(is_entry, col("moment")).alias("moment"),
        (epoch_seconds("moment") + when(is_entry, 0).otherwise(window_seconds)).alias(
            "second"
        ),
        "sign",
        when(is_entry, amount).otherwise(-amount).alias("change"),
    )
    delta = col("change").cast(MONEY_TOTAL_TYPE)
    sum_exprs = {
        "running_amount": when(is_entry, delta),
        "day_transactions": sign,
        "day_amount": delta,
    }
    cumulative_df = apply_per_group(
        events,
        ["customer_id"],
        lambda df, group_ops: group_ops.with_sums_up_to(df, "second", sum_exprs),
        keys_from=transactions,
    )
    total_columns = [
        col(name).cast("long" if name == "day_transactions" else MONEY_TOTAL_TYPE)
        for name in sum_exprs
    ]
    return cumulative_df.filter(is_entry).select(
        "transaction_id", "customer_id", "moment", *total_columns
    )


def find_duplicate_charges(
    transactions: DataFrame, within_seconds: int = 120
) -> DataFrame:
    """Return charges made within ``within_seconds`` of a previous charge with the same customer and amount."""
    payments = select_customer_transactions(transactions, "amount", "moment")
    charges = (
        payments.filter(col("amount") > 0)
        .withColumn("second", epoch_seconds("moment"))
        .drop("moment")
    )
    scan_spec = ScanSpec(previous={"before": struct("transaction_id", "second")})
    with_previous_df = apply_per_group(
        charges,
        ["customer_id", "amount"],
        lambda df, group_ops: group_ops.with_scan(
            df, ["second", "transaction_id"], scan_spec
        ),
        keys_from=transactions.select(
            "customer_id", stored_money("transaction_amount").alias("amount")
        ),
    )
    gap_seconds = col("second") - col("before.second")
    return with_previous_df.filter(gap_seconds <= within_seconds).select(
        "transaction_id",
        col("before.transaction_id").alias("previous_id"),
        "customer_id",
        "amount",
        gap_seconds.cast("int").alias("gap_seconds"),
    )


def find_amount_outliers(
    transactions: DataFrame, min_transactions: int = 5, spreads: int = 10
) -> DataFrame:
    """Return transactions more than ``spreads`` median absolute deviations (MAD) from their customer's median amount.

    Both medians are exact. Customers with fewer than ``min_transactions`` transactions or a MAD of zero are excluded.
    """
    amounts = select_customer_transactions(transactions, "amount").drop("moment")

    def with_median_and_mad(df: DataFrame, group_ops: GroupOperations) -> DataFrame:
        with_count_df = group_ops.with_aggregates(df, {"transactions": count("*")})
        eligible_df = with_count_df.filter(col("transactions") >= min_transactions)
        with_median_df = group_ops.with_median(eligible_df, "amount", "median_amount")
        deviations_df = with_median_df.withColumn(
            "distance", F.abs(col("amount") - col("median_amount"))
        )
        return group_ops.with_median(deviations_df, "distance", "spread")

    stats_df = apply_per_group(
        amounts, ["customer_id"], with_median_and_mad, keys_from=transactions
    )
    outliers = stats_df.filter(
        (col("spread") > 0) & (col("distance") > col("spread") * spreads)
    )
    return outliers.select(
        *amounts.columns,
        col("median_amount").cast("double"),
        col("spread").cast("double"),
    )


def daily_transaction_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily transactions, spend and active customers, with trailing seven-day totals."""
    return compute_daily_trend(Snapshot(spark, data_dir).transactions)


def customer_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each transaction with its customer's running total and trailing 24-hour count and sum."""
    return compute_running_spend(Snapshot(spark, data_dir).transactions)


def double_charge_suspects(
    spark: SparkSession, data_dir: str, within_seconds: int = 120
) -> DataFrame:
    """Find likely double charges: the same customer and amount again within two minutes."""
    return find_duplicate_charges(
        Snapshot(spark, data_dir).transactions, within_seconds
    )


def amount_outliers(
    spark: SparkSession, data_dir: str, min_transactions: int = 5, spreads: int = 10
) -> DataFrame:
    """Flag transactions whose amount is far from the customer's median amount."""
    return find_amount_outliers(
        Snapshot(spark, data_dir).transactions, min_transactions, spreads
    )
