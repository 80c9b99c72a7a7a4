"""Rank transactions by anomaly score for review.

Each transaction has four signals, measured relative to its customer where possible. A signal's surprisal is
the negative log of its empirical tail probability: the fraction of all transactions in which the signal is at
least as extreme. The anomaly score is the sum of the surprisals, so it is unsupervised and each component can
be interpreted on its own.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    floor,
    get,
    greatest,
    hour,
    isnotnull,
    lit,
    log,
    log1p,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions import clock_moment, epoch_seconds, stored_money
from tallyhouse.functions.numbers import double_array
from tallyhouse.model.snapshot import Snapshot
from tallyhouse.operators.audit import value_counts
from tallyhouse.operators.groups import GroupOperations, apply_per_group
from tallyhouse.operators.ordering import ScanSpec, number_rows
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import materialize, get_output_dir
from tallyhouse.sources.store import TableStore

SIGNALS = ("amount", "time", "pace", "balance")
# Histogram bin width for log-scale signals; their range yields fewer than 1,000 bins.
SIGNAL_BIN_WIDTH = 0.1
# Each customer's mean log amount is smoothed towards the global mean, which is weighted as this many payments.
PRIOR_PAYMENTS = 1.0
# Minimum observation period for estimating the transaction rate of customers with few transactions.
MIN_ACTIVE_SECONDS = 30 * 86_400


def compute_transaction_signals(
    customers_df: DataFrame, transactions_df: DataFrame
) -> DataFrame:
    """Return each transaction's signals as integer bins, or null where a signal cannot be computed.

    - ``amount``: deviation of the log amount from the mean of the customer's other payments.
    - ``time``: hour of the day.
    - ``pace``: the customer's mean gap between transactions relative to the gap since the previous one.
    - ``balance``: amount relative to the customer's balance.
    """
    amount = stored_money("transaction_amount")
    timestamp = clock_moment("transaction_date", "transaction_time")
    payments_df = transactions_df.select(
        "transaction_id",
        "customer_id",
        amount.alias("transaction_amount"),
        log1p(F.abs(amount)).alias("size"),
        epoch_seconds(timestamp).alias("second"),
        hour(timestamp).alias("time"),
    )
    global_mean = payments_df.agg(avg("size")).first()[0] or 0.0
    log_amount = col("size")
    unix_time = col("second")

    def with_customer_stats(df: DataFrame, group_ops: GroupOperations) -> DataFrame:
        aggregates = {
            "sizes": F.sum(log_amount),
            "payments": F.count(log_amount),
            "timed": F.count(unix_time),
            "first": F.min(unix_time),
            "last": F.max(unix_time),
        }
        stats_df = group_ops.with_aggregates(df, aggregates)
        return group_ops.with_scan(
            stats_df,
            ["second", "transaction_id"],
            ScanSpec(previous={"before": unix_time}),
        )

    enriched_df = apply_per_group(
        payments_df, ["customer_id"], with_customer_stats, keys_from=transactions_df
    )
    balances_df = customers_df.select(
        "customer_id", stored_money("account_balance").alias("account_balance")
    )
    customer_mean = (col("sizes") - log_amount + PRIOR_PAYMENTS * global_mean) / (
        col("payments") - 1 + PRIOR_PAYMENTS
    )
    mean_gap = try_divide(
        greatest(col("last") - col("first"), lit(MIN_ACTIVE_SECONDS)), "timed"
    )
    has_customer = isnotnull("customer_id")
    log_signals = {
        "amount": F.abs(
            log_amount
            - when(has_customer, when(log_amount.isNotNull(), customer_mean)).otherwise(
                global_mean
            )
        ),
        "pace": when(has_customer, log(mean_gap / (unix_time - col("before") + 1))),
        "balance": log_amount - log1p(F.abs("account_balance")),
    }
    binned_signals = [
        floor(expr / SIGNAL_BIN_WIDTH).cast("int").alias(name)
        for name, expr in log_signals.items()
    ]
    return lookup_join(enriched_df, balances_df, "customer_id").select(
        "transaction_id", "customer_id", "transaction_amount", "time", *binned_signals
    )


def rank_anomalies(customers_df: DataFrame, transactions_df: DataFrame) -> DataFrame:
    """Return each transaction's surprisals, total anomaly score, top contributing signal and review rank."""
    signals_df = materialize(compute_transaction_signals(customers_df, transactions_df))
    counts = value_counts(signals_df, SIGNALS).dropna().collect()
    histograms = {
        name: {row.value: row.row_count for row in counts if row.column_name == name}
        for name in SIGNALS
    }
    surprisals = {
        f"{name}_surprise": _surprise(name, histograms[name]) for name in SIGNALS
    }

    top_signal = greatest(
        *[
            struct(col(f"{name}_surprise").alias("surprise"), lit(name).alias("name"))
            for name in SIGNALS
        ]
    )
    scored_df = signals_df.withColumns(surprisals).select(
        "transaction_id",
        "customer_id",
        col("transaction_amount").alias("amount"),
        *surprisals,
        sum(map(col, surprisals)).alias("anomaly_score"),
        when(top_signal["surprise"] > 0, top_signal["name"]).alias("main_reason"),
    )
    return number_rows(
        scored_df, [desc("anomaly_score"), "transaction_id"], "review_rank"
    )


def transaction_anomaly_scores(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Score all transactions on amount, time, pace and balance, and write them ranked by anomaly score."""
    snapshot = Snapshot(spark, data_dir)
    store = TableStore(spark, get_output_dir(spark, target))
    return store.save(
        "transaction_anomalies",
        rank_anomalies(snapshot.customers, snapshot.transactions),
    )


def _surprise(signal: str, histogram: Mapping[int, int]) -> Column:
    """Build a surprisal lookup for a signal. Low-volume hours are extreme; for other signals, high values are."""
    if not histogram:
        return lit(0.0)
    extremity = (
        (lambda bin_id: -histogram[bin_id])
        if signal == "time"
        else (lambda bin_id: bin_id)
    )
    total_count = sum(histogram.values())
    min_bin = min(histogram)
    surprisal_by_bin = [0.0] * (max(histogram) - min_bin + 1)
    for bin_id in histogram:
        tail_count = sum(
            count
            for other_bin, count in histogram.items()
            if extremity(other_bin) >= extremity(bin_id)
        )
        surprisal_by_bin[bin_id - min_bin] = math.log(total_count / tail_count)
    return coalesce(
        get(double_array(surprisal_by_bin), col(signal) - min_bin), lit(0.0)
    )
