"""Impute account balances from customer attributes and transaction history."""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    isnull,
    least,
    lit,
    log,
    log1p,
    nanvl,
    nullif,
    pmod,
    when,
    xxhash64,
    year,
)

from tallyhouse.functions import LATEST_YEAR, stored_money
from tallyhouse.model.snapshot import Snapshot
from tallyhouse.plans.learning.cross_fit import fit_fold_models, predict_out_of_fold
from tallyhouse.sources.scratch import materialize, get_output_dir
from tallyhouse.sources.store import TableStore

NUM_FOLDS = 4
# Estimates are clipped to the range a balance can represent.
LOG_BALANCE_RANGE = math.log(0.01), math.log(1e16)


def estimate_balances(
    customers_df: DataFrame, transactions_df: DataFrame, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Return each customer's known balance and a positive out-of-fold estimate.

    Log balance is regressed on the customer's payment amounts, age and gender. The mean log amount is less
    reliable with few payments, so the mean divided by the payment count is also included as a feature.
    """
    log_amount = log1p(F.abs(stored_money("transaction_amount").cast("double")))
    spending_df = transactions_df.groupBy("customer_id").agg(
        count(log_amount).alias("payments"),
        avg(log_amount).alias("mean_size"),
        F.min(log_amount).alias("least_size"),
        F.max(log_amount).alias("top_size"),
    )
    known_balance = stored_money("account_balance")
    payment_count = nullif("payments", lit(0))
    age = LATEST_YEAR - year("birth_date")
    valid_age = when(age.between(15, 110), age)
    features = {
        "has_payments": payment_count.isNotNull(),
        "log_payments": log(payment_count),
        "one_in_payments": 1 / payment_count,
        "mean_size": col("mean_size"),
        "unsure_mean_size": col("mean_size") / payment_count,
        "least_size": col("least_size"),
        "top_size": col("top_size"),
        "has_age": valid_age.isNotNull(),
        "age": valid_age / 10,
        "is_female": col("gender") == "Female",
    }
    features_df = customers_df.join(spending_df, "customer_id", "left").select(
        "customer_id",
        known_balance.alias("known_balance"),
        pmod(xxhash64("customer_id"), lit(num_folds)).alias("fold"),
        log(known_balance).alias("label"),
        *[
            coalesce(expr.cast("double"), lit(0.0)).alias(name)
            for name, expr in features.items()
        ],
    )
    examples_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(materialize(features_df))
    models = fit_fold_models(
        examples_df, LinearRegression(solver="normal", regParam=1e-4), num_folds
    )
    predictions_df = predict_out_of_fold(
        examples_df, models, lambda: col("prediction"), "log_estimate", default=0.0
    )

    lower_bound, upper_bound = map(lit, LOG_BALANCE_RANGE)
    estimate = exp(
        greatest(lower_bound, least(upper_bound, nanvl("log_estimate", lit(0.0))))
    )
    return predictions_df.select(
        "customer_id",
        "known_balance",
        isnull("known_balance").alias("needs_estimate"),
        estimate.alias("estimated_balance"),
    )


def impute_account_balance(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Impute null account balances and write the estimates to a separate table from the actual balances."""
    snapshot = Snapshot(spark, data_dir)
    store = TableStore(spark, get_output_dir(spark, target))
    return store.save(
        "balance_estimates",
        estimate_balances(snapshot.customers, snapshot.transactions),
    )
