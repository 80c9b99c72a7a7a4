"""Post-load checks: row counts, spot checks and reconciliation against the feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, year

from tallyhouse.functions import LATEST_YEAR, is_clock_time, money_sum
from tallyhouse.model.mappings import SOURCE_ROWS_COLUMN, map_customers
from tallyhouse.model.schema import (
    CAMPAIGN,
    CUSTOMERS,
    GENDERS,
    TABLES,
    TRANSACTIONS,
    UNKNOWN_BIRTH_DATE,
)
from tallyhouse.model.snapshot import Snapshot
from tallyhouse.operators.audit import count_table_rows, union_by_name
from tallyhouse.operators.constraints import (
    REASONS_COLUMN,
    filter_valid_rows,
    with_rejection_reasons,
)
from tallyhouse.plans.loads.refresh import map_and_validate


def validate_customers(feed_df: DataFrame) -> DataFrame:
    """Return the feed's customers with rejection ``reasons``. No check needs another table, so nothing is staged."""
    return with_rejection_reasons(
        map_customers(feed_df), CUSTOMERS, {}, key_is_repeated=lit(False)
    )


def get_valid_customers(feed_df: DataFrame) -> DataFrame:
    """Return the customers that pass validation and would be loaded."""
    return filter_valid_rows(validate_customers(feed_df)).drop(SOURCE_ROWS_COLUMN)


def compute_spot_checks(
    campaign: DataFrame,
    customers: DataFrame,
    transactions: DataFrame,
    latest_year: int = LATEST_YEAR,
) -> DataFrame:
    """Return a single row of value ranges and counts for sanity-checking the cleaning rules."""

    def min_max_exprs(column: str, suffix: str) -> list[Column]:
        return [
            F.min(column).alias(f"min_{suffix}"),
            F.max(column).alias(f"max_{suffix}"),
        ]

    combined_df = union_by_name(
        [
            campaign.select("balance", "duration_in_year"),
            customers.select("birth_date", "gender"),
            transactions.select(
                "transaction_date",
                "transaction_time",
                isnull("transaction_time").alias("untimed"),
            ),
        ]
    )
    is_past_cutoff = year(coalesce("birth_date", "transaction_date")) > latest_year
    return combined_df.agg(
        *min_max_exprs("balance", "balance"),
        *min_max_exprs("duration_in_year", "years"),
        *min_max_exprs("birth_date", "birth_date"),
        *[
            count_if(col("gender") == gender).alias(gender.lower())
            for gender in GENDERS
        ],
        *min_max_exprs("transaction_date", "transaction_date"),
        count_if(is_past_cutoff).alias(f"dates_past_{latest_year}"),
        count_if("untimed").alias("missing_times"),
        count_if(~is_clock_time("transaction_time")).alias("malformed_times"),
    )


def reconcile_transactions(validated_df: DataFrame) -> DataFrame:
    """Break down the feed's row count and amount per transaction date into duplicate, loaded and rejected."""
    loaded = (col(REASONS_COLUMN) == "").cast("long")
    weights = {
        "feed": col(SOURCE_ROWS_COLUMN),
        "repeat": col(SOURCE_ROWS_COLUMN) - 1,
        "loaded": loaded,
        "rejected": 1 - loaded,
    }
    amount = col("transaction_amount")
    return validated_df.groupBy("transaction_date").agg(
        *[
            F.sum(weight).alias(f"{category}_rows")
            for category, weight in weights.items()
        ],
        *[
            money_sum(amount * weight.cast("decimal(19,0)")).alias(f"{category}_amount")
            for category, weight in weights.items()
        ],
    )


def verify_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the five stored tables."""
    snapshot = Snapshot(spark, data_dir)
    return count_table_rows(
        {table.name: snapshot.stored(table) for table in TABLES}, label="tbl"
    )


def verify_spot_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check value ranges, genders, the year cutoff and the time format of the rows a refresh would load."""
    loads = map_and_validate(Snapshot(spark, data_dir).sources(*TABLES))
    return compute_spot_checks(
        *[loads[table].accepted for table in (CAMPAIGN, CUSTOMERS, TRANSACTIONS)]
    )


def reconcile_feed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily feed row counts and amounts against what was loaded, dropped as a duplicate, or rejected."""
    tables = [CUSTOMERS, TRANSACTIONS]
    return reconcile_transactions(
        map_and_validate(Snapshot(spark, data_dir).sources(*tables), tables)[
            TRANSACTIONS
        ].screened
    )


def customers_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's valid customers by gender, with their birth date range and total balance."""
    is_birth_date_unknown = isnull("birth_date") | (
        col("birth_date") == UNKNOWN_BIRTH_DATE
    )
    return (
        get_valid_customers(Snapshot(spark, data_dir).feed)
        .groupBy("gender")
        .agg(
            count("*").alias("customers"),
            F.min("birth_date").alias("min_birth_date"),
            F.max("birth_date").alias("max_birth_date"),
            count_if(is_birth_date_unknown).alias("unknown_birth_dates"),
            money_sum("account_balance").alias("total_balance"),
        )
    )
