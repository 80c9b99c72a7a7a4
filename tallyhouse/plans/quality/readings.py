"""Report how each parser converts the raw source values.

Values are grouped and counted first, so a parser runs once per distinct value instead of once per row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when, year

from tallyhouse.functions import (
    LATEST_YEAR,
    clock_time,
    parse_day_first,
    read_date,
    read_date_by_formats,
    read_dollars,
    read_money,
    roll_back_century,
    zero_pad,
)
from tallyhouse.model.snapshot import Snapshot
from tallyhouse.operators.audit import (
    most_frequent_value,
    count_rows_where,
    union_by_name,
    value_counts,
    pad_value_counts,
)

# Date formats observed in the feed, with the most common one first.
DATE_FORMATS = ("d/M/yy", "yyyy-MM-dd", "d-M-yy", "M/d/yy", "d/M/yy H:mm")

FEED_PARSERS = {
    "customerdob": read_date,
    "transactiondate": read_date,
    "transactiontime": clock_time,
    "custaccountbalance": read_money,
    "transactionamount_inr": read_money,
}


def count_conversion_losses(
    df: DataFrame, parsers: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Count missing, unparseable and converted rows per column, and report the most frequent unparseable value."""
    is_unparseable = coalesce(
        *[
            when(col("column_name") == name, isnull(parser("value")))
            for name, parser in parsers.items()
        ]
    )
    is_missing = isnull("value") | (col("value") == "")
    counts_df = value_counts(df, parsers).withColumns(
        {"missing": is_missing, "lost": ~is_missing & is_unparseable}
    )
    return (
        pad_value_counts(counts_df, parsers)
        .groupBy("column_name")
        .agg(
            count_rows_where(col("missing")).alias("missing_rows"),
            count_rows_where(col("lost")).alias("lost_rows"),
            count_rows_where(~col("missing") & ~col("lost")).alias("converted_rows"),
            most_frequent_value("value", col("lost")).alias("top_lost_text"),
            coalesce(F.max(when(col("lost"), col("row_count"))), lit(0)).alias(
                "top_lost_rows"
            ),
        )
    )


def parse_feed_dates(
    spark: SparkSession, data_dir: str, latest_year: int = LATEST_YEAR
) -> DataFrame:
    """List each distinct date string in the feed with its parsed date and whether it was rolled back a century."""
    counts_df = _count_raw_values(
        Snapshot(spark, data_dir).feed, "customerdob", "transactiondate"
    )
    return counts_df.withColumn("as_written", parse_day_first("raw_text")).select(
        "column_name",
        "raw_text",
        roll_back_century("as_written", latest_year).alias("parsed_date"),
        coalesce(year("as_written") > latest_year, lit(False)).alias("rolled_back"),
        "row_count",
    )


def format_clock_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct time string in the feed, zero-padded to six characters and formatted as HH:mm:ss if valid."""
    return _count_raw_values(Snapshot(spark, data_dir).feed, "transactiontime").select(
        "raw_text",
        zero_pad("raw_text", 6).alias("padded"),
        clock_time("raw_text").alias("clock_time"),
        "row_count",
    )


def parse_money_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct balance and amount string in the feed with its two-decimal value and the stored double."""
    counts_df = _count_raw_values(
        Snapshot(spark, data_dir).feed, "custaccountbalance", "transactionamount_inr"
    )
    return counts_df.withColumn("amount", read_money("raw_text")).select(
        "column_name",
        "raw_text",
        "amount",
        col("amount").cast("double").alias("stored_amount"),
        "row_count",
    )


def parse_currency_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct balance string in the campaign table with its parsed integer value."""
    counts_df = _count_raw_values(Snapshot(spark, data_dir).campaign, "balance")
    return counts_df.select(
        "raw_text", read_dollars("raw_text").alias("balance"), "row_count"
    )


def conversion_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many source values each parser silently converts to null, and the most frequent such value."""
    snapshot = Snapshot(spark, data_dir)
    return union_by_name(
        [
            count_conversion_losses(snapshot.feed, FEED_PARSERS),
            count_conversion_losses(snapshot.campaign, {"balance": read_dollars}),
        ]
    )


def _count_raw_values(df: DataFrame, *columns: str) -> DataFrame:
    return (
        value_counts(df, columns)
        .filter(isnotnull("value"))
        .withColumnRenamed("value", "raw_text")
    )


def read_dates_by_format(
    spark: SparkSession, data_dir: str, formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Parse each feed row's birth and transaction dates with the first matching format, and report that format."""
    parsed_birth, parsed_transaction = (
        read_date_by_formats(column, formats)
        for column in ("customerdob", "transactiondate")
    )
    return Snapshot(spark, data_dir).feed.select(
        col("transactionid").alias("transaction_id"),
        col("customerid").alias("customer_id"),
        parsed_birth["date"].alias("birth_date"),
        parsed_birth["format"].alias("birth_format"),
        parsed_transaction["date"].alias("transaction_date"),
        parsed_transaction["format"].alias("transaction_format"),
    )
