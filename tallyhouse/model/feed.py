"""The transaction feed: CSV files with one row per transaction and denormalized customer details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.functions import (
    LATEST_YEAR,
    clock_time,
    packed_moment,
    read_date,
    read_money,
    recode,
)
from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.operators.tables import apply_mapping
from tallyhouse.sources import csv

# Feed column names mapped to their CSV header names, in file order.
HEADER_NAMES = {
    "transactionid": "TransactionID",
    "customerid": "CustomerID",
    "customerdob": "CustomerDOB",
    "custgender": "CustGender",
    "custlocation": "CustLocation",
    "custaccountbalance": "CustAccountBalance",
    "transactiondate": "TransactionDate",
    "transactiontime": "TransactionTime",
    "transactionamount_inr": "TransactionAmount (INR)",
}
FIELDS = list(HEADER_NAMES)
HEADER_LINE = ",".join(HEADER_NAMES.values())
TIMESTAMP_FIELDS = ["transactiondate", "transactiontime"]
TRANSACTION_FIELDS = [
    "transactionid",
    "customerid",
    *TIMESTAMP_FIELDS,
    "transactionamount_inr",
]

# Labels for the feed's gender codes, and the default label for any other code.
GENDER_LABELS = {"M": "Male", "F": "Female"}
OTHER_GENDER = "Other"

# Raw columns to sort by when deduplicating customers, so the result does not depend on input row order.
CUSTOMER_ROW_ORDER = [
    "transactionid",
    "customerdob",
    "custgender",
    "custlocation",
    "custaccountbalance",
]


def read_feed(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read a feed file or directory, matching columns by header name and loading them as strings."""
    return csv.read_by_header(spark, path, list(HEADER_NAMES.values()), **options).toDF(
        *FIELDS
    )


def read_feed_by_position(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read feed files by column position, ignoring header names, and add a ``file_name`` column."""
    return csv.read_by_position(spark, path, FIELDS, **options)


def write_feed(feed: DataFrame, path: str) -> None:
    """Write feed rows as CSV files that round-trip through ``read_feed`` with the lossless options."""
    csv.write_csv(
        apply_mapping(feed, {header: name for name, header in HEADER_NAMES.items()}),
        path,
    )


def nullify_empty_strings(feed: DataFrame) -> DataFrame:
    """Replace empty strings in feed columns with null, matching the CSV reader's behavior."""
    return feed.withColumns(
        {name: expr(f"nullif({name}, '')") for name in FIELDS if name in feed.columns}
    )


def customer_columns(latest_year: int = LATEST_YEAR) -> dict[str, ColumnOrName]:
    """Return the column mapping from the feed to the customers table."""
    return {
        "customer_id": "customerid",
        "birth_date": read_date("customerdob", latest_year),
        "gender": recode("custgender", GENDER_LABELS, OTHER_GENDER),
        "location": "custlocation",
        "account_balance": read_money("custaccountbalance"),
    }


def transaction_columns(latest_year: int = LATEST_YEAR) -> dict[str, ColumnOrName]:
    """Return the column mapping from the feed to the transactions table."""
    return {
        "transaction_id": "transactionid",
        "customer_id": "customerid",
        "transaction_date": read_date("transactiondate", latest_year),
        "transaction_time": clock_time("transactiontime"),
        "transaction_amount": read_money("transactionamount_inr"),
    }


def parse_feed_timestamp(latest_year: int = LATEST_YEAR) -> Column:
    """Parse the transaction timestamp; null if either the date or the time cannot be parsed."""
    return packed_moment(read_date("transactiondate", latest_year), "transactiontime")


def parse_feed_amount() -> Column:
    return read_money("transactionamount_inr")
