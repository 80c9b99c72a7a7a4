"""Mappings from the four sources to the five warehouse tables.

Mappings never drop invalid rows: unparseable values become null, and constraints are validated downstream.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tallyhouse.functions import LATEST_YEAR, cut_padding, floor_divide, read_dollars
from tallyhouse.model import feed as feed_model
from tallyhouse.model.schema import (
    CAMPAIGN,
    CUSTOMERS,
    EDUCATION,
    MARITAL,
    TRANSACTIONS,
)
from tallyhouse.operators.constraints import deduplicate_and_flag_conflicts
from tallyhouse.operators.dedup import keep_first
from tallyhouse.operators.tables import (
    Table,
    apply_mapping,
    trim_excess_padding,
    require_columns,
)

FEED_SOURCE = "bank_feed"
SOURCE_BY_TABLE = {
    EDUCATION: EDUCATION.name,
    MARITAL: MARITAL.name,
    CAMPAIGN: CAMPAIGN.name,
    CUSTOMERS: FEED_SOURCE,
    TRANSACTIONS: FEED_SOURCE,
}

# The number of source rows collapsed into a mapped row.
SOURCE_ROWS_COLUMN = "source_rows"
# Whether the feed contains a different transaction with the same id.
CONFLICTING_COLUMN = "conflicting"
DAYS_PER_YEAR = 365

# Some marketing databases use SQL reserved words for these columns; both names are accepted.
SOURCE_COLUMN_ALIASES = {
    "value": "status_value",
    "default": "credit_default",
    "day": "contact_day",
    "month": "contact_month",
}

# Warehouse-to-source column names for the campaign table, where they differ.
CAMPAIGN_RENAMES = {
    "default": "credit_default",
    "day": "contact_day",
    "month": "contact_month",
    "days_since_last_campaign": "pdays",
    "previous_campaign_contacts": "previous",
    "previous_campaign_outcome": "poutcome",
}


def duration_in_year() -> Column:
    return floor_divide("duration", DAYS_PER_YEAR).cast("int")


def map_lookup(source_df: DataFrame, table: Table) -> DataFrame:
    """Map a lookup source to its id, label and audit timestamp columns."""
    source_df = source_df.withColumnsRenamed(SOURCE_COLUMN_ALIASES)
    mapping = {name: name for name in table.columns} | {"value": "status_value"}
    require_columns(source_df, mapping.values(), table.name)
    return trim_excess_padding(apply_mapping(source_df, mapping), table)


def map_campaign(source_df: DataFrame) -> DataFrame:
    """Map campaign rows to the warehouse schema, parsing the balance and deriving the duration in years."""
    source_df = source_df.withColumnsRenamed(SOURCE_COLUMN_ALIASES)
    source_columns = {
        name: CAMPAIGN_RENAMES.get(name, name) for name in CAMPAIGN.columns
    }
    require_columns(
        source_df, set(source_columns.values()) - {"duration_in_year"}, CAMPAIGN.name
    )
    derived_columns = {
        "balance": read_dollars("balance"),
        "duration_in_year": duration_in_year(),
    }
    return trim_excess_padding(
        apply_mapping(source_df, source_columns | derived_columns), CAMPAIGN
    )


def map_customers(feed: DataFrame, latest_year: int = LATEST_YEAR) -> DataFrame:
    """Deduplicate by customer id, keeping the row with the smallest transaction id, and add ``source_rows``.

    Deduplication runs on the raw strings, so only one row per customer is parsed.
    """
    require_columns(feed, ["customerid", *feed_model.CUSTOMER_ROW_ORDER], FEED_SOURCE)
    raw_df = feed.select("customerid", *feed_model.CUSTOMER_ROW_ORDER).withColumns(
        {
            "customerid": cut_padding(
                "customerid", CUSTOMERS.field("customer_id").max_length
            ),
            "custlocation": cut_padding(
                "custlocation", CUSTOMERS.field("location").max_length
            ),
        }
    )
    deduplicated_df = keep_first(
        raw_df,
        ["customerid"],
        feed_model.CUSTOMER_ROW_ORDER,
        count_as=SOURCE_ROWS_COLUMN,
    )
    return apply_mapping(
        deduplicated_df,
        feed_model.customer_columns(latest_year)
        | {SOURCE_ROWS_COLUMN: SOURCE_ROWS_COLUMN},
    )


def map_transactions(feed: DataFrame, latest_year: int = LATEST_YEAR) -> DataFrame:
    """Map each feed row to a transaction, parsing its date, time and amount."""
    require_columns(feed, feed_model.TRANSACTION_FIELDS, FEED_SOURCE)
    return apply_mapping(feed, feed_model.transaction_columns(latest_year))


def map_table(
    table: Table,
    sources: Mapping[str, DataFrame],
    *,
    latest_year: int = LATEST_YEAR,
    keep_repeats: bool = False,
) -> DataFrame:
    """Return the candidate rows for a warehouse table, with a ``source_rows`` count.

    Unless ``keep_repeats`` is set, redelivered transactions are deduplicated, and different transactions that share
    an id are flagged as ``conflicting``.
    """
    source_df = sources[SOURCE_BY_TABLE[table]]
    if table == CUSTOMERS:
        return map_customers(source_df, latest_year)
    if table == TRANSACTIONS:
        mapped_df = map_transactions(source_df, latest_year)
        if not keep_repeats:
            return deduplicate_and_flag_conflicts(
                mapped_df, table.key, SOURCE_ROWS_COLUMN, CONFLICTING_COLUMN
            )
    else:
        mapped_df = (
            map_campaign(source_df)
            if table == CAMPAIGN
            else map_lookup(source_df, table)
        )
    return mapped_df.withColumn(SOURCE_ROWS_COLUMN, lit(1).cast("long"))
