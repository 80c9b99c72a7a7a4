"""Quality checks for the raw feed: column profiles, invalid rows, late arrivals, id gaps and drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    date_from_unix_date,
    datediff,
    greatest,
    hour,
    isnotnull,
    isnull,
    length,
    lit,
    log,
    ltrim,
    size,
    substring,
    unix_date,
    when,
)

from tallyhouse.functions import (
    clock_moment,
    exceeds,
    names_where,
    read_date,
    stored_money,
)
from tallyhouse.model.feed import (
    FIELDS,
    customer_columns,
    parse_feed_amount,
    parse_feed_timestamp,
)
from tallyhouse.model.schema import CUSTOMERS
from tallyhouse.model.snapshot import Snapshot
from tallyhouse.operators.audit import (
    most_frequent_value,
    count_rows_where,
    union_by_name,
    value_counts,
    pad_value_counts,
)
from tallyhouse.operators.constraints import REASONS_COLUMN
from tallyhouse.operators.dedup import deduplicate_with_counts
from tallyhouse.operators.ordering import find_gaps
from tallyhouse.operators.tables import apply_mapping
from tallyhouse.plans.quality.readings import FEED_PARSERS
from tallyhouse.sources.scratch import get_output_dir
from tallyhouse.sources.store import TableStore

# Maps each error code to the column it is reported for when a non-null value fails to parse.
PARSE_ERROR_COLUMNS = {
    "bad_birth_date": "customerdob",
    "bad_balance": "custaccountbalance",
    "bad_date": "transactiondate",
    "bad_time": "transactiontime",
    "bad_amount": "transactionamount_inr",
}
NUMBERED_ID_PATTERN = r"^T[0-9]{1,18}\z"


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each string column: null and non-null counts, exact distinct count, lengths and most frequent value."""
    is_not_null = isnotnull("value")
    return (
        pad_value_counts(value_counts(df, columns), columns)
        .groupBy("column_name")
        .agg(
            count_rows_where(~is_not_null).alias("null_rows"),
            count_rows_where(is_not_null).alias("filled_rows"),
            count("value").alias("distinct_values"),
            F.min(length("value")).alias("min_length"),
            F.max(length("value")).alias("max_length"),
            most_frequent_value("value", is_not_null).alias("top_value"),
            coalesce(F.max(when(is_not_null, col("row_count"))), lit(0)).alias(
                "top_rows"
            ),
        )
    )


def with_feed_errors(feed: DataFrame) -> DataFrame:
    """Add a ``reasons`` column listing all row-level validation errors, or an empty string for a valid row."""
    error_conditions = {
        "no_transaction_id": isnull("transactionid"),
        "no_customer_id": isnull("customerid"),
        "long_customer_id": exceeds(
            "customerid", CUSTOMERS.field("customer_id").max_length
        ),
        "long_location": exceeds(
            "custlocation", CUSTOMERS.field("location").max_length
        ),
    }
    for error_code, column in PARSE_ERROR_COLUMNS.items():
        error_conditions[error_code] = isnotnull(column) & isnull(
            FEED_PARSERS[column](column)
        )
    return feed.withColumn(REASONS_COLUMN, names_where(error_conditions))


def find_attribute_conflicts(feed: DataFrame) -> DataFrame:
    """Find customers with more than one distinct birth date, gender or location in the feed."""
    deduplicated_df = deduplicate_with_counts(
        feed.filter(isnotnull("customerid")).select(
            "customerid", "customerdob", "custgender", "custlocation"
        )
    )
    column_mapping = {
        name: source
        for name, source in customer_columns().items()
        if name != "account_balance"
    }
    customers_df = (
        apply_mapping(deduplicated_df, column_mapping | {"copies": "copies"})
        .groupBy("customer_id")
        .agg(
            F.sum("copies").alias("feed_rows"),
            # Dates and genders have low cardinality; locations do not, so their distinct count uses a shuffle.
            size(collect_set("birth_date")).cast("long").alias("birth_dates"),
            size(collect_set("gender")).cast("long").alias("genders"),
            count_distinct("location").alias("locations"),
            F.min("birth_date").alias("min_birth_date"),
            F.max("birth_date").alias("max_birth_date"),
        )
    )
    return customers_df.filter(greatest("birth_dates", "genders", "locations") > 1)


def compute_arrival_lags(feed: DataFrame, percentile: int = 95) -> DataFrame:
    """Count each delivery's rows by arrival lag (days since the transaction) and compute the exact percentile lag."""
    date_counts_df = feed.groupBy("delivery_date", "transactiondate").agg(
        count("*").alias("row_count")
    )
    lag_counts_df = date_counts_df.groupBy(
        "delivery_date",
        datediff("delivery_date", read_date("transactiondate")).alias("lag"),
    ).agg(F.sum("row_count").alias("row_count"))
    lag = col("lag")
    delivery_window = Window.partitionBy("delivery_date")
    dated_count = when(lag.isNotNull(), col("row_count"))
    reaches_percentile = 100 * F.sum(dated_count).over(
        delivery_window.orderBy("lag")
    ) >= percentile * F.sum(dated_count).over(delivery_window)
    return (
        lag_counts_df.withColumn("covers", reaches_percentile)
        .groupBy("delivery_date")
        .agg(
            count_rows_where(lag.isNull()).alias("undated_rows"),
            count_rows_where(lag < 0).alias("early_rows"),
            count_rows_where(lag.between(0, 1)).alias("on_time_rows"),
            count_rows_where(lag > 1).alias("late_rows"),
            F.max(lag).alias("max_lag"),
            F.min(when(col("covers"), lag)).alias(f"p{percentile}_lag"),
        )
    )


def compute_drift(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Bucket feed and stored transactions by hour and amount, and compute each feature's population stability index.

    Amounts are bucketed by their number of integer digits; unparseable values go to bucket -1. Every bucket count
    is smoothed by adding 0.5 so that the index stays finite when a bucket appears in only one dataset.
    """

    def count_by_bucket(
        df: DataFrame, timestamp: Column, amount: Column, in_feed: bool
    ) -> DataFrame:
        integer_part = F.abs(amount).cast("long")
        digit_count = length(ltrim(integer_part.cast("string"), lit("0")))
        features_df = df.select(
            lit(in_feed).alias("in_feed"),
            hour(timestamp).alias("hour"),
            digit_count.alias("amount"),
        )
        return (
            features_df.fillna(-1)
            .groupBy("in_feed", "hour", "amount")
            .agg(count("*").alias("row_count"))
        )

    histograms = [
        count_by_bucket(feed, parse_feed_timestamp(), parse_feed_amount(), True),
        count_by_bucket(
            stored,
            clock_moment("transaction_date", "transaction_time"),
            stored_money("transaction_amount"),
            False,
        ),
    ]
    counts_df = (
        union_by_name(histograms)
        .unpivot(["in_feed", "row_count"], ["hour", "amount"], "feature", "bucket")
        .groupBy("feature", "bucket")
        .agg(
            count_rows_where(col("in_feed")).alias("feed_rows"),
            count_rows_where(~col("in_feed")).alias("stored_rows"),
        )
    )
    feature_window = Window.partitionBy("feature")
    shares = {
        f"{source}_share": (col(f"{source}_rows") + 0.5)
        / F.sum(col(f"{source}_rows") + 0.5).over(feature_window)
        for source in ("feed", "stored")
    }
    psi_term = (col("feed_share") - col("stored_share")) * log(
        col("feed_share") / col("stored_share")
    )
    return counts_df.withColumns(shares).select(
        *counts_df.columns, F.sum(psi_term).over(feature_window).alias("psi")
    )


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw feed column: null count, exact distinct count, lengths and most frequent value."""
    return profile_text_columns(Snapshot(spark, data_dir).feed, FIELDS)


def quarantine_feed_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Split the feed into clean and quarantine tables, and return the quarantined rows with their error reasons."""
    store = TableStore(spark, get_output_dir(spark, target))
    staged_valid, staged_invalid = store.stage_split(
        "clean_feed",
        with_feed_errors(Snapshot(spark, data_dir).feed),
        col(REASONS_COLUMN) == "",
    )
    store.publish(
        {
            "clean_feed": staged_valid.without(REASONS_COLUMN),
            "quarantine": staged_invalid,
        }
    )
    return store.read("quarantine")


def customer_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with conflicting attributes in the feed, which deduplicating by customer would hide."""
    return find_attribute_conflicts(Snapshot(spark, data_dir).feed)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transaction arrival lag per delivery. Same-day and next-day arrivals count as on time."""
    return compute_arrival_lags(Snapshot(spark, data_dir).feed)


def missing_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges between the first and last delivery in which no file arrived."""
    days_df = Snapshot(spark, data_dir).feed.select(
        unix_date("delivery_date").alias("day")
    )
    return find_gaps(days_df, "day").select(
        date_from_unix_date(col("gap_start").cast("int")).alias("first_day"),
        date_from_unix_date(col("gap_end").cast("int")).alias("last_day"),
        (col("gap_end") - col("gap_start") + 1).alias("missing_days"),
    )


def transaction_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the transaction id sequence across the warehouse and the feed, which suggest missing rows."""
    snapshot = Snapshot(spark, data_dir)
    ids_df = snapshot.transactions.select("transaction_id").union(
        snapshot.feed.select("transactionid")
    )
    numbered_ids_df = ids_df.filter(col("transaction_id").rlike(NUMBERED_ID_PATTERN))
    gaps_df = find_gaps(
        numbered_ids_df.select(
            substring("transaction_id", 2, 18).try_cast("long").alias("number")
        ),
        "number",
    )
    return gaps_df.withColumn("missing_ids", col("gap_end") - col("gap_start") + 1)


def feed_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feed's amount and hour distributions with the stored transactions to detect upstream changes."""
    snapshot = Snapshot(spark, data_dir)
    return compute_drift(snapshot.feed, snapshot.transactions)
