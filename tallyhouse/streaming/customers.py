"""Streaming customer jobs: upserts, validation, sessionization and detection of activity after a deletion request."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    when,
)

from tallyhouse.functions import epoch_seconds, money_sum, read_date
from tallyhouse.model.feed import (
    CUSTOMER_ROW_ORDER,
    TIMESTAMP_FIELDS,
    customer_columns,
    parse_feed_amount,
    parse_feed_timestamp,
    nullify_empty_strings,
)
from tallyhouse.model.snapshot import Snapshot
from tallyhouse.operators.dedup import keep_first
from tallyhouse.operators.skew import lookup_join
from tallyhouse.operators.tables import apply_mapping, with_non_null_columns
from tallyhouse.sources.store import TableStore, TableVersion
from tallyhouse.streaming.job import (
    ROCKSDB_STATE_CONFIG,
    UpsertJob,
    StreamJob,
    open_store,
    replay_as_stream,
)


def _filter_rows_with_customer_id(feed: DataFrame) -> DataFrame:
    return nullify_empty_strings(feed).filter(isnotnull("customerid"))


class CustomerUpsertJob(UpsertJob):
    """Upserts each customer's details from their latest transaction, so late data never overwrites newer values."""

    table = "current_customers"
    keys = ["customer_id"]
    settings = ROCKSDB_STATE_CONFIG

    def transform(self, feed: DataFrame) -> DataFrame:
        rows = _filter_rows_with_customer_id(feed).select(
            "customerid", *CUSTOMER_ROW_ORDER, parse_feed_timestamp().alias("as_of")
        )
        latest = keep_first(
            rows.withColumn("age", -epoch_seconds("as_of")),
            ["customerid"],
            ["age", *CUSTOMER_ROW_ORDER],
        )
        details = apply_mapping(latest, customer_columns() | {"as_of": "as_of"})
        return details.withColumn(
            "account_balance", col("account_balance").cast("double")
        )


class CustomerValidationJob(StreamJob):
    """Appends rows whose customer is missing from the customers table or has a different birth date or location."""

    table = "customer_findings"

    def __init__(self, store: TableStore, customers: DataFrame):
        super().__init__(store)
        self.customers = customers.select(
            "customer_id",
            "birth_date",
            col("location").alias("stored_location"),
            lit(True).alias("known"),
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        return _filter_rows_with_customer_id(feed).select(
            col("transactionid").alias("transaction_id"),
            col("customerid").alias("customer_id"),
            "delivery_date",
            "customerdob",
            "custlocation",
        )

    def stage(self, batch: DataFrame, batch_id: int) -> Mapping[str, TableVersion]:
        finding = (
            when(isnull("known"), "unknown_customer")
            .when(read_date("customerdob") != col("birth_date"), "birth_date_differs")
            .when(col("custlocation") != col("stored_location"), "location_differs")
        )
        validated = lookup_join(batch, self.customers, "customer_id").select(
            "transaction_id",
            "customer_id",
            "delivery_date",
            finding.alias("finding"),
            "stored_location",
        )
        return super().stage(validated.filter(isnotnull("finding")), batch_id)


class CustomerSessionsJob(UpsertJob):
    """Sessionizes each customer's transactions, starting a new session after more than ``gap`` of inactivity.

    Rows are pre-aggregated into time slots of length ``gap``, so a slot never spans two sessions; with the default
    gap, even the busiest customer has only 48 slots a day. The aggregates live in the state store, and each batch
    upserts the slots it changed. Adjacent slots are merged on read, so a late row can bridge two sessions without
    either being rewritten.
    """

    table = "customer_sessions"
    keys = ["customer_id", "slot"]
    settings = ROCKSDB_STATE_CONFIG

    def __init__(self, store: TableStore, gap: timedelta = timedelta(minutes=30)):
        super().__init__(store)
        self.gap_seconds = int(gap.total_seconds())

    def transform(self, feed: DataFrame) -> DataFrame:
        rows = _filter_rows_with_customer_id(feed).select(
            col("customerid").alias("customer_id"),
            parse_feed_timestamp().alias("moment"),
            parse_feed_amount().alias("amount"),
        )
        slot = floor(epoch_seconds("moment") / max(self.gap_seconds, 1)).alias("slot")
        return (
            rows.filter(isnotnull("moment"))
            .groupBy("customer_id", slot)
            .agg(
                F.min("moment").alias("session_start"),
                F.max("moment").alias("session_end"),
                count("*").alias("transactions"),
                money_sum("amount").alias("total_amount"),
            )
        )

    def result(self) -> DataFrame:
        return merge_session_intervals(super().result().drop("slot"), self.gap_seconds)


def merge_session_intervals(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each customer's activity intervals that overlap or are at most ``gap_seconds`` apart."""
    window = Window.partitionBy("customer_id").orderBy("session_start", "session_end")
    prev_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(
        epoch_seconds("session_start") - epoch_seconds(prev_max_end) > gap_seconds,
        lit(True),
    )
    numbered = intervals.withColumn("starts", is_new_session).withColumn(
        "session", count_if("starts").over(window)
    )
    sessions = numbered.groupBy("customer_id", "session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("transactions").alias("transactions"),
        money_sum("total_amount").alias("total_amount"),
    )
    return sessions.drop("session")


class ActivityAfterDeletionJob(StreamJob):
    """Appends transactions that occur within ``days`` days after their customer's deletion request.

    Either side may arrive first, so the stream-stream join retains state for both indefinitely, on executor disk.
    The join key is customer, day and salt: a new row is compared only with rows for the days it can match, and a
    hot customer's day is spread across ``SALTS`` tasks. Requests are few, so they are replicated per day and salt.
    """

    SALTS = 4
    table = "activity_after_deletion"
    settings = ROCKSDB_STATE_CONFIG | {
        # State format version 3 keeps both sides of the join in one state store instead of four.
        "spark.sql.streaming.join.stateFormatVersion": "3",
        # Otherwise every state store preallocates megabytes of disk, regardless of how much data it holds.
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    }

    def __init__(self, store: TableStore, days: int = 7):
        super().__init__(store)
        self.days = days

    def transform(self, feed: DataFrame, requests: DataFrame) -> DataFrame:
        event_time = col("moment")
        requested_at = col("requested_at")
        timestamped = with_non_null_columns(
            _filter_rows_with_customer_id(feed).filter(isnotnull("transactionid")),
            moment=parse_feed_timestamp(),
        )
        activity = timestamped.select(
            col("customerid").alias("customer_id"),
            col("transactionid").alias("transaction_id"),
            "moment",
        ).withColumns(
            {
                "day": event_time.cast("date"),
                "salt": pmod(F.hash("transaction_id"), lit(self.SALTS)),
            }
        )
        window_dates = sequence(
            requested_at.cast("date"), date_add(requested_at.cast("date"), self.days)
        )
        salted_requests = (
            requests.select("customer_id", "requested_at")
            .dropna()
            .dropDuplicates()
            .withColumn("day", explode(window_dates))
            .withColumn("salt", explode(sequence(lit(0), lit(self.SALTS - 1))))
        )
        joined = activity.join(salted_requests, ["customer_id", "day", "salt"])
        in_window = (event_time > requested_at) & (
            event_time <= requested_at + lit(timedelta(days=self.days))
        )
        return (
            joined.filter(in_window)
            .select("customer_id", "requested_at", "transaction_id", "moment")
            .dropDuplicates()
        )


def stream_customer_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the feed into a customers table, keeping each customer's latest details by event time."""
    feed = Snapshot(spark, data_dir).feed.select(
        "customerid", *CUSTOMER_ROW_ORDER, *TIMESTAMP_FIELDS
    )
    return replay_as_stream(CustomerUpsertJob(open_store(spark, target)), feed)


def stream_check_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate incoming rows against the customers table and return those with an unknown or mismatched customer."""
    snapshot = Snapshot(spark, data_dir)
    feed = snapshot.feed.select(
        "transactionid", "customerid", "customerdob", "custlocation", "delivery_date"
    )
    return replay_as_stream(
        CustomerValidationJob(open_store(spark, target), snapshot.customers), feed
    )


def stream_customer_sessions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    gap: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Sessionize each customer's incoming transactions; a late row may merge two sessions."""
    feed = Snapshot(spark, data_dir).feed.select(
        "customerid", *TIMESTAMP_FIELDS, "transactionamount_inr"
    )
    return replay_as_stream(CustomerSessionsJob(open_store(spark, target), gap), feed)


def stream_activity_after_deletion(
    spark: SparkSession, data_dir: str, target: str | None = None, days: int = 7
) -> DataFrame:
    """Detect transactions that follow a deletion request and would recreate the deleted customer."""
    snapshot = Snapshot(spark, data_dir)
    feed = snapshot.feed.select(
        "transactionid", "customerid", *TIMESTAMP_FIELDS, "delivery_date"
    )
    return replay_as_stream(
        ActivityAfterDeletionJob(open_store(spark, target), days),
        feed,
        snapshot.deletion_requests,
    )
