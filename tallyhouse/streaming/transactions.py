"""Streaming transaction jobs: ingestion, deduplication, hourly aggregation and data quality monitoring."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    greatest,
    isnotnull,
    isnull,
    lit,
)

from tallyhouse.functions import money_sum, start_of_hour
from tallyhouse.model.feed import (
    TIMESTAMP_FIELDS,
    TRANSACTION_FIELDS,
    parse_feed_amount,
    parse_feed_timestamp,
    transaction_columns,
    nullify_empty_strings,
)
from tallyhouse.model.mappings import map_transactions
from tallyhouse.model.snapshot import Snapshot
from tallyhouse.operators.tables import apply_mapping
from tallyhouse.parallel import run_concurrently
from tallyhouse.sources.store import TableStore, TableVersion
from tallyhouse.streaming.job import (
    ROCKSDB_STATE_CONFIG,
    StreamJob,
    open_store,
    replay_as_stream,
)


class FeedIngestJob(StreamJob):
    """Cleans and appends rows that have a transaction id, and quarantines the remaining raw rows in a side table."""

    table = "transactions"
    side_table = "rows_without_id"

    def transform(self, feed: DataFrame) -> DataFrame:
        return nullify_empty_strings(feed)

    def stage(self, batch: DataFrame, batch_id: int) -> Mapping[str, TableVersion]:
        has_id = isnotnull("transactionid")
        cleaned = apply_mapping(
            batch.filter(has_id),
            transaction_columns() | {"delivery_date": "delivery_date"},
        )
        transactions = cleaned.withColumn(
            "transaction_amount", col("transaction_amount").cast("double")
        )
        outputs = {self.table: transactions, self.side_table: batch.filter(~has_id)}
        versions = run_concurrently(
            self.store.spark,
            lambda table: self.appended(table, outputs[table], batch_id),
            outputs,
        )
        return dict(zip(outputs, versions))


class TransactionDedupJob(StreamJob):
    """Appends each distinct cleaned transaction once, no matter how far apart its duplicates arrive.

    ``dropDuplicates`` would shuffle every duplicate to the single task that holds its state, whereas an aggregation
    combines duplicates before the shuffle. It tracks the timestamps of the first and last batch that contained a
    row, and the row is new while the two are equal. This is safe on retry, as a replayed batch keeps its timestamp.
    """

    table = "distinct_transactions"
    output_mode = "update"
    settings = ROCKSDB_STATE_CONFIG

    def transform(self, feed: DataFrame) -> DataFrame:
        rows = map_transactions(
            nullify_empty_strings(feed).filter(isnotnull("transactionid"))
        )
        timestamped = rows.withColumn("batch_time", current_timestamp())
        seen = timestamped.groupBy(*rows.columns).agg(
            F.min("batch_time").alias("first"), F.max("batch_time").alias("last")
        )
        return seen.filter(col("first") == col("last")).select(*rows.columns)


class HourlyTotalsJob(StreamJob):
    """Maintains the transaction count, total and maximum amount per event-time hour. Late rows update their hour."""

    table = "hourly_totals"
    output_mode = "complete"

    def transform(self, feed: DataFrame) -> DataFrame:
        rows = nullify_empty_strings(feed).select(
            parse_feed_timestamp().alias("moment"), parse_feed_amount().alias("amount")
        )
        return rows.groupBy(start_of_hour("moment").alias("hour_start")).agg(
            count("*").alias("transactions"),
            money_sum("amount").alias("total_amount"),
            F.max("amount").alias("max_amount"),
        )

    def stage(self, batch: DataFrame, batch_id: int) -> Mapping[str, TableVersion]:
        return super().stage(batch.filter(isnotnull("hour_start")), batch_id)


class QualityMonitorJob(StreamJob):
    """Counts invalid rows per delivery and sets ``alert`` while their share exceeds ``max_faulty_share``."""

    table = "delivery_quality"
    output_mode = "complete"

    def __init__(self, store: TableStore, max_faulty_share: Decimal = Decimal("0.02")):
        super().__init__(store)
        self.max_faulty_share = Decimal(str(max_faulty_share))

    def transform(self, feed: DataFrame) -> DataFrame:
        rows = apply_mapping(
            nullify_empty_strings(feed),
            transaction_columns() | {"delivery_date": "delivery_date"},
        )
        null_checks = {
            "no_id_rows": isnull("transaction_id") | isnull("customer_id"),
            "no_date_rows": isnull("transaction_date"),
            "no_time_rows": isnull("transaction_time"),
            "no_amount_rows": isnull("transaction_amount"),
        }
        null_checks["faulty_rows"] = greatest(*null_checks.values())
        return rows.groupBy("delivery_date").agg(
            count("*").alias("feed_rows"),
            *[count_if(check).alias(name) for name, check in null_checks.items()],
        )

    def stage(self, batch: DataFrame, batch_id: int) -> Mapping[str, TableVersion]:
        alert = col("faulty_rows") > col("feed_rows") * lit(self.max_faulty_share)
        return super().stage(batch.withColumn("alert", alert), batch_id)


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean incoming feed files and append their transactions to a table exactly once, even across restarts."""
    return replay_as_stream(
        FeedIngestJob(open_store(spark, target)), Snapshot(spark, data_dir).feed
    )


def stream_dedup_transactions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate transactions that the feed resends, while keeping corrections."""
    feed = Snapshot(spark, data_dir).feed.select(*TRANSACTION_FIELDS, "delivery_date")
    return replay_as_stream(TransactionDedupJob(open_store(spark, target)), feed)


def stream_hourly_totals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain hourly transaction counts and amounts from the feed, updating earlier hours when late data arrives."""
    feed = Snapshot(spark, data_dir).feed.select(
        *TIMESTAMP_FIELDS, "transactionamount_inr"
    )
    return replay_as_stream(HourlyTotalsJob(open_store(spark, target)), feed)


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_faulty_share: Decimal = Decimal("0.02"),
) -> DataFrame:
    """Monitor the feed's data quality and flag deliveries whose share of invalid rows exceeds the threshold."""
    feed = Snapshot(spark, data_dir).feed.select(*TRANSACTION_FIELDS, "delivery_date")
    return replay_as_stream(
        QualityMonitorJob(open_store(spark, target), max_faulty_share), feed
    )
