"""Incremental processing: high-water mark extracts and reloads of delivery date partitions."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, when

from tallyhouse.functions import read_dollars, timestamp_literal
from tallyhouse.model.mappings import duration_in_year
from tallyhouse.model.snapshot import Snapshot
from tallyhouse.operators.audit import combine_metrics
from tallyhouse.sources.scratch import get_output_dir
from tallyhouse.sources.store import TableLayout, TableStore

EXTRACT = "campaign_extract"
EXTRACT_HISTORY = "campaign_extracts"
HIGH_WATER_MARK = "campaign_touched_at"
ARCHIVE = "feed_archive"
BY_DELIVERY = TableLayout(partition_by="delivery_date")


def filter_changed_since(campaign_df: DataFrame, watermark: datetime) -> DataFrame:
    """Return cleaned rows created or updated after ``watermark``, plus undated rows, which may have changed."""
    created_at = col("created_at")
    updated_at = col("updated_at")
    since = timestamp_literal(watermark)
    is_undated = created_at.isNull() & updated_at.isNull()
    # Compare the columns separately to allow predicate pushdown; a filter on greatest() is not pushed to the scan.
    return campaign_df.filter(
        (created_at > since) | (updated_at > since) | is_undated
    ).select(
        "loan_data_id",
        when(created_at > since, "new")
        .when(is_undated, "undated")
        .otherwise("changed")
        .alias("change_kind"),
        greatest(created_at, updated_at).alias("touched_at"),
        read_dollars("balance").alias("balance"),
        duration_in_year().alias("duration_in_year"),
    )


def extract_increment(
    campaign_df: DataFrame, store: TableStore, initial_watermark: datetime
) -> DataFrame:
    """Write the rows changed since the stored watermark, advance it, and return the rows with ``next_mark``.

    ``campaign_extract`` holds the current run's rows; ``campaign_extracts`` accumulates the rows of all runs.
    """
    stored_watermark = store.mark(HIGH_WATER_MARK)
    watermark = (
        datetime.fromisoformat(stored_watermark)
        if stored_watermark
        else initial_watermark
    )
    staged_version = store.stage(EXTRACT, filter_changed_since(campaign_df, watermark))
    extract_df = store.read_version(staged_version)
    next_watermark = max(
        watermark, extract_df.agg(F.max("touched_at")).first()[0] or watermark
    )

    versions = {
        EXTRACT: staged_version,
        EXTRACT_HISTORY: store.extended(EXTRACT_HISTORY, staged_version),
    }
    store.publish(versions, {HIGH_WATER_MARK: next_watermark.isoformat()})
    return extract_df.withColumn("next_mark", timestamp_literal(next_watermark))


def reload_range(store: TableStore, start_date: date, end_date: date) -> None:
    """Deduplicate the archive partitions in an inclusive date range, leaving other partitions untouched."""
    archive = store.version(ARCHIVE)
    # Prune partitions by path so that Spark does not list the whole archive.
    partition_paths = [
        path
        for path in archive.folders
        if str(start_date) <= path.rpartition("=")[2] <= str(end_date)
    ]
    store.replace_partitions(
        ARCHIVE, store.read_version(archive.with_folders(partition_paths)).distinct()
    )


def incremental_campaign_extract(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    initial_watermark: datetime = datetime(2024, 4, 1),
) -> DataFrame:
    """Extract and clean the campaign rows changed since the last run, and advance the watermark."""
    return extract_increment(
        Snapshot(spark, data_dir).campaign,
        TableStore(spark, get_output_dir(spark, target)),
        initial_watermark,
    )


def reload_deliveries(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    start_date: date = date(2024, 9, 1),
    end_date: date = date(2024, 9, 30),
) -> DataFrame:
    """Archive the feed by delivery date, deduplicate a date range, and return row counts before and after."""
    store = TableStore(spark, get_output_dir(spark, target))
    if ARCHIVE not in store:
        store.publish(
            {ARCHIVE: store.stage(ARCHIVE, Snapshot(spark, data_dir).feed, BY_DELIVERY)}
        )

    def count_by_partition(alias: str) -> DataFrame:
        return store.read(ARCHIVE).groupBy("delivery_date").agg(count("*").alias(alias))

    counts_before_df = count_by_partition("rows_before")
    reload_range(store, start_date, end_date)
    is_reloaded = col("delivery_date").between(start_date, end_date).alias("reloaded")
    return combine_metrics(
        [counts_before_df, count_by_partition("rows_after")], "delivery_date"
    ).select("delivery_date", is_reloaded, "rows_before", "rows_after")
