"""Incrementally maintain campaign conversion metrics from the campaign's change log."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tallyhouse.functions import read_dollars
from tallyhouse.model.schema import CAMPAIGN
from tallyhouse.model.snapshot import Snapshot
from tallyhouse.sources.store import TableStore, TableVersion
from tallyhouse.streaming.job import (
    ROCKSDB_STATE_CONFIG,
    StreamJob,
    read_file_stream,
    open_store,
    replay_as_stream,
)
from tallyhouse.streaming.retractions import (
    CHAINED_STATEFUL_CONFIG,
    track_latest_and_replaced_versions,
)

METRIC_COLUMNS = ("contacts", "decided", "subscribed", "total_balance")


class CampaignConversionJob(StreamJob):
    """Maintains subscription metrics per ``job`` value, retracting old contributions on updates and deletes.

    The state store holds each id's latest contribution and change id. Deleted ids remain as tombstones, so an
    older change that arrives late has no effect. Each batch touches only its own ids and applies their deltas
    to the metrics. The initial snapshot is loaded in the first batch as changes older than any in the log.
    """

    table = "conversion_by_job"
    start_table = "campaign_at_start"
    output_mode = "update"
    settings = ROCKSDB_STATE_CONFIG | CHAINED_STATEFUL_CONFIG

    def __init__(self, store: TableStore, campaign: DataFrame):
        """``campaign`` is the initial snapshot that the change log applies to; it is read only on the first run."""
        super().__init__(store)
        if self.table not in store:
            initial = store.stage(
                self.start_table,
                _compute_contributions(campaign, lit(None), lit(False)),
            )
            metrics = store.stage(
                self.table,
                _sum_metrics_by_job(store.read_version(initial).select("version.*")),
            )
            store.publish({self.start_table: initial, self.table: metrics})

    def transform(self, changes: DataFrame) -> DataFrame:
        initial = self.store.version(self.start_table)
        contributions = _compute_contributions(
            changes, col("change_id"), col("is_delete")
        )
        versions = contributions.union(
            read_file_stream(self.store.spark, initial.folders[0], initial.schema)
        )
        deltas = [
            struct(
                f"{version}.job",
                *[(sign * col(version)[name]).alias(name) for name in METRIC_COLUMNS],
            )
            for version, sign in (("latest", 1), ("replaced", -1))
        ]
        return track_latest_and_replaced_versions(
            versions, CAMPAIGN.key, "version"
        ).select(inline(array(*deltas)))

    def stage(self, batch: DataFrame, batch_id: int) -> Mapping[str, TableVersion]:
        metrics = self.result().unionByName(batch) if batch_id else batch
        return {self.table: self.store.stage(self.table, _sum_metrics_by_job(metrics))}


def stream_campaign_conversion(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain subscription metrics per ``job`` value from campaign changes that may be out of order or duplicated."""
    snapshot = Snapshot(spark, data_dir)
    return replay_as_stream(
        CampaignConversionJob(open_store(spark, target), snapshot.campaign),
        snapshot.campaign_changes,
    )


def _compute_contributions(
    df: DataFrame, change_id: Column, is_delete: Column
) -> DataFrame:
    """Return each row's key and a ``version`` struct: change id (the sort key), job and metric contributions."""
    values = [
        lit(1),
        isnotnull("subscribed_deposit"),
        col("subscribed_deposit"),
        read_dollars("balance"),
    ]
    contributions = [
        coalesce(when(~is_delete, value.cast("long")), lit(0)) for value in values
    ]
    metric_cols = [
        value.alias(name) for name, value in zip(METRIC_COLUMNS, contributions)
    ]
    version = struct(change_id.cast("long").alias("change_id"), "job", *metric_cols)
    return df.select(CAMPAIGN.key, version.alias("version"))


def _sum_metrics_by_job(metrics: DataFrame) -> DataFrame:
    return (
        metrics.groupBy("job")
        .agg(*[F.sum(name).alias(name) for name in METRIC_COLUMNS])
        .filter(col("contacts") > 0)
    )
