"""Run recurring refreshes of a warehouse, recording the run history and purging superseded data."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

from tallyhouse.functions import timestamp_literal
from tallyhouse.model.schema import CUSTOMERS, TABLES, TRANSACTIONS
from tallyhouse.model.snapshot import SNAPSHOT_LOAD_TIME, Snapshot
from tallyhouse.operators.audit import count_table_rows, combine_metrics
from tallyhouse.operators.tables import Table
from tallyhouse.plans.loads.refresh import refresh
from tallyhouse.plans.loads.warehouse import (
    read_delivered_sources,
    open_target,
    seed_from_snapshot,
    compute_table_metrics,
)
from tallyhouse.sources.scratch import get_output_dir, release_materialized
from tallyhouse.sources.store import TableStore

log = logging.getLogger(__name__)

RUNS_TABLE = "refresh_runs"
RUN_METRICS = (
    "replaced_rows",
    "stored_rows",
    "rejected_rows",
    "money_total",
    "file_rows",
)
DELIVERY_CUTOFFS = (date(2024, 7, 31), date(2024, 8, 31))


class RecordedRefresh:
    """Refreshes the warehouse under ``target``, storing rejected rows and the run history alongside it."""

    def __init__(self, spark: SparkSession, target: str):
        self.warehouse, self.rejects = open_target(spark, target)
        self._history = TableStore(spark, f"{target}/history")

    def history(self) -> DataFrame:
        """Return the run history, with one row per ``run_no`` and ``table_name``.

        Each row has the ``RUN_METRICS``, ``load_time``, ``outcome`` and ``error``. ``file_rows`` counts the
        table's rows across all files left in the warehouse after the run, including stale ones.
        """
        return self._history.read(RUNS_TABLE)

    def run(
        self,
        read_sources: Callable[[], Mapping[str, DataFrame]],
        load_time: datetime,
        **refresh_options,
    ) -> int:
        """Refresh all tables, purge superseded data, record the run, and return its run number.

        Sources are read inside the run so that read failures are recorded and staged copies are cleaned up too.
        A failed run replaces nothing, deletes its staged data, records the error, and re-raises it.
        Only directories written by this application are deleted. Those from earlier applications are logged, and
        count towards ``file_rows`` until the storage system's own cleanup removes them.
        """
        counts_before = count_table_rows(
            {table.name: self.warehouse.read(table) for table in TABLES}
        ).collect()
        try:
            sources = read_sources()
            loads = refresh(
                sources,
                self.warehouse,
                self.rejects,
                load_time=load_time,
                **refresh_options,
            )
        except Exception as error:
            self._conclude(
                dict.fromkeys(dict(counts_before), 0),
                load_time,
                f"{type(error).__name__}: {error}",
            )
            raise
        release_materialized(
            *sources.values(),
            *[df for load in loads.values() for df in (load.mapped, load.screened)],
        )
        return self._conclude(dict(counts_before), load_time)

    def _conclude(
        self,
        replaced_counts: Mapping[str, int],
        load_time: datetime,
        error: str | None = None,
    ) -> int:
        store = self.warehouse.store
        run_no = (self._history.mark(RUNS_TABLE) or 0) + 1
        if stale_dirs := store.purge() + self.rejects.purge():
            log.warning(
                "these folders of earlier applications are no longer needed: %s",
                ", ".join(stale_dirs),
            )
        rejected_dfs = {
            name: store.spark.range(0) if error else self.rejects.read(name)
            for name in replaced_counts
        }
        metric_dfs = [
            *[df for table in TABLES for df in self._storage_figures(table)],
            count_table_rows(rejected_dfs, name="rejected_rows"),
        ]
        replaced_rows = create_map(
            *[lit(x) for pair in replaced_counts.items() for x in pair]
        )[col("table_name")]
        metrics_df = combine_metrics(metric_dfs, "table_name").withColumn(
            "replaced_rows", replaced_rows.cast("long")
        )
        run_df = metrics_df.select(
            lit(run_no).alias("run_no"),
            "table_name",
            *RUN_METRICS,
            timestamp_literal(load_time).alias("load_time"),
            lit("failed" if error else "succeeded").alias("outcome"),
            lit(error).cast("string").alias("error"),
        )
        self._history.publish(
            {RUNS_TABLE: self._history.stage_append(RUNS_TABLE, run_df)},
            {RUNS_TABLE: run_no},
        )
        return run_no

    def _storage_figures(self, table: Table) -> list[DataFrame]:
        """Return the ``compute_table_metrics`` result and ``file_rows``, in one scan if there are no stale files."""
        store = self.warehouse.store
        metrics_df = compute_table_metrics(self.warehouse, table)
        current_dirs = store.version(table.name).folders if table.name in store else ()
        if sorted(store.written_folders(table.name)) == sorted(current_dirs):
            return [metrics_df.withColumn("file_rows", col("stored_rows"))]
        return [
            metrics_df,
            count_table_rows(
                {table.name: store.read_written(table.name, table.schema)},
                name="file_rows",
            ),
        ]


def run_scheduled_refreshes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff_dates: Sequence[date] = DELIVERY_CUTOFFS,
    load_time: datetime = SNAPSHOT_LOAD_TIME,
) -> DataFrame:
    """Refresh with the feed as of each delivery cutoff date, then with the full feed, and return the run history."""
    snapshot = Snapshot(spark, data_dir)
    runner = RecordedRefresh(spark, get_output_dir(spark, target))
    seed_from_snapshot(snapshot, runner.warehouse, CUSTOMERS, TRANSACTIONS)
    for cutoff_date in [*cutoff_dates, None]:
        runner.run(lambda: read_delivered_sources(snapshot, cutoff_date), load_time)
    return runner.history().select("run_no", "table_name", *RUN_METRICS)
