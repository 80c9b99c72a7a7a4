"""Base classes and helpers for streaming jobs: exactly-once writes to a table store and replay of stored input."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.parallel import run_concurrently
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.sources.scratch import get_output_dir
from tallyhouse.sources.sizes import estimate_rows_per_file
from tallyhouse.sources.store import TableStore, TableVersion

BATCH_ID_COLUMN = "batch_id"

# Spark keeps state on the executor heap by default; these settings move it to RocksDB on local disk.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = threading.Lock()


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read the files that arrive under ``path`` as a stream with an explicit schema."""
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**options)
        .load(path)
    )


class StreamJob(ABC):
    """Base class for jobs that write streams to stored tables; ``table`` names the result table.

    Each micro-batch's tables are committed together with its batch id. After a restart Spark replays the last
    uncommitted batch, and the stored id shows whether it was already written.

    Appends add one folder per batch. Tiered compaction merges every ``FOLDERS_PER_TIER`` folders of a tier into
    one folder of the next tier, so a row is rewritten only a logarithmic number of times.
    """

    FOLDERS_PER_TIER = 8
    table: str
    output_mode = "append"
    # Default Spark config for this job's query; values already set on the session take precedence.
    settings: Mapping[str, str] = {}

    def __init__(self, store: TableStore):
        self.store = store

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``stage``."""

    def stage(self, batch: DataFrame, batch_id: int) -> Mapping[str, TableVersion]:
        """Stage a batch's changes and return the new table versions."""
        if self.output_mode == "complete":
            return {self.table: self.store.stage(self.table, batch)}
        return {self.table: self.appended(self.table, batch, batch_id)}

    def appended(self, table: str, df: DataFrame, batch_id: int) -> TableVersion:
        """Stage an append of ``df`` to ``table``, compacting any tiers that this batch fills."""
        version = self.store.stage_append(table, df)
        batch_count = batch_id + 1
        num_to_compact = 1
        while batch_count % self.FOLDERS_PER_TIER == 0:
            batch_count = batch_count // self.FOLDERS_PER_TIER
            num_to_compact = num_to_compact + self.FOLDERS_PER_TIER - 1
        if num_to_compact == 1:
            return version
        compacted = self.current(
            self.store.read_version(
                version.with_folders(version.folders[-num_to_compact:])
            )
        )
        return version.with_folders(
            version.folders[:-num_to_compact]
            + self.store.stage(table, compacted.hint("rebalance")).folders
        )

    def current(self, df: DataFrame) -> DataFrame:
        """Return the rows not superseded by a later batch in ``df``. By default, all rows are kept."""
        return df

    def result(self) -> DataFrame:
        return self.store.read(self.table)

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed on to Spark, for example ``availableNow=True``."""
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write_once)
        )
        writer.option("checkpointLocation", f"{self.store.root}/_progress/{self.table}")
        # A query copies the session config when it starts, so the defaults are only needed until then.
        with _with_default_config(streams[0].sparkSession, self.settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def write_once(self, batch: DataFrame, batch_id: int) -> None:
        commit_key = f"{self.table}_{BATCH_ID_COLUMN}"
        last_batch_id = self.store.mark(commit_key)
        if last_batch_id is not None and batch_id <= last_batch_id:
            # An already written batch must still be evaluated, or Spark's state store would miss its updates.
            batch.write.format("noop").mode("append").save()
        else:
            self.store.publish(self.stage(batch, batch_id), {commit_key: batch_id})


class UpsertJob(StreamJob):
    """Base class for jobs that upsert each batch by ``keys``, using merge-on-read.

    Rewriting a large table for every batch would cost far more than the batch itself. Changed rows are appended
    instead; readers select each key's latest batch, and compaction drops the superseded rows.
    """

    keys: Sequence[str]
    output_mode = "update"

    def stage(self, batch: DataFrame, batch_id: int) -> Mapping[str, TableVersion]:
        return super().stage(
            batch.withColumn(BATCH_ID_COLUMN, lit(batch_id).cast("long")), batch_id
        )

    def result(self) -> DataFrame:
        return self.current(self.store.read(self.table)).drop(BATCH_ID_COLUMN)

    def current(self, df: DataFrame) -> DataFrame:
        latest_batch_id = F.max(BATCH_ID_COLUMN).over(Window.partitionBy(*self.keys))
        return (
            df.withColumn("_last", latest_batch_id)
            .filter(col(BATCH_ID_COLUMN) == col("_last"))
            .drop("_last")
        )


@contextmanager
def _with_default_config(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    with _query_start_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def open_store(spark: SparkSession, target: str | None) -> TableStore:
    return TableStore(spark, get_output_dir(spark, target))


def replay_as_stream(job: StreamJob, *inputs: DataFrame) -> DataFrame:
    """Replay static DataFrames through a job as file streams and return its result.

    Rows are split by hash into two deliveries, regardless of event time. The job stops after the first and
    resumes from its checkpoint for the second. Replaying into the same store again is idempotent.
    """
    spark = job.store.spark
    fs = HadoopFileSystem(job.store.spark)
    inputs_by_dir = {
        f"{job.store.root}/_inbox/{job.table}-{index}": df
        for index, df in enumerate(inputs)
    }

    for delivery in ("first", "second"):

        def write_delivery(input_dir: str) -> None:
            df = inputs_by_dir[input_dir]
            delivery_dir = f"{input_dir}/{delivery}"
            if not fs.exists(f"{delivery_dir}/_SUCCESS"):
                delivery_df = df.filter(
                    (xxhash64(*df.columns) < 0) == (delivery == "first")
                )
                delivery_df.write.option(
                    "maxRecordsPerFile", estimate_rows_per_file(delivery_df)
                ).mode("append").parquet(delivery_dir)

        run_concurrently(spark, write_delivery, inputs_by_dir)
        streams = [
            read_file_stream(spark, f"{input_dir}/*", df.schema)
            for input_dir, df in inputs_by_dir.items()
        ]
        job.start(*streams, availableNow=True).awaitTermination()
    return job.result()
