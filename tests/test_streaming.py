"""Tests for streaming jobs covering late data, many micro-batches and crash recovery."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.model.feed import FIELDS, HEADER_LINE
from tallyhouse.model.snapshot import Snapshot
from tallyhouse.parallel import run_concurrently
from tallyhouse.sources.csv import build_string_schema
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.campaign import CampaignConversionJob
from tallyhouse.streaming.customers import (
    ActivityAfterDeletionJob,
    CustomerUpsertJob,
    CustomerSessionsJob,
)
from tallyhouse.streaming.job import ROCKSDB_STATE_CONFIG, UpsertJob, read_file_stream
from tallyhouse.streaming.transactions import (
    TransactionDedupJob,
    FeedIngestJob,
    HourlyTotalsJob,
    stream_feed_ingest,
)
from tests import snapshots
from tests.compare import assert_matches_spec, collect_sorted_rows
from tests.conftest import create_session
from tests.snapshots import make_feed_row


class FileStreamSource:
    """An input directory for test Parquet files, with a stream that reads one file per micro-batch."""

    def __init__(self, spark, base_dir: Path, table: str = "bank_feed"):
        self.folder, self.table = base_dir / table, table
        self.folder.mkdir()
        schema = snapshots.make_table_df(spark, table, []).schema
        self.stream = read_file_stream(
            spark, str(self.folder), schema, maxFilesPerTrigger="1"
        )

    def drop(self, *rows: dict) -> None:
        pq.write_table(
            snapshots.table(self.table, rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


@pytest.fixture
def store(spark_at_scale, tmp_path) -> TableStore:
    return TableStore(spark_at_scale, str(tmp_path / "store"))


@pytest.fixture
def inbox(spark_at_scale, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark_at_scale, tmp_path)


def process_available_files(job, *sources: FileStreamSource) -> list[tuple]:
    job.start(
        *[source.stream for source in sources], availableNow=True
    ).awaitTermination()
    return collect_sorted_rows(job.result())


def test_replay_is_idempotent_and_keeps_rows_with_null_id(spark, odd_dir, tmp_path):
    stream_feed_ingest(spark, odd_dir, str(tmp_path))
    assert_matches_spec(
        stream_feed_ingest(spark, odd_dir, str(tmp_path)), "stream_feed_ingest", odd_dir
    )
    null_id_df = Snapshot(spark, odd_dir).feed.where("transactionid IS NULL")
    assert collect_sorted_rows(
        TableStore(spark, str(tmp_path)).read(FeedIngestJob.side_table)
    ) == collect_sorted_rows(null_id_df)


def test_csv_files_can_be_streamed(store, tmp_path):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "feed.csv").write_text(
        f"{HEADER_LINE}\nT1,C1,,,,,2/8/24,141103,25\n"
    )
    job = HourlyTotalsJob(store)
    stream = read_file_stream(
        store.spark,
        str(tmp_path / "csv"),
        build_string_schema(FIELDS),
        "csv",
        header="true",
    )
    job.start(stream, availableNow=True).awaitTermination()
    assert collect_sorted_rows(job.result()) == [(datetime(2024, 8, 2, 14), 1, 25, 25)]


def test_upsert_does_not_overwrite_newer_record_with_late_row(
    store, inbox, monkeypatch
):
    monkeypatch.setattr(UpsertJob, "FOLDERS_PER_TIER", 2)
    for day, location in [
        ("5/8/24", "SECOND"),
        ("9/8/24", "NEWEST"),
        ("1/8/24", "OLDEST"),
        (None, "UNDATED"),
    ]:
        inbox.drop(
            make_feed_row("T1", "C1", transactiondate=day, custlocation=location),
            make_feed_row("T2", location),
        )
    rows = process_available_files(CustomerUpsertJob(store), inbox)
    assert len(rows) == 5 and len(store.version(CustomerUpsertJob.table).folders) <= 2
    assert rows[0] == (
        "C1",
        date(1965, 6, 21),
        "Male",
        "NEWEST",
        100.5,
        datetime(2024, 8, 9, 14, 11, 3),
    )


def test_dedup_uses_rocksdb_state_store_without_changing_session_config(store, inbox):
    inbox.drop(make_feed_row("T1", "C1"))
    query = TransactionDedupJob(store).start(inbox.stream, availableNow=True)
    query.awaitTermination()
    assert any(
        "rocksdb" in metric
        for metric in query.lastProgress.stateOperators[0].customMetrics
    )
    assert [store.spark.conf.get(name, None) for name in ROCKSDB_STATE_CONFIG] == [
        None
    ] * len(ROCKSDB_STATE_CONFIG)


def test_late_row_merges_two_sessions(store, inbox):
    def make_timestamp(*time_parts: int) -> datetime:
        return datetime(2024, 8, 2, *time_parts)

    job = CustomerSessionsJob(store)
    inbox.drop(
        *[
            make_feed_row("T", "C1", transactiontime=time)
            for time in ("100000", "110000", "113001")
        ],
        make_feed_row("T", "C2"),
    )
    assert len(process_available_files(job, inbox)) == 4
    inbox.drop(make_feed_row("T", "C1", transactiontime="103000"))
    assert process_available_files(job, inbox) == [
        ("C1", make_timestamp(10), make_timestamp(11), 3, 75),
        ("C1", make_timestamp(11, 30, 1), make_timestamp(11, 30, 1), 1, 25),
        ("C2", make_timestamp(14, 11, 3), make_timestamp(14, 11, 3), 1, 25),
    ]


def test_deletion_join_matches_regardless_of_arrival_order(store, inbox, tmp_path):
    requests = FileStreamSource(store.spark, tmp_path, "customer_deletions")
    job = ActivityAfterDeletionJob(store)
    event_time = datetime(2024, 8, 2, 14, 11, 3)
    week_before = datetime(2024, 7, 26, 14, 11, 3)
    inbox.drop(make_feed_row("T1", "C1"))
    requests.drop({"customer_id": "C2", "requested_at": week_before})
    assert process_available_files(job, inbox, requests) == []
    for _ in range(2):
        inbox.drop(make_feed_row("T2", "C2"))
        request_times = [week_before, event_time, datetime(2024, 7, 26, 14, 11, 2)]
        requests.drop(
            *[{"customer_id": "C1", "requested_at": time} for time in request_times]
        )
    assert process_available_files(job, inbox, requests) == [
        ("C1", week_before, "T1", event_time),
        ("C2", week_before, "T2", event_time),
    ]


def test_deletion_join_disables_rocksdb_preallocation(store, inbox, tmp_path):
    config_key = "spark.sql.streaming.stateStore.rocksdb.allowFAllocate"
    observed_values = []

    class ConfigRecordingJob(ActivityAfterDeletionJob):
        def stage(self, batch, batch_id):
            observed_values.append(batch.sparkSession.conf.get(config_key, None))
            return super().stage(batch, batch_id)

    inbox.drop(make_feed_row("T1", "C1"))
    process_available_files(
        ConfigRecordingJob(store),
        inbox,
        FileStreamSource(store.spark, tmp_path, "customer_deletions"),
    )
    assert (
        observed_values == ["false"] and store.spark.conf.get(config_key, None) is None
    )


def test_deletion_join_parses_activity_once_and_ignores_incomplete_rows(
    store, inbox, tmp_path, capsys
):
    requests = FileStreamSource(store.spark, tmp_path, "customer_deletions")
    job = ActivityAfterDeletionJob(store)
    requested_at = datetime(2024, 8, 1)
    invalid_time_rows = [
        make_feed_row("T2", "C1", transactiondate="31/2/24"),
        make_feed_row("T3", "C1", transactiontime=None),
    ]
    missing_id_rows = [
        make_feed_row(None, "C1"),
        make_feed_row("", "C1"),
        make_feed_row("T4", None),
        make_feed_row("T5", ""),
    ]
    inbox.drop(
        make_feed_row("T1", "C1"),
        make_feed_row("T1", "C1"),
        *invalid_time_rows,
        *missing_id_rows,
    )
    request_rows = [
        {"customer_id": customer_id, "requested_at": requested_at}
        for customer_id in ("C1", "C1", "", None)
    ]
    requests.drop(*request_rows, {"customer_id": "C1", "requested_at": None})
    query = job.start(inbox.stream, requests.stream, availableNow=True)
    query.awaitTermination()
    assert collect_sorted_rows(job.result()) == [
        ("C1", requested_at, "T1", datetime(2024, 8, 2, 14, 11, 3))
    ]
    query.explain()
    assert capsys.readouterr().out.count("(?!0000)") == 1


def test_stale_change_is_ignored_even_after_delete(store, tmp_path):
    def make_change(change_id: int, key: int, occupation: str | None = None) -> dict:
        return {
            "change_id": change_id,
            "is_delete": occupation is None,
            "loan_data_id": key,
            "job": occupation,
            "balance": f"${change_id}",
        }

    initial_rows = [
        {
            "loan_data_id": key,
            "job": "clerk",
            "balance": "$100",
            "subscribed_deposit": True,
        }
        for key in (1, 2)
    ]
    job = CampaignConversionJob(
        store,
        snapshots.make_table_df(
            store.spark, "marketing_campaign_deposit", initial_rows
        ),
    )
    changes = FileStreamSource(store.spark, tmp_path, "campaign_changes")
    assert collect_sorted_rows(job.result()) == [("clerk", 2, 2, 2, 200)]
    changes.drop(make_change(5, 1), make_change(6, 2, "carer"))
    assert process_available_files(job, changes) == [("carer", 1, 0, 0, 6)]
    superseded_changes = [
        make_change(change_id, 3, "clerk") for change_id in range(-500, 0)
    ]
    changes.drop(
        make_change(4, 1, "clerk"),
        make_change(6, 2, "carer"),
        make_change(7, 3, "carer"),
        *superseded_changes,
    )
    assert process_available_files(job, changes) == [("carer", 2, 0, 0, 13)]


def test_each_batch_retracts_replaced_rows_even_after_crash(store, tmp_path):
    class CrashingJob(CampaignConversionJob):
        def write_once(self, batch, batch_id):
            super().write_once(batch, batch_id)
            raise RuntimeError("the application is lost")

    rng = random.Random(1)
    latest_by_key = {key: (-1, False, "clerk") for key in range(4)}
    initial_data = [
        {"loan_data_id": key, "job": "clerk", "balance": "$-1"} for key in latest_by_key
    ]
    initial_data = snapshots.make_table_df(
        store.spark, "marketing_campaign_deposit", initial_data
    )
    changes = FileStreamSource(store.spark, tmp_path, "campaign_changes")
    change_ids = sorted(range(60), key=lambda n: rng.gauss(n, 15))
    for batch_id in range(5):
        batch_rows = [
            (n, rng.random() < 0.2, rng.randrange(7), rng.choice(["clerk", "carer"]))
            for n in change_ids[:12]
        ]
        del change_ids[:12]
        columns = "change_id", "is_delete", "loan_data_id", "job"
        changes.drop(
            *[dict(zip(columns, row), balance=f"${row[0]}") for row in batch_rows * 2]
        )
        for change_id, is_delete, key, job in batch_rows:
            latest_by_key[key] = max(
                latest_by_key.get(key, ()), (change_id, is_delete, job)
            )
        if batch_id in (0, 3):
            with pytest.raises(
                StreamingQueryException, match="the application is lost"
            ):
                process_available_files(CrashingJob(store, initial_data), changes)
        balances_by_job = {
            job: [
                n
                for n, deleted, row_job in latest_by_key.values()
                if row_job == job and not deleted
            ]
            for job in ("carer", "clerk")
        }
        expected = [
            (job, len(balances), 0, 0, sum(balances))
            for job, balances in balances_by_job.items()
            if balances
        ]
        assert (
            process_available_files(CampaignConversionJob(store, initial_data), changes)
            == expected
        )


def test_campaign_plan_has_one_shuffle_and_no_python_udfs(store, tmp_path, capsys):
    changes = FileStreamSource(store.spark, tmp_path, "campaign_changes")
    changes.drop({"change_id": 1, "is_delete": False, "loan_data_id": 1})
    job = CampaignConversionJob(
        store, snapshots.make_table_df(store.spark, "marketing_campaign_deposit", [])
    )
    query = job.start(changes.stream, availableNow=True)
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange") == 1
        and "partial_max" in plan
        and "Pandas" not in plan
        and "Python" not in plan
    )


def test_batch_cost_does_not_grow_with_history(spark, tmp_path, monkeypatch):
    num_batches = 34
    session = create_session(spark, {"spark.sql.shuffle.partitions": "1"})
    tables = "bank_feed", "customer_deletions", "campaign_changes"
    feed, requests, changes = (
        FileStreamSource(session, tmp_path, table) for table in tables
    )
    for batch_id in range(num_batches):
        day = datetime(2024, 7, 1) + timedelta(batch_id)
        feed.drop(
            make_feed_row(
                f"T{batch_id}",
                f"C{batch_id % 3}",
                transactiondate=f"{day.day}/{day.month}/24",
            )
        )
        requests.drop({"customer_id": f"C{batch_id % 3}", "requested_at": day})
        changes.drop(
            {
                "change_id": batch_id,
                "is_delete": False,
                "loan_data_id": 1000 * batch_id,
                "job": "clerk",
            }
        )

    def collect_batch_metrics(
        job, *sources: FileStreamSource
    ) -> tuple[list[int], list[int]]:
        """Run the job and return per-batch counts of table rows read and Spark state store rows updated."""
        read_counts = []
        read_version = job.store.read_version
        stage = job.stage

        def count_and_read_version(version):
            read_counts[-1] += sum(
                pq.read_table(folder.removeprefix("file:")).num_rows
                for folder in version.folders
            )
            return read_version(version)

        monkeypatch.setattr(
            job, "stage", lambda *args: read_counts.append(0) or stage(*args)
        )
        monkeypatch.setattr(job.store, "read_version", count_and_read_version)
        query = job.start(*[source.stream for source in sources], availableNow=True)
        query.awaitTermination()
        assert (
            len(read_counts) == num_batches
            and len(job.store.version(job.table).folders) < job.FOLDERS_PER_TIER
        )
        return list(read_counts), [
            sum(state.numRowsUpdated for state in progress.stateOperators)
            for progress in query.recentProgress
        ]

    stores = [TableStore(session, str(tmp_path / name)) for name in "abc"]
    runs = [
        (CustomerSessionsJob(stores[0]), feed),
        (ActivityAfterDeletionJob(stores[1], days=1), feed, requests),
        (
            CampaignConversionJob(
                stores[2],
                snapshots.make_table_df(session, "marketing_campaign_deposit", []),
            ),
            changes,
        ),
    ]
    for rows_read, state_updates in run_concurrently(
        session, lambda run: collect_batch_metrics(*run), runs
    ):
        assert sum(rows_read[24:32]) <= sum(rows_read[8:16]) <= 8 and max(
            state_updates[24:]
        ) <= max(state_updates[:8])
    assert [job.result().count() for job, *_ in runs] == [num_batches, num_batches, 1]
