"""Test the run history and storage footprint of consecutive scheduled refreshes."""

from __future__ import annotations

import duckdb
import pytest

from tallyhouse.cli import main
from tallyhouse.model.feed import HEADER_LINE
from tallyhouse.model.schema import CUSTOMERS, TABLES, TRANSACTIONS
from tallyhouse.model.snapshot import SNAPSHOT_LOAD_TIME, Snapshot
from tallyhouse.model.warehouse import FolderWarehouse
from tallyhouse.plans.loads.schedule import (
    DELIVERY_CUTOFFS,
    RecordedRefresh,
    run_scheduled_refreshes,
)
from tallyhouse.sources.store import TableStore
from tallyhouse.sql_specs import load_sql_spec
from tests.compare import connect_duckdb, collect_sorted_rows


def test_each_run_matches_full_refresh_of_its_feed_and_leaves_no_stale_files(
    spark, small_dir, tmp_path
):
    conn = connect_duckdb(small_dir)
    snapshot = Snapshot(spark, small_dir)
    expected = []
    conn.execute("ALTER VIEW bank_feed RENAME TO whole_feed")
    row_counts = {
        table.name: snapshot.stored(table).count()
        for table in (CUSTOMERS, TRANSACTIONS)
    }
    for run_no, cutoff_date in enumerate([*DELIVERY_CUTOFFS, "9999-12-31"], start=1):
        conn.execute(
            f"CREATE OR REPLACE VIEW bank_feed AS FROM whole_feed WHERE delivery_date <= '{cutoff_date}'"
        )
        for name, _, stored_count, rejected_count, money_total in conn.sql(
            load_sql_spec("refresh_warehouse")
        ).fetchall():
            expected.append(
                (
                    run_no,
                    name,
                    row_counts.get(name, 0),
                    stored_count,
                    rejected_count,
                    money_total,
                    stored_count,
                )
            )
            row_counts[name] = stored_count
    assert collect_sorted_rows(
        run_scheduled_refreshes(spark, small_dir, str(tmp_path))
    ) == sorted(expected)
    for name, stored_count in row_counts.items():
        assert duckdb.sql(
            f"SELECT count(*) FROM '{tmp_path}/warehouse/{name}/**/*.parquet'"
        ).fetchall() == [(stored_count,)]


def test_history_records_failed_runs_and_files_from_earlier_applications(
    spark, odd_dir, tmp_path, monkeypatch
):
    (tmp_path / "feed.csv").write_text(f"{HEADER_LINE}\nT1,C1,,,,,2/8/24,141103,25\n")
    command = [
        "scheduled",
        "--marketing",
        odd_dir,
        "--feed",
        f"{tmp_path}/feed.csv",
        "--target",
        f"{tmp_path}/runs",
    ]
    runner = RecordedRefresh(spark, f"{tmp_path}/runs")
    original_write = FolderWarehouse.write

    def fail_on_transactions_write(warehouse, table, df):
        if table == TRANSACTIONS:
            raise OSError("the disk is full")
        return original_write(warehouse, table, df)

    assert main(command) == 0
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="the disk is full"
    ):
        patch.setattr(FolderWarehouse, "write", fail_on_transactions_write)
        runner.run(
            lambda: Snapshot(spark, odd_dir).sources(*TABLES), SNAPSHOT_LOAD_TIME
        )
    # Simulate a new process, which does not own any folders yet.
    monkeypatch.setattr("tallyhouse.sources.files._own_folders", set())
    assert main(command) == 0
    customers_history_df = runner.history().filter("table_name = 'customers'")
    assert collect_sorted_rows(
        customers_history_df.select(
            "run_no", "outcome", "error", "replaced_rows", "stored_rows", "file_rows"
        )
    ) == [
        (1, "succeeded", None, 0, 1, 1),
        (2, "failed", "OSError: the disk is full", 0, 1, 1),
        (3, "succeeded", None, 1, 1, 2),
    ]


def test_history_scans_current_files_once_and_counts_null_and_duplicate_rows(
    spark, tmp_path, monkeypatch, capsys
):
    runner = RecordedRefresh(spark, str(tmp_path))
    original_stage_append = TableStore.stage_append
    null_rows_df = spark.range(0, 2, 1, 1).selectExpr(
        *[
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in CUSTOMERS.schema
        ]
    )
    runner.warehouse.store.replace({CUSTOMERS.name: null_rows_df})

    def explain_and_stage_append(store, name, df):
        df.explain()
        return original_stage_append(store, name, df)

    def raise_missing_feed():
        raise OSError("the feed is missing")

    monkeypatch.setattr(TableStore, "stage_append", explain_and_stage_append)
    with pytest.raises(OSError, match="the feed is missing"):
        runner.run(raise_missing_feed, SNAPSHOT_LOAD_TIME)
    assert capsys.readouterr().out.count("FileScan parquet") == 1
    empty_table_counts = [(table.name, 0, 0) for table in TABLES if table != CUSTOMERS]
    counts_df = runner.history().select("table_name", "stored_rows", "file_rows")
    assert collect_sorted_rows(counts_df) == sorted(
        [(CUSTOMERS.name, 2, 2), *empty_table_counts]
    )
