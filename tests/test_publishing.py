"""Test exported and published folders as external tools read them, and check which files remain after a purge."""

from __future__ import annotations

import itertools
import os
import subprocess
import sys
import uuid
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import raise_error

from tallyhouse.cli import main
from tallyhouse.plans.loads.files import export_transaction_extract
from tallyhouse.plans.loads.publishing import publish_warehouse_tables
from tallyhouse.plans.loads.upkeep import purge_replaced_data
from tallyhouse.plans.loads.warehouse import open_target, restart_stopped_refresh
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.sources.plain import PlainTableStore
from tallyhouse.sources.scratch import materialize, release_materialized
from tallyhouse.sources.store import TableStore
from tests import snapshots
from tests.compare import assert_matches_spec, collect_sorted_rows


def read_with_duckdb(path_glob: Path | str, columns: str = "*") -> list[tuple]:
    return duckdb.sql(f"SELECT {columns} FROM '{path_glob}' ORDER BY ALL").fetchall()


def test_second_export_replaces_all_previous_files(spark, tmp_path):
    for run, months in enumerate([(1, 2), (2,)]):
        rows = [
            {
                "transaction_id": f"T{run}{month}",
                "transaction_date": date(2024, month, 9),
            }
            for month in months
        ]
        (tmp_path / str(run)).mkdir()
        export_transaction_extract(
            spark,
            snapshots.write(tmp_path / str(run), dw_transactions=rows),
            f"{tmp_path}/out",
        )
    assert read_with_duckdb(
        tmp_path / "out/**/*.csv", "transaction_id, export_month"
    ) == [("T12", "2024-02")]
    assert [
        path.name for path in (tmp_path / "out/transaction_extract").glob("export*")
    ] == ["export_month=2024-02"]


def test_published_tables_are_plain_parquet_and_registered_in_catalog(
    spark, odd_dir, tmp_path
):
    session = spark.newSession()
    publish_warehouse_tables(session, odd_dir, str(tmp_path))
    report_df = publish_warehouse_tables(session, odd_dir, str(tmp_path))
    assert_matches_spec(report_df, "publish_warehouse_tables", odd_dir)
    assert_matches_spec(session.table("transactions"), "load_transactions", odd_dir)
    assert read_with_duckdb(tmp_path / "customers/*.parquet", "count(*)") == [
        (session.table("customers").count(),)
    ]
    assert not list(tmp_path.glob("_*/**/*.parquet"))


@pytest.mark.parametrize("failing", ["write", "swap"])
def test_failed_publish_preserves_previous_tables(
    spark, tmp_path, monkeypatch, failing
):
    store = PlainTableStore(spark, str(tmp_path))
    original_move = HadoopFileSystem.move
    store.replace({"a": spark.range(1), "b": spark.range(2)})

    def fail_on_last_move(fs, source, target):
        if "_work" in source and target.endswith("/b"):
            raise OSError("it fails")
        original_move(fs, source, target)

    monkeypatch.setattr(HadoopFileSystem, "move", fail_on_last_move)
    second_df = (
        spark.range(1).select(raise_error("it fails").cast("long"))
        if failing == "write"
        else spark.range(7)
    )
    with pytest.raises(Exception, match="it fails"):
        store.replace({"a": spark.range(5), "b": second_df})
    assert [store.read(name).count() for name in "ab"] == [1, 2]


@pytest.mark.parametrize("undo", [False, True])
@pytest.mark.parametrize("renames", range(6))
def test_recovery_completes_or_rolls_back_swap_killed_after_any_rename(
    spark, tmp_path, monkeypatch, renames, undo
):
    store = PlainTableStore(spark, str(tmp_path))
    original_move = HadoopFileSystem.move
    call_counter = itertools.count()
    store.replace({"a": spark.range(1), "b": spark.range(2)})

    def move_until_killed(fs, source, target):
        if next(call_counter) >= renames:
            raise SystemExit("killed")
        original_move(fs, source, target)

    def get_row_counts() -> dict[str, int]:
        return {
            path.name: len(read_with_duckdb(path / "*.parquet"))
            for path in tmp_path.glob("[abc]")
        }

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(HadoopFileSystem, "move", move_until_killed)
        store.replace({"a": spark.range(5), "c": spark.range(6), "b": spark.range(7)})
    assert "a" in get_row_counts() or "b" in get_row_counts()

    # Simulate a new process, which does not own any folders yet.
    monkeypatch.setattr("tallyhouse.sources.files._own_folders", set())
    assert main(["recover", "--published", str(tmp_path), *["--undo"] * undo]) == 0
    assert get_row_counts() == ({"a": 1, "b": 2} if undo else {"a": 5, "b": 7, "c": 6})
    assert not store.recover()


def test_next_publish_completes_interrupted_swap(spark, tmp_path, monkeypatch):
    store = PlainTableStore(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(HadoopFileSystem, "move", lambda *_: sys.exit("killed"))
        store.replace({"a": spark.range(1), "b": spark.range(2)})
    store.replace({"b": spark.range(3)})
    assert [store.read(name).count() for name in "ab"] == [1, 3]


def test_table_from_another_run_is_replaced_but_not_deleted(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "a"))
    store = PlainTableStore(spark, str(tmp_path))
    database = f"published_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database}")
    for row_count in (1, 2):
        store.replace({"a": spark.range(row_count)})
        store.register("a", database)
        assert spark.table(f"{database}.a").count() == row_count
    assert read_with_duckdb(tmp_path / "_replaced/a/*/*.parquet") == [(0,), (1,), (2,)]


@pytest.fixture
def data_dir(tmp_path) -> str:
    return snapshots.write(
        tmp_path,
        dw_customers=[
            {"customer_id": "C1", "account_balance": 5.0},
            {"customer_id": "C2", "account_balance": 1.005},
        ],
        dw_transactions=[
            {"transaction_id": f"T{n}", "customer_id": f"C{n % 2 + 1}"}
            for n in range(5)
        ],
        customer_deletions=[{"customer_id": "C1"}],
    )


def test_second_process_reports_residual_rows_from_first_process(
    spark, data_dir, tmp_path
):
    purge_replaced_data(
        spark, data_dir, f"{tmp_path}/store", retention=timedelta(hours=1)
    )
    job_args = [
        "--data-dir",
        data_dir,
        "--target",
        f"{tmp_path}/store",
        "--output",
        f"{tmp_path}/report",
    ]
    submit_args = "--master local[2] --conf spark.ui.enabled=false --conf spark.sql.shuffle.partitions=2 pyspark-shell"
    command = [
        sys.executable,
        "-m",
        "tallyhouse",
        "run",
        "purge_replaced_data",
        *job_args,
    ]
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": submit_args}
    subprocess.run(
        command, env=env, cwd=Path(__file__).parent.parent, check=True, timeout=600
    )
    actual = read_with_duckdb(
        tmp_path / "report/*.parquet", "table_name, deleted_rows, file_rows, trace_rows"
    )
    assert actual == [("customers", 0, 5, 1), ("transactions", 0, 11, 3)]


def test_purge_removes_deleted_customer_from_all_files(spark, data_dir, tmp_path):
    retained_report_df = purge_replaced_data(
        spark, data_dir, f"{tmp_path}/kept", retention=timedelta(hours=1)
    )
    assert collect_sorted_rows(
        retained_report_df.select("file_rows", "trace_rows")
    ) == [(4, 1), (9, 3)]
    purged_report_df = purge_replaced_data(spark, data_dir, f"{tmp_path}/purged")
    assert collect_sorted_rows(purged_report_df.drop("money_total")) == [
        ("customers", 1, 1, 1, 0),
        ("transactions", 3, 2, 2, 0),
    ]
    assert set(read_with_duckdb(tmp_path / "purged/**/*.parquet", "customer_id")) == {
        ("C2",)
    }


def test_purge_deletes_only_folders_written_by_current_run(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    attached_dir = tmp_path / "a" / "input"
    previous_run_dir = tmp_path / "a" / ("0" * 32)
    for folder in (attached_dir, previous_run_dir):
        spark.range(1).write.parquet(str(folder))
    store.attach({"a": str(attached_dir)})
    store.save("a", spark.range(2))
    store.save("a", spark.range(3))
    store.stage("never_published", spark.range(4))
    assert len(store.retired_folders()) == 3
    assert (
        store.purge()
        == store.purge()
        == store.retired_folders()
        == [f"file:{previous_run_dir}"]
    )
    assert (
        attached_dir.exists()
        and previous_run_dir.exists()
        and store.read("a").count() == 3
    )
    with pytest.raises(PermissionError):
        HadoopFileSystem(spark).remove(str(attached_dir))


def test_restart_cleans_up_staged_folders(spark, odd_dir, tmp_path):
    restart_stopped_refresh(spark, odd_dir, str(tmp_path))
    warehouse, rejects = open_target(spark, str(tmp_path))
    assert warehouse.store.retired_folders() == rejects.retired_folders() == []
    assert len(warehouse.store.written_folders("customers")) == 1


def test_release_materialized_deletes_only_scratch_files(spark, small_dir):
    materialized_df = materialize(spark.range(3))
    input_df = spark.read.parquet(f"{small_dir}/dw_customers.parquet")
    release_materialized(materialized_df, input_df)
    assert [
        HadoopFileSystem(spark).exists(df.inputFiles()[0])
        for df in (materialized_df, input_df)
    ] == [False, True]
