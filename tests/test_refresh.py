"""Test loads and merges against a populated warehouse, including failure handling."""

from __future__ import annotations

import logging
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from tallyhouse.cli import main
from tallyhouse.model.feed import HEADER_LINE
from tallyhouse.model.mappings import FEED_SOURCE
from tallyhouse.model.schema import CAMPAIGN, CUSTOMERS, EDUCATION, TABLES, TRANSACTIONS
from tallyhouse.model.snapshot import Snapshot
from tallyhouse.model.warehouse import FolderWarehouse
from tallyhouse.operators.tables import ColumnMismatch
from tallyhouse.plans.changes.increments import (
    incremental_campaign_extract,
    reload_deliveries,
)
from tallyhouse.plans.changes.merges import (
    apply_campaign_changes,
    merge_into,
    merge_transactions,
    upsert_customers,
)
from tallyhouse.plans.loads.files import export_transaction_extract
from tallyhouse.plans.loads.refresh import ConstraintViolation, read_sources, refresh
from tallyhouse.plans.loads.upkeep import delete_customers_cascade
from tallyhouse.plans.loads.warehouse import (
    load_customers,
    load_education_status,
    load_transactions,
    open_target,
    refresh_warehouse_strict,
)
from tallyhouse.plans.quality.feed import quarantine_feed_rows
from tallyhouse.sources.csv import HeaderMismatch
from tallyhouse.sources.store import TableStore
from tests import snapshots
from tests.compare import assert_matches_spec, assert_same_rows, collect_sorted_rows
from tests.snapshots import make_feed_row, make_df

NOW = datetime(2024, 10, 16, 2)
CLEAN_TABLES = {
    "education_status": [{"education_id": 1, "status_value": "school"}],
    "marital_status": [{"marital_id": 1, "status_value": "unwed"}, {"marital_id": 2}],
    "marketing_campaign_deposit": [
        {"loan_data_id": n, "education_id": 1, "balance": "$7.9", "duration": 730}
        for n in (1, 2, 3)
    ],
    "bank_feed": [
        make_feed_row("T1", "C1"),
        make_feed_row("T2", "C1"),
        make_feed_row("T3", "C2"),
        make_feed_row("T4", "C2"),
    ],
    "dw_customers": [{"customer_id": "C9"}],
}


@pytest.fixture(scope="module")
def clean_dir(tmp_path_factory) -> str:
    return snapshots.write(tmp_path_factory.mktemp("clean"), **CLEAN_TABLES)


@pytest.fixture(scope="module")
def sources(spark, clean_dir):
    return Snapshot(spark, clean_dir).sources(*TABLES)


@pytest.fixture
def loaded(spark, sources, tmp_path):
    """Run an initial refresh under ``tmp_path`` and return the warehouse and its store for rejected rows."""
    warehouse, rejects = open_target(spark, str(tmp_path))
    refresh(sources, warehouse, rejects, load_time=NOW)
    return warehouse, rejects


def collect_warehouse_tables(warehouse) -> dict:
    return {table: collect_sorted_rows(warehouse.read(table)) for table in TABLES}


def counts(warehouse) -> list[int]:
    return [len(rows) for rows in collect_warehouse_tables(warehouse).values()]


def test_refresh_is_idempotent(loaded, sources):
    warehouse, rejects = loaded
    before = collect_warehouse_tables(warehouse)
    assert [warehouse.read(table).schema for table in TABLES] == [
        table.schema for table in TABLES
    ]
    assert before[CUSTOMERS][0] == (
        "C1",
        date(1965, 6, 21),
        "Male",
        "NORTHWICK",
        100.5,
        NOW,
        NOW,
    )
    refresh(sources, warehouse, rejects, load_time=NOW)
    assert collect_warehouse_tables(warehouse) == before


def test_loading_parent_table_truncates_child_tables(
    spark, loaded, clean_dir, tmp_path
):
    assert counts(loaded[0]) == [1, 2, 3, 2, 4]
    load_education_status(spark, clean_dir, str(tmp_path))
    assert counts(loaded[0]) == [1, 2, 0, 2, 4]
    load_customers(spark, clean_dir, str(tmp_path))
    assert counts(loaded[0]) == [1, 2, 0, 2, 0]
    assert loaded[0].read(TRANSACTIONS).schema == TRANSACTIONS.schema


def test_child_only_refresh_validates_against_stored_parent_table(spark, loaded):
    warehouse, rejects = loaded
    rows = [
        make_feed_row("T5", "C1"),
        make_feed_row("T6", "C8"),
        make_feed_row(None, "C1"),
        make_feed_row("T7", None),
    ]
    rows += [
        make_feed_row("T8", "C2"),
        make_feed_row("T8", "C2", transactionamount_inr="26"),
        make_feed_row("T5", "C1", transactionamount_inr="25.00"),
    ]
    refresh(
        {FEED_SOURCE: snapshots.make_table_df(spark, "bank_feed", rows)},
        warehouse,
        rejects,
        [TRANSACTIONS],
    )
    assert collect_sorted_rows(
        warehouse.read(TRANSACTIONS).select("transaction_id")
    ) == [("T5",), ("T7",)]
    assert collect_sorted_rows(
        rejects.read("transactions").select("transaction_id", "reasons")
    ) == [
        (None, "null_transaction_id"),
        ("T6", "unknown_customer_id"),
        ("T8", "repeated_transaction_id"),
        ("T8", "repeated_transaction_id"),
    ]


def test_strict_refresh_is_atomic(spark, clean_dir, sources, tmp_path):
    assert_matches_spec(
        refresh_warehouse_strict(spark, clean_dir, str(tmp_path)),
        "refresh_warehouse_strict",
        clean_dir,
    )
    warehouse, rejects = open_target(spark, str(tmp_path))
    before = collect_warehouse_tables(warehouse)
    assert counts(warehouse) == [1, 2, 3, 2, 4]

    sources_with_duplicate = sources | {
        FEED_SOURCE: sources[FEED_SOURCE].union(sources[FEED_SOURCE].limit(1)),
        CAMPAIGN.name: sources[CAMPAIGN.name].limit(1),
    }
    with pytest.raises(
        ConstraintViolation, match="transactions: 2 with repeated_transaction_id"
    ):
        refresh(sources_with_duplicate, warehouse, rejects, strict=True)
    assert collect_warehouse_tables(warehouse) == before


def test_missing_column_aborts_refresh_before_any_change(
    spark, loaded, sources, clean_dir, tmp_path, caplog
):
    before = collect_warehouse_tables(loaded[0])
    with pytest.raises(ColumnMismatch, match="pdays"), caplog.at_level(logging.ERROR):
        refresh(
            sources | {CAMPAIGN.name: sources[CAMPAIGN.name].drop("pdays")}, *loaded
        )
    assert "map and stage the rows: failed" in caplog.text
    (tmp_path / "feed.csv").write_text(HEADER_LINE.replace("CustGender", "Gender"))
    with pytest.raises(HeaderMismatch, match="CustGender"):
        read_sources(spark, clean_dir, str(tmp_path / "feed.csv"))
    assert collect_warehouse_tables(loaded[0]) == before


def test_refresh_accepts_reserved_word_column_names(loaded, sources):
    before = collect_warehouse_tables(loaded[0])
    reserved_names = {
        "status_value": "value",
        "credit_default": "default",
        "contact_day": "day",
        "contact_month": "month",
    }
    refresh(
        {name: df.withColumnsRenamed(reserved_names) for name, df in sources.items()},
        *loaded,
        load_time=NOW,
    )
    assert collect_warehouse_tables(loaded[0]) == before


def test_task_failure_in_last_table_leaves_warehouse_unchanged(spark, loaded, sources):
    class FailingWarehouse(FolderWarehouse):
        def write(self, table, df):
            error_expr = when(
                col(table.key).cast("string") == "T2",
                raise_error("the executor is lost"),
            )
            return super().write(table, df.filter(error_expr.isNull()))

    warehouse, rejects = loaded
    before = collect_warehouse_tables(warehouse)
    filtered_sources = sources | {
        FEED_SOURCE: sources[FEED_SOURCE].filter("customerid = 'C1'")
    }
    with pytest.raises(Exception, match="the executor is lost"):
        refresh(
            filtered_sources, FailingWarehouse(spark, warehouse.store.root), rejects
        )
    assert collect_warehouse_tables(warehouse) == before
    refresh(filtered_sources, warehouse, rejects)
    assert counts(warehouse) == [1, 2, 3, 1, 2]


def test_append_auto_increments_omitted_ids(spark, loaded):
    warehouse, _ = loaded
    warehouse.append(
        EDUCATION, make_df(spark, "value string", [("university",), ("college",)]), NOW
    )
    assert collect_sorted_rows(warehouse.read(EDUCATION)) == [
        (1, "school", None, None),
        (2, "college", NOW, NOW),
        (3, "university", NOW, NOW),
    ]


def test_failed_merge_leaves_table_unchanged(spark, loaded):
    before = collect_warehouse_tables(loaded[0])
    batch_df = make_df(spark, "customer_id string", [("C1",)]).withColumn(
        "location", raise_error("the merge fails")
    )
    with pytest.raises(Exception, match="the merge fails"):
        merge_into(loaded[0], CUSTOMERS, batch_df, NOW, loaded[1], batch_df.limit(0))
    assert collect_warehouse_tables(loaded[0]) == before


@pytest.mark.parametrize("step", ["stage", "publish"])
@pytest.mark.parametrize("broken", ["rejects", "warehouse"])
@pytest.mark.parametrize(
    "job", [upsert_customers, merge_transactions, load_transactions]
)
def test_failed_write_to_either_store_leaves_both_unchanged(
    spark, loaded, odd_dir, tmp_path, monkeypatch, job, broken, step
):
    def get_published_versions() -> list:
        return [
            TableStore(spark, store.root).version(t.name)
            for store in (loaded[0].store, loaded[1])
            for t in TABLES
        ]

    def fail_on_broken_store(store, *args, original_method=getattr(TableStore, step)):
        if store.root.endswith(broken):
            raise OSError("the folder cannot be written")
        return original_method(store, *args)

    before = get_published_versions()
    monkeypatch.setattr(TableStore, step, fail_on_broken_store)
    with pytest.raises(OSError, match="cannot be written"):
        job(spark, odd_dir, str(tmp_path))
    assert get_published_versions() == before


def test_refresh_parses_feed_once(spark, clean_dir, tmp_path):
    feed_path = tmp_path / "feed.csv"
    feed_path.write_text(
        f"{HEADER_LINE}\nT1,C1,21/6/65,M,NORTHWICK,100.50,2/8/24,141103,25\n"
    )
    sources, (warehouse, rejects) = read_sources(
        spark, clean_dir, str(feed_path)
    ), open_target(spark, str(tmp_path))
    feed_path.write_text("")
    refresh(sources, warehouse, rejects)
    assert counts(warehouse) == [1, 2, 3, 1, 1]


@pytest.mark.parametrize(
    ("job", "table"),
    [(upsert_customers, CUSTOMERS), (merge_transactions, TRANSACTIONS)],
)
def test_merge_is_idempotent(spark, odd_dir, tmp_path, job, table):
    warehouse, rejects = open_target(spark, str(tmp_path))
    job(spark, odd_dir, str(tmp_path))
    first_df = warehouse.read(table)
    rerun_df = job(spark, odd_dir, str(tmp_path), load_time=datetime(2025, 1, 1))
    assert collect_sorted_rows(rerun_df.select("action").distinct()) == [("kept",)]
    assert first_df.columns == table.columns and rejects.read(table.name).count() > 0
    assert_same_rows(warehouse.read(table), first_df)


@pytest.mark.parametrize(
    "job",
    [apply_campaign_changes, delete_customers_cascade, export_transaction_extract],
)
def test_job_is_idempotent(spark, odd_dir, tmp_path, job):
    job(spark, odd_dir, str(tmp_path))
    assert_matches_spec(job(spark, odd_dir, str(tmp_path)), job.__name__, odd_dir)


def test_second_incremental_extract_returns_only_undated_rows(spark, odd_dir, tmp_path):
    first_df, second_df = (
        incremental_campaign_extract(spark, odd_dir, str(tmp_path)) for _ in range(2)
    )
    assert not second_df.isEmpty()
    assert_same_rows(second_df, first_df.filter("change_kind = 'undated'"))


def test_reload_deliveries_is_idempotent(spark, odd_dir, tmp_path):
    first_df, second_df = (
        reload_deliveries(spark, odd_dir, str(tmp_path)) for _ in range(2)
    )
    assert not first_df.filter("rows_after < rows_before").isEmpty()
    assert_same_rows(second_df, first_df.withColumn("rows_before", col("rows_after")))


def test_union_of_quarantined_and_clean_rows_equals_feed(spark, odd_dir, tmp_path):
    quarantined_df = quarantine_feed_rows(spark, odd_dir, str(tmp_path))
    clean_df = TableStore(spark, str(tmp_path)).read("clean_feed")
    assert_same_rows(
        clean_df.union(quarantined_df.drop("reasons")), Snapshot(spark, odd_dir).feed
    )


def test_cli_refreshes_and_verifies_warehouse(spark, clean_dir, tmp_path: Path, capsys):
    row = "T1,C1,21/6/65,M,NORTHWICK,100.50,2/8/24,141103,25"
    (tmp_path / "feed.csv").write_text(f"{HEADER_LINE}\n{row}\n{row}\n")
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    command = [
        "refresh",
        *warehouse_args,
        "--marketing",
        clean_dir,
        "--feed",
        str(tmp_path / "feed.csv"),
        "--rejects",
        str(tmp_path / "rejects"),
    ]
    assert main([*command, "--strict"]) == 1
    assert main(command) == 0
    assert counts(FolderWarehouse(spark, warehouse_args[1])) == [1, 2, 3, 1, 1]
    assert main(["verify", *warehouse_args]) == 0
    assert main(["run", "customers_by_gender", "--data-dir", clean_dir]) == 0
    assert main(["jobs"]) == 0
    assert "1965-06-21" in capsys.readouterr().out
    assert main(["publish", *warehouse_args, "--to", str(tmp_path / "plain")]) == 0
    assert spark.read.parquet(str(tmp_path / "plain" / "transactions")).count() == 1
    assert (
        main(
            ["retired", "--store", str(tmp_path / "rejects"), "--retention-hours", "0"]
        )
        == 0
    )
    assert len(capsys.readouterr().out.splitlines()) == len(TABLES)
