"""Test the star schema and data masking against hand-computed results. All customer data and secrets are synthetic."""

from __future__ import annotations

import hmac
from datetime import date, datetime

import pytest

from tallyhouse.cli import MASK_SECRET_ENV_VAR, main
from tallyhouse.functions import hmac_sha256
from tallyhouse.model.schema import CUSTOMERS, TRANSACTIONS
from tallyhouse.model.snapshot import Snapshot
from tallyhouse.plans.marts import star
from tallyhouse.plans.marts.masking import (
    MASKED_CUSTOMERS,
    MASKED_TRANSACTIONS,
    mask_customers,
)
from tallyhouse.sources.store import TableStore
from tests import snapshots
from tests.compare import collect_sorted_rows
from tests.snapshots import make_feed_row, make_df


def token(text: str, secret: str) -> str:
    return hmac.new(secret.encode(), text.encode(), "sha256").hexdigest()


@pytest.fixture
def data_dir(tmp_path) -> str:
    stored_rows = [
        ("S1", "C1", "09:59:59"),
        ("S2", "C1", "10:00:00"),
        ("S3", "C1", "noon"),
        ("S4", "C2", "09:00:00"),
    ]
    columns = "transaction_id", "customer_id", "transaction_time"
    return snapshots.write(
        tmp_path,
        dw_customers=[
            {"customer_id": "C1", "location": "OLD"},
            {"customer_id": "IDLE"},
        ],
        dw_transactions=[
            dict(zip(columns, row), transaction_date=date(2024, 8, 2))
            for row in stored_rows
        ],
        bank_feed=[
            make_feed_row("T1", "C1", transactiontime="100000", custlocation="FIRST"),
            make_feed_row(
                "T2",
                "C1",
                transactiondate="4/8/24",
                transactiontime="0",
                custlocation="SECOND",
            ),
            make_feed_row("T3", "C2"),
            make_feed_row("T4", None, transactiondate=None),
        ],
    )


def test_facts_join_customer_version_valid_at_transaction_time(
    either_spark, data_dir, tmp_path
):
    facts_df = star.build_transaction_star(either_spark, data_dir, f"{tmp_path}/star")
    assert collect_sorted_rows(
        facts_df.select(
            "transaction_id",
            "customer_key",
            "version_no",
            "location",
            "date_key",
            "weekday",
        )
    ) == [
        ("S1", 1, 0, "OLD", 20240802, 5),
        ("S2", 2, 1, "FIRST", 20240802, 5),
        ("S3", 0, None, None, 20240802, 5),
        ("S4", 0, None, None, 20240802, 5),
        ("T1", 2, 1, "FIRST", 20240802, 5),
        ("T2", 3, 2, "SECOND", 20240804, 7),
        ("T3", 4, 1, "NORTHWICK", 20240802, 5),
        ("T4", 0, None, None, 0, None),
    ]
    customers_df = TableStore(either_spark, f"{tmp_path}/star").read(
        star.CUSTOMER_DIMENSION
    )
    assert collect_sorted_rows(
        customers_df.select("customer_key", "customer_id", "valid_from", "valid_to")
    ) == [
        (0, None, None, None),
        (1, "C1", None, datetime(2024, 8, 2, 10)),
        (2, "C1", datetime(2024, 8, 2, 10), datetime(2024, 8, 4)),
        (3, "C1", datetime(2024, 8, 4), None),
        (4, "C2", datetime(2024, 8, 2, 14, 11, 3), None),
        (5, "IDLE", None, None),
    ]


def test_star_schema_with_key_violations_is_not_published(
    spark, data_dir, tmp_path, monkeypatch
):
    invalid_dates_df = make_df(spark, "date_key int", [(0,), (0,), (20240802,)])
    monkeypatch.setattr(star, "date_dimension", lambda _: invalid_dates_df)
    with pytest.raises(
        ValueError, match="1 keys repeated in dim_date, 1 keys missing from dim_date"
    ):
        star.build_transaction_star(spark, data_dir, f"{tmp_path}/star")
    assert star.FACTS not in TableStore(spark, f"{tmp_path}/star")


@pytest.mark.parametrize("secret", ["", "kéy", "k" * 64, "k" * 65])
def test_hmac_sha256_matches_standard_library(spark, secret):
    texts = ["", " C1", "c1", "𠮷\x00", "x" * 1_000]
    actual_df = make_df(
        spark, "id string", [(text,) for text in [None, *texts]]
    ).select("id", hmac_sha256("id", secret))
    assert dict(collect_sorted_rows(actual_df)) == {None: None} | {
        text: token(text, secret) for text in texts
    }


def test_rare_quasi_identifiers_are_suppressed_level_by_level(either_spark):
    # Gender, birth year, location and the expected suppression level for a minimum group size of two.
    customers = [
        *[("Male", year, None, 0) for year in (1980, 1989)],
        *[("Male", 1975, town, 1) for town in ("A", "a")],
        ("Male", 1985, "B", 2),
        ("Male", 1800, "C", 2),
        ("Female", 1985, None, 3),
    ]
    rows = [
        {
            "customer_id": str(key),
            "gender": gender,
            "birth_date": date(year, 1, 1),
            "location": town,
        }
        for key, (gender, year, town, _) in enumerate(customers)
    ]
    masked_df = mask_customers(
        snapshots.make_table_df(either_spark, "dw_customers", rows), "k", min_group=2
    )
    expected_by_level = [
        (1980, "Male", None, 0),
        (1970, "Male", None, 1),
        (None, "Male", None, 2),
        (None, None, None, 3),
    ]
    assert collect_sorted_rows(masked_df) == sorted(
        (token(str(key), "k"), *expected_by_level[customer[3]])
        for key, customer in enumerate(customers)
    )


def test_mask_command_requires_secret_and_tokenizes_all_ids(
    spark, data_dir, tmp_path, monkeypatch
):
    TableStore(spark, f"{tmp_path}/warehouse").attach(
        Snapshot(spark, data_dir).stored_paths(CUSTOMERS, TRANSACTIONS)
    )
    command = [
        "mask",
        "--warehouse",
        f"{tmp_path}/warehouse",
        "--to",
        f"{tmp_path}/copy",
    ]
    monkeypatch.delenv(MASK_SECRET_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match=MASK_SECRET_ENV_VAR):
        main(command)
    monkeypatch.setenv(MASK_SECRET_ENV_VAR, "made-up secret")
    assert main(command) == 0
    masked_dfs = [
        spark.read.parquet(f"{tmp_path}/copy/{name}")
        for name in (MASKED_CUSTOMERS, MASKED_TRANSACTIONS)
    ]
    string_values = {
        value
        for df in masked_dfs
        for row in collect_sorted_rows(df)
        for value in row
        if isinstance(value, str)
    }
    assert string_values == {
        token(key, "made-up secret") for key in "C1 C2 IDLE S1 S2 S3 S4".split()
    }
