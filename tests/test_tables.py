"""Tests for table definitions: column mapping, schema conformance, deduplication and constraint enforcement."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, StringType

from tallyhouse.model.schema import (
    CAMPAIGN,
    CUSTOMERS,
    EDUCATION,
    MARITAL,
    TABLES,
    TRANSACTIONS,
)
from tallyhouse.operators.constraints import cascade_delete, with_rejection_reasons
from tallyhouse.operators.dedup import keep_first, keep_last
from tallyhouse.operators.tables import (
    ColumnMismatch,
    Field,
    Table,
    apply_mapping,
    conform_to_schema,
    group_by_dependency_level,
    with_dependents,
)
from tests.compare import collect_sorted_rows
from tests.snapshots import make_df

NOW = datetime(2024, 10, 16, 2)

REGION = Table("region", (Field("region_id", IntegerType()),))
BRANCH = Table(
    "branch",
    (
        Field("branch_id", IntegerType()),
        Field("code", StringType(), max_length=3, unique=True),
        Field("kind", StringType(), allowed=("city", "rural")),
        Field("region_id", IntegerType(), references=REGION),
    ),
)
DESK = Table(
    "desk",
    (
        Field("desk_id", IntegerType()),
        Field("branch_id", IntegerType(), references=BRANCH),
    ),
)


def test_parent_tables_are_ordered_before_dependents():
    assert group_by_dependency_level(TABLES) == [
        [EDUCATION, MARITAL, CUSTOMERS],
        [CAMPAIGN, TRANSACTIONS],
    ]
    assert with_dependents([MARITAL], TABLES) == [MARITAL, CAMPAIGN]
    assert with_dependents([REGION], [DESK, BRANCH, REGION]) == [REGION, BRANCH, DESK]


def test_apply_mapping_selects_renames_and_derives_columns(spark):
    df = make_df(spark, "`Amount (INR)` int, `a.b` int, unused int", [(25, 1, 0)])
    mapped_df = apply_mapping(
        df,
        {"amount": "Amount (INR)", "dotted": "a.b", "twice": col("Amount (INR)") * 2},
    )
    assert mapped_df.first().asDict() == {"amount": 25, "dotted": 1, "twice": 50}


def test_conform_fills_missing_audit_timestamps_but_keeps_explicit_nulls(spark):
    df = make_df(
        spark,
        "updated_at timestamp_ntz, transaction_amount decimal(18,2), transaction_id string",
        [(None, Decimal("1.10"), "T1")],
    )
    conformed_df = conform_to_schema(df, TRANSACTIONS, NOW)
    assert conformed_df.schema.toNullable() == TRANSACTIONS.schema
    assert collect_sorted_rows(conformed_df) == [
        ("T1", None, None, None, 1.1, NOW, None)
    ]


def test_conform_rejects_unknown_column(spark):
    with pytest.raises(ColumnMismatch, match="channel"):
        conform_to_schema(
            make_df(spark, "transaction_id string, channel string", []),
            TRANSACTIONS,
            NOW,
        )


def test_deduplication_is_independent_of_input_order(spark):
    rows = [
        ("a", None, 0),
        ("a", "T2", 9),
        ("a", "T10", 5),
        ("a", "T10", 4),
        (None, None, 1),
        (None, None, 2),
    ]
    for input_rows in (rows, rows[::-1]):
        df = make_df(spark, "key string, rank string, other int", input_rows)
        assert collect_sorted_rows(
            keep_first(df, ["key"], ["rank"], count_as="rows")
        ) == [(None, None, 1, 2), ("a", "T10", 4, 4)]
        assert collect_sorted_rows(keep_last(df, ["key"], ["rank"])) == [
            (None, None, 2),
            ("a", "T2", 9),
        ]


@pytest.mark.parametrize("first_value_wins", [True, False])
def test_reports_every_constraint_violation(either_spark, first_value_wins):
    expected = {
        (1, "abc", "city", 1): "" if first_value_wins else "repeated_code",
        (2, "abc", "rural", None): "repeated_code",
        (3, None, None, None): "",
        (4, None, "City", 1): "invalid_kind",
        (5, "abcd", "city", 9): "long_code,unknown_region_id",
        (6, "x     ", "city", 1): "",
        (7, "y", "city", 1): "repeated_branch_id",
        (7, "z", "city", 1): "repeated_branch_id",
        (None, "w", "city", 1): "null_branch_id",
    }
    branches_df = make_df(either_spark, BRANCH.schema.toDDL(), list(expected))
    regions_df = make_df(either_spark, "region_id int", [(1,), (1,), (None,)])
    validated_rows = with_rejection_reasons(
        branches_df, BRANCH, {REGION: regions_df}, first_value_wins=first_value_wins
    ).collect()
    assert len(validated_rows) == len(expected)
    assert {tuple(row[:-1]): row.reasons for row in validated_rows} == expected


def test_cascade_delete_is_transitive_and_keeps_existing_orphans(either_spark):
    tables = {
        REGION: make_df(either_spark, "region_id int", [(1,), (2,)]),
        BRANCH: make_df(
            either_spark,
            "branch_id int, region_id int",
            [(10, 1), (20, 2), (21, 2), (30, None), (40, 9)],
        ),
        DESK: make_df(
            either_spark,
            "desk_id int, branch_id int",
            [(100, 10), (200, 20), (210, 21), (400, 40), (500, None)],
        ),
    }
    keys_to_delete = {
        REGION: make_df(either_spark, "region_id int", [(1,), (1,), (9,), (None,)]),
        BRANCH: make_df(either_spark, "branch_id int", [(21,)]),
    }
    remaining_ids = {
        table: [row[0] for row in collect_sorted_rows(df)]
        for table, df in cascade_delete(tables, keys_to_delete).items()
    }
    assert remaining_ids == {REGION: [2], BRANCH: [20, 30, 40], DESK: [200, 400, 500]}
