"""Test that sketches and samples stay within their documented error bounds."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.model.schema import CUSTOMERS, TRANSACTIONS
from tallyhouse.plans.loads.upkeep import sample_warehouse
from tallyhouse.plans.loads.warehouse import open_target
from tallyhouse.sql_specs import load_sql_spec
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def feed(data_dir) -> list[dict]:
    return run_sql(data_dir, load_sql_spec("feed_read")).to_pylist()


def assert_heavy_hitters_within_bounds(
    heavy_hitters, exact_counts: Counter, total_rows: int
) -> None:
    estimates = {
        (row.column_name, row.key_value): row.approx_rows for row in heavy_hitters
    }
    assert {row.feed_rows for row in heavy_hitters} == {total_rows}
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * total_rows
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert (
            exact_counts[key]
            >= 0.0025 * total_rows
            >= abs(estimate - exact_counts[key])
        )


def test_sample_warehouse_writes_consistent_deterministic_subset(
    spark, data_dir, tmp_path
):
    sampled_df = sample_warehouse(spark, data_dir, str(tmp_path))
    sample_store, _ = open_target(spark, str(tmp_path))
    summary = run_sql(data_dir, load_sql_spec("customer_summary")).select(
        ["customer_id", "transactions", "total_amount"]
    )
    sampled_ids = {row.customer_id for row in sampled_df.collect()}
    assert (
        abs(len(sampled_ids) - summary.num_rows / 10)
        <= 1.5 * math.sqrt(summary.num_rows) + 2
    )
    assert collect_sorted_rows(sampled_df.drop("gender")) == [
        row for row in collect_sorted_rows(summary) if row[0] in sampled_ids
    ]
    assert sample_store.read(CUSTOMERS).count() == len(sampled_ids)
    assert (
        sample_store.read(TRANSACTIONS).count()
        == sampled_df.agg(F.sum("transactions")).first()[0]
    )
    assert_same_rows(sample_warehouse(spark, data_dir), sampled_df)
    assert sampled_ids < {
        row.customer_id for row in sample_warehouse(spark, data_dir, rate=0.3).collect()
    }
