"""Test that physical plans have the properties needed to scale to large tables."""

from __future__ import annotations

import contextlib
import io
import re
from datetime import datetime

import pytest

from tallyhouse.model.mappings import (
    map_campaign,
    map_customers,
    map_table,
    map_transactions,
)
from tallyhouse.model.schema import CUSTOMERS, TRANSACTIONS
from tallyhouse.model.snapshot import Snapshot
from tallyhouse.plans.changes.history import (
    MONTH_ENDS,
    get_balances_as_of,
    build_customer_versions,
)
from tallyhouse.plans.changes.increments import filter_changed_since
from tallyhouse.plans.loads.refresh import map_and_validate
from tallyhouse.plans.quality.audits import find_duplicate_rows
from tallyhouse.plans.quality.readings import DATE_FORMATS, read_dates_by_format
from tallyhouse.plans.reports.customers import rank_top_spenders
from tallyhouse.plans.reports.transactions import (
    find_duplicate_charges,
    find_amount_outliers,
    compute_running_spend,
)

# Maps each step to its DataFrame builder and expected shuffle count on a snapshot without hot keys.
EXPECTED_SHUFFLES = {
    "campaign mapping": (lambda snapshot: map_campaign(snapshot.campaign), 0),
    "transaction mapping": (lambda snapshot: map_transactions(snapshot.feed), 0),
    "repeats and conflicts": (
        lambda snapshot: map_table(TRANSACTIONS, snapshot.sources(TRANSACTIONS)),
        1,
    ),
    "customer mapping": (lambda snapshot: map_customers(snapshot.feed), 1),
    "customer versions": (lambda snapshot: build_customer_versions(snapshot.feed), 1),
    "month end balances": (
        lambda snapshot: get_balances_as_of(
            snapshot.feed, snapshot.customers, MONTH_ENDS
        ),
        1,
    ),
    "running spend": (lambda snapshot: compute_running_spend(snapshot.transactions), 1),
    "double charges": (
        lambda snapshot: find_duplicate_charges(snapshot.transactions),
        1,
    ),
    "outliers": (lambda snapshot: find_amount_outliers(snapshot.transactions), 1),
    "double entries": (
        lambda snapshot: find_duplicate_rows(snapshot.campaign, "loan_data_id"),
        1,
    ),
}


@pytest.fixture(scope="module")
def data(spark, small_dir) -> Snapshot:
    return Snapshot(spark, small_dir)


def get_query_plan(df, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@pytest.mark.parametrize("step", EXPECTED_SHUFFLES)
def test_steps_have_expected_shuffle_count_and_stay_in_jvm(data, step):
    build_df, expected_shuffles = EXPECTED_SHUFFLES[step]
    plan = get_query_plan(build_df(data))
    assert len(re.findall(r"\bExchange ", plan)) == expected_shuffles
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


def test_customer_mapping_uses_partial_aggregation_and_column_pruning(data):
    plan = get_query_plan(map_customers(data.feed), "formatted")
    assert "partial_min" in plan
    assert "transactiondate" not in re.search("ReadSchema: .*", plan)[0]


def test_staged_transactions_are_not_reshuffled_by_id(data):
    loads = map_and_validate(data.sources(TRANSACTIONS), [CUSTOMERS, TRANSACTIONS])
    assert "hashpartitioning(transaction_id" not in get_query_plan(
        loads[TRANSACTIONS].accepted
    )


def test_high_water_mark_filter_is_pushed_down(data):
    pushed_filters = re.search(
        "PushedFilters: .*",
        get_query_plan(
            filter_changed_since(data.campaign, datetime(2024, 4, 1)), "formatted"
        ),
    )[0]
    assert (
        "GreaterThan(created_at" in pushed_filters
        and "GreaterThan(updated_at" in pushed_filters
    )


def test_top_spenders_applies_window_group_limit_before_shuffle(data):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_query_plan(rank_top_spenders(data.customers, data.transactions)),
    )


def test_timestamp_is_parsed_once_when_used_in_filter(data):
    assert (
        get_query_plan(
            get_balances_as_of(data.feed, data.customers, MONTH_ENDS), "formatted"
        ).count("(?!0000)")
        == 1
    )


def test_multi_format_date_parsing_uses_codegen_with_few_regex_matches(
    spark, small_dir
):
    generated_code = get_query_plan(read_dates_by_format(spark, small_dir), "codegen")
    # Each of the two columns tries a format at most once for the date and once for the format name.
    assert 0 < generated_code.count(".matcher(") <= 2 * 2 * len(DATE_FORMATS)
    # The JVM does not JIT-compile methods above this bytecode size.
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000
