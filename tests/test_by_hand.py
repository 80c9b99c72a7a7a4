"""Test report boundary conditions on small synthetic inputs with hand-calculated expected results."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.functions import parse_by_format, read_date_by_formats
from tallyhouse.plans.changes.history import customer_history, month_end_balances
from tallyhouse.plans.learning.forecast import forecast_daily_volume
from tallyhouse.plans.quality.feed import feed_drift_report
from tallyhouse.plans.quality.readings import DATE_FORMATS, read_dates_by_format
from tallyhouse.plans.reports.campaign import campaign_balance_deciles
from tallyhouse.plans.reports.customers import cohort_retention, spend_by_age_and_gender
from tallyhouse.plans.reports.transactions import (
    amount_outliers,
    customer_running_spend,
    daily_transaction_trend,
    double_charge_suspects,
)
from tests import snapshots
from tests.compare import collect_sorted_rows
from tests.snapshots import make_feed_row, make_df


def make_transaction(
    transaction_id: str,
    customer_id: str | None,
    timestamp: str,
    amount: float | None = 1.0,
) -> dict:
    day, _, time = timestamp.partition(" ")
    return {
        "transaction_id": transaction_id,
        "customer_id": customer_id,
        "transaction_date": date.fromisoformat(day),
        "transaction_time": time or None,
        "transaction_amount": amount,
    }


@pytest.fixture
def run(either_spark, tmp_path):
    """Return a helper that runs a job on the given tables and collects the selected columns (all by default)."""

    def run_job(job, *columns: str, **tables) -> list[tuple]:
        return collect_sorted_rows(
            job(either_spark, snapshots.write(tmp_path, **tables)).select(
                *columns or "*"
            )
        )

    return run_job


def test_rolling_window_excludes_transaction_exactly_24_hours_earlier(run):
    transactions = [
        make_transaction("A", "C1", "2024-03-09 12:00:00", 1),
        make_transaction("B", "C1", "2024-03-09 12:00:01", 10),
        make_transaction("C", "C1", "2024-03-10 12:00:00", 100),
        make_transaction("D", "C1", "2024-03-10 12:00:00", None),
        make_transaction("E", "C1", "2024-03-10", 1000),
    ]
    columns = "transaction_id", "running_amount", "day_transactions", "day_amount"
    actual = run(customer_running_spend, *columns, dw_transactions=transactions)
    assert actual == [
        ("A", 1, 1, 1),
        ("B", 11, 2, 11),
        ("C", 111, 3, 110),
        ("D", 111, 3, 110),
    ]


def test_double_charge_window_includes_120_seconds_across_midnight_but_not_121(run):
    transactions = [
        make_transaction("A", "C1", "2024-02-29 23:59:00", 5),
        make_transaction("B", "C1", "2024-03-01 00:00:00", 7),
        make_transaction("C", "C1", "2024-03-01 00:01:00", 5),
        make_transaction("D", "C1", "2024-03-01 00:03:01", 5),
        make_transaction("E", "C1", "2024-03-01 00:03:01", 5),
        make_transaction("F", "C2", "2024-03-01 00:03:01", 5),
    ]
    actual = run(
        double_charge_suspects,
        "transaction_id",
        "previous_id",
        "gap_seconds",
        dw_transactions=transactions,
    )
    assert actual == [("C", "A", 120), ("E", "D", 0)]


def test_outliers_are_strictly_beyond_ten_mads_from_interpolated_median(run):
    # The median is 12 and the absolute deviations are 2, 1, 1, 2, 20 and 20.01, so their median (MAD) is 2.
    amounts = [10, 11, 13, 14, 32, -8.01]
    transactions = [
        make_transaction(f"T{i}", "C1", "2024-01-01", amount)
        for i, amount in enumerate(amounts)
    ]
    transactions += [
        make_transaction(f"U{i}", "C2", "2024-01-01", amount)
        for i, amount in enumerate([5, 5, 5, 5, 900])
    ]
    assert run(amount_outliers, dw_transactions=transactions) == [
        ("T5", "C1", Decimal("-8.01"), 12.0, 2.0)
    ]


def test_age_band_changes_on_birthday_and_median_is_interpolated(run):
    customers = [
        {"customer_id": "C1", "birth_date": date(1994, 5, 10), "gender": "Female"}
    ]
    transactions = [make_transaction("T", "C1", "2024-05-09", 3)]
    transactions += [
        make_transaction(f"T{amount}", "C1", "2024-05-10", amount)
        for amount in (1, 2, 5, 100)
    ]
    actual = run(
        spend_by_age_and_gender, dw_customers=customers, dw_transactions=transactions
    )
    assert actual == [(20, "Female", 1, 1, 3, 3.0), (30, "Female", 4, 1, 108, 3.5)]


def test_tied_balances_share_a_decile_and_empty_deciles_are_omitted(run):
    balances = ["$1", "$2", "$2", "$2", "$2", "$2", "$2", "$3", "$4", "$4", "n/a"]
    campaign = [{"loan_data_id": i, "balance": text} for i, text in enumerate(balances)]
    actual = run(
        campaign_balance_deciles,
        "decile",
        "contacts",
        "max_balance",
        marketing_campaign_deposit=campaign,
    )
    assert actual == [(1, 1, 1), (2, 6, 2), (8, 1, 3), (9, 2, 4)]


def test_cohort_retention_counts_distinct_customers_by_calendar_month(run):
    days_by_customer = {
        "C1": ["2023-12-31", "2024-01-01", "2024-01-20"],
        "C2": ["2023-12-01", "2024-03-01"],
        "C3": ["2024-01-31"],
    }
    transactions = [
        make_transaction(f"{key}{day}", key, day)
        for key, days in days_by_customer.items()
        for day in days
    ]
    december = date(2023, 12, 1)
    january = date(2024, 1, 1)
    assert run(cohort_retention, dw_transactions=transactions) == [
        (december, 0, 2, 2, 1.0),
        (december, 1, 1, 2, 0.5),
        (december, 3, 1, 2, 0.5),
        (january, 0, 1, 1, 1.0),
    ]


def test_weekly_window_spans_seven_calendar_days_including_gaps(run):
    transactions = [
        make_transaction("A", "C1", "2024-01-01", 1),
        make_transaction("B", "C2", "2024-01-01", 2),
        make_transaction("C", "C1", "2024-01-07", 4),
        make_transaction("D", None, "2024-01-08", None),
    ]
    assert run(daily_transaction_trend, dw_transactions=transactions) == [
        (date(2024, 1, 1), 2, 3, 2, 2, 3, 2),
        (date(2024, 1, 7), 1, 4, 1, 3, 7, 2),
        (date(2024, 1, 8), 1, 0, 0, 2, 4, 1),
    ]


def test_reverting_to_earlier_state_creates_new_version(run):
    updates = zip("12345", ["1/8/24", "2/8/24", "3/8/24", "3/8/24", "4/8/24"], "AABCA")
    feed = [
        make_feed_row(
            key, "C1", transactiondate=day, transactiontime="0", custlocation=location
        )
        for key, day, location in updates
    ]
    aug_1, aug_3, aug_4 = (datetime(2024, 8, day) for day in (1, 3, 4))
    actual = run(
        customer_history,
        "version_no",
        "valid_from",
        "valid_to",
        "location",
        bank_feed=feed,
    )
    assert actual == [
        (1, aug_1, aug_3, "A"),
        (2, aug_3, aug_4, "B"),
        (3, aug_4, None, "A"),
    ]


def test_month_end_balance_includes_last_second_and_is_forward_filled(run):
    balance_updates = [
        ("C1", "31/8/24", "235959", "7"),
        ("C1", "31/8/24", "235959", "9"),
        ("C2", "1/9/24", "0", "3"),
    ]
    feed = [
        make_feed_row(
            "T",
            key,
            transactiondate=day,
            transactiontime=time,
            custaccountbalance=balance,
        )
        for key, day, time, balance in balance_updates
    ]
    customers = [{"customer_id": "C1", "account_balance": 5.0}]
    assert run(
        month_end_balances,
        "customer_id",
        "month_end",
        "balance",
        bank_feed=feed,
        dw_customers=customers,
    ) == [
        ("C1", date(2024, 7, 31), 5),
        ("C1", date(2024, 8, 31), 9),
        ("C1", date(2024, 9, 30), 9),
        ("C2", date(2024, 9, 30), 3),
    ]


def test_drift_psi_uses_smoothed_proportions(run):
    # The smoothed bucket proportions are 2.5/3 and 0.5/3 in the feed, and 0.5/2 and 1.5/2 in the warehouse.
    feed = [
        make_feed_row("T", "C1", transactionamount_inr=amount)
        for amount in ("9.99", "-1")
    ]
    actual = run(
        feed_drift_report,
        bank_feed=feed,
        dw_transactions=[make_transaction("T", "C1", "2024-01-01 14:00:00", 9.995)],
    )
    psi = pytest.approx(7 / 12 * math.log(10 / 3) + 7 / 12 * math.log(9 / 2))
    assert actual == [
        ("amount", 1, 2, 0, psi),
        ("amount", 2, 0, 1, psi),
        ("hour", 14, 2, 1, 0.0),
    ]


def test_forecast_uses_old_history_and_is_robust_to_outlier_date(run):
    customers = [
        {"customer_id": "C1", "location": "STEADY"},
        {"customer_id": "C2", "location": "LONG AGO"},
    ]
    daily_transactions = [
        make_transaction(f"T{day}", "C1", f"2024-06-{day:02}") for day in range(3, 17)
    ]
    transactions = [
        *daily_transactions,
        make_transaction("S", "C1", "1926-01-01"),
        make_transaction("O", "C2", "2023-01-01"),
    ]
    actual = run(
        forecast_daily_volume,
        "location",
        "forecast",
        dw_customers=customers,
        dw_transactions=transactions,
    )
    assert all(0 < forecast < 0.001 for _, forecast in actual[:14])
    assert [forecast for _, forecast in actual[14:]] == pytest.approx(
        [1.0] * 14, abs=0.001
    )


@pytest.mark.parametrize(
    ("text", "formats", "expected"),
    [
        (" 8/23/24 ", DATE_FORMATS, (date(2024, 8, 23), "M/d/yy")),
        ("2/8/24", DATE_FORMATS, (date(2024, 8, 2), "d/M/yy")),
        ("21-6-65", DATE_FORMATS, (date(1965, 6, 21), "d-M-yy")),
        ("2400-02-29", DATE_FORMATS, (date(2300, 2, 28), "yyyy-MM-dd")),
        ("2/8/2024 23:59", DATE_FORMATS, (date(2024, 8, 2), "d/M/yy H:mm")),
        ("20240802", ["yyyyMMdd"], (date(2024, 8, 2), "yyyyMMdd")),
        ("2.8.24 ($)", ["d.M.yy ($)"], (date(2024, 8, 2), "d.M.yy ($)")),
        ("9:05 2:8:65", ["H:mm d:M:yy"], (date(1965, 8, 2), "H:mm d:M:yy")),
        ("2024年8月2日", ["yyyy年M月d日"], (date(2024, 8, 2), "yyyy年M月d日")),
        ("1112024", ["dMyy"], (date(2024, 1, 11), "dMyy")),
        ("10010/0065", ["d0M/yy"], (date(65, 10, 10), "d0M/yy")),
        ("31/2/24", DATE_FORMATS, None),
        *[
            (text, DATE_FORMATS, None)
            for text in (
                "2/8/24 24:00",
                "0000-01-01",
                "2024-8-02",
                "2/8/24\n",
                "",
                None,
            )
        ],
        ("2x8x24", ["d.M.yy"], None),
        ("2/8/24", [], None),
    ],
)
def test_date_is_parsed_with_first_matching_format(spark, text, formats, expected):
    assert (
        make_df(spark, "text string", [(text,)])
        .select(read_date_by_formats("text", formats))
        .first()[0]
        == expected
    )


def test_date_parsing_preserves_duplicate_and_blank_feed_rows(run):
    dated_row = make_feed_row(
        "T1", "C1", customerdob="21-6-65", transactiondate="8/23/24"
    )
    blank_row = make_feed_row(None, "", customerdob="", transactiondate=None)
    columns = (
        "transaction_id",
        "customer_id",
        "birth_date",
        "birth_format",
        "transaction_date",
        "transaction_format",
    )
    actual = run(
        read_dates_by_format, *columns, bank_feed=[dated_row, blank_row, dated_row]
    )
    parsed_row = ("T1", "C1", date(1965, 6, 21), "d-M-yy", date(2024, 8, 23), "M/d/yy")
    assert Counter(actual) == {parsed_row: 2, (None,) * 6: 1}


def test_date_format_requires_year_month_and_day(spark):
    with pytest.raises(ValueError, match="one year, one month and one day"):
        parse_by_format("text", "MM/yyyy")
