"""Test model accuracy on held-out rows and compare model output with reference calculations."""

from __future__ import annotations

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit, pmod, when
from pyspark.sql.types import StructType

from tallyhouse.model.schema import TRANSACTIONS
from tallyhouse.model.snapshot import Snapshot
from tallyhouse.plans.learning.anomalies import rank_anomalies
from tallyhouse.plans.learning.balances import estimate_balances
from tallyhouse.plans.learning.deposits import (
    MODELS_MARKER,
    compute_deposit_odds_ratios,
    score_deposits,
)
from tallyhouse.plans.learning.forecast import CUTOFF_DATE, forecast_locations
from tallyhouse.plans.learning.segments import (
    FEATURES,
    customer_segments,
    with_segments,
)
from tallyhouse.sources.store import TableStore
from tallyhouse.sql_specs import load_sql_spec
from tests import snapshots
from tests.compare import assert_same_rows, run_sql
from tests.snapshots import make_df


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_deposit_scores_meet_holdout_auc_and_saved_models_reproduce_them(
    spark, medium_dir, tmp_path
):
    campaign_df = Snapshot(spark, medium_dir).campaign
    store = TableStore(spark, str(tmp_path))
    scores = to_pandas(score_deposits(campaign_df, store)).set_index("loan_data_id")
    assert len(scores) == campaign_df.count() and scores.score.between(0, 1).all()

    labelled = scores.dropna()
    subscribed = labelled.subscribed_deposit.astype(bool)
    auc = (labelled.score.rank()[subscribed].mean() - (subscribed.sum() + 1) / 2) / (
        ~subscribed
    ).sum()
    assert auc >= 0.70
    assert labelled.score.mean() == pytest.approx(subscribed.mean(), abs=0.02)

    holdout_df = campaign_df.where(pmod("loan_data_id", lit(5)) == 2).drop(
        "duration", "updated_at", "subscribed_deposit"
    )
    for row in (
        PipelineModel.load(f"{store.mark(MODELS_MARKER)}/fold-2")
        .transform(holdout_df)
        .take(20)
    ):
        assert row.probability[1] == pytest.approx(scores.score[row.loan_data_id])


def test_out_of_fold_scores_have_no_label_leakage(spark, tmp_path):
    rows = [
        {"loan_data_id": n, "subscribed_deposit": True if n % 5 == 0 else None}
        for n in range(20)
    ]
    campaign_df = snapshots.make_table_df(spark, "marketing_campaign_deposit", rows)
    scores = score_deposits(campaign_df, TableStore(spark, str(tmp_path))).collect()
    assert {(row.fold == 0, round(row.score, 3)) for row in scores} == {
        (True, 0.5),
        (False, 1.0),
    }


@pytest.mark.parametrize("snapshot", ["odd_dir", "medium_dir"])
def test_odds_ratios_match_newtons_method(request, spark, snapshot):
    data_dir = request.getfixturevalue(snapshot)
    training_pdf = run_sql(data_dir, load_sql_spec("deposit_features")).to_pandas()
    labels = training_pdf.pop("label").to_numpy(float)
    features = training_pdf.to_numpy(float)
    penalty = np.diag([0] + [2 * 0.0005] * 8)
    weights = np.zeros(9)
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = (features.T * probabilities * (1 - probabilities)) @ features / len(
            labels
        ) + penalty
        weights -= np.linalg.solve(
            hessian,
            features.T @ (probabilities - labels) / len(labels) + penalty @ weights,
        )

    actual = compute_deposit_odds_ratios(Snapshot(spark, data_dir).campaign).collect()
    assert {row.training_rows for row in actual} == {len(labels)}
    assert {row.feature: row.odds_ratio for row in actual} == pytest.approx(
        dict(zip(training_pdf, np.exp(weights))), rel=1e-9
    )


def test_odds_ratios_are_null_for_single_class_labels(spark, odd_dir):
    actual = compute_deposit_odds_ratios(
        Snapshot(spark, odd_dir).campaign.where("subscribed_deposit")
    ).collect()
    assert [row.odds_ratio for row in actual] == [None] * 9


def test_segments_are_compact_and_converged(spark, medium_dir):
    segments_pdf = to_pandas(customer_segments(spark, medium_dir))
    points = segments_pdf[FEATURES] / segments_pdf[FEATURES].std()
    centroids = points.groupby(segments_pdf.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(segments_pdf)), segments_pdf.segment].sum()
        <= 0.55 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


def test_four_distinct_points_produce_four_segments(spark):
    points = [(1.0, 0.0, 5.0)] * 300 + [
        (1.0, 1e-6, 5.0),
        (1.0, 2e-6, 5.0),
        (1.0, 900.0, 5.0),
    ]
    segmented_df = with_segments(
        make_df(spark, ", ".join(f"{name} double" for name in FEATURES), points)
    )
    assert sorted(row.segment for row in segmented_df.distinct().collect()) == [
        0,
        1,
        2,
        3,
    ]


def test_balance_estimates_beat_median_baseline_without_target_leakage(
    spark, medium_dir
):
    snapshot = Snapshot(spark, medium_dir)
    estimates_pdf = to_pandas(
        estimate_balances(snapshot.customers, snapshot.transactions)
    ).set_index("customer_id")
    assert (
        len(estimates_pdf) == snapshot.customers.count()
        and estimates_pdf.estimated_balance.between(0.01, 1e16).all()
    )
    assert estimates_pdf.needs_estimate.equals(estimates_pdf.known_balance.isna())

    known_pdf = estimates_pdf[estimates_pdf.known_balance.astype(float) > 0]
    log_balances = np.log(known_pdf.known_balance.astype(float))
    assert (np.log(known_pdf.estimated_balance) - log_balances).abs().mean() <= 0.9 * (
        log_balances - log_balances.median()
    ).abs().mean()

    is_target_customer = col("customer_id") == known_pdf.index[0]
    perturbed_df = snapshot.customers.withColumn(
        "account_balance",
        when(is_target_customer, 9e15).otherwise(col("account_balance")),
    )
    estimate = (
        estimate_balances(perturbed_df, snapshot.transactions)
        .where(is_target_customer)
        .first()
        .estimated_balance
    )
    assert estimate == pytest.approx(known_pdf.estimated_balance.iloc[0])


def test_forecasts_beat_recent_mean_baseline_without_lookahead(spark, data_root):
    snapshot = Snapshot(spark, data_root / "sf0.1")
    forecast_df = forecast_locations(
        snapshot.customers, snapshot.transactions, CUTOFF_DATE
    )
    forecast_pdf = to_pandas(forecast_df)
    assert ((forecast_pdf.forecast - forecast_pdf.actual) ** 2).sum() <= 0.95 * (
        (forecast_pdf.baseline - forecast_pdf.actual) ** 2
    ).sum()
    history_df = snapshot.transactions.where(col("transaction_date") < CUTOFF_DATE)
    assert_same_rows(
        forecast_locations(snapshot.customers, history_df, CUTOFF_DATE).drop("actual"),
        forecast_df.drop("actual"),
    )


def test_forecast_actuals_and_baselines_match_sql_spec(spark, odd_dir):
    snapshot = Snapshot(spark, odd_dir)
    forecast_df = forecast_locations(
        snapshot.customers, snapshot.transactions, CUTOFF_DATE
    )
    assert_same_rows(
        forecast_df.drop("forecast"),
        run_sql(odd_dir, load_sql_spec("forecast_actuals")),
    )
    assert to_pandas(forecast_df).forecast.between(0, 1e9).all()


def test_injected_anomalies_rank_first_in_review_queue(either_spark):
    rng = random.Random(6)
    typical_amounts = {f"C{n}": rng.lognormvariate(5, 1) for n in range(100)}
    customers = [(key, 50 * amount) for key, amount in typical_amounts.items()]
    transactions = [
        (
            f"T{key}-{n}",
            key,
            date(2024, 1, 1) + timedelta(rng.randrange(180)),
            f"{rng.randint(9, 20):02}:{rng.randrange(60):02}:00",
            amount * rng.lognormvariate(0, 0.3),
        )
        for key, amount in typical_amounts.items()
        for n in range(1500 if key == "C0" else 30)
    ]
    day = date(2024, 3, 3)
    anomalies = [
        ("huge", "C1", day, "12:00:00", 400 * typical_amounts["C1"]),
        ("at night", "C2", day, "03:30:00", 6 * typical_amounts["C2"]),
        ("in a burst", "C3", day, "15:00:01", 6 * typical_amounts["C3"]),
    ]
    extra_rows = [
        ("before the burst", "C3", day, "15:00:00", typical_amounts["C3"]),
        ("blank", None, None, "noon", float("nan")),
    ]
    schema = StructType(TRANSACTIONS.schema.fields[:5]).toDDL()
    ranked_df = rank_anomalies(
        make_df(either_spark, "customer_id string, account_balance double", customers),
        make_df(either_spark, schema, transactions + anomalies + extra_rows),
    )
    queue = to_pandas(ranked_df).sort_values("review_rank").set_index("transaction_id")
    assert (
        list(queue.review_rank) == list(range(1, len(transactions) + 6))
        and queue.anomaly_score.is_monotonic_decreasing
    )
    assert set(queue.index[:3]) == {"huge", "at night", "in a burst"}
    assert (
        queue.main_reason["at night"],
        queue.main_reason["in a burst"],
        queue.anomaly_score["blank"],
    ) == ("time", "pace", 0)
