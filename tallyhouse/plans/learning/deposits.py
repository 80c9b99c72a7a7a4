"""Term deposit subscription models: propensity scores to prioritise calls, and an explanatory driver model."""

from __future__ import annotations

import math
import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    isnotnull,
    lit,
    log1p,
    pmod,
    struct,
    when,
)

from tallyhouse.functions import read_dollars
from tallyhouse.functions.numbers import INTEGER_PART_PATTERN
from tallyhouse.model.snapshot import Snapshot
from tallyhouse.parallel import run_concurrently
from tallyhouse.plans.learning.cross_fit import fit_fold_models, predict_out_of_fold
from tallyhouse.plans.learning.logistic import fit_logistic
from tallyhouse.sources.scratch import materialize, get_output_dir
from tallyhouse.sources.store import TableStore

NUM_FOLDS = 5
MODELS_MARKER = "propensity_models"

# Only features available before a call. Call duration is excluded because it would leak the target.
_BALANCE_DOLLARS_SQL = f"try_cast(regexp_extract(replace(balance, '$'), r'{INTEGER_PART_PATTERN}', 1) AS INT)"
PROPENSITY_FEATURES = {
    "job_code": "lower(trim(job))",
    "contact_code": "lower(trim(contact))",
    "month_code": "lower(trim(contact_month))",
    "outcome_code": "lower(trim(poutcome))",
    "marital_code": "string(marital_id)",
    "education_code": "string(education_id)",
    "age_band": "string(age div 5)",
    "has_defaulted": "credit_default",
    "has_housing_loan": "housing",
    "has_loan": "loan",
    "log_balance": f"log1p(greatest({_BALANCE_DOLLARS_SQL}, 0))",
    "log_calls": "log1p(greatest(campaign, 0))",
    "log_earlier_calls": "log1p(greatest(previous, 0))",
}


def score_deposits(
    campaign_df: DataFrame, store: TableStore, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Write each row's out-of-fold subscription probability and save the fitted models.

    Feature hashing handles null, malformed and unseen values without an extra pass to index the categories.
    The store's ``propensity_models`` marker points to the model directory; each model accepts raw campaign rows.
    """
    feature_sql = ", ".join(
        f"{expression} AS {name}" for name, expression in PROPENSITY_FEATURES.items()
    )
    feature_stages = [
        SQLTransformer(statement=f"SELECT *, {feature_sql} FROM __THIS__"),
        FeatureHasher(
            inputCols=list(PROPENSITY_FEATURES), outputCol="features", numFeatures=2048
        ),
    ]
    examples_df = (
        PipelineModel(feature_stages)
        .transform(campaign_df)
        .select(
            "loan_data_id",
            pmod("loan_data_id", lit(num_folds)).cast("int").alias("fold"),
            "subscribed_deposit",
            col("subscribed_deposit").cast("double").alias("label"),
            "features",
        )
    )
    estimator = LogisticRegression(
        family="binomial", regParam=0.02, maxIter=30, tol=1e-4
    )
    models = fit_fold_models(examples_df, estimator, num_folds)

    model_dir = f"{store.root}/models/{uuid.uuid4().hex}"
    fitted_folds = [fold for fold, model in enumerate(models) if model is not None]
    run_concurrently(
        store.spark,
        lambda fold: PipelineModel([*feature_stages, models[fold]]).save(
            f"{model_dir}/fold-{fold}"
        ),
        fitted_folds,
    )
    scores_df = predict_out_of_fold(
        examples_df,
        models,
        lambda: vector_to_array("probability")[1],
        "score",
        default=0.5,
    )
    store.replace(
        {"deposit_scores": scores_df.drop("label", "features")},
        {MODELS_MARKER: model_dir},
    )
    return store.read("deposit_scores")


def build_driver_features() -> dict[str, Column]:
    def to_indicator(condition: Column) -> Column:
        return when(condition, 1.0).otherwise(0.0)

    return {
        "housing": to_indicator(col("housing")),
        "loan": to_indicator(col("loan")),
        "credit_default": to_indicator(col("credit_default")),
        "mobile": to_indicator(col("contact") == "mobile"),
        "accepted_before": to_indicator(col("poutcome") == "accepted"),
        "senior": to_indicator(col("age") >= 60),
        "log_balance": log1p(greatest(read_dollars("balance"), lit(0))),
        "log_calls": log1p(greatest("campaign", lit(0))),
    }


def compute_deposit_odds_ratios(
    campaign_df: DataFrame, l2_penalty: float = 0.0005
) -> DataFrame:
    """Return each feature's odds ratio from a logistic regression on subscriptions; null unless both classes occur.

    The fit minimises mean log loss plus ``l2_penalty`` times the sum of squared weights, excluding the intercept.
    Identical examples are pre-aggregated into counts, so the optimiser only scans the distinct rows.
    """
    features = build_driver_features()
    labelled_df = campaign_df.filter(isnotnull("subscribed_deposit"))
    counts_df = labelled_df.groupBy(
        col("subscribed_deposit").cast("double").alias("label"),
        *[expr.alias(name) for name, expr in features.items()],
    ).count()
    examples_df = materialize(counts_df)
    rows_per_label = dict(examples_df.groupBy("label").sum("count").collect())
    odds_ratios = [None] * (1 + len(features))
    if len(rows_per_label) == 2:
        odds_ratios = [
            math.exp(weight)
            for weight in fit_logistic(examples_df, list(features), l2_penalty)
        ]

    ratio_structs = [
        struct(
            lit(name).alias("feature"), lit(ratio).cast("double").alias("odds_ratio")
        )
        for name, ratio in zip(["intercept", *features], odds_ratios)
    ]
    training_rows = (
        lit(sum(rows_per_label.values())).cast("long").alias("training_rows")
    )
    return campaign_df.sparkSession.range(0, 1, 1, 1).select(
        inline(array(*ratio_structs)), training_rows
    )


def deposit_propensity_scores(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train term deposit propensity models and score every campaign row to prioritise calls."""
    return score_deposits(
        Snapshot(spark, data_dir).campaign,
        TableStore(spark, get_output_dir(spark, target)),
    )


def deposit_driver_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on deposit subscriptions and return each feature's odds ratio."""
    return compute_deposit_odds_ratios(Snapshot(spark, data_dir).campaign)
