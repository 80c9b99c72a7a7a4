"""Out-of-fold predictions: each row is scored by a model that was not trained on it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from tallyhouse.operators.audit import union_by_name
from tallyhouse.parallel import run_concurrently


def fit_fold_models(
    examples_df: DataFrame, estimator: Estimator, num_folds: int
) -> list[Model | None]:
    """Fit one model per ``fold`` on the ``features`` and non-null ``label`` of all other folds.

    A fold's model is None if the other folds have no labelled rows.
    """
    labelled_df = (
        examples_df.filter(isnotnull("label"))
        .select("fold", "features", "label")
        .persist()
    )
    try:
        labelled_folds = {
            row.fold for row in labelled_df.select("fold").distinct().collect()
        }

        def fit_fold(fold: int) -> Model | None:
            return (
                estimator.copy().fit(labelled_df.filter(col("fold") != fold))
                if labelled_folds - {fold}
                else None
            )

        return run_concurrently(examples_df.sparkSession, fit_fold, range(num_folds))
    finally:
        labelled_df.unpersist()


def predict_out_of_fold(
    examples_df: DataFrame,
    models: list[Model | None],
    output_fn: Callable[[], Column],
    output_col: str,
    default: float,
) -> DataFrame:
    """Add ``output_col`` by evaluating ``output_fn`` on each fold's predictions, or ``default`` if it has no model."""

    def predict_fold(fold: int, model: Model | None) -> DataFrame:
        holdout_df = examples_df.filter(col("fold") == fold)
        if model is None:
            return holdout_df.withColumn(output_col, lit(default))
        return model.transform(holdout_df).select(
            *examples_df.columns, output_fn().alias(output_col)
        )

    return union_by_name(predict_fold(fold, model) for fold, model in enumerate(models))
