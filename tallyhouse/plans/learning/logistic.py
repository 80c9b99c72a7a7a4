"""L2-regularised logistic regression for small feature sets, solved to full precision with Newton's method."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, expr, lit, zip_with

from tallyhouse.functions.numbers import double_array

MAX_ITERATIONS = 100
TOLERANCE = 1e-7


def fit_logistic(
    examples_df: DataFrame, feature_cols: Sequence[str], l2_penalty: float
) -> np.ndarray:
    """Return the intercept and weights minimising mean log loss plus ``l2_penalty`` times the squared weights.

    Each example has a ``label`` of 0 or 1 (both classes must be present) and a ``count`` frequency weight.
    MLlib's optimiser takes dozens of passes and stops at about six digits of precision. Newton's method takes
    fewer than ten: Spark aggregates the gradient and Hessian, and the driver solves the small linear system.
    """
    num_weights = 1 + len(feature_cols)
    ridge = np.diag([0.0] + [2 * l2_penalty] * len(feature_cols))

    weights = np.zeros(num_weights)
    step = np.zeros(num_weights)
    prev_loss = np.inf
    for _ in range(MAX_ITERATIONS):
        loss, gradient, hessian = _compute_loss_and_derivatives(
            examples_df, ["1.0D", *feature_cols], weights
        )
        penalised_loss = loss + weights @ ridge @ weights / 2
        if penalised_loss > prev_loss + 1e-12:
            # The previous step increased the loss, so backtrack by halving it.
            step /= 2
            weights += step
            continue
        step = np.linalg.solve(hessian + ridge, gradient + ridge @ weights)
        prev_loss = penalised_loss
        weights -= step
        if np.abs(step).max() < TOLERANCE:
            return weights
    raise ArithmeticError(
        f"the logistic model did not settle in {MAX_ITERATIONS} passes"
    )


def _compute_loss_and_derivatives(
    examples_df: DataFrame, terms: Sequence[str], weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the mean loss, its gradient and its Hessian in a single pass.

    Passing the weights as an array keeps them out of Spark's generated code, so it is compiled only once.
    """
    products = zip_with(
        expr(f"array({', '.join(terms)})"),
        double_array(weights),
        lambda x, weight: x * weight,
    )
    scored_df = examples_df.withColumn(
        "margin", aggregate(products, lit(0.0), lambda acc, x: acc + x)
    )
    upper_indices = np.triu_indices(len(terms))
    summands = [
        "1.0D",
        "(greatest(margin, 0) - label * margin + log1p(exp(-abs(margin))))",
        *[f"(chance - label) * {term}" for term in terms],
        *[
            f"chance * (1 - chance) * {terms[i]} * {terms[j]}"
            for i, j in zip(*upper_indices)
        ],
    ]
    sums_sql = ", ".join(f"sum(count * {summand})" for summand in summands)
    totals = np.array(
        scored_df.selectExpr("*", "1 / (1 + exp(-margin)) AS chance")
        .selectExpr(f"array({sums_sql})")
        .first()[0]
    )
    loss, gradient, upper_triangle = np.split(
        totals[1:] / totals[0], [1, 1 + len(terms)]
    )
    hessian = np.zeros((len(terms), len(terms)))
    hessian[upper_indices] = hessian.T[upper_indices] = upper_triangle
    return loss[0], gradient, hessian
