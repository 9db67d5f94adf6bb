"""Ridge logistic regression by Newton's method, for several nested training sets at once.

With a dozen features, Newton's method reaches the exact minimum in about six passes over the
data, where a first-order method needs dozens, and all models in a backtest share each pass.
Each task computes a partial gradient and Hessian per model, which Spark then sums.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MAX_PASSES = 100
# Convergence is quadratic, so a step this small leaves an error near machine precision.
STEP_TOLERANCE = 1e-6


def _derivatives(
    df: DataFrame, coefficients: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum the log loss, gradient and Hessian per model. Input rows are (first model, label, *x)."""
    num_models, dim = coefficients.shape

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_models, 1 + dim + dim * dim))
        for batch in batches:
            matrix = np.column_stack([column.to_numpy() for column in batch.columns])
            for model in range(num_models):
                training_rows = matrix[matrix[:, 0] <= model]
                label = training_rows[:, 1]
                x = training_rows[:, 2:]
                logit = x @ coefficients[model]
                softplus = np.logaddexp(0, logit)
                p = np.exp(logit - softplus)
                hessian = (x.T * (p * (1 - p))) @ x
                loss = np.sum(softplus - label * logit)
                sums[model] += np.r_[loss, (p - label) @ x, hessian.ravel()]
        yield pa.record_batch({"slot": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = df.mapInArrow(reduce_partition, "slot bigint, value double")
    slot_totals = sorted(partial_sums.groupBy("slot").sum("value").collect())
    totals = np.reshape([value for _, value in slot_totals], (num_models, -1))
    return (
        totals[:, 0],
        totals[:, 1 : 1 + dim],
        totals[:, 1 + dim :].reshape(-1, dim, dim),
    )


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    base_rates: Sequence[float],
    first_model: str = "0",
    penalty: float = 1.0,
) -> np.ndarray:
    """Fit one model per entry of `base_rates` and return their intercepts and coefficients.

    Model m is trained on rows where the SQL expression `first_model` is at most m; its base rate is
    their mean label, strictly between 0 and 1. It minimises the summed log loss plus `penalty`
    times half the sum of its squared coefficients, excluding the intercept.
    """
    training_df = df.selectExpr(
        *(
            f"double({sql}) as c{i}"
            for i, sql in enumerate([first_model, label, "1", *features])
        )
    )
    ridge = np.r_[0, np.full(len(features), penalty)]
    weights = np.zeros((len(base_rates), len(ridge)))
    weights[:, 0] = [np.log(rate / (1 - rate)) for rate in base_rates]
    best_loss = np.full(len(weights), np.inf)
    step = np.zeros_like(weights)
    curvature = np.zeros_like(weights)
    for _ in range(MAX_PASSES):
        trial_weights = weights + step
        loss, gradient, hessian = _derivatives(training_df, trial_weights)
        loss += (ridge * trial_weights**2).sum(axis=1) / 2
        # Backtracking: halve and retry any step that overshoots, which outliers can cause.
        accepted = loss <= best_loss * (1 + 1e-12)
        total_grad = (gradient + ridge * trial_weights)[accepted, :, None]
        step /= 2
        step[accepted] = -np.linalg.solve(
            hessian[accepted] + np.diag(ridge), total_grad
        )[:, :, 0]
        weights[accepted], best_loss[accepted] = trial_weights[accepted], loss[accepted]
        # Extreme outliers keep steps tiny far from the minimum, so also require stable curvature.
        curvature, prev_curvature = hessian.diagonal(axis1=1, axis2=2), curvature
        is_stable = accepted.all() and np.allclose(curvature, prev_curvature, rtol=0.1)
        if is_stable and np.abs(step).max() < STEP_TOLERANCE:
            return weights + step
    raise ArithmeticError(
        f"The logistic regression did not converge in {MAX_PASSES} passes"
    )
