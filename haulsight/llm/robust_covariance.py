"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

Estimates are fitted with concentration steps (Rousseeuw and Van Driessen, 1999): select the points
closest to the current estimate and refit on them. Each group is fitted from two initializations,
its medians and its sample covariance, and the result with the smaller determinant is used.

Each step is one aggregation over all points that sums moments by group and narrow distance bin
(`ring`). A group's points are never sorted or collected; only its few hundred bins are.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulsight.llm.batches import counts_to_offsets, matrix_to_list_array
from haulsight.llm.corpus import materialize
from haulsight.operators.joins import lookup_join
from haulsight.operators.reshape import first_per_group

SUPPORT_FRACTION = 0.7
# A smaller support set is padded to this size using the pooled support moments of all groups.
MIN_SUPPORT_POINTS = 50
MAX_STEPS = 20
# Stop iterating when a step reduces the mean log determinant by less than this.
TOLERANCE = 0.01
RINGS_PER_DOUBLING = 16
MAX_RING_INDEX = 20 * RINGS_PER_DOUBLING


def with_robust_distances(
    points: DataFrame, dimensions: int, support: float = SUPPORT_FRACTION
) -> DataFrame:
    """Add the Mahalanobis `distance` of each `vector` under the MCD estimate for its `grp`.

    `points` should be materialized and have no nulls in those columns. Each estimate uses the
    closest `support` fraction of a group's points. Covariances are regularized by adding the
    identity matrix to handle near-constant features, so scale features to make 1 a small change.
    """

    def add_distances(estimates: DataFrame) -> DataFrame:
        params = estimates.select("grp", "start", "centre", "whitening")
        joined = lookup_join(points, params, "grp", "inner")
        return joined.withColumn("distance", _mahalanobis_distance(dimensions)).drop(
            "centre", "whitening"
        )

    estimates, prev_objective = _build_initial_estimates(points, dimensions), math.inf
    for _ in range(MAX_STEPS):
        estimates = _run_concentration_step(
            add_distances(estimates), dimensions, support
        )
        objective = estimates.selectExpr(
            "sum(size * log_determinant) / sum(size)"
        ).first()[0]
        if objective is None or prev_objective - objective < TOLERANCE:
            break
        prev_objective = objective
    best_estimates = first_per_group(estimates, ["grp"], ["log_determinant", "start"])
    return add_distances(materialize(best_estimates)).drop("start")


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the power series of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    log_terms = (
        (shape + k) * math.log(x) - x - math.lgamma(shape + k + 1) for k in range(1000)
    )
    return math.fsum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        is_below = chi_square_cdf(mid, dof) < probability
        low, high = (mid, high) if is_below else (low, mid)
    return high


def _build_initial_estimates(points: DataFrame, dimensions: int) -> DataFrame:
    """Initialize each group: start 0 uses all points (distance 0); start 1 uses the medians."""
    axes = range(dimensions)
    quartiles = (
        f"percentile_approx(vector[{i}], array(0.25, 0.5, 0.75), 100) q{i}"
        for i in axes
    )
    whitening = (
        f"start / hypot(q{i}[2] - q{i}[0], 1)" if i == j else "0d"
        for i in axes
        for j in axes[: i + 1]
    )
    return materialize(
        points.groupBy("grp")
        .agg(*map(F.expr, quartiles))
        .selectExpr("*", "explode(array(0, 1)) as start")
        .select(
            "grp",
            "start",
            F.array(*(F.col(f"q{i}")[1] for i in axes)).alias("centre"),
            F.array(*map(F.expr, whitening)).alias("whitening"),
        )
    )


def _mahalanobis_distance(dimensions: int) -> Column:
    """Build the expression for the Mahalanobis distance of `vector` from `centre`.

    `whitening` is the lower triangle of the inverse of the covariance's Cholesky factor.
    """
    components = (
        " + ".join(
            f"whitening[{i * (i + 1) // 2 + j}] * (vector[{j}] - centre[{j}])"
            for j in range(i + 1)
        )
        for i in range(dimensions)
    )
    return F.sqrt(
        F.expr(" + ".join(f"pow({component}, 2)" for component in components))
    )


def _run_concentration_step(
    points: DataFrame, dimensions: int, support: float
) -> DataFrame:
    """Return each group's `size` and its support's `centre`, `whitening` and `log_determinant`."""
    products = [
        f"vector[{i}] * vector[{j}]" for i, j in zip(*np.tril_indices(dimensions))
    ]
    terms = ["1d", *(f"vector[{i}]" for i in range(dimensions)), *products]
    ring_expr = f"least(floor(log2(1 + distance) * {RINGS_PER_DOUBLING}), {MAX_RING_INDEX}) as ring"
    moments = F.array(*(F.expr(f"sum({term})") for term in terms)).alias("moments")
    rings = materialize(points.groupBy("grp", "start", F.expr(ring_expr)).agg(moments))

    sums = F.array(*(F.sum(F.col("moments")[i]) for i in range(len(terms))))
    ring_totals = rings.filter("start = 1").groupBy("ring").agg(sums).collect()
    pooled_rings = np.array([ring_moments for _, ring_moments in sorted(ring_totals)])
    sorted_moments = F.sort_array(F.collect_list(F.struct("ring", "moments")))[
        "moments"
    ]
    groups = rings.groupBy("grp", "start").agg(F.flatten(sorted_moments).alias("rings"))
    schema = "grp long, start int, size double, centre array<double>, whitening array<double>"
    # Consistency correction: the fraction of variance a normal retains when truncated to `support`.
    cutoff = chi_square_quantile(support, dimensions)
    variance_ratio = chi_square_cdf(cutoff, dimensions + 2) / support
    estimate_fn = partial(
        _estimate_covariance,
        pooled_rings.reshape(-1, len(terms)),
        dimensions,
        support,
        variance_ratio,
    )
    return materialize(
        groups.mapInArrow(estimate_fn, f"{schema}, log_determinant double")
    )


def _compute_support_moments(
    rings: np.ndarray, counts: np.ndarray, support: float
) -> np.ndarray:
    """Sum the moments of each group's closest `support` fraction, prorating the last bin."""
    offsets = counts_to_offsets(counts)[:-1]
    sizes = rings[:, 0]
    start_ranks = np.cumsum(sizes) - sizes
    cutoff_ranks = np.repeat(
        start_ranks[offsets] + support * np.add.reduceat(sizes, offsets), counts
    )
    return np.add.reduceat(
        rings * ((cutoff_ranks - start_ranks) / sizes).clip(0, 1)[:, None], offsets
    )


def _estimate_covariance(
    pooled_rings: np.ndarray,
    dimensions: int,
    support: float,
    narrowing: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows, columns = np.tril_indices(dimensions)
    for batch in batches:
        rings = batch["rings"].flatten().to_numpy().reshape(-1, pooled_rings.shape[1])
        counts = batch["rings"].value_lengths().to_numpy() // rings.shape[1]
        group_moments = _compute_support_moments(rings, counts, support)
        pooled = _compute_support_moments(
            pooled_rings, np.array([len(pooled_rings)]), support
        )
        moments = (
            group_moments
            + np.maximum(MIN_SUPPORT_POINTS - group_moments[:, :1], 0)
            * pooled
            / pooled[0, 0]
        )
        means = moments[:, 1:] / moments[:, :1]
        centres = means[:, :dimensions]
        scatter = np.zeros((len(batch), dimensions, dimensions))
        scatter[:, rows, columns] = (
            means[:, dimensions:] - centres[:, rows] * centres[:, columns]
        )
        factors = np.linalg.cholesky(scatter / narrowing + np.eye(dimensions))
        yield pa.record_batch(
            {
                "grp": batch["grp"],
                "start": batch["start"],
                "size": group_moments[:, 0] / support,
                "centre": matrix_to_list_array(centres),
                "whitening": matrix_to_list_array(
                    np.linalg.inv(factors)[:, rows, columns]
                ),
                "log_determinant": 2
                * np.log(factors.diagonal(axis1=1, axis2=2)).sum(axis=1),
            }
        )
