"""Estimate the uncertainty of the factor ranking with a single-pass bootstrap.

Rows are hashed into a fixed number of buckets, each of which is reduced to sufficient statistics.
Because the buckets are independent samples, resampling buckets with replacement gives the same
variance as resampling rows, and thousands of resamples need only that small table of sums.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.analytics.ranking import TOP_FACTORS
from haulsight.functions.numeric import finite_sql
from haulsight.functions.scores import RISK_COLUMNS
from haulsight.plans.analytical import read_analytical
from haulsight.session import shuffle_partitions
from haulsight.sources.tables import create_local_dataframe

NUM_BUCKETS = 1024
NUM_RESAMPLES = 2000
SCORE_COLUMNS = sorted(RISK_COLUMNS)
# Terms summed per bucket and score, where x is the centred score and y is `had_incident`.
MOMENT_TERMS = ("1", "y", "x", "x * y", "x * x")
# Maximum number of copies of a row that a task explodes in one batch (`run`).
COPIES_PER_RUN = 1 << 16


def _compute_bucket_moments(batches: DataFrame) -> pd.DataFrame:
    """Explode each batch (`run`) of row copies and compute score moments by bucket and outcome.

    Each copy is bucketed by a hash of its row values and copy index, so duplicates are assigned
    independently and the result does not depend on row order or partitioning.
    """
    # xxhash64 skips nulls, so follow each value with a null indicator.
    hash_args = ", ".join(
        f"{column}, {column} is null" for column in ("trip_id", "y", *SCORE_COLUMNS)
    )
    copy_indices = f"sequence(run * {COPIES_PER_RUN}, least(count, (run + 1) * {COPIES_PER_RUN}) - 1)"
    scores = f"array({', '.join(map(finite_sql, SCORE_COLUMNS))})"
    moments = (
        "count(*) n",
        "avg(x) centre",
        "var_pop(x) variance",
        "min(x) low",
        "max(x) high",
    )
    return (
        batches.selectExpr("*", f"explode({copy_indices}) as copy")
        .selectExpr("*", f"pmod(xxhash64({hash_args}, copy), {NUM_BUCKETS}) as bucket")
        .selectExpr("bucket", "y", "count", f"posexplode({scores}) as (slot, x)")
        .where("x is not null")
        .groupBy("bucket", "slot", "y")
        .agg(*map(F.expr, moments), F.expr("max(count) as most_copies"))
        .toArrow()
        .to_pandas()
    )


def _compute_bucket_sums(df: DataFrame) -> np.ndarray:
    """Sum `MOMENT_TERMS` by bucket and score. Sums for constant scores are left at zero."""
    # Including trip_id in the grouping keys reuses the partitioning from the last join.
    row_counts = df.groupBy(
        "trip_id", F.col("had_incident").alias("y"), *SCORE_COLUMNS
    ).count()
    moments = _compute_bucket_moments(row_counts.selectExpr("*", "0L as run"))
    if (moments.most_copies > COPIES_PER_RUN).any():
        batches_sql = f"explode(sequence(1, (count - 1) div {COPIES_PER_RUN})) as run"
        extra_batches = row_counts.where(f"count > {COPIES_PER_RUN}").selectExpr(
            "*", batches_sql
        )
        num_partitions = shuffle_partitions(df.sparkSession)
        moments = pd.concat(
            [
                moments,
                _compute_bucket_moments(extra_batches.repartition(num_partitions)),
            ],
            ignore_index=True,
        )
    by_score = moments.groupby("slot")
    moments = moments[by_score.low.transform("min") < by_score.high.transform("max")]
    n, y = moments.n, moments.y
    x = moments.centre - moments.groupby("slot").centre.transform("median")
    sums = np.zeros((NUM_BUCKETS, len(SCORE_COLUMNS), len(MOMENT_TERMS)))
    terms = np.column_stack(
        [n, n * y, n * x, n * x * y, n * (x * x + moments.variance)]
    )
    np.add.at(sums, (moments.bucket, moments.slot), terms)
    return sums


def _compute_correlations(sums: np.ndarray) -> np.ndarray:
    n, y, x, xy, xx = np.moveaxis(sums, -1, 0)
    x_scaled_var = n * xx - x * x
    y_scaled_var = y * (n - y)
    is_defined = (x_scaled_var > 1e-12 * n * xx) & (y_scaled_var > 1e-12 * n * y)
    return (n * xy - x * y) / np.sqrt(
        np.where(is_defined, x_scaled_var * y_scaled_var, np.nan)
    )


def bootstrap_correlations(
    df: DataFrame, num_resamples: int = NUM_RESAMPLES, seed: int = 0
) -> DataFrame:
    """Estimate each score's incident correlation, 95% confidence interval and top-3 probability."""
    sums = _compute_bucket_sums(df)
    weights = np.random.default_rng(seed).multinomial(
        NUM_BUCKETS, [1 / NUM_BUCKETS] * NUM_BUCKETS, num_resamples
    )
    resampled = _compute_correlations(np.tensordot(weights.astype(float), sums, axes=1))
    ranks = np.argsort(-np.abs(resampled).round(12), axis=1, kind="stable").argsort(
        axis=1
    )
    top_share = ((ranks < TOP_FACTORS) & ~np.isnan(resampled)).mean(axis=0)
    results = []
    for score_index, correlation in enumerate(_compute_correlations(sums.sum(axis=0))):
        stats = [None] * 4
        if not np.isnan(correlation):
            interval = np.nanpercentile(resampled[:, score_index], [2.5, 97.5])
            stats = np.round(
                [correlation, *interval, top_share[score_index]], 12
            ).tolist()
        results.append((SCORE_COLUMNS[score_index], *stats))
    return create_local_dataframe(
        df.sparkSession,
        results,
        "risk_column string, correlation double, lower double, upper double, top_3_share double",
    )


def factor_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each factor's correlation confidence interval and probability of a top-3 rank."""
    return bootstrap_correlations(read_analytical(spark, data_dir))
