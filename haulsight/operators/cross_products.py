"""Pairwise sums of centred cross products, for correlation matrices and least squares.

Thirteen columns need more aggregates than Spark's codegen supports, so each task reduces its rows
with a few matrix products instead. Batches and tasks are merged by their counts, means and
co-moments (Chan, Golub and LeVeque, 1979), which is numerically stable for values far from zero.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulsight.sources.tables import create_local_dataframe

MOMENT_COLUMNS = ("n", "mean_a", "mean_b", "ab", "aa", "bb")
# Recompute a pair separately if centring cancels all but this fraction of its sum of squares.
CANCELLATION_THRESHOLD = 1e-3


def _reduce_partitions(df: DataFrame) -> DataFrame:
    """Compute `MOMENT_COLUMNS` per partition and column `pair`, where both values are finite."""
    num_columns = len(df.columns)

    class Moments(NamedTuple):
        """Pairwise moments: entry [i, j] describes column i over rows where i and j are finite."""

        n: np.ndarray
        mean: np.ndarray
        products: np.ndarray
        squares: np.ndarray

    def compute_moments(batch: pa.RecordBatch) -> Moments:
        x = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        finite = np.isfinite(x)
        origin = np.take_along_axis(
            np.where(finite, x, 0), finite.argmax(axis=1)[:, None], axis=1
        )
        shifted = np.where(finite, x - origin, 0)
        mask = finite.astype(float)
        n = mask @ mask.T
        sums = shifted @ mask.T
        raw_squares = shifted**2 @ mask.T
        mean = sums / np.maximum(n, 1)
        products = shifted @ shifted.T - sums * mean.T
        squares = raw_squares - sums * mean
        mean += origin
        for i, j in np.argwhere(squares < CANCELLATION_THRESHOLD * raw_squares):
            pair = x[[i, j]][:, finite[i] & finite[j]]
            a, b = pair - pair[:, :1]
            mean[i, j], squares[i, j] = pair[0, 0] + a.mean(), a.var() * len(a)
            products[i, j] = products[j, i] = (a - a.mean()) @ (b - b.mean())
        return Moments(n, np.where(n > 0, mean, 0), products, squares)

    def merge_moments(left: Moments, right: Moments) -> Moments:
        weight = right.n / np.maximum(left.n + right.n, 1)
        delta = right.mean - left.mean
        return Moments(
            left.n + right.n,
            left.mean + weight * delta,
            left.products + right.products + left.n * weight * delta * delta.T,
            left.squares + right.squares + left.n * weight * delta * delta,
        )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial = Moments(*np.zeros((4, num_columns, num_columns)))
        n, mean, products, squares = reduce(
            merge_moments, map(compute_moments, batches), initial
        )
        stats = (n, mean, mean.T, (products + products.T) / 2, squares, squares.T)
        yield pa.record_batch(
            [np.arange(n.size), *map(np.ravel, stats)], ["pair", *MOMENT_COLUMNS]
        )

    schema = ", ".join(["pair bigint", *(f"{name} double" for name in MOMENT_COLUMNS)])
    return df.mapInArrow(reduce_partition, schema)


def pairwise_scatter(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the scatter of each ordered column pair over rows where both values are finite.

    Returns `column_a`, `column_b`, `pair_rows`, and the sums of centred products `ab`, `aa`, `bb`;
    the last two are exactly 0 for a constant column.
    """
    window = "over (partition by pair)"
    centred = (
        f"lead_{x} - sum(n * lead_{x}) {window} / sum(n) {window} as {x}" for x in "ab"
    )
    pair_stats = (
        _reduce_partitions(
            df.selectExpr(*(f"double({name}) as {name}" for name in columns))
        )
        .filter("n > 0")
        .selectExpr(
            "*", *(f"mean_{x} - min(mean_{x}) {window} as lead_{x}" for x in "ab")
        )
        .selectExpr("*", *centred)
        .groupBy("pair")
        .agg(
            F.expr("sum(bigint(n)) as pair_rows"),
            *(
                F.expr(f"sum({x}{y} + n * ({x} * {y})) as {x}{y}")
                for x, y in ("ab", "aa", "bb")
            ),
        )
    )
    pair_names = create_local_dataframe(
        df.sparkSession,
        [
            (pair, *names)
            for pair, names in enumerate((a, b) for a in columns for b in columns)
        ],
        "pair bigint, column_a string, column_b string",
    )
    return (
        pair_names.join(pair_stats, "pair", "left").drop("pair").fillna(0, "pair_rows")
    )
