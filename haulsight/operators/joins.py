"""Skew-resistant equi-joins.

Spark broadcasts a side that it measures to be small and otherwise shuffles both sides by key.
Adaptive query execution then splits some skewed partitions, but not those on the right of a left
join, and none when a side is an aggregate or two joins share a shuffle. The joins here cover
those cases by salting hot keys: each row of a hot key gets one salt, and matching rows on the
other side are replicated across all of its salts. Sampling affects only partitioning, not results.

Results have the left columns in order, then the right columns without the join keys. Null keys
never match.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulsight.operators.skew import (
    HotKeys,
    fits_broadcast,
    find_hot_join_keys,
    find_hot_keys,
    reads_little,
)
from haulsight.schemas import FOREIGN_KEYS, IDS_PER_RUN
from haulsight.session import materialise, shuffle_partitions

MAX_ID_RANGES = 32
MAX_ID_RUNS = 1 << 16
REFERENCE_COLUMNS = {column for _, column, _ in FOREIGN_KEYS}


def unsalted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: str = "true",
) -> DataFrame:
    """Join on `keys` without salting. `condition` is an additional SQL join predicate."""
    aliases = {key: f"_right_{key}" for key in keys}
    on_sql = " and ".join(f"{key} = {alias}" for key, alias in aliases.items())
    joined = left.join(
        right.withColumnsRenamed(aliases), F.expr(f"{on_sql} and ({condition})"), how
    )
    return joined.drop(*aliases.values())


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    *,
    keys_like: DataFrame | None = None,
    condition: str = "true",
) -> DataFrame:
    """Left or inner join to a `lookup` table with a small, bounded number of rows per key.

    Hot values of the first join key are detected by sampling `rows`, or `keys_like` if given: an
    upstream table of `rows` that is cheaper to sample.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    source = rows if keys_like is None else keys_like
    hot_keys = (
        {}
        if reads_little(source) or fits_broadcast(lookup)
        else find_hot_keys(source, keys[0])
    )
    if hot_keys:
        rows = _with_salt(rows, keys[0], spread=hot_keys, copy={})
        lookup = _with_salt(lookup, keys[0], spread={}, copy=hot_keys)
        keys = [*keys, "_salt"]
    return unsalted_join(rows, lookup, keys, how, condition).drop("_salt")


@contextmanager
def repeated_lookups(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that inner joins materialised `rows` to a lookup table.

    The rows are salted, shuffled and sorted once and persisted on executor disks until the context
    exits. Partitions lost with an executor are recomputed from the materialised table.
    """
    if reads_little(rows):
        yield lambda lookup: unsalted_join(rows, lookup, [key], "inner")
        return
    hot_keys = find_hot_keys(rows, key)
    keys = [key, "_salt"]
    num_partitions = shuffle_partitions(rows.sparkSession)
    salted = _with_salt(rows, key, hot_keys, {}).repartition(num_partitions, *keys)
    salted = salted.sortWithinPartitions(*keys).persist(StorageLevel.DISK_ONLY)

    def join(lookup: DataFrame) -> DataFrame:
        return unsalted_join(
            salted, _with_salt(lookup, key, {}, hot_keys), keys, "inner"
        ).drop("_salt")

    try:
        # Spark only knows the partitioning of persisted data once it has been computed.
        salted.count()
        yield join
    finally:
        salted.unpersist()


def skewed_left_join(
    left: DataFrame,
    others: Sequence[DataFrame],
    key: str,
    hot_keys: Sequence[HotKeys] | None = None,
) -> DataFrame:
    """Left join several tables with one shared shuffle, on a `key` that may be skewed in any table.

    Each hot key is spread across salts in the table with most of its rows and replicated in the
    rest. `hot_keys` can be precomputed by calling `find_hot_join_keys` with the same `others` and
    a cheaper proxy for `left`.
    """
    salt_counts = hot_keys or find_hot_join_keys(left, others, key)
    skewed_side = {
        value: max(
            range(len(salt_counts)), key=lambda side: salt_counts[side].get(value, 0)
        )
        for value in set().union(*salt_counts)
    }
    if not skewed_side:
        for other in others:
            left = unsalted_join(left, other, [key], "left")
        return left

    def salt_side(side: int, rows: DataFrame) -> DataFrame:
        spread = {
            value: salt_counts[s][value]
            for value, s in skewed_side.items()
            if s == side
        }
        copy = {
            value: salt_counts[s][value]
            for value, s in skewed_side.items()
            if s != side
        }
        return _with_salt(rows, key, spread, copy)

    rows = salt_side(0, left)
    for side, other in enumerate(others, start=1):
        right = salt_side(side, other).selectExpr("*", "true as _matched")
        # Keys spread on this side are known to exist in it, so unmatched replicas can be dropped.
        known_match = _null_safe_isin(
            key, [value for value, s in skewed_side.items() if s == side]
        )
        rows = unsalted_join(rows, right, [key, "_salt"], "left")
        rows = rows.filter(F.isnotnull("_matched") | ~known_match).drop("_matched")
    return rows.drop("_salt")


def flag_matches(
    rows: DataFrame,
    other: DataFrame,
    key: str,
    flag: str,
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean `flag` column for whether the key exists in `other`, without join fan-out."""
    keys_df = other.select(key).distinct().selectExpr(key, f"true as {flag}")
    return lookup_join(rows, keys_df, key, keys_like=keys_like).withColumn(
        flag, F.isnotnull(flag)
    )


def semi_join(
    rows: DataFrame, other: DataFrame, key: str, *, keys_like: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose key exists in `other`."""
    keys_df = other.select(key)
    if fits_broadcast(keys_df):
        return unsalted_join(rows, F.broadcast(keys_df), [key], "left_semi")
    return lookup_join(rows, keys_df.distinct(), key, "inner", keys_like=keys_like)


def pruned_semi_join(table: DataFrame, small_df: DataFrame, key: str) -> DataFrame:
    """Semi join a large stored table to a materialised `small_df`, such as a micro-batch.

    The table is also filtered on the id ranges of `small_df`, so the scan skips row groups outside
    them. If the table is large, the result is materialised to make it cheap to reuse.
    """
    if reads_little(table):
        return semi_join(table, small_df, key)
    if dict(small_df.dtypes)[key] == "bigint":
        filters = (
            f"{key} >= {low} and {key} <= {high}"
            for low, high in _id_ranges(small_df, key)
        )
        table = table.filter(" or ".join(filters) or "false")
    return materialise(semi_join(table, small_df, key))


def anti_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is null or does not exist in `other`."""
    keys_df = other.select(key)
    if fits_broadcast(keys_df):
        return unsalted_join(rows, F.broadcast(keys_df), [key], "left_anti")
    return (
        flag_matches(rows, keys_df, key, "_known").filter("not _known").drop("_known")
    )


def _id_ranges(df: DataFrame, key: str) -> list[tuple[int, int]]:
    """Return up to `MAX_ID_RANGES` inclusive ranges covering all ids, split at the widest gaps."""
    run_length = IDS_PER_RUN
    ids = df.filter(f"{key} is not null")
    while True:
        runs = ids.groupBy(F.expr(f"{key} div {run_length} as run")).agg(
            F.min(key), F.max(key)
        )
        if len(bounds := sorted(runs.drop("run").take(MAX_ID_RUNS + 1))) <= MAX_ID_RUNS:
            break
        run_length <<= 10
    indices_by_gap = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    split_points = (
        [0, *sorted(indices_by_gap[: MAX_ID_RANGES - 1]), len(bounds)] if bounds else []
    )
    return [
        (bounds[start][0], bounds[end - 1][1]) for start, end in pairwise(split_points)
    ]


def _null_safe_isin(key: str, values: Collection) -> Column:
    in_values = F.col(key).isin([value for value in values if value is not None])
    return F.when(F.isnull(key), None in values).otherwise(in_values)


def _salt_count(key: str, hot_keys: HotKeys) -> Column:
    """Return the number of salts for each row's key, which is 1 unless the key is hot."""
    cases = [
        F.when(
            _null_safe_isin(key, [value for value in hot_keys if hot_keys[value] == n]),
            n,
        )
        for n in set(hot_keys.values())
    ]
    return F.coalesce(*cases, F.lit(1))


def _with_salt(rows: DataFrame, key: str, spread: HotKeys, copy: HotKeys) -> DataFrame:
    """Add `_salt`: rows of `spread` keys get one salt; rows of `copy` keys are replicated to all.

    The salt is a hash of the row's foreign keys and input partition id. This distributes even exact
    duplicates and, unlike a random salt, is deterministic across task retries.
    """
    foreign_keys = [column for column in rows.columns if column in REFERENCE_COLUMNS]
    row_hash = F.xxhash64(F.spark_partition_id(), *foreign_keys) if spread else F.lit(0)
    salted = rows.withColumn(
        "_salt", F.pmod(row_hash, _salt_count(key, spread)).cast("int")
    )
    copies = _salt_count(
        key, {value: n for value, n in copy.items() if value is not None}
    )
    # Explode even without replication: Spark would optimise a constant out of the join keys.
    return salted.withColumn(
        "_salt", F.explode(F.sequence("_salt", F.col("_salt") + copies - 1))
    )
