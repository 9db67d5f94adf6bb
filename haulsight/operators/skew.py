"""Size estimation and skew detection for join inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulsight.operators.reshape import grand_total
from haulsight.session import run_concurrently, shuffle_partitions

# Inputs below this size cannot overload a task, so they are not worth sampling.
SMALL_INPUT_BYTES = 16 * 1024 * 1024
MIN_HOT_KEY_ROWS = 200_000
SAMPLE_FRACTION = 0.001
# Salted keys are hash-partitioned, so use many small buckets to even out hash collisions.
SALTS_PER_PARTITION = 16

# Maps each hot key value (possibly null) to its number of salt buckets.
HotKeys = dict[object, int]


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    return int(plan.stats().sizeInBytes()) <= plan.conf().autoBroadcastJoinThreshold()


def reads_little(rows: DataFrame) -> bool:
    """Return whether the total estimated input size of `rows` is below `SMALL_INPUT_BYTES`."""
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(scans.apply(index).stats().sizeInBytes()) for index in range(scans.size())
    )
    return sum(sizes) < SMALL_INPUT_BYTES


def find_hot_keys(rows: DataFrame, key: str) -> HotKeys:
    """Sample `key` to find values with more rows than the average shuffle partition.

    This threshold yields fewer hot keys than partitions. Each gets salt buckets in proportion to
    its row count.
    """
    if reads_little(rows):
        return {}
    counts = rows.select(key).sample(SAMPLE_FRACTION, seed=0).groupBy(key).count()
    rows_per_partition = grand_total(counts, "sum(count)") / shuffle_partitions(
        rows.sparkSession
    )
    hot_keys = counts.filter(f"count > {MIN_HOT_KEY_ROWS * SAMPLE_FRACTION}")
    hot_keys = hot_keys.select(
        key, (F.col("count") / rows_per_partition).alias("filled")
    ).filter("filled > 1")
    return {
        value: round(skew_ratio) * SALTS_PER_PARTITION
        for value, skew_ratio in hot_keys.collect()
    }


def find_hot_join_keys(
    left: DataFrame, others: Sequence[DataFrame], key: str
) -> list[HotKeys]:
    """Find the hot keys of each left join input. Right-side nulls never join and are ignored."""
    sides = [left, *(right.filter(f"{key} is not null") for right in others)]
    if all(map(reads_little, sides)):
        return [{} for _ in sides]
    return run_concurrently(
        left.sparkSession, lambda rows: find_hot_keys(rows, key), sides
    )
