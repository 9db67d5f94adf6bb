"""Limit the task size of jobs that keep in-memory state for nearly every trip.

Spark sizes tasks by compressed bytes. A trip id takes about five bytes compressed, but over a
hundred in a hash table or as a feature vector, so a default-sized task would hold gigabytes.
"""

from pyspark.sql import SparkSession

from haulsight.schemas import SOURCE_COLUMNS
from haulsight.session import cap_bytes_by_setting, clone_session, shuffle_partitions
from haulsight.sources.files import SharedPath
from haulsight.sources.tables import Sources, read_sources, table_path

# About a million narrow rows.
TASK_BYTES = 8 * 1024 * 1024
TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
TASK_COUNT_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def small_task_session(spark: SparkSession, data_dir: str) -> SparkSession:
    """Clone the session so that larger sources produce more tasks rather than larger ones.

    This applies to its scans and to every downstream shuffle and materialised step.
    Use `materialise(df, spark)` to bring a result back to the caller's session.
    """
    paths = (
        SharedPath(spark, table_path(spark, data_dir, source))
        for source in SOURCE_COLUMNS
    )
    source_bytes = sum(path.total_size() for path in paths if path.exists())
    num_tasks = max(shuffle_partitions(spark), source_bytes // TASK_BYTES)
    sizes = {
        key: str(cap_bytes_by_setting(spark, key, TASK_BYTES))
        for key in TASK_SIZE_SETTINGS
    }
    return clone_session(
        spark, sizes | dict.fromkeys(TASK_COUNT_SETTINGS, str(num_tasks))
    )


def read_in_small_tasks(spark: SparkSession, data_dir: str) -> Sources:
    """Read the five sources of a data folder in a `small_task_session`."""
    return read_sources(small_task_session(spark, data_dir), data_dir)
