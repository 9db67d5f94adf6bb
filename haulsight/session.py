"""Utilities for Spark sessions, shared scratch storage and concurrent job execution."""

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from haulsight.sources.files import SharedPath

Item = TypeVar("Item")
Result = TypeVar("Result")

LOCAL_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.enabled": "false",
}

# Temporary folders registered for cleanup by the innermost `temporary_steps` block.
_temporary_folders: ContextVar[list[str]] = ContextVar("temporary_folders")


def build_session() -> SparkSession:
    """Get or create the CLI session, using the `spark-submit` config or small local defaults."""
    builder = SparkSession.builder.appName("haulsight")
    # `spark-submit` sets this variable for the Python process it launches.
    if "PYSPARK_GATEWAY_PORT" not in os.environ:
        builder = builder.config(map=LOCAL_SETTINGS)
    return SparkSession.getActiveSession() or builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before any adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings` for config keys that the user has not already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Copy the config to a new session, isolating the `settings` overrides from concurrent jobs."""
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def cap_bytes_by_setting(spark: SparkSession, config_key: str, max_bytes: int) -> int:
    """Return the smaller of `max_bytes` and the byte size set for `config_key`, if any."""
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return min(
        max_bytes,
        java_utils.byteStringAsBytes(
            spark.conf.get(config_key, None) or str(max_bytes)
        ),
    )


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh path below `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="haulsight-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/haulsight/{sc.applicationId}/{prefix}-{uuid.uuid4().hex[:12]}"


def temporary_folder(spark: SparkSession, prefix: str) -> str:
    """Return a scratch path that the enclosing `temporary_steps` block, if any, deletes on exit."""
    path = scratch_folder(spark, prefix)
    _temporary_folders.get([]).append(path)
    return path


def materialise(
    rows: DataFrame, spark: SparkSession | None = None, *, path: str | None = None
) -> DataFrame:
    """Write `rows` to shared scratch storage and return a DataFrame that reads the result.

    Unlike caching, this survives executor loss, truncates the lineage and gives the optimizer
    accurate size statistics. The result is bound to `spark`, if provided. Iterative algorithms can
    pass their own `temporary_folder` as `path` to reuse it across iterations.
    """
    spark = spark or rows.sparkSession
    path = path or temporary_folder(spark, "step")
    rows.write.parquet(path, mode="overwrite")
    return spark.read.schema(rows.schema).parquet(path)


def materialise_with_metrics(
    rows: DataFrame, *aggregates: Column, path: str | None = None
) -> tuple:
    """Return the materialised DataFrame, followed by the aggregates observed during the write."""
    observation = Observation()
    metric_columns = (
        aggregate.alias(f"aggregate_{i}") for i, aggregate in enumerate(aggregates)
    )
    materialised_df = materialise(rows.observe(observation, *metric_columns), path=path)
    metrics = observation.get
    return materialised_df, *(metrics[f"aggregate_{i}"] for i in range(len(aggregates)))


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Delete the temporary folders created inside the block when it exits.

    Intended for jobs that write out their results, especially streaming jobs, which would otherwise
    fill up scratch storage. DataFrames materialised in the block cannot be read after it exits.
    """
    folders: list[str] = []
    token = _temporary_folders.set(folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in folders:
            SharedPath(spark, folder).remove()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on a small number of items concurrently, so large jobs don't block small ones."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]
