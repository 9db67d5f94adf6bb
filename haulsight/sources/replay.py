"""Split a recorded feed into successive loads, to backfill an incremental job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.sources.files import SharedPath

DEFAULT_LOADS = 2


def split_into_loads(
    feed: DataFrame, root: str, num_loads: int = DEFAULT_LOADS
) -> list[str]:
    """Split `feed`, in stored order, into `num_loads` folders under `root`.

    Skips the write if a previous split completed. Returns the folder paths.
    """
    spark = feed.sparkSession
    folders = [f"{root}/load={load_id}" for load_id in range(num_loads)]
    success_marker = SharedPath(spark, f"{root}/_cut")
    if success_marker.exists():
        return folders
    indexed = feed.withColumn("_arrival", F.monotonically_increasing_id())
    quantiles = ", ".join(f"{load_id / num_loads}d" for load_id in range(num_loads))
    bounds = indexed.selectExpr(
        f"percentile_approx(_arrival, array({quantiles}), 100)"
    ).first()[0]
    load_sql = " + ".join(
        ["0", *(f"int(_arrival > {bound})" for bound in (bounds or [])[1:])]
    )
    writer = indexed.selectExpr(*feed.columns, f"{load_sql} as load").write.partitionBy(
        "load"
    )
    writer.option("partitionOverwriteMode", "static").parquet(root, mode="overwrite")
    for folder in folders:
        if not SharedPath(spark, folder).exists():
            feed.limit(0).write.parquet(folder)
    success_marker.create()
    return folders


def deliver_load(spark: SparkSession, root: str, load_id: int, input_dir: str) -> None:
    """Atomically move a `split_into_loads` load to a stream's input folder, unless it is there."""
    SharedPath(spark, input_dir).make_folder()
    if not SharedPath(spark, f"{input_dir}/{load_id}").exists():
        SharedPath(spark, f"{root}/load={load_id}").move_to(f"{input_dir}/{load_id}")
