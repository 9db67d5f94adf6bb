"""Crash-safe partial updates to stored tables and the running totals derived from them."""

import json
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulsight.schemas import IDS_PER_RUN
from haulsight.sources.files import SharedPath
from haulsight.sources.tables import create_local_dataframe
from haulsight.sources.warehouse import Warehouse, folder_name, folder_writer


class RevisableTable:
    """A partitioned table whose partitions are rewritten through a staging folder.

    Spark replaces partitions one by one, so a crash partway could lose a partition or duplicate a
    row that moved between two. New rows are therefore staged first, and the next access completes
    any commit that was staged but not marked done. Concurrent writers are not supported.
    """

    def __init__(self, warehouse: Warehouse, name: str, partition_by: Sequence[str]):
        self.warehouse = warehouse
        self.name = name
        self.path = warehouse.path(name)
        self.partition_by = partition_by
        self.folder = folder_name(partition_by)

    def exists(self) -> bool:
        return self.warehouse.has(self.name)

    def create_if_missing(self, df: DataFrame) -> None:
        if not self.exists():
            self.warehouse.replace(self.name, df, self.partition_by)

    def read(self, folders: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given partition folders without listing files in the rest."""
        existing = self.folders()
        if folders is None:
            return self.warehouse.read(self.name)
        spark = self.warehouse.spark
        schema = self.warehouse.schema(self.name)
        paths = [
            f"{self.path}/{folder}" for folder in sorted(existing.intersection(folders))
        ]
        if not paths:
            return create_local_dataframe(spark, [], schema.toDDL())
        return spark.read.schema(schema).option("basePath", self.path).parquet(*paths)

    def folders_of(self, df: DataFrame) -> set[str]:
        """Return the partition folders, such as `year=2024/month=03`, for the rows in `df`."""
        return {folder for (folder,) in df.select(self.folder).distinct().collect()}

    def folders(self) -> set[str]:
        """List the table's partition folders on the file system."""
        self.revision()
        return self._folders_below(self.path)

    def file_sizes(self, folder: str) -> list[int]:
        """Return the size in bytes of each data file in a partition folder."""
        return SharedPath(
            self.warehouse.spark, f"{self.path}/{folder}/*.parquet"
        ).sizes()

    def revision(self) -> int:
        """Return the number of commits to the table, after completing any interrupted one."""
        return self._last_plan()["revision"]

    def rewrite(
        self, df: DataFrame, folders: Collection[str], balanced: bool = False
    ) -> None:
        """Overwrite the partitions present in `df`, and truncate any others in `folders`."""
        if not self.exists():
            self.create_if_missing(df)
            return
        plan = self._stage_rows(df, balanced)
        staged = self._folders_below(self._stage(plan["revision"]))
        self._commit(
            plan | {"emptied": sorted(self.folders().intersection(folders) - staged)}
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append `df` atomically. A retry of the last committed `batch_id` is skipped."""
        self.create_if_missing(df.limit(0))
        if batch_id is None or batch_id != self._last_plan()["batch_id"]:
            self._commit(self._stage_rows(df) | {"emptied": None, "batch_id": batch_id})

    def _last_plan(self) -> dict:
        plan_paths = [self._marker(slot, "_plan.json") for slot in (0, 1)]
        plans = [json.loads(path.read_text()) for path in plan_paths if path.exists()]
        if not plans:
            return {"revision": 0, "batch_id": None}
        latest = max(plans, key=lambda plan: plan["revision"])
        if not self._marker(latest["revision"], "_done").exists():
            self._publish(latest["revision"], latest["emptied"])
        return latest

    def _stage_rows(self, df: DataFrame, balanced: bool = False) -> dict:
        """Write `df` to the next revision's staging folder and return its initial commit plan."""
        last_plan = self._last_plan()
        writer = folder_writer(df, self.partition_by, balanced)
        writer.parquet(self._stage(last_plan["revision"] + 1), mode="overwrite")
        return last_plan | {"revision": last_plan["revision"] + 1}

    def _commit(self, plan: dict) -> None:
        """Write the commit plan, publish the staged rows and clean up the staged data."""
        self._marker(plan["revision"], "_plan.json").create(json.dumps(plan))
        self._publish(plan["revision"], plan["emptied"])
        for folder in self._folders_below(staging_dir := self._stage(plan["revision"])):
            SharedPath(self.warehouse.spark, f"{staging_dir}/{folder}").remove()

    def _folders_below(self, root: str) -> set[str]:
        pattern = "/".join(f"{column}=*" for column in self.partition_by)
        paths = SharedPath(self.warehouse.spark, f"{root}/{pattern}").matches()
        return {"/".join(path.split("/")[-len(self.partition_by) :]) for path in paths}

    def _stage(self, revision: int) -> str:
        """Return the staging folder. Two alternate, so staging never overwrites the last plan."""
        return f"{self.path}/_staged/{revision % 2}"

    def _marker(self, revision: int, name: str) -> SharedPath:
        return SharedPath(self.warehouse.spark, f"{self._stage(revision)}/{name}")

    def _publish(self, revision: int, emptied: Sequence[str] | None) -> None:
        """Publish the staged rows: append if `emptied` is None, otherwise overwrite partitions."""
        if emptied is None:
            self._move_files(revision)
        else:
            self._replace_folders(revision, emptied)
        self._marker(revision, "_done").create()

    def _move_files(self, revision: int) -> None:
        spark = self.warehouse.spark
        staging_dir = self._stage(revision)
        for folder in self._folders_below(staging_dir):
            for file in SharedPath(
                spark, f"{staging_dir}/{folder}/*.parquet"
            ).matches():
                SharedPath(spark, file).move_to(
                    f"{self.path}/{folder}/{file.rpartition('/')[2]}"
                )

    def _replace_folders(self, revision: int, emptied: Sequence[str]) -> None:
        reader = self.warehouse.spark.read.schema(self.warehouse.schema(self.name))
        staged_df = reader.parquet(self._stage(revision))
        for folder in emptied:
            empty_df = staged_df.limit(0).drop(*self.partition_by)
            empty_df.write.parquet(f"{self.path}/{folder}", mode="overwrite")
        writer = folder_writer(staged_df, self.partition_by, balanced=True)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )


class RunningTotals:
    """A small aggregate updated in numbered steps, such as micro-batches or revisions.

    Step n reads the output of step n - 1 and writes to a separate location. Retrying a step after
    a crash is therefore idempotent and never applies its delta twice.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, combine: Callable[[DataFrame], DataFrame]
    ):
        self.warehouse = warehouse
        self.name = name
        self.combine = combine

    def after(self, step: int) -> DataFrame:
        """Return the totals after `step`, which must be the latest step or the one before it."""
        return self.warehouse.read(self._table(step))

    def advance(self, step: int, delta: DataFrame) -> DataFrame:
        """Combine `delta` with the previous totals and store the result as `step` (zero-based)."""
        partials = self.after(step - 1).unionByName(delta) if step else delta
        return self.warehouse.replace(self._table(step), self.combine(partials))

    def _table(self, step: int) -> str:
        return f"_totals/{self.name}/{step % 2}"


def sum_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a `combine` function that groups by `keys` and sums every other column."""

    def combine(df: DataFrame) -> DataFrame:
        sums = [
            F.expr(f"sum({name}) as {name}") for name in df.columns if name not in keys
        ]
        return df.groupBy(*keys).agg(*sums)

    return combine


def id_bucket(key: str, num_buckets: int = 1024) -> Column:
    """Return a partition column that assigns ranges of consecutive ids to buckets round-robin.

    Changes mostly affect recent ids, so they touch few buckets, whereas hashing would touch all.
    """
    return F.expr(f"int(pmod({key} div {IDS_PER_RUN}, {num_buckets}))")
