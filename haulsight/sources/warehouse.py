"""Named Parquet tables stored under a single output directory."""

import json
from collections.abc import Callable, Sequence
from copy import copy
from threading import RLock

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulsight.functions.sql_text import quote_identifier
from haulsight.session import scratch_folder
from haulsight.sources.files import SharedPath
from haulsight.sources.tables import SCHEMA_FILE

# The catalog cannot replace a Parquet table atomically, so catalog updates need a lock.
_catalog_lock = RLock()
# Tables without an output directory are registered here to avoid name clashes with real tables.
SCRATCH_DATABASE = "haulsight_scratch"


class MissingTableError(LookupError):
    """Raised when a job needs a table that no upstream job has committed."""


def _folder_value(column: str) -> str:
    """Return SQL for a partition value. Months are zero-padded to sort in calendar order."""
    return "lpad(string(month), 2, '0')" if column == "month" else f"string({column})"


def with_folder_values(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Convert the partition columns to the strings used in partition directory names."""
    return df.withColumns(
        {column: F.expr(_folder_value(column)) for column in partition_by}
    )


def folder_name(partition_by: Sequence[str]) -> Column:
    """Return a row's partition path relative to its table, for numeric, date or boolean columns."""
    segments = ", ".join(
        f"'{column}=' || coalesce({_folder_value(column)}, '__HIVE_DEFAULT_PARTITION__')"
        for column in partition_by
    )
    return F.expr(f"concat_ws('/', {segments})")


def folder_writer(
    df: DataFrame, partition_by: Sequence[str], balanced: bool = False
) -> DataFrameWriter:
    """Return a Parquet writer that produces evenly sized files in each partition.

    Unless the data is already `balanced`, a rebalance hint lets Spark split skewed partitions
    across tasks and coalesce small ones.
    """
    if not partition_by:
        return df.write
    if not balanced:
        df = df.hint("rebalance", *partition_by)
    writer = with_folder_values(df, partition_by).write.partitionBy(*partition_by)
    return writer.option("partitionOverwriteMode", "static")


def compression_options(spark: SparkSession) -> dict[str, str]:
    """Return writer options for full writes of large tables: zstd, unless a codec is configured."""
    return {
        "compression": spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
    }


class Warehouse:
    """Tables stored at `<root>/<name>`, or in the session's scratch directory if `root` is unset.

    A table is committed once its `_schema.json` exists. That file is written after the data, so
    partial output is never read, and it lets a new session read an empty table.
    A replacement is staged next to the table and then swapped in, so a failed write leaves the
    table intact. The previous version stays in `_spare/<name>` until the next replacement.

    `after_write` is called with the table name after each commit, for notifications or logging.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        after_write: Callable[[str], None] | None = None,
    ):
        self.spark = spark
        self.root = SharedPath(
            spark, root or scratch_folder(spark, "tables")
        ).absolute()
        self.is_scratch = root is None
        self.after_write = after_write

    def notifying(self, after_write: Callable[[str], None]) -> "Warehouse":
        """Return a copy of this warehouse with a different `after_write` callback."""
        clone = copy(self)
        clone.after_write = after_write
        return clone

    def below(self, subdir: str) -> "Warehouse":
        """Return a copy of this warehouse rooted at a subdirectory."""
        clone = copy(self)
        clone.root = self.path(subdir)
        return clone

    def path(self, name: str) -> str:
        """Return a table's directory. It must be strictly under the root, as writes replace it."""
        if {"", ".", ".."} & set(name.split("/")):
            raise ValueError(f"{name!r} does not name a folder inside the warehouse")
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        if self._schema_file(name).exists():
            return True
        self._fill_vacancy(name)
        return self._schema_file(name).exists()

    def is_current(self, name: str, *inputs: str) -> bool:
        """Return whether the table exists and none of its `inputs` was written more recently."""
        if not self.has(name):
            return False
        existing_inputs = [table for table in inputs if self.has(table)]
        paths = [self._schema_file(table) for table in existing_inputs]
        paths += map(self._folder, existing_inputs)
        return all(
            path.modified_at() <= self._schema_file(name).modified_at()
            for path in paths
        )

    def tables(self) -> list[str]:
        """Return the names of all committed tables."""
        return [path.split("/")[-2] for path in self._schema_file("*").matches()]

    def schema(self, name: str) -> StructType:
        if not self.has(name):
            raise MissingTableError(
                f"There is no finished table {name} in {self.root}; run the job that builds it"
            )
        return StructType.fromJson(json.loads(self._schema_file(name).read_text()))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schema(name)).parquet(self.path(name))

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        balanced: bool = False,
        **options: object,
    ) -> DataFrame:
        """Create or fully overwrite the table, including its schema, and return the stored data."""
        self._swap_in(name)
        writer = folder_writer(df, partition_by, balanced).options(**options)
        writer.parquet(self.path(f"_spare/{name}"), mode="overwrite")
        self._mark(f"_spare/{name}", df.schema)
        self._folder(f"_spare/{name}").move_to(self.path(f"_next/{name}"))
        self._swap_in(name)
        self.finish(name, df.schema)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table and register it in the catalog."""
        stored_df = self.replace(name, df, partition_by)
        self.register(name, partition_by)
        return stored_df

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        balanced: bool = False,
    ) -> None:
        """Overwrite the partitions present in `df`, leaving all other partitions unchanged."""
        writer = folder_writer(df, partition_by, balanced)
        writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path(name), mode="overwrite")
        self.finish(name, df.schema)

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows to the table, creating it if it does not exist."""
        # Write the schema file first: an empty table is valid, but data without that file is not.
        self._mark(name, df.schema)
        folder_writer(df, partition_by).parquet(self.path(name), mode="append")
        self.finish(name, df.schema)

    def append_batch(
        self, name: str, df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Append a micro-batch idempotently by overwriting its own `batch_id` partition."""
        batch_path = f"{self.path(name)}/batch_id={batch_id}"
        folder_writer(df, partition_by).parquet(batch_path, mode="overwrite")
        self.finish(name, StructType(list(df.schema)).add("batch_id", "long"))

    def finish(self, name: str, schema: StructType) -> None:
        """Mark a table as committed after a write and invoke the `after_write` callback."""
        self._mark(name, schema)
        if self.after_write:
            self.after_write(name)

    def register(self, name: str, partition_by: Sequence[str] = ()) -> None:
        """Register the table as an external table in the current or scratch database."""
        spark, catalog = self.spark, self.spark.catalog
        table = self._catalog_name(name)
        columns_ddl = self.schema(name).toNullable().toDDL()
        partition_ddl = (
            f"partitioned by ({', '.join(partition_by)})" if partition_by else ""
        )
        with _catalog_lock:
            if self.is_scratch and not catalog.databaseExists(SCRATCH_DATABASE):
                sql_args = {"path": scratch_folder(spark, "database")}
                spark.sql(
                    f"create database {SCRATCH_DATABASE} location :path", sql_args
                )
            if catalog.tableExists(table):
                if catalog.getTable(table).tableType != "EXTERNAL":
                    raise ValueError(
                        f"{table} exists and is not external; it is left as it is"
                    )
                spark.sql(f"drop table {table}")
            spark.sql(
                f"create table {table} ({columns_ddl}) using parquet {partition_ddl} location :path",
                {"path": self.path(name)},
            )
            if partition_by:
                catalog.recoverPartitions(table)

    def by_name(self, name: str) -> DataFrame:
        """Register an unpartitioned table and read it through the catalog, as SQL users do."""
        with _catalog_lock:
            self.register(name)
            return self.spark.table(self._catalog_name(name))

    def _catalog_name(self, name: str) -> str:
        database = (
            SCRATCH_DATABASE
            if self.is_scratch
            else self.spark.catalog.currentDatabase()
        )
        return f"{quote_identifier(database)}.{quote_identifier(name)}"

    def _swap_in(self, name: str) -> None:
        """Swap the table with its fully staged replacement, if there is one."""
        if self._folder(f"_next/{name}").exists():
            if self._folder(name).exists():
                self._folder(name).move_to(self.path(f"_spare/{name}"))
            self._fill_vacancy(name)

    def _fill_vacancy(self, name: str) -> None:
        """Complete a swap by moving the staged table into place. A reader may do this first."""
        staged_dir = self._folder(f"_next/{name}")
        if staged_dir.exists() and not self._folder(name).exists():
            try:
                staged_dir.move_to(self.path(name))
            except (OSError, Py4JJavaError):
                if staged_dir.exists():
                    raise

    def _folder(self, name: str) -> SharedPath:
        return SharedPath(self.spark, self.path(name))

    def _schema_file(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.path(name)}/{SCHEMA_FILE}")

    def _mark(self, name: str, schema: StructType) -> None:
        schema_file = self._schema_file(name)
        if not schema_file.exists():
            schema_file.create(schema.json())
