"""Typed scans of the Parquet tables in a data folder."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulsight.schemas import SOURCE_COLUMNS, TABLE_COLUMNS, ddl, staged_name
from haulsight.sources.files import SharedPath

Sources = Mapping[str, DataFrame]

# The file that marks a stored table as completely written.
SCHEMA_FILE = "_schema.json"
# Exceptions that Spark raises when it cannot open or scan a file.
READ_ERRORS = (PySparkException, Py4JJavaError)


class Unreadable(NamedTuple):
    """Stands in for a table that exists but cannot be read."""

    sparkSession: SparkSession
    error: str

    @classmethod
    def because(cls, spark: SparkSession, error: Exception) -> "Unreadable":
        message = (
            error.java_exception.toString()
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        return cls(spark, message.partition("\n")[0])


DiscoveredTables = Mapping[str, DataFrame | Unreadable]


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select exactly the declared columns of `table`, using null for missing columns and NaN.

    This is applied to every input, so the rest of the library only has to handle nulls.
    """
    input_columns = set(df.columns)

    def column_sql(name: str, dtype: str) -> str:
        if name not in input_columns:
            return f"cast(null as {dtype}) as {name}"
        return f"nanvl({name}, null) as {name}" if dtype == "double" else name

    return df.selectExpr(
        *(column_sql(name, dtype) for name, dtype in TABLE_COLUMNS[table].items())
    )


def table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return `<data_dir>/<table>.parquet`, which may be a file or a folder of files.

    If `data_dir` is the output folder of a load, fall back to the path of its staged table.
    """
    path = f"{data_dir}/{table}.parquet"
    staged_path = (
        f"{data_dir}/{staged_name(table) if table in SOURCE_COLUMNS else table}"
    )
    if SharedPath(spark, path).exists():
        return path
    return (
        staged_path
        if SharedPath(spark, f"{staged_path}/{SCHEMA_FILE}").exists()
        else path
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from a data folder with its declared columns. Staged tables keep their types."""
    path = table_path(spark, data_dir, table)
    reader = spark.read
    if path.endswith(".parquet"):
        reader = reader.schema(ddl(TABLE_COLUMNS[table]))
    return conform_to_schema(reader.parquet(path), table)


def discover_sources(spark: SparkSession, data_dir: str) -> DiscoveredTables:
    """Read whichever of the five sources exist in a data folder, without enforcing a schema."""
    tables = {}
    for source in SOURCE_COLUMNS:
        if SharedPath(spark, path := table_path(spark, data_dir, source)).exists():
            try:
                tables[source] = spark.read.parquet(path)
            except READ_ERRORS as error:
                tables[source] = Unreadable.because(spark, error)
    return tables


def check_readable(table: DataFrame | Unreadable) -> DataFrame | Unreadable:
    """Return the table if a full scan succeeds, otherwise an `Unreadable` with the error."""
    try:
        if isinstance(table, DataFrame):
            table.write.format("noop").mode("overwrite").save()
    except READ_ERRORS as error:
        return Unreadable.because(table.sparkSession, error)
    return table


def read_sources(spark: SparkSession, data_dir: str, *tables: str) -> Sources:
    """Read the named tables from a data folder, defaulting to the five sources."""
    return {
        table: read_table(spark, data_dir, table) for table in tables or SOURCE_COLUMNS
    }


def get_session(tables: DiscoveredTables) -> SparkSession:
    return next(iter(tables.values())).sparkSession


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small local relation of settings or fitted values, which needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
