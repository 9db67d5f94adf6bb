"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from haulsight.operators import skew
from haulsight.plain_sql import plain_sql
from haulsight.schemas import TABLE_COLUMNS, ddl

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
NAN, INFINITY = float("nan"), float("inf")


def make_arrow_table(table_name: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table with the named table's schema from tuples or (possibly partial) dicts."""
    columns = TABLE_COLUMNS[table_name]
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    records = [
        r if isinstance(r, Mapping) else dict(zip(columns, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, schema)


def frame(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), ddl(TABLE_COLUMNS[table_name])
    )


def write_tables(folder: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write each table to `folder` as a few Parquet files. Omitted tables are written empty."""
    for name in TABLE_COLUMNS:
        table = make_arrow_table(name, tables.get(name, []))
        path = folder / f"{name}.parquet"
        path.mkdir(parents=True)
        rows_per_file = max(50, len(table) // 3 + 1)
        for start in range(0, max(len(table), 1), rows_per_file):
            pq.write_table(
                table.slice(start, rows_per_file), path / f"{start:06}.parquet"
            )
    return str(folder)


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    """Write text files under `folder`, preserving their line endings."""
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def to_local_path(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def list_data_files(folder: str) -> set[Path]:
    """List a table's Parquet files, excluding staged files. Spark never reuses a file name."""
    return {
        path
        for path in to_local_path(folder).rglob("*.parquet")
        if "_staged" not in path.parts
    }


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_COLUMNS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"create view {name} as from '{files}'")
        return pa.table(connection.sql(sql))


def run_reference_query(data_dir: str, name: str) -> pa.Table:
    """Run one of the library's reference SQL queries in DuckDB."""
    return query_duckdb(data_dir, plain_sql(name))


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Doubles match within `tolerance`."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    double_columns = [
        field.name for field in actual.schema if field.type == pa.float64()
    ]
    exact_columns = [name for name in actual.column_names if name not in double_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + double_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if name in double_columns:
            matches = np.isclose(
                actual_col,
                expected_col,
                rtol=tolerance,
                atol=tolerance / 100,
                equal_nan=True,
            )
            matches &= np.equal(actual_col.is_null(), expected_col.is_null())
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = [
                a == b
                for a, b in zip(
                    actual_col.to_pylist(), expected_col.to_pylist(), strict=True
                )
            ]
        if not all(matches):
            first_mismatch = [
                table.slice(np.argmin(matches), 1).to_pylist()
                for table in (actual, expected)
            ]
            raise AssertionError(
                f"{name} differs: got {first_mismatch[0]}, expected {first_mismatch[1]}"
            )


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, in the order Spark returns them."""
    return [tuple(row) for row in df.collect()]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(collect_tuples(rows) if isinstance(rows, DataFrame) else rows)


def run_concurrently(
    spark: SparkSession, func: Callable, names: Iterable[str]
) -> dict[str, Future]:
    """Call `func` for each name in a thread pool. A failure affects only its own future."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(inheritable_thread_target(spark)(func), name)
            for name in names
        }


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


class SimulatedCrash(Exception):
    """Raised to simulate an application crash partway through a job."""


def crash_once_after(table_name: str) -> Callable[[str], None]:
    """Return an `after_write` hook that crashes the job after its first write to `table_name`."""
    pending = [table_name]

    def hook(written_table: str) -> None:
        if written_table in pending:
            raise SimulatedCrash(pending.pop())

    return hook


@contextmanager
def routes_of_large_inputs(spark: SparkSession) -> Iterator[None]:
    """Force large-input code paths: salt hot keys, split groups into blocks, disable auto-broadcast."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    skew_overrides = {
        "SMALL_INPUT_BYTES": 0,
        "SAMPLE_FRACTION": 1.0,
        "MIN_HOT_KEY_ROWS": 2,
    }
    with settings(spark, conf_overrides), mock.patch.multiple(skew, **skew_overrides):
        yield


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
