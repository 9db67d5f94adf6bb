"""Small relational helpers: unions, top-N per group and grand totals."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulsight.sources.tables import Sources, create_local_dataframe

MAX_SKETCHES = 8192


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def count_rows(tables: Sources) -> DataFrame:
    """Return the `table_name` and `row_count` of each table."""
    return union_all(
        df.selectExpr(f"'{name}' as table_name", "count(*) as row_count")
        for name, df in tables.items()
    )


def fill_missing_keys(column: str, keys: Iterable[str], df: DataFrame) -> DataFrame:
    """Return the rows for `keys`, adding a row of nulls for each key missing from `column`."""
    expected = create_local_dataframe(
        df.sparkSession, [(key,) for key in keys], f"{column} string"
    )
    return expected.join(df, column, "left")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based `position` column.

    Spark turns a limit on `row_number` into a top-k on each side of the shuffle, so each input
    partition shuffles at most `n` rows per group, regardless of group size.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(f"position <= {n}")


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group according to `order`."""
    return top_per_group(df, keys, order, 1).drop("position")


def first_of_each_partition(df: DataFrame) -> DataFrame:
    """Return the first row of each partition by running only the LocalLimit of a `limit(1)`."""
    spark = df.sparkSession
    plan = df.limit(1)._jdf.queryExecution().analyzed()
    dataset = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset.ofRows(spark._jsparkSession, plan.child()), spark)


def latest_messages(messages: DataFrame, *keys: str) -> DataFrame:
    """Return the latest message per non-null key, by `recorded_at` and then `message_id`."""
    keyed_df = messages.filter(" and ".join(f"{key} is not null" for key in keys))
    return first_per_group(
        keyed_df, keys, [F.desc("recorded_at"), F.desc("message_id")]
    )


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Coalesce to at most `MAX_SKETCHES` partitions, because one task merges all their sketches."""
    return df.coalesce(MAX_SKETCHES)


def grand_total(df: DataFrame, aggregate: str) -> Column:
    """Return a SQL aggregate over all of `df` as a scalar subquery for row-level expressions."""
    return df.selectExpr(aggregate).scalar()
