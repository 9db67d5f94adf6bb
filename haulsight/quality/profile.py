"""Source column profiling: nulls, distinct values, quantiles and unrecognised categories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.functions.categories import match_category_sql
from haulsight.functions.numeric import finite_sql
from haulsight.functions.scores import CATEGORY_POINTS
from haulsight.functions.sql_text import quote_identifier
from haulsight.operators.ordered import first_rows
from haulsight.operators.reshape import coalesce_for_sketching, grand_total, union_all
from haulsight.schemas import VALID_RANGES
from haulsight.session import materialise
from haulsight.sources.small_tasks import read_in_small_tasks
from haulsight.sources.tables import (
    Sources,
    read_sources,
    get_session,
    create_local_dataframe,
)

SPOT_CHECK_ROWS = 1000
PERCENTS = (1, 5, 25, 50, 75, 95, 99)
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2500
SCORED_CATEGORIES = {
    "time_of_day": "trips",
    "weather_condition": "environment",
    "road_type": "environment",
}


def profile_columns(tables: Sources) -> DataFrame:
    """Compute row, null and exact distinct counts, min, max, mean and max length per column.

    Each column is scanned separately, which adds no cost with Parquet, and the value counts for
    all columns are computed in a single shuffle.
    """
    column_specs = [
        (table, *field) for table, df in tables.items() for field in df.dtypes
    ]
    columns_df = create_local_dataframe(
        get_session(tables),
        [
            (
                index,
                table,
                column,
                dtype in ("bigint", "double") and not column.endswith("_id"),
            )
            for index, (table, column, dtype) in enumerate(column_specs)
        ],
        "slot int, table_name string, column_name string, is_measure boolean",
    )

    def select_values(index: int, table: str, column: str, dtype: str) -> DataFrame:
        column_sql = quote_identifier(column)
        integer_exprs = {
            "bigint": column_sql,
            "boolean": column_sql,
            "date": f"unix_date({column_sql})",
        }
        return tables[table].selectExpr(
            f"{index} as slot",
            f"bigint({integer_exprs.get(dtype, 'null')}) as whole",
            f"double({column_sql if dtype == 'double' else 'null'}) as real",
            f"string({'null' if dtype in (*integer_exprs, 'double') else column_sql}) as text",
        )

    profiles_df = (
        union_all(
            select_values(index, *spec) for index, spec in enumerate(column_specs)
        )
        .groupBy("slot", "whole", "real", "text")
        .count()
        .selectExpr("*", "coalesce(real, double(whole)) as number")
        .groupBy("slot")
        .agg(
            F.expr("sum(count) as row_count"),
            F.expr("sum(if(number is null and text is null, count, 0)) as null_count"),
            F.expr("count(number) + count(text) as distinct_count"),
            F.expr("min(number) as min"),
            F.expr("max(number) as max"),
            F.expr(
                "sum(number * count) / sum(if(number is null, null, count)) as mean"
            ),
            F.expr("max(length(text)) as max_length"),
        )
    )
    return columns_df.join(profiles_df, "slot", "left").selectExpr(
        "table_name",
        "column_name",
        *(
            f"coalesce({stat}_count, 0) as {stat}_count"
            for stat in ("row", "null", "distinct")
        ),
        *(
            f"if(is_measure, {stat}, null) as {stat}_value"
            for stat in ("min", "max", "mean")
        ),
        "max_length",
    )


def spot_check_nulls(
    tables: Sources, rows_to_check: int = SPOT_CHECK_ROWS
) -> DataFrame:
    """Count nulls in the first `rows_to_check` rows of each table, ordered by all columns."""

    def count_nulls(table: str, df: DataFrame) -> DataFrame:
        head_df = first_rows(df, rows_to_check)
        map_args = ", ".join(
            f"'{column}', count(*) - count({column})" for column in df.columns
        )
        counts_df = head_df.selectExpr(
            "count(*) as rows_checked", f"map({map_args}) as nulls"
        )
        return counts_df.selectExpr(
            "*", "explode(nulls) as (column_name, null_count)"
        ).selectExpr(
            f"'{table}' as table_name",
            "column_name",
            "rows_checked",
            "null_count",
            "if(null_count > 0, 'FAIL', 'PASS') as status",
        )

    return union_all(count_nulls(table, df) for table, df in tables.items())


def estimate_quantiles(sources: Sources) -> DataFrame:
    """Estimate quantiles of each range-checked column's finite values, using one sketch each."""
    fractions = ", ".join(f"{percent / 100}d" for percent in PERCENTS)
    percents = ", ".join(map(str, PERCENTS))
    quantiles_df = union_all(
        coalesce_for_sketching(sources[table]).selectExpr(
            f"'{column}' as column_name",
            f"count({finite_sql(column)}) as value_count",
            f"percentile_approx({finite_sql(column)}, array({fractions}), {QUANTILE_ACCURACY})"
            " as estimates",
        )
        for table, columns in VALID_RANGES.items()
        for column in columns
    )
    return quantiles_df.selectExpr(
        "*", f"posexplode(array({percents})) as (i, percent)"
    ).selectExpr("column_name", "percent", "value_count", "estimates[i] as estimate")


def find_unscored_categories(sources: Sources) -> DataFrame:
    """Return values that get the default score, with any category they match once normalised."""

    def count_unscored(column: str, table: str) -> DataFrame:
        scored_values = CATEGORY_POINTS[column]
        counts_df = sources[table].groupBy(F.col(column).alias("value")).count()
        return counts_df.filter(
            F.isnull("value") | ~F.col("value").isin(*scored_values)
        ).select(
            F.lit(column).alias("column_name"),
            "value",
            F.expr("count as row_count"),
            (F.col("count") / grand_total(sources[table], "count(*)")).alias("share"),
            F.expr(f"{match_category_sql('value', scored_values)} as suggestion"),
        )

    return union_all(
        count_unscored(column, table) for column, table in SCORED_CATEGORIES.items()
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the five sources."""
    return materialise(profile_columns(read_in_small_tasks(spark, data_dir)), spark)


def null_spot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the first 1,000 rows of each source, as a quick check before validation."""
    return spot_check_nulls(read_sources(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the range-checked measures to review typical values and bounds."""
    return estimate_quantiles(read_sources(spark, data_dir))


def unscored_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category values that silently get the default score, and suggest likely matches."""
    return find_unscored_categories(
        read_sources(spark, data_dir, "trips", "environment")
    )
