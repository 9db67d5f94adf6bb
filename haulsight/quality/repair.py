"""Apply unambiguous repairs to the source data, leaving all other values unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.functions.categories import match_category_sql, normalize_text_sql
from haulsight.functions.numeric import valid_sql
from haulsight.functions.scores import CATEGORY_POINTS
from haulsight.operators.joins import lookup_join
from haulsight.operators.reshape import first_per_group, grand_total, union_all
from haulsight.schemas import SEVERITIES, SOURCE_COLUMNS, VALID_RANGES
from haulsight.session import run_concurrently
from haulsight.sources.tables import read_sources
from haulsight.sources.warehouse import Warehouse

REPAIRED_FOLDER = "repaired"
KNOWN_VALUES = {
    **CATEGORY_POINTS,
    "severity": SEVERITIES,
    "license_class": ("A", "B", "C", "D"),
    "road_condition": ("Dry", "Wet", "Icy", "Under Repair"),
    "incident_type": ("Near Miss", "Breakdown", "Collision", "Cargo Spill", "Rollover"),
}
# These values vary by haulier, so the most frequent spelling of each is treated as canonical.
OPEN_CATEGORIES = {"drivers": "region", "vehicles": "vehicle_type"}


def _with_canonical_spelling(df: DataFrame, source: str) -> DataFrame:
    """Add the canonical spelling of the source's open category, if any, as `usual_spelling`."""
    if source not in OPEN_CATEGORIES:
        return df
    column = OPEN_CATEGORIES[source]
    df = df.withColumn("plain", F.expr(normalize_text_sql(column)))
    spellings_df = df.groupBy("plain", F.trim(column).alias("usual_spelling")).count()
    canonical_df = first_per_group(
        spellings_df, ["plain"], [F.desc("count"), "usual_spelling"]
    )
    return lookup_join(df, canonical_df.drop("count"), "plain")


def _repair_expressions(source: str) -> dict[str, tuple[str, str]]:
    """Map each repairable column to its repair type and the SQL for its repaired value."""
    repairs = {
        column: ("cleared", valid_sql(source, column))
        for column in VALID_RANGES[source]
    }
    for column, categories in KNOWN_VALUES.items():
        if column in SOURCE_COLUMNS[source]:
            match_sql = f"coalesce({match_category_sql(column, categories)}, {column})"
            repairs[column] = (
                "respelled",
                f"if({column} in {tuple(categories)}, {column}, {match_sql})",
            )
    if source in OPEN_CATEGORIES:
        repairs[OPEN_CATEGORIES[source]] = ("respelled", "usual_spelling")
    return repairs


def repair_table(df: DataFrame, source: str) -> DataFrame:
    """Standardise category spellings, set out-of-range measures to null and deduplicate rows."""
    repair_exprs = {
        column: sql for column, (_, sql) in _repair_expressions(source).items()
    }
    select_exprs = (
        f"{repair_exprs.get(column, column)} as {column}" for column in df.columns
    )
    return _with_canonical_spelling(df, source).selectExpr(*select_exprs).distinct()


def count_repairs(
    original_df: DataFrame, repaired_df: DataFrame, source: str
) -> DataFrame:
    """Count the rows affected by each repair; 'dropped' duplicates have a null `column_name`."""
    count_exprs = [
        f"struct('{column}', '{repair_type}', count_if({column} is distinct from {sql}))"
        for column, (repair_type, sql) in _repair_expressions(source).items()
    ]
    count_exprs.append("struct(string(null), 'dropped', count(*))")
    return (
        _with_canonical_spelling(original_df, source)
        .selectExpr(f"array({', '.join(count_exprs)}) as counts")
        .selectExpr("inline(counts) as (column_name, repair, counted)")
        .withColumn("kept", grand_total(repaired_df, "count(*)"))
        .selectExpr(
            f"'{source}' as table_name",
            "column_name",
            "repair",
            "counted - if(repair = 'dropped', kept, 0) as row_count",
        )
    )


def repair_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write repaired copies of the five sources and return the affected row counts per repair.

    The copies are written to `<output_dir>/repaired`, which other jobs can use as `data_dir`.
    """
    warehouse = Warehouse(spark, output_dir)
    sources = read_sources(spark, data_dir)

    def repair_and_write(source: str) -> DataFrame:
        repaired_df = repair_table(sources[source], source)
        stored_df = warehouse.replace(
            f"{REPAIRED_FOLDER}/{source}.parquet", repaired_df
        )
        return count_repairs(sources[source], stored_df, source)

    return union_all(run_concurrently(spark, repair_and_write, sources))
