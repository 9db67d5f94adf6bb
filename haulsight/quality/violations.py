"""Report the rows and keys that fail data quality checks, and evaluate user-defined rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.operators.joins import semi_join
from haulsight.operators.reshape import union_all
from haulsight.operators.rules import (
    InRange,
    NotNull,
    ForeignKey,
    Rule,
    Unique,
    evaluate_rules,
)
from haulsight.plans.analytical import JOIN_KEYS, join_sources
from haulsight.schemas import FOREIGN_KEYS, VALID_RANGES, primary_key
from haulsight.session import materialise, run_concurrently
from haulsight.sources.small_tasks import read_in_small_tasks
from haulsight.sources.tables import Sources, read_sources, get_session

# Example user-defined rules. They reference one missing column and one missing table to show
# that a stale rule fails without affecting the others.
TRIP_FEED_RULES = (
    NotNull("trip_feed", "trip_date"),
    Unique("trip_feed", "message_id"),
    InRange("trip_feed", "distance_km", 0, 2000),
    InRange("trip_feed", "fuel_litres", 0, 1500),
    ForeignKey("trip_feed", "driver_id", "drivers", "driver_id"),
    ForeignKey("trip_feed", "trip_id", "environment", "trip_id"),
    ForeignKey("trip_feed", "vehicle_id", "trailers", "vehicle_id"),
    InRange("trip_feed", "route_risk_rating", 0, 10),
)


def find_duplicate_keys(sources: Sources) -> DataFrame:
    """Return duplicate non-null keys, labelled 'repeat' for identical rows or else 'conflict'.

    Keys are counted first so that only rows with duplicate keys need a full comparison.
    """

    def find_table_duplicates(table: str) -> DataFrame:
        df, key = sources[table], primary_key(table)
        duplicate_keys_df = materialise(
            df.groupBy(key).count().filter("count > 1").select(key)
        )
        return (
            semi_join(df, duplicate_keys_df, key)
            .groupBy(*df.columns)
            .count()
            .groupBy(key)
            .agg(F.expr("sum(count) as row_count"), F.expr("count(*) as distinct_rows"))
            .selectExpr(
                f"'{table}' as table_name",
                f"{key} as key_value",
                "row_count",
                "distinct_rows",
                "if(distinct_rows = 1, 'repeat', 'conflict') as kind",
            )
        )

    return union_all(
        run_concurrently(get_session(sources), find_table_duplicates, sources)
    )


def find_range_violations(sources: Sources) -> DataFrame:
    """Return each out-of-range value with its row's primary key and the bound it violates."""
    return union_all(
        sources[table]
        .filter(f"{column} < {low} or {column} > {high}")
        .selectExpr(
            f"'{table}' as table_name",
            f"'{column}' as column_name",
            f"{primary_key(table)} as row_id",
            f"double({column}) as value",
            f"if({column} < {low}, 'below', 'above') as side",
            f"double(if({column} < {low}, {low}, {high})) as bound",
        )
        for table, ranges in VALID_RANGES.items()
        for column, (low, high) in ranges.items()
    )


def find_orphan_keys(sources: Sources) -> DataFrame:
    """Return foreign key values with no parent row, including null, and their row counts."""
    return union_all(
        sources[child]
        .groupBy(column)
        .count()
        .join(sources[parent].select(column).distinct(), column, "left_anti")
        .selectExpr(
            f"'{child}' as child_table",
            f"'{column}' as child_column",
            f"'{parent}' as parent_table",
            f"{column} as key_value",
            "count as orphan_rows",
        )
        for child, column, parent in FOREIGN_KEYS
    )


def audit_joins(sources: Sources) -> DataFrame:
    """Measure the fan-out of each of the four joins without producing the expanded rows.

    A trip's input row count at each join is the product of its fan-out in the earlier joins, so
    only its match count in each table is needed.
    """
    key_counts = {
        table: sources[table].groupBy(key).agg(F.count("*").alias(table))
        for table, key in JOIN_KEYS.items()
    }
    count_dfs = run_concurrently(get_session(sources), materialise, key_counts.values())
    joined_df = join_sources(
        {"trips": sources["trips"], **dict(zip(key_counts, count_dfs, strict=True))}
    )
    step_exprs, fanout = [], "1L"
    for step, table in enumerate(JOIN_KEYS, start=1):
        match_count = f"coalesce({table}, 0)"
        step_exprs.append(f"""named_struct(
                'step', {step},
                'joined_table', '{table}',
                'rows_in', coalesce(sum({fanout}), 0),
                'rows_out', coalesce(sum({fanout} * greatest({match_count}, 1)), 0),
                'unmatched_rows', coalesce(sum(if({match_count} = 0, {fanout}, 0)), 0),
                'multiplied_rows', coalesce(sum(if({match_count} > 1, {fanout}, 0)), 0),
                'max_matches', coalesce(max({match_count}), 0))""")
        fanout += f" * greatest({match_count}, 1)"
    return joined_df.selectExpr(f"array({', '.join(step_exprs)}) as steps").selectExpr(
        "inline(steps)"
    )


def check_rules(tables: Sources, rules: Sequence[Rule]) -> DataFrame:
    """Return PASS or FAIL for each rule, with its violation count or evaluation error."""
    status_sql = "if(violations = 0, 'PASS', 'FAIL') as status"
    results_df = evaluate_rules(tables, rules).orderBy("rule_no")
    return results_df.selectExpr("rule_no", status_sql, "violations", "error")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys, distinguishing exact duplicates from conflicting rows."""
    return find_duplicate_keys(read_sources(spark, data_dir))


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every value outside its valid range, with the primary key of its record."""
    return find_range_violations(read_sources(spark, data_dir))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign keys with no matching driver, vehicle or trip, and the affected row counts."""
    return materialise(find_orphan_keys(read_in_small_tasks(spark, data_dir)), spark)


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain why the analytical table has more rows than there are trips."""
    return audit_joins(read_sources(spark, data_dir))


def custom_rule_checks(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] = TRIP_FEED_RULES
) -> DataFrame:
    """Run user-defined rules on the trip feed and its lookup tables, isolating errors per rule."""
    return check_rules(
        read_sources(spark, data_dir, "trip_feed", "drivers", "environment"), rules
    )
