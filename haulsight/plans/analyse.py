"""Stage 4: compute chart-ready metrics from the stored analytical table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.analytics.dashboard import TIMES_OF_DAY
from haulsight.analytics.ranking import TOP_FACTORS, present_ranking, rank_factors
from haulsight.operators.reshape import union_all
from haulsight.plans.analytical import read_stored_analytical
from haulsight.plans.transform import store_analytical
from haulsight.session import materialise, temporary_steps
from haulsight.sources.tables import read_sources, create_local_dataframe
from haulsight.sources.warehouse import Warehouse

ANALYSIS_TABLE = "risk_analysis"
RANKING_TABLE = "risk_correlations"

CELL_KEYS = (
    "weather_condition",
    "time_of_day",
    "road_type",
    "severity",
    "incident_type",
)
CELL_SUMS = (
    "count(*) as n",
    "sum(had_incident) as hits",
    "count_if(had_incident = 1 and injury_reported) as injuries",
    "count(if(had_incident = 1, damage_cost_usd, null)) as costed",
    "sum(if(had_incident = 1, damage_cost_usd, null)) as cost",
)
# Metric -> (numerator, denominator), each summed over all groups. A null denominator means a total.
SUMMARY = {
    "total_trips": ("n", "null"),
    "total_incidents": ("hits", "null"),
    "incident_rate_pct": ("100 * hits", "n"),
    "avg_damage_cost": ("cost", "costed"),
    "total_damage_cost": ("cost", "null"),
    "injuries": ("injuries", "null"),
}
# Section -> (item, sub-item, numerator, denominator).
BREAKDOWNS = {
    "weather": ("weather_condition", "''", "hits", "n"),
    "heatmap": (
        f"if(time_of_day in {TIMES_OF_DAY}, time_of_day, null)",
        "road_type",
        "hits",
        "n",
    ),
    "severity": ("if(hits > 0, severity, null)", "''", "hits", "null"),
    "incident_type": ("incident_type", "''", "hits", "null"),
}


def _format_section(
    name: str, df: DataFrame, item: str, value: str, sub_item: str = "''"
) -> DataFrame:
    return df.selectExpr(
        f"'{name}' as section",
        f"string({item}) as item",
        f"{sub_item} as sub_item",
        f"double({value}) as value",
    )


def _totals_and_breakdowns(df: DataFrame) -> DataFrame:
    """Compute all totals and breakdowns in one scan by pre-aggregating on `CELL_KEYS`."""
    aggregated = df.groupBy(*CELL_KEYS).agg(*map(F.expr, CELL_SUMS))
    # Add a row of zeros so that empty input still produces totals.
    zero_rows = [(*[None] * len(CELL_KEYS), *[0] * len(CELL_SUMS))]
    aggregated = aggregated.union(
        create_local_dataframe(df.sparkSession, zero_rows, aggregated.schema.toDDL())
    )
    metrics = [
        ("'summary'", f"'{item}'", "''", *exprs) for item, exprs in SUMMARY.items()
    ]
    metrics += [(f"'{section}'", *exprs) for section, exprs in BREAKDOWNS.items()]
    stack_args = ", ".join(
        "{}, {}, {}, double({}), double({})".format(*exprs) for exprs in metrics
    )
    value_expr = (
        "if(sum(whole) is null, sum(part), try_divide(sum(part), sum(whole))) as value"
    )
    return (
        aggregated.selectExpr(
            f"stack({len(metrics)}, {stack_args}) (section, item, sub_item, part, whole)"
        )
        .dropna(subset=["item", "sub_item"])
        .groupBy("section", "item", "sub_item")
        .agg(F.expr(value_expr))
    )


def compute_report_metrics(df: DataFrame, ranking: DataFrame) -> DataFrame:
    """Return all report metrics, unrounded, as `section`, `item`, `sub_item` and `value`."""
    top_factors = ranking.filter(f"rank <= {TOP_FACTORS}")
    return union_all(
        [
            _totals_and_breakdowns(df),
            _format_section("correlation", ranking, "risk_column", "abs(correlation)"),
            _format_section(
                "top_factor",
                top_factors,
                "rank",
                "abs(correlation)",
                sub_item="risk_column",
            ),
        ]
    )


def analyse(warehouse: Warehouse) -> DataFrame:
    """Write the factor ranking and the report (partitioned by section), and return the report."""
    df = read_stored_analytical(warehouse)
    with temporary_steps(warehouse.spark):
        ranking = materialise(rank_factors(df))
        warehouse.publish(RANKING_TABLE, present_ranking(ranking.coalesce(1)))
        metrics = compute_report_metrics(df, ranking)
        return warehouse.replace(ANALYSIS_TABLE, metrics, ["section"]).select(
            *metrics.columns
        )


def risk_analysis_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the analytical table and report totals, correlations, top factors and breakdowns."""
    warehouse = Warehouse(spark, output_dir)
    store_analytical(warehouse, read_sources(spark, data_dir))
    return analyse(warehouse)
