"""Incident cost reports: distribution, costliest incidents and concentration by driver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.functions.dates import MONTH_COLUMNS, with_month
from haulsight.functions.numeric import finite_sql, valid_sql
from haulsight.operators.joins import lookup_join
from haulsight.operators.ordered import with_window_columns
from haulsight.operators.reshape import top_per_group
from haulsight.plans.analytical import read_trip_facts
from haulsight.sources.tables import read_table

PERCENTILES = (25, 50, 75, 95)
TOP_INCIDENTS_PER_MONTH = 10
HAS_VALID_COST = f"{valid_sql('incidents', 'damage_cost_usd')} is not null"


def compute_cost_percentiles(df: DataFrame) -> DataFrame:
    """Compute exact, interpolated cost percentiles per incident type and severity.

    Spark's `percentile` holds all values of a group in one task. To avoid that, this sorts the
    distinct costs across the cluster and interpolates each percentile from its two neighbours.
    """
    keys = ["incident_type", "severity"]
    counts = (
        df.selectExpr(*keys, f"{finite_sql('damage_cost_usd')} as cost")
        .filter(
            "incident_type is not null and severity is not null and cost is not null"
        )
        .groupBy(*keys, "cost")
        .agg(F.expr("count(*) as n"))
    )

    def percentile_sql(percent: int) -> str:
        lower_index = f"(n_total - 1) * {percent} div 100"
        lower = f"min(if(n_so_far > {lower_index}, cost, null))"
        upper = f"coalesce(min(if(n_so_far > {lower_index} + 1, cost, null)), {lower})"
        weight = f"(max(n_total) - 1) * {percent} % 100 / 100"
        return f"{lower} + ({upper} - {lower}) * ({weight}) as p{percent}"

    return (
        with_window_columns(counts, keys, ["cost"], sums=["n"])
        .groupBy(*keys)
        .agg(
            F.expr("sum(n) as cost_count"),
            F.expr("min(cost) as min_cost"),
            *(F.expr(percentile_sql(percent)) for percent in PERCENTILES),
            F.expr("max(cost) as max_cost"),
            F.expr("sum(cost * n) / sum(n) as mean_cost"),
        )
    )


def get_costliest_incidents_per_month(
    trips: DataFrame, incidents: DataFrame, top_n: int = TOP_INCIDENTS_PER_MONTH
) -> DataFrame:
    """Return the `top_n` distinct incidents with the highest valid cost per trip month."""
    candidates = incidents.filter(
        f"incident_type is not null and {HAS_VALID_COST}"
    ).distinct()
    trip_dates = trips.filter("trip_date is not null").groupBy("trip_id")
    trip_dates = trip_dates.agg(F.expr("min(trip_date) as trip_date"))
    joined = lookup_join(
        candidates, trip_dates, "trip_id", "inner", keys_like=incidents
    )
    order = [
        F.desc("damage_cost_usd"),
        F.asc_nulls_last("incident_id"),
        "trip_id",
        "incident_type",
    ]
    return top_per_group(with_month(joined), MONTH_COLUMNS, order, top_n).selectExpr(
        *MONTH_COLUMNS,
        "position",
        "incident_id",
        "trip_id",
        "trip_date",
        "incident_type",
        "damage_cost_usd",
    )


def compute_cost_concentration(df: DataFrame) -> DataFrame:
    """Rank drivers by descending damage cost, with running totals summed exactly in cents."""
    driver_costs = (
        df.filter(
            f"incident_type is not null and driver_id is not null and {HAS_VALID_COST}"
        )
        .groupBy("driver_id")
        .agg(
            F.expr("count(*) as incident_rows"),
            F.expr("sum(cast(rint(damage_cost_usd * 100) as decimal(18, 0))) as cents"),
        )
    )
    ranked = with_window_columns(
        driver_costs, [], ["-cents", "driver_id"], numbered=True, sums=["cents"]
    )
    return ranked.selectExpr(
        "driver_id",
        "incident_rows",
        "cast(cents * 0.01 as decimal(20, 2)) as damage_cost",
        "position",
        "cast(cents_so_far * 0.01 as decimal(20, 2)) as cumulative_cost",
        "try_divide(double(cents_so_far), double(cents_total)) as cumulative_share",
    )


def damage_cost_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distribution of damage costs for each incident type and severity."""
    return compute_cost_percentiles(read_trip_facts(spark, data_dir))


def costliest_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each month's ten costliest incidents for review."""
    return get_costliest_incidents_per_month(
        read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "incidents")
    )


def driver_cost_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drivers by damage cost to show how concentrated the total cost is."""
    return compute_cost_concentration(read_trip_facts(spark, data_dir))
