"""Incident rate over time: monthly trends, rate change decomposition and spike detection.

Rows are first aggregated by month or day, so window partition size is bounded by the date range.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.analytics.conditions import CONDITION_COLUMNS, INCIDENT_COST_SQL
from haulsight.analytics.dashboard import compute_incident_rates
from haulsight.functions.dates import MONTH_COLUMNS
from haulsight.plans.analytical import read_analytical, read_trip_facts
from haulsight.session import materialise
from haulsight.sources.small_tasks import small_task_session

SPIKE_BASELINE_DAYS = 28
SPIKE_Z_THRESHOLD = 3


def compute_monthly_trend(df: DataFrame) -> DataFrame:
    """Compute monthly incident rate and damage, with lagged, rolling and year-to-date metrics."""

    def month_window_sql(start_offset: int, end_offset: int) -> str:
        frame = f"range between {start_offset} preceding and {end_offset} preceding"
        return f"over (order by year * 12 + month {frame})"

    quarter_window = month_window_sql(2, 0)
    return compute_incident_rates(
        df, *MONTH_COLUMNS, damage_cost=INCIDENT_COST_SQL
    ).selectExpr(
        "*",
        f"max(incident_rate) {month_window_sql(1, 1)} as previous_month_rate",
        f"max(incident_rate) {month_window_sql(12, 12)} as previous_year_rate",
        f"sum(incident_rows) {quarter_window} / sum(row_count) {quarter_window} as rolling_rate",
        "sum(damage_cost) over (partition by year order by month) as year_to_date_cost",
    )


def decompose_rate_changes(df: DataFrame) -> DataFrame:
    """Decompose each month-over-month rate change into two additive effects (Kitagawa, 1955).

    `mix_effect` comes from changes in the mix of weather, road type and time of day, and
    `rate_effect` from changes in the incident rate under the same conditions.
    """
    monthly_counts = (
        df.filter("trip_date is not null")
        .groupBy(F.expr("trunc(trip_date, 'MM') as own_month"), *CONDITION_COLUMNS)
        .agg(F.expr("count(*) as n"), F.expr("sum(had_incident) as hits"))
    )
    stack_sql = (
        "stack(2, own_month, 1, add_months(own_month, 1), 0) as (month_start, current)"
    )
    return (
        monthly_counts.selectExpr("*", stack_sql)
        .groupBy("month_start", *CONDITION_COLUMNS)
        .agg(
            F.expr("avg(hits / n) as middle_rate"),
            *(F.expr(f"sum({name} * current) as {name}_now") for name in ("n", "hits")),
            *(
                F.expr(f"sum({name} * (1 - current)) as {name}_before")
                for name in ("n", "hits")
            ),
        )
        .groupBy("month_start")
        .agg(
            F.expr("try_divide(sum(hits_before), sum(n_before)) as previous_rate"),
            F.expr("try_divide(sum(hits_now), sum(n_now)) as incident_rate"),
            F.expr(
                "try_divide(sum(n_now * middle_rate), sum(n_now))"
                " - try_divide(sum(n_before * middle_rate), sum(n_before)) as mix_effect"
            ),
        )
        .filter("mix_effect is not null")
        .selectExpr("*", "incident_rate - previous_rate - mix_effect as rate_effect")
    )


def find_spikes(df: DataFrame, z_threshold: float = SPIKE_Z_THRESHOLD) -> DataFrame:
    """Find days when a region's rate is over `z_threshold` standard errors above its baseline.

    The baseline is the previous four weeks, and `usual_trips` is its sample size. Rates are
    arcsine-transformed to stabilise their variance, even when they are low. Each trip counts once,
    regardless of duplicate rows or multiple reports. Trips with a null id cannot be joined to an
    incident and are excluded.
    """
    baseline_window = (
        "over (partition by region order by unix_date(trip_date)"
        f" range between {SPIKE_BASELINE_DAYS} preceding and 1 preceding)"
    )
    arcsine_diff = "2 * (asin(sqrt(incident_rate)) - asin(sqrt(usual_rate)))"
    return (
        df.dropna(subset=["region", "trip_date", "trip_id"])
        .groupBy("trip_id", "region", "trip_date")
        .agg(F.expr("max(had_incident) as had_incident"))
        .groupBy("region", "trip_date")
        .agg(
            F.expr("count(*) as trip_count"),
            F.expr("sum(had_incident) as incident_trips"),
        )
        .selectExpr(
            "*",
            "incident_trips / trip_count as incident_rate",
            f"sum(incident_trips) {baseline_window} / sum(trip_count) {baseline_window} as usual_rate",
            f"sum(trip_count) {baseline_window} as usual_trips",
        )
        .selectExpr(
            "*", f"{arcsine_diff} / sqrt(1 / trip_count + 1 / usual_trips) as z_score"
        )
        .filter(f"z_score > {z_threshold}")
    )


def monthly_kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track rate and damage against the previous month, the previous year and a rolling quarter."""
    return compute_monthly_trend(read_trip_facts(spark, data_dir))


def rate_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each monthly rate change into condition mix and within-condition rate effects."""
    return decompose_rate_changes(read_trip_facts(spark, data_dir))


def incident_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days on which a region's incident rate spiked above its recent baseline."""
    df = read_analytical(small_task_session(spark, data_dir), data_dir)
    return materialise(find_spikes(df), spark)
