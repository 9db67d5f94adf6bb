"""Dashboard tables: incident rates by condition, severity distribution, detail rows and KPIs.

The transformations take analytical rows, whether materialised or not. Groups with a null key are
excluded, and strings are compared exactly, so 'Rainy' and 'rainy' are separate weather conditions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.functions.numeric import percent_sql, rounded_sql
from haulsight.functions.scores import CATEGORY_POINTS
from haulsight.operators.ordered import with_window_columns
from haulsight.operators.reshape import grand_total
from haulsight.plans.analytical import read_analytical, read_trip_facts
from haulsight.session import materialise_with_metrics
from haulsight.sources.warehouse import Warehouse

ELEVATED_RATE_THRESHOLD = 0.15
INCIDENT_RATE_PCT_SQL = (
    f"{percent_sql('incident_rows', 'row_count', 2)} as incident_rate_pct"
)
TIMES_OF_DAY = tuple(CATEGORY_POINTS["time_of_day"])

SUMMARY_ITEMS = (
    "total_trips",
    "total_incidents",
    "incident_rate_pct",
    "avg_damage_cost",
    "total_damage_cost",
    "injuries",
)

# The columns of the dashboard's detail view.
DETAIL_COLUMNS = (
    "trip_id",
    "trip_date",
    "time_of_day",
    "distance_km",
    "duration_min",
    "driver_age",
    "experience_years",
    "fatigue_score",
    "vehicle_age",
    "maintenance_score",
    "weather_condition",
    "road_type",
    "visibility_score",
    "speed_violation",
    "incident_type",
    "severity",
    "injury_reported",
    "damage_cost_usd",
    "year",
    "month",
)


def compute_incident_rates(df: DataFrame, *keys: str, **measures: str) -> DataFrame:
    """Aggregate `row_count`, `incident_rows`, `incident_rate` and any SQL `measures` by `keys`."""
    return (
        df.filter(" and ".join(f"{key} is not null" for key in keys))
        .groupBy(*keys)
        .agg(
            F.expr("count(*) as row_count"),
            F.expr("sum(had_incident) as incident_rows"),
            F.expr("sum(had_incident) / count(*) as incident_rate"),
            *(F.expr(f"{sql} as {name}") for name, sql in measures.items()),
        )
    )


def count_incidents_by(df: DataFrame, key: str) -> DataFrame:
    """Return `incident_count` per non-null value of `key`."""
    incidents = df.filter(f"had_incident = 1 and {key} is not null")
    return incidents.groupBy(key).agg(F.expr("count(*) as incident_count"))


def compute_weather_incident_rates(
    df: DataFrame, threshold: float = ELEVATED_RATE_THRESHOLD
) -> DataFrame:
    """Compute incident rates by weather, highest first, and flag those above `threshold`."""
    return (
        compute_incident_rates(df, "weather_condition")
        .selectExpr("weather_condition", "incident_rate", "row_count as trips")
        .withColumn("is_elevated", F.col("incident_rate") > threshold)
        .orderBy(F.desc("incident_rate"), "weather_condition")
    )


def summarise_weather(df: DataFrame) -> DataFrame:
    """Aggregate trips, incidents, mean damage cost and incident rate by weather condition.

    The mean includes costs from rows with a null incident type.
    """
    return (
        compute_incident_rates(
            df, "weather_condition", mean_cost="coalesce(avg(damage_cost_usd), 0)"
        )
        .selectExpr(
            "weather_condition",
            "row_count as total_trips",
            "incident_rows as total_incidents",
            f"{rounded_sql('mean_cost', 2)} as avg_damage_cost",
            INCIDENT_RATE_PCT_SQL,
        )
        .orderBy(F.desc("incident_rate_pct"), "weather_condition")
    )


def summarise_time_and_road(df: DataFrame) -> DataFrame:
    """Aggregate trips, incidents and rate for each observed pair of time of day and road type."""
    keys = ("time_of_day", "road_type")
    return (
        compute_incident_rates(df, *keys)
        .selectExpr(
            *keys,
            "row_count as total_trips",
            "incident_rows as total_incidents",
            INCIDENT_RATE_PCT_SQL,
        )
        .orderBy(F.desc("incident_rate_pct"), *keys)
    )


def build_heatmap_cells(df: DataFrame) -> DataFrame:
    """Build the grid of recognised times of day by road type; unobserved cells have a null rate."""
    rates, observed_times = materialise_with_metrics(
        compute_incident_rates(df, "time_of_day", "road_type"),
        F.expr(f"collect_set(if(time_of_day in {TIMES_OF_DAY}, time_of_day, null))"),
    )
    times = F.lit([time for time in TIMES_OF_DAY if time in observed_times]).cast(
        "array<string>"
    )
    road_types = with_window_columns(
        rates.select("road_type").distinct(), [], ["road_type"], numbered=True
    )
    return (
        road_types.select("*", F.posexplode(times).alias("row_index", "time_of_day"))
        .join(rates, ["time_of_day", "road_type"], "left")
        .selectExpr(
            "time_of_day",
            "road_type",
            "row_index + 1 as row_position",
            "int(position) as column_position",
            "incident_rate",
        )
    )


def pivot_heatmap(cells: DataFrame) -> DataFrame:
    """Pivot the cells to one column per road type: `road_1` for `column_position` 1, and so on.

    Road types are free text and some differ only in case, so they cannot be used as column names.
    """
    num_columns = cells.selectExpr("coalesce(max(column_position), 0)").first()[0]
    sorted_rates = (
        "sort_array(collect_list(struct(column_position, incident_rate))).incident_rate"
    )
    road_columns = (
        f"rates[{index}] as road_{index + 1}" for index in range(num_columns)
    )
    return (
        cells.groupBy("row_position", "time_of_day")
        .agg(F.expr(f"{sorted_rates} as rates"))
        .orderBy("row_position")
        .selectExpr("row_position", "time_of_day", *road_columns)
    )


def compute_severity_distribution(df: DataFrame) -> DataFrame:
    """Compute the count and percentage of incidents by non-null severity, most frequent first."""
    counts = count_incidents_by(df, "severity")
    return (
        counts.withColumn("graded", grand_total(counts, "sum(incident_count)"))
        .selectExpr(
            *counts.columns,
            f"{percent_sql('incident_count', 'graded', 1)} as share_pct",
        )
        .orderBy(F.desc("incident_count"), "severity")
    )


def incident_rows(df: DataFrame) -> DataFrame:
    """Return every incident row with its trip, driver, vehicle and condition columns."""
    return df.filter("incident_type is not null").selectExpr(*DETAIL_COLUMNS)


def compute_fleet_totals(df: DataFrame) -> DataFrame:
    """Return one row of unrounded totals. Empty sums are 0; empty rates and means are null."""
    return df.selectExpr(
        "count(*) as total_trips",
        "count_if(had_incident = 1) as total_incidents",
        "avg(had_incident) * 100 as incident_rate_pct",
        "avg(if(had_incident = 1, damage_cost_usd, null)) as avg_damage_cost",
        "coalesce(sum(if(had_incident = 1, damage_cost_usd, null)), 0) as total_damage_cost",
        "count_if(had_incident = 1 and injury_reported) as injuries",
        "count_if(had_incident = 1 and severity = 'High') as high_severity",
        "avg(int(speed_violation)) * 100 as speeding_pct",
    )


def compute_kpis(df: DataFrame) -> DataFrame:
    """Return the eight dashboard KPIs in display order, as `metric`, `value` and `format`."""
    # (display label, source column, number format)
    kpis = (
        ("Total Trips", "total_trips", "number"),
        ("Total Incidents", "total_incidents", "number"),
        ("Overall Incident Rate", "incident_rate_pct", "percent"),
        ("Total Damage Cost (USD)", "total_damage_cost", "currency"),
        ("Avg Damage Cost (USD)", "avg_damage_cost", "currency"),
        ("Injury Reported", "injuries", "number"),
        ("High Severity Incidents", "high_severity", "number"),
        ("Speed Violation Rate", "speeding_pct", "percent"),
    )
    stack_args = ", ".join(
        f"'{label}', {rounded_sql(column, 2 if fmt == 'percent' else 0)}, '{fmt}'"
        for label, column, fmt in kpis
    )
    stack_sql = f"stack({len(kpis)}, {stack_args}) as (metric, value, format)"
    return compute_fleet_totals(df).selectExpr(stack_sql)


def weather_incident_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the incident rate per weather condition and flag elevated rates."""
    return compute_weather_incident_rates(read_trip_facts(spark, data_dir))


def weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise trips, incidents, mean damage cost and incident rate per weather condition."""
    return summarise_weather(read_trip_facts(spark, data_dir))


def time_road_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise trips, incidents and incident rate per time of day and road type."""
    return summarise_time_and_road(read_trip_facts(spark, data_dir))


def incident_heatmap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute incident rates by time of day and road type, and write long and wide tables."""
    warehouse = Warehouse(spark, output_dir)
    cells = warehouse.replace(
        "incident_heatmap", build_heatmap_cells(read_trip_facts(spark, data_dir))
    )
    warehouse.replace("incident_heatmap_wide", pivot_heatmap(cells))
    return cells.orderBy("row_position", "column_position")


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by severity and compute each severity's share."""
    return compute_severity_distribution(read_trip_facts(spark, data_dir))


def incident_type_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by type, most frequent first."""
    counts = count_incidents_by(read_trip_facts(spark, data_dir), "incident_type")
    return counts.orderBy(F.desc("incident_count"), "incident_type")


def incident_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every incident row for the dashboard's detail view."""
    return incident_rows(read_analytical(spark, data_dir))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise trips, incidents, incident rate, damage cost and injuries in one unrounded row."""
    return compute_fleet_totals(read_trip_facts(spark, data_dir)).select(*SUMMARY_ITEMS)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's eight KPIs."""
    return compute_kpis(read_trip_facts(spark, data_dir))
