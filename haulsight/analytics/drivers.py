"""Driver safety: scorecards, risk-adjusted comparisons and the effect of consecutive driving days.

Agency drivers share one account, so trips can be heavily skewed on `driver_id`. Every job therefore
aggregates before shuffling, and window partitions hold at most one row per calendar day.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.analytics.conditions import CONDITION_COLUMNS
from haulsight.analytics.outcomes import read_outcomes
from haulsight.functions.dates import week_start
from haulsight.functions.numeric import valid_sql
from haulsight.operators.joins import lookup_join
from haulsight.operators.ordered import with_window_columns
from haulsight.operators.reshape import first_per_group
from haulsight.plans.analytical import read_trip_facts
from haulsight.session import materialise
from haulsight.sources.small_tasks import small_task_session
from haulsight.sources.tables import read_table

MAX_STREAK_DAYS = 7
DRIVING_MINUTES_SQL = f"coalesce(sum({valid_sql('trips', 'duration_min')}), 0)"
# Period -> (column to check, maximum driving hours under Regulation (EC) 561/2006).
DRIVING_LIMITS = {
    "day": ("longest_day_min", 10),
    "week": ("week_min", 56),
    "fortnight": ("fortnight_min", 90),
}


def build_driver_scorecard(trips: DataFrame) -> DataFrame:
    """Aggregate exposure, speeding, incidents and damage per driver; tied rates share a rank."""
    scorecards = materialise(
        trips.filter("driver_id is not null")
        .groupBy("driver_id")
        .agg(
            F.expr("count(*) as trip_count"),
            F.expr("sum(had_incident) as incident_trips"),
            F.expr("sum(had_incident) / count(*) as incident_rate"),
            F.expr(
                f"coalesce(sum({valid_sql('trips', 'distance_km')}), 0) as total_km"
            ),
            F.expr(
                "try_divide(incident_trips * 100000, total_km) as incident_trips_per_100k_km"
            ),
            F.expr("avg(int(speed_violation)) as speeding_rate"),
            F.expr("sum(damage_cost) as damage_cost"),
        )
    )
    rate_counts = scorecards.groupBy("incident_rate").count()
    ranks = with_window_columns(rate_counts, [], ["-incident_rate"], sums=["count"])
    ranks = ranks.selectExpr("incident_rate", "count_so_far - count + 1 as rate_rank")
    return lookup_join(scorecards, materialise(ranks), "incident_rate", "inner")


def compare_observed_to_expected(df: DataFrame) -> DataFrame:
    """Compare each driver's incident row count with that expected under the same conditions."""
    # Serialise the conditions into one null-safe join key, so null is a category of its own.
    condition_key = F.to_json(F.struct(*CONDITION_COLUMNS)).alias("conditions")
    exposure = materialise(
        df.groupBy("driver_id", *CONDITION_COLUMNS)
        .agg(F.expr("count(*) as n"), F.expr("sum(had_incident) as hits"))
        .select("driver_id", condition_key, "n", "hits")
    )
    rates = materialise(
        exposure.groupBy("conditions").agg(F.expr("sum(hits) / sum(n) as rate"))
    )
    return (
        lookup_join(
            exposure.filter("driver_id is not null"), rates, "conditions", "inner"
        )
        .groupBy("driver_id")
        .agg(
            F.expr("sum(n) as row_count"),
            F.expr("sum(hits) as observed"),
            F.expr("sum(n * rate) as expected"),
            F.expr("try_divide(observed, expected) as ratio"),
        )
    )


def aggregate_driver_days(trips: DataFrame) -> DataFrame:
    """Aggregate trips by driver and date, adding a numeric `day` for range windows."""
    return (
        trips.filter("driver_id is not null and trip_date is not null")
        .groupBy("driver_id", "trip_date")
        .agg(
            F.expr("unix_date(trip_date) as day"),
            F.expr(f"{DRIVING_MINUTES_SQL} as minutes"),
            F.expr("count(*) as trips"),
            F.expr("count_if(speed_violation) as violations"),
            F.expr("sum(had_incident) as incident_trips"),
        )
    )


def compute_rolling_exposure(trips: DataFrame) -> DataFrame:
    """Compute rolling totals and days since the previous incident for each driver and date.

    Driving minutes use a 7-day window; trips, speed violations and incidents use a 30-day window.
    """
    window_spec = "partition by driver_id order by day"
    last_incident_day = (
        "max(if(incident_trips > 0, day, null))"
        f" over ({window_spec} rows between unbounded preceding and 1 preceding)"
    )
    return aggregate_driver_days(trips).selectExpr(
        "driver_id",
        "trip_date",
        f"sum(minutes) over ({window_spec} range 6 preceding) as minutes_7d",
        *(
            f"sum({measure}) over ({window_spec} range 29 preceding) as {measure}_30d"
            for measure in ("trips", "violations", "incident_trips")
        ),
        f"day - {last_incident_day} as days_since_incident",
    )


def compute_rates_by_streak_day(trips: DataFrame) -> DataFrame:
    """Compute the incident rate by consecutive driving day, grouping day seven and later."""
    window = "over (partition by driver_id order by day)"
    return (
        aggregate_driver_days(trips)
        .selectExpr("*", f"if(lag(day) {window} = day - 1, null, day) as run_start")
        .selectExpr(
            "*",
            f"least(day - max(run_start) {window} + 1, {MAX_STREAK_DAYS}) as day_in_run",
        )
        .groupBy("day_in_run")
        .agg(
            F.expr("count(*) as driver_days"),
            F.expr("sum(trips) as trip_count"),
            F.expr("sum(incident_trips) as incident_trips"),
        )
        .selectExpr("*", "incident_trips / trip_count as incident_rate")
        .orderBy("day_in_run")
    )


def find_driving_limit_breaches(trips: DataFrame) -> DataFrame:
    """Return the driver-weeks that exceed `DRIVING_LIMITS`, listing those limits in `breaches`.

    Trips are deduplicated by id, keeping the longest valid duration. Trips with a null id are
    deduplicated on their other columns.
    """
    duration_desc = F.expr(valid_sql("trips", "duration_min")).desc()
    valid_trips = trips.filter("driver_id is not null and trip_date is not null")
    valid_trips = valid_trips.withColumn(
        "likeness", F.when(F.isnull("trip_id"), F.struct(*trips.columns))
    )
    fortnight_window = (
        "over (partition by driver_id order by unix_date(week_start) range 7 preceding)"
    )
    breach_checks = ", ".join(
        f"if({minutes_column} > {max_hours} * 60, '{period}', null)"
        for period, (minutes_column, max_hours) in DRIVING_LIMITS.items()
    )
    return (
        first_per_group(
            valid_trips,
            ["trip_id", "likeness"],
            [duration_desc, "trip_date", "driver_id"],
        )
        .groupBy("driver_id", "trip_date")
        .agg(F.expr(f"{DRIVING_MINUTES_SQL} as minutes"))
        .groupBy("driver_id", week_start("trip_date").alias("week_start"))
        .agg(
            F.expr("max(minutes) as longest_day_min"),
            F.expr("sum(minutes) as week_min"),
        )
        .selectExpr("*", f"sum(week_min) {fortnight_window} as fortnight_min")
        .selectExpr("*", f"concat_ws(',', {breach_checks}) as breaches")
        .filter("breaches != ''")
    )


def driver_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a safety scorecard per driver: exposure, speeding, incidents, damage and rank."""
    return build_driver_scorecard(read_outcomes(spark, data_dir))


def driver_observed_vs_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected incidents per driver, given weather, road and time of day."""
    return compare_observed_to_expected(read_trip_facts(spark, data_dir))


def driver_rolling_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rolling totals of driving time, speeding and incidents per driver."""
    trips = read_outcomes(small_task_session(spark, data_dir), data_dir)
    return materialise(compute_rolling_exposure(trips), spark)


def rate_by_consecutive_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the incident rate by consecutive days driven, as a trip-based fatigue indicator."""
    trips = read_outcomes(small_task_session(spark, data_dir), data_dir)
    return materialise(compute_rates_by_streak_day(trips), spark).orderBy("day_in_run")


def driving_time_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the weeks in which a driver exceeded the daily, weekly or fortnightly driving limit."""
    return find_driving_limit_breaches(read_table(spark, data_dir, "trips"))
