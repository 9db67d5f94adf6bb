"""Compact summaries of the trips table: monthly HyperLogLog sketches and a weighted sample."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.analytics.outcomes import distinct_trips
from haulsight.functions.dates import MONTH_COLUMNS, month_label, with_month
from haulsight.operators.joins import lookup_join
from haulsight.operators.ordered import with_window_columns
from haulsight.operators.reshape import coalesce_for_sketching
from haulsight.session import temporary_steps
from haulsight.sources.tables import read_table
from haulsight.sources.warehouse import Warehouse

SKETCH_ENTITIES = ("trip", "driver", "vehicle")
# 2**14 registers: 8 kB per sketch, with a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14
SAMPLING_INTERVAL = 10


def build_monthly_sketches(trips: DataFrame) -> DataFrame:
    """Build monthly row counts and HyperLogLog sketches of trip, driver and vehicle ids."""
    sketches = (
        f"hll_sketch_agg({entity}_id, {HLL_LG_CONFIG_K}) as {entity}s"
        for entity in SKETCH_ENTITIES
    )
    by_month = with_month(coalesce_for_sketching(trips)).groupBy(*MONTH_COLUMNS)
    return by_month.agg(F.expr("count(*) as row_count"), *map(F.expr, sketches))


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per month, per year and for 'all' by merging monthly sketches."""
    periods = F.when(F.isnull("year"), F.lit(["all"])).otherwise(
        F.array(month_label(), F.format_string("%04d", "year"), F.lit("all"))
    )
    estimates = (
        f"hll_sketch_estimate(hll_union_agg({entity}s)) as {entity}_estimate"
        for entity in SKETCH_ENTITIES
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(F.expr("sum(row_count) as row_count"), *map(F.expr, estimates))
        .orderBy("period")
    )


def draw_sample(
    trips: DataFrame, interval: int = SAMPLING_INTERVAL, seed: int = 0
) -> DataFrame:
    """Sample all incident trips and one in `interval` of each month's other trips, with weights.

    Sampling is systematic: each month's trips are sorted by date, then by hash, and selected at
    regular intervals from a hashed offset. They have equal inclusion probability, the sample size
    is exact, and each date is represented proportionally to within one or two trips.
    """
    population = with_month(trips).select(
        "trip_id",
        month_label().alias("period"),
        "had_incident",
        "trip_date",
        F.expr(f"xxhash64({seed}, trip_id) as lot"),
    )
    order = ["trip_date", "lot", "trip_id"]
    sample_size = f"if(had_incident = 1, group_size, (group_size + {interval - 1}) div {interval})"
    # Use decimal because position * sample size can overflow 64 bits.
    scaled_position = (
        f"cast(position as decimal(16, 0)) * keep + xxhash64({seed}, period)"
    )
    return (
        with_window_columns(
            population, ["period", "had_incident"], order, numbered=True
        )
        .selectExpr("*", f"{sample_size} as keep")
        .filter(f"pmod({scaled_position}, group_size) < keep")
        .selectExpr("trip_id", "period", "had_incident", "group_size / keep as weight")
    )


def approx_active_fleet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct trips, drivers and vehicles per period from stored monthly sketches."""
    sketches = build_monthly_sketches(read_table(spark, data_dir, "trips"))
    return estimate_distinct_counts(
        Warehouse(spark, output_dir).replace("fleet_sketches", sketches)
    )


def dashboard_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Draw a weighted trip sample stratified by month and write its rows as a dashboard extract."""
    warehouse = Warehouse(spark, output_dir)
    trips = read_table(spark, data_dir, "trips")
    unique_trips = distinct_trips(trips, read_table(spark, data_dir, "incidents"))
    with temporary_steps(spark):
        sample = warehouse.replace("dashboard_sample", draw_sample(unique_trips))
    warehouse.replace(
        "dashboard_extract", lookup_join(trips, sample, "trip_id", "inner")
    )
    return sample
