"""Vehicle safety analytics: inspection watchlist and time between incidents."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulsight.analytics.outcomes import read_outcomes
from haulsight.functions.numeric import wilson_lower_bound
from haulsight.operators.reshape import grand_total
from haulsight.session import materialise
from haulsight.sources.tables import read_table


def find_high_risk_vehicles(trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return vehicles whose 95% Wilson lower bound exceeds the fleet's incident rate."""
    vehicle_counts = materialise(
        trips.groupBy("vehicle_id").agg(
            F.expr("count(*) as trip_count"),
            F.expr("sum(had_incident) as incident_trips"),
        )
    )
    rate_columns = {
        "rate_lower_bound": wilson_lower_bound(
            F.col("incident_trips"), F.col("trip_count")
        ),
        "fleet_rate": grand_total(
            vehicle_counts, "sum(incident_trips) / sum(trip_count)"
        ),
    }
    worst_case_metrics = vehicles.groupBy("vehicle_id").agg(
        F.expr("min(maintenance_score) as maintenance_score"),
        F.expr("max(mileage) as mileage"),
    )
    return (
        vehicle_counts.filter("vehicle_id is not null and incident_trips > 0")
        .withColumns(rate_columns)
        .filter("rate_lower_bound > fleet_rate")
        .join(worst_case_metrics, "vehicle_id", "left")
    )


def compute_incident_free_intervals(trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Compute the `days` between a vehicle's incident dates, right-censored at its last trip."""
    window_sql = "over (partition by vehicle_id order by incident_date)"
    vehicle_types = vehicles.groupBy("vehicle_id").agg(
        F.expr("min(vehicle_type) as vehicle_type")
    )
    # A vehicle's incident-free trips aggregate into one row, used only to find its last trip date.
    return (
        trips.filter("vehicle_id is not null and trip_date is not null")
        .groupBy(
            "vehicle_id",
            F.expr("if(had_incident = 1, trip_date, null) as incident_date"),
        )
        .agg(F.expr("max(trip_date) as latest"))
        .selectExpr(
            "vehicle_id",
            "incident_date",
            f"lead(incident_date) {window_sql} as next_incident",
            "max(latest) over (partition by vehicle_id) as last_trip",
        )
        .filter("incident_date is not null")
        .join(vehicle_types.filter("vehicle_type is not null"), "vehicle_id")
        .selectExpr(
            "vehicle_type",
            "datediff(coalesce(next_incident, last_trip), incident_date) as days",
            "next_incident is not null as is_event",
        )
    )


def estimate_survival_curves(intervals: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves per vehicle type, aggregating by duration before windowing."""
    type_window = Window.partitionBy("vehicle_type")
    survival = F.product(F.expr("1 - events / at_risk")).over(
        type_window.orderBy("days")
    )
    return (
        intervals.groupBy("vehicle_type", "days")
        .agg(F.expr("count(*) as ended"), F.expr("count_if(is_event) as events"))
        .withColumn("at_risk", F.sum("ended").over(type_window.orderBy(F.desc("days"))))
        .filter("events > 0")
        .select("vehicle_type", "days", "at_risk", "events", survival.alias("survival"))
    )


def vehicle_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List vehicles whose incident rate is significantly higher than the fleet's."""
    vehicles = read_table(spark, data_dir, "vehicles")
    return find_high_risk_vehicles(read_outcomes(spark, data_dir), vehicles)


def vehicle_incident_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival curves for the time to the next incident, per vehicle type."""
    vehicles = read_table(spark, data_dir, "vehicles")
    return estimate_survival_curves(
        compute_incident_free_intervals(read_outcomes(spark, data_dir), vehicles)
    )
