"""Reconcile the dashboard's incident counts and damage costs with the source incidents table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.functions.numeric import finite_sql
from haulsight.operators.joins import semi_join, lookup_join
from haulsight.sources.tables import Sources, read_sources

# SQL for the weight that each line item gives an incident. The first seven items sum to the last.
RECONCILIATION_ITEMS = {
    "reported": "1",
    "without_type": "typed - 1",
    "unknown_trip": "-typed * int(trips = 0)",
    "repeated_trip": "typed * greatest(trips - 1, 0)",
    "repeated_driver": "typed * (with_drivers - trips)",
    "repeated_vehicle": "typed * (with_vehicles - with_drivers)",
    "repeated_conditions": "typed * with_vehicles * (readings - 1)",
    "dashboard": "typed * with_vehicles * readings",
}


def _join_fanout_per_trip(sources: Sources) -> DataFrame:
    """Count rows per trip with an incident, before and after the driver and vehicle joins."""
    trips_df = semi_join(sources["trips"], sources["incidents"], "trip_id")
    for table, key in (("drivers", "driver_id"), ("vehicles", "vehicle_id")):
        duplicates_df = (
            sources[table]
            .groupBy(key)
            .agg(F.count("*").alias(table))
            .filter(f"{table} > 1")
        )
        trips_df = lookup_join(
            trips_df, duplicates_df, key, keys_like=sources["trips"]
        ).fillna(1, table)
    return trips_df.groupBy("trip_id").agg(
        F.expr("count(*) as trips"),
        F.expr("sum(drivers) as with_drivers"),
        F.expr("sum(drivers * vehicles) as with_vehicles"),
    )


def reconcile_costs(sources: Sources) -> DataFrame:
    """Itemise the differences between source and dashboard incident counts and finite costs."""
    incidents_df = (
        sources["incidents"]
        .groupBy("trip_id", F.expr("int(incident_type is not null) as typed"))
        .agg(
            F.expr("count(*) as n"),
            F.expr(f"sum({finite_sql('damage_cost_usd')}) as cost"),
        )
    )
    readings_df = (
        sources["environment"].groupBy("trip_id").agg(F.expr("count(*) as readings"))
    )
    line_items_sql = ", ".join(
        f"struct({step} as step, '{item}' as item,"
        f" coalesce(sum(({weight}) * n), 0) as incident_rows,"
        f" coalesce(sum(({weight}) * cost), 0) as damage_cost)"
        for step, (item, weight) in enumerate(RECONCILIATION_ITEMS.items(), start=1)
    )
    return (
        incidents_df.join(_join_fanout_per_trip(sources), "trip_id", "left")
        .join(readings_df.filter("readings > 1"), "trip_id", "left")
        .fillna({"trips": 0, "with_drivers": 0, "with_vehicles": 0, "readings": 1})
        .selectExpr(f"array({line_items_sql}) as lines")
        .selectExpr("inline(lines)")
    )


def damage_cost_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain all incident count and damage cost differences between the dashboard and source."""
    return reconcile_costs(read_sources(spark, data_dir))
