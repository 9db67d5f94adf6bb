"""Connected components of the graph of drivers and vehicles linked by trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.operators.components import connected_components
from haulsight.operators.joins import semi_join, lookup_join
from haulsight.session import materialise
from haulsight.sources.tables import Sources, read_sources


def find_driver_vehicle_components(sources: Sources) -> DataFrame:
    """Label each registered driver and vehicle with its component's minimum driver id and size.

    Each vehicle is represented by its minimum driver id, so the graph only needs driver nodes.
    Each driver has an edge to the representative of every vehicle they drove, rather than to all
    of that vehicle's drivers.
    """
    trips, drivers, vehicles = (
        sources[table] for table in ("trips", "drivers", "vehicles")
    )
    pairs = trips.select("driver_id", "vehicle_id").distinct()
    for dimension, key in ((drivers, "driver_id"), (vehicles, "vehicle_id")):
        pairs = semi_join(pairs, dimension, key, keys_like=trips)
    pairs = materialise(pairs)
    vehicle_nodes = pairs.groupBy("vehicle_id").agg(F.expr("min(driver_id) as node"))
    edges = lookup_join(pairs, vehicle_nodes, "vehicle_id", "inner").selectExpr(
        "driver_id a", "node b"
    )

    driver_members = drivers.selectExpr(
        "'driver'", "driver_id", "driver_id as node"
    ).distinct()
    vehicle_members = (
        vehicles.select("vehicle_id")
        .distinct()
        .join(vehicle_nodes, "vehicle_id", "left")
    )
    members = (
        driver_members.union(
            vehicle_members.selectExpr("'vehicle'", "vehicle_id", "node")
        )
        .toDF("member_type", "member_id", "node")
        .filter("member_id is not null")
    )
    members = materialise(
        lookup_join(members, connected_components(edges), "node").selectExpr(
            "member_type", "member_id", "coalesce(component, node) as group_driver_id"
        )
    )
    component_sizes = members.groupBy("group_driver_id").agg(
        F.expr("count_if(member_type = 'driver') as group_drivers"),
        F.expr("count_if(member_type = 'vehicle') as group_vehicles"),
    )
    isolated_vehicle_sizes = {"group_drivers": 0, "group_vehicles": 1}
    return lookup_join(members, component_sizes, "group_driver_id").fillna(
        isolated_vehicle_sizes
    )


def driver_vehicle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components within which driver and vehicle risk can be separated."""
    return find_driver_vehicle_components(
        read_sources(spark, data_dir, "trips", "drivers", "vehicles")
    )
