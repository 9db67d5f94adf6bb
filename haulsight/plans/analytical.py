"""The analytical table: trips joined to the other four sources, with incident flag and risk scores.

The grain is one row per combination of join matches, not one per trip: multiple incidents or
duplicate driver records fan out a trip, so it is counted multiple times downstream.
`haulsight.plans.trip_level` builds a table with one row per trip.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.functions.dates import MONTH_COLUMNS, with_month
from haulsight.functions.scores import with_risk_scores
from haulsight.operators.joins import (
    pruned_semi_join,
    semi_join,
    skewed_left_join,
    unsalted_join,
)
from haulsight.operators.skew import fits_broadcast, find_hot_join_keys
from haulsight.schemas import SOURCE_COLUMNS, staged_name
from haulsight.session import materialise
from haulsight.sources.tables import Sources, read_sources
from haulsight.sources.warehouse import MissingTableError, Warehouse

ANALYTICAL_TABLE = "risk_analytical"

# The join key of each table joined to trips, in output column order.
JOIN_KEYS = {
    "drivers": "driver_id",
    "vehicles": "vehicle_id",
    "environment": "trip_id",
    "incidents": "trip_id",
}


def join_sources(sources: Sources, by_month: bool = False) -> DataFrame:
    """Left-join trips to whichever of the other four sources are given, preserving every trip.

    Tables keyed by trip grow with the trips table, so they are never broadcast. Small dimension
    tables are broadcast and joined last, so that their columns are not shuffled. Large ones are
    joined first, while the rows are narrow, which also leaves the result partitioned by trip.
    `by_month` rebalances the rows for a write partitioned by month.
    """
    trips = sources["trips"]
    join_keys = {table: key for table, key in JOIN_KEYS.items() if table in sources}
    broadcast_tables, shuffle_inputs = [], {}
    for table, key in join_keys.items():
        if key != "trip_id" and fits_broadcast(sources[table]):
            broadcast_tables.append(table)
        else:
            shuffle_inputs.setdefault(key, []).append(sources[table])
    shuffle_inputs["trip_id"] = [
        right_df.hint("merge") for right_df in shuffle_inputs.pop("trip_id", [])
    ]

    joined = sample_source = trips
    for key, right_dfs in shuffle_inputs.items():
        hot_keys = find_hot_join_keys(sample_source, right_dfs, key)
        joined = skewed_left_join(joined, right_dfs, key, hot_keys)
        # High fan-out also skews a trip's other keys, which sampling only trips would miss.
        if any(hot_keys[1:]):
            sample_source = joined
    if by_month:
        joined = with_month(joined).hint("rebalance", *MONTH_COLUMNS)
    for table in broadcast_tables:
        joined = unsalted_join(
            joined, F.broadcast(sources[table]), [join_keys[table]], "left"
        )
    added_columns = (
        name
        for table, key in join_keys.items()
        for name in sources[table].columns
        if name != key
    )
    return joined.selectExpr(*trips.columns, *added_columns)


def prune_sources(trips: DataFrame, sources: Sources) -> Sources:
    """Prune the sources for a small set of stored `trips`, such as a micro-batch or corrections.

    Tables keyed by trip are filtered to those trips first, to avoid shuffling them in full.
    """
    pruned = {
        table: pruned_semi_join(df, trips, "trip_id")
        for table, df in sources.items()
        if JOIN_KEYS.get(table) == "trip_id"
    }
    return {**sources, **pruned, "trips": trips}


def with_outcome(joined: DataFrame) -> DataFrame:
    """Add `had_incident`, set when `incident_type` is not null. A cost alone does not count."""
    flag_expr = "int(incident_type is not null) as had_incident"
    return joined.selectExpr("* except (incident_id)", flag_expr)


def score_joined(joined: DataFrame) -> DataFrame:
    """Add `had_incident`, the risk scores, year and month to the joined sources."""
    return with_month(with_risk_scores(with_outcome(joined)))


def build_analytical_rows(sources: Sources, by_month: bool = False) -> DataFrame:
    """Join and score the sources to build the 42-column analytical table."""
    return score_joined(join_sources(sources, by_month))


def has_current_analytical(warehouse: Warehouse) -> bool:
    """Return whether the analytical table exists and is at least as recent as the staged tables."""
    return warehouse.is_current(ANALYTICAL_TABLE, *map(staged_name, SOURCE_COLUMNS))


def read_stored_analytical(warehouse: Warehouse) -> DataFrame:
    """Read the stored analytical table. Raise `MissingTableError` if it is missing or stale."""
    df = warehouse.read(ANALYTICAL_TABLE)
    if not has_current_analytical(warehouse):
        raise MissingTableError(
            f"{ANALYTICAL_TABLE} is older than the last load; run transform"
        )
    return df


def read_analytical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analytical rows for a data directory. Spark prunes columns a job does not use.

    If the directory holds pipeline output, its stored table is read instead of recomputing the
    joins, unless newer files have been staged since.
    """
    warehouse = Warehouse(spark, data_dir)
    if has_current_analytical(warehouse):
        return warehouse.read(ANALYTICAL_TABLE)
    return build_analytical_rows(read_sources(spark, data_dir))


def join_without_dimensions(sources: Sources) -> DataFrame:
    """Return the rows of `join_sources` without the driver and vehicle dimension columns.

    A dimension then matters only through its duplicate keys, which fan out trips. These are rare,
    so they can usually be broadcast even if the full table cannot, saving a shuffle per dimension.
    """
    dimension_keys = {}
    for dimension in ("drivers", "vehicles"):
        key = JOIN_KEYS[dimension]
        ids = sources[dimension].select(key)
        if not fits_broadcast(ids):
            ids = materialise(
                semi_join(ids, ids.groupBy(key).count().filter("count > 1"), key)
            )
        dimension_keys[dimension] = ids
    return join_sources({**sources, **dimension_keys})


def read_trip_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `read_analytical`, for jobs that need neither risk scores nor dimension columns."""
    warehouse = Warehouse(spark, data_dir)
    if has_current_analytical(warehouse):
        return warehouse.read(ANALYTICAL_TABLE)
    return with_month(
        with_outcome(join_without_dimensions(read_sources(spark, data_dir)))
    )
