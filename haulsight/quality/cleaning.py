"""Clean the source tables and quarantine invalid trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.operators.joins import (
    anti_join,
    flag_matches,
    lookup_join,
    skewed_left_join,
    unsalted_join,
)
from haulsight.operators.skew import find_hot_join_keys
from haulsight.plans.analytical import score_joined
from haulsight.schemas import SOURCE_COLUMNS, VALID_RANGES, primary_key
from haulsight.session import materialise, run_concurrently
from haulsight.sources.tables import Sources, read_sources, get_session
from haulsight.sources.warehouse import Warehouse

TRIP_FAULT_TYPES = (
    "null_value",
    "duplicate_id",
    "out_of_range",
    "unknown_driver",
    "unknown_vehicle",
)


def has_null_sql(source: str) -> str:
    """Return a SQL predicate that is true if any column of the source is null."""
    return "({})".format(
        " or ".join(f"{column} is null" for column in SOURCE_COLUMNS[source])
    )


def out_of_range_sql(source: str) -> str:
    """Return a non-nullable SQL predicate that is true if any source measure is out of range."""
    ranges = VALID_RANGES[source].items()
    predicates = (
        f"{column} not between {low} and {high}" for column, (low, high) in ranges
    )
    return f"coalesce({' or '.join(predicates)}, false)"


def flag_trip_faults(
    trips: DataFrame, drivers: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Add row-level flags for nulls, out-of-range values and unknown drivers or vehicles."""
    df = trips.selectExpr(
        "*",
        f"{has_null_sql('trips')} as null_value",
        f"{out_of_range_sql('trips')} as out_of_range",
    )
    for dimension, key, flag in (
        (drivers, "driver_id", "unknown_driver"),
        (vehicles, "vehicle_id", "unknown_vehicle"),
    ):
        flagged = flag_matches(df, dimension, key, "listed", keys_like=trips)
        df = flagged.selectExpr(*df.columns, f"not listed as {flag}")
    return df


def find_faulty_trips(sources: Sources) -> DataFrame:
    """Return the trips that fail at least one check, with all failures listed in `reasons`."""
    trips = sources["trips"]
    duplicate_ids = trips.groupBy("trip_id").count().filter("count > 1")
    flagged = flag_trip_faults(trips, sources["drivers"], sources["vehicles"])
    flagged = flag_matches(
        flagged, duplicate_ids, "trip_id", "duplicate_id", keys_like=trips
    )
    reasons = ", ".join(f"if({flag}, '{flag}', null)" for flag in TRIP_FAULT_TYPES)
    invalid_trips = flagged.filter(" or ".join(TRIP_FAULT_TYPES))
    return invalid_trips.selectExpr(
        *trips.columns, f"concat_ws(',', {reasons}) as reasons"
    )


def clean_table(df: DataFrame, source: str) -> DataFrame:
    """Drop rows with null or out-of-range values, then deduplicate and drop conflicting keys."""
    valid_rows = df.filter(
        f"not ({has_null_sql(source)} or {out_of_range_sql(source)})"
    )
    # A key's rows are identical if and only if their min and max structs are equal.
    row_struct = F.struct(*df.columns)
    min_max = valid_rows.groupBy(primary_key(source)).agg(
        F.min(row_struct).alias("low"), F.max(row_struct).alias("high")
    )
    return min_max.filter("low = high").selectExpr(
        primary_key(source), *(f"low.{column}" for column in df.columns[1:])
    )


def clean_analytical_rows(sources: Sources) -> DataFrame:
    """Build analytical rows for clean trips with clean driver, vehicle and environment records.

    Primary keys are unique after cleaning, so only the incidents join can still fan out a trip.
    """
    cleaned = {source: clean_table(df, source) for source, df in sources.items()}
    tables_to_materialise = ("drivers", "vehicles", "incidents")
    # Materialise these so their sizes are known and sampling doesn't recompute the cleaning.
    drivers, vehicles, incidents = run_concurrently(
        get_session(sources),
        lambda source: materialise(cleaned[source]),
        tables_to_materialise,
    )
    raw_trips = sources["trips"]
    joined = unsalted_join(
        cleaned["trips"], cleaned["environment"].hint("merge"), ["trip_id"], "inner"
    )
    hot_keys = find_hot_join_keys(raw_trips, [incidents], "trip_id")
    joined = skewed_left_join(joined, [incidents.hint("merge")], "trip_id", hot_keys)
    joined = lookup_join(joined, drivers, "driver_id", "inner", keys_like=raw_trips)
    return score_joined(
        lookup_join(joined, vehicles, "vehicle_id", "inner", keys_like=raw_trips)
    )


def quarantine_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and quarantined trips to separate tables and return the quarantined trips."""
    warehouse = Warehouse(spark, output_dir)
    sources = read_sources(spark, data_dir, "trips", "drivers", "vehicles")
    quarantine = warehouse.replace("trips_quarantine", find_faulty_trips(sources))
    # All rows with a duplicate id are quarantined, so an anti join on the id alone is sufficient.
    trips_with_id = sources["trips"].filter("trip_id is not null")
    warehouse.replace("trips_passed", anti_join(trips_with_id, quarantine, "trip_id"))
    return quarantine
