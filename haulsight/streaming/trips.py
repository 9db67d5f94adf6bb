"""Streaming jobs that ingest, validate and score trips and rank risk factors."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from haulsight.functions.dates import MONTH_COLUMNS, with_month
from haulsight.functions.scores import RISK_COLUMNS, with_risk_scores
from haulsight.operators.correlation import merge_moments, rank_scores, score_moments
from haulsight.plans.analytical import (
    JOIN_KEYS,
    build_analytical_rows,
    join_sources,
    prune_sources,
)
from haulsight.quality.cleaning import flag_trip_faults
from haulsight.session import materialise
from haulsight.sources.revisions import RevisableTable, RunningTotals, sum_by
from haulsight.sources.sorted_copy import SortedCopy
from haulsight.sources.tables import Sources
from haulsight.sources.warehouse import Warehouse
from haulsight.streaming.runner import (
    StreamDefinition,
    StreamJob,
    for_each_batch,
    deduplicate_messages,
)

LANDED_TABLE = "landed_trips"
FAULT_COUNT_TABLE = "daily_trip_faults"
QUARANTINE_TABLE = "trip_feed_quarantine"
SCORED_TABLE = "scored_trip_messages"
RANKING_TABLE = "live_factor_ranking"


def get_landed_table(warehouse: Warehouse) -> RevisableTable:
    return RevisableTable(warehouse, LANDED_TABLE, MONTH_COLUMNS)


def land_trips(warehouse: Warehouse, messages: DataFrame) -> StreamJob:
    """Append deduplicated messages to a table partitioned by trip year and month."""
    deduplicated_df = with_month(deduplicate_messages(messages))
    return for_each_batch(
        warehouse, LANDED_TABLE, deduplicated_df, get_landed_table(warehouse).append
    )


def landed_trips(warehouse: Warehouse) -> DataFrame:
    """Read the rows written by `land_trips`."""
    return get_landed_table(warehouse).read()


def monitor_quality(
    warehouse: Warehouse, messages: DataFrame, drivers: DataFrame, vehicles: DataFrame
) -> StreamJob:
    """Quarantine invalid messages with their fault flags and update counts by recording date."""
    totals = RunningTotals(warehouse, FAULT_COUNT_TABLE, sum_by("recorded_on"))
    fault_condition = (
        "(null_value or out_of_range or unknown_driver or unknown_vehicle)"
    )

    def validate_batch(batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = materialise(flag_trip_faults(batch_df, drivers, vehicles))
        warehouse.append_batch(
            QUARANTINE_TABLE, flagged_df.filter(fault_condition), batch_id
        )
        counts_df = flagged_df.selectExpr(
            "date(recorded_at) as recorded_on",
            "1 as messages",
            "int(null_value) as with_nulls",
            "int(out_of_range) as out_of_range",
            "int(unknown_driver) as unknown_driver",
            "int(unknown_vehicle) as unknown_vehicle",
            f"int(not {fault_condition}) as clean",
        )
        warehouse.replace(FAULT_COUNT_TABLE, totals.advance(batch_id, counts_df))

    return for_each_batch(
        warehouse, FAULT_COUNT_TABLE, deduplicate_messages(messages), validate_batch
    )


def daily_faults(warehouse: Warehouse) -> DataFrame:
    """Read the daily counts written by `monitor_quality`."""
    return warehouse.read(FAULT_COUNT_TABLE)


def _make_batch_source_reader(
    warehouse: Warehouse, static: Sources
) -> Callable[[DataFrame], Sources]:
    """Return a function that applies `prune_sources` to a micro-batch.

    For the large tables keyed by `trip_id`, only files containing the batch's trips are read.
    """
    sorted_copies = {
        table: SortedCopy(warehouse, table, df, "trip_id")
        for table, df in static.items()
        if JOIN_KEYS[table] == "trip_id"
    }

    def read_sources(batch_df: DataFrame) -> Sources:
        pruned_tables = {
            table: sorted_copy.near(batch_df)
            for table, sorted_copy in sorted_copies.items()
        }
        return prune_sources(batch_df, {**static, **pruned_tables})

    return read_sources


def score_arrivals(
    warehouse: Warehouse, messages: DataFrame, **static: DataFrame
) -> StreamJob:
    """Append each message's twelve risk scores, one row per driver/vehicle/environment match."""
    columns = ("message_id", "trip_id", "driver_id", "vehicle_id", *RISK_COLUMNS)
    read_sources = _make_batch_source_reader(warehouse, static)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = with_risk_scores(join_sources(read_sources(batch_df)))
        warehouse.append_batch(SCORED_TABLE, scored_df.selectExpr(*columns), batch_id)

    return for_each_batch(
        warehouse, SCORED_TABLE, deduplicate_messages(messages), score_batch
    )


def scored_messages(warehouse: Warehouse) -> DataFrame:
    """Read the rows written by `score_arrivals`."""
    return warehouse.read(SCORED_TABLE).drop("batch_id")


def rank_live(warehouse: Warehouse, trips: DataFrame, **static: DataFrame) -> StreamJob:
    """Update the factor ranking incrementally, keeping only 24 rows of moments as state."""
    moments = RunningTotals(warehouse, RANKING_TABLE, merge_moments)
    read_sources = _make_batch_source_reader(warehouse, static)

    def update_ranking(batch_df: DataFrame, batch_id: int) -> None:
        batch_moments_df = score_moments(build_analytical_rows(read_sources(batch_df)))
        warehouse.replace(
            RANKING_TABLE, rank_scores(moments.advance(batch_id, batch_moments_df))
        )

    return for_each_batch(warehouse, RANKING_TABLE, trips, update_ranking)


def live_ranking(warehouse: Warehouse) -> DataFrame:
    """Read the ranking written by `rank_live`, stored as a single file sorted by rank."""
    return warehouse.read(RANKING_TABLE)


LANDING_STREAM = StreamDefinition(land_trips, ["trip_feed"])
QUALITY_MONITOR_STREAM = StreamDefinition(
    monitor_quality, ["trip_feed"], static=["drivers", "vehicles"]
)
SCORING_STREAM = StreamDefinition(
    score_arrivals, ["trip_feed"], static=["drivers", "vehicles", "environment"]
)
LIVE_RANKING_STREAM = StreamDefinition(rank_live, ["trips"], static=list(JOIN_KEYS))


def stream_land_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the trip feed into year/month partitions exactly once, even across a restart."""
    return landed_trips(LANDING_STREAM.replay(Warehouse(spark, output_dir), data_dir))


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run null, range and referential integrity checks on incoming trips; return daily counts."""
    return daily_faults(
        QUALITY_MONITOR_STREAM.replay(Warehouse(spark, output_dir), data_dir)
    )


def stream_score_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich each incoming trip with driver, vehicle and environment data, and score it."""
    return scored_messages(
        SCORING_STREAM.replay(Warehouse(spark, output_dir), data_dir)
    )


def stream_factor_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the risk factor ranking as trips arrive, without reprocessing earlier trips."""
    return live_ranking(
        LIVE_RANKING_STREAM.replay(Warehouse(spark, output_dir), data_dir)
    )
