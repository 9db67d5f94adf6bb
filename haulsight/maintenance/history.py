"""Driver history as a type 2 slowly changing dimension (SCD), and point-in-time lookups."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulsight.operators.joins import lookup_join
from haulsight.operators.ordered import with_window_columns
from haulsight.operators.reshape import latest_messages
from haulsight.schemas import SOURCE_COLUMNS
from haulsight.session import (
    materialise,
    materialise_with_metrics,
    temporary_folder,
    temporary_steps,
)
from haulsight.sources.journal import JournalledTable
from haulsight.sources.replay import split_into_loads
from haulsight.sources.tables import read_table
from haulsight.sources.warehouse import Warehouse

HISTORY_TABLE = "driver_history"
MESSAGE_TABLE = "driver_messages"
TRACKED_COLUMNS = tuple(SOURCE_COLUMNS["drivers"])[1:]


def build_validity_periods(messages: DataFrame) -> DataFrame:
    """Return one row per driver version, valid from its message's timestamp to the next version's.

    A message starts a new version if its tracked columns differ from the previous message's.
    Messages with the same driver and timestamp are deduplicated, keeping the highest id.
    """
    states = latest_messages(messages, "driver_id", "recorded_at").selectExpr(
        "driver_id",
        "recorded_at as valid_from",
        f"struct({', '.join(TRACKED_COLUMNS)}) as state",
    )
    window_keys = (["driver_id"], ["valid_from"])
    with_previous = with_window_columns(states, *window_keys, previous=["state"])
    versions = with_previous.filter("state is distinct from previous_state").drop(
        "previous_state"
    )
    return with_window_columns(
        versions, *window_keys, numbered=True, following=["valid_from"]
    ).selectExpr(
        "driver_id",
        "int(position) as version",
        "valid_from",
        "following_valid_from as valid_to",
        "valid_to is null as is_current",
        "state.*",
    )


def get_history_table(warehouse: Warehouse) -> JournalledTable:
    """Return the history table. Each row records the table `revision` that wrote it."""
    return JournalledTable(
        warehouse, HISTORY_TABLE, ["driver_id", "version"], ["revision"]
    )


def update_history(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Apply update messages, including late-arriving ones, and return the history.

    Each driver's periods are rebuilt from their earliest message in the batch, and only the rebuilt
    periods are written to the table's journal. All messages are archived, because a no-op message
    can start a version once a late message precedes it. Reapplying messages leaves the history
    unchanged.
    """
    history = get_history_table(warehouse)
    month = F.trunc(F.to_date("recorded_at"), "MM")
    messages = messages.filter("driver_id is not null")
    warehouse.append(
        MESSAGE_TABLE, messages.withColumn("month_start", month), ["month_start"]
    )
    with temporary_steps(warehouse.spark):
        archive = warehouse.read(MESSAGE_TABLE)
        if history.table.exists():
            _rebuild_periods(history, archive, messages)
        else:
            history.start_from(
                build_validity_periods(archive).withColumn("revision", F.lit(0))
            )
    return history.current().drop("revision")


def _rebuild_periods(
    history: JournalledTable, archive: DataFrame, messages: DataFrame
) -> None:
    """Rebuild each updated driver's periods from their earliest new message onwards.

    The period in effect just before that message seeds the rebuild, so older messages need not
    be replayed.
    """
    cutoffs = messages.groupBy("driver_id").agg(F.expr("min(recorded_at) as since"))
    cutoffs, first_month = materialise_with_metrics(
        cutoffs, F.expr("trunc(date(min(since)), 'MM')")
    )
    if first_month is None:
        return
    is_affected = "valid_to is null or valid_to >= since"
    affected_periods = materialise(
        lookup_join(
            history.current(), cutoffs, "driver_id", "inner", condition=is_affected
        )
    )
    seed_periods = affected_periods.filter("valid_from < since")
    recent = archive.filter(F.col("month_start") >= first_month)
    to_replay = lookup_join(
        recent, cutoffs, "driver_id", "inner", condition="recorded_at >= since"
    )
    seeds = seed_periods.selectExpr(
        "driver_id", "valid_from as recorded_at", *TRACKED_COLUMNS
    )
    periods = build_validity_periods(
        to_replay.unionByName(seeds, allowMissingColumns=True)
    )
    version_offsets = seed_periods.selectExpr("driver_id", "version - 1 as earlier")
    periods = lookup_join(periods, version_offsets, "driver_id", keys_like=recent)
    periods = periods.withColumn("version", F.expr("version + coalesce(earlier, 0)"))
    revision = F.lit(history.table.revision() + 1)
    periods = materialise(periods.drop("earlier").withColumn("revision", revision))
    deleted_periods = affected_periods.join(
        periods, ["driver_id", "version"], "left_anti"
    )
    history.record(
        periods, deleted_periods.drop("since").withColumn("revision", revision)
    )


def attach_reported_fatigue(trips: DataFrame, updates: DataFrame) -> DataFrame:
    """As-of join each trip to the last fatigue score reported at or before 00:00 on its date.

    Reports are first deduplicated to one per driver and day, which bounds their number even for a
    shared account. The join key is driver and month, so each trip is compared with at most one
    month of reports.
    """
    effective_date = "date_add(date(recorded_at - interval 1 microsecond), 1)"
    scored = updates.filter("fatigue_score is not null").withColumn(
        "since", F.expr(effective_date)
    )
    reports = latest_messages(scored, "driver_id", "since").select(
        "driver_id",
        "fatigue_score",
        F.expr("recorded_at as reported_at"),
        "since",
        F.lead("since")
        .over(Window.partitionBy("driver_id").orderBy("since"))
        .alias("until"),
    )
    trips = trips.selectExpr(
        "trip_id", "driver_id", "trip_date", "trunc(trip_date, 'MM') as month"
    )
    monthly_reports = (
        trips.select("driver_id", "month")
        .distinct()
        .join(reports, "driver_id")
        .filter("since <= last_day(month) and (until is null or month < until)")
    )
    in_effect = "since <= trip_date and (until is null or trip_date < until)"
    return lookup_join(
        trips, monthly_reports, ["driver_id", "month"], condition=in_effect
    ).selectExpr(
        "trip_id",
        "driver_id",
        "trip_date",
        "fatigue_score",
        "reported_at",
        "datediff(trip_date, date(reported_at)) as report_age_days",
    )


def driver_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the recorded driver updates in batches to build the table of validity periods."""
    warehouse = Warehouse(spark, output_dir)
    updates = read_table(spark, data_dir, "driver_updates")
    with temporary_steps(spark):
        for path in split_into_loads(updates, temporary_folder(spark, "loads")):
            history = update_history(
                warehouse, spark.read.schema(updates.schema).parquet(path)
            )
    return history


def fatigue_at_trip_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip with its driver's point-in-time fatigue score, not the current value."""
    return attach_reported_fatigue(
        read_table(spark, data_dir, "trips"),
        read_table(spark, data_dir, "driver_updates"),
    )
