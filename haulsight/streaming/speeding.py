"""Monitor streaming trip reports for regional speeding rates and repeat offenders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.functions.dates import MONTH_COLUMNS, week_start, with_month
from haulsight.operators.joins import anti_join, semi_join, lookup_join
from haulsight.operators.ordered import with_window_columns
from haulsight.session import materialise, materialise_with_metrics
from haulsight.sources.revisions import RevisableTable
from haulsight.sources.warehouse import Warehouse
from haulsight.streaming.runner import (
    StreamDefinition,
    StreamJob,
    for_each_batch,
    deduplicate_messages,
)

WINDOW_TABLE = "speeding_windows"
VIOLATION_TABLE = "speeding_violations"
ALERT_THRESHOLD = 3


def count_windows(messages: DataFrame, drivers: DataFrame) -> DataFrame:
    """Count messages, non-null flags and violations by region in 6-hour windows sliding hourly."""
    active_drivers = semi_join(drivers, messages, "driver_id")
    regions = active_drivers.groupBy("driver_id").agg(F.expr("min(region) as region"))
    return (
        lookup_join(
            messages, regions.filter("region is not null"), "driver_id", "inner"
        )
        .groupBy(F.window("recorded_at", "6 hours", "1 hour"), "region")
        .agg(
            F.expr("count(*) as messages"),
            F.expr("count(speed_violation) as flags"),
            F.expr("count_if(speed_violation) as violations"),
        )
        .selectExpr(
            "window.start as window_start",
            "window.end as window_end",
            "* except (window)",
        )
    )


def watch_windows(
    warehouse: Warehouse, messages: DataFrame, drivers: DataFrame
) -> StreamJob:
    """Merge each batch's counts into the stored windows, regardless of their age.

    All window state lives in the table. Each row stores the id of the last batch merged into it,
    which is used to detect retries.
    """
    table = RevisableTable(warehouse, WINDOW_TABLE, MONTH_COLUMNS)

    def merge_counts(batch: DataFrame, batch_id: int) -> None:
        counts = with_month(count_windows(batch, drivers), "window_start")
        counts, partitions = materialise_with_metrics(
            counts.selectExpr("*", f"{batch_id}L as last_batch"),
            F.collect_set(table.folder),
        )
        if not table.exists():
            table.create_if_missing(counts)
            return
        existing = table.read(partitions)
        if existing.filter(f"last_batch = {batch_id}").isEmpty():
            keys = ("window_start", "window_end", "region", *MONTH_COLUMNS)
            sums = (
                F.sum(name).alias(name) for name in ("messages", "flags", "violations")
            )
            grouped = existing.unionByName(counts).groupBy(*keys)
            table.rewrite(
                grouped.agg(*sums, F.max("last_batch").alias("last_batch")), partitions
            )

    return for_each_batch(
        warehouse, WINDOW_TABLE, deduplicate_messages(messages), merge_counts
    )


def count_recent_violations(violations: DataFrame) -> DataFrame:
    """Add `violations_7d`: the driver's violation count in (violated_at - 7 days, violated_at].

    Each violation emits a +1 delta when it occurs and a -1 delta a week later. The running sum of
    the deltas gives the count and can be distributed across tasks even for a shared account.
    """
    deltas = (
        violations.selectExpr(
            "driver_id",
            "stack(2, violated_at, 1, violated_at + interval 7 days, -1) as (violated_at, move)",
        )
        .groupBy("driver_id", "violated_at")
        .agg(F.expr("sum(move) as move"))
    )
    running_totals = with_window_columns(
        deltas, ["driver_id"], ["violated_at"], sums=["move"]
    )
    counts = running_totals.selectExpr(
        "driver_id", "violated_at", "move_so_far as violations_7d"
    )
    return lookup_join(violations, counts, ["violated_at", "driver_id"], "inner")


def _shift_dates(weeks: list[date], *day_offsets: int) -> list[date]:
    ordinals = {week.toordinal() + offset for week in weeks for offset in day_offsets}
    return [
        date.fromordinal(day) for day in ordinals if 1 <= day <= date.max.toordinal()
    ]


def _alert_folders(weeks: list[date]) -> list[str]:
    return [
        f"is_alert={flag}/week={week}" for flag in ("true", "false") for week in weeks
    ]


def raise_alerts(warehouse: Warehouse, messages: DataFrame) -> StreamJob:
    """Maintain a violations table whose `is_alert=true` partition holds the alerts.

    A late message can add a violation or backdate an existing one. That affects counts only for
    the next seven days, so each batch recomputes only its own drivers, for each week in which one
    of its violations has been reported and the following week.
    """
    table = RevisableTable(warehouse, VIOLATION_TABLE, ["is_alert", "week"])
    keys = ("driver_id", "trip_id")
    first_reports = (
        messages.filter(
            "speed_violation and driver_id is not null and trip_id is not null"
        )
        .groupBy(*keys)
        .agg(
            F.expr("min(recorded_at) as violated_at"),
            F.collect_set(week_start("recorded_at")).alias("weeks"),
        )
    )

    def update_alerts(batch: DataFrame, _: int) -> None:
        batch_weeks = [
            week for (week,) in batch.select(F.explode("weeks")).distinct().collect()
        ]
        affected_weeks = _shift_dates(batch_weeks, 0, 7)
        violations = batch.drop("weeks")
        if table.exists():
            candidates = table.read(_alert_folders(_shift_dates(batch_weeks, -7, 0, 7)))
            existing = semi_join(candidates, batch, "driver_id").select(
                *violations.columns
            )
            violations = violations.union(existing).groupBy(*keys)
            violations = materialise(
                violations.agg(F.expr("min(violated_at) as violated_at"))
            )
        partition_columns = {
            "is_alert": F.col("violations_7d") >= ALERT_THRESHOLD,
            "week": week_start("violated_at"),
        }
        df = (
            count_recent_violations(violations)
            .withColumns(partition_columns)
            .filter(F.col("week").isin(affected_weeks))
        )
        if table.exists():
            unchanged = anti_join(
                table.read(_alert_folders(affected_weeks)), batch, "driver_id"
            )
            df = df.unionByName(unchanged)
        table.rewrite(df, _alert_folders(affected_weeks))

    return for_each_batch(
        warehouse, VIOLATION_TABLE, first_reports, update_alerts, "update"
    )


def speeding_windows(warehouse: Warehouse) -> DataFrame:
    """Return the stored windows with the violation rate among messages with a non-null flag."""
    return warehouse.read(WINDOW_TABLE).selectExpr(
        "window_start",
        "window_end",
        "region",
        "messages",
        "violations",
        "try_divide(violations, flags) as violation_rate",
    )


def speeding_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the stored alerts."""
    return warehouse.read(VIOLATION_TABLE).filter("is_alert").drop("is_alert", "week")


WINDOWS_STREAM = StreamDefinition(watch_windows, ["trip_feed"], static=["drivers"])
ALERTS_STREAM = StreamDefinition(raise_alerts, ["trip_feed"])


def stream_speeding_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the speeding rate of trip reports per region over sliding windows."""
    return speeding_windows(
        WINDOWS_STREAM.replay(Warehouse(spark, output_dir), data_dir)
    )


def stream_speeding_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise an alert for each speeding violation that is a driver's third or later in 7 days."""
    return speeding_alerts(ALERTS_STREAM.replay(Warehouse(spark, output_dir), data_dir))
