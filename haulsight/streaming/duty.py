"""Sessionise each driver's streaming trip reports into duty periods separated by rest gaps."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.functions.dates import week_start
from haulsight.operators.joins import pruned_semi_join, lookup_join
from haulsight.operators.reshape import first_per_group
from haulsight.session import materialise, materialise_with_metrics
from haulsight.sources.revisions import RevisableTable
from haulsight.sources.warehouse import Warehouse
from haulsight.streaming.runner import (
    StreamDefinition,
    StreamJob,
    for_each_batch,
    deduplicate_messages,
)

REPORT_TABLE = "duty_reports"
SESSION_TABLE = "duty_sessions"
SESSION_KEY = ["driver_id", "first_report"]
REST_HOURS = 8
REST_INTERVAL = f"interval {REST_HOURS} hours"


def _as_spans(reports: DataFrame) -> DataFrame:
    return reports.selectExpr(
        "driver_id",
        "recorded_at as first_report",
        "recorded_at as last_report",
        "1 as messages",
        "int(speed_violation is true) as violations",
        "0 as trip_count",
        "trip_id",
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each driver's spans into sessions that end at a gap of more than `REST_HOURS`.

    A span is a report or a stored session. Its trips are given as a `trip_id` or a `trip_count`.
    A time bucket of `REST_HOURS` cannot contain such a gap, so gaps are only checked between
    buckets. A driver has at most three per day, even a shared account whose session never ends.
    """
    bucket_keys = ["driver_id", "day", "third"]
    bucketed = spans.selectExpr(
        "*",
        "date(first_report) as day",
        f"hour(first_report) div {REST_HOURS} as third",
    )
    window = "partition by driver_id order by earliest"
    prev_end = (
        f"max(latest) over ({window} rows between unbounded preceding and 1 preceding)"
    )
    session_starts = (
        bucketed.groupBy(*bucket_keys)
        .agg(
            F.expr("min(first_report) as earliest"),
            F.expr("max(last_report) as latest"),
        )
        .selectExpr(
            "*",
            f"if(earliest <= {prev_end} + {REST_INTERVAL}, null, earliest) as opens",
        )
        .selectExpr(*bucket_keys, f"max(opens) over ({window}) as start")
    )
    return (
        lookup_join(bucketed, session_starts, bucket_keys, "inner")
        .groupBy("driver_id", F.expr("start as first_report"))
        .agg(
            F.expr("max(last_report) as last_report"),
            F.expr("sum(messages) as messages"),
            F.expr("sum(trip_count) + count(distinct trip_id) as trip_count"),
            F.expr("sum(violations) as violations"),
        )
    )


def _spans_to_merge(
    sessions: DataFrame, history: DataFrame, reports: DataFrame
) -> DataFrame:
    """Combine the pre-aggregated `sessions` and the individual `reports` into spans.

    If a report's trip is already in one of the sessions, it is subtracted from that session's
    count and emitted as a separate span to avoid double counting.
    """
    counted_reports = lookup_join(
        pruned_semi_join(history, reports, "trip_id"),
        sessions,
        "driver_id",
        "inner",
        condition="recorded_at between first_report and last_report",
    )
    trips = counted_reports.select(
        "driver_id", "first_report", "last_report", "trip_id"
    ).distinct()
    return (
        _as_spans(reports)
        .unionByName(sessions.drop("week", "last_batch"), allowMissingColumns=True)
        .unionByName(
            trips.selectExpr(
                "*", "0 as messages", "0 as violations", "-1 as trip_count"
            )
        )
    )


def _with_batch_metadata(sessions: DataFrame, batch_id: int) -> DataFrame:
    metadata = {"last_batch": F.expr(f"{batch_id}L"), "week": week_start("last_report")}
    return sessions.withColumns(metadata)


def _find_affected_sessions(table: RevisableTable, batch: DataFrame) -> DataFrame:
    """Return the stored sessions within `REST_HOURS` of a new report from the same driver."""
    buckets = batch.groupBy(
        "driver_id",
        F.to_date("recorded_at"),
        F.expr(f"hour(recorded_at) div {REST_HOURS}"),
    )
    time_ranges, first_week = materialise_with_metrics(
        buckets.agg(
            F.expr(f"min(recorded_at) - {REST_INTERVAL} as since"),
            F.expr(f"max(recorded_at) + {REST_INTERVAL} as until"),
        ).select("driver_id", "since", "until"),
        F.min(week_start("since")),
    )
    candidates = table.read(
        [path for path in table.folders() if path >= f"week={first_week}"]
    )
    overlaps = "last_report >= since and first_report <= until"
    affected = lookup_join(
        candidates, time_ranges, "driver_id", "inner", condition=overlaps
    )
    return affected.select(candidates.columns).distinct()


def _extend_sessions(
    table: RevisableTable, history: DataFrame, batch: DataFrame, batch_id: int
) -> None:
    """Merge new reports into the affected sessions, rewriting only the changed week partitions.

    Each driver's earliest affected session is reused as an aggregate, regardless of its length.
    Only the reports of their other affected sessions are reprocessed.
    """
    affected, last_batch, week_ranges = materialise_with_metrics(
        _find_affected_sessions(table, batch),
        F.max("last_batch"),
        F.collect_set(F.array(week_start("first_report"), "week")),
    )
    if last_batch == batch_id:
        return
    weeks = {
        a + timedelta(days)
        for a, b in week_ranges
        for days in range(0, (b - a).days + 1, 7)
    }
    reports = history.filter(F.col("week").isin(list(weeks)))
    earliest = materialise(first_per_group(affected, ["driver_id"], ["first_report"]))
    later_sessions = affected.join(earliest, SESSION_KEY, "left_anti").drop("week")
    in_session = "recorded_at between first_report and last_report"
    to_reprocess = lookup_join(
        reports, later_sessions, "driver_id", "inner", condition=in_session
    )
    to_merge = materialise(batch.unionByName(to_reprocess.select(*batch.columns)))
    sessions, target_partitions = materialise_with_metrics(
        _with_batch_metadata(
            merge_spans(_spans_to_merge(earliest, reports, to_merge)), batch_id
        ),
        F.collect_set(table.folder),
    )
    partitions = {f"week={week}" for _, week in week_ranges}.union(target_partitions)
    unchanged = table.read(partitions).join(affected, SESSION_KEY, "left_anti")
    table.rewrite(unchanged.unionByName(sessions), partitions)


def track_sessions(warehouse: Warehouse, messages: DataFrame) -> StreamJob:
    """Maintain a session table, partitioned by end week, that late reports can still update.

    Spark's session windows need a watermark or a full rewrite on every batch. Instead, each
    session stores the id of the last batch that updated it, which is used to detect retries.
    """
    table = RevisableTable(warehouse, SESSION_TABLE, ["week"])
    is_eligible = (
        "driver_id is not null and datediff(date(recorded_at), trip_date) in (0, 1)"
    )
    stream = (
        deduplicate_messages(messages.filter(is_eligible))
        .select("driver_id", "recorded_at", "trip_id", "speed_violation")
        .withColumn("week", week_start("recorded_at"))
    )

    def update_sessions(batch: DataFrame, batch_id: int) -> None:
        warehouse.append_batch(REPORT_TABLE, batch, batch_id, ["week"])
        if table.exists():
            history = warehouse.read(REPORT_TABLE).filter(f"batch_id < {batch_id}")
            _extend_sessions(table, history, batch, batch_id)
        else:
            table.create_if_missing(
                _with_batch_metadata(merge_spans(_as_spans(batch)), batch_id)
            )

    return for_each_batch(warehouse, SESSION_TABLE, stream, update_sessions)


def duty_sessions(warehouse: Warehouse) -> DataFrame:
    """Return the stored sessions, including those that are still open."""
    return warehouse.read(SESSION_TABLE).drop("week", "last_batch")


SESSIONS_STREAM = StreamDefinition(track_sessions, ["trip_feed"])


def stream_driver_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group each driver's trip reports into duty sessions to identify long periods without rest."""
    return duty_sessions(SESSIONS_STREAM.replay(Warehouse(spark, output_dir), data_dir))
