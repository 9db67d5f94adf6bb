"""Match streaming incident reports to trips and maintain running totals per severity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.functions import exact_sums
from haulsight.functions.dates import week_start
from haulsight.functions.numeric import finite_sql
from haulsight.maintenance.merged_table import MergedTable, not_withdrawn
from haulsight.operators.joins import anti_join
from haulsight.operators.reshape import union_all
from haulsight.sources.revisions import RunningTotals, sum_by
from haulsight.sources.warehouse import Warehouse
from haulsight.streaming.runner import StreamDefinition, StreamJob, for_each_batch

REPORT_TABLE = "trip_and_incident_reports"
MATCH_TABLE = "incident_matches"
TOTALS_TABLE = "severity_totals"

# Time range, relative to the incident report, in which a trip report matches.
EARLIEST_MATCH = "reported_at - interval 7 days"
LATEST_MATCH = "reported_at + interval 2 hours"


def _select_incident_reports(reports: DataFrame) -> DataFrame:
    return reports.filter("is_incident").selectExpr(
        "message_id as incident_message_id",
        "recorded_at as reported_at",
        "incident_id",
        "trip_id",
        "severity",
    )


def join_reports(incidents: DataFrame, trips: DataFrame) -> DataFrame:
    """Join the incident reports in `incidents` to the trip reports in `trips`.

    The week is part of the join key, so reports from distant weeks are never compared, however
    many a trip has. Adaptive execution can split a hot key on either side of this inner join.
    """
    weeks = F.sequence(
        week_start(EARLIEST_MATCH), week_start(LATEST_MATCH), F.expr("interval 7 days")
    )
    trip_reports = trips.filter("not is_incident").drop("incident_id", "severity")
    return (
        _select_incident_reports(incidents)
        .withColumn("week", F.explode(weeks))
        .join(trip_reports, ["trip_id", "week"])
        .filter(f"recorded_at between {EARLIEST_MATCH} and {LATEST_MATCH}")
        .selectExpr(
            "incident_message_id",
            "message_id as trip_message_id",
            "incident_id",
            "trip_id",
            "severity",
            "driver_id",
            "vehicle_id",
            "bigint(floor(cast(reported_at - recorded_at as decimal(18, 6)))) as lag_seconds",
        )
    )


def match_reports(
    warehouse: Warehouse, trips: DataFrame, incidents: DataFrame
) -> StreamJob:
    """Write each matched pair of reports in the micro-batch in which the second one arrives.

    A stream-stream outer join requires watermarks. Instead, both sides are stored in a table
    partitioned by week, and each batch is joined only with nearby weeks.
    """
    trip_reports = trips.selectExpr(
        "false as is_incident",
        "message_id",
        "recorded_at",
        "trip_id",
        "driver_id",
        "vehicle_id",
    )
    incident_reports = not_withdrawn(incidents).selectExpr(
        "true as is_incident",
        "message_id",
        "recorded_at",
        "trip_id",
        "incident_id",
        "severity",
    )
    stream = (
        trip_reports.unionByName(incident_reports, allowMissingColumns=True)
        .dropDuplicates(["is_incident", "message_id"])
        .withColumn("week", week_start("recorded_at"))
    )

    def match_batch(batch: DataFrame, batch_id: int) -> None:
        weeks_expr = "explode(sequence(week - 14, week + 14, interval 7 days))"
        weeks = [week for (week,) in batch.selectExpr(weeks_expr).distinct().collect()]
        warehouse.append_batch(REPORT_TABLE, batch, batch_id, ["week"])
        candidates = warehouse.read(REPORT_TABLE).filter(F.col("week").isin(weeks))
        history = candidates.filter(f"batch_id < {batch_id}")
        matches = join_reports(batch, candidates).unionByName(
            join_reports(history, batch)
        )
        warehouse.append_batch(MATCH_TABLE, matches, batch_id)

    return for_each_batch(warehouse, MATCH_TABLE, stream, match_batch)


def matched_reports(warehouse: Warehouse) -> DataFrame:
    """Return all stored matches, plus the unmatched incident reports with null trip columns."""
    matches = warehouse.read(MATCH_TABLE).drop("batch_id")
    incidents = _select_incident_reports(warehouse.read(REPORT_TABLE)).drop(
        "reported_at"
    )
    unmatched = anti_join(incidents, matches, "incident_message_id")
    return matches.unionByName(unmatched, allowMissingColumns=True)


def _contributions(incidents: DataFrame, sign: int) -> DataFrame:
    """Return each active incident's delta to the totals: `sign` is 1 to add or -1 to retract."""
    classified = not_withdrawn(incidents).filter(
        "incident_type is not null and severity is not null"
    )
    return classified.selectExpr(
        "severity",
        f"{sign} as incident_count",
        f"if(injury_reported, {sign}, 0) as injuries",
        *exact_sums.split_sql(finite_sql("damage_cost_usd"), str(sign)),
    )


def total_severities(warehouse: Warehouse, messages: DataFrame) -> StreamJob:
    """Maintain totals per severity. An update retracts the old report and adds the new one.

    The totals are written before each merge, under the revision that the merge will create, so
    they stay consistent with the incident table wherever the job is interrupted.
    """
    incidents = MergedTable(warehouse, "reported_incidents", "incidents")
    totals = RunningTotals(warehouse, TOTALS_TABLE, sum_by("severity", "magnitude"))

    def update_totals(batch: DataFrame, _: int) -> None:
        if not incidents.table.exists():
            totals.advance(0, _contributions(batch.limit(0), 1))
            incidents.start_from(batch.limit(0))
        changes = incidents.changes_from(batch)
        if changes.folders:
            deltas = [
                _contributions(changes.winners, 1),
                _contributions(changes.replaced, -1),
            ]
            totals.advance(incidents.table.revision() + 1, union_all(deltas))
            incidents.apply(changes)
        current_totals = totals.after(incidents.table.revision()).groupBy("severity")
        current_totals = current_totals.agg(
            F.expr("sum(incident_count) as incident_count"),
            F.expr("sum(injuries) as injuries"),
            F.expr(f"{exact_sums.TOTAL_SQL} as damage_cost"),
        )
        warehouse.replace(TOTALS_TABLE, current_totals.filter("incident_count > 0"))

    return for_each_batch(warehouse, TOTALS_TABLE, messages, update_totals)


def severity_totals(warehouse: Warehouse) -> DataFrame:
    """Return the totals written by `total_severities`."""
    return warehouse.read(TOTALS_TABLE)


MATCHING_STREAM = StreamDefinition(match_reports, ["trip_feed", "incident_feed"])
SEVERITY_TOTALS_STREAM = StreamDefinition(total_severities, ["incident_feed"])


def stream_match_incidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match incident reports to the preceding week's trip reports, keeping unmatched incidents."""
    return matched_reports(
        MATCHING_STREAM.replay(Warehouse(spark, output_dir), data_dir)
    )


def stream_incident_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running incident, injury and damage totals as reports are revised or withdrawn."""
    return severity_totals(
        SEVERITY_TOTALS_STREAM.replay(Warehouse(spark, output_dir), data_dir)
    )
