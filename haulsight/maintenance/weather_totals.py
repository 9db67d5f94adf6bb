"""Incrementally maintain the totals per weather condition as incident reports change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.functions import exact_sums
from haulsight.maintenance.merged_table import Changes, MergedTable, not_withdrawn
from haulsight.operators.joins import anti_join, pruned_semi_join, lookup_join
from haulsight.plans.analytical import join_without_dimensions, prune_sources
from haulsight.session import materialise, temporary_steps
from haulsight.sources.revisions import RunningTotals, sum_by
from haulsight.sources.tables import Sources, read_sources, read_table
from haulsight.sources.warehouse import Warehouse

TOTALS_TABLE = "weather_totals"


def _signed_measures(sign: str) -> tuple[str, ...]:
    """Return SQL for an incident row's contribution to the totals. A `sign` of -1 retracts it."""
    return (
        f"{sign} * int(incident_type is not null) as total_incidents",
        f"{sign} * int(damage_cost_usd is not null) as cost_count",
        *exact_sums.split_sql("damage_cost_usd", sign),
    )


class WeatherTotals:
    """The stored incidents and the weather totals derived from them.

    Totals are written before each merge, under the revision that the merge will create. The totals
    for the incident table's current revision are therefore correct even if a job is interrupted.
    """

    def __init__(self, warehouse: Warehouse, sources: Sources):
        self.warehouse, self.sources = warehouse, sources
        self.incidents = MergedTable(warehouse, "weather_totals_incidents", "incidents")
        self.totals = RunningTotals(
            warehouse, TOTALS_TABLE, sum_by("weather_condition", "magnitude")
        )

    def start(self) -> DataFrame:
        """Return the totals, computing them from scratch if they are not stored yet."""
        if not self.incidents.table.exists():
            joined = join_without_dimensions(self.sources).filter(
                "weather_condition is not null"
            )
            self.totals.advance(
                0,
                joined.selectExpr(
                    "weather_condition", "1 as total_trips", *_signed_measures("1")
                ),
            )
            self.incidents.start_from(self.sources["incidents"])
        return self._publish()

    def apply(self, messages: DataFrame) -> DataFrame:
        """Merge incident messages and return the totals, updated for the affected trips."""
        with temporary_steps(self.warehouse.spark):
            changes = self.incidents.changes_from(messages)
            if changes.folders:
                self.totals.advance(
                    self.incidents.table.revision() + 1, self._difference(changes)
                )
                self.incidents.apply(changes)
        return self._publish()

    def _difference(self, changes: Changes) -> DataFrame:
        upserts = not_withdrawn(changes.winners)
        changed_incidents = upserts.unionByName(not_withdrawn(changes.replaced))
        affected_trip_ids = materialise(changed_incidents.select("trip_id").distinct())
        before = pruned_semi_join(
            self.incidents.current(), affected_trip_ids, "trip_id"
        )
        after = anti_join(before, changes.winners, "incident_id").unionByName(upserts)
        signed = before.selectExpr("*", "-1 as sign")
        signed = signed.unionByName(after.selectExpr("*", "1 as sign"))
        # A trip without incidents still has one joined row.
        row_delta_sql = (
            "greatest(count_if(sign > 0), 1) - greatest(count_if(sign < 0), 1)"
        )
        row_deltas = signed.groupBy("trip_id").agg(
            F.expr(f"{row_delta_sql} as total_trips")
        )
        deltas = signed.selectExpr("trip_id", *_signed_measures("sign"))
        deltas = deltas.unionByName(row_deltas, allowMissingColumns=True)
        per_trip = sum_by("trip_id", "magnitude")(deltas)
        trips = pruned_semi_join(self.sources["trips"], affected_trip_ids, "trip_id")
        lookups = {
            table: self.sources[table]
            for table in ("drivers", "vehicles", "environment")
        }
        joined = join_without_dimensions(prune_sources(trips, lookups))
        weather = joined.select("trip_id", "weather_condition").dropna()
        return lookup_join(weather, per_trip, "trip_id", "inner", keys_like=trips).drop(
            "trip_id"
        )

    def _publish(self) -> DataFrame:
        mean_cost_sql = (
            f"coalesce(try_divide({exact_sums.TOTAL_SQL}, sum(cost_count)), 0)"
        )
        partial_sums = self.totals.after(self.incidents.table.revision())
        totals = partial_sums.groupBy("weather_condition").agg(
            F.expr("sum(total_trips) as total_trips"),
            F.expr("sum(total_incidents) as total_incidents"),
            F.expr(f"{mean_cost_sql} as avg_damage_cost"),
        )
        return self.warehouse.replace(TOTALS_TABLE, totals)


def maintain_weather_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the incident feed and return the weather totals with the previous incident counts."""
    totals = WeatherTotals(Warehouse(spark, output_dir), read_sources(spark, data_dir))
    before = totals.start().selectExpr(
        "weather_condition", "total_incidents as incidents_before"
    )
    before = materialise(before)
    after = totals.apply(read_table(spark, data_dir, "incident_feed"))
    return before.join(after, "weather_condition").orderBy("weather_condition")
