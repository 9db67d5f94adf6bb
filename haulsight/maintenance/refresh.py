"""Incrementally refresh the analytical table with late-arriving and corrected trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.functions.dates import MONTH_COLUMNS, month_label, with_month
from haulsight.operators.joins import anti_join, pruned_semi_join
from haulsight.operators.reshape import latest_messages
from haulsight.operators.skew import fits_broadcast
from haulsight.plans.analytical import (
    ANALYTICAL_TABLE,
    build_analytical_rows,
    prune_sources,
)
from haulsight.plans.transform import store_analytical
from haulsight.session import materialise, materialise_with_metrics, temporary_steps
from haulsight.sources.revisions import RevisableTable
from haulsight.sources.tables import (
    Sources,
    conform_to_schema,
    read_sources,
    read_table,
)
from haulsight.sources.warehouse import Warehouse


def refresh_trips(
    table: RevisableTable, sources: Sources, updates: DataFrame
) -> set[str]:
    """Replace the analytical rows of the trips in `updates`, and return the rewritten folders.

    Only the updated trips are rejoined, and only trip ids are read from unaffected partitions. A
    date correction that moves a trip to another month rewrites both its old and new partitions.
    """
    with temporary_steps(updates.sparkSession):
        staged, target_folders = materialise_with_metrics(
            with_month(updates), F.collect_set(table.folder)
        )
        updates = staged.drop(*MONTH_COLUMNS)
        trip_months = table.read().select("trip_id", *MONTH_COLUMNS)
        folders = table.folders_of(
            pruned_semi_join(trip_months, updates, "trip_id")
        ).union(target_folders)
        unchanged = anti_join(table.read(folders), updates, "trip_id")
        # If the updated ids are broadcast, unchanged rows stay partitioned by month (no shuffle).
        can_broadcast = fits_broadcast(updates.select("trip_id"))
        rebuilt = build_analytical_rows(
            prune_sources(updates, sources), by_month=can_broadcast
        )
        table.rewrite(unchanged.unionByName(rebuilt), folders, balanced=can_broadcast)
    table.warehouse.register(table.name, table.partition_by)
    return folders


def refresh_changed_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite only the months affected by the trip feed; report monthly counts before and after."""
    sources = read_sources(spark, data_dir)
    table = RevisableTable(
        Warehouse(spark, output_dir), ANALYTICAL_TABLE, MONTH_COLUMNS
    )
    if not table.exists():
        store_analytical(table.warehouse, sources)

    def aggregate_by_month(*agg_exprs: str) -> DataFrame:
        monthly_counts = (
            table.read().groupBy(*MONTH_COLUMNS).agg(*map(F.expr, agg_exprs))
        )
        return monthly_counts.withColumns(
            {"period": month_label(), "folder": table.folder}
        )

    counts_before = materialise(aggregate_by_month("count(*) as rows_before"))
    latest_trips = latest_messages(read_table(spark, data_dir, "trip_feed"), "trip_id")
    rewritten_folders = refresh_trips(
        table, sources, conform_to_schema(latest_trips, "trips")
    )
    counts_after = aggregate_by_month(
        "count(*) as rows_after",
        "count_if(had_incident = 1) as incident_rows_after",
        "count_if(speed_violation) as speeding_rows_after",
    )
    return (
        counts_before.join(counts_after, ["period", "folder"], "full")
        .withColumn("rewritten", F.col("folder").isin(list(rewritten_folders)))
        .drop("folder", *MONTH_COLUMNS)
        .fillna(0)
        .orderBy("period")
    )
