"""Merge change feeds into the stored trip and incident tables."""

from pyspark.sql import DataFrame, SparkSession

from haulsight.maintenance.merged_table import MergedTable
from haulsight.schemas import FEEDS, SOURCE_COLUMNS
from haulsight.sources.tables import read_table
from haulsight.sources.warehouse import Warehouse


def merge_feed(warehouse: Warehouse, data_dir: str, source: str) -> DataFrame:
    """Initialise `current_<source>` from `source` if needed, then merge its change feed into it."""
    table = MergedTable(warehouse, f"current_{source}", source)
    table.start_from(read_table(warehouse.spark, data_dir, source))
    table.merge(read_table(warehouse.spark, data_dir, FEEDS[source]))
    return table.current().selectExpr(*SOURCE_COLUMNS[source], "origin")


def upsert_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected trips from the feed, and return the updated table."""
    return merge_feed(Warehouse(spark, output_dir), data_dir, "trips")


def merge_incident_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply new, revised and withdrawn reports to the stored incidents, and return the table."""
    return merge_feed(Warehouse(spark, output_dir), data_dir, "incidents")
