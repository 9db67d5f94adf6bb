"""Maintain the current drivers table from a stream of update messages."""

from pyspark.sql import DataFrame, SparkSession

from haulsight.operators.reshape import latest_messages
from haulsight.schemas import SOURCE_COLUMNS
from haulsight.sources.journal import JournalledTable
from haulsight.sources.tables import conform_to_schema
from haulsight.sources.warehouse import Warehouse
from haulsight.streaming.runner import StreamDefinition, StreamJob, for_each_batch

CURRENT_DRIVERS_TABLE = "current_drivers"


def _get_current_drivers_table(warehouse: Warehouse) -> JournalledTable:
    return JournalledTable(
        warehouse, CURRENT_DRIVERS_TABLE, ["driver_id"], ["recorded_at", "message_id"]
    )


def follow_register(
    warehouse: Warehouse, updates: DataFrame, drivers: DataFrame
) -> StreamJob:
    """Upsert updates into a table initialised from `drivers`, ignoring stale messages.

    Any driver can be updated at any time, so each batch only appends to the table's journal.
    """
    table = _get_current_drivers_table(warehouse)
    table.start_from(conform_to_schema(drivers, "driver_updates"))

    def upsert_batch(batch: DataFrame, _: int) -> None:
        table.record(latest_messages(batch, "driver_id"))

    return for_each_batch(warehouse, CURRENT_DRIVERS_TABLE, updates, upsert_batch)


def current_register(warehouse: Warehouse) -> DataFrame:
    """Return the current driver records; `updated_at` is null for rows that were never updated."""
    current_drivers = _get_current_drivers_table(warehouse).current()
    return current_drivers.selectExpr(
        *SOURCE_COLUMNS["drivers"], "recorded_at as updated_at"
    )


CURRENT_DRIVERS_STREAM = StreamDefinition(
    follow_register, ["driver_updates"], static=["drivers"]
)


def stream_current_drivers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the current drivers table by upserting update messages as they arrive."""
    return current_register(
        CURRENT_DRIVERS_STREAM.replay(Warehouse(spark, output_dir), data_dir)
    )
