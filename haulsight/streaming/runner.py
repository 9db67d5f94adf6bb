"""Read feeds as streams, and start, stop and replay streaming jobs.

Feed messages can be arbitrarily late, so no job here uses a watermark, which would drop late
data. State must therefore be retained indefinitely and is stored in RocksDB or in partitioned
tables, never on the heap.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from haulsight.operators.skew import find_hot_keys
from haulsight.schemas import TABLE_COLUMNS, ddl
from haulsight.session import (
    default_settings,
    is_local,
    materialise,
    shuffle_partitions,
    temporary_steps,
)
from haulsight.sources.replay import DEFAULT_LOADS, split_into_loads, deliver_load
from haulsight.sources.tables import conform_to_schema, read_sources, read_table
from haulsight.sources.warehouse import Warehouse

BATCH_BYTES_PER_PARTITION = 32 * 1024 * 1024
# By default a file source ignores files that are a week older than the newest one it has seen.
FILE_SOURCE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Spark configuration is session-wide, so streams must start one at a time.
_start_lock = Lock()


def read_feed(
    spark: SparkSession,
    inbox: str,
    feed: str,
    pre_deduplicate: bool = True,
    **options: str,
) -> DataFrame:
    """Read Parquet files recursively from `inbox` as a stream with the feed's schema.

    A backlog is processed in micro-batches of bounded size. `pre_deduplicate` guards against skew
    from a producer that keeps resending one message; it can be toggled on any restart.
    """
    options = {**FILE_SOURCE_OPTIONS, **options}
    if "maxFilesPerTrigger" not in options:
        max_bytes = BATCH_BYTES_PER_PARTITION * shuffle_partitions(spark)
        options.setdefault("maxBytesPerTrigger", str(max_bytes))
    messages = (
        spark.readStream.schema(ddl(TABLE_COLUMNS[feed]))
        .options(**options)
        .parquet(inbox)
    )
    if pre_deduplicate and "message_id" in messages.columns:
        messages = _deduplicate_within_arrow_batches(messages)
    return conform_to_schema(messages, feed)


def _deduplicate_within_arrow_batches(messages: DataFrame) -> DataFrame:
    """Drop duplicates per Arrow batch; a streaming `dropDuplicates` would shuffle them all."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["message_id"], return_index=True)[1])

    return messages.mapInArrow(deduplicate_batches, messages.schema)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by `message_id`, however late a duplicate arrives. Only ids are kept in state."""
    return messages.dropDuplicates(["message_id"])


@dataclass(frozen=True)
class StreamJob:
    """A streaming query ready to start. It is checkpointed in the warehouse under `name`."""

    warehouse: Warehouse
    name: str
    writer: DataStreamWriter

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query with a trigger such as `processingTime="1 minute"`.

        State uses `spark.sql.shuffle.partitions` partitions, by default one per core in local mode.
        """
        spark = self.warehouse.spark
        checkpoint_dir = self.warehouse.path(f"_progress/{self.name}")
        local_conf = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        conf = STATE_SETTINGS | (local_conf if is_local(spark) else {})
        with _start_lock, default_settings(spark, conf):
            return self.writer.trigger(**trigger).start(
                checkpointLocation=checkpoint_dir
            )

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()


def for_each_batch(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> StreamJob:
    """Build a job that passes each micro-batch and its id to `handler`, which must be idempotent.

    The batch is materialised first, so `handler` can reuse it without re-running the stateful
    operators, and its joins get size estimates and adaptive execution, which streams lack.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        with temporary_steps(warehouse.spark):
            handler(materialise(batch, warehouse.spark), batch_id)

    return StreamJob(
        warehouse, name, stream.writeStream.outputMode(output_mode).foreachBatch(run)
    )


@dataclass(frozen=True)
class StreamDefinition:
    """A streaming job and its inputs.

    `build` takes the warehouse, one stream per feed, and the `static` tables as keyword arguments.
    """

    build: Callable[..., StreamJob]
    feeds: Sequence[str]
    static: Sequence[str] = ()

    def prepare(
        self, warehouse: Warehouse, feeds: Iterable[DataFrame], data_dir: str
    ) -> StreamJob:
        """Build the job for the given streams, reading its static tables from `data_dir`."""
        static_dfs = {
            table: read_table(warehouse.spark, data_dir, table) for table in self.static
        }
        return self.build(warehouse, *feeds, **static_dfs)

    def replay(
        self, warehouse: Warehouse, data_dir: str, loads: int = DEFAULT_LOADS
    ) -> Warehouse:
        """Backfill from recorded feeds one load at a time, restarting the stream for each load.

        A backfill runs once per warehouse; calling this again only resumes an interrupted one.
        """
        spark = warehouse.spark
        feed_dfs = read_sources(spark, data_dir, *self.feeds)
        inboxes = self._inboxes(warehouse)
        is_skewed = {
            feed: "message_id" in df.columns and bool(find_hot_keys(df, "message_id"))
            for feed, df in feed_dfs.items()
        }
        for feed, df in feed_dfs.items():
            split_into_loads(df, f"{inboxes[feed]}_loads", loads)
        for load in range(loads):
            for inbox in inboxes.values():
                deliver_load(spark, f"{inbox}_loads", load, inbox)
            streams = (
                read_feed(spark, inboxes[feed], feed, is_skewed[feed])
                for feed in feed_dfs
            )
            self.prepare(warehouse, streams, data_dir).catch_up()
        return warehouse

    def send_again(self, warehouse: Warehouse, data_dir: str) -> None:
        """Redeliver and process every recorded message after a `replay`."""
        spark = warehouse.spark
        inboxes = self._inboxes(warehouse)
        for feed, inbox in inboxes.items():
            read_table(spark, data_dir, feed).write.parquet(
                f"{inbox}/again", mode="append"
            )
        streams = (read_feed(spark, inbox, feed) for feed, inbox in inboxes.items())
        self.prepare(warehouse, streams, data_dir).catch_up()

    def _inboxes(self, warehouse: Warehouse) -> dict[str, str]:
        return {
            feed: warehouse.path(f"inbox/{self.build.__name__}/{feed}")
            for feed in self.feeds
        }
