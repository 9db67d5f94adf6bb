"""Compact the small files produced by streaming writes."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.functions.dates import month_label
from haulsight.sources.revisions import RevisableTable
from haulsight.sources.tables import create_local_dataframe
from haulsight.sources.warehouse import Warehouse
from haulsight.streaming.trips import LANDING_STREAM, get_landed_table

TARGET_FILE_BYTES = 128 << 20
LANDING_LOADS = 4


def sizes_by_folder(table: RevisableTable) -> Mapping[str, list[int]]:
    return {folder: table.file_sizes(folder) for folder in table.folders()}


def _lookup_by_folder(table: RevisableTable, mapping: Mapping[str, int]) -> Column:
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))[
        table.folder
    ]


def compact(table: RevisableTable, target_bytes: int = TARGET_FILE_BYTES) -> set[str]:
    """Compact fragmented partitions and return the folders that were rewritten.

    A partition is fragmented if its size divided by (file count - 1) is under half the target.
    The rows and the table's streaming batch metadata are unchanged. The stream must be paused
    during compaction because a table supports only one writer at a time.
    """
    planned_counts: dict[str, int] = {}
    # Merging small files reduces their total size, so another pass may need even fewer files.
    while target_counts := {
        folder: num_files
        for folder, sizes in sizes_by_folder(table).items()
        if len(sizes) > 1 + 2 * sum(sizes) / target_bytes
        and (num_files := sum(sizes) // target_bytes + 1)
        < planned_counts.get(folder, len(sizes))
    }:
        df = table.read(target_counts)
        file_offsets = accumulate(target_counts.values(), initial=0)
        file_offset = _lookup_by_folder(table, dict(zip(target_counts, file_offsets)))
        file_id = file_offset + F.pmod(
            F.hash(*df.columns), _lookup_by_folder(table, target_counts)
        )
        table.rewrite(
            df.repartitionById(sum(target_counts.values()), file_id),
            target_counts,
            balanced=True,
        )
        planned_counts.update(target_counts)
    return set(planned_counts)


def compact_landed_trips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the landed trips, resume the stream, and report row and file counts per month."""
    warehouse = LANDING_STREAM.replay(
        Warehouse(spark, output_dir), data_dir, LANDING_LOADS
    )
    table = get_landed_table(warehouse)
    sizes_before = sizes_by_folder(table)
    compact(table, target_bytes)
    file_stats = create_local_dataframe(
        spark,
        [
            (folder, len(sizes_before[folder]), len(sizes), sum(sizes))
            for folder, sizes in sizes_by_folder(table).items()
        ],
        "folder string, files_before bigint, files_after bigint, bytes_after bigint",
    )
    LANDING_STREAM.send_again(warehouse, data_dir)
    by_period = table.read().groupBy(
        month_label().alias("period"), table.folder.alias("folder")
    )
    counts = by_period.agg(
        F.expr("count(*) as row_count"),
        F.expr("count(distinct trip_id) as trip_count"),
        F.expr("count_if(speed_violation) as violations"),
    )
    return counts.join(file_stats, "folder").drop("folder").orderBy("period")
