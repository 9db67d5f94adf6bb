"""Stage each delivered CSV file exactly once as it arrives in the raw directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.functions.sql_text import literal, quote_identifier
from haulsight.operators.reshape import fill_missing_keys, union_all
from haulsight.plans.ingest import LOG_COLUMNS, audit_entries
from haulsight.schemas import SOURCE_COLUMNS, ddl, primary_key, staged_name
from haulsight.session import run_concurrently
from haulsight.sources.csv_load import load_files
from haulsight.sources.csv_records import FILE_KEY
from haulsight.sources.files import SharedPath
from haulsight.sources.raw_folder import (
    DELIVERY_ID_PATTERN,
    FILE_PATTERN,
    restore_raw_folder,
    with_identity,
)
from haulsight.sources.tables import create_local_dataframe
from haulsight.sources.warehouse import Warehouse
from haulsight.streaming.runner import FILE_SOURCE_OPTIONS, StreamJob, for_each_batch

LOG_TABLE = "arrival_log"
QUARANTINE_TABLE = "arrival_quarantine"
FILES_PER_BATCH = 2000


def _with_extras_in_map(df: DataFrame, source: str) -> DataFrame:
    """Pack extra columns into a map so that the append-only table keeps a stable schema."""
    required = ["delivery_id", *SOURCE_COLUMNS[source]]
    extras = [name for name in df.columns if name not in required]
    map_args = ", ".join(
        f"{literal(name)}, {quote_identifier(name)}" for name in extras
    )
    return df.selectExpr(
        *required, f"cast(map({map_args}) as map<string, string>) as extras"
    )


def read_file_arrivals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stream the `delivery_id`, `source` and `path` of delivered files, one row per part file."""
    files = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .load(raw_dir, maxFilesPerTrigger=FILES_PER_BATCH, **FILE_SOURCE_OPTIONS)
        .selectExpr(
            f"regexp_extract(path, r'{FILE_PATTERN}', 1) as file",
            f"regexp_replace(path, r'{FILE_PATTERN}', '$1') as path",
        )
        .filter(f"file rlike r'{DELIVERY_ID_PATTERN}'")
    )
    return (
        with_identity(files).filter(F.col("source").isin(*SOURCE_COLUMNS)).drop("file")
    )


def watch_raw_folder(warehouse: Warehouse, raw_dir: str) -> StreamJob:
    """Append each new file to its staging table, quarantine rejects and write an audit entry.

    The stream carries only file names. The files are then read in splits, so none has to fit in a
    single task. A file, or a directory of part files, must be moved into place atomically. This
    job owns the staging tables: do not also run the batch load on the same warehouse.
    """
    spark = warehouse.spark

    def stage_files(batch: DataFrame, batch_id: int) -> None:
        processed = _arrival_log(warehouse).filter(f"batch_id < {batch_id}")
        files = sorted(
            batch.distinct().join(processed, list(FILE_KEY), "left_anti").collect()
        )
        if not files:
            return
        load = load_files(spark, [file.path for file in files])
        tables = {QUARANTINE_TABLE: load.rejects()}
        for source in {file.source for file in files}:
            tables[staged_name(source)] = _with_extras_in_map(
                load.records(source), source
            )
        run_concurrently(
            spark,
            lambda table: warehouse.append_batch(*table, batch_id),
            tables.items(),
        )
        expected = [(file.delivery_id, file.source, True) for file in files]
        entries = audit_entries(load, expected, processed.count())
        warehouse.append_batch(LOG_TABLE, entries.repartition(1), batch_id)

    return for_each_batch(
        warehouse, "raw_folder", read_file_arrivals(spark, raw_dir), stage_files
    )


def _arrival_log(warehouse: Warehouse) -> DataFrame:
    if warehouse.has(LOG_TABLE):
        return warehouse.read(LOG_TABLE)
    return create_local_dataframe(
        warehouse.spark, [], f"{ddl(LOG_COLUMNS)}, batch_id bigint"
    )


def summarise_arrivals(warehouse: Warehouse) -> DataFrame:
    """Count logged files, rejected rows, staged rows and distinct staged ids for each source."""
    log_counts = (
        _arrival_log(warehouse)
        .groupBy("source")
        .agg(
            F.expr("count(*) as file_count"),
            F.expr("count_if(status = 'WARNING') as warning_files"),
            F.expr("sum(rows_rejected) as rows_rejected"),
        )
    )
    id_dfs = [
        warehouse.read(staged_name(source)).selectExpr(
            f"'{source}' source", f"{primary_key(source)} id"
        )
        for source in SOURCE_COLUMNS
        if warehouse.has(staged_name(source))
    ]
    staged = (
        union_all(
            [
                create_local_dataframe(warehouse.spark, [], "source string, id bigint"),
                *id_dfs,
            ]
        )
        .groupBy("source")
        .agg(
            F.expr("count(*) as rows_staged"),
            F.expr("count(distinct id) as distinct_ids"),
        )
    )
    count_columns = (
        "file_count",
        "warning_files",
        "rows_staged",
        "rows_rejected",
        "distinct_ids",
    )
    summary = fill_missing_keys("source", SOURCE_COLUMNS, log_counts).join(
        staged, "source", "left"
    )
    return summary.fillna(0).select("source", *count_columns)


def stream_ingest_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay archived deliveries into a watched directory, restarting the stream halfway."""
    warehouse = Warehouse(spark, output_dir)
    inbox = warehouse.path("inbox/raw")
    SharedPath(spark, inbox).make_folder()
    folders = SharedPath(
        spark, f"{restore_raw_folder(spark, data_dir)}/delivery_id=*"
    ).matches()
    midpoint = len(folders) // 2
    for deliveries in (folders[:midpoint], folders[midpoint:]):
        for folder in deliveries:
            target = f"{inbox}/{folder.rpartition('/')[2]}"
            if not SharedPath(spark, target).exists():
                SharedPath(spark, folder).move_to(target)
        watch_raw_folder(warehouse, inbox).catch_up()
    return summarise_arrivals(warehouse)
