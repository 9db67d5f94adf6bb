"""Data quality checks for CSV deliveries: rejected lines, schema drift and load anomalies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulsight.functions import csv_fields
from haulsight.operators.joins import lookup_join
from haulsight.operators.ordered import with_window_columns
from haulsight.plans.ingest import QUARANTINE_TABLE
from haulsight.schemas import SOURCE_COLUMNS
from haulsight.session import materialise
from haulsight.sources.csv_records import (
    FILE_KEY,
    extract_rejects,
    find_header_records,
    build_layouts,
    parse_records,
    read_headers,
)
from haulsight.sources.tables import read_table
from haulsight.sources.warehouse import Warehouse

BASELINE_LOAD_COUNT = 14


def source_lines(lines_df: DataFrame) -> DataFrame:
    """Return archived lines from files named exactly `<source>.csv`, with a `source` column.

    A byte-order mark at the start of a file is stripped, as it is during ingestion.
    """
    has_bom = f"line_no = 1 and startswith(line, '{csv_fields.BYTE_ORDER_MARK}')"
    source_df = lines_df.filter(
        F.col("file_name").isin([f"{source}.csv" for source in SOURCE_COLUMNS])
    )
    return source_df.selectExpr(
        "delivery_id",
        "substring_index(file_name, '.', 1) as source",
        "line_no",
        f"if({has_bom}, substr(line, 2), line) as line",
    )


def archived_headers(lines_df: DataFrame) -> DataFrame:
    """Return the header and parsed column names of each archived source file."""
    return read_headers(find_header_records(source_lines(lines_df)))


def find_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return archived lines that cannot be loaded, with their location and rejection reason."""
    # Materialise the layouts so Spark knows they are small and avoids shuffling the lines.
    layouts_df = materialise(build_layouts(archived_headers(lines_df)))
    data_df = lookup_join(
        source_lines(lines_df),
        layouts_df,
        FILE_KEY,
        "inner",
        condition="line_no > header_no",
    )
    return extract_rejects(
        parse_records(data_df.filter("line != ''"), ["line_no"]), layouts_df
    )


def compare_headers(lines_df: DataFrame) -> DataFrame:
    """Compare each file's header with the required columns and the source's previous header."""
    headers_df = materialise(archived_headers(lines_df))
    headers_df = with_window_columns(
        headers_df, ["source"], ["delivery_id"], previous=["names"]
    )
    return headers_df.selectExpr(
        "delivery_id",
        "source || '.csv' as file_name",
        "array_join(missing, ',') as missing_columns",
        "array_join(array_sort(array_except(names, required)), ',') as extra_columns",
        "array_intersect(names, required) != array_intersect(required, names) as reordered",
        "names != previous_names as changed",
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file.

    Columns with no values default to string. The `fits_<type>` counts show when only a few invalid
    values prevent a type from being inferred. Repeated headers are excluded, as are lines that
    cannot be mapped to their header because of malformed quoting or too many fields.
    """
    headers_df = materialise(archived_headers(lines_df).select(*FILE_KEY, "names"))
    declared_type_cases = " ".join(
        f"when source = '{source}' and column_name = '{name}' then '{dtype}'"
        for source, columns in SOURCE_COLUMNS.items()
        for name, dtype in columns.items()
    )
    casts = {
        f"fits_{dtype}": csv_fields.cast_field("text", dtype)
        for dtype in csv_fields.INFERABLE_TYPES
    }
    is_record = "size(fields) <= size(names) and fields != names"
    counts_df = (
        lookup_join(source_lines(lines_df), headers_df, FILE_KEY, "inner")
        .selectExpr(*FILE_KEY, "names", f"{csv_fields.split_fields('line')} as fields")
        .selectExpr(
            *FILE_KEY, f"posexplode(if({is_record}, fields, null)) as (i, text)"
        )
        .filter(f"{csv_fields.nullify_missing('text')} is not null")
        .groupBy(*FILE_KEY, "i")
        .agg(
            F.expr(f"{csv_fields.infer_type('text')} as inferred_type"),
            F.expr("count(*) as value_count"),
            *(
                F.expr(f"count({cast_sql}) as {name}")
                for name, cast_sql in casts.items()
            ),
        )
    )
    columns_df = headers_df.selectExpr(
        *FILE_KEY, "posexplode(names) as (i, column_name)"
    )
    return columns_df.join(counts_df, [*FILE_KEY, "i"], "left").selectExpr(
        "delivery_id",
        "source || '.csv' as file_name",
        "i + 1 as position",
        "column_name",
        f"case {declared_type_cases} end as declared_type",
        "coalesce(inferred_type, 'string') as inferred_type",
        *(f"coalesce({name}, 0) as {name}" for name in ("value_count", *casts)),
    )


def compare_loads_to_baseline(
    log_df: DataFrame, window_size: int = BASELINE_LOAD_COUNT
) -> DataFrame:
    """Compare each log entry with its source's trailing median row count and last successful load.

    The log has one entry per source per load, so it grows with time rather than data volume.
    """
    source_window = Window.partitionBy("source").orderBy("log_id")
    success_entry = F.expr("if(status = 'SUCCESS', struct(entry, ingested_at), null)")
    # Partition skipped entries separately so they don't count towards the baseline window.
    baseline_window = (
        Window.partitionBy("source", "loaded")
        .orderBy("log_id")
        .rowsBetween(1 - window_size, Window.currentRow)
    )
    median_sql = "(sizes[(size(sizes) - 1) div 2] / 2 + sizes[size(sizes) div 2] / 2)"
    preceding_window = source_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        log_df.withColumn("loaded", F.col("status") != "SKIPPED")
        .withColumn(
            "sizes", F.array_sort(F.collect_list("rows_ingested").over(baseline_window))
        )
        .withColumn("entry", F.row_number().over(source_window))
        .withColumns(
            {
                "usual_rows": F.last(
                    F.expr(f"if(loaded, {median_sql}, null)"), True
                ).over(preceding_window),
                "success": F.max(success_entry).over(source_window),
            }
        )
        .selectExpr(
            "log_id",
            "source",
            "status",
            "rows_ingested",
            "usual_rows",
            "if(loaded, try_divide(rows_ingested, usual_rows), null) as volume_ratio",
            "bigint(entry - coalesce(success.entry, 0)) as bad_streak",
            "success.ingested_at as last_success_at",
        )
    )


def csv_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every CSV line that cannot be loaded so the sender can correct it."""
    rejected_df = find_rejected_lines(read_table(spark, data_dir, "csv_lines"))
    return Warehouse(spark, output_dir).replace(QUARANTINE_TABLE, rejected_df)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every file's header with the required columns and with the previous delivery."""
    return compare_headers(read_table(spark, data_dir, "csv_lines"))


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inferred and declared type of every delivered column, including extra columns."""
    return infer_column_types(read_table(spark, data_dir, "csv_lines"))


def load_health_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the audit log for outages and load volume anomalies."""
    return compare_loads_to_baseline(read_table(spark, data_dir, "ingestion_log"))
