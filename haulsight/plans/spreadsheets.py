"""Ingest spreadsheet CSV exports with multiline records and office-specific date formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.operators.joins import lookup_join
from haulsight.operators.reshape import union_all
from haulsight.plans.ingest import ingest
from haulsight.schemas import SOURCE_COLUMNS, staged_name
from haulsight.session import materialise, temporary_folder, temporary_steps
from haulsight.sources.csv_records import FILE_KEY, Notation
from haulsight.sources.raw_folder import unpack_lines
from haulsight.sources.tables import read_table
from haulsight.sources.warehouse import Warehouse

SPREADSHEET_NOTATION = Notation(multi_line=True, text_dates=True)

# Date format -> (regex, capture groups for year, month and day). Earlier formats win ties.
DATE_FORMATS = {
    "yyyy-M-d": (r"(\d{4})-(\d\d?)-(\d\d?)", (1, 2, 3)),
    "yyyy/M/d": (r"(\d{4})/(\d\d?)/(\d\d?)", (1, 2, 3)),
    "M/d/yyyy": (r"(\d\d?)/(\d\d?)/(\d{4})", (3, 1, 2)),
    "d/M/yyyy": (r"(\d\d?)/(\d\d?)/(\d{4})", (3, 2, 1)),
}
TIME_PART = r"(?:[ T]([01]?\d|2[0-3]):([0-5]\d)(?::([0-5]\d))?)?"


def _parse_timestamp_sql(column: str, date_format: str) -> str:
    """Return SQL that parses `column` as TIMESTAMP_NTZ, or null if invalid in `date_format`."""
    date_pattern, groups = DATE_FORMATS[date_format]
    pattern = rf"r'\A{date_pattern}{TIME_PART}\z'"
    parts = [
        f"int('0' || regexp_extract({column}, {pattern}, {n}))"
        for n in (*groups, 4, 5, 6)
    ]
    timestamp_expr = f"try_make_timestamp_ntz({', '.join(parts)})"
    return f"if({column} rlike {pattern} and {parts[0]} > 0, {timestamp_expr}, null)"


def with_trip_times(trips: DataFrame) -> DataFrame:
    """Add each delivery's inferred date format (`layout`) and the parsed `trip_time`.

    The format that parses the most `trip_date` values is used for the whole delivery. There is no
    fallback to other formats, because dates such as 3/4/2025 are ambiguous.
    """
    match_counts = ", ".join(
        f"count({_parse_timestamp_sql('trip_date', fmt)})" for fmt in DATE_FORMATS
    )
    best_format = (
        f"array{tuple(DATE_FORMATS)}[array_position(fits, array_max(fits)) - 1]"
    )
    formats = trips.groupBy("delivery_id").agg(F.expr(f"array({match_counts}) as fits"))
    formats = formats.selectExpr(
        "delivery_id", f"if(array_max(fits) > 0, {best_format}, null) as layout"
    )
    when_clauses = (
        f"when '{fmt}' then {_parse_timestamp_sql('trip_date', fmt)}"
        for fmt in DATE_FORMATS
    )
    trips_with_format = lookup_join(trips, materialise(formats), "delivery_id")
    return trips_with_format.selectExpr(
        "*", f"case layout {' '.join(when_clauses)} end as trip_time"
    )


def profile_text_columns(warehouse: Warehouse) -> DataFrame:
    """Count the characters and line feeds in each staged file's required string columns."""

    def profile_source(source: str) -> DataFrame:
        string_columns = [
            name
            for name, data_type in SOURCE_COLUMNS[source].items()
            if data_type == "string"
        ]
        concat_expr = f"concat_ws('', {', '.join(string_columns)})"
        staged = warehouse.read(staged_name(source))
        return staged.groupBy("delivery_id", F.lit(source).alias("source")).agg(
            F.expr(f"sum(length({concat_expr})) as text_length"),
            F.expr(rf"sum(regexp_count({concat_expr}, '\n')) as line_breaks"),
        )

    return union_all(map(profile_source, SOURCE_COLUMNS))


def stage_archive(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Restore archived spreadsheet lines to files and `ingest` them; return the new log entries."""
    with temporary_steps(warehouse.spark):
        raw_dir = temporary_folder(warehouse.spark, "raw")
        unpack_lines(lines, raw_dir, line_end="\n")
        return ingest(warehouse, raw_dir, SPREADSHEET_NOTATION)


def ingest_spreadsheet_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage spreadsheet exports, which may contain multiline records, and profile each file."""
    warehouse = Warehouse(spark, output_dir)
    log_entries = stage_archive(
        warehouse, read_table(spark, data_dir, "spreadsheet_lines")
    )
    counts = log_entries.select(*FILE_KEY, "status", "rows_ingested", "rows_rejected")
    return counts.join(profile_text_columns(warehouse), list(FILE_KEY), "left").fillna(
        0
    )


def infer_trip_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each spreadsheet's date format and parse its trip dates as timestamps."""
    warehouse = Warehouse(spark)
    lines = read_table(spark, data_dir, "spreadsheet_lines")
    stage_archive(warehouse, lines.filter("file_name = 'trips.csv'"))
    trips = warehouse.read(staged_name("trips")).select(
        "delivery_id", "trip_id", "trip_date"
    )
    return with_trip_times(trips).selectExpr(
        "delivery_id",
        "trip_id",
        "trip_date as date_text",
        "layout",
        "if(trip_date is null, 'missing', if(trip_time is null, 'unreadable', 'parsed')) as status",
        "trip_time",
    )
