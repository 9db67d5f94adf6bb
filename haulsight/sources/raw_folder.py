"""The landing folder into which branch offices deliver their CSV files.

A delivery is a subfolder named by its id, as in `raw/700/trips.csv`. A raw folder without such
subfolders is treated as a single delivery, with id 0 unless its name is a number. A large file may
be a folder of part files, concatenated in name order. Delivery and file names may have the
`column=` prefix that Spark gives partition folders.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.operators.reshape import first_of_each_partition
from haulsight.schemas import SOURCE_COLUMNS
from haulsight.session import clone_session, temporary_folder
from haulsight.sources.files import SharedPath
from haulsight.sources.tables import read_table, create_local_dataframe

# Matches `<delivery>/<source>.csv` at the end of the path of a file or one of its part files.
FILE_PATTERN = r"([^/]*+/[^/]*\.csv)(?:/[^/]*+)?$"
DELIVERY_ID_PATTERN = r"^(?:delivery_id=)?(-?\d+)(?:/|$)"
SOURCE_PATTERN = r"/(?:file_name=)?([^/]*)\.csv$"

SPLIT_KEY = ("file", "part", "offset")
PRECEDING_SPLITS_WINDOW = (
    "over (partition by file order by part, offset"
    " rows between unbounded preceding and 1 preceding)"
)
# Force one task per file, so that files are neither split nor combined.
TASK_PER_FILE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": str(1 << 40),
    "spark.sql.files.openCostInBytes": str(1 << 40),
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}


@dataclass(frozen=True)
class DeliveryListing:
    """A listing of the raw folder: its delivery ids, and a path for each (delivery id, source)."""

    ids: Sequence[int]
    files: Mapping[tuple[int, str], str]

    def having(self, source: str) -> list[int]:
        """Return the ids of deliveries with a file named exactly `<source>.csv`, oldest first."""
        return [
            delivery_id
            for delivery_id in self.ids
            if (delivery_id, source) in self.files
        ]


def parse_delivery_path(path: str) -> tuple[int, str]:
    """Extract the delivery id and source name from the path of a CSV file."""
    file = re.search(FILE_PATTERN, path)[1]
    id_match = re.search(DELIVERY_ID_PATTERN, file)
    return int(id_match[1]) if id_match else 0, re.search(SOURCE_PATTERN, file)[1]


def with_identity(files: DataFrame) -> DataFrame:
    """Add `delivery_id` and `source`, derived from `file` as in `parse_delivery_path`."""
    id_sql = f"try_cast(regexp_extract(file, r'{DELIVERY_ID_PATTERN}', 1) as bigint)"
    return files.selectExpr(
        f"coalesce({id_sql}, 0) as delivery_id",
        f"regexp_extract(file, r'{SOURCE_PATTERN}', 1) as source",
        "*",
    )


def list_deliveries(spark: SparkSession, raw_dir: str) -> DeliveryListing:
    """List all deliveries, including those with no file for a known source."""
    if not SharedPath(spark, raw_dir).exists():
        raise FileNotFoundError(f"There is no raw folder {raw_dir}")
    raw_dir = SharedPath(spark, raw_dir).absolute()
    folders = {
        path: int(id_match[1])
        for path in SharedPath(spark, f"{raw_dir}/*").matches()
        if (id_match := re.search(DELIVERY_ID_PATTERN, path.rpartition("/")[2]))
    }
    pattern = f"{raw_dir}/*/*.csv" if folders else f"{raw_dir}/*.csv"
    files = {
        parse_delivery_path(path): path
        for path in SharedPath(spark, pattern).matches()
        if not folders or path.rpartition("/")[0] in folders
    }
    ids = sorted({*folders.values(), *(delivery_id for delivery_id, _ in files)})
    return DeliveryListing(
        ids, {key: files[key] for key in files if key[1] in SOURCE_COLUMNS}
    )


def scan_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read every `line` of the given files in one raw folder, with its `file` and position.

    Files are read in splits. `part` and `offset` identify the split, and `row` increases within it.
    A leading byte-order mark is dropped. `raw_line` keeps any trailing carriage return.
    """
    if not paths:
        schema = "file string, part string, offset bigint, row bigint, line string"
        return create_local_dataframe(spark, [], f"{schema}, raw_line string")
    # Equivalent to matching `FILE_PATTERN`, but much cheaper per line.
    stem = f"substring_index(_metadata.file_path || '/', '.csv/', {paths[0].count('.csv/') + 1})"
    return spark.read.text(
        list(paths), lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        f"substring_index({stem}, '/', -2) || '.csv' as file",
        "_metadata.file_name as part",
        "_metadata.file_block_start as offset",
        "monotonically_increasing_id() as row",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) as line",
        "value as raw_line",
    )


def first_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the first non-empty line of each `file` as `header`, omitting files without one.

    One task per part file reads only up to that line. The result belongs to a separate session.
    """
    session = clone_session(spark, TASK_PER_FILE_SETTINGS)
    lines = (
        scan_lines(session, paths).filter("line != ''").select("file", "part", "line")
    )
    return (
        first_of_each_partition(lines)
        .groupBy("file")
        .agg(F.expr("min_by(line, part) header"))
    )


def unpack_lines(lines: DataFrame, raw_dir: str, line_end: str = "\r\n") -> None:
    """Write archived lines (a `csv_lines` table) to a new raw folder as part files, in parallel."""
    sort_keys = ("delivery_id", "file_name", "line_no")
    (
        lines.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("line_no")
        .write.partitionBy("delivery_id", "file_name")
        .text(raw_dir, lineSep=line_end)
    )


def restore_raw_folder(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> str:
    """Restore raw files from the data folder's `csv_lines` archive, optionally for one `source`.

    Returns the path of the new, temporary raw folder.
    """
    raw_dir = temporary_folder(spark, "raw")
    lines = read_table(spark, data_dir, "csv_lines")
    unpack_lines(
        lines.filter(F.col("file_name") == f"{source}.csv") if source else lines,
        raw_dir,
    )
    return raw_dir
