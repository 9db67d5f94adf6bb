"""A key-sorted copy of a static table, for streams that look up a few keys per micro-batch."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulsight.operators.skew import reads_little
from haulsight.sources.warehouse import Warehouse

ROWS_PER_FILE = 1 << 21


class SortedCopy:
    """A range-partitioned table copy with a min/max key index, so that lookups can skip files.

    The copy is rebuilt only when the table's files change. Small tables are used directly.
    """

    def __init__(self, warehouse: Warehouse, name: str, df: DataFrame, key: str):
        self.rows, self.key, self.ranges = df, key, None
        if reads_little(df) or not df.inputFiles():
            return
        copy = f"_sorted/{name}/rows"
        index = f"_sorted/{name}/ranges"
        metadata_cols = (
            "_metadata.file_path, _metadata.file_size, _metadata.file_modification_time"
        )
        file_hashes = df.selectExpr(f"xxhash64({metadata_cols}) as stamp").distinct()
        fingerprint = file_hashes.selectExpr("coalesce(bit_xor(stamp), 0)").first()[0]
        is_indexed = warehouse.is_current(index, copy)
        if (
            not is_indexed
            or warehouse.read(index).filter(f"stamp = {fingerprint}").isEmpty()
        ):
            sorted_df = (
                df.dropna(subset=key).repartitionByRange(key).sortWithinPartitions(key)
            )
            stored_df = warehouse.replace(
                copy, sorted_df, maxRecordsPerFile=ROWS_PER_FILE
            )
            by_file = stored_df.groupBy(
                F.expr("_metadata.file_name as file"), F.lit(fingerprint).alias("stamp")
            )
            warehouse.replace(
                index, by_file.agg(F.min(key).alias("low"), F.max(key).alias("high"))
            )
        self.folder = warehouse.path(copy)
        self.ranges = warehouse.read(index).orderBy("low", "high").toArrow()

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Return every row whose key is in `keys_df`, possibly along with non-matching rows."""
        if self.ranges is None:
            return self.rows
        min_keys, max_keys = (
            self.ranges[bound].to_numpy() for bound in ("low", "high")
        )

        def match_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = np.sort(batch[0].to_numpy(zero_copy_only=False))
                overlaps = keys.searchsorted(min_keys) < keys.searchsorted(
                    max_keys, "right"
                )
                yield pa.record_batch({"number": np.flatnonzero(overlaps)})

        indices = (
            keys_df.select(self.key)
            .dropna()
            .mapInArrow(match_files, "number long")
            .distinct()
        )
        file_names = self.ranges["file"].take(indices.toArrow()["number"]).to_pylist()
        if not file_names:
            return self.rows.limit(0)
        reader = self.rows.sparkSession.read.schema(self.rows.schema)
        return reader.parquet(*(f"{self.folder}/{name}" for name in file_names))
