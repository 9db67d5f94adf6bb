"""Count hashed words or n-grams across a corpus and collect the most frequent ones."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulsight.llm.batches import iter_text_chunks

HASHES_PER_FLUSH = 1 << 22
BINS_PER_DOUBLING = 16


def count_hashes(
    texts: DataFrame, extract_hashes: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the `count` of each `hash` that `extract_hashes` produces from the `text` column."""

    def aggregate_buffer(buffer: list[np.ndarray]) -> pa.RecordBatch:
        hashes, counts = np.unique(np.concatenate(buffer), return_counts=True)
        return pa.record_batch({"hash": hashes.view(np.int64), "count": counts})

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for chunk in iter_text_chunks(batches):
            buffer.append(extract_hashes(chunk["text"]))
            if (n_buffered := n_buffered + len(buffer[-1])) > HASHES_PER_FLUSH:
                yield aggregate_buffer(buffer)
                buffer, n_buffered = [], 0
        if buffer:
            yield aggregate_buffer(buffer)

    partial_counts = texts.select("text").mapInArrow(
        aggregate_partition, "hash long, count long"
    )
    return partial_counts.groupBy("hash").agg(F.sum("count").alias("count"))


def collect_most_frequent(counts_df: DataFrame, limit: int) -> pa.Table:
    """Collect all rows whose `count` meets a threshold chosen to return at most `limit` rows.

    `counts_df` should be materialized. The threshold comes from a histogram, because a sort and
    limit would send `limit` rows from every partition through a single task.
    """
    count_bin = F.floor(F.log2("count") * BINS_PER_DOUBLING)
    cumulative_rows, cutoff_bin = 0, -1
    for bin_index, n_rows in sorted(
        counts_df.groupBy(count_bin).count().collect(), reverse=True
    ):
        if (cumulative_rows := cumulative_rows + n_rows) > limit:
            cutoff_bin = bin_index
            break
    return counts_df.filter(count_bin > cutoff_bin).toArrow()
