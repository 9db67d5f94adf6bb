"""Helpers for processing Arrow data with NumPy in chunks sized independently of the input."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 19


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that start at `starts[i]` and have length `counts[i]`."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any key changes."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def find_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up `keys` in `sorted_values`, returning a match mask and the indices of the matches."""
    indices = np.searchsorted(sorted_values, keys)
    found = indices < len(sorted_values)
    found[found] = sorted_values[indices[found]] == keys[found]
    return found, indices[found]


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def iter_chunk_bounds(
    sizes: np.ndarray, limit: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield (start, end) bounds of chunks that exceed `limit` by less than their last item."""
    starts = np.flatnonzero(mark_run_starts(counts_to_offsets(sizes)[:-1] // limit))
    return pairwise([*starts.tolist(), len(sizes)])


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about `CHUNK_BYTES` of `text` each."""
    for batch in batches:
        for start, end in iter_chunk_bounds(byte_lengths(batch["text"])):
            yield batch[start:end]


def iter_group_chunks(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Chunk rows sorted by `key` like `iter_text_chunks`, keeping equal keys in one chunk."""
    buffer: list[pa.RecordBatch] = []
    for chunk in iter_text_chunks(batches):
        keys = chunk[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffer and buffer[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*buffer, chunk[:last_group_start]])
            buffer = []
        buffer.append(chunk[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def make_text_udf(
    chunk_fn: Callable[[pa.Array], dict], fields: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that maps each text to a struct of `fields`. Texts must not be null.

    `chunk_fn` takes a chunk of texts and returns an array for each field.
    """

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = (
            texts[start:end] for start, end in iter_chunk_bounds(byte_lengths(texts))
        )
        return pa.concat_arrays(
            [pa.record_batch(chunk_fn(c)).to_struct_array() for c in chunks]
        )

    # Mark as nondeterministic so the optimizer does not re-evaluate it in filters on its result.
    return F.arrow_udf(process_batch, f"struct<{fields}>").asNondeterministic()
