"""Two-stage suffix sorting (Itoh and Tanaka, 1999) for a single bounded block of bytes."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from haulsight.llm.batches import counts_to_offsets, ranges


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by their first `depth` bytes.

    Only S-type suffixes (those smaller than their successors) are sorted by comparison. They fill
    the tail of the bucket for their first byte. L-type suffixes are then placed by induced sorting:
    each goes to the head of its bucket when an ascending scan of the buckets reaches its successor.
    """
    suffix_array = np.empty(len(data), np.int64)
    if not len(data):
        return suffix_array
    is_s_type = _mark_s_type_suffixes(data)
    bucket_offsets = counts_to_offsets(np.bincount(data, minlength=256))
    s_type_counts = np.bincount(data[is_s_type], minlength=256)
    s_type_offsets = bucket_offsets[1:] - s_type_counts

    # Reverse and stable-sort so that a shorter suffix precedes one that continues with zero bytes.
    starts = np.flatnonzero(is_s_type)[::-1]
    prefixes = _prefix_view(data, depth)[starts].view(f"S{depth}").ravel()
    suffix_array[ranges(s_type_offsets, s_type_counts)] = starts[
        np.argsort(prefixes, kind="stable")
    ]

    bucket_heads = bucket_offsets[:-1].copy()

    def induce_from(successors: np.ndarray) -> None:
        l_type_starts = successors[successors > 0] - 1
        l_type_starts = l_type_starts[~is_s_type[l_type_starts]]
        counts = np.bincount(data[l_type_starts], minlength=256)
        suffix_array[ranges(bucket_heads, counts)] = l_type_starts[
            np.argsort(data[l_type_starts], kind="stable")
        ]
        bucket_heads[:] += counts

    induce_from(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        scan_start = bucket_offsets[byte]
        while scan_start < (scan_end := bucket_heads[byte]):
            induce_from(suffix_array[scan_start:scan_end])
            scan_start = scan_end
        induce_from(suffix_array[s_type_offsets[byte] : bucket_offsets[byte + 1]])
    return suffix_array


def compute_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each sorted suffix's common prefix length with the previous one, capped at `depth`."""
    prefixes = _prefix_view(data, depth)
    lcp = np.zeros(len(suffix_array), np.int64)
    batch_size = max((1 << 20) // depth, 1)
    for start in range(1, len(suffix_array), batch_size):
        rows = prefixes[suffix_array[start - 1 : start + batch_size]]
        mismatches = rows[1:] != rows[:-1]
        lcp[start : start + batch_size] = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), depth
        )
    lcp[1:] = np.minimum(
        lcp[1:], len(data) - np.maximum(suffix_array[1:], suffix_array[:-1])
    )
    return lcp


def _mark_s_type_suffixes(data: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes: those whose leading run of equal bytes is followed by a larger byte."""
    run_ends = np.flatnonzero(data[:-1] != data[1:])
    is_s_type_run = np.append(data[run_ends] < data[run_ends + 1], False)
    return np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1, append=len(data) - 1))


def _prefix_view(data: np.ndarray, depth: int) -> np.ndarray:
    """Return a view of the first `depth` bytes of each suffix, padded with zeros."""
    return sliding_window_view(np.concatenate((data, np.zeros(depth, np.uint8))), depth)
