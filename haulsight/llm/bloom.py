"""A Bloom filter for 64-bit hashes that sets all bits of a hash in one word."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASHES_PER_WORD = 2
MAX_WORDS = 1 << 23
# Six bits of the hash at each of these shifts choose a bit; its top 31 bits choose the word.
BIT_SHIFTS = (0, 6, 12)


def build_bloom_filter(hashes: np.ndarray) -> np.ndarray:
    table = _allocate_filter(len(hashes))
    np.bitwise_or.at(table, *_get_word_index_and_mask(hashes, len(table)))
    return table


def build_distributed_bloom_filter(rows: DataFrame) -> np.ndarray:
    """The `bloom_filter` of the column `hash`, built by an aggregation."""
    table = _allocate_filter(rows.count())
    word = f"shiftright(shiftrightunsigned(hash, 33) * {len(table)}, 31) as word"
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {s}) & 63))" for s in BIT_SHIFTS
    )
    filled = rows.groupBy(F.expr(word)).agg(F.expr(f"bit_or({bits}) as bits")).toArrow()
    table[filled["word"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    return table


def probe_bloom_filter(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The positions of all hashes that were put into the filter, and of a few others."""
    words, bits = _get_word_index_and_mask(hashes, len(table))
    return np.flatnonzero(table[words] & bits == bits)


def _allocate_filter(hash_count: int) -> np.ndarray:
    """A filter of 64 MB at most. Beyond 16 million hashes it lets ever more wrong ones through."""
    return np.zeros(min(max(hash_count // HASHES_PER_WORD, 1024), MAX_WORDS), np.uint64)


def _get_word_index_and_mask(
    hashes: np.ndarray, words: int
) -> tuple[np.ndarray, np.ndarray]:
    bits = np.zeros_like(hashes)
    for shift in BIT_SHIFTS:
        bits |= np.uint64(1) << (hashes >> shift & 63)
    return (hashes >> 33).view(np.int64) * words >> 31, bits
