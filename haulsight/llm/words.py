"""Vectorized tokenization and hashing of words and n-grams for a batch of texts.

Downstream code identifies words and n-grams by their 64-bit hashes. The collision probability
for any given pair of distinct values is about 5e-20.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from haulsight.llm.batches import (
    byte_lengths,
    counts_to_offsets,
    counts_to_group_ids,
    ranges,
    find_true_runs,
)

# Lookup tables that flag which byte values are part of a word.
NON_WHITESPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIXERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Sentinel hashes used to pad the start and end of a text.
START = np.uint64(0x5354415254535441)
END = np.uint64(0x454E44454E44454F)

LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
PADDING = bytes(8)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ values >> 30) * MIXERS[0]
    values ^= values >> 27
    values *= MIXERS[1]
    return values ^ values >> 31


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return the eight bytes at each offset of `data` as a uint64, zero-padded past the end."""
    return np.ndarray(len(data) + 1, "<u8", data + PADDING, strides=(1,))


def hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each [start, end) byte range of `data`."""
    blocks = sliding_uint64_view(data)
    lengths = ends - starts
    hashes = mix_hash64(
        blocks[starts] & LOW_BYTES[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_ids = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_ids] - 1) // 8
    range_ids = np.repeat(long_ids, extra_blocks)
    offsets = 8 * ranges(1, extra_blocks)
    parts = (
        blocks[starts[range_ids] + offsets]
        & LOW_BYTES[np.minimum(lengths[range_ids] - offsets, 8)]
    )
    parts = mix_hash64(mix_hash64(parts) + offsets.view(np.uint64) * GOLDEN_RATIO_64)
    hashes[long_ids] += np.add.reduceat(parts, counts_to_offsets(extra_blocks)[:-1])
    return mix_hash64(hashes)


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of `length` values, indexed by its start position."""
    num_windows = max(len(hashes) - length + 1, 0)
    window_hashes = np.full(num_windows, length, np.uint64)
    for offset in range(length):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += hashes[offset : offset + num_windows]
    return mix_hash64(window_hashes)


def join_lines(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts as newline-terminated UTF-8; return the bytes and the text offsets."""
    data = b"\n".join([*texts.cast(pa.large_binary()).to_pylist(), b""])
    return data, counts_to_offsets(byte_lengths(texts) + 1)


def byte_mask(data: bytes, lookup_table: bytes) -> np.ndarray:
    """Map each byte of `data` to a boolean using a 256-entry lookup table."""
    return np.frombuffer(data.translate(lookup_table), bool)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, as flat arrays of byte ranges in `data` and of hashes."""

    data: bytes
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, alphabet: bytes = NON_WHITESPACE, lower: bool = True
    ) -> "Words":
        """Tokenize texts into maximal runs of bytes in `alphabet`. `lower` affects ASCII only."""
        data, text_offsets = join_lines(texts)
        data = data.lower() if lower else data
        starts, ends = find_true_runs(byte_mask(data, alphabet))
        counts = np.diff(np.searchsorted(starts, text_offsets))
        return cls(
            data, text_offsets, starts, ends, hash_ranges(data, starts, ends), counts
        )

    def framed(self, left_pad: int, right_pad: int) -> tuple[np.ndarray, np.ndarray]:
        """Pad each text's hashes with `START` and `END`; return them and each text's offset."""
        offsets = counts_to_offsets(self.counts + left_pad + right_pad)
        padded = np.full(offsets[-1], END)
        padded[offsets[:-1, None] + np.arange(left_pad)] = START
        padded[ranges(offsets[:-1] + left_pad, self.counts)] = self.hashes
        return padded, offsets[:-1]

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and hash of each `length`-gram within a text."""
        counts = np.maximum(self.counts - length + 1, 0)
        first_words = ranges(counts_to_offsets(self.counts)[:-1], counts)
        return (
            counts_to_group_ids(counts),
            first_words,
            hash_windows(self.hashes, length)[first_words],
        )

    def spell(self, first_word: int, length: int) -> bytes:
        """Return `length` words starting at index `first_word`, joined by spaces."""
        window = slice(first_word, first_word + length)
        bounds = zip(self.starts[window].tolist(), self.ends[window].tolist())
        return b" ".join([self.data[start:end] for start, end in bounds])
