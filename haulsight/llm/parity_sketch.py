"""Shingle sets and their parity sketches.

A parity sketch is an array of cells. Each shingle is hashed to one cell and XOR-ed into it, so
shingles common to two sets cancel out, and every cell in which their sketches differ contains a
shingle unique to one set. The Hamming distance is therefore a lower bound on the size of the
symmetric difference, whether a cell is one bit or 64.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from haulsight.llm.batches import (
    find_sorted,
    counts_to_offsets,
    counts_to_group_ids,
    ranges,
    mark_run_starts,
)
from haulsight.llm.words import GOLDEN_RATIO_64, Words, hash_windows, mix_hash64

# Use more cells than the pigeonhole principle requires, so each set can pick its most selective.
CELLS_PER_DIFFERENCE = 1.5
SPARE_CELLS = 8
SKETCH_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, distinct shingle hashes of each text, concatenated into one array."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build `width`-word shingles. A shorter text yields one, or none if it has no words."""
        words = Words.of(texts)
        counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
        padded, offsets = words.framed(0, width - 1)
        hashes = hash_windows(padded, width)[ranges(offsets, counts)]
        for start, end in pairwise(counts_to_offsets(counts).tolist()):
            hashes[start:end].sort()
        set_ids = counts_to_group_ids(counts)
        is_distinct = mark_run_starts(set_ids, hashes)
        return cls(
            hashes[is_distinct], np.bincount(set_ids[is_distinct], minlength=len(texts))
        )


@dataclass(frozen=True)
class Signatures:
    """Blocking keys for candidate generation, with one entry per (set, size band) pair."""

    owners: np.ndarray
    needed: np.ndarray
    counts: np.ndarray
    values: np.ndarray


def compute_signatures(
    sets: ShingleSets, threshold: Fraction, spare: bool
) -> Signatures:
    """Sketch each set for every power-of-two size band that it or a larger match can fall in.

    A set of n shingles differs from a match in at most d = n / threshold - n shingles, and so in
    at most d cells. Under any global ordering of cell contents, their first d + 1 cells must
    therefore overlap (prefix filtering); `needed` holds this prefix length. Cells are ordered by
    descending shingle count, and `spare` also includes all remaining non-empty cells.
    """
    max_diffs = _max_candidate_size(sets.sizes, threshold) - sets.sizes
    min_bands = np.frexp(sets.sizes)[1]
    max_bands = np.frexp(sets.sizes + max_diffs)[1]
    band_counts = np.where(sets.sizes > 0, max_bands - min_bands + 1, 0)
    set_ids = counts_to_group_ids(band_counts)
    bands = ranges(min_bands, band_counts)
    band_max_diffs = _max_candidate_size(1 << bands, threshold) - (1 << bands)
    widths = (CELLS_PER_DIFFERENCE * band_max_diffs).astype(np.int64) + SPARE_CELLS

    # Each cell covers a hash range, so the shingles of a sorted set are already in cell order.
    sizes = sets.sizes[set_ids]
    cell_offsets = counts_to_offsets(widths)
    hashes = sets.hashes[ranges(counts_to_offsets(sets.sizes)[set_ids], sizes)]
    cells = (hashes >> 33).view(np.int64) * np.repeat(widths, sizes) >> 31
    cell_sizes = np.bincount(
        cells + np.repeat(cell_offsets[:-1], sizes), minlength=cell_offsets[-1]
    )
    parities = np.concatenate(
        (np.zeros(1, np.uint64), np.bitwise_xor.accumulate(hashes))
    )
    parities = parities[counts_to_offsets(cell_sizes)]

    entry_ids = counts_to_group_ids(widths)
    prefix_lengths = max_diffs[set_ids] + 1
    nonempty_counts = np.bincount(entry_ids[cell_sizes > 0], minlength=len(set_ids))
    counts = np.maximum(prefix_lengths, nonempty_counts) if spare else prefix_lengths
    selected = np.argsort((entry_ids << 32) - cell_sizes, kind="stable")[
        ranges(cell_offsets[:-1], counts)
    ]
    cell_keys = (selected - cell_offsets[entry_ids[selected]]) * 64 + bands[
        entry_ids[selected]
    ]
    values = mix_hash64(
        (parities[selected] ^ parities[selected + 1])
        + cell_keys.view(np.uint64) * GOLDEN_RATIO_64
    )
    return Signatures(set_ids, prefix_lengths, counts, values.view(np.int64))


def cluster_similar_sets(
    sets: ShingleSets, threshold: Fraction, is_seed: np.ndarray
) -> np.ndarray:
    """Label each set with its connected component's lowest index, or -1 if that contains a seed.

    Pairs already known to be connected are never compared. Other pairs must pass the Hamming
    bound on their bit sketches before their shingles are intersected.
    """
    shingles = np.split(sets.hashes, counts_to_offsets(sets.sizes)[1:-1])
    sketches = _build_bit_sketches(sets)
    numer = threshold.numerator
    denom = threshold.denominator

    def is_similar(set_id: int, candidates: np.ndarray) -> np.ndarray:
        max_diffs = (
            (sets.sizes[set_id] + sets.sizes[candidates])
            * (denom - numer)
            // (denom + numer)
        )
        is_match = (
            np.bitwise_count(sketches[candidates] ^ sketches[set_id]).sum(axis=1)
            <= max_diffs
        )
        for i in np.flatnonzero(is_match):
            overlap = find_sorted(shingles[set_id], shingles[candidates[i]])[1].size
            is_match[i] = (
                sets.sizes[set_id] + sets.sizes[candidates[i]] - 2 * overlap
                <= max_diffs[i]
            )
        return is_match

    labels = np.full(len(is_seed), -1)
    frontier = np.flatnonzero(is_seed).tolist()
    unvisited = np.flatnonzero(~is_seed)
    label = -1
    while unvisited.size:
        if not frontier:
            label, unvisited = unvisited[0], unvisited[1:]
            labels[label] = label
            frontier.append(label)
        is_neighbour = is_similar(frontier.pop(), unvisited)
        labels[unvisited[is_neighbour]] = label
        frontier.extend(unvisited[is_neighbour].tolist())
        unvisited = unvisited[~is_neighbour]
    return labels


def _max_candidate_size(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return sizes * threshold.denominator // threshold.numerator


def _build_bit_sketches(sets: ShingleSets) -> np.ndarray:
    num_blocks = SKETCH_BITS_PER_SHINGLE * int(sets.sizes.mean()) // 64 + 1
    sketches = np.zeros(len(sets.sizes) * num_blocks, np.uint64)
    indices = counts_to_group_ids(sets.sizes) * num_blocks + (
        (sets.hashes >> 33).view(np.int64) * num_blocks >> 31
    )
    np.bitwise_xor.at(sketches, indices, np.uint64(1) << (sets.hashes & 63))
    return sketches.reshape(-1, num_blocks)
