"""NumPy routines for a hashed maximum-entropy language model with a class-factored softmax.

    P(word | history) = P(class | history) * P(word | class, history)

Both factors are log-linear. Their unigram weights have a closed form: the smoothed log counts.
The remaining features pair an n-gram or skip-gram from the history with the class or with the
word's slot in its class, and are hashed into a fixed-size table. Words in the same slot share
those weights, so the second softmax is exact over the whole vocabulary but sums only over slots.

Weights have shape (2 factors, table rows, outcomes). A batch accesses only the rows it hashes to.
"""

from collections.abc import Iterator
from functools import reduce
from operator import iadd
from typing import NamedTuple

import numpy as np

from haulsight.llm.batches import ranges
from haulsight.llm.words import GOLDEN_RATIO_64, Words, mix_hash64

# Number of classes, and of slots per class.
NUM_OUTCOMES = 16
# Lookback offsets of each feature's context words: a bigram, a trigram and two skip-grams.
HISTORY_OFFSETS = ((1,), (2, 1), (2,), (3,))
MAX_LOOKBACK = max(map(max, HISTORY_OFFSETS))
# Rare and out-of-vocabulary words map to the last slot of the last class.
RARE_CELL = NUM_OUTCOMES * NUM_OUTCOMES - 1
BATCH_TOKENS = 1 << 15


class SoftmaxFactor(NamedTuple):
    """The class or slot softmax for a batch of tokens."""

    rows: np.ndarray
    outcomes: np.ndarray
    unigram: np.ndarray
    probabilities: np.ndarray


def assign_cells(counts: np.ndarray, total: int) -> np.ndarray:
    """Map words, by descending count, to `class * NUM_OUTCOMES + slot` with equal-mass classes."""
    classes = (np.cumsum(counts) - counts) * NUM_OUTCOMES // max(total, 1)
    return classes * NUM_OUTCOMES + np.arange(len(counts)) % NUM_OUTCOMES


def hash_token_histories(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes, including end tokens, and a history hash per feature and token."""
    padded, offsets = words.framed(MAX_LOOKBACK, 1)
    positions = ranges(offsets + MAX_LOOKBACK, words.counts + 1)
    histories = np.empty((len(HISTORY_OFFSETS), len(positions)), np.uint64)
    for feature_id, lags in enumerate(HISTORY_OFFSETS):
        histories[feature_id] = feature_id
        for lag in lags:
            histories[feature_id] = (
                histories[feature_id] * GOLDEN_RATIO_64 + padded[positions - lag]
            )
        histories[feature_id] = mix_hash64(histories[feature_id])
    return padded[positions], histories


def log10_lift(
    weights: np.ndarray, cell_mass: np.ndarray, histories: np.ndarray, cells: np.ndarray
) -> np.ndarray:
    """Return log10(model probability / unigram probability) for each token."""
    lift = np.zeros(len(cells))
    for batch, _, factor in _iter_softmax_factors(weights, cell_mass, histories, cells):
        target_indices = np.arange(len(factor.outcomes)), factor.outcomes
        lift[batch] += np.log10(
            factor.probabilities[target_indices] / factor.unigram[target_indices]
        )
    return lift


def init_feature_counts(weights: np.ndarray) -> np.ndarray:
    """Allocate zeros for `add_feature_counts`, contiguous per outcome for cache locality."""
    num_factors, num_rows, num_outcomes = weights.shape
    # Pass the dtype by name: `add.at` is ten times slower with an unpickled dtype.
    return np.zeros(
        (2, num_factors, num_outcomes, num_rows), weights.dtype.name
    ).swapaxes(2, 3)


def add_feature_counts(
    counts: np.ndarray,
    weights: np.ndarray,
    cell_mass: np.ndarray,
    histories: np.ndarray,
    cells: np.ndarray,
) -> None:
    """Accumulate observed feature counts in `counts[0]` and expected counts in `counts[1]`.

    Their difference is the gradient of the log likelihood.
    """
    for _, level, factor in _iter_softmax_factors(weights, cell_mass, histories, cells):
        observed = counts[0, level].T
        expected = counts[1, level].T
        flat_indices = factor.outcomes * weights.shape[1] + factor.rows
        np.add.at(observed.ravel(), flat_indices.ravel(), counts.dtype.type(1))
        for sums, probs in zip(
            expected, factor.probabilities.T.astype(counts.dtype, order="C")
        ):
            for rows in factor.rows:
                np.add.at(sums, rows, probs)


def _iter_softmax_factors(
    weights: np.ndarray, cell_mass: np.ndarray, histories: np.ndarray, cells: np.ndarray
) -> Iterator[tuple[slice, int, SoftmaxFactor]]:
    """Yield the class softmax and then the slot softmax for each batch."""
    class_mass = cell_mass.sum(axis=1, keepdims=True)
    slot_probs = cell_mass / np.where(class_mass > 0, class_mass, 1)
    unigrams = class_mass.T.astype(np.float32), slot_probs.astype(np.float32)
    for start in range(0, len(cells), BATCH_TOKENS):
        batch = slice(start, start + BATCH_TOKENS)
        classes, slots = np.divmod(cells[batch], NUM_OUTCOMES)
        for level, outcomes in enumerate((classes, slots)):
            parent_classes = classes * level
            features = (
                histories[:, batch] + parent_classes.astype(np.uint64) * GOLDEN_RATIO_64
            )
            rows = (features >> 33).view(np.int64) * weights.shape[1] >> 31
            unigram = unigrams[level].take(parent_classes, axis=0)
            scores = reduce(
                iadd,
                (weights[level].take(feature_rows, axis=0) for feature_rows in rows),
            )
            np.exp(scores, out=scores)
            scores *= unigram
            scores /= np.einsum("ij->i", scores)[:, None]
            yield batch, level, SoftmaxFactor(rows, outcomes, unigram, scores)
