"""Per-text word, symbol and repetition counts."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from haulsight.llm.batches import counts_to_group_ids, make_text_udf, mark_run_starts
from haulsight.llm.words import (
    NON_WHITESPACE,
    GOLDEN_RATIO_64,
    Words,
    byte_mask,
    hash_ranges,
)

REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"

# A byte lookup table for each count. A code point is counted by its leading byte.
BYTE_CLASSES = {
    "word_chars": bytes(
        NON_WHITESPACE[byte] and byte >> 6 != 0b10 for byte in range(256)
    ),
    "n_symbols": bytes(chr(byte) in SYMBOLS for byte in range(256)),
    "n_punctuation": bytes(chr(byte) in string.punctuation for byte in range(256)),
    "n_capitals": bytes(chr(byte) in string.ascii_uppercase for byte in range(256)),
}
COUNT_FIELDS = ("n_words", *BYTE_CLASSES, "n_lines", "n_dup_lines", "n_repeat_words")


def text_statistics(text: Column) -> Column:
    """Return a struct of `COUNT_FIELDS` for each text. The text must not be null.

    Words are delimited by ASCII whitespace, and `word_chars` counts their code points. A line is
    counted if it contains a word, and is a duplicate if it equals an earlier line. `n_repeat_words`
    counts the words in 5-grams that occur more than once in the text, including the first occurrence.
    """
    return make_text_udf(
        _compute_counts, ", ".join(f"{name}: bigint" for name in COUNT_FIELDS)
    )(text)


def _compute_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts, lower=False)
    starts = words.text_offsets[:-1]
    char_counts = {
        name: np.add.reduceat(byte_mask(words.data, table), starts, dtype=np.int64)
        for name, table in BYTE_CLASSES.items()
    }
    line_counts, duplicate_line_counts = _count_lines(words)
    return {
        "n_words": words.counts,
        **char_counts,
        "n_lines": line_counts,
        "n_dup_lines": duplicate_line_counts,
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    ends = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    starts = np.concatenate(([0], ends[:-1] + 1))
    has_words = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_words], ends[has_words]
    row_indices = np.searchsorted(words.text_offsets, starts, "right") - 1
    order, is_first = _group_equal_hashes(
        row_indices, hash_ranges(words.data, starts, ends)
    )
    n_texts = len(words.counts)
    return np.bincount(row_indices, minlength=n_texts), np.bincount(
        row_indices[order[~is_first]], minlength=n_texts
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    row_indices, ngram_starts, hashes = words.windows(REPEAT_WINDOW)
    order, is_first = _group_equal_hashes(row_indices, hashes)
    is_unique = is_first & np.roll(is_first, -1)
    is_repeated = np.zeros(len(words.hashes), bool)
    is_repeated[ngram_starts[order[~is_unique], None] + np.arange(REPEAT_WINDOW)] = True
    return np.bincount(
        counts_to_group_ids(words.counts)[is_repeated], minlength=len(words.counts)
    )


def _group_equal_hashes(
    row_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices that group equal hashes within each text, and a mask of group starts."""
    keys = hashes + row_indices.view(np.uint64) * GOLDEN_RATIO_64
    order = np.argsort(keys)
    return order, mark_run_starts(keys[order])
