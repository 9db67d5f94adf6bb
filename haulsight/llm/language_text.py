"""Text-only language identification using naive Bayes on hashed byte n-grams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulsight.llm.batches import (
    counts_to_group_ids,
    make_text_udf,
    matrix_to_list_array,
    mark_run_starts,
    iter_text_chunks,
)
from haulsight.llm.corpus import text_hash_fraction, text_or_empty
from haulsight.llm.words import (
    GOLDEN_RATIO_64,
    LOW_BYTES,
    sliding_uint64_view,
    join_lines,
)

TRAINING_BYTES_PER_LANGUAGE = 4 << 20
MAX_LANGUAGES = 256
NGRAM_BYTES = 4
BUCKET_BITS = 16
SLICE_BYTES = 1 << 16
# Weight of the pooled all-language distribution when smoothing each language's distribution.
SMOOTHING_WEIGHT = 0.05

# Lowercases A-Z, keeps letters and non-ASCII bytes, and maps everything else to a space.
LETTERS_ONLY = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
).lower()


@dataclass(frozen=True)
class TextModel:
    """A log probability matrix with one row per n-gram hash bucket and one column per language."""

    languages: list[str]
    log_probabilities: np.ndarray


def train_text_model(
    labelled: DataFrame, bytes_per_language: int = TRAINING_BYTES_PER_LANGUAGE
) -> TextModel:
    """Train on a hash-based sample of about `bytes_per_language` bytes of `text` per `lang`.

    Rows without a language or text are skipped. Because the model is broadcast, raises
    `ValueError` if there are more than `MAX_LANGUAGES` languages.
    """
    labelled = labelled.select("lang", "text").filter("lang is not null and text != ''")
    bytes_by_language = labelled.groupBy("lang").agg(F.sum(F.octet_length("text")))
    sizes = dict(bytes_by_language.take(MAX_LANGUAGES + 1))
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"The labelled texts have more than {MAX_LANGUAGES} languages")
    languages = sorted(sizes)
    counts = np.zeros((1 << BUCKET_BITS, len(languages)))
    if languages:
        label = F.array_position(F.lit(languages), F.col("lang")) - 1
        sample_rates = F.lit(
            [bytes_per_language / sizes[language] for language in languages]
        )
        sample = labelled.filter(text_hash_fraction() < sample_rates[label]).select(
            label.alias("label"), "text"
        )
        partial_counts = sample.mapInArrow(
            _count_buckets, "bucket long, label long, count long"
        )
        totals = partial_counts.groupBy("bucket", "label").sum("count").toArrow()
        buckets, labels, values = (column.to_numpy() for column in totals.columns)
        counts[buckets, labels] = values
    language_probs = counts / np.maximum(counts.sum(axis=0), 1)
    pooled = (language_probs.sum(axis=1, keepdims=True) + 1 / len(counts)) / (
        len(languages) + 1
    )
    smoothed = (1 - SMOOTHING_WEIGHT) * language_probs + SMOOTHING_WEIGHT * pooled
    return TextModel(languages, np.log(smoothed).astype(np.float32))


def text_log_likelihoods(texts: DataFrame, text: Column, model: TextModel) -> Column:
    """Return an array of the text's log-likelihood per language, or zeros if it has no letters.

    Sums are divided by `NGRAM_BYTES` because each byte appears in that many overlapping n-grams.
    """
    broadcast_table = texts.sparkSession.sparkContext.broadcast(model.log_probabilities)

    def score_chunk(chunk: pa.Array) -> dict:
        sums = np.zeros((len(chunk), broadcast_table.value.shape[1]))
        for row_indices, buckets in _iter_ngram_buckets(chunk):
            run_starts = np.flatnonzero(mark_run_starts(row_indices))
            log_probs = broadcast_table.value.take(buckets, axis=0)
            sums[row_indices[run_starts]] += np.add.reduceat(
                log_probs, run_starts, dtype=np.float64
            )
        return {"values": matrix_to_list_array(sums / NGRAM_BYTES)}

    return make_text_udf(score_chunk, "values: array<double>")(text_or_empty(text))[
        "values"
    ]


def _iter_ngram_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per slice, the row index and bucket of each n-gram whose second byte is a letter."""
    padded = pc.binary_join_element_wise(
        b" ", texts.cast(pa.binary()), b" " * NGRAM_BYTES, b""
    )
    data, offsets = join_lines(padded)
    data = data.translate(LETTERS_ONLY)
    windows = sliding_uint64_view(data)
    is_letter = np.frombuffer(data, np.uint8)[1:] != ord(" ")
    for start in range(0, len(data), SLICE_BYTES):
        positions = start + np.flatnonzero(is_letter[start : start + SLICE_BYTES])
        buckets = (
            windows[positions] & LOW_BYTES[NGRAM_BYTES]
        ) * GOLDEN_RATIO_64 >> 64 - BUCKET_BITS
        yield counts_to_group_ids(
            np.diff(np.searchsorted(positions, offsets))
        ), buckets.view(np.int64)


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_label = defaultdict(lambda: np.zeros(1 << BUCKET_BITS, np.int64))
    for chunk in iter_text_chunks(batches):
        for label in chunk["label"].unique().to_pylist():
            for _, buckets in _iter_ngram_buckets(
                chunk["text"].filter(pc.equal(chunk["label"], label))
            ):
                counts_by_label[label] += np.bincount(
                    buckets, minlength=1 << BUCKET_BITS
                )
    for label, counts in counts_by_label.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "bucket": nonzero,
                "label": np.full_like(nonzero, label),
                "count": counts[nonzero],
            }
        )
