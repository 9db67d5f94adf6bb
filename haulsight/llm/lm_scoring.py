"""Train the `maxent` maximum-entropy language model on a corpus and score texts with it.

The vocabulary is a table of exact counts that grows with the corpus. Only its most frequent words
are broadcast, which also keeps these hot keys out of the join used to look up all other words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.llm import maxent
from haulsight.llm.batches import (
    to_list_array,
    counts_to_offsets,
    matrix_to_list_array,
    iter_text_chunks,
)
from haulsight.llm.corpus import get_id_type, read_corpus, materialize, text_or_empty
from haulsight.llm.hash_tables import MISSING, build_slots, lookup_keys
from haulsight.llm.vocabulary import count_hashes, collect_most_frequent
from haulsight.llm.words import Words
from haulsight.operators.joins import lookup_join

SMOOTHING = 0.1
MAX_FREQUENT_WORDS = 1 << 19
WEIGHT_TABLE_ROWS = 1 << 16
STEPS_PER_EPOCH = 6
# A token's features have correlated gradients, so divide the step size by the number of features.
LEARNING_RATE = 1.2 / len(maxent.HISTORY_OFFSETS)
# Precision of the Gaussian prior on the weights, in counts, and the weight clipping bound.
PRIOR_COUNT = 4.0
MAX_WEIGHT = 8.0
# Counts accumulate in float32, which represents integers exactly only up to 2**24.
TOKENS_PER_FLUSH = 1 << 23

HOLDOUT_SQL = "coalesce(crc32(cast(doc_id as string)) % 10 = 0, false)"


@dataclass(frozen=True)
class LanguageModel:
    """A materialized vocabulary (`count` per word `hash`) and the arrays broadcast to tasks."""

    vocabulary: DataFrame
    tokens: int
    types: int
    frequent: dict[str, np.ndarray]
    weights: np.ndarray


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on 90% of the documents and score all of them."""
    docs = read_corpus(spark, data_dir)
    model = train_language_model(docs.filter(f"not {HOLDOUT_SQL}"))
    return score_texts(docs, model).select(
        "doc_id",
        F.expr(HOLDOUT_SQL).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def train_language_model(
    docs: DataFrame,
    *,
    epochs: int = 1,
    steps: int = STEPS_PER_EPOCH,
    table_rows: int = WEIGHT_TABLE_ROWS,
    frequent_words: int = MAX_FREQUENT_WORDS,
) -> LanguageModel:
    """Train a model on all tokens in `docs` using mini-batch gradient ascent.

    Each epoch splits the rows into `steps` batches. For each batch, tasks count features using the
    broadcast weights, a shuffle aggregates the counts, and the weights are updated by the gradient
    scaled by a curvature estimate. The model is therefore independent of partitioning, up to
    rounding. Duplicate rows are all counted. With empty input, every token has probability 1.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    vocabulary = materialize(
        count_hashes(texts, lambda chunk: Words.of(chunk).framed(0, 1)[0])
    )
    num_tokens, vocab_size = vocabulary.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    word_lookup = _build_frequent_word_lookup(
        vocabulary, num_tokens, vocab_size, frequent_words
    )

    sc = docs.sparkSession.sparkContext
    shared_words = sc.broadcast(word_lookup)
    # Each task emits a whole count table, so give it as much text as it would get in a full scan.
    num_partitions = max(math.ceil(texts.rdd.getNumPartitions() / steps), 1)
    weights = np.zeros((2, table_rows, maxent.NUM_OUTCOMES), np.float32)
    curvature = np.zeros_like(weights)
    for step in range(epochs * steps):
        batch_df = texts.filter(
            f"pmod(xxhash64({step // steps}, doc_id), {steps}) = {step % steps}"
        )
        shared_weights = sc.broadcast(weights)
        counts = _aggregate_feature_counts(
            batch_df.coalesce(num_partitions), shared_words, shared_weights
        )
        for counts_batch in counts.toArrow().to_batches():
            _apply_gradient_step(
                weights, curvature, counts_batch, decay=PRIOR_COUNT / steps
            )
        shared_weights.destroy()
    shared_words.destroy()
    return LanguageModel(vocabulary, num_tokens, vocab_size, word_lookup, weights)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row of `docs`.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. `score` is
    the model's log10 probability of the text, with all out-of-vocabulary words treated as one word.
    `base_score` is the unigram-only log10 probability, with additive smoothing of 0.1.

    A null or empty text has only the end token. Rows are scored independently, so duplicate rows
    produce duplicate results, and ids may be null or non-unique.
    """
    shared_model = docs.sparkSession.sparkContext.broadcast(
        (model.frequent, model.weights)
    )
    score_schema = "n_tokens long, log_counts double, lift double, rare array<long>"
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    scored = texts.mapInArrow(
        partial(_score_batches, shared_model),
        f"doc_id {get_id_type(docs)}, {score_schema}",
    )
    scored = materialize(scored.withColumn("serial", F.monotonically_increasing_id()))

    rare_words = scored.select("serial", F.explode("rare").alias("hash"))
    rare_stats = lookup_join(rare_words, model.vocabulary, "hash", "inner").groupBy(
        "serial"
    )
    rare_stats = rare_stats.agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("rare_log_counts"),
    )
    oov_log_prob = math.log10(
        SMOOTHING / (model.tokens + SMOOTHING * (model.types + 1))
    )
    base_score = F.col("n_tokens") * oov_log_prob + F.expr(
        "log_counts + coalesce(rare_log_counts, 0)"
    )
    summaries = scored.withColumn("n_rare", F.size("rare")).drop("rare")
    return summaries.join(rare_stats, "serial", "left").select(
        "doc_id",
        "n_tokens",
        F.expr("n_tokens - n_rare + coalesce(rare_known, 0) as n_known"),
        base_score.alias("base_score"),
        (base_score + F.col("lift")).alias("score"),
    )


def _build_frequent_word_lookup(
    vocabulary: DataFrame, num_tokens: int, vocab_size: int, limit: int
) -> dict:
    """Build lookup arrays for the most frequent words, with a final fallback entry for the rest."""
    words = collect_most_frequent(vocabulary.filter("count > 1"), limit)
    words = words.sort_by([("count", "descending"), ("hash", "ascending")])
    hashes = words["hash"].to_numpy().view(np.uint64)
    counts = words["count"].to_numpy()
    cells = np.append(maxent.assign_cells(counts, num_tokens), maxent.RARE_CELL)
    rare_mass = num_tokens - counts.sum() + SMOOTHING * (vocab_size + 1 - len(counts))
    mass = np.bincount(cells, np.append(counts + SMOOTHING, rare_mass))
    return {
        "hashes": hashes,
        "slots": build_slots(hashes),
        "cells": cells,
        "log_counts": np.append(np.log10(counts / SMOOTHING + 1), 0),
        "cell_mass": (mass / mass.sum()).reshape(maxent.NUM_OUTCOMES, -1),
    }


def _aggregate_feature_counts(
    texts: DataFrame, shared_words: Broadcast, shared_weights: Broadcast
) -> DataFrame:
    """Sum the feature `counts` (observed, then expected) for each active weight table `row`."""
    count_fn = partial(_count_features, shared_words, shared_weights)
    sums = (
        F.sum(F.col("counts")[i]).cast("float") for i in range(2 * maxent.NUM_OUTCOMES)
    )
    partial_counts = texts.mapInArrow(count_fn, "row long, counts array<float>")
    return partial_counts.groupBy("row").agg(F.array(*sums).alias("counts"))


def _apply_gradient_step(
    weights: np.ndarray, curvature: np.ndarray, batch: pa.RecordBatch, decay: float
) -> None:
    """Apply an in-place gradient step for one batch of `_aggregate_feature_counts` output."""
    weights, curvature = (
        table.reshape(-1, maxent.NUM_OUTCOMES) for table in (weights, curvature)
    )
    rows = batch["row"].to_numpy()
    counts = batch["counts"].flatten().to_numpy()
    observed, expected = counts.reshape(-1, 2, maxent.NUM_OUTCOMES).swapaxes(0, 1)
    curvature[rows] = (curvature[rows] + observed + expected) / 2
    gradient = observed - expected - decay * weights[rows]
    updated_weights = weights[rows] + LEARNING_RATE * gradient / (
        curvature[rows] + PRIOR_COUNT
    )
    weights[rows] = updated_weights.clip(-MAX_WEIGHT, MAX_WEIGHT)


def _count_features(
    shared_words: Broadcast,
    shared_weights: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    word_lookup = shared_words.value
    weights = shared_weights.value
    counts = maxent.init_feature_counts(weights)
    tokens_since_flush = 0
    for chunk in iter_text_chunks(batches):
        tokens, histories = maxent.hash_token_histories(Words.of(chunk["text"]))
        cells = word_lookup["cells"][
            lookup_keys(word_lookup["hashes"], word_lookup["slots"], tokens)
        ]
        maxent.add_feature_counts(
            counts, weights, word_lookup["cell_mass"], histories, cells
        )
        if (tokens_since_flush := tokens_since_flush + len(tokens)) > TOKENS_PER_FLUSH:
            yield _to_sparse_batch(counts)
            counts = maxent.init_feature_counts(weights)
            tokens_since_flush = 0
    yield _to_sparse_batch(counts)


def _to_sparse_batch(counts: np.ndarray) -> pa.RecordBatch:
    observed, expected = counts.reshape(2, -1, maxent.NUM_OUTCOMES)
    rows = np.flatnonzero(observed.any(axis=1))
    values = np.hstack((observed[rows], expected[rows]))
    return pa.record_batch({"row": rows, "counts": matrix_to_list_array(values)})


def _score_batches(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's score components, except the `rare` word counts, which are joined later."""
    word_lookup, weights = shared.value
    for chunk in iter_text_chunks(batches):
        words = Words.of(chunk["text"])
        tokens, histories = maxent.hash_token_histories(words)
        word_indices = lookup_keys(word_lookup["hashes"], word_lookup["slots"], tokens)
        lift = maxent.log10_lift(
            weights,
            word_lookup["cell_mass"],
            histories,
            word_lookup["cells"][word_indices],
        )
        offsets = counts_to_offsets(words.counts + 1)[:-1]
        is_rare = word_indices == MISSING
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": words.counts + 1,
                "log_counts": np.add.reduceat(
                    word_lookup["log_counts"][word_indices], offsets
                ),
                "lift": np.add.reduceat(lift, offsets),
                "rare": to_list_array(
                    tokens[is_rare].view(np.int64), np.add.reduceat(is_rare, offsets)
                ),
            }
        )
