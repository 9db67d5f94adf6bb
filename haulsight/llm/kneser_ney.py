"""Interpolated modified Kneser-Ney word n-gram model (Chen and Goodman, 1998), stored as a table.

Training is a series of aggregations and joins on n-gram hashes. An n-gram's probability and its
backoff are then collapsed into one `weight` (Heafield, Koehn and Lavie, 2012), so that

    log P(text) = n_tokens * log P(unknown word) + sum of the weights of the text's n-grams.

Scoring is therefore a join with each shard of the table, followed by a sum. Two size-bounded
broadcasts reduce the join input without changing the result: the most frequent n-grams, which
would be hot keys, are looked up map-side, and a Bloom filter drops most n-grams not in the table.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulsight.llm.batches import (
    to_list_array,
    counts_to_group_ids,
    ranges,
    iter_text_chunks,
)
from haulsight.llm.bloom import build_distributed_bloom_filter, probe_bloom_filter
from haulsight.llm.corpus import materialize, stored_alone
from haulsight.llm.hash_tables import MISSING, build_slots, lookup_keys
from haulsight.llm.vocabulary import collect_most_frequent
from haulsight.llm.words import START, Words, hash_windows
from haulsight.operators.joins import lookup_join
from haulsight.session import temporary_folder, temporary_steps
from haulsight.sources.tables import create_local_dataframe

ORDER = 3
MAX_FREQUENT_NGRAMS = 1 << 20
# Shards are joined sequentially, so only one shard's shuffle files are on disk at a time.
NUM_SHARDS = 4
SHARD_SQL = f"pmod(hash, {NUM_SHARDS})"
# Discounts for counts of 1, 2 and 3+, used when the counts of counts give no valid estimates.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
START_HASH = int(hash_windows(np.array([START]), 1).view(np.int64)[0])


@dataclass(frozen=True)
class KneserNeyModel:
    """A materialized n-gram table (`hash`, `count`, `weight`, `shard`), using natural logs."""

    order: int
    ngrams: DataFrame
    log_unknown: float


def train_kneser_ney(texts: DataFrame, order: int = ORDER) -> KneserNeyModel:
    """Train a model on the `text` column, which must not be null.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. All unknown
    words map to one extra vocabulary entry. With no training text, every token has probability 1.
    """
    path = temporary_folder(texts.sparkSession, "ngrams")
    with temporary_steps(texts.sparkSession):
        texts = materialize(texts.select("text"))
        unigrams = materialize(_compute_adjusted_counts(texts, 1, order))
        discount_mass = F.sum(_estimate_discount(unigrams)) / F.sum("adjusted")
        vocab_size, backoff = unigrams.agg(
            F.count("*"), F.coalesce(discount_mass, F.lit(1.0))
        ).first()
        uniform_prob = 1 / (vocab_size + 1)
        levels = [
            create_local_dataframe(
                texts.sparkSession, [(0, uniform_prob)], "hash long, probability double"
            )
        ]
        for n in range(1, order + 1):
            levels.append(_interpolate(texts, n, order, levels[-1]))
        agg_exprs = F.sum("count").alias("count"), F.sum("weight").alias("weight")
        ngrams = reduce(DataFrame.union, levels[1:]).groupBy("hash").agg(*agg_exprs)
        ngrams = materialize(
            ngrams.withColumn("shard", F.expr(SHARD_SQL)), path, partition_by=["shard"]
        )
        return KneserNeyModel(order, ngrams, math.log(backoff * uniform_prob))


@stored_alone
def perplexities(
    texts: DataFrame, model: KneserNeyModel, frequent_ngrams: int = MAX_FREQUENT_NGRAMS
) -> DataFrame:
    """Replace the `text` column, which must not be null, with `n_tokens` and `perplexity`."""
    top_ngrams = collect_most_frequent(
        model.ngrams.filter("count > 1"), frequent_ngrams
    )
    # The start token is never counted but occurs in every text, so broadcast it too.
    start_token = model.ngrams.filter(F.col("hash") == START_HASH).toArrow()
    top_ngrams = pa.concat_tables([top_ngrams, start_token])
    hashes = top_ngrams["hash"].to_numpy().view(np.uint64)
    tables = (
        hashes,
        top_ngrams["weight"].to_numpy(),
        build_distributed_bloom_filter(model.ngrams),
    )
    shared = texts.sparkSession.sparkContext.broadcast(tables)

    passthrough = texts.drop("text")
    schema = f"{passthrough.schema.toDDL()}, n_tokens long, weights double, others array<long>"
    scored = texts.mapInArrow(partial(_score_batches, model.order, shared), schema)
    scored = materialize(scored.withColumn("serial", F.monotonically_increasing_id()))
    shard_sums = reduce(
        DataFrame.union,
        (_sum_shard_weights(scored, model, shard) for shard in range(NUM_SHARDS)),
    )
    rare_weights = shard_sums.groupBy("serial").agg(
        F.sum("weight").alias("other_weights")
    )
    avg_log_prob = (
        F.expr("(weights + coalesce(other_weights, 0)) / n_tokens") + model.log_unknown
    )
    joined = scored.join(rare_weights, "serial", "left")
    return joined.select(
        *passthrough.columns, "n_tokens", F.exp(-avg_log_prob).alias("perplexity")
    )


def _sum_shard_weights(
    scored: DataFrame, model: KneserNeyModel, shard: int
) -> DataFrame:
    """Sum the `weight` of each text's non-broadcast n-grams (`others`) within one shard."""
    rare_ngrams = scored.select("serial", F.explode("others").alias("hash"))
    weights = model.ngrams.filter(f"shard = {shard}").select("hash", "weight")
    matched = lookup_join(
        rare_ngrams.filter(f"{SHARD_SQL} = {shard}"), weights, "hash", "inner"
    )
    return materialize(matched.groupBy("serial").agg(F.sum("weight").alias("weight")))


@stored_alone
def _interpolate(texts: DataFrame, n: int, order: int, shorter: DataFrame) -> DataFrame:
    """Compute each n-gram's interpolated `probability` and `weight`, plus context weights."""
    discounted = _compute_discounted_probabilities(texts, n, order)
    lower_order = shorter.dropna().selectExpr("hash as suffix", "probability as lower")
    ngrams = lookup_join(
        discounted.dropna(), lower_order, "suffix", "inner"
    ).selectExpr(
        "hash",
        "count",
        "share + backoff * lower as probability",
        "ln(probability / (backoff * lower)) as weight",
    )
    contexts = discounted.filter("share is null").selectExpr(
        "hash", "0L as count", "ln(backoff) weight"
    )
    return ngrams.unionByName(contexts, allowMissingColumns=True)


@stored_alone
def _compute_discounted_probabilities(
    texts: DataFrame, n: int, order: int
) -> DataFrame:
    """Compute discounted n-gram probabilities (`share`) and each n-gram and context's `backoff`."""
    ngrams = materialize(_compute_adjusted_counts(texts, n, order))
    ngrams = ngrams.withColumn("discount", _estimate_discount(ngrams))
    agg_exprs = F.expr("sum(adjusted) as total"), F.expr(
        "sum(discount) / sum(adjusted) as backoff"
    )
    contexts = materialize(ngrams.groupBy("context").agg(*agg_exprs))
    discounted = lookup_join(ngrams, contexts, "context", "inner").selectExpr(
        "hash", "suffix", "count", "(adjusted - discount) / total as share", "backoff"
    )
    backoffs = contexts.selectExpr("context as hash", "backoff")
    return discounted.unionByName(backoffs, allowMissingColumns=True)


def _compute_adjusted_counts(texts: DataFrame, n: int, order: int) -> DataFrame:
    """Compute raw and `adjusted` n-gram counts.

    Below the highest order, `adjusted` is the continuation count (the number of distinct preceding
    tokens), except for n-grams at the start of a text.
    """
    schema = "hash long, context long, suffix long, opens boolean, count long"
    partial_counts = texts.mapInArrow(partial(_count_ngrams, n), schema).filter(
        F.col("hash") != START_HASH
    )
    ngrams = partial_counts.groupBy(*partial_counts.columns[:-1]).agg(
        F.sum("count").alias("count")
    )
    if n == order:
        return ngrams.withColumn("adjusted", F.col("count"))
    higher_order = texts.mapInArrow(partial(_count_ngrams, n + 1), schema).groupBy(
        "suffix"
    )
    continuation_counts = higher_order.agg(F.count_distinct("hash")).toDF(
        "hash", "follows"
    )
    ngrams = ngrams.join(materialize(continuation_counts), "hash", "left")
    return ngrams.withColumn("adjusted", F.expr("if(opens, count, follows)")).drop(
        "follows"
    )


def _estimate_discount(ngrams: DataFrame) -> Column:
    """Estimate each n-gram's discount from the counts of counts for adjusted counts 1 to 4."""
    histogram = dict(
        ngrams.filter("adjusted <= 4").groupBy("adjusted").count().collect()
    )
    discounts = FALLBACK_DISCOUNTS
    if len(histogram) == 4:
        scale = histogram[1] / (histogram[1] + 2 * histogram[2])
        estimates = [
            k - (k + 1) * scale * histogram[k + 1] / histogram[k] for k in (1, 2, 3)
        ]
        discounts = estimates if min(estimates) > 0 else discounts
    return F.lit(list(discounts))[F.least("adjusted", F.lit(3)) - 1]


def _iter_ngram_positions(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each n, yield all window hashes, the valid n-gram positions and the counts per text."""
    words = Words.of(texts)
    padded, offsets = words.framed(1, 1)
    for n in range(1, order + 1):
        counts = np.maximum(words.counts + 3 - n, 0)
        yield hash_windows(padded, n), ranges(offsets, counts), counts


def _count_ngrams(
    n: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count n-grams per chunk. `context` omits the n-gram's last word and `suffix` its first."""
    for chunk in iter_text_chunks(batches):
        *lower_orders, (hashes, positions, counts_per_text) = _iter_ngram_positions(
            chunk["text"], n
        )
        lower_hashes = (
            lower_orders[-1][0].view(np.int64)
            if lower_orders
            else np.zeros(len(hashes) + 1, np.int64)
        )
        unique_hashes, first_indices, counts = np.unique(
            hashes[positions], return_index=True, return_counts=True
        )
        yield pa.record_batch(
            {
                "hash": unique_hashes.view(np.int64),
                "context": lower_hashes[positions[first_indices]],
                "suffix": lower_hashes[positions[first_indices] + 1],
                "opens": ranges(0, counts_per_text)[first_indices] == 0,
                "count": counts,
            }
        )


def _score_batches(
    order: int, shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum each text's frequent n-gram weights and list its other n-grams that may have a weight."""
    frequent_hashes, weights, bloom = shared.value
    slots = build_slots(frequent_hashes)
    for chunk in iter_text_chunks(batches):
        levels = list(_iter_ngram_positions(chunk["text"], order))
        ngrams = np.concatenate([hashes[positions] for hashes, positions, _ in levels])
        candidates = probe_bloom_filter(bloom, ngrams)
        row_indices = np.concatenate(
            [counts_to_group_ids(counts) for *_, counts in levels]
        )[candidates]
        key_indices = lookup_keys(frequent_hashes, slots, ngrams[candidates])
        is_frequent = key_indices != MISSING
        rare_hashes = ngrams[candidates[~is_frequent]][
            np.argsort(row_indices[~is_frequent], kind="stable")
        ].view(np.int64)
        yield pa.record_batch(
            {
                **{name: chunk[name] for name in chunk.column_names if name != "text"},
                "n_tokens": levels[0][2] - 1,
                "weights": np.bincount(
                    row_indices[is_frequent],
                    weights[key_indices[is_frequent]],
                    len(chunk),
                ).astype(float),
                "others": to_list_array(
                    rare_hashes,
                    np.bincount(row_indices[~is_frequent], minlength=len(chunk)),
                ),
            }
        )
