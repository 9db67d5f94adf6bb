"""Tests for the array helpers that run inside Spark tasks."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from haulsight.llm.batches import CHUNK_BYTES, iter_chunk_bounds, iter_group_chunks
from haulsight.llm.bloom import (
    build_bloom_filter,
    build_distributed_bloom_filter,
    probe_bloom_filter,
)
from haulsight.llm.hash_tables import MISSING, build_slots, lookup_keys
from haulsight.llm.vocabulary import collect_most_frequent
from haulsight.llm.words import Words, mix_hash64
from tests.llm.texts import tokenize

HASHES = mix_hash64(np.arange(20_000, dtype=np.uint64))


@settings(deadline=None, database=None)
@given(st.lists(st.text("aA\x00é \n\x0b ", max_size=60), max_size=6))
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.of(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in tokenize(text)]
    assert words.counts.tolist() == [len(tokenize(text)) for text in texts]
    pairs = set(zip(expected, words.hashes.tolist(), strict=True))
    assert len(pairs) == len(set(expected)) == len(set(words.hashes.tolist()))


def test_chunk_exceeds_size_limit_by_at_most_one_item():
    assert list(iter_chunk_bounds(np.array([4, 4, 4, 50, 0, 1]), 10)) == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]
    assert list(iter_chunk_bounds(np.array([], int), 10)) == []


def test_groups_are_not_split_across_chunks():
    keys = [1, 1, 1, 1, 1, 2, 3, 3, 3, 4]
    table = pa.table({"key": keys, "text": ["x" * (CHUNK_BYTES // 2)] * len(keys)})
    chunk_keys = [
        chunk["key"].to_pylist()
        for chunk in iter_group_chunks(table.to_batches(3), "key")
    ]
    assert chunk_keys == [[1] * 5, [2], [3] * 3, [4]]


def test_hash_table_lookup_finds_only_inserted_keys():
    for keys in (HASHES[:5000], HASHES[:0]):
        expected = [i if i < len(keys) else MISSING for i in range(len(HASHES))]
        assert lookup_keys(keys, build_slots(keys), HASHES).tolist() == expected


def test_spark_and_numpy_build_the_same_bloom_filter(spark):
    hashes_df = spark.createDataFrame(pa.table({"hash": HASHES[:5000].view(np.int64)}))
    bloom_filter = build_distributed_bloom_filter(hashes_df)
    assert np.array_equal(bloom_filter, build_bloom_filter(HASHES[:5000]))
    candidate_indices = probe_bloom_filter(bloom_filter, HASHES)
    assert candidate_indices[:5000].tolist() == list(range(5000))
    assert len(candidate_indices) < 5100


def test_collect_most_frequent_respects_limit(spark):
    counts_df = spark.range(100).selectExpr(
        "case when id < 3 then 90 when id < 10 then 5 else 2 end count"
    )
    row_counts = [
        len(collect_most_frequent(counts_df, limit)) for limit in (0, 9, 10, 99, 100)
    ]
    assert row_counts == [0, 3, 10, 10, 100]
