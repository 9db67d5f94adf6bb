"""Detect and remove document passages that overlap with a benchmark.

The benchmark's word n-grams are broadcast as a hash set. Each task hashes the n-grams of its
documents, looks them up, and verifies every hit against the actual words to rule out hash
collisions. The documents are never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.llm.batches import find_sorted, make_text_udf
from haulsight.llm.bloom import build_bloom_filter, probe_bloom_filter
from haulsight.llm.corpus import (
    read_corpus,
    replace_spans,
    materialize,
    make_unique_column_name,
    valid_utf8_text,
    with_text,
)
from haulsight.llm.words import ALPHANUMERIC, Words
from haulsight.operators.ordered import with_window_columns

WINDOW_WORDS = 10
# A task needs about 40 times this much memory to hold the n-grams of one benchmark part.
PART_BYTES = 4 << 20
HITS_SCHEMA = (
    "n_words: bigint, item_ids: array<string>,"
    " spans: array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)
SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "end_word", "start", "end")]
)

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE kind = 'item' AND width > 0
), windows AS (
    SELECT kind, id, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[i:i + width - 1], ' ')
            FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM split JOIN widths ON kind = 'document' OR width = least(len(words), 10)
), hit_words AS (
    SELECT d.id, CAST(i.id AS VARCHAR) AS item, unnest(range(d.place, d.place + d.width)) AS word
    FROM windows d JOIN windows i USING (phrase) WHERE d.kind = 'document' AND i.kind = 'item'
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM split LEFT JOIN hit_words USING (id) WHERE kind = 'document' GROUP BY id
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlapping word count and matching benchmark items."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return find_contamination(read_corpus(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `item_ids` and `spans` for each row of `docs`.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Each item of
    `benchmark` (`item_id`, `text`) contributes all its n-grams of `window` words, or its whole
    text if it is shorter. `n_hit` counts the words covered by matching n-grams, and `spans` holds
    the merged matches as word and code point offsets. `item_ids` are sorted as strings.

    Null and empty texts have no words. Items with the same id count as one; items with a null id
    still match but are not listed. Rows are processed independently, so duplicate rows produce
    duplicate results. A benchmark larger than `part_bytes` is broadcast in parts, one pass each.
    """
    annotated, hits = _with_benchmark_hits(
        docs.select("doc_id", "text"), benchmark, window, part_bytes
    )
    hit_word_count = F.aggregate(
        hits["spans"],
        F.lit(0).cast("long"),
        lambda acc, s: acc + s["end_word"] - s["first_word"],
    )
    return annotated.select(
        "doc_id",
        hits["n_words"].alias("n_words"),
        hit_word_count.alias("n_hit"),
        hits["item_ids"].alias("item_ids"),
        hits["spans"].alias("spans"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    window: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Remove the documents, or only the spans, that `find_contamination` reports.

    All columns are preserved, as are null and empty texts and duplicates of clean rows.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"Can remove 'documents' or 'spans', not {remove!r}")
    annotated, hits = _with_benchmark_hits(docs, benchmark, window, part_bytes)
    if remove == "documents":
        clean_docs = annotated.filter(F.size(hits["spans"]) == 0)
    else:
        clean_docs = with_text(
            annotated, replace_spans(F.col("text"), hits["spans"], "")
        )
    return clean_docs.drop(annotated.columns[-1])


def _with_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, part_bytes: int
) -> tuple[DataFrame, Column]:
    """Append a `HITS_SCHEMA` column to `docs` and return the DataFrame and the new column."""
    hits_col = make_unique_column_name(docs, "hits")
    part_col = make_unique_column_name(docs, "further_hits")
    parts = _split_benchmark(benchmark, part_bytes)
    docs = docs.withColumn(hits_col, _build_hits_column(next(parts), window))
    for part in parts:
        docs = materialize(docs).withColumn(part_col, _build_hits_column(part, window))
        docs = docs.withColumn(
            hits_col, _merge_hits(F.col(hits_col), F.col(part_col))
        ).drop(part_col)
    return docs, F.col(hits_col)


def _split_benchmark(benchmark: DataFrame, part_bytes: int) -> Iterator[DataFrame]:
    """Yield the items in one or more parts, each exceeding `part_bytes` by at most one item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), valid_utf8_text().alias("text")
    )
    items = items.withColumn("size", F.octet_length("text") + 1)
    total_bytes = items.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= part_bytes:
        yield items
        return
    items = materialize(
        with_window_columns(items.distinct(), [], ["item_id", "text"], sums=["size"])
    )
    for start in range(0, total_bytes, part_bytes):
        yield items.filter(F.col("size_so_far").between(start + 1, start + part_bytes))


def _build_hits_column(items: DataFrame, window: int) -> Column:
    index = items.sparkSession.sparkContext.broadcast(
        _index_windows(items.toArrow(), window)
    )
    return make_text_udf(lambda texts: _find_hits(texts, **index.value), HITS_SCHEMA)(
        valid_utf8_text()
    )


def _index_windows(items: pa.Table, window: int) -> dict:
    """Build the n-gram index: lengths, sorted hashes, Bloom filter and item ids per n-gram."""
    words = Words.of(items["text"].combine_chunks(), ALPHANUMERIC)
    item_ids = items["item_id"].to_pylist()
    widths = np.minimum(words.counts, window)
    lengths = np.unique(widths[widths > 0]).tolist()
    hash_arrays = [np.empty(0, np.uint64)]
    ids_by_ngram = defaultdict(list)
    for length in lengths:
        row_indices, starts, hashes = words.windows(length)
        mask = widths[row_indices] == length
        hash_arrays.append(hashes[mask])
        for row_idx, start in zip(row_indices[mask].tolist(), starts[mask].tolist()):
            ids_by_ngram[words.spell(start, length)].append(item_ids[row_idx])
    hashes = np.unique(np.concatenate(hash_arrays))
    return dict(
        lengths=lengths,
        known=hashes,
        bloom=build_bloom_filter(hashes),
        items_of=dict(ids_by_ngram),
    )


def _find_hits(
    texts: pa.Array,
    lengths: list[int],
    known: np.ndarray,
    bloom: np.ndarray,
    items_of: dict,
) -> dict:
    words = Words.of(texts, ALPHANUMERIC)
    windows = [[] for _ in texts]
    item_ids = [set() for _ in texts]
    for length in lengths:
        row_indices, starts, hashes = words.windows(length)
        candidates = probe_bloom_filter(bloom, hashes)
        candidates = candidates[find_sorted(known, hashes[candidates])[0]]
        for row_idx, start in zip(
            row_indices[candidates].tolist(), starts[candidates].tolist()
        ):
            if matched_ids := items_of.get(words.spell(start, length)):
                windows[row_idx].append((start, start + length))
                item_ids[row_idx].update(matched_ids)
    spans = [
        _merge_windows(words, row_idx, hits) if hits else []
        for row_idx, hits in enumerate(windows)
    ]
    return {
        "n_words": words.counts,
        "item_ids": pa.array(
            [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
        ),
        "spans": pa.array(spans, pa.list_(SPAN_TYPE)),
    }


def _merge_windows(
    words: Words, row_idx: int, windows: list[tuple[int, int]]
) -> list[tuple]:
    """Merge a text's overlapping or adjacent windows into spans with text-relative offsets."""
    merged: list[list[int]] = []
    for first_word, end_word in sorted(windows):
        if merged and first_word <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end_word)
        else:
            merged.append([first_word, end_word])
    byte_offset = words.text_offsets[row_idx]
    char_offset = 0
    spans = []
    word_offset = int(np.searchsorted(words.starts, byte_offset))
    for first_word, end_word in merged:
        start = char_offset + len(
            words.data[byte_offset : words.starts[first_word]].decode()
        )
        byte_offset = words.ends[end_word - 1]
        char_offset = start + len(
            words.data[words.starts[first_word] : byte_offset].decode()
        )
        spans.append(
            (first_word - word_offset, end_word - word_offset, start, char_offset)
        )
    return spans


def _merge_hits(hits: Column, part_hits: Column) -> Column:
    """Combine the hits from two benchmark parts by merging their spans and item ids."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField(
            "end_word", F.greatest(last["end_word"], span["end_word"])
        )
        extended = extended.withField("end", F.greatest(last["end"], span["end"]))
        updated_spans = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        can_merge = span["first_word"] <= last["end_word"]
        return F.when(can_merge, updated_spans).otherwise(F.array_append(acc, span))

    spans = F.sort_array(F.concat(hits["spans"], part_hits["spans"]))
    item_ids = F.sort_array(F.array_union(hits["item_ids"], part_hits["item_ids"]))
    merged = F.aggregate(spans, F.slice(spans, 1, 0), merge_span)
    return hits.withField("item_ids", item_ids).withField("spans", merged)
