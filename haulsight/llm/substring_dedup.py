"""Exact substring deduplication using suffix arrays.

A window is a substring of `min_length` bytes. A single suffix array over the corpus would be eight
times its size, so the suffixes are partitioned by content instead:

1. A window's anchor (minimizer) is its substring with the smallest hash, so equal windows have
   equal anchors. Consecutive windows with the same anchor form an excerpt. Most anchors occur only
   once; their windows are unique, and their text is never shuffled.
2. Identical excerpts, identified by 128 bits of anchor and fingerprint, are deduplicated to the
   earliest one, since all their suffixes would tie. This avoids skew from large duplicate groups.
3. If an anchor still has too many excerpts, they are split again with a longer anchor.
4. Each task sorts the suffixes of complete anchor groups. Adjacent suffixes with a common prefix
   of `min_length` bytes are equal windows, and all but the earliest are duplicates.

Each step emits signed ranges of windows: +1 to mark them as duplicates, and -1 to defer the
decision to a later step. A window's signs sum to 1 if it is a duplicate.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulsight.llm.batches import (
    counts_to_group_ids,
    ranges,
    mark_run_starts,
    iter_text_chunks,
    find_true_runs,
    iter_group_chunks,
)
from haulsight.llm.corpus import (
    ROW_KEY_COLUMNS,
    join_on_row_keys,
    select_keyed_texts,
    read_corpus,
    build_row_schema,
    materialize,
    stored_alone,
)
from haulsight.llm.suffix_sort import compute_lcp_array, sort_suffixes
from haulsight.llm.words import (
    GOLDEN_RATIO_64,
    LOW_BYTES,
    sliding_uint64_view,
    hash_ranges,
    join_lines,
    mix_hash64,
)
from haulsight.operators.joins import lookup_join

MIN_LENGTH = 100
MAX_ANCHOR_BYTES = 1 << 16
MAX_EXCERPT_WINDOWS = 1 << 10
# Anchors are computed in slices that fit in the CPU cache; positions within a slice fit in 16 bits.
SLICE_WINDOWS = 1 << 15
POSITION_MASK = np.uint64(0xFFFF)

# A range of window start offsets in a document, found in the text segment starting at `origin`.
# `recurs` is true if the anchor occurs at more than one position within the range.
RANGE_SCHEMA = (
    "origin int, start int, end int, anchor long, fingerprint long, recurs boolean"
)
OCCURRENCES_SQL = "sum(if(recurs, 2, 1)) as occurrences"


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplication statistics and a digest of its deduplicated text."""
    return deduplicate_substrings(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def deduplicate_substrings(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_anchor_bytes: int = MAX_ANCHOR_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_removed`, the removed `spans` and the `kept` bytes per row.

    A byte is removed if it is in a substring of `min_length` UTF-8 bytes that also starts earlier
    in the input: in a document with a smaller id, or at a lower offset in the same one. Spans are
    maximal and may split a multibyte character. `max_anchor_bytes` bounds per-task memory and does
    not affect the result.

    Nothing is removed from null texts or texts shorter than `min_length`. Null ids sort first, and
    different texts with the same id are ordered by hash. Duplicate rows count as one document and
    produce duplicate results.
    """
    if not 0 < min_length <= SLICE_WINDOWS:
        raise ValueError(f"min_length must be between 1 and {SLICE_WINDOWS}")
    full_texts = select_keyed_texts(docs).withColumn(
        "text", F.col("text").cast("binary")
    )
    texts = full_texts.withColumn("start", F.lit(0))
    signed_ranges = []
    candidate_dfs = []
    for anchor_length in sorted(
        {(min_length + 2) // 3, (4 * min_length + 4) // 5, min_length}
    ):
        shared_ranges = _find_shared_ranges(texts, min_length, anchor_length)
        earliest = _get_earliest_ranges(shared_ranges)
        signed_ranges += [_with_sign(shared_ranges, +1), _with_sign(earliest, -1)]
        candidates = _extract_candidate_excerpts(earliest, texts, min_length)
        needs_split = (F.col("anchor_bytes") > max_anchor_bytes) & F.lit(
            anchor_length < min_length
        )
        candidate_dfs.append(candidates.filter(~needs_split))
        texts = candidates.filter(needs_split).select(*ROW_KEY_COLUMNS, "text", "start")
        if texts.isEmpty():
            break

    duplicate_ranges = (
        reduce(DataFrame.union, candidate_dfs)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_find_repeats, min_length),
            build_row_schema(full_texts, "start int, end int"),
        )
    )
    signed_ranges.append(_with_sign(duplicate_ranges, +1))
    spans = materialize(_compute_removed_spans(signed_ranges, min_length))
    joined = join_on_row_keys(full_texts, spans).withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    n_removed = F.aggregate(
        "spans", F.lit(0), lambda acc, s: acc + s["end"] - s["start"]
    )
    return joined.select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        n_removed.cast("long").alias("n_removed"),
        "spans",
        _remove_spans(F.col("text"), F.col("spans")).alias("kept"),
    )


def _with_sign(window_ranges: DataFrame, sign: int) -> DataFrame:
    return window_ranges.select(
        *ROW_KEY_COLUMNS, "start", "end", F.lit(sign).alias("sign")
    )


@stored_alone
def _find_shared_ranges(
    texts: DataFrame, min_length: int, anchor_length: int
) -> DataFrame:
    """Return the window ranges whose anchor occurs more than once."""
    find_anchors = partial(_find_anchors, min_length, anchor_length)
    anchor_ranges = materialize(
        texts.mapInArrow(find_anchors, build_row_schema(texts, RANGE_SCHEMA))
    )
    occurrences = anchor_ranges.groupBy("anchor").agg(F.expr(OCCURRENCES_SQL))
    shared_anchors = materialize(occurrences.filter("occurrences > 1").select("anchor"))
    return lookup_join(anchor_ranges, shared_anchors, "anchor", "inner")


def _get_earliest_ranges(shared_ranges: DataFrame) -> DataFrame:
    first_range = F.min(
        F.struct(*ROW_KEY_COLUMNS, "start", "end", "origin", "recurs")
    ).alias("first")
    return materialize(
        shared_ranges.groupBy("anchor", "fingerprint")
        .agg(first_range)
        .select("anchor", "first.*")
    )


@stored_alone
def _extract_candidate_excerpts(
    earliest: DataFrame, texts: DataFrame, min_length: int
) -> DataFrame:
    """Return the `text` of ranges whose anchor still recurs, with total `anchor_bytes` per anchor."""
    excerpt_length = F.col("end") - F.col("start") + min_length - 1
    anchor_stats = earliest.groupBy("anchor").agg(
        F.sum(excerpt_length).alias("anchor_bytes"), F.expr(OCCURRENCES_SQL)
    )
    candidates = lookup_join(
        earliest, materialize(anchor_stats.filter("occurrences > 1")), "anchor", "inner"
    )
    range_list = F.collect_list(
        F.struct("start", "end", "anchor", "anchor_bytes")
    ).alias("wanted")
    ranges_by_text = candidates.groupBy(*ROW_KEY_COLUMNS, "origin").agg(range_list)
    excerpt = F.substr("text", F.col("start") - F.col("origin") + 1, excerpt_length)
    return (
        join_on_row_keys(
            texts.withColumnRenamed("start", "origin"),
            ranges_by_text,
            "inner",
            "origin",
        )
        .select("*", F.inline("wanted"))
        .select(
            *ROW_KEY_COLUMNS, "start", "anchor", "anchor_bytes", excerpt.alias("text")
        )
        .distinct()
    )


def _compute_removed_spans(
    signed_ranges: list[DataFrame], min_length: int
) -> DataFrame:
    """Sum the signed ranges in each document and merge the duplicate windows into byte spans."""
    doc_window = Window.partitionBy(*ROW_KEY_COLUMNS).orderBy("place")
    tagged_dfs = (
        df.withColumn("report", F.lit(index)) for index, df in enumerate(signed_ranges)
    )
    boundaries = (
        reduce(DataFrame.union, tagged_dfs)
        .repartition(*ROW_KEY_COLUMNS)
        .distinct()
        .selectExpr(
            *ROW_KEY_COLUMNS, "stack(2, start, sign, end, -sign) as (place, step)"
        )
        .groupBy(*ROW_KEY_COLUMNS, "place")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
        .withColumn("byte", F.expr(f"if(step > 0, place, place + {min_length - 1})"))
    )
    is_span_start = F.coalesce(
        F.col("byte") > F.lag("byte").over(doc_window), F.lit(True)
    )
    is_span_end = F.coalesce(
        F.col("byte") < F.lead("byte").over(doc_window), F.lit(True)
    )
    starts_sql, ends_sql = (
        f"sort_array(collect_list(byte) filter (where step = {s}))" for s in (1, -1)
    )
    return (
        boundaries.withColumn(
            "outer", F.when(F.col("step") > 0, is_span_start).otherwise(is_span_end)
        )
        .filter("outer")
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(F.expr(starts_sql).alias("start"), F.expr(ends_sql).alias("end"))
        .select(*ROW_KEY_COLUMNS, F.arrays_zip("start", "end").alias("spans"))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return `data` without the bytes covered by `spans`."""
    starts = F.array_prepend(spans["end"], F.lit(0))
    ends = F.array_append(spans["start"], F.length(data))
    segments = F.zip_with(
        starts, ends, lambda start, end: F.substr(data, start + 1, end - start)
    )
    # `array_join` accepts strings but not binary values; the casts leave the bytes unchanged.
    return F.array_join(segments.cast("array<string>"), "").cast("binary")


def _find_anchors(
    min_length: int, anchor_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each text into ranges of consecutive windows that share an anchor."""
    for chunk in iter_text_chunks(batches):
        data, offsets = join_lines(chunk["text"])
        if len(data) < min_length:
            continue
        change_offsets, anchors = _find_anchor_changes(data, min_length, anchor_length)
        window_ends = np.maximum(offsets[1:] - min_length, offsets[:-1])
        boundaries = np.sort(
            np.concatenate(
                (change_offsets[mark_run_starts(anchors)], offsets, window_ends)
            )
        )
        excerpt_counts = -(-np.diff(boundaries) // MAX_EXCERPT_WINDOWS)
        starts = np.repeat(
            boundaries[:-1], excerpt_counts
        ) + MAX_EXCERPT_WINDOWS * ranges(0, excerpt_counts)
        ends = np.append(starts[1:], len(data))
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts < window_ends[row_indices]
        starts, ends, row_indices = (
            starts[in_bounds],
            ends[in_bounds],
            row_indices[in_bounds],
        )
        first_change = np.searchsorted(change_offsets, starts, "right") - 1
        origins = chunk["start"].to_numpy()[row_indices]
        yield pa.record_batch(
            {
                **{name: chunk[name].take(row_indices) for name in ROW_KEY_COLUMNS},
                "origin": origins,
                "start": (starts - offsets[row_indices] + origins).astype(np.int32),
                "end": (ends - offsets[row_indices] + origins).astype(np.int32),
                "anchor": anchors[first_change].view(np.int64),
                "fingerprint": hash_ranges(data, starts, ends + min_length - 1).view(
                    np.int64
                ),
                "recurs": np.searchsorted(change_offsets, ends) - first_change > 1,
            }
        )


def _find_anchor_changes(
    data: bytes, min_length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor position changes, and each new anchor's hash."""
    uint64_view = sliding_uint64_view(data)
    change_offsets = []
    anchors = []
    last_position = -1
    for slice_start in range(0, len(data) - min_length + 1, SLICE_WINDOWS):
        slice_end = min(slice_start + SLICE_WINDOWS + min_length - 1, len(data))
        span_length = min(anchor_length, 8)
        hashes = (
            uint64_view[slice_start : slice_end - span_length + 1]
            & LOW_BYTES[span_length]
        )
        for shift in _iter_doubling_shifts(span_length, anchor_length):
            left = hashes[:-shift] * GOLDEN_RATIO_64
            hashes = (left ^ left >> 29) * GOLDEN_RATIO_64 + hashes[shift:]
        hashes = mix_hash64(hashes)
        minimizers = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        for shift in _iter_doubling_shifts(1, min_length - anchor_length + 1):
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
        run_starts = np.flatnonzero(mark_run_starts(minimizers))
        positions = (minimizers[run_starts] & POSITION_MASK).view(np.int64)
        is_new = slice_start + positions != last_position
        change_offsets.append(slice_start + run_starts[is_new])
        anchors.append(hashes[positions[is_new]])
        last_position = slice_start + positions[-1]
    return np.concatenate(change_offsets), np.concatenate(anchors)


def _iter_doubling_shifts(span_length: int, target_length: int) -> Iterator[int]:
    """Yield the shifts that grow a span to `target_length`, at most doubling it each time."""
    while span_length < target_length:
        yield (shift := min(span_length, target_length - span_length))
        span_length += shift


def _find_repeats(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ranges of windows that duplicate an earlier one, using suffix arrays of anchor groups."""
    for chunk in iter_group_chunks(batches, "anchor"):
        sort_keys = [(name, "ascending") for name in (*ROW_KEY_COLUMNS, "start")]
        block = chunk.sort_by(sort_keys, null_placement="at_start")
        joined, offsets = join_lines(block["text"])
        data = np.frombuffer(joined, np.uint8)
        suffix_array = sort_suffixes(data, min_length)
        window_ids = np.cumsum(
            compute_lcp_array(data, suffix_array, min_length) < min_length
        )

        row_indices = counts_to_group_ids(np.diff(offsets))
        in_bounds = suffix_array + min_length < offsets[row_indices[suffix_array] + 1]
        suffix_array = suffix_array[in_bounds]
        group_starts = np.flatnonzero(mark_run_starts(window_ids[in_bounds]))
        is_duplicate = np.zeros(len(data), bool)
        is_duplicate[suffix_array] = True
        is_duplicate[np.minimum.reduceat(suffix_array, group_starts)] = False

        starts, ends = find_true_runs(is_duplicate)
        shift = (block["start"].to_numpy() - offsets[:-1])[row_indices[starts]]
        yield pa.record_batch(
            {
                **{
                    name: block[name].take(row_indices[starts])
                    for name in ROW_KEY_COLUMNS
                },
                "start": (starts + shift).astype(np.int32),
                "end": (ends + shift).astype(np.int32),
            }
        )
