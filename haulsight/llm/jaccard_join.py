"""Exact Jaccard self-join on word shingles, using parity sketches and the pigeonhole principle.

1. Each text emits a few sketch cells as signatures, and similar texts share at least one (see
   `parity_sketch`). One aggregation prunes the texts with no shared signature, the majority.
2. The remaining texts are deduplicated and emit their rarest signatures instead (prefix
   filtering). Shared boilerplate then only pairs texts that contain little else.
3. Texts with the same signature are grouped under the most typical one, their leader. Each group
   is verified in blocks of bounded size, with the leader replicated to every block.
4. In a multi-block group, only members not connected to the leader are compared across blocks.
   A cluster of near-duplicates therefore takes linear work, and pairs are never materialized.

Buckets are not capped, so no match is lost. Each task emits a spanning forest of its matches.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.llm.batches import (
    byte_lengths,
    to_list_array,
    counts_to_offsets,
    mark_run_starts,
    iter_text_chunks,
    iter_group_chunks,
)
from haulsight.llm.corpus import (
    ROW_KEY_COLUMNS,
    row_join_condition,
    select_keyed_texts,
    read_corpus,
    row_key,
    build_row_schema,
    materialize,
    stored_alone,
    make_unique_column_name,
)
from haulsight.llm.parity_sketch import (
    ShingleSets,
    cluster_similar_sets,
    compute_signatures,
)
from haulsight.llm.row_filters import drop_reported_rows, might_be_in_report
from haulsight.operators.components import connected_components
from haulsight.operators.joins import lookup_join

BLOCK_BYTES = 1 << 20
# Per-member overhead added to the text size, so that blocks of short texts stay small too.
MEMBER_BYTES = 1 << 10
ROOT_SCHEMA = "leader long, node long, bytes long, root long"


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the documents at a Jaccard threshold of 0.9 on three-word shingles."""
    return cluster_near_duplicates(read_corpus(spark, data_dir), width=3, threshold=0.9)


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `component_size` for each row of `docs`.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text's shingles are its distinct
    n-grams of `width` words, or the whole text if it is shorter. Documents match if the Jaccard
    similarity of their shingle sets is at least `threshold`. `component_id` is the smallest id in
    the connected component. `block_bytes` limits task memory and does not affect the result.

    Null texts and texts without words match nothing. Duplicate rows are treated like other copies.
    Rows that share an id are compared by their own texts, and null ids never label a component.
    """
    groups = _find_components(docs, width, threshold, block_bytes)
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep the row with the smallest id in each `cluster_near_duplicates` group, with all columns.

    Ties are broken by text hash. Exact duplicate rows are reduced to one, regardless of their text.
    """
    groups = _find_components(docs, width, threshold, block_bytes)
    is_first = F.expr("doc_id <=> component_id and row_key = component_key as is_first")
    duplicates = materialize(
        groups.groupBy(*ROW_KEY_COLUMNS, is_first)
        .count()
        .filter("not is_first or count > 1")
    )
    unique_docs = drop_reported_rows(docs, duplicates)
    repeated_keys = duplicates.filter("is_first")
    if repeated_keys.isEmpty():
        return unique_docs
    key_col = make_unique_column_name(docs, "row_key")
    repeated_docs = docs.join(
        repeated_keys, row_join_condition(docs, repeated_keys), "left_semi"
    )
    deduped = repeated_docs.withColumn(key_col, row_key(docs)).dropDuplicates(
        ["doc_id", key_col]
    )
    return unique_docs.union(deduped.drop(key_col))


@stored_alone
def _find_components(
    docs: DataFrame, width: int, threshold: float, block_bytes: int
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    similarity = (width, Fraction(threshold).limit_denominator(10_000))
    texts = select_keyed_texts(docs).withColumn("digest", F.unhex(F.md5("text")))
    schema = build_row_schema(
        texts, "digest binary, n_shingles long, signatures array<long>"
    )
    sketches = materialize(
        texts.mapInArrow(partial(_emit_densest_cells, *similarity), schema)
    )

    candidates = _find_candidates(sketches)
    prefiltered = texts.filter(might_be_in_report(F.col("row_key"), candidates)).drop(
        "doc_id"
    )
    nodes = prefiltered.join(candidates, ["row_key", "digest"], "left_semi").distinct()
    nodes = materialize(
        nodes.select("digest", "text", F.monotonically_increasing_id().alias("node"))
    )
    edges = _build_edges(
        _build_candidate_groups(nodes, similarity), nodes, similarity, block_bytes
    )
    labels = materialize(
        nodes.join(connected_components(edges), "node").select("digest", "component")
    )
    return _assign_group_ids(sketches.drop("signatures"), labels)


def _assign_group_ids(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Annotate each row with the id and key of its group's first row, and the group size.

    A text with no `component` is still grouped with its exact duplicates, unless it has no words.
    """
    empty_text_key = F.when(F.col("n_shingles") == 0, F.struct(*ROW_KEY_COLUMNS))
    group_key = F.struct(
        "component",
        F.when(F.col("component").isNull(), F.col("digest")),
        empty_text_key,
    )
    labelled = lookup_join(docs, labels, "digest")
    labelled = materialize(
        labelled.select(
            *ROW_KEY_COLUMNS, "n_shingles", F.md5(F.to_json(group_key)).alias("grp")
        )
    )
    first_row = F.min(F.struct(F.col("doc_id").isNull(), *ROW_KEY_COLUMNS)).alias(
        "first"
    )
    groups = labelled.groupBy("grp").agg(
        first_row, F.count("*").alias("component_size")
    )
    groups = groups.selectExpr(
        "grp",
        "first.doc_id as component_id",
        "first.row_key as component_key",
        "component_size",
    )
    return lookup_join(labelled, materialize(groups), "grp", "inner")


def _find_candidates(sketches: DataFrame) -> DataFrame:
    """Return the `digest` and one `row_key` of each text that shares a signature with another."""
    signature_count = F.max(F.size("signatures")).alias("offered")
    texts = sketches.groupBy("digest").agg(
        signature_count, F.min("row_key").alias("row_key")
    )
    text_hash = F.xxhash64("digest").alias("text_hash")
    unshared_counts = (
        sketches.select(text_hash, F.explode("signatures").alias("signature"))
        .groupBy("signature")
        .agg(F.min("text_hash").alias("text_hash"), F.max("text_hash").alias("last"))
        .filter("text_hash = last")
        .groupBy("text_hash")
        .agg(F.count("*").alias("unshared"))
    )
    text_stats = texts.select("*", text_hash).join(unshared_counts, "text_hash", "left")
    return materialize(
        text_stats.filter("offered != coalesce(unshared, 0)").select(
            "digest", "row_key"
        )
    )


@stored_alone
def _build_candidate_groups(
    nodes: DataFrame, similarity: tuple[int, Fraction]
) -> DataFrame:
    """Return (`leader`, `node`, `bytes`) rows such that any two similar nodes share a leader."""
    schema = "node long, bytes long, needed long, signatures array<long>"
    entries = nodes.select("node", "text").mapInArrow(
        partial(_emit_all_cells, *similarity), schema
    )
    entries = materialize(entries.withColumn("entry", F.monotonically_increasing_id()))
    signatures = entries.select("entry", F.explode("signatures").alias("signature"))
    shared_counts = materialize(
        signatures.groupBy("signature").count().filter("count > 1")
    )

    # A set's unshared signatures are its rarest. They count towards the prefix but cannot match.
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "signature")))[
        "signature"
    ]
    shared_signatures = lookup_join(signatures, shared_counts, "signature", "inner")
    prefixes = materialize(
        entries.select(
            "entry", "node", "bytes", "needed", F.size("signatures").alias("cells")
        )
        .join(
            shared_signatures.groupBy("entry").agg(rarest_first.alias("rarest")),
            "entry",
        )
        .withColumn("unshared", F.col("cells") - F.size("rarest"))
        .filter("needed > unshared")
        .withColumn("signature", F.expr("explode(slice(rarest, 1, needed - unshared))"))
        .select("node", "bytes", "unshared", "signature")
    )
    leader = F.min(F.struct("unshared", "node"))["node"].alias("leader")
    leaders = prefixes.groupBy("signature").agg(leader, F.count("*").alias("offers"))
    members = lookup_join(
        prefixes, materialize(leaders.filter("offers > 1")), "signature", "inner"
    )
    return members.filter("node != leader").select("leader", "node", "bytes").distinct()


def _build_edges(
    members: DataFrame,
    nodes: DataFrame,
    similarity: tuple[int, Fraction],
    block_bytes: int,
) -> DataFrame:
    """Verify each candidate group and return edges (`a`, `b`) spanning its connected components."""

    def count_blocks(condition: str) -> Column:
        return F.expr(f"ceil(sum(if({condition}, bytes, 0)) / {block_bytes})")

    def verify_tiles(assignments: DataFrame, *tile_cols: str) -> DataFrame:
        tiles = assignments.select(
            F.xxhash64("leader", *tile_cols).alias("tile"), "leader", "node", "joined"
        )
        return materialize(
            lookup_join(
                tiles, nodes.select("node", "text"), "node", "inner", keys_like=members
            )
            .repartition("tile")
            .sortWithinPartitions("tile", "leader", "node")
            .mapInArrow(partial(_verify_candidates, *similarity), ROOT_SCHEMA)
        )

    groups = materialize(
        members.groupBy("leader").agg(count_blocks("true").alias("blocks"))
    )
    explode_blocks = "explode(sequence(0, blocks - 1)) as block"
    leader_blocks = groups.selectExpr("leader", "leader as node", explode_blocks)
    member_blocks = lookup_join(members, groups, "leader", "inner")
    member_blocks = member_blocks.selectExpr(
        "leader", "node", "pmod(xxhash64(node), blocks) as block"
    )
    roots = verify_tiles(
        leader_blocks.union(member_blocks).withColumn(
            "joined", F.expr("node = leader")
        ),
        "block",
    )

    multi_block = roots.join(groups.filter("blocks > 1"), "leader", "left_semi")
    multi_block = multi_block.withColumn("joined", F.expr("root = leader"))
    block_counts = count_blocks("not joined").alias("n_loose"), count_blocks(
        "joined"
    ).alias("n_joined")
    pending_groups = materialize(
        multi_block.groupBy("leader").agg(*block_counts).filter("n_loose > 0")
    )
    if not pending_groups.isEmpty():
        # Blocks of members not connected to the leader ("loose") are numbered first and compared
        # with all blocks. Connected ("joined") blocks are only compared with the loose ones.
        own_block = (
            "if(joined, n_loose, 0) + pmod(hash(node), if(joined, n_joined, n_loose))"
        )
        other_block = "explode(sequence(0, n_loose + if(joined, 0, n_joined) - 1))"
        assignments = (
            lookup_join(multi_block, pending_groups, "leader", "inner", keys_like=roots)
            .selectExpr("*", f"{own_block} as own", f"{other_block} as other")
            .selectExpr("*", "least(own, other) as low", "greatest(own, other) as high")
        )
        roots = roots.union(verify_tiles(assignments, "low", "high"))
    return roots.selectExpr("node as a", "root as b")


def _emit_densest_cells(
    width: int, threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        shingles = ShingleSets.of(chunk["text"], width)
        signatures = compute_signatures(shingles, threshold, spare=False)
        counts = np.bincount(signatures.owners, signatures.counts, len(chunk)).astype(
            np.int64
        )
        result = chunk.drop_columns("text").append_column(
            "n_shingles", pa.array(shingles.sizes)
        )
        yield result.append_column(
            "signatures", to_list_array(signatures.values, counts)
        )


def _emit_all_cells(
    width: int, threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        signatures = compute_signatures(
            ShingleSets.of(chunk["text"], width), threshold, spare=True
        )
        yield pa.record_batch(
            {
                "node": chunk["node"].take(signatures.owners),
                "bytes": byte_lengths(chunk["text"])[signatures.owners] + MEMBER_BYTES,
                "needed": signatures.needed,
                "signatures": to_list_array(signatures.values, signatures.counts),
            }
        )


def _verify_candidates(
    width: int, threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit the component `root` of each member that is not already connected to its leader."""
    for chunk in iter_group_chunks(batches, "tile"):
        shingles = ShingleSets.of(chunk["text"], width)
        offsets = counts_to_offsets(shingles.sizes)
        tile_ids, leaders, nodes = (
            chunk[name].to_numpy() for name in ("tile", "leader", "node")
        )
        is_connected = chunk["joined"].to_numpy(zero_copy_only=False)
        roots = np.empty_like(nodes)
        for start, end in pairwise(
            [*np.flatnonzero(mark_run_starts(tile_ids, leaders)), len(chunk)]
        ):
            block = ShingleSets(
                shingles.hashes[offsets[start] : offsets[end]],
                shingles.sizes[start:end],
            )
            labels = cluster_similar_sets(block, threshold, is_connected[start:end])
            roots[start:end] = np.where(
                labels < 0, leaders[start], nodes[start:end][labels]
            )
        sizes = byte_lengths(chunk["text"]) + MEMBER_BYTES
        result = pa.record_batch(
            {"leader": leaders, "node": nodes, "bytes": sizes, "root": roots}
        )
        yield result.filter(~is_connected)
