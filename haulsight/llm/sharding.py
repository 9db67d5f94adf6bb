"""Partition documents into size-balanced shards, clustered by metadata with a k-d tree.

Each leaf is a shard. The tree is built from sizes and metadata alone, using only built-in Spark
functions. All nodes of a level are split together at exact weighted medians, computed from
range-partitioned running sums, so neither a large node nor a skewed value ends up in a single task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from haulsight.llm.corpus import (
    read_corpus,
    materialize,
    make_unique_column_name,
    text_or_empty,
)
from haulsight.operators.joins import lookup_join
from haulsight.operators.ordered import with_window_columns

NUM_SHARDS = 40
ROW_OVERHEAD_BYTES = 16
DIMENSIONS = ("lang", "source", "n_chars")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 shards of roughly equal byte size."""
    return assign_shards(read_corpus(spark, data_dir), shards=NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def assign_shards(
    docs: DataFrame,
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Return `doc_id`, `size`, `text_crc32`, `shard` and `slot` for each row of `docs`.

    Pass either `target_bytes` per shard or the number of `shards` to divide the bytes between.
    Each node is split on the dimension with the largest extent relative to the whole table, where
    extent is the range for numeric columns and the distinct count otherwise. A node with an odd
    number of shards is split proportionally rather than at the median. Shard sizes are within about
    one document of the target; with fewer documents than shards, some are empty. Slots are 0-based.

    `size` is the text's UTF-8 byte length (0 if null) plus 16. Null metadata sorts first. Ties are
    broken by the other dimensions, the text checksum and the id. A split may separate tied rows,
    so even a table of identical rows is balanced. Each duplicate row gets its own slot.
    """
    if (target_bytes is None) == (shards is None) or (target_bytes or shards or 0) < 1:
        raise ValueError("Give either target_bytes or shards, as a positive number")
    axes = [f"axis_{index}" for index in range(len(dimensions))]
    points = materialize(
        docs.select(
            "doc_id",
            (F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES).alias(
                "size"
            ),
            F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
            F.monotonically_increasing_id().alias("serial"),
            F.lit(0).alias("shard"),
            *(docs[name].alias(axis) for name, axis in zip(dimensions, axes)),
        )
    )
    extents = [_extent(points, axis) for axis in axes]
    total_bytes, *global_extents = points.agg(F.sum("size"), *extents).first()
    relative_extents = [
        extent / (global_extent or 1)
        for extent, global_extent in zip(extents, global_extents)
    ]
    shards = shards or max(math.ceil((total_bytes or 0) / target_bytes), 1)

    # A node is identified by the first `shard` in its subtree and its number of `leaves`.
    points = points.withColumn("leaves", F.lit(shards))
    tiebreakers = [*axes, "text_crc32", "doc_id", "serial"]
    for _ in range((shards - 1).bit_length()):
        points = materialize(_split_nodes(points, axes, relative_extents, tiebreakers))
    numbered_points = with_window_columns(points, ["shard"], tiebreakers, numbered=True)
    return numbered_points.selectExpr(
        "doc_id", "size", "text_crc32", "shard", "position - 1 as slot"
    )


def write_shards(docs: DataFrame, path: str, **options) -> None:
    """Write `docs` to a new Parquet directory, partitioned as `shard=<number>` and sorted by slot.

    `options` are passed to `assign_shards`; `doc_id` cannot be used as a dimension here. If `docs`
    already has a `shard` column, the partition column name gets an extra underscore.
    """
    row_hash = F.md5(F.to_json(F.struct("*")))
    shard_column = make_unique_column_name(docs, "shard")
    assignments = materialize(
        assign_shards(docs.withColumn("doc_id", row_hash), **options)
    )
    keyed_rows = docs.select(row_hash.alias("doc_id"), F.struct("*").alias("row"))
    assigned_rows = lookup_join(
        assignments, keyed_rows.dropDuplicates(["doc_id"]), "doc_id", "inner"
    )
    sorted_rows = assigned_rows.repartitionByRange(
        "shard", "slot"
    ).sortWithinPartitions("shard", "slot")
    sorted_rows.select("row.*", F.col("shard").alias(shard_column)).write.parquet(
        path, partitionBy=shard_column
    )


def _extent(points: DataFrame, axis: str) -> Column:
    """Return an aggregate expression for the spread of the points along `axis`."""
    if not isinstance(points.schema[axis].dataType, NumericType):
        return F.greatest(F.approx_count_distinct(F.xxhash64(axis)) - 1, F.lit(0))
    finite_value = F.when(
        F.abs(F.col(axis).cast("double")) < math.inf, F.col(axis).cast("double")
    )
    return F.coalesce(F.max(finite_value) - F.min(finite_value), F.lit(0.0))


def _split_nodes(
    points: DataFrame,
    axes: list[str],
    relative_extents: list[Column],
    tiebreakers: list[str],
) -> DataFrame:
    """Assign each point to a child of its current node. Points already in a leaf are unchanged."""
    nodes = points.groupBy("shard").agg(F.array(*relative_extents).alias("widths"))
    nodes = nodes.selectExpr(
        "shard", "array_position(widths, array_max(widths)) - 1 as widest"
    )
    split_keys = [
        f"if(widest = {index}, {axis}, null)" for index, axis in enumerate(axes)
    ]
    with_split_axis = lookup_join(points, materialize(nodes), "shard", "inner")
    with_running_size = with_window_columns(
        with_split_axis, ["shard"], [*split_keys, *tiebreakers], sums=["size"]
    )
    left_leaves = F.shiftright("leaves", 1)
    goes_left = F.expr("(size_so_far - size / 2) / size_total * leaves") < left_leaves
    child_columns = {
        "shard": F.col("shard") + F.when(goes_left, 0).otherwise(left_leaves),
        "leaves": F.when(goes_left, left_leaves).otherwise(
            F.col("leaves") - left_leaves
        ),
    }
    return with_running_size.withColumns(child_columns).select(*points.columns)
