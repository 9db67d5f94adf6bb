"""Row numbers, running totals and lag/lead values over sorted groups of any size.

A standard window processes each group in a single task. Here the rows are instead range
partitioned into blocks of similar size, windows run within each block, and per-block summaries
carry results across block boundaries. A boundary splits at most one group, so fewer than two
summaries per shuffle partition are broadcast, regardless of the number of rows and groups.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulsight.functions.sql_text import quote_identifier
from haulsight.operators.skew import reads_little
from haulsight.session import materialise_with_metrics

PRECEDING_FRAME = "rows between unbounded preceding and 1 preceding"
CUMULATIVE_FRAME = "rows between unbounded preceding and current row"
UNBOUNDED_FRAME = "rows between unbounded preceding and unbounded following"


class BlockCarry(NamedTuple):
    """A value carried across a group's blocks: a window `function` over their SQL `summary`."""

    summary: str
    function: str
    frame: str = ""


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    numbered: bool = False,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
) -> DataFrame:
    """Add window columns, partitioned by `keys` (may be empty) and sorted ascending by SQL `order`.

    `numbered` adds the 1-based `position` and the `group_size`. Columns in `sums`, which must not
    contain nulls, get `<column>_so_far` and `<column>_total`. Columns in `maxima` get the running
    maximum `highest_<column>`. Columns in `previous` or `following` get `previous_<column>` (lag)
    or `following_<column>` (lead).

    `order` should be unique within a group, because tied rows end up in the same block.
    """
    order_by = ", ".join(order)
    window = f"partition by {', '.join([*keys, '_block'])} order by {order_by}"
    sum_specs = [("1", "position", "group_size")] if numbered else []
    sum_specs += [(column, f"{column}_so_far", f"{column}_total") for column in sums]
    carries, exprs = {}, {}
    for value, cumsum, total in sum_specs:
        carries[f"_{cumsum}"] = BlockCarry(f"sum({value})", "sum", PRECEDING_FRAME)
        carries[f"_{total}"] = BlockCarry(f"sum({value})", "sum", UNBOUNDED_FRAME)
        exprs[cumsum] = (
            f"coalesce(_{cumsum}, 0) + sum({value}) over ({window} {CUMULATIVE_FRAME})"
        )
        exprs[total] = (
            f"coalesce(_{total}, sum({value}) over ({window} {UNBOUNDED_FRAME}))"
        )
    for column in maxima:
        name = f"highest_{column}"
        carries[f"_{name}"] = BlockCarry(f"max({column})", "max", PRECEDING_FRAME)
        exprs[name] = (
            f"greatest(_{name}, max({column}) over ({window} {CUMULATIVE_FRAME}))"
        )
    shift_specs = [
        (column, f"previous_{column}", "lag", "max_by") for column in previous
    ]
    shift_specs += [
        (column, f"following_{column}", "lead", "min_by") for column in following
    ]
    for column, name, shift_fn, boundary_agg in shift_specs:
        carries[f"_{name}"] = BlockCarry(
            f"{boundary_agg}({column}, struct({order_by}))", shift_fn
        )
        at_boundary = f"{shift_fn}(_block) over ({window}) is null"
        exprs[name] = (
            f"if({at_boundary}, _{name}, {shift_fn}({column}) over ({window}))"
        )

    # Materialise the blocks so that the summaries and the windows use the same boundaries.
    partitioned = df.repartitionByRange(*map(F.expr, [*keys, *order]))
    partitioned = partitioned.withColumn("_block", F.spark_partition_id())
    blocks, max_block_id = materialise_with_metrics(partitioned, F.max("_block"))
    if max_block_id:
        blocks = _propagate_block_carries(blocks, max_block_id + 1, keys, carries)
    else:
        blocks = blocks.selectExpr("*", *(f"null as {name}" for name in carries))
    return blocks.selectExpr(
        *df.columns, *(f"{sql} as {name}" for name, sql in exprs.items())
    )


def _propagate_block_carries(
    blocks: DataFrame,
    num_blocks: int,
    keys: Sequence[str],
    carries: dict[str, BlockCarry],
) -> DataFrame:
    """Repartition to one block per partition and join the carries for multi-block groups."""
    window = (
        f"partition by {', '.join(keys)} order by _block" if keys else "order by _block"
    )
    join_key = f"struct({', '.join([*keys, '_block'])})"
    summaries = (
        blocks.groupBy(*keys, "_block")
        .agg(*(F.expr(f"{carry.summary} as {name}") for name, carry in carries.items()))
        .selectExpr(
            f"{join_key} as _place",
            f"count(*) over ({window} {UNBOUNDED_FRAME}) as _spanned",
            *(
                f"{carry.function}({name}) over ({window} {carry.frame}) as {name}"
                for name, carry in carries.items()
            ),
        )
        .filter("_spanned > 1")
    )
    partitioned = blocks.repartitionById(num_blocks, "_block")
    return partitioned.join(
        F.broadcast(summaries), F.expr(f"{join_key} = _place"), "left"
    )


def first_rows(df: DataFrame, n: int) -> DataFrame:
    """Return the first `n` rows ordered by all columns, with nulls last.

    A plain limit sends `n` rows from every input partition to one task. To avoid that, the first
    column is hashed into `n` buckets. The largest bucket minimum is an upper bound for the first
    `n` rows, and filtering on it also lets the scan skip nearly all row groups.
    """
    if not reads_little(df):
        key = F.col(quote_identifier(df.columns[0]))
        buckets = df.groupBy(F.pmod(F.xxhash64(key), F.lit(n))).agg(
            F.min(key).alias("low")
        )
        non_empty_buckets, upper_bound = buckets.selectExpr(
            "count(low)", "max(low)"
        ).first()
        if non_empty_buckets == n:
            df = df.filter(key <= upper_bound)
    return df.orderBy(
        *(F.asc_nulls_last(quote_identifier(name)) for name in df.columns)
    ).limit(n)
