"""Row numbers, running sums and exact ranks for groups too large for one task.

A window function sorts a whole group in one task. These operators instead range-partition the
rows into blocks of similar size. Each block is scanned independently, and its results are then
adjusted using aggregates from the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stratalake.functions.numbers import midpoint
from stratalake.operators.joins import broadcast_if_small, lookup_join
from stratalake.runtime import materialize

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
ROW_IN_PARTITION_MASK = (1 << 33) - 1

MAX_WINDOW_ROWS = 500_000


def _sort_into_blocks(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort globally and add each row's partition ID (``_block``) and index in it (``_offset``).

    Range boundaries are sampled, so the result is checkpointed to keep them stable.
    """
    position_cols = {
        "_block": F.spark_partition_id(),
        "_offset": F.monotonically_increasing_id().bitwiseAND(ROW_IN_PARTITION_MASK),
    }
    return materialize(df.orderBy(*order).withColumns(position_cols))


def with_row_numbers(
    df: DataFrame, order: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers, sorted by ``order`` and starting at ``after + 1``."""
    blocks = _sort_into_blocks(df, order)
    block_sizes = dict(blocks.groupBy("_block").count().collect())
    preceding_sizes = (
        block_sizes.get(block, 0) for block in range(max(block_sizes, default=0))
    )
    block_starts = ",".join(
        f"{start}L" for start in accumulate(preceding_sizes, initial=after + 1)
    )
    row_number = F.get(F.expr(f"array({block_starts})"), "_block") + F.col("_offset")
    return blocks.withColumn(output_col, row_number).drop("_block", "_offset")


def scan_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    running: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add columns computed by a distributed prefix scan of each group, sorted by ``order``.

    Each mapping is from output column name to expression. ``running`` sums a non-null expression
    up to and including the current row, and ``totals`` sums it over the whole group. ``previous``
    gives an expression's last non-null value in the preceding rows.
    """
    running, totals, previous = running or {}, totals or {}, previous or {}
    exprs = {**running, **totals, **previous}
    blocks = _sort_into_blocks(df.withColumns(exprs), [*group_cols, *order])
    block_keys = ["_block", *group_cols]

    block_aggs = blocks.groupBy(*block_keys).agg(
        *(F.sum(name).alias(name) for name in (*running, *totals)),
        *(
            F.max_by(name, F.when(F.col(name).isNotNull(), F.col("_offset"))).alias(
                name
            )
            for name in previous
        ),
    )
    preceding, _, unbounded = _window_frames(
        Window.partitionBy(*group_cols).orderBy("_block")
    )
    carryover = block_aggs.select(
        *block_keys,
        F.count("*").over(unbounded).alias("_pieces"),
        *(F.sum(name).over(preceding).alias(f"_carried_{name}") for name in running),
        *(F.sum(name).over(unbounded).alias(f"_carried_{name}") for name in totals),
        *(
            F.last(name, True).over(preceding).alias(f"_carried_{name}")
            for name in previous
        ),
    )
    # Only a block's first and last groups can span blocks, so this broadcasts at most two rows
    # per block.
    carryover = F.broadcast(carryover.filter(F.col("_pieces") > 1).drop("_pieces"))

    preceding, cumulative, unbounded = _window_frames(
        Window.partitionBy(*block_keys).orderBy("_offset")
    )
    results = {}
    for name in running:
        results[name] = F.coalesce(f"_carried_{name}", F.lit(0)) + F.sum(name).over(
            cumulative
        )
    for name in totals:
        results[name] = F.coalesce(f"_carried_{name}", F.sum(name).over(unbounded))
    for name in previous:
        results[name] = F.coalesce(
            F.last(name, True).over(preceding), f"_carried_{name}"
        )
    scanned = lookup_join(blocks, carryover, block_keys).withColumns(results)
    return scanned.drop("_block", "_offset", *(f"_carried_{name}" for name in exprs))


def _window_frames(window: WindowSpec) -> list[WindowSpec]:
    """Return frames for the preceding rows, the rows through the current one, and all rows."""
    frame_ends = (-1, Window.currentRow, Window.unboundedFollowing)
    return [window.rowsBetween(Window.unboundedPreceding, end) for end in frame_ends]


def rank_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Return one row per group and distinct value of ``value_col``, with its rank range.

    ``ties`` counts the rows with that value. They rank from ``first_rank`` to ``last_rank``
    (ascending, 1-based), and ``ranked`` counts the group's non-null values. Nulls are unranked but
    keep their row, so that additional ``aggregates`` still cover the whole group.
    """
    counts = df.groupBy(*group_cols, value_col).agg(
        F.count("*").alias("ties"), *aggregates
    )
    n_ranked = F.when(F.col(value_col).isNotNull(), F.col("ties")).otherwise(0)
    ranks = scan_groups(
        counts, group_cols, [value_col], {"last_rank": n_ranked}, {"ranked": n_ranked}
    )
    return ranks.withColumn("first_rank", F.col("last_rank") - n_ranked + 1)


def with_mean_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    rank_cols: Mapping[str, str],
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add ranks within each group, assigning tied values their mean rank.

    ``rank_cols`` maps output names to non-null input columns. Groups of up to ``max_window_rows``
    rows use window functions, with one shuffle for all columns. Larger groups are ranked across
    the cluster by ``rank_values``.
    """
    df = materialize(df)
    group_sizes = df.groupBy(*group_cols).count()
    large_groups = broadcast_if_small(
        materialize(group_sizes.filter(F.col("count") > max_window_rows))
    )

    def mean_rank(column: str) -> Column:
        window = Window.partitionBy(*group_cols).orderBy(column)
        return (F.rank().over(window) + F.count("*").over(window)) / 2

    small_df = lookup_join(df, large_groups, group_cols, "left_anti")
    small_df = small_df.withColumns(
        {name: mean_rank(column) for name, column in rank_cols.items()}
    )
    if large_groups.isEmpty():
        return small_df

    large_df = ranked_df = lookup_join(df, large_groups, group_cols, "left_semi")
    for name, column in rank_cols.items():
        avg_rank = ((F.col("first_rank") + F.col("last_rank")) / 2).alias(name)
        ranks = rank_values(large_df, group_cols, column).select(
            *group_cols, column, avg_rank
        )
        ranked_df = lookup_join(ranked_df, ranks, [*group_cols, column])
    return small_df.unionByName(ranked_df)


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate ``rank_values`` output to the group's value at ``rank``."""
    return F.max(
        F.when(rank.between(F.col("first_rank"), F.col("last_rank")), F.col(value_col))
    )


def exact_percentile(value_col: str, percent: int) -> Column:
    """Aggregate ``rank_values`` output to an exact percentile, using the nearest-rank method."""
    return value_at_rank(value_col, F.ceil(F.col("ranked") * percent / 100))


def exact_median(value_col: str) -> Column:
    """Aggregate ``rank_values`` output to the median, averaging the middle two for even counts."""
    mid_rank = (F.col("ranked") + 1) / 2
    return midpoint(
        value_at_rank(value_col, F.floor(mid_rank)),
        value_at_rank(value_col, F.ceil(mid_rank)),
    )
