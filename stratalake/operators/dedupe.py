"""Deduplication and top-N per key. Map-side reduction keeps hot keys from causing skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratalake.operators.ordered import scan_groups


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the full row with the minimum ``order`` for each key, plus any per-key aggregates."""
    return _pick_per_key(F.min, df, key, order, aggregates)


def last_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the full row with the maximum ``order`` for each key. Nulls sort lowest."""
    return _pick_per_key(F.max, df, key, order, aggregates)


def _pick_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    fields = [name for name in dict.fromkeys([*order, *df.columns]) if name not in key]
    selected_row = agg_func(F.struct(*fields)).alias("_picked")
    return (
        df.groupBy(*key)
        .agg(selected_row, *aggregates)
        .select("*", "_picked.*")
        .drop("_picked")
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    For small ``n``, Spark also applies the ``row_number`` limit before the shuffle, so each task
    emits at most ``n`` rows per group. For larger ``n``, each group is ranked in blocks.
    """
    threshold_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if n <= int(df.sparkSession.conf.get(threshold_key)):
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order)
        )
        return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
    ranked = scan_groups(df, group_cols, order, running={rank_col: F.lit(1)})
    return ranked.filter(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )
