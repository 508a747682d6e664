"""Set-overlap self-join that avoids generating every pair of items on a hot key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalake.operators.dedupe import top_n_per_group
from stratalake.operators.joins import broadcast_if_small, lookup_join, salted_join
from stratalake.runtime import materialize


def join_on_shared_slots(
    df: DataFrame, keys: Sequence[str], item_col: str, value_col: str, min_shared: int
) -> DataFrame:
    """Self-join on ``keys``, keeping the item pairs that share at least ``min_shared`` keys.

    ``df`` has one row per item and join key (slot). The result has one row per pair and shared
    key, with ``item_col`` and ``value_col`` suffixed ``_a`` (the item that sorts first) and ``_b``.
    Overlaps are counted first, so only pair counts are materialized rather than the joined rows,
    and pairs below the threshold never appear in the result.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Each item's ``min_shared - 1`` most
    frequent keys are excluded from candidate generation. Qualifying pairs must still match on
    another key, so the hot keys are only looked up for candidate pairs.
    """
    item_a, item_b = f"{item_col}_a", f"{item_col}_b"

    def add_suffix(side_df: DataFrame, suffix: str) -> DataFrame:
        return side_df.withColumnsRenamed(
            {item_col: item_col + suffix, value_col: value_col + suffix}
        )

    df = materialize(df.select(item_col, *keys, value_col))
    with_counts = lookup_join(
        df, df.groupBy(*keys).agg(F.count("*").alias("_items")), keys
    )
    hot_df = top_n_per_group(
        with_counts, [item_col], [F.desc("_items"), *keys], min_shared - 1, "_place"
    )
    hot_df = materialize(hot_df.select(*df.columns))
    prefix_df = materialize(df.join(hot_df, [item_col, *keys], "left_anti"))

    pair_cols = [item_a, item_b]
    is_ordered = F.col(item_a) < F.col(item_b)
    candidates = salted_join(
        add_suffix(prefix_df, "_a"),
        add_suffix(prefix_df, "_b"),
        keys,
        is_ordered,
        item_a,
    )

    def join_hot_keys(pairs: DataFrame) -> DataFrame:
        # Look up each item's hot keys in the other item. A key that is hot for both matches once.
        matches_a = pairs.join(add_suffix(hot_df, "_a"), item_a).join(
            add_suffix(df, "_b"), [item_b, *keys]
        )
        matches_b = pairs.join(add_suffix(hot_df, "_b"), item_b).join(
            add_suffix(prefix_df, "_a"), [item_a, *keys]
        )
        return matches_a.unionByName(matches_b)

    counts = materialize(candidates.groupBy(*pair_cols).count())
    meets_threshold = F.col("count") >= min_shared
    full_counts = join_hot_keys(counts.filter(~meets_threshold)).groupBy(*pair_cols)
    full_counts = full_counts.agg((F.max("count") + F.count("*")).alias("count"))
    valid_pairs = materialize(
        counts.unionByName(full_counts).filter(meets_threshold).drop("count")
    )
    prefix_matches = candidates.join(
        broadcast_if_small(valid_pairs), pair_cols, "left_semi"
    )
    return prefix_matches.unionByName(join_hot_keys(valid_pairs)).drop(*keys)
