"""Test operators against brute-force results, using many partitions and one hot key."""

from __future__ import annotations

import math
import random
import statistics
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stratalake.operators import (
    dedupe,
    fuzzy,
    graphs,
    joins,
    ordered,
    overlaps,
    poisson,
    sessions,
)
from tests.builders import make_df
from tests.comparison import assert_rows, to_sorted_tuples

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def draw() -> random.Random:
    return random.Random(7)


@pytest.fixture
def grouped(spark, draw):
    """Build a skewed DataFrame with about half its rows in one group; keys and values may be null."""
    groups = ["hot"] * 4 + ["a", "b", "", None]
    rows = [
        (draw.choice(groups), position, draw.choice([None, *map(float, range(40))]))
        for position in draw.sample(range(10**6), 600)
    ]
    return make_df(
        spark, "g string, position int, v double", [*rows, ("empty", -1, None)]
    )


def test_first_and_last_per_key_return_entire_rows(spark):
    df = make_df(
        spark,
        "k string, n int, a string",
        [("x", 2, "late"), ("x", None, "unset"), ("x", 3, None)],
    )
    assert_rows(dedupe.first_per_key(df, ["k"], ["n"]), [("x", None, "unset")])
    assert_rows(dedupe.last_per_key(df, ["k"], ["n"]), [("x", 3, None)])


@pytest.mark.parametrize("map_side_limit", [1000, 2])
def test_top_n_per_group(grouped, configure, map_side_limit):
    configure("spark.sql.optimizer.windowGroupLimitThreshold", map_side_limit)
    by_group = defaultdict(list)
    for row in sorted(to_sorted_tuples(grouped), key=lambda row: -row[1]):
        by_group[row[0]].append((*row, len(by_group[row[0]]) + 1))
    top_df = dedupe.top_n_per_group(grouped, ["g"], [F.desc("position")], 5, "place")
    assert_rows(top_df, [row for rows in by_group.values() for row in rows[:5]])


def test_row_numbers_are_consecutive_across_partitions(grouped):
    sorted_rows = sorted(to_sorted_tuples(grouped), key=lambda row: row[1])
    numbered_df = ordered.with_row_numbers(grouped, ["position"], "n", after=2**40)
    assert_rows(
        numbered_df, [(*row, n) for n, row in enumerate(sorted_rows, 2**40 + 1)]
    )
    assert_rows(ordered.with_row_numbers(grouped.limit(0), ["position"], "n"), [])


def test_scan_groups_matches_window_functions(grouped):
    amount = F.coalesce("v", F.lit(0.0))
    sparse_value = F.when(F.col("v") == 3, F.col("position"))
    window = Window.partitionBy("g").orderBy("position")
    expected_df = grouped.select(
        "*",
        F.sum(amount).over(window).alias("so_far"),
        F.sum(amount).over(Window.partitionBy("g")).alias("total"),
        F.last(sparse_value, True)
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("last"),
    )
    actual_df = ordered.scan_groups(
        grouped,
        ["g"],
        ["position"],
        {"so_far": amount},
        {"total": amount},
        {"last": sparse_value},
    )
    assert_rows(actual_df.select(*expected_df.columns), to_sorted_tuples(expected_df))


def test_exact_median_and_percentile(grouped):
    values_by_group = defaultdict(list)
    for group, _, value in to_sorted_tuples(grouped.dropna(subset="v")):
        values_by_group[group].append(value)
    expected = [
        (
            group,
            statistics.median(values),
            sorted(values)[math.ceil(9 * len(values) / 10) - 1],
        )
        for group, values in values_by_group.items()
    ]
    quantiles_df = (
        ordered.rank_values(grouped, ["g"], "v")
        .groupBy("g")
        .agg(ordered.exact_median("v"), ordered.exact_percentile("v", 90))
    )
    assert_rows(quantiles_df, [*expected, ("empty", None, None)])


def test_mean_ranks_match_brute_force_for_small_and_large_groups(grouped):
    rows = to_sorted_tuples(grouped.dropna(subset="v"))

    def compute_mean_rank(row: tuple, column: int) -> float:
        group_values = [other[column] for other in rows if other[0] == row[0]]
        return (
            sum(x < row[column] for x in group_values)
            + (group_values.count(row[column]) + 1) / 2
        )

    rank_cols = {"position_rank": "position", "v_rank": "v"}
    ranked_df = ordered.with_mean_ranks(
        grouped.dropna(subset="v"), ["g"], rank_cols, max_window_rows=75
    )
    assert_rows(
        ranked_df,
        [(*row, compute_mean_rank(row, 1), compute_mean_rank(row, 2)) for row in rows],
    )


def test_lookup_join_splits_skewed_partition_with_aggregated_lookup(spark, configure):
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "xxhash64(id) AS v"
    )
    joined_df = joins.lookup_join(df, df.groupBy("k").count(), "k").agg(
        F.sum("count"), F.max("v")
    )
    assert joined_df.collect()[0][0] == 20_000**2 + 40_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_salted_join_distributes_hot_key_and_matches_plain_join(grouped):
    right_df = grouped.toDF("g", "other", "w")
    join_condition = F.col("v") == F.col("w")
    salted_df = joins.salted_join(
        grouped, right_df, ["g"], join_condition, "position", rows_per_salt=20
    )
    assert_rows(
        salted_df, to_sorted_tuples(grouped.join(right_df, "g").filter(join_condition))
    )
    hot_key_df = salted_df.withColumn("task", F.spark_partition_id()).filter(
        "g = 'hot'"
    )
    assert hot_key_df.select("task").distinct().count() > 4


def test_join_results_are_unchanged_above_broadcast_limits(grouped, monkeypatch):
    monkeypatch.setattr(joins, "MAX_SALTED_KEYS", 1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    right_df = grouped.toDF("g", "other", "w")
    join_condition = F.col("v") == F.col("w")
    assert joins.broadcast_if_small(right_df) is right_df
    salted_df = joins.salted_join(
        grouped, right_df, ["g"], join_condition, "position", rows_per_salt=1
    )
    assert_rows(
        salted_df, to_sorted_tuples(grouped.join(right_df, "g").filter(join_condition))
    )


@pytest.mark.parametrize("edges_per_chunk", [10**6, 1])
def test_connected_components_of_chains_stars_and_isolated_nodes(
    spark, configure, draw, edges_per_chunk
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    chain = [f"c{n:04d}" for n in range(400)]
    shuffled_chain = draw.sample(
        [f"\N{VOLCANO}{n}" for n in range(200)] + ["\N{FULLWIDTH TILDE}"], 201
    )
    spokes = [f"s{n}" for n in range(300)]
    edges = [
        *zip(chain, chain[1:]),
        *zip(shuffled_chain, shuffled_chain[1:]),
        ("alone", "alone"),
    ]
    edges += [("z-hub", spoke) for spoke in spokes] * 2
    components_df = graphs.connected_components(
        make_df(spark, "a string, b string", edges), edges_per_chunk
    )
    expected_components = (chain, shuffled_chain, [*spokes, "z-hub"], ["alone"])
    assert_rows(
        components_df,
        [
            (node, min(component))
            for component in expected_components
            for node in component
        ],
    )


def test_finds_roots_in_deep_forest(spark, draw):
    parents = {
        0: None,
        99: None,
        100: None,
        **{node: node - 1 for node in range(1, 70)},
    }
    parents.update(
        {node: draw.choice([100, node - 1, node - 1, 5]) for node in range(101, 200)}
    )

    def find_root_and_depth(node: int) -> tuple[int, int]:
        depth = 0
        while parents[node] is not None:
            node, depth = parents[node], depth + 1
        return node, depth

    roots_df = graphs.find_forest_roots(
        make_df(spark, "node int, parent int", parents.items())
    )
    assert_rows(
        roots_df,
        [(node, parents[node], *find_root_and_depth(node)) for node in parents],
    )


def test_overlap_join_returns_all_shared_slots_for_frequent_pairs(spark, draw):
    slots_by_item = {
        item: {0, 1, *draw.sample(range(25), draw.randint(1, 15))} for item in range(30)
    }
    rows = [
        (item, slot, 100 * item + slot)
        for item in slots_by_item
        for slot in slots_by_item[item]
    ]
    df = make_df(spark, "item int, slot int, v int", rows)
    joined_df = overlaps.join_on_shared_slots(df, ["slot"], "item", "v", min_shared=5)
    actual = to_sorted_tuples(joined_df.select("item_a", "item_b", "v_a", "v_b"))
    pairs = {row[:2] for row in actual}
    frequent_pairs = {
        (a, b)
        for a, b in combinations(slots_by_item, 2)
        if len(slots_by_item[a] & slots_by_item[b]) >= 5
    }
    assert frequent_pairs == pairs < set(combinations(slots_by_item, 2))
    expected = [
        (a, b, 100 * a + slot, 100 * b + slot)
        for a, b in pairs
        for slot in slots_by_item[a] & slots_by_item[b]
    ]
    assert sorted(actual) == sorted(expected)


def test_additive_poisson_fit_recovers_rates_or_raises_on_non_convergence(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    covariates = rng.exponential(size=(20_000, 4)) * [1, 1, 1, 0]
    true_rates = [0.5, 0.0, 2.0, 0.0]
    event_counts = rng.poisson(covariates @ true_rates)
    nonzero_rows = np.column_stack([event_counts, covariates])[
        event_counts > 0
    ].tolist()
    df = make_df(
        spark, "n double, a double, b double, c double, d double", nonzero_rows
    )
    fitted_rates = poisson.fit_additive_rates(
        df, np.maximum(covariates.sum(0), 1), np.full(4, 1e4)
    )
    assert fitted_rates == pytest.approx(true_rates, abs=0.03)
    monkeypatch.setattr(poisson, "MAX_PASSES", 2)
    with pytest.raises(ArithmeticError, match="did not converge"):
        poisson.fit_additive_rates(
            df, np.maximum(covariates.sum(0), 1), np.full(4, 1e4)
        )


def edit_distance(first: str, second: str) -> int:
    if not first or not second:
        return len(first + second)
    return min(
        edit_distance(first[1:], second[1:]) + (first[0] != second[0]),
        edit_distance(first[1:], second) + 1,
        edit_distance(first, second[1:]) + 1,
    )


def test_fuzzy_match_returns_closest_entry_within_one_edit(spark, draw):
    words = [
        "".join(word)
        for size in range(5)
        for word in product("ab\N{VOLCANO}", repeat=size)
    ]
    entries = list(enumerate(["", *draw.sample(words, 6) * 2]))
    closest_matches = [
        (word, *min((edit_distance(word, text), n) for n, text in entries))
        for word in words
    ]
    matches_df = fuzzy.closest_within_one_edit(
        make_df(spark, "text string", zip(words * 2)),
        make_df(spark, "entry int, text string", entries),
    )
    assert_rows(matches_df, [match for match in closest_matches if match[1] <= 1])


def test_sessionize_merges_intervals_within_max_gap(spark):
    intervals = [
        (-21, -21),
        (-11, -11),
        (0, 0),
        (0, 0),
        (9, 70),
        (30, 30),
        (80, 80),
        (91, 91),
    ]
    df = make_df(
        spark,
        "k string, started_ms long, ended_ms long, n long",
        [("a", *interval, 1) for interval in intervals],
    )
    sessions_df = sessions.sessionize(df, "k", 10, F.sum("n").alias("n"))
    assert_rows(sessions_df, [("a", -21, -11, 2), ("a", 0, 80, 5), ("a", 91, 91, 1)])
