"""Test sketch estimates and sampling against exact counts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from stratalake.functions.times import DAY_MS, EPOCH
from stratalake.plans.quakes import dashboard, sketches
from tests.builders import feature, features
from tests.comparison import assert_rows, to_sorted_tuples


def test_trailing_distinct_counts_are_within_five_percent(spark):
    rng = random.Random(1)
    records = [
        (
            rng.choice([-1, 0, 29, 30, 31]),
            f"e{rng.randrange(9000)}",
            f"p{rng.randrange(3000)}",
        )
        for _ in range(12_000)
    ]
    records += [(100, "", ""), (100, None, None), (200, None, None)]
    rows = [
        feature(event_id, time=day * DAY_MS + 5, place=place)
        for day, event_id, place in records
    ]
    daily_sketches_df = sketches.daily_sketches(
        features(spark, [*rows, feature("untimed")])
    )
    windows = sketches.estimate_trailing_distincts(daily_sketches_df).collect()
    assert len(windows) == 7
    for window in windows:
        window_records = [
            row
            for row in records
            if 0 <= (window.dt - EPOCH.date()).days - row[0] <= 30
        ]
        exact_counts = [
            len({row[column] for row in window_records} - {None}) for column in (1, 2)
        ]
        assert window.features == len(window_records)
        assert [window.approx_events, window.approx_places] == pytest.approx(
            exact_counts, rel=0.05
        )


def test_quantiles_are_observed_values_within_rank_tolerance(spark):
    rng = random.Random(2)
    values_by_group = defaultdict(list)
    rows = []
    for net in [*["big"] * 8000, *[None] * 7, "one"]:
        magnitude = rng.expovariate(1)
        depth = rng.choice([10.0, rng.uniform(0, 600)])
        values_by_group[net, "magnitude"].append(magnitude)
        values_by_group[net, "depth"].append(depth)
        rows.append(feature("e", (0.0, 0.0, depth), mag=magnitude, net=net))
    rows += [
        feature("e", (0.0, 0.0, math.inf), mag=math.nan, net=net)
        for net in ("one", "none")
    ]
    estimates = sketches.estimate_network_quantiles(features(spark, rows)).collect()
    expected_counts = {group: len(values) for group, values in values_by_group.items()}
    assert {(row.net, row.measure): row.n for row in estimates} == expected_counts
    for row in estimates:
        values = values_by_group[row.net, row.measure]
        for name, quantile in sketches.QUANTILES.items():
            assert row[name] in values
            assert (
                sum(value < row[name] for value in values)
                <= (quantile + 0.005) * row.n + 1
            )
            assert (
                sum(value <= row[name] for value in values)
                >= (quantile - 0.005) * row.n - 1
            )


def test_finds_frequent_places_when_cardinality_exceeds_sketch_capacity(spark):
    place_expr = """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 1500 = 1 THEN ''
               WHEN id % 6000 IN (2, 2000, 4000) THEN 'on the limit'
               WHEN id % 3600 = 5 THEN 'too rare'
               ELSE string(id) END"""
    features_df = spark.range(601_000).selectExpr(
        f"struct(if(id < 600000, {place_expr}, NULL) AS place) AS properties"
    )
    frequent_places = sketches.find_frequent_places(features_df).collect()
    assert {row.total_features for row in frequent_places} == {600_000}
    expected = {"hot": 200_000, "": 400, "on the limit": 300}
    assert {row.place: row.approx_features for row in frequent_places} == pytest.approx(
        expected, abs=60
    )
    assert sketches.find_frequent_places(
        features(spark, [feature("no place")])
    ).isEmpty()


def test_stratified_sample_is_weighted_unbiased_and_independent_of_partitioning(spark):
    rows = [
        feature(f"{region}-{n}", place=f"Town, {region}", mag=4.0)
        for region in range(200)
        for n in range(10)
    ]
    rows += [
        feature("strong", place="Town, 0", mag=6.0),
        feature("unmeasured", mag=math.inf),
    ]
    events_df = features(spark, [*rows, feature("off the map", (181.0, 0.0), mag=8.0)])
    sample_df = dashboard.build_stratified_sample(events_df, size=4, seed=1).select(
        "event_id", "region", "weight"
    )
    sampled_rows = to_sorted_tuples(sample_df)
    assert {("strong", "0", 1.0), ("unmeasured", None, 1.0)} <= set(sampled_rows)
    assert Counter(weight for _, _, weight in sampled_rows) == {2.5: 800, 1.0: 2}
    position_counts = Counter(
        event_id[-1] for event_id, _, weight in sampled_rows if weight > 1
    )
    assert all(55 <= position_counts[str(n)] <= 105 for n in range(10))
    assert_rows(
        dashboard.build_stratified_sample(events_df.repartition(7), 4, 1).select(
            *sample_df.columns
        ),
        sampled_rows,
    )
    assert (
        to_sorted_tuples(
            dashboard.build_stratified_sample(events_df, 4, 2).select(
                *sample_df.columns
            )
        )
        != sampled_rows
    )
