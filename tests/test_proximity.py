"""Test spatiotemporal searches against brute-force all-pairs results."""

from __future__ import annotations

import math
import random
from collections import namedtuple

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratalake.operators import proximity
from stratalake.operators.range_totals import aggregate_ranges
from tests.builders import make_df
from tests.comparison import assert_rows

Event = namedtuple("Event", "event_id longitude latitude time_ms magnitude net")
EVENT_SCHEMA = "event_id string, longitude double, latitude double, time_ms long, magnitude double, net int"
GRID = proximity.SpaceTimeGrid(cell_km=90, slice_ms=300)


def generate_events() -> list[Event]:
    """Generate event clusters at both poles, the antimeridian, high latitude and one hotspot."""
    rng, events = random.Random(3), []
    for i in range(700):
        longitude, latitude = rng.choice(
            [
                (rng.uniform(-180, 180), rng.uniform(89, 90)),
                (rng.uniform(-180, 180), rng.choice([-90, -89.6])),
                (
                    rng.choice([-1, 1]) * rng.choice([180, rng.uniform(179, 180)]),
                    rng.uniform(-1, 1),
                ),
                (rng.uniform(20, 30), rng.uniform(79, 81)),
                (7.0, 7.0),
                (7.0, 7.0),
            ]
        )
        magnitude = rng.choice([None, 3.0, 4.0, 5.0, 5.0, 5.5, 6.0, 7.0])
        time_ms = rng.randrange(-500, 500, 5)
        net = rng.choice([1, 1, 1, 2, 3])
        events.append(Event(f"e{i}", longitude, latitude, time_ms, magnitude, net))
    return events


EVENTS = generate_events()
SHOCKS = [event for event in EVENTS if (event.magnitude or 0) >= 5]


def haversine_km(a: Event, b: Event) -> float:
    dlat = math.radians(a.latitude - b.latitude)
    dlon = math.radians(a.longitude - b.longitude)
    cos_lat_product = math.cos(math.radians(a.latitude)) * math.cos(
        math.radians(b.latitude)
    )
    haversine = math.sin(dlat / 2) ** 2 + cos_lat_product * math.sin(dlon / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(haversine, 1)))


def is_aftershock(event: Event, shock: Event) -> bool:
    in_time_window = 0 < event.time_ms - shock.time_ms <= 50 * shock.magnitude
    return in_time_window and haversine_km(event, shock) <= 12 * shock.magnitude


@pytest.fixture
def events(spark, many_tasks):
    return proximity.index_events(make_df(spark, EVENT_SCHEMA, EVENTS))


@pytest.fixture
def keys(events) -> dict[str, int]:
    return dict(events.select("event_id", "key").collect())


@pytest.fixture
def shocks(events):
    reach_columns = {
        "reach_km": 12 * F.col("magnitude"),
        "reach_ms": 50 * F.col("magnitude"),
    }
    return events.filter("magnitude >= 5").withColumns(reach_columns)


def test_find_nearby_pairs(events):
    pairs_df = proximity.find_nearby_pairs(events, km=80, ms=10, unlike="net")
    expected = [
        (a.event_id, b.event_id, b.time_ms - a.time_ms, haversine_km(a, b))
        for a in EVENTS
        for b in EVENTS
        if (a.time_ms, a.event_id) < (b.time_ms, b.event_id)
        and b.time_ms - a.time_ms <= 10
        and a.net != b.net
        and haversine_km(a, b) <= 80
    ]
    assert_rows(pairs_df, expected)


@pytest.mark.parametrize("stronger_only", [False, True])
def test_triggers_are_exact_on_shortlist_overflow(
    events, shocks, keys, monkeypatch, stronger_only
):
    monkeypatch.setattr(proximity, "SHORTLIST_SIZE", 2)

    def find_trigger(event: Event) -> str | None:
        candidates = [
            (-shock.magnitude, -shock.time_ms, shock.event_id)
            for shock in SHOCKS
            if is_aftershock(event, shock)
            and (not stronger_only or shock.magnitude > (event.magnitude or math.inf))
        ]
        return min(candidates)[2] if candidates else None

    triggers_df = proximity.find_strongest_trigger(events, shocks, GRID, stronger_only)
    assert_rows(
        triggers_df,
        [(keys[e.event_id], keys[find_trigger(e)]) for e in EVENTS if find_trigger(e)],
    )


@pytest.mark.parametrize("tile", [30, 1000])
def test_count_followers(events, shocks, keys, monkeypatch, tile):
    monkeypatch.setattr(proximity, "EVENTS_PER_TILE", tile)
    monkeypatch.setattr(proximity, "SHOCKS_PER_PORTION", tile)
    expected = []
    for shock in SHOCKS:
        if aftershocks := [event for event in EVENTS if is_aftershock(event, shock)]:
            max_magnitude = max(
                (event.magnitude for event in aftershocks if event.magnitude),
                default=None,
            )
            first_time_ms = min(event.time_ms for event in aftershocks)
            expected.append(
                (keys[shock.event_id], len(aftershocks), max_magnitude, first_time_ms)
            )
    assert_rows(proximity.count_followers(events, shocks, GRID), expected)


def test_aggregate_ranges_in_dense_tiles_with_many_ties():
    rng = np.random.default_rng(0)
    tiles = rng.integers(3, size=6000)
    times = rng.integers(-50, 50, 6000)
    points = rng.integers(20, size=(2, 6000)) / 4
    values = rng.choice([np.nan, *range(900)], 6000)
    squared_radii = rng.integers(9, size=400)
    start_times = times[:400]
    ranges = (
        tiles[:400],
        points[:, :400],
        squared_radii,
        start_times,
        start_times + 60,
    )
    for i, aggregates in enumerate(
        zip(*aggregate_ranges(tiles, points, times, values, ranges))
    ):
        in_radius = ((points.T - points[:, i]) ** 2).sum(axis=1) <= squared_radii[i]
        time_deltas = times - start_times[i]
        in_range = (
            (tiles == tiles[i]) & in_radius & (time_deltas > 0) & (time_deltas <= 60)
        )
        assert aggregates[0] == in_range.sum()
        if in_range.any():
            expected = np.fmax.reduce(values[in_range]), times[in_range].min()
            np.testing.assert_equal(aggregates[1:], expected)
