"""Spatiotemporal proximity joins between events.

Events have an ``event_id``, ``longitude``, ``latitude``, ``time_ms`` and ``magnitude``, and must be
prepared with ``index_events``. Shocks are events that also have a search radius, ``reach_km``, and
a time window, ``reach_ms``. Each event is assigned to one bucket of a space-time grid and each
shock is replicated to the buckets in its range, so every search is an equi-join. A dense swarm can
still skew one bucket, so each search has its own exact strategy to avoid an all-pairs comparison.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from stratalake.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    Point,
    distance_km,
    km_to_squared_chord,
    squared_chord,
    unit_vector,
)
from stratalake.operators.dedupe import top_n_per_group
from stratalake.operators.joins import lookup_join, salted_join
from stratalake.operators.ordered import scan_groups
from stratalake.operators.range_totals import aggregate_ranges
from stratalake.runtime import materialize, ship_package

SPACE_TIME = (*AXES, "time_ms")

# Pads the search radius so that floating-point error cannot exclude a bucket on the boundary.
COVER_MARGIN_KM = 0.001
SHORTLIST_SIZE = 256
PARTS_PER_AXIS = 3
SHOCKS_PER_SALT = 1000
EVENTS_PER_TILE = 50_000
SHOCKS_PER_PORTION = 10_000
FOLLOWER_TOTALS = "shock_key long, followers long, max_magnitude double, first_ms long"


def index_events(events: DataFrame) -> DataFrame:
    """Checkpoint events with a unit vector and a numeric surrogate ``key`` for cheaper joins."""
    return materialize(
        events.withColumns({**unit_vector(), "key": F.monotonically_increasing_id()})
    )


@dataclass(frozen=True)
class SpaceTimeGrid:
    """A grid of time slices and cells about ``cell_km`` square, with fewer cells near the poles.

    The sizes only affect performance. About twice the typical search range works well.
    """

    cell_km: float
    slice_ms: float

    def place(self, events: DataFrame) -> DataFrame:
        """Assign each event to its grid ``bucket``."""
        row = self._row(F.col("latitude"))
        columns = self._columns_in(row)
        column = F.pmod(self._column(F.col("longitude"), columns), columns)
        return events.withColumn(
            "bucket", F.xxhash64(row, column, self._slice(F.col("time_ms")))
        )

    def spread(self, shocks: DataFrame) -> DataFrame:
        """Replicate each shock to every candidate ``bucket``, with columns prefixed ``shock_``."""
        longitude = F.col("longitude")
        latitude = F.col("latitude")
        time_ms = F.col("time_ms")
        radius_rad = (F.col("reach_km") + COVER_MARGIN_KM) / EARTH_RADIUS_KM
        south = F.greatest(latitude - F.degrees(radius_rad), F.lit(-90.0))
        north = F.least(latitude + F.degrees(radius_rad), F.lit(90.0))
        lon_delta = F.asin(
            F.least(F.sin(radius_rad) / F.cos(F.radians(latitude)), F.lit(1.0))
        )
        half_width = F.when(
            (south > -90) & (north < 90), F.degrees(lon_delta)
        ).otherwise(180.0)
        columns = F.col("columns")
        west = self._column(longitude - F.col("half_width"), columns)
        east = F.least(
            self._column(longitude + F.col("half_width"), columns), west + columns - 1
        )
        slices = F.sequence(
            self._slice(time_ms), self._slice(time_ms + F.col("reach_ms"))
        )
        return (
            shocks.select(
                "*",
                half_width.alias("half_width"),
                km_to_squared_chord(F.col("reach_km")).alias("reach_chord"),
                F.explode(F.sequence(self._row(south), self._row(north))).alias("row"),
            )
            .withColumn("columns", self._columns_in(F.col("row")))
            .withColumn("column", F.explode(F.sequence(west, east)))
            .withColumn("slice", F.explode(slices))
            .withColumn("bucket", F.xxhash64("row", F.pmod("column", columns), "slice"))
            .selectExpr(
                "bucket", "reach_chord", *(f"{c} AS shock_{c}" for c in shocks.columns)
            )
        )

    def _row(self, latitude: Column) -> Column:
        return F.floor(F.radians(latitude) * (EARTH_RADIUS_KM / self.cell_km))

    def _columns_in(self, row: Column) -> Column:
        mid_latitude = (row + 0.5) * (self.cell_km / EARTH_RADIUS_KM)
        columns_at_equator = 2 * math.pi * EARTH_RADIUS_KM / self.cell_km
        return F.greatest(F.floor(F.cos(mid_latitude) * columns_at_equator), F.lit(1))

    def _column(self, longitude: Column, columns: Column) -> Column:
        return F.floor((longitude + 180) / 360 * columns)

    def _slice(self, time_ms: Column) -> Column:
        return F.floor(time_ms / self.slice_ms)


def find_nearby_pairs(events: DataFrame, km: float, ms: int, unlike: str) -> DataFrame:
    """Find pairs of events at most ``km`` and ``ms`` apart that differ in the column ``unlike``.

    Each pair is returned once, as ``earlier_id`` and ``later_id`` with ``gap_ms`` and
    ``distance_km``. An event only probes the other values of ``unlike`` present in a bucket, so a
    burst from a single source is never joined with itself.
    """
    grid = SpaceTimeGrid(8 * km, 4 * max(ms, 1))
    bucketed = grid.place(events)
    replicated = grid.spread(
        events.withColumns({"reach_km": F.lit(km), "reach_ms": F.lit(ms)})
    )
    sources = bucketed.select("bucket", unlike).distinct()
    probes = lookup_join(
        replicated,
        sources,
        "bucket",
        "inner",
        F.col(f"shock_{unlike}") != F.col(unlike),
    )

    gap_ms = F.col("time_ms") - F.col("shock_time_ms")
    is_later = (gap_ms > 0) | (
        (gap_ms == 0) & (F.col("event_id") > F.col("shock_event_id"))
    )
    join_condition = is_later & _is_within_range(_point_columns())
    return salted_join(
        bucketed, probes, ["bucket", unlike], join_condition, "key"
    ).select(
        F.col("shock_event_id").alias("earlier_id"),
        F.col("event_id").alias("later_id"),
        gap_ms.alias("gap_ms"),
        distance_km(_point_columns(), _point_columns("shock_")).alias("distance_km"),
    )


def find_strongest_trigger(
    events: DataFrame,
    shocks: DataFrame,
    grid: SpaceTimeGrid,
    stronger_only: bool = False,
) -> DataFrame:
    """Match each event's ``key`` to the ``shock_key`` of the strongest earlier shock in range.

    Unmatched events are omitted. Ties are broken by latest time, then lowest ID. With
    ``stronger_only``, a shock must also exceed the event's own magnitude.

    Each event is compared only with its bucket's top-N shocks. A match is final, as is a non-match
    if the top N included every eligible shock. Buckets with unresolved events are subdivided, and
    the search repeats with the top N shocks intersecting each sub-bucket. A sub-bucket reduced to
    a single point always resolves, so the loop terminates.
    """
    shock_order = [
        -F.col("shock_magnitude"),
        -F.col("shock_time_ms"),
        F.col("shock_event_id"),
    ]
    is_eligible = (
        F.col("shock_magnitude") > F.col("magnitude") if stronger_only else F.lit(True)
    )
    is_aftershock = _is_aftershock()
    rank = F.col("place")

    pending = grid.place(events)
    candidates = grid.spread(shocks)
    results = []
    while True:
        top_shocks = top_n_per_group(
            candidates, ["bucket"], shock_order, SHORTLIST_SIZE, "place"
        )
        # An event that joins only through the rank-N cutoff gets a null shock_key (unresolved).
        join_condition = is_eligible & (is_aftershock | (rank == SHORTLIST_SIZE))
        matches = materialize(
            salted_join(pending, top_shocks, ["bucket"], join_condition, "key")
            .groupBy("key")
            .agg(F.min_by("shock_key", F.when(is_aftershock, rank)).alias("shock_key"))
        )
        results.append(matches.filter(F.col("shock_key").isNotNull()))
        unresolved = matches.filter(F.col("shock_key").isNull())
        if unresolved.isEmpty():
            return reduce(DataFrame.unionByName, results)

        pending = pending.join(unresolved, "key", "left_semi")
        extents = pending.groupBy("bucket").agg(*_bounding_box())
        sub_bucket = F.xxhash64("bucket", *_position_in_box()).alias("part")
        subdivided = materialize(
            lookup_join(pending, extents, "bucket").select(*pending.columns, sub_bucket)
        )
        min_magnitude = F.min("magnitude").alias("magnitude")
        sub_extents = subdivided.groupBy("bucket", "part").agg(
            min_magnitude, *_bounding_box()
        )
        intersecting = salted_join(
            candidates,
            sub_extents,
            ["bucket"],
            is_eligible & _intersects_box(),
            "shock_key",
            SHOCKS_PER_SALT,
        )
        intersecting = intersecting.withColumn("bucket", F.col("part"))
        candidates = materialize(intersecting.select(candidates.columns))
        pending = subdivided.withColumn("bucket", F.col("part")).drop("part")


def count_followers(
    events: DataFrame, shocks: DataFrame, grid: SpaceTimeGrid
) -> DataFrame:
    """Aggregate the aftershocks of each ``shock_key``, omitting shocks that have none.

    Returns their count (``followers``), ``max_magnitude`` and earliest time (``first_ms``).

    Skewed buckets are split into tiles of bounded size, and each tile's shocks into batches. Many
    such work units share a task, which processes them in a single ``aggregate_ranges`` call.
    """
    replicated = materialize(grid.spread(shocks))
    candidates = grid.place(events).join(replicated, "bucket", "left_semi")
    numbered = scan_groups(
        candidates.select("bucket", *SPACE_TIME, "magnitude"),
        ["bucket"],
        AXES,
        {"place": F.lit(1)},
    )
    tiled = materialize(
        numbered.withColumn("tile", F.ceil(F.col("place") / EVENTS_PER_TILE))
    )
    tile_keys = ["bucket", "tile"]
    extents = tiled.groupBy(*tile_keys).agg(
        F.count("*").alias("events"), *_bounding_box()
    )
    queries = materialize(
        salted_join(replicated, extents, ["bucket"], _intersects_box(), "shock_key")
    )
    n_batches = F.ceil(F.count("*") / SHOCKS_PER_PORTION)
    workloads = queries.groupBy(*tile_keys).agg(
        n_batches.alias("portions"),
        (n_batches * F.max("events") + F.count("*")).alias("rows"),
    )
    n_tasks = math.ceil(
        (workloads.agg(F.sum("rows")).first()[0] or 1) / EVENTS_PER_TILE
    )

    def group_by_task(df: DataFrame, batch_id: Column, *columns: str) -> GroupedData:
        batched = lookup_join(df, workloads, tile_keys, "inner").withColumn(
            "portion", batch_id
        )
        batched = batched.select(
            F.xxhash64(*tile_keys, "portion").alias("piece"), *columns
        )
        return batched.withColumn("task", F.pmod("piece", F.lit(n_tasks))).groupBy(
            "task"
        )

    all_batch_ids = F.explode(F.sequence(F.lit(0), F.col("portions") - 1))
    shock_cols = (f"shock_{name}" for name in ("key", "reach_ms", *SPACE_TIME))
    ship_package(events.sparkSession)
    partial_aggs = (
        group_by_task(
            queries,
            F.pmod(F.xxhash64("shock_key"), "portions"),
            "reach_chord",
            *shock_cols,
        )
        .cogroup(group_by_task(tiled, all_batch_ids, *SPACE_TIME, "magnitude"))
        .applyInArrow(_aggregate_aftershocks, FOLLOWER_TOTALS)
    )
    return partial_aggs.groupBy("shock_key").agg(
        F.sum("followers").alias("followers"),
        F.max("max_magnitude").alias("max_magnitude"),
        F.min("first_ms").alias("first_ms"),
    )


def _aggregate_aftershocks(shocks: pa.Table, events: pa.Table) -> pa.Table:
    shock_arrays, event_arrays = (
        {name: table[name].to_numpy() for name in table.schema.names}
        for table in (shocks, events)
    )
    work_units, tile_ids = np.unique(event_arrays["piece"], return_inverse=True)
    start_ms = shock_arrays["shock_time_ms"]
    ranges = (
        np.searchsorted(work_units, shock_arrays["piece"]),
        np.stack([shock_arrays[f"shock_{axis}"] for axis in AXES]),
        shock_arrays["reach_chord"],
        start_ms,
        start_ms + np.floor(shock_arrays["shock_reach_ms"]).astype(np.int64),
    )
    points = np.stack([event_arrays[axis] for axis in AXES])
    times = event_arrays["time_ms"]
    counts, max_magnitudes, first_ms = aggregate_ranges(
        tile_ids, points, times, event_arrays["magnitude"], ranges
    )
    aggregates = {
        "shock_key": shock_arrays["shock_key"],
        "followers": counts,
        "max_magnitude": pa.array(max_magnitudes, mask=np.isnan(max_magnitudes)),
        "first_ms": first_ms,
    }
    return pa.table(aggregates).filter(counts > 0)


def _point_columns(prefix: str = "") -> Point:
    return {axis: F.col(prefix + axis) for axis in SPACE_TIME}


def _position_in_box() -> list[Column]:
    """Return the event's subdivision index along each axis of its bounding box."""
    event = _point_columns()
    low = _point_columns("low_")
    high = _point_columns("high_")
    ratios = (
        F.try_divide(event[axis] - low[axis], high[axis] - low[axis])
        for axis in SPACE_TIME
    )
    return [
        F.least(F.floor(ratio * PARTS_PER_AXIS), F.lit(PARTS_PER_AXIS - 1))
        for ratio in ratios
    ]


def _is_within_range(point: Point) -> Column:
    """Check whether a point is within the shock's radius and no later than its window's end."""
    shock = _point_columns("shock_")
    within_time_limit = point["time_ms"] - shock["time_ms"] <= F.col("shock_reach_ms")
    return within_time_limit & (squared_chord(point, shock) <= F.col("reach_chord"))


def _is_aftershock() -> Column:
    """Check whether the event occurs after the shock and within its radius and time window."""
    return (F.col("time_ms") > F.col("shock_time_ms")) & _is_within_range(
        _point_columns()
    )


def _bounding_box() -> list[Column]:
    """Return aggregates for the ``low_`` and ``high_`` corners of the events' bounding box."""
    corners = (("low_", F.min), ("high_", F.max))
    return [
        agg_fn(axis).alias(prefix + axis)
        for prefix, agg_fn in corners
        for axis in SPACE_TIME
    ]


def _intersects_box() -> Column:
    """Check whether the bounding box could contain an aftershock of the row's shock."""
    shock = _point_columns("shock_")
    low = _point_columns("low_")
    high = _point_columns("high_")
    nearest = {
        axis: F.least(F.greatest(shock[axis], low[axis]), high[axis]) for axis in AXES
    }
    return (high["time_ms"] > shock["time_ms"]) & _is_within_range({**low, **nearest})
