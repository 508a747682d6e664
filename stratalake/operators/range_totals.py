"""Vectorized range queries that aggregate the events within a radius and a time interval.

Each tile is split recursively in space, as in a k-d tree, with events sorted by time within each
node. A query's time interval is therefore a contiguous slice, which prefix sums map from a node to
its children. Nodes fully inside the radius are counted from the slice bounds, and only boundary
nodes are searched further. For points on a surface, a query costs about O(sqrt(n)) for a tile of
n events.
"""

from __future__ import annotations

import numpy as np

# Slices of up to this many events are checked by brute force.
SMALL_EVENT_COUNT = 8


def aggregate_ranges(
    tile_ids: np.ndarray,
    points: np.ndarray,
    times: np.ndarray,
    values: np.ndarray,
    ranges: tuple[np.ndarray, ...],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the event count, maximum value (or NaN) and earliest time for each range.

    ``points`` has one row per axis. ``ranges`` holds arrays of tile IDs, centres, squared radii,
    start times (exclusive) and end times (inclusive). Tile IDs must be consecutive from 0.
    """
    query_tiles, centres, radii_sq, *time_bounds = ranges
    order = np.lexsort((times, tile_ids))
    sorted_times = np.sort(times)
    node_ids, points, times, values = (
        tile_ids[order],
        points[:, order],
        times[order],
        values[order],
    )

    def encode_keys(tiles: np.ndarray, timestamps: np.ndarray) -> np.ndarray:
        return tiles * (len(times) + 1) + np.searchsorted(
            sorted_times, timestamps, "right"
        )

    event_keys = encode_keys(node_ids, times)
    query_ids = np.arange(len(radii_sq))
    start, end = (
        np.searchsorted(event_keys, encode_keys(query_tiles, t), "right")
        for t in time_bounds
    )
    counts = np.zeros(len(radii_sq), np.int64)
    max_values = np.full(len(radii_sq), np.nan)
    min_times = np.full(len(radii_sq), np.iinfo(np.int64).max)

    def update_aggregates(
        query_idx: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> None:
        np.add.at(counts, query_idx, end - start)
        np.minimum.at(min_times, query_idx, times[start])
        np.fmax.at(max_values, query_idx, _range_max(values, start, end))

    while len(query_ids):
        is_small = end - start <= SMALL_EVENT_COUNT
        sizes = (end - start)[is_small]
        query_idx = np.repeat(query_ids[is_small], sizes)
        event_idx = np.repeat(end[is_small] - np.cumsum(sizes), sizes) + np.arange(
            len(query_idx)
        )
        in_radius = (
            sum((p[event_idx] - c[query_idx]) ** 2 for p, c in zip(points, centres))
            <= radii_sq[query_idx]
        )
        update_aggregates(
            query_idx[in_radius], event_idx[in_radius], event_idx[in_radius] + 1
        )
        query_ids, start, end = query_ids[~is_small], start[~is_small], end[~is_small]

        offsets = np.searchsorted(node_ids, np.arange(node_ids[-1] + 2))
        low, high = (
            ufunc.reduceat(points, offsets[:-1], 1)
            for ufunc in (np.minimum, np.maximum)
        )
        min_dist_sq = max_dist_sq = 0
        for axis_low, axis_high, axis_centres in zip(low, high, centres):
            query_nodes = node_ids[start]
            centre = axis_centres[query_ids]
            low_gap = axis_low[query_nodes] - centre
            high_gap = centre - axis_high[query_nodes]
            min_dist_sq += np.maximum(np.maximum(low_gap, high_gap), 0) ** 2
            max_dist_sq += np.minimum(low_gap, high_gap) ** 2
        is_contained = max_dist_sq <= radii_sq[query_ids]
        update_aggregates(
            query_ids[is_contained], start[is_contained], end[is_contained]
        )
        on_boundary = ~is_contained & (min_dist_sq <= radii_sq[query_ids])
        query_ids, start, end = (
            query_ids[on_boundary],
            start[on_boundary],
            end[on_boundary],
        )

        split_axis = (high - low).argmax(axis=0)[node_ids]
        coords = points[split_axis, np.arange(len(node_ids))]
        is_right = (
            coords - low[split_axis, node_ids] > high[split_axis, node_ids] - coords
        )
        cum_right, query_nodes = np.append(0, np.cumsum(is_right)), node_ids[start]
        left_base, right_base = (
            cum_right[offsets][query_nodes],
            (offsets - cum_right[offsets])[query_nodes + 1],
        )
        start, end = (
            np.append(left_base + i - cum_right[i], right_base + cum_right[i])
            for i in (start, end)
        )
        query_ids = np.tile(query_ids, 2)
        order = np.argsort(2 * node_ids + is_right, kind="stable")
        node_ids = np.append(
            0, np.cumsum(np.diff((2 * node_ids + is_right)[order]) > 0)
        )
        points, times, values = points[:, order], times[order], values[order]
    return counts, max_values, min_times


def _range_max(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Return each slice's maximum from two power-of-two windows, as in a sparse table."""
    maxima = values[start]
    active = np.arange(len(start))
    width = 1
    while len(active := active[end[active] - start[active] > width]):
        maxima[active] = np.fmax(values[start[active]], values[end[active] - width])
        values = np.fmax(values[:-width], values[width:])
        width = 2 * width
    return maxima
