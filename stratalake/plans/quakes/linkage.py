"""Earthquake record linkage: duplicate reports, event ID aliases and seismic zone clustering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.functions.geo import grid_cell, wrap_cell_x
from stratalake.operators.graphs import connected_components
from stratalake.operators.joins import lookup_join
from stratalake.operators.proximity import find_nearby_pairs, index_events
from stratalake.plans.quakes.events import get_geolocated_events
from stratalake.runtime import materialize
from stratalake.sources.inputs import read_input

# The cell itself and half of its neighbours. Edges are undirected, so the rest are redundant.
FORWARD_NEIGHBOUR_OFFSETS = ((0, 0), (1, 0), (-1, 1), (0, 1), (1, 1))


def find_duplicate_reports(
    features: DataFrame, max_km: float = 100, max_seconds: int = 16
) -> DataFrame:
    """Return pairs of events from different networks within the distance and time thresholds."""
    events = index_events(get_geolocated_events(features, "time_ms", "net").dropna())
    return find_nearby_pairs(events, max_km, 1000 * max_seconds, unlike="net").select(
        F.least("earlier_id", "later_id").alias("id_a"),
        F.greatest("earlier_id", "later_id").alias("id_b"),
        "gap_ms",
        "distance_km",
    )


def resolve_alias_groups(features: DataFrame) -> DataFrame:
    """Map every event ID in the feed to the minimum ID in its connected component."""
    primary_id, associated_ids = (
        F.coalesce(name, F.lit("")) for name in ("id", "properties.ids")
    )
    aliases = F.array_remove(
        F.concat(F.array(primary_id), F.split(associated_ids, ",")), ""
    )
    # Link each alias to the row's minimum ID to connect them without generating all pairs.
    edges = materialize(
        features.withColumn("names", aliases)
        .withColumn("least", F.array_min("names"))
        .withColumn("alias", F.explode_outer("names"))
        .dropna(subset="alias")
        .groupBy("alias", "least")
        .agg(F.bool_or(F.col("alias").eqNullSafe(F.col("id"))).alias("reported"))
    )
    groups = connected_components(edges.select("alias", "least")).toDF(
        "alias", "group_id"
    )
    group_sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    reported_flags = edges.groupBy("alias").agg(F.bool_or("reported").alias("reported"))
    return lookup_join(
        groups.join(reported_flags, "alias"), group_sizes, "group_id"
    ).select("alias", "group_id", "group_size", "reported")


def find_active_zones(
    features: DataFrame, cell_degrees: float = 0.25, min_events: int = 3
) -> DataFrame:
    """Assign each grid cell with at least ``min_events`` events to a zone of adjacent active cells."""
    cell_x, cell_y = F.col("cell_x"), F.col("cell_y")

    def cell_id(dx: int = 0, dy: int = 0) -> Column:
        row_start = (cell_y + dy).cast("bigint") * int(360 / cell_degrees)
        return row_start + wrap_cell_x(cell_x + dx, cell_degrees)

    cells = materialize(
        get_geolocated_events(features)
        .withColumns(grid_cell(cell_degrees))
        .groupBy(cell_x, cell_y)
        .agg(F.count("*").alias("events"))
        .filter(F.col("events") >= min_events)
        .withColumn("node", cell_id())
    )
    neighbours = F.explode(
        F.array(*(cell_id(*offset) for offset in FORWARD_NEIGHBOUR_OFFSETS))
    )
    edges = cells.select(F.col("node").alias("origin"), neighbours.alias("node"))
    clustered_cells = cells.join(
        connected_components(edges.join(cells, "node", "left_semi")), "node"
    )
    zones = clustered_cells.groupBy("component").agg(
        F.min_by(cell_x, "node").alias("zone_x"),
        F.min_by(cell_y, "node").alias("zone_y"),
        F.count("*").alias("zone_cells"),
        F.sum("events").alias("zone_events"),
    )
    return lookup_join(clustered_cells, zones, "component").drop("node", "component")


def cross_network_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate reports of the same earthquake from different networks."""
    return find_duplicate_reports(read_input(spark, data_dir, "quake_features"))


def link_event_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IDs that refer to the same earthquake, following the feed's links transitively."""
    return resolve_alias_groups(read_input(spark, data_dir, "quake_features"))


def seismic_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify seismic zones as connected components of active grid cells."""
    return find_active_zones(read_input(spark, data_dir, "quake_features"))
