"""Aftershock analysis: counts, declustering and family trees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.functions.times import DAY_MS, from_epoch_ms
from stratalake.operators.graphs import find_forest_roots
from stratalake.operators.joins import lookup_join
from stratalake.operators.proximity import (
    SpaceTimeGrid,
    count_followers,
    index_events,
    find_strongest_trigger,
)
from stratalake.plans.quakes.events import PLAUSIBLE_MAGNITUDES, get_geolocated_events
from stratalake.runtime import materialize
from stratalake.sources.inputs import read_input


def _get_indexed_events(features: DataFrame) -> DataFrame:
    return index_events(
        get_geolocated_events(features, "time_ms", "magnitude").dropna(subset="time_ms")
    )


def _select_mainshocks(
    events: DataFrame, min_magnitude: float, radius_km: Column, days: Column
) -> DataFrame:
    mainshocks = events.filter(F.col("magnitude") >= min_magnitude)
    return mainshocks.withColumns(
        {"reach_km": radius_km, "reach_ms": days * float(DAY_MS)}
    )


def count_aftershocks(
    features: DataFrame,
    min_magnitude: float = 6,
    radius_km: float = 100,
    days: float = 7,
) -> DataFrame:
    """Return each mainshock's aftershock count, largest aftershock and time to first aftershock."""
    events = _get_indexed_events(features)
    mainshocks = _select_mainshocks(
        events, min_magnitude, F.lit(radius_km), F.lit(days)
    )
    aftershock_stats = count_followers(
        events, mainshocks, SpaceTimeGrid(2 * radius_km, days * DAY_MS)
    )
    return mainshocks.join(
        aftershock_stats, F.col("key") == F.col("shock_key"), "left"
    ).select(
        "event_id",
        "magnitude",
        F.coalesce("followers", F.lit(0)).alias("aftershocks"),
        F.col("max_magnitude").alias("max_aftershock"),
        (F.col("first_ms") - F.col("time_ms")).alias("first_after_ms"),
    )


def decluster(features: DataFrame, min_magnitude: float = 5) -> DataFrame:
    """Flag events in the space-time window of an earlier, stronger mainshock as ``dependent``.

    The windows are those of Gardner and Knopoff (1974): 40 km and five months at magnitude 5.
    """
    magnitude = F.col("magnitude")
    events = _get_indexed_events(features).filter(
        magnitude.between(*PLAUSIBLE_MAGNITUDES)
    )
    radius_km = F.pow(10.0, 0.1238 * magnitude + 0.983)
    days = F.pow(10.0, 0.5409 * magnitude - 0.547)
    mainshocks = _select_mainshocks(events, min_magnitude, radius_km, days)
    triggers = find_strongest_trigger(
        events, mainshocks, SpaceTimeGrid(80, 365 * DAY_MS), stronger_only=True
    )
    return events.join(triggers, "key", "left").select(
        "event_id",
        "magnitude",
        from_epoch_ms("time_ms").alias("time"),
        F.col("shock_key").isNotNull().alias("dependent"),
    )


def build_aftershock_trees(
    features: DataFrame,
    min_magnitude: float = 5,
    radius_km: float = 50,
    days: float = 3,
) -> DataFrame:
    """Return each event's parent, root, generation and family size.

    The parent is the strongest earlier mainshock within ``radius_km`` and ``days``.
    """
    events = _get_indexed_events(features)
    mainshocks = _select_mainshocks(
        events, min_magnitude, F.lit(radius_km), F.lit(days)
    )
    triggers = find_strongest_trigger(
        events, mainshocks, SpaceTimeGrid(2 * radius_km, days * DAY_MS)
    )
    mainshock_ids = mainshocks.select(
        F.col("key").alias("shock_key"), F.col("event_id").alias("parent_id")
    )
    parents = lookup_join(
        events.join(triggers, "key", "left"), mainshock_ids, "shock_key"
    )
    lineage = materialize(find_forest_roots(parents.select("event_id", "parent_id")))
    family_sizes = lineage.groupBy("root").count()
    return lookup_join(lineage, family_sizes, "root").toDF(
        "event_id", "parent_id", "root_id", "generation", "family_size"
    )


def aftershock_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count aftershocks within 100 km and one week of each mainshock of magnitude 6 or more."""
    return count_aftershocks(read_input(spark, data_dir, "quake_features"))


def decluster_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate independent events from aftershocks using windows that scale with magnitude."""
    return decluster(read_input(spark, data_dir, "quake_features"))


def aftershock_family_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each event through its triggering shocks to the root of its aftershock sequence."""
    return build_aftershock_trees(read_input(spark, data_dir, "quake_features"))
