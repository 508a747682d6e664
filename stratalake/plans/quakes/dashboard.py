"""Dashboard tables: summaries, pie charts, drill-down totals and maps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.functions.geo import grid_cell
from stratalake.functions.numbers import finite
from stratalake.functions.text import region_of
from stratalake.operators.dedupe import top_n_per_group
from stratalake.operators.joins import lookup_join
from stratalake.operators.ordered import exact_median, rank_values
from stratalake.plans.quakes.events import (
    UNKNOWN,
    current_events,
    get_geolocated_events,
)
from stratalake.runtime import materialize
from stratalake.sources.inputs import read_input
from stratalake.sources.lake import Lake

ZOOM_LEVELS = (4.0, 1.0, 0.25)


def summarize_regions(facts: DataFrame, places: DataFrame) -> DataFrame:
    """Return the event count and the mean and maximum magnitude per country.

    Unknown places are grouped under a null country. Facts are pre-aggregated to one row per place,
    so frequent places do not skew the join.
    """
    magnitude = finite(F.col("magnitude"))
    place_totals = facts.groupBy("place_id").agg(
        F.count("*").alias("events"),
        F.count(magnitude).alias("measured"),
        F.sum(magnitude).alias("magnitude_sum"),
        F.max(magnitude).alias("max_magnitude"),
    )
    return (
        place_totals.join(places.select("place_id", "country"), "place_id", "left")
        .groupBy("country")
        .agg(
            F.sum("events").alias("events"),
            F.try_divide(F.sum("magnitude_sum"), F.sum("measured")).alias(
                "mean_magnitude"
            ),
            F.max("max_magnitude").alias("max_magnitude"),
        )
    )


def compute_category_shares(
    facts: DataFrame, alerts: DataFrame, types: DataFrame
) -> DataFrame:
    """Compute counts and shares by alert, type and magnitude band in one pass over the facts."""
    magnitude = finite(F.col("magnitude"))
    band = (
        F.when(magnitude < 5, "<5")
        .when(magnitude < 6, "5-6")
        .when(magnitude < 7, "6-7")
        .when(magnitude >= 7, "7+")
    )
    category_counts = materialize(
        facts.groupBy("alert_id", "type_id", band.alias("magnitude")).count()
    )
    total = category_counts.agg(F.sum("count")).scalar()
    return (
        category_counts.join(alerts.select("alert_id", "alert"), "alert_id", "left")
        .join(
            types.select("type_id", F.col("event_type").alias("type")),
            "type_id",
            "left",
        )
        .unpivot("count", ["alert", "type", "magnitude"], "chart", "category")
        .fillna(UNKNOWN, "category")
        .groupBy("chart", "category")
        .agg(F.sum("count").alias("events"))
        .withColumn("share", F.col("events") / total)
    )


def build_activity_cube(features: DataFrame) -> DataFrame:
    """Build a cube over region, month and alert; ``rolled_up`` is a bitmask of omitted dimensions.

    Each place belongs to one region, so distinct place counts are additive across regions. Month
    and alert are therefore rolled up per place first, and regions afterwards, on far fewer rows.
    """
    events = current_events(features, "dt", "place", "alert", "tsunami", "magnitude")
    place_totals = (
        events.dropna(subset="dt")
        .withColumn("month", F.trunc("dt", "month"))
        .groupingSets(
            [
                ["place", "month", "alert"],
                ["place", "month"],
                ["place", "alert"],
                ["place"],
            ],
            "place",
            "month",
            "alert",
        )
        .agg(
            F.grouping_id().alias("omitted"),
            F.count("*").alias("events"),
            F.count_if(F.col("tsunami") == 1).alias("tsunami_events"),
            F.count("magnitude").alias("measured"),
            F.sum("magnitude").alias("magnitude_sum"),
            F.max("magnitude").alias("max_magnitude"),
        )
    )
    group_cols = ["omitted", "month", "alert"]
    totals = (
        place_totals.withColumn("region", region_of(F.col("place")))
        .groupingSets([["region", *group_cols], group_cols], "region", *group_cols)
        .agg(
            (4 * F.grouping("region") + F.col("omitted"))
            .cast("int")
            .alias("rolled_up"),
            F.sum("events").alias("events"),
            F.sum("tsunami_events").alias("tsunami_events"),
            F.count("place").alias("places"),
            F.try_divide(F.sum("magnitude_sum"), F.sum("measured")).alias(
                "mean_magnitude"
            ),
            F.max("max_magnitude").alias("max_magnitude"),
        )
    )
    return totals.select("rolled_up", *totals.drop("rolled_up", "omitted").columns)


def build_heat_map(
    features: DataFrame, zoom_levels: Sequence[float] = ZOOM_LEVELS
) -> DataFrame:
    """Return the event count, maximum magnitude and exact median depth per zoom level and cell.

    ``zoom_levels`` are cell sizes in degrees.
    """
    cell_key = ["cell_degrees", "cell_x", "cell_y"]
    binned_events = (
        get_geolocated_events(features, "magnitude", "depth")
        .withColumn(
            "cell_degrees", F.explode(F.lit([float(size) for size in zoom_levels]))
        )
        .withColumns(grid_cell(F.col("cell_degrees")))
    )
    ranked_depths = rank_values(
        binned_events, cell_key, "depth", F.max("magnitude").alias("magnitude")
    )
    return ranked_depths.groupBy(*cell_key).agg(
        F.sum("ties").alias("events"),
        F.max("magnitude").alias("max_magnitude"),
        exact_median("depth").alias("median_depth"),
    )


def build_stratified_sample(
    features: DataFrame, size: int = 20, seed: int = 0, magnitude_threshold: float = 6.0
) -> DataFrame:
    """Keep all strong events and sample up to ``size`` other events per region.

    Sampled events are weighted by the inverse of their region's sampling fraction. They are
    selected by a seeded hash of their ID, so the sample does not depend on partitioning.
    """
    events = materialize(get_geolocated_events(features, "region", "magnitude"))
    is_strong = (F.col("magnitude") >= magnitude_threshold).eqNullSafe(True)
    candidates = events.filter(~is_strong)
    sample_hash = F.xxhash64(F.lit(seed), "event_id")
    sampled = top_n_per_group(
        candidates, ["region"], [sample_hash, "event_id"], size, "draw"
    )
    weights = candidates.groupBy("region").agg(
        (F.count("*") / F.least(F.count("*"), F.lit(size))).alias("weight")
    )
    return (
        lookup_join(sampled.drop("draw"), weights, "region")
        .unionByName(events.filter(is_strong).withColumn("weight", F.lit(1.0)))
        .select("event_id", "region", "magnitude", "longitude", "latitude", "weight")
    )


def regional_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the count and the mean and maximum magnitude of the stored events by country."""
    facts = read_input(spark, data_dir, "stored_quake_facts")
    summary = summarize_regions(facts, read_input(spark, data_dir, "stored_places"))
    return Lake.scratch(spark).publish("regional_summary", summary).read()


def dashboard_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pie chart counts and shares by alert level, event type and magnitude band."""
    input_names = ("stored_quake_facts", "stored_alerts", "stored_types")
    return compute_category_shares(
        *(read_input(spark, data_dir, name) for name in input_names)
    )


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute event totals for every combination of region, month and alert level."""
    return build_activity_cube(read_input(spark, data_dir, "quake_features"))


def epicentre_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin epicentres into grid cells at three zoom levels, for a world heat map."""
    return build_heat_map(read_input(spark, data_dir, "quake_features"))


def sample_events_for_map(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Downsample for plotting: all strong events plus a weighted per-region sample of the rest."""
    return build_stratified_sample(
        read_input(spark, data_dir, "quake_features"), size, seed
    )
