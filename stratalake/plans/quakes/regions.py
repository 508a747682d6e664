"""Seismicity by region. Regions can be skewed, so a region's events are never sorted in one task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratalake.functions.text import region_of
from stratalake.functions.times import from_epoch_ms
from stratalake.operators.dedupe import top_n_per_group
from stratalake.operators.ordered import scan_groups
from stratalake.plans.quakes.events import PLAUSIBLE_MAGNITUDES, current_events
from stratalake.sources.inputs import read_input

# A surge day has at least SURGE_MIN_EVENTS events and exceeds SURGE_FACTOR times the daily mean
# of the preceding BASELINE_DAYS days.
SURGE_MIN_EVENTS = 5
SURGE_FACTOR = 3
BASELINE_DAYS = 30

# The catalog's assumed magnitude of completeness and magnitude bin width.
COMPLETENESS_MAGNITUDE = 5.0
MAGNITUDE_STEP = 0.1
B_VALUE_MIN_EVENTS = 10


def compute_activity_trend(features: DataFrame) -> DataFrame:
    """Compute daily and prior 30-day event counts per region, and flag surges."""
    daily_stats = (
        current_events(features, "region", "dt", "magnitude")
        .dropna(subset=["region", "dt"])
        .groupBy("region", "dt")
        .agg(F.count("*").alias("events"), F.max("magnitude").alias("max_magnitude"))
    )
    baseline_window = (
        Window.partitionBy("region")
        .orderBy(F.unix_date("dt"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    event_count = F.col("events")
    prior_count = F.col("prior_events")
    is_surge = (event_count >= SURGE_MIN_EVENTS) & (
        event_count * BASELINE_DAYS > prior_count * SURGE_FACTOR
    )
    return daily_stats.withColumn(
        "prior_events", F.coalesce(F.sum(event_count).over(baseline_window), F.lit(0))
    ).withColumn("surge", is_surge)


def get_strongest_events(features: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` strongest events per region and month, breaking ties by earliest time."""
    events = (
        current_events(features, "magnitude", "time", "place")
        .dropna()
        .withColumn("region", region_of(F.col("place")))
        .withColumn("month", F.trunc(F.col("time").cast("date"), "month"))
    )
    order = [F.desc("magnitude"), "time", "event_id"]
    return top_n_per_group(
        events, ["region", "month"], order, top_n, "standing"
    ).select("region", "month", "standing", "event_id", "magnitude", "time", "place")


def compute_magnitude_frequency(features: DataFrame) -> DataFrame:
    """Compute each region's Gutenberg-Richter curve in 0.5-magnitude bins and its slope ``b_value``.

    The slope is Aki's maximum-likelihood estimate with Utsu's correction for binned magnitudes.
    """
    magnitude = F.col("magnitude")
    magnitude_bins = (
        current_events(features, "region", "magnitude")
        .filter(F.col("region").isNotNull() & (magnitude >= COMPLETENESS_MAGNITUDE))
        .groupBy("region", (magnitude - magnitude % 0.5).alias("band"))
        .agg(F.count("*").alias("events"), F.sum(magnitude).alias("magnitude_sum"))
    )
    cumulative_window = Window.partitionBy("region").orderBy(F.desc("band"))
    region_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_events = F.sum("events").over(region_window)
    min_magnitude = COMPLETENESS_MAGNITUDE - MAGNITUDE_STEP / 2
    b_value = math.log10(math.e) / (
        F.sum("magnitude_sum").over(region_window) / total_events - min_magnitude
    )
    return magnitude_bins.select(
        "region",
        "band",
        "events",
        F.sum("events").over(cumulative_window).alias("events_at_or_above"),
        F.when(total_events >= B_VALUE_MIN_EVENTS, b_value).alias("b_value"),
    )


def compute_energy_release(features: DataFrame) -> DataFrame:
    """Return each event with its inter-event time and the cumulative energy released in its region.

    Energy follows the Gutenberg-Richter relation, log10(joules) = 1.5 magnitude + 4.8.
    """
    events = (
        current_events(features, "region", "time_ms", "magnitude")
        .dropna()
        .filter(F.col("magnitude").between(*PLAUSIBLE_MAGNITUDES))
        .withColumn("energy_joules", F.pow(10.0, 1.5 * F.col("magnitude") + 4.8))
    )
    running_totals = scan_groups(
        events.drop("magnitude"),
        ["region"],
        ["time_ms", "event_id"],
        running={"cumulative_joules": F.col("energy_joules")},
        previous={"previous_ms": F.col("time_ms")},
    )
    return running_totals.select(
        "event_id",
        "region",
        from_epoch_ms("time_ms").alias("time"),
        (F.col("time_ms") - F.col("previous_ms")).alias("quiet_ms"),
        "energy_joules",
        "cumulative_joules",
    )


def regional_activity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each region's daily event count against its previous 30 days, and flag surges."""
    return compute_activity_trend(read_input(spark, data_dir, "quake_features"))


def strongest_events_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three strongest events per region and month."""
    return get_strongest_events(read_input(spark, data_dir, "quake_features"))


def magnitude_frequency_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's magnitude-frequency curve and b-value for magnitude 5 and above."""
    return compute_magnitude_frequency(read_input(spark, data_dir, "quake_features"))


def cumulative_energy_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inter-event times and cumulative energy release per region."""
    return compute_energy_release(read_input(spark, data_dir, "quake_features"))
