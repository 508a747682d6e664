"""Approximate aggregations using mergeable sketches whose size does not grow with the feed."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.plans.quakes.events import add_typed_columns
from stratalake.sources.inputs import read_input
from stratalake.sources.lake import Lake

# HyperLogLog with 2^14 registers: 8 KB per sketch and a standard error of 0.8 %.
HLL_PRECISION = 14

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A frequent-items sketch with m counters overcounts by at most FREQUENT_ITEMS_ERROR / m of all rows.
FREQUENT_ITEMS_ERROR = 3.5
SKETCH_MERGE_GROUPS = 256


def daily_sketches(features: DataFrame) -> DataFrame:
    """Return one row per day with an exact feature count and HLL sketches of events and places."""

    def build_hll_sketch(column_name: str) -> Column:
        # Hash first, because the sketch would otherwise skip empty strings.
        hashed = F.when(F.col(column_name).isNotNull(), F.xxhash64(column_name))
        return F.hll_sketch_agg(hashed, HLL_PRECISION)

    timestamped_events = add_typed_columns(features).filter(
        F.col("time_ms").isNotNull()
    )
    return timestamped_events.groupBy("dt").agg(
        F.count("*").alias("features"),
        build_hll_sketch("event_id").alias("events"),
        build_hll_sketch("place").alias("places"),
    )


def estimate_trailing_distincts(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Compute trailing feature totals and approximate distinct counts from ``daily_sketches``.

    Each window covers one input date and the preceding ``days`` days.
    """
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days))))
        .groupBy(F.date_add("dt", F.col("age")).alias("dt"))
        .agg(
            F.min("age").alias("youngest"),
            F.sum("features").alias("features"),
            F.hll_sketch_estimate(F.hll_union_agg("events")).alias("approx_events"),
            F.hll_sketch_estimate(F.hll_union_agg("places")).alias("approx_places"),
        )
        .filter(F.col("youngest") == 0)
        .drop("youngest")
    )


def estimate_network_quantiles(features: DataFrame) -> DataFrame:
    """Compute approximate magnitude and depth percentiles per network."""
    estimates = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        add_typed_columns(features)
        .unpivot("net", ["magnitude", "depth"], "measure", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("net", "measure")
        .agg(F.count("*").alias("n"), estimates.alias("estimates"))
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def find_frequent_places(
    features: DataFrame, min_share: float = 0.0005, max_error: float = 0.0001
) -> DataFrame:
    """Find places with a relative frequency of at least ``min_share``, to within ``max_error``.

    The sketch never undercounts, so there are no false negatives. Partial sketches are merged in
    two stages so that no single task has to merge them all.
    """
    num_counters = math.ceil(FREQUENT_ITEMS_ERROR / max_error)
    share_threshold = min_share - max_error / 2
    top_k = math.ceil(1 / (min_share - max_error))
    merged_sketch = (
        features.select("properties.place")
        .filter(F.col("place").isNotNull())
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(SKETCH_MERGE_GROUPS)))
        .agg(
            F.expr(f"approx_top_k_accumulate(place, {num_counters})").alias("sketch"),
            F.count("*").alias("features"),
        )
        # Group by a constant, because approx_top_k_combine fails in a task with no input sketches.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("features").alias("total_features"),
        )
    )
    estimates = F.expr(f"approx_top_k_estimate(sketch, {top_k})")
    return merged_sketch.select(
        F.inline(estimates).alias("place", "approx_features"), "total_features"
    ).filter(F.col("approx_features") >= share_threshold * F.col("total_features"))


def approx_trailing_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate trailing 30-day distinct counts."""
    sketches = daily_sketches(read_input(spark, data_dir, "quake_features"))
    return estimate_trailing_distincts(
        Lake.scratch(spark).publish("daily_sketches", sketches).read()
    )


def approx_event_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate magnitude and depth percentiles per reporting network, for dashboard thresholds."""
    return estimate_network_quantiles(read_input(spark, data_dir, "quake_features"))


def approx_frequent_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent places in the feed, with memory use independent of cardinality."""
    return find_frequent_places(read_input(spark, data_dir, "quake_features"))
