"""Data quality reports for the event feed, including data loss from daily partition overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratalake.functions.geo import has_valid_coordinates
from stratalake.functions.text import strip
from stratalake.functions.times import MINUTE_MS
from stratalake.operators.ordered import exact_percentile, rank_values
from stratalake.plans.quakes.events import (
    ALERT_LEVELS,
    VERSION_ORDER,
    add_typed_columns,
)
from stratalake.runtime import materialize
from stratalake.sources.inputs import read_input


def build_quality_report(features: DataFrame) -> DataFrame:
    """Return ``checked`` and ``failed`` row counts per snapshot and data quality rule."""
    has_place = strip(F.col("place")) != ""
    failure_counts = {
        "no_id": F.count_if(F.col("event_id").isNull()),
        "repeated_id": F.count("event_id") - F.count_distinct("event_id"),
        "no_time": F.count_if(F.col("time_ms").isNull()),
        "no_magnitude": F.count_if(F.col("magnitude").isNull()),
        "no_place": F.count_if(~has_place.eqNullSafe(True)),
        "bad_location": F.count_if(~has_valid_coordinates().eqNullSafe(True)),
        "no_depth": F.count_if(F.col("depth").isNull()),
        "odd_alert": F.count_if(~F.col("reported_alert").isin(*ALERT_LEVELS)),
    }
    return (
        add_typed_columns(features)
        .groupBy("run_date")
        .agg(
            F.count("*").alias("checked"),
            *(expr.alias(rule) for rule, expr in failure_counts.items()),
        )
        .unpivot(["run_date", "checked"], list(failure_counts), "rule", "failed")
        .select("run_date", "rule", "checked", "failed")
        .withColumn("failed_share", F.col("failed") / F.col("checked"))
    )


def count_overwrite_losses(features: DataFrame) -> DataFrame:
    """Return each date partition's latest snapshot and the number of events lost to overwrites.

    An event is lost if it remains in no partition after all overwrites.
    """
    timestamped_events = add_typed_columns(features).filter(
        F.col("time_ms").isNotNull()
    )
    daily_stats = materialize(
        timestamped_events.groupBy("dt", "run_date")
        .count()
        .groupBy("dt")
        .agg(
            F.max("run_date").alias("winning_run"),
            F.count("*").alias("snapshots"),
            F.max_by("count", "run_date").alias("kept_rows"),
        )
    )
    is_in_latest_run = F.col("last_run") == F.col("winning_run")
    event_counts = (
        timestamped_events.filter(F.col("event_id").isNotNull())
        .groupBy("event_id", "dt")
        .agg(F.max("run_date").alias("last_run"))
        # The broadcast table and each event's window partition stay small: at most one row per day.
        .join(F.broadcast(daily_stats), "dt")
        .withColumn(
            "survives", F.bool_or(is_in_latest_run).over(Window.partitionBy("event_id"))
        )
        .groupBy("dt")
        .agg(
            F.count("*").alias("events_seen"),
            F.count_if(~F.col("survives")).alias("events_lost"),
        )
    )
    return daily_stats.join(event_counts, "dt", "left").fillna(
        0, ["events_seen", "events_lost"]
    )


def compute_reporting_delays(features: DataFrame) -> DataFrame:
    """Compute exact reporting delay percentiles and magnitude revision statistics per network.

    The delay is the number of minutes between an event and its first version.
    """
    version = F.struct(*VERSION_ORDER)
    report = F.struct(
        "net", "magnitude", (F.col("updated_ms") - F.col("time_ms")).alias("delay_ms")
    )
    events = (
        add_typed_columns(features)
        .dropna(subset=["event_id", "time_ms", "updated_ms"])
        .groupBy("event_id")
        .agg(
            F.min_by(report, version).alias("first"),
            F.max_by("magnitude", version).alias("last"),
        )
        .select(
            "first.*", F.abs(F.col("last") - F.col("first.magnitude")).alias("revision")
        )
    )
    ranked_delays = rank_values(
        events,
        ["net"],
        "delay_ms",
        F.count("revision").alias("compared"),
        F.count_if(F.col("revision") > 0).alias("revised"),
        F.sum("revision").alias("revision_sum"),
    )
    return ranked_delays.groupBy("net").agg(
        F.sum("ties").alias("events"),
        (exact_percentile("delay_ms", 50) / MINUTE_MS).alias("median_delay"),
        (exact_percentile("delay_ms", 90) / MINUTE_MS).alias("p90_delay"),
        F.sum("revised").alias("revised_events"),
        F.try_divide(F.sum("revision_sum"), F.sum("compared")).alias(
            "mean_abs_revision"
        ),
    )


def feature_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each basic data quality rule, per event snapshot."""
    return build_quality_report(read_input(spark, data_dir, "quake_features"))


def day_overwrite_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events lost when a snapshot overwrites date partitions it only partially covers."""
    return count_overwrite_losses(read_input(spark, data_dir, "quake_features"))


def reporting_delay_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare networks by reporting delay and the size of their magnitude revisions."""
    return compute_reporting_delays(read_input(spark, data_dir, "quake_features"))
