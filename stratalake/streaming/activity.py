"""Event counts over sliding event-time windows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.operators.runs import distinct_values
from stratalake.runtime import materialize
from stratalake.sources.lake import Lake
from stratalake.sources.versioned import VersionedTable
from stratalake.streaming.features import get_first_reports, replay_features
from stratalake.streaming.replay import DELIVERIES, Writers
from stratalake.streaming.state import for_each_batch

STRONG_MAGNITUDE = 5
WINDOW_COUNT_COLUMNS = {
    "window_start": "date",
    "window_end": "date",
    "alert": "string",
    "events": "bigint",
    "strong_events": "bigint",
    "max_magnitude": "double",
}


def get_window_counts_table(lake: Lake) -> VersionedTable:
    """Return the table of event counts per window and alert, partitioned by window start month."""
    return lake.versioned(
        "gold/sliding_activity", {**WINDOW_COUNT_COLUMNS, "month": "date"}, "month"
    )


def count_batch(lake: Lake, events: DataFrame, batch_id: int, days: int = 30) -> None:
    """Merge new events into the counts, pre-aggregating by day before exploding into windows."""
    table = get_window_counts_table(lake)
    group_keys = ["window_start", "window_end", "month", "alert"]
    window_starts = F.sequence(F.date_sub("dt", days - 1), F.col("dt"))
    new_counts = materialize(
        events.groupBy("dt", "alert")
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("magnitude") >= STRONG_MAGNITUDE).alias("strong_events"),
            F.max("magnitude").alias("max_magnitude"),
        )
        .withColumn("window_start", F.explode(window_starts))
        .withColumn("window_end", F.date_add("window_start", days))
        .withColumn("month", F.trunc("window_start", "month"))
        .drop("dt")
    )
    if table.has_batch(batch_id):
        return
    existing_counts = table.read_partitions(distinct_values(new_counts, "month"))
    totals = (
        existing_counts.unionByName(new_counts)
        .groupBy(*group_keys)
        .agg(
            F.sum("events").alias("events"),
            F.sum("strong_events").alias("strong_events"),
            F.max("max_magnitude").alias("max_magnitude"),
        )
    )
    table.commit(totals, batch_id=batch_id)


def sliding_activity_job(lake: Lake, features: DataFrame, days: int = 30) -> Writers:
    """Count each event's first report in sliding ``days``-day windows aligned to midnight."""
    events = get_first_reports(features, ["dt"], ["alert", "magnitude"])
    return {
        "sliding_activity": for_each_batch(
            events, partial(count_batch, lake, days=days)
        )
    }


def stream_sliding_activity(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Count streaming events by alert level in 30-day windows that slide by one day."""
    lake = replay_features(spark, data_dir, sliding_activity_job, deliveries)
    return get_window_counts_table(lake).read().drop("month")
