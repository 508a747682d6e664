"""Detect swarms (bursts of events in one region) with gap-based sessionization."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.functions.times import HOUR_MS, day_of, from_epoch_ms
from stratalake.operators.runs import distinct_values
from stratalake.operators.sessions import sessionize
from stratalake.runtime import materialize
from stratalake.sources.lake import Lake
from stratalake.sources.versioned import VersionedTable
from stratalake.streaming.features import get_first_reports, replay_features
from stratalake.streaming.replay import DELIVERIES, Writers
from stratalake.streaming.state import for_each_batch

SWARM_MIN_EVENTS = 3
SESSION_COLUMNS = {
    "region": "string",
    "started_ms": "bigint",
    "ended_ms": "bigint",
    "events": "bigint",
    "max_magnitude": "double",
}


def get_sessions_table(lake: Lake) -> VersionedTable:
    """Return the table of all sessions, including single-event ones, partitioned by end month."""
    return lake.versioned(
        "silver/region_sessions", {**SESSION_COLUMNS, "month": "date"}, "month"
    )


def merge_session_batch(
    lake: Lake, events: DataFrame, batch_id: int, max_pause_ms: int
) -> None:
    """Merge new events into the stored sessions, rewriting only the affected month partitions."""
    table = get_sessions_table(lake)
    events = materialize(events)
    batch_months = distinct_values(
        events.select(_truncate_to_month("time_ms")), "month"
    )
    if not batch_months or table.has_batch(batch_id):
        return

    def to_bucket(time_ms: Column) -> Column:
        return F.floor(time_ms / max_pause_ms)

    min_month = (
        batch_months[0] - timedelta(days=1, milliseconds=max_pause_ms)
    ).replace(day=1)
    candidates_df = table.read_partitions(
        key for key in table.version().folders if key >= str(min_month)
    )
    # An event can only extend a same-region session that covers or adjoins its time bucket.
    session_buckets = F.sequence(
        to_bucket(F.col("started_ms")) - 1, to_bucket(F.col("ended_ms")) + 1
    )
    event_buckets_df = events.select(
        "region", to_bucket(F.col("time_ms")).alias("slot")
    ).distinct()
    affected_df = candidates_df.withColumn("slot", F.explode(session_buckets)).join(
        event_buckets_df, ["region", "slot"], "semi"
    )
    months = {*batch_months, *distinct_values(affected_df, "month")}
    new_sessions_df = events.select(
        "region", "time_ms", "time_ms", F.lit(1), "magnitude"
    ).toDF(*SESSION_COLUMNS)
    merged_df = sessionize(
        table.read_partitions(months).drop("month").unionByName(new_sessions_df),
        "region",
        max_pause_ms,
        F.sum("events").alias("events"),
        F.max("max_magnitude").alias("max_magnitude"),
    )
    table.commit(
        merged_df.select("*", _truncate_to_month("ended_ms")),
        replacing=months,
        batch_id=batch_id,
    )


def _truncate_to_month(time_ms_col: str) -> Column:
    return F.trunc(day_of(F.col(time_ms_col)), "month").alias("month")


def session_job(
    lake: Lake, features: DataFrame, max_pause_ms: int = 6 * HOUR_MS
) -> Writers:
    """Sessionize events by region; a late event may merge two existing sessions."""
    events_df = get_first_reports(features, ["region", "time_ms"], ["magnitude"])
    sink = partial(merge_session_batch, lake, max_pause_ms=max_pause_ms)
    return {"region_sessions": for_each_batch(events_df, sink)}


def stream_swarm_sessions(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Detect swarms in the event stream: per-region sessions with three or more events."""
    sessions_df = get_sessions_table(
        replay_features(spark, data_dir, session_job, deliveries)
    ).read()
    return sessions_df.filter(F.col("events") >= SWARM_MIN_EVENTS).select(
        "region",
        from_epoch_ms("started_ms").alias("started"),
        from_epoch_ms("ended_ms").alias("ended"),
        "events",
        "max_magnitude",
    )
