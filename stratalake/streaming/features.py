"""Shared helpers for jobs that consume the event feature stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratalake.plans.quakes.events import ARRIVAL_ORDER, add_typed_columns
from stratalake.sources.inputs import read_input
from stratalake.sources.lake import Lake
from stratalake.streaming.replay import Job, Replay
from stratalake.streaming.state import deduplicate_stream


def get_first_reports(
    features: DataFrame, required: list[str], optional: list[str]
) -> DataFrame:
    """Deduplicate by event ID, keeping the first row whose ``required`` columns are non-null.

    No watermark is used because events can arrive days late and must still be counted.
    """
    df = add_typed_columns(features).select(
        "event_id", *ARRIVAL_ORDER, *required, *optional
    )
    return deduplicate_stream(
        df.dropna(subset=["event_id", *required]), ["event_id"], ARRIVAL_ORDER
    )


def replay_features(
    spark: SparkSession, data_dir: str, job: Job, deliveries: int
) -> Lake:
    """Replay all event features through ``job`` in arrival order and return the scratch lake."""
    lake = Lake.scratch(spark)
    features = read_input(spark, data_dir, "quake_features")
    Replay(lake, "features", features, ARRIVAL_ORDER, deliveries).feed(job)
    return lake
