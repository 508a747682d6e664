"""Streaming loads for the event tables: the star schema, the trailing mart and the version log."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.functions.documents import EVENT_DATASET
from stratalake.functions.numbers import nan_to_null
from stratalake.functions.times import TrailingWindow
from stratalake.operators.joins import lookup_join
from stratalake.operators.runs import last_load_per_partition
from stratalake.plans.ingest.landing import create_bronze_lake
from stratalake.plans.quakes import star
from stratalake.plans.quakes.events import (
    ARRIVAL_ORDER,
    current_events,
    add_typed_columns,
)
from stratalake.runtime import materialize, run_concurrently
from stratalake.sources import records
from stratalake.sources.lake import Lake
from stratalake.sources.merges import upsert
from stratalake.sources.schemas import QUAKE_MART_SCHEMA, LINEAGE_FIELDS
from stratalake.sources.tables import Table
from stratalake.sources.versioned import VersionedTable
from stratalake.streaming.features import replay_features
from stratalake.streaming.replay import DELIVERIES, Replay, Writers
from stratalake.streaming.state import append_batch, deduplicate_stream, for_each_batch

LIVE_EVENT_COLUMNS = {"event_id": "string", **QUAKE_MART_SCHEMA, "dt": "date"}
EVENT_VERSION_COLUMNS = {
    "feature_seq": "bigint",
    "event_id": "string",
    "updated": "timestamp_ntz",
    "run_date": "date",
    "time": "timestamp_ntz",
    "magnitude": "double",
    "place": "string",
}


def load_document_batch(lake: Lake, documents: DataFrame, batch_id: int) -> None:
    """Load a batch of event documents into the star schema; partial snapshots are allowed.

    A newer run overwrites a daily partition, further pages of the same run are appended, and an
    older run is ignored. To avoid duplicates, a partition is rewritten instead of appended to only
    if it already has facts from this batch's documents, such as after a replay.
    """

    def quarantine_invalid(invalid_df: DataFrame) -> None:
        quarantine_df = invalid_df.withColumn("batch_id", F.lit(batch_id))
        lake.quarantine("streamed_documents", quarantine_df, "batch_id")

    features = records.parse_features(documents, quarantine_invalid)
    star.load_dimensions(lake, features, records.RECORD_ORDER)

    table = lake.fact_earthquake
    lineage_keys = list(LINEAGE_FIELDS)
    table.recover()
    events = add_typed_columns(features, nan_to_null).dropna(subset="dt")
    incoming_runs = dict(events.groupBy("dt").agg(F.max("run_date")).collect())
    batch_sources = features.select(
        *lineage_keys, F.lit(True).alias("is_own")
    ).distinct()
    existing_df = lookup_join(
        table.read_partitions(incoming_runs), batch_sources, lineage_keys
    )
    existing_runs = (
        existing_df.groupBy("dt").agg(F.max("run_date"), F.max("is_own")).collect()
    )

    append_dates = []
    rewrite_dates = []
    replace_dates = set(incoming_runs)
    for day, existing_run, has_batch_rows in existing_runs:
        if existing_run is not None and existing_run >= incoming_runs[day]:
            replace_dates.remove(day)
        if existing_run == incoming_runs[day]:
            (rewrite_dates if has_batch_rows else append_dates).append(day)

    latest_df = last_load_per_partition(events, "dt", "run_date")
    dt = F.col("dt")
    incoming_df = star.with_ids(latest_df, star.read_members(lake)).select(
        *table.columns
    )
    if replace_dates:
        table.replace_partitions(incoming_df.filter(dt.isin(replace_dates)))
    if append_dates:
        table.append(incoming_df.filter(dt.isin(append_dates)))
    if rewrite_dates:
        retained_df = existing_df.filter(F.col("is_own").isNull()).drop("is_own")
        table.rewrite_partitions(
            retained_df.unionByName(incoming_df).filter(dt.isin(rewrite_dates))
        )


def silver_job(lake: Lake, documents: DataFrame) -> Writers:
    """Load a stream of bronze event documents into the same silver tables as the batch job."""
    return {
        "quake_silver": for_each_batch(documents, partial(load_document_batch, lake))
    }


def get_latest_versions_table(lake: Lake) -> VersionedTable:
    """Return the table of each event's latest version, regardless of time, partitioned by day."""
    return lake.versioned("silver/newest_events", LIVE_EVENT_COLUMNS, "dt")


def get_live_quake_mart(lake: Lake) -> VersionedTable:
    """Return the trailing-window mart with one row per event, partitioned by day."""
    return lake.versioned("gold/dm_earthquake_live", LIVE_EVENT_COLUMNS, "dt")


def live_mart_job(lake: Lake, features: DataFrame, window: TrailingWindow) -> Writers:
    """Maintain each event's latest version in the mart while its event time is in the window.

    State also covers events outside the window, so a stale version cannot reinsert one. To move
    the window, restart the job with the new one; the mart is rebuilt for it on startup.
    """
    in_window = window.contains(F.col("time"))
    mart = get_live_quake_mart(lake)
    latest = get_latest_versions_table(lake)
    if latest.version().number:
        window_df = latest.read_partitions(window.dates).filter(in_window)
        mart.commit(window_df, replacing=mart.version().folders)

    def upsert_batch(updates: DataFrame, _: int) -> None:
        upsert_into = partial(upsert, changed=materialize(updates), key=["event_id"])
        run_concurrently(
            lake.spark,
            [partial(upsert_into, latest), partial(upsert_into, mart, keep=in_window)],
        )

    return {
        "quake_mart": for_each_batch(
            current_events(features, *QUAKE_MART_SCHEMA, "dt"), upsert_batch
        )
    }


def get_version_log_table(lake: Lake) -> Table:
    """Return the version log table, with one row per event version."""
    return lake.table(
        "silver/event_versions",
        {**EVENT_VERSION_COLUMNS, "batch_id": "bigint"},
        "batch_id",
    )


def version_log_job(lake: Lake, features: DataFrame) -> Writers:
    """Deduplicate on event ID and update time, appending each version's first row to the log."""
    df = (
        add_typed_columns(features)
        .filter(F.col("event_id").isNotNull())
        .select(*EVENT_VERSION_COLUMNS)
    )
    versions = deduplicate_stream(df, ["event_id", "updated"], ARRIVAL_ORDER)
    return {
        "event_versions": for_each_batch(
            versions, partial(append_batch, get_version_log_table(lake))
        )
    }


def stream_quake_files_to_silver(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Load event documents into dimensions and daily facts as they arrive, like the batch job."""
    lake = create_bronze_lake(spark, data_dir, EVENT_DATASET)
    documents = lake.documents.read()
    Replay(lake, "documents", documents, list(LINEAGE_FIELDS), deliveries, "json").feed(
        silver_job
    )
    places = lake.dim_place.read().select("place_id", "place")
    return lookup_join(lake.fact_earthquake.read(), places, "place_id").select(
        "dt", "run_date", "time", "magnitude", "place_id", "place"
    )


def stream_trailing_quake_mart(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = DELIVERIES,
    as_of: datetime = datetime(2024, 2, 10, 12),
) -> DataFrame:
    """Update the dashboard's trailing 30-day mart from a stream of event versions."""
    job = partial(live_mart_job, window=TrailingWindow(as_of))
    return (
        get_live_quake_mart(replay_features(spark, data_dir, job, deliveries))
        .read()
        .drop("dt")
    )


def stream_distinct_event_versions(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Emit each event version exactly once, dropping duplicates from overlapping snapshots."""
    lake = replay_features(spark, data_dir, version_log_job, deliveries)
    return get_version_log_table(lake).read().drop("batch_id")
