"""Dashboard data mart: denormalized earthquake events over a trailing window."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.functions.times import TrailingWindow
from stratalake.plans.quakes.star import read_members, with_labels
from stratalake.sources.lake import QUAKE_DIMENSIONS, Lake
from stratalake.sources.schemas import QUAKE_MART_SCHEMA
from stratalake.sources.tables import Table, require_rows
from stratalake.sources.versioned import VersionedTable

MART_NAME = "dm_earthquake"


def _build_mart_rows(lake: Lake, facts: DataFrame, window: TrailingWindow) -> DataFrame:
    return with_labels(facts.filter(window.contains(F.col("time"))), read_members(lake))


def build_mart(
    lake: Lake, window: TrailingWindow, ignore_corrupt_files: bool = False
) -> DataFrame:
    """Build the mart from only the window's date partitions, raising if they contain no facts."""
    facts = require_rows(
        lake.fact_earthquake.read_partitions(window.dates, ignore_corrupt_files),
        f"There are no event facts from {window.dates[0]} to {window.dates[-1]}",
    )
    return _build_mart_rows(lake, facts, window).select(*QUAKE_MART_SCHEMA)


def publish_mart(
    lake: Lake, window: TrailingWindow, ignore_corrupt_files: bool = False
) -> Table:
    """Overwrite ``dm_earthquake`` with the output of ``build_mart``."""
    return lake.publish(MART_NAME, build_mart(lake, window, ignore_corrupt_files))


def published_mart_table(lake: Lake) -> Table:
    """Return the latest published ``dm_earthquake`` table, which is empty until first published."""
    return lake.table(f"gold/{MART_NAME}", QUAKE_MART_SCHEMA)


def daily_mart_table(lake: Lake) -> VersionedTable:
    """Return the date-partitioned mart table, whose window can be moved without a full rebuild."""
    return lake.versioned(
        "gold/dm_earthquake_daily", {**QUAKE_MART_SCHEMA, "dt": "date"}, "dt"
    )


def publish_daily_mart(lake: Lake, window: TrailingWindow) -> None:
    """Fully rebuild the daily mart. Required after reloading any facts within its window."""
    mart = daily_mart_table(lake)
    facts = lake.fact_earthquake.read_partitions(window.dates)
    mart.commit(_build_mart_rows(lake, facts, window), replacing=mart.version().folders)


def slide_daily_mart(
    lake: Lake, old_window: TrailingWindow, new_window: TrailingWindow
) -> None:
    """Incrementally move the daily mart to a new window in a single commit.

    Drops expired partitions, adds new ones and rewrites the partial days at the boundaries.
    Partitions fully covered by both windows are not rewritten.
    """
    unchanged_dates = set(old_window.dates[1:-1]) & set(new_window.dates[1:-1])
    facts = lake.fact_earthquake.read_partitions(
        set(new_window.dates) - unchanged_dates
    )
    daily_mart_table(lake).commit(
        _build_mart_rows(lake, facts, new_window),
        replacing=set(old_window.dates) - unchanged_dates,
    )


def publish_quake_mart(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2023, 8, 15, 12),
    days: int = 30,
) -> DataFrame:
    """Publish the last ``days`` days of stored events, with their labels, as the dashboard mart."""
    lake = Lake.scratch(spark).restore(data_dir, *QUAKE_DIMENSIONS, "fact_earthquake")
    return publish_mart(lake, TrailingWindow(as_of, days)).read()


def slide_quake_mart_window(
    spark: SparkSession,
    data_dir: str,
    old_as_of: datetime = datetime(2023, 8, 8, 12),
    new_as_of: datetime = datetime(2023, 8, 15, 12),
) -> DataFrame:
    """Advance the mart's window and return the facts tagged as 'left', 'kept' or 'entered'."""
    lake = Lake.scratch(spark).restore(data_dir, *QUAKE_DIMENSIONS, "fact_earthquake")
    old_window = TrailingWindow(old_as_of)
    new_window = TrailingWindow(new_as_of)
    publish_daily_mart(lake, old_window)
    old_mart = daily_mart_table(lake).read()
    slide_daily_mart(lake, old_window, new_window)
    new_mart = daily_mart_table(lake).read()

    time = F.col("time")
    expired_rows = old_mart.filter(~new_window.contains(time)).withColumn(
        "change", F.lit("left")
    )
    current_rows = new_mart.withColumn(
        "change", F.when(old_window.contains(time), "kept").otherwise("entered")
    )
    return expired_rows.unionByName(current_rows).select(
        "change", "time", "magnitude", "place", "alert", "type"
    )
