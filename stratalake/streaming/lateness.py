"""Classify first reports as late or timely so that closed daily partitions can be backfilled."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratalake.functions.times import DAY_MS, day_of, from_epoch_ms
from stratalake.plans.quakes.events import ARRIVAL_ORDER, add_typed_columns
from stratalake.runtime import materialize, run_concurrently
from stratalake.sources.lake import Lake
from stratalake.sources.tables import Table
from stratalake.streaming.features import replay_features
from stratalake.streaming.replay import DELIVERIES, Writers
from stratalake.streaming.state import append_batch, for_each_batch, track_first_rows

FIRST_REPORT_COLUMNS = {
    "event_id": "string",
    "run_date": "date",
    "time": "timestamp_ntz",
    "dt": "date",
    "late_by_ms": "bigint",
}


def get_first_reports_table(lake: Lake, timeliness: str) -> Table:
    """Return the table of either 'late' or 'timely' first reports of events."""
    columns = {**FIRST_REPORT_COLUMNS, "batch_id": "bigint"}
    return lake.table(f"silver/{timeliness}_events", columns, "batch_id")


def route_batch(lake: Lake, tracked: DataFrame, batch_id: int, grace_ms: int) -> None:
    """Record each run's maximum event time, then route first reports as late or timely."""
    tracked = materialize(tracked)
    progress_columns = {"clock_of": "date", "newest_ms": "bigint", "batch_id": "bigint"}
    progress_table = lake.table("progress/run_clocks", progress_columns, "batch_id")
    append_batch(
        progress_table, tracked.filter(F.col("clock_of").isNotNull()), batch_id
    )

    # There is only one row per run date, so the unpartitioned window and the broadcast stay small.
    earlier_runs = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    high_water_marks = (
        progress_table.read()
        .groupBy(F.col("clock_of").alias("run_date"))
        .agg(F.max("newest_ms").alias("newest_ms"))
        .select("run_date", F.max("newest_ms").over(earlier_runs).alias("mark_ms"))
    )
    reports = (
        tracked.filter(F.col("is_new") & F.col("event_id").isNotNull())
        .join(F.broadcast(high_water_marks), "run_date")
        .withColumn("late_by_ms", F.col("mark_ms") - F.col("time_ms"))
        .withColumns({"time": from_epoch_ms("time_ms"), "dt": day_of(F.col("time_ms"))})
    )
    is_late = (F.col("late_by_ms") > grace_ms).eqNullSafe(True)
    routes = {"late": reports.filter(is_late), "timely": reports.filter(~is_late)}
    run_concurrently(
        lake.spark,
        (
            partial(append_batch, get_first_reports_table(lake, name), df, batch_id)
            for name, df in routes.items()
        ),
    )


def lateness_job(lake: Lake, features: DataFrame, grace_ms: int = DAY_MS) -> Writers:
    """Route first reports more than ``grace_ms`` behind the high-water mark to the late table.

    The mark is the maximum event time of earlier runs. Unlike a Spark watermark, it advances per
    run rather than per micro-batch. Each row therefore updates two state entries: its event's
    first report and its run's maximum event time.
    """
    state_keys = F.stack(F.lit(2), "event_id", F.lit(None), F.lit(None), "run_date")
    df = (
        add_typed_columns(features)
        .filter(F.col("time_ms").isNotNull())
        .select(*ARRIVAL_ORDER, "time_ms", state_keys.alias("event_id", "clock_of"))
    )
    max_event_time = F.max("time_ms").alias("newest_ms")
    tracked = track_first_rows(
        df, ["event_id", "clock_of"], ARRIVAL_ORDER, max_event_time
    )
    return {
        "late_events": for_each_batch(
            tracked, partial(route_batch, lake, grace_ms=grace_ms)
        )
    }


def stream_late_events(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Identify late-arriving events so that their daily partitions can be backfilled."""
    lake = replay_features(spark, data_dir, lateness_job, deliveries)
    return get_first_reports_table(lake, "late").read().drop("batch_id")
