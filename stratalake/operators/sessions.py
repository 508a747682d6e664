"""Gap-based sessionization of time intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sessionize(
    intervals: DataFrame, key: str, max_pause_ms: int, *aggregates: Column
) -> DataFrame:
    """Merge each key's intervals into sessions when they are at most ``max_pause_ms`` apart.

    Intervals run from ``started_ms`` to ``ended_ms``. Events are zero-length intervals and sessions
    are also intervals, so new events can be merged into stored sessions. ``aggregates`` must keep
    their input column's name and support re-aggregation, as they are applied twice.

    Intervals that start in the same time bucket of ``max_pause_ms`` always share a session. They
    are pre-aggregated before the shuffle, so a key's window size is bounded by its time range
    rather than its event count.
    """
    agg_exprs = [
        F.min("started_ms").alias("started_ms"),
        F.max("ended_ms").alias("ended_ms"),
        *aggregates,
    ]
    time_bucket = F.floor(F.col("started_ms") / max_pause_ms).alias("slot")
    window = Window.partitionBy(key).orderBy("slot")
    previous_end = F.max("ended_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(key, time_bucket)
        .agg(*agg_exprs)
        .withColumn("after_pause", F.col("started_ms") - previous_end > max_pause_ms)
        .withColumn("session", F.count_if("after_pause").over(window))
        .groupBy(key, "session")
        .agg(*agg_exprs)
        .drop("session")
    )
