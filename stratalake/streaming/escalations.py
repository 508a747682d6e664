"""Detect escalations in the alert level of events."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.plans.quakes.events import (
    ALERT_LEVELS,
    ARRIVAL_ORDER,
    add_typed_columns,
)
from stratalake.sources.lake import Lake
from stratalake.sources.tables import Table
from stratalake.streaming.features import replay_features
from stratalake.streaming.replay import DELIVERIES, Writers
from stratalake.streaming.state import append_batch, get_batch_marker, for_each_batch

ESCALATION_COLUMNS = {
    "event_id": "string",
    "alert": "string",
    "previous_alert": "string",
    "run_date": "date",
    "feature_seq": "bigint",
    "magnitude": "double",
}


def get_escalations_table(lake: Lake) -> Table:
    """Return the table with one row per escalation of an event to a new highest alert level."""
    return lake.table(
        "gold/alert_notices", {**ESCALATION_COLUMNS, "batch_id": "bigint"}, "batch_id"
    )


def escalation_job(lake: Lake, features: DataFrame) -> Writers:
    """Append an escalation when an event's alert exceeds both green and all its previous levels.

    The state per event is its first report at each of the four levels. That is enough to identify
    escalations and, unlike a list of reports, allows partial aggregation before the shuffle.
    """
    report = F.struct(*ARRIVAL_ORDER, "magnitude", "batch")
    report_by_level = {
        level: F.when(F.col("alert") == level, report) for level in ALERT_LEVELS
    }
    first_reports = (
        add_typed_columns(features)
        .filter(F.col("event_id").isNotNull() & F.col("alert").isin(*ALERT_LEVELS))
        .withColumn("batch", get_batch_marker())
        .groupBy("event_id")
        .agg(*(F.min(report_by_level[level]).alias(level) for level in ALERT_LEVELS))
    )

    def build_escalation(level: str) -> Column:
        first_report = F.col(level)
        rank = ALERT_LEVELS.index(level)
        prior_levels = (
            F.when(F.col(other) < first_report, other)
            for other in reversed(ALERT_LEVELS)
        )
        max_prior_level = F.coalesce(*prior_levels)
        is_escalation = max_prior_level.isNull() | max_prior_level.isin(
            *ALERT_LEVELS[:rank]
        )
        fields = F.struct(
            F.lit(level).alias("alert"),
            max_prior_level.alias("previous_alert"),
            *(first_report[name].alias(name) for name in (*ARRIVAL_ORDER, "magnitude")),
        )
        return F.when(is_escalation & (first_report["batch"] == F.col("batch")), fields)

    escalations = first_reports.withColumn("batch", get_batch_marker()).select(
        "event_id",
        F.inline(F.array_compact(F.array(*map(build_escalation, ALERT_LEVELS[1:])))),
    )
    return {
        "alert_notices": for_each_batch(
            escalations, partial(append_batch, get_escalations_table(lake))
        )
    }


def stream_alert_escalations(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Emit an escalation whenever an event's alert rises above all its previous levels."""
    lake = replay_features(spark, data_dir, escalation_job, deliveries)
    return get_escalations_table(lake).read().drop("batch_id")
