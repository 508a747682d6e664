"""Event change tracking across snapshots: latest versions, change feed and SCD Type 2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratalake.operators.dedupe import last_per_key
from stratalake.operators.history import build_scd2_history
from stratalake.operators.runs import distinct_values, split_into_loads
from stratalake.plans.quakes.events import add_typed_columns
from stratalake.runtime import materialize
from stratalake.sources.inputs import read_input
from stratalake.sources.lake import Lake
from stratalake.sources.schemas import QUAKE_MART_SCHEMA
from stratalake.sources.versioned import VersionedTable

CURRENT_EVENTS_SCHEMA = {
    "event_id": "string",
    **QUAKE_MART_SCHEMA,
    "first_run": "date",
    "last_run": "date",
    "feature_seq": "bigint",
    "dt": "date",
}

# A snapshot covers at least this many full days before its run date.
FEED_LOOKBACK_DAYS = 29


def current_events_table(lake: Lake) -> VersionedTable:
    """Return the table holding the latest version of each event, partitioned by event date."""
    return lake.versioned("silver/current_events", CURRENT_EVENTS_SCHEMA, "dt")


def merge_events(lake: Lake, features: DataFrame) -> None:
    """Upsert snapshots into the current events table. Idempotent and independent of load order.

    Only the old and new date partitions of incoming events are rewritten. They are committed
    atomically, so an event whose date changes is never duplicated or missing.
    """

    def get_latest_versions(versions: DataFrame) -> DataFrame:
        run_range = F.struct(
            F.min("first_run").alias("first"), F.max("last_run").alias("last")
        )
        latest_versions = last_per_key(
            versions, ["event_id"], ["updated", "feature_seq"], run_range.alias("runs")
        )
        run_columns = {"first_run": F.col("runs.first"), "last_run": F.col("runs.last")}
        return latest_versions.withColumns(run_columns).select(*CURRENT_EVENTS_SCHEMA)

    table = current_events_table(lake)
    has_id = F.col("id").isNotNull()
    lake.quarantine("features_without_id", features.filter(~has_id), "run_date")

    versions = add_typed_columns(features.filter(has_id)).withColumns(
        {"first_run": F.col("run_date"), "last_run": F.col("run_date")}
    )
    incoming = materialize(get_latest_versions(versions.select(*CURRENT_EVENTS_SCHEMA)))
    matched_rows = table.read().join(incoming, "event_id", "left_semi")
    affected_dates = distinct_values(incoming.unionByName(matched_rows), "dt")
    table.commit(
        get_latest_versions(
            table.read_partitions(affected_dates).unionByName(incoming)
        ),
        replacing=affected_dates,
    )


def _get_latest_state_per_run(features: DataFrame, *state_columns: str) -> DataFrame:
    """Return the last record for each event within each snapshot."""
    events = add_typed_columns(features).filter(F.col("event_id").isNotNull())
    keys = ["event_id", "run_date"]
    return last_per_key(
        events.select(*keys, "feature_seq", *state_columns), keys, ["feature_seq"]
    )


def build_change_feed(features: DataFrame) -> DataFrame:
    """Return the events that each snapshot 'added', 'changed' or removed.

    A removed event is 'withdrawn' if still within the feed's lookback period, otherwise 'expired'.
    A single window over each event's runs detects all changes, avoiding joins between snapshots.
    """
    state_columns = ("magnitude", "place", "time_ms", "reported_alert", "type")
    run_dates = F.lit(distinct_values(features, "run_date")).cast("array<date>")
    event_window = Window.partitionBy("event_id").orderBy("run_date")
    run_number = F.col("run")
    current_state = F.struct(*state_columns)
    event_states = (
        _get_latest_state_per_run(features, *state_columns, "dt")
        .withColumn("run", F.array_position(run_dates, F.col("run_date")).cast("int"))
        .withColumns(
            {
                "next_run": F.get(run_dates, run_number),
                "is_added": F.lag(run_number, default=0).over(event_window)
                < run_number - 1,
                "next": F.when(
                    F.lead(run_number).over(event_window) == run_number + 1,
                    F.lead(current_state).over(event_window),
                ),
            }
        )
    )
    next_change_type = (
        F.when(
            F.col("next").isNotNull(),
            F.when(~F.col("next").eqNullSafe(current_state), "changed"),
        )
        .when(F.col("dt") >= F.date_sub("next_run", FEED_LOOKBACK_DAYS), "withdrawn")
        .otherwise("expired")
    )
    null_magnitude = F.lit(None).cast("double")
    current_run_row = [
        "run_date",
        F.when(F.col("is_added"), "added"),
        null_magnitude,
        "magnitude",
    ]
    next_run_row = ["next_run", next_change_type, "magnitude", "next.magnitude"]
    changes = F.stack(F.lit(2), *current_run_row, *next_run_row)
    change_columns = ("change", "old_magnitude", "new_magnitude")
    return (
        event_states.select("event_id", changes.alias("run_date", *change_columns))
        .dropna(subset=["run_date", "change"])
        .select("run_date", "event_id", *change_columns)
    )


def build_revision_history(features: DataFrame) -> DataFrame:
    """Build each event's SCD Type 2 history, with validity intervals based on run dates."""
    event_states = _get_latest_state_per_run(
        features, "magnitude", "place", "reported_alert", "type"
    )
    history = build_scd2_history(
        event_states.withColumnRenamed("reported_alert", "alert"),
        "event_id",
        ["magnitude", "place", "alert", "type"],
    )
    return history.withColumnRenamed("version", "revision")


def upsert_current_events(
    spark: SparkSession, data_dir: str, num_loads: int = 2
) -> DataFrame:
    """Upsert overlapping snapshots in several loads, keeping the latest version of each event."""
    lake = Lake.scratch(spark)
    for features in split_into_loads(
        read_input(spark, data_dir, "quake_features"), num_loads
    ):
        merge_events(lake, features)
    return current_events_table(lake).read().drop("feature_seq", "dt")


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the events added, changed or removed between consecutive snapshots."""
    return build_change_feed(read_input(spark, data_dir, "quake_features"))


def event_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every revision of each event with the range of run dates for which it was current."""
    return build_revision_history(read_input(spark, data_dir, "quake_features"))
