"""Idempotent merges of new rows into existing tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratalake.operators.dimensions import Dimension, build_new_members
from stratalake.operators.history import build_scd2_history
from stratalake.operators.runs import distinct_values
from stratalake.runtime import materialize
from stratalake.sources.tables import Table
from stratalake.sources.versioned import VersionedTable


def extend_dimension(table: Table, sightings: DataFrame, dimension: Dimension) -> None:
    """Append new members to the dimension table; skip the write if it exists and there are none.

    Existing files are never rewritten, so it is safe to rerun a completed or interrupted load.
    """
    table.recover()
    new_members_df = build_new_members(table.read(), sightings, dimension)
    if not table.exists() or not new_members_df.isEmpty():
        table.append_whole(new_members_df)


def merge_history(
    table: VersionedTable, sightings: DataFrame, key: str, tracked_cols: Sequence[str]
) -> None:
    """Merge records from later runs into an SCD Type 2 table partitioned by ``valid_to``.

    A change closes the key's current version and opens a new one. Versions closed by earlier runs
    are neither read nor rewritten, and the merge is idempotent.
    """
    sightings = materialize(sightings)
    affected_partitions = [None, *distinct_values(sightings, "run_date")]
    existing_df = table.read_partitions(affected_partitions)
    is_current = F.col("valid_to").isNull()

    current_df = existing_df.filter(is_current).select(
        key, "version", *tracked_cols, "valid_from"
    )
    updates_df = (
        sightings.join(current_df.select(key, "valid_from"), key, "left")
        .filter(
            F.col("valid_from").isNull() | (F.col("run_date") > F.col("valid_from"))
        )
        .select(key, *tracked_cols, "run_date")
    )
    baseline_df = current_df.withColumnRenamed("valid_from", "run_date")
    history_df = build_scd2_history(
        baseline_df.unionByName(updates_df, allowMissingColumns=True), key, tracked_cols
    )
    table.commit(
        history_df.unionByName(existing_df.filter(~is_current)),
        replacing=affected_partitions,
    )


def upsert(
    table: VersionedTable,
    changed: DataFrame,
    key: Sequence[str],
    keep: Column | None = None,
) -> None:
    """Upsert the rows of ``changed`` by key, deleting those that fail the ``keep`` condition."""
    changed = materialize(changed.select(*table.columns))
    upserts_df = changed if keep is None else changed.filter(keep)
    if table.partition_by in key:
        affected_df = changed
    else:
        affected_df = (
            table.read().join(changed, list(key), "left_semi").unionByName(upserts_df)
        )
    affected_partitions = distinct_values(affected_df, table.partition_by)
    if affected_partitions:
        unchanged_df = table.read_partitions(affected_partitions).join(
            changed, list(key), "left_anti"
        )
        table.commit(
            unchanged_df.unionByName(upserts_df), replacing=affected_partitions
        )
