"""Build slowly changing dimension (SCD) Type 2 history from periodic snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def build_scd2_history(
    snapshots: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive snapshots with unchanged ``tracked_cols`` into one row.

    ``snapshots`` has one row per key and ``run_date``, so each window partition is bounded by the
    number of runs. Output rows get a ``version`` starting at 1, ``valid_from`` and ``valid_to``,
    which is null for the current version. If a key's earliest snapshot already has a ``version``,
    numbering starts there.
    """
    window = Window.partitionBy(key).orderBy("run_date")
    current_state = F.struct(*tracked_cols)
    has_changed = ~current_state.eqNullSafe(F.lag(current_state).over(window))
    version_offset = (
        F.first("version").over(window) - 1
        if "version" in snapshots.columns
        else F.lit(0)
    )
    return (
        snapshots.withColumn("_changed", has_changed)
        .filter("_changed")
        .select(
            key,
            (F.coalesce(version_offset, F.lit(0)) + F.row_number().over(window)).alias(
                "version"
            ),
            *tracked_cols,
            F.col("run_date").alias("valid_from"),
            F.lead("run_date").over(window).alias("valid_to"),
        )
    )
