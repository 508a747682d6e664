"""Helpers for records ingested in batch runs, each identified by its ``run_date``."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_values(df: DataFrame, column: str) -> list:
    """Collect the sorted distinct values of a low-cardinality column, such as a date or year."""
    values = [value for (value,) in df.select(column).distinct().collect()]
    return sorted(values, key=lambda value: (value is not None, value))


def of_runs(records: DataFrame, run_dates: Iterable[date]) -> DataFrame:
    """Filter records to the given run dates."""
    return records.filter(F.col("run_date").isin(list(run_dates)))


def split_into_loads(records: DataFrame, max_loads: int) -> list[DataFrame]:
    """Split records into at most ``max_loads`` batches of whole, consecutive runs, oldest first."""
    runs = distinct_values(records, "run_date")
    batch_size = max(1, math.ceil(len(runs) / max_loads))
    return [
        of_runs(records, runs[i : i + batch_size])
        for i in range(0, len(runs), batch_size)
    ]


def last_load_per_partition(
    df: DataFrame, partition_col: str, load_col: str
) -> DataFrame:
    """Keep the rows from the latest load that has data for each partition.

    This is equivalent to applying each load in order with dynamic partition overwrite, but lets a
    backfill write each partition once. Rows with a null partition value are dropped.
    """
    latest_loads = df.groupBy(partition_col).agg(F.max(load_col).alias(load_col))
    # Safe to broadcast: one narrow row per day or year, regardless of data volume.
    return df.join(F.broadcast(latest_loads), [partition_col, load_col], "left_semi")
