"""Partition compaction: merge small files and remove duplicate rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.runtime import materialize
from stratalake.sources.lake import Lake
from stratalake.sources.tables import Table

TARGET_FILE_BYTES = 128 * 2**20


def compact(
    table: Table,
    order_by: str,
    file_bytes: int = TARGET_FILE_BYTES,
    partitions: Iterable | None = None,
) -> None:
    """Deduplicate and compact partitions in place, into files sorted by ``order_by``.

    Rows are range-partitioned across tasks, so a large partition becomes several consecutive files
    of up to about ``file_bytes``. An interruption loses no rows; see ``Table.rewrite_partitions``.
    """
    table.recover()
    df = table.read() if partitions is None else table.read_partitions(partitions)
    table.rewrite_partitions(df.distinct(), [order_by], file_bytes)


def compact_fact_partitions(
    spark: SparkSession, data_dir: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the stored event facts and return before/after statistics per daily partition."""
    fact_table = (
        Lake.scratch(spark).restore(data_dir, "fact_earthquake").fact_earthquake
    )
    before = materialize(
        fact_table.read().groupBy("dt").agg(F.count("*").alias("rows_before"))
    )
    compact(fact_table, "time", file_bytes)
    after = (
        fact_table.read()
        .groupBy("dt")
        .agg(
            F.count("*").alias("rows_after"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.sum("sig").alias("sig_sum"),
        )
    )
    return before.join(after, "dt", "left")
