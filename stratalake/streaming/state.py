"""Stateful transformations and idempotent sinks shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stratalake.operators.dedupe import first_per_key
from stratalake.sources.tables import Table


def get_batch_marker() -> Column:
    """Return a value that identifies the current micro-batch and is stable across replays."""
    return F.current_timestamp()


def track_first_rows(
    stream_df: DataFrame, key: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order``, with ``is_new`` set in the key's first batch.

    ``dropDuplicates`` would keep an arbitrary row from the batch. Aggregating in update mode makes
    the choice deterministic and pre-aggregates duplicates of a hot key before the shuffle.
    """
    is_new = (F.min("_batch") == F.max("_batch")).alias("is_new")
    marked_df = stream_df.withColumn("_batch", get_batch_marker())
    return first_per_key(marked_df, key, order, is_new, *aggregates).drop("_batch")


def deduplicate_stream(
    stream_df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Emit the first row per key by ``order`` exactly once, however late duplicates arrive."""
    return track_first_rows(stream_df, key, order).filter("is_new").drop("is_new")


def for_each_batch(
    stream_df: DataFrame, sink: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that calls ``sink`` with each micro-batch's new or updated rows and its id."""
    return stream_df.writeStream.outputMode("update").foreachBatch(sink)


def append_batch(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Append a batch idempotently by overwriting its ``batch_id`` partition."""
    table.replace_partitions(
        rows.withColumn("batch_id", F.lit(batch_id)), keep_layout=True
    )
