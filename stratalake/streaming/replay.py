"""Replay a stored table as a stream, to backfill or test a streaming job."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stratalake.runtime import default_settings, is_local
from stratalake.sources.lake import Lake
from stratalake.sources.storage import StorageDirectory
from stratalake.sources.tables import FORMAT_OPTIONS, to_ddl

DELIVERIES = 3
BORDER_SAMPLE_ROWS = 1_000

# Ids are never evicted from state, so store it on disk rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A streaming job's writers, keyed by checkpoint name.
Writers = Mapping[str, DataStreamWriter]
Job = Callable[[Lake, DataFrame], Writers]


def run_available(lake: Lake, writers: Writers) -> None:
    """Start a job from its checkpoints in the lake, process all available data, and stop."""
    settings, queries = dict(STATE_SETTINGS), []
    if is_local(lake.spark):
        # State partitions are never coalesced, and the default of 200 would overload one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            lake.spark.sparkContext.defaultParallelism
        )
    try:
        with default_settings(lake.spark, settings):
            for name, writer in writers.items():
                writer = writer.option(
                    "checkpointLocation", f"{lake.root}/checkpoints/{name}"
                )
                queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


class Replay:
    """Replays a table as a file stream, in batches (deliveries) range-partitioned by ``order``."""

    def __init__(
        self,
        lake: Lake,
        name: str,
        rows: DataFrame,
        order: Sequence[str],
        deliveries: int = DELIVERIES,
        format: str = "parquet",
    ) -> None:
        self._lake = lake
        self._columns = dict(rows.dtypes)
        self._format = format
        self._inbox = StorageDirectory(lake.spark, f"{lake.root}/inbox/{name}")
        self._inbox.create()
        columns = {**self._columns, "delivery": "int"}
        outbox = lake.table(f"outbox/{name}", columns, "delivery", format=format)
        batched_df = rows.withColumn(
            "delivery", _assign_delivery_number(rows, order, deliveries)
        )
        outbox.append(batched_df, keep_layout=True)
        self._waiting = sorted(
            (int(delivery), path) for (delivery,), path in outbox.partitions().items()
        )

    def stream(self) -> DataFrame:
        """Read the inbox directory as a stream with the table's declared schema."""
        reader = self._lake.spark.readStream.format(self._format).schema(
            to_ddl(self._columns)
        )
        reader = reader.options(
            recursiveFileLookup=True, **FORMAT_OPTIONS[self._format]
        )
        return reader.load(self._inbox.path)

    def deliver(self) -> bool:
        """Move the next delivery into the inbox directory. Return False if none remain."""
        if not self._waiting:
            return False
        delivery, path = self._waiting.pop(0)
        StorageDirectory(self._lake.spark, path).move_to(
            f"{self._inbox.path}/{delivery}"
        )
        return True

    def feed(self, job: Job) -> None:
        """Run a job over all deliveries, restarting it from its checkpoints for each."""
        writers = job(self._lake, self.stream())
        while self.deliver():
            run_available(self._lake, writers)


def _assign_delivery_number(
    rows: DataFrame, order: Sequence[str], deliveries: int
) -> Column:
    """Assign every row to one of several similar-sized ``order`` ranges, using sampled bounds."""
    sample = sorted(
        rows.select(*order).orderBy(F.xxhash64(*order)).take(BORDER_SAMPLE_ROWS)
    )
    dtypes = dict(rows.dtypes)
    delivery_number = F.lit(0)
    for delivery in range(1, deliveries if sample else 1):
        boundary = sample[delivery * len(sample) // deliveries]
        start = F.struct(
            *(F.lit(boundary[name]).cast(dtypes[name]).alias(name) for name in order)
        )
        delivery_number += (F.struct(*order) >= start).cast("int")
    return delivery_number
