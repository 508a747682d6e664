"""Store token ids in Parquet list columns, laid out for predicate pushdown and column pruning.

Shards hold ascending ranges of ``doc_id``. A filter on it skips row groups using their statistics
and pages using the page index. Reading only the metadata columns never scans the ids.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratalake.llm.arrays import to_list_array, from_list_array
from stratalake.llm.corpus import SHUFFLE_CLEANUP_CONF, texts_by_id
from stratalake.llm.encoding import broadcast_encoder
from stratalake.llm.tasks import map_batches, split_text_batches
from stratalake.operators.joins import broadcast_if_small
from stratalake.runtime import default_settings, new_scratch_path
from stratalake.sources.inputs import read_input

SHARD_SCHEMA = "doc_id long, shard int, shard_start long, n_tokens long, ids array<int>"
MANIFEST_SCHEMA = "shard int, first_token long, n_tokens long, n_documents long"
PIECE_BYTES = 4 << 20

# Version 2 pages use delta encoding for integers when dictionary encoding is disabled.
ENCODINGS = {
    "dictionary": {"parquet.enable.dictionary#ids.list.element": "true"},
    "delta": {"parquet.enable.dictionary#ids.list.element": "false"},
}


@dataclass(frozen=True)
class TokenStore:
    """A directory of ``shards`` plus a ``manifest``, written last as the completion marker."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str | None = None,
        end_id: int = 0,
        encoding: str = "dictionary",
        row_group_bytes: int = 4 << 20,
        page_documents: int = 128,
    ) -> TokenStore:
        """Write each document's token ids followed by ``end_id``. The store must not exist yet.

        Null or empty text produces only ``end_id``, and long text is never truncated. Empty input
        produces an empty store. Rows are deduplicated as in ``deduplicate_by_id``, and columns
        other than ``doc_id`` and ``text`` are ignored.
        """
        options = {
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": "false",
            **ENCODINGS[encoding],
            "parquet.block.size": str(row_group_bytes),
            "parquet.page.row.count.limit": str(page_documents),
            "parquet.page.size.row.check.min": "1",
        }
        encoder = broadcast_encoder(self.spark, tokenizer_path, end_id)

        def encode_partition(batches):
            shard = TaskContext.get().partitionId()
            tokens_written = 0
            for chunk in split_text_batches(batches, PIECE_BYTES):
                ids, offsets = encoder.value.encode(chunk["text"])
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "shard": np.full(len(chunk), shard, np.int32),
                        "shard_start": tokens_written + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_list_array(ids, offsets),
                    }
                )
                tokens_written += len(ids)

        # Sort before encoding, because the text is smaller than its token ids.
        shards = map_batches(
            texts_by_id(docs).orderBy("doc_id"), encode_partition, SHARD_SCHEMA
        )
        with default_settings(self.spark, SHUFFLE_CLEANUP_CONF):
            shards.write.options(**options).parquet(f"{self.path}/shards")

        shard_sizes = (
            self._shards()
            .groupBy("shard")
            .agg(F.sum("n_tokens").alias("n_tokens"), F.count("*").alias("n_documents"))
        )
        first_token = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col(
            "n_tokens"
        )
        shard_sizes.withColumn("first_token", first_token).write.parquet(
            f"{self.path}/manifest"
        )
        return self

    def manifest(self) -> DataFrame:
        """Return one row per shard, with the global offset of its first token."""
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.path}/manifest")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``."""
        return self._positioned(self._shards())

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return the rows of ``documents`` sliced to the global token range ``[start, end)``."""
        offset = F.col("first_token")
        overlapping = self.manifest().filter(
            (offset < end) & (offset + F.col("n_tokens") > start)
        )
        min_shard, max_shard = overlapping.agg(F.min("shard"), F.max("shard")).first()
        docs = self._positioned(
            self._shards().filter(F.col("shard").between(min_shard, max_shard))
        )
        slice_start = F.greatest("start", F.lit(start))
        length = F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - slice_start
        ids = F.slice(
            "ids", (slice_start - F.col("start") + 1).cast("int"), length.cast("int")
        )
        return docs.filter(length > 0).select(
            "doc_id",
            slice_start.alias("start"),
            length.alias("n_tokens"),
            ids.alias("ids"),
        )

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(SHARD_SCHEMA).parquet(f"{self.path}/shards")

    def _positioned(self, shards: DataFrame) -> DataFrame:
        shard_offsets = broadcast_if_small(
            self.manifest().select("shard", "first_token")
        )
        start = (F.col("first_token") + F.col("shard_start")).alias("start")
        return shards.join(shard_offsets, "shard").select(
            "doc_id", start, "n_tokens", "ids"
        )


def stored_token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read back each one's offset, length and CRC-32."""
    token_store = TokenStore(spark, new_scratch_path(spark, "tokens"))
    token_store.write(read_input(spark, data_dir, "documents"))

    def compute_checksums(batches):
        for batch in batches:
            ids, offsets = from_list_array(batch["ids"])
            crcs = [
                zlib.crc32(ids[start:end])
                for start, end in zip(offsets[:-1], offsets[1:])
            ]
            yield batch.drop_columns("ids").append_column(
                "ids_crc32", pa.array(crcs, pa.int64())
            )

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_batches(token_store.documents(), compute_checksums, schema)
