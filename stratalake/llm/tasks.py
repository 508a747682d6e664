"""Helpers for running vectorized code in Spark tasks on size-bounded batches and shuffled buckets."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from stratalake.llm.arrays import to_binary_array, run_offsets, unaligned_words
from stratalake.llm.texts import LOW_BYTE_MASKS, TextBatch
from stratalake.runtime import ship_package

PIECE_BYTES = 1 << 20
NATIVE_WIDTHS = (1, 2, 4, 8)


def map_batches(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterator], schema: object
) -> DataFrame:
    """Ship this package to the executors so ``func`` can import it, then call ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: object,
    batch_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each batch of ``df`` produced by ``split_text_batches``."""
    return map_batches(
        df, lambda batches: map(func, split_text_batches(batches, batch_bytes)), schema
    )


def with_computed_column(
    df: DataFrame,
    output_field: StructField,
    compute: Callable[[pa.RecordBatch], pa.Array],
    input_cols: Sequence[str] = ("text",),
) -> DataFrame:
    """Add or replace a column, computing it batch by batch from ``input_cols``.

    Other columns are temporarily renamed to their index, because ``mapInArrow`` does not support
    arbitrary column names.
    """
    output_cols = list(dict.fromkeys([*df.columns, output_field.name]))
    output_idx = output_cols.index(output_field.name)
    renamed_df = df.toDF(
        *(name if name in input_cols else str(n) for n, name in enumerate(df.columns))
    )
    fields = list(renamed_df.schema)
    fields[output_idx : output_idx + 1] = [
        StructField(str(output_idx), output_field.dataType)
    ]

    def process_batch(batch):
        columns = batch.columns
        columns[output_idx : output_idx + 1] = [compute(batch)]
        return pa.record_batch(columns, [field.name for field in fields])

    return map_texts(renamed_df, process_batch, StructType(fields)).toDF(*output_cols)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = PIECE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``batch_bytes`` of ``text`` plus one whole text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        offsets = run_offsets(np.cumsum(sizes, dtype=np.int64) // batch_bytes)
        for start, end in zip(offsets[:-1], offsets[1:]):
            yield batch.slice(start, end - start)


def reduce_buckets(
    df: DataFrame, func: Callable[[int, pa.Table], pa.RecordBatch], schema: str
) -> DataFrame:
    """Group by ``bucket`` and call ``func`` with each bucket's id and rows."""
    ship_package(df.sparkSession)
    return df.groupBy("bucket").applyInArrow(
        lambda key, table: pa.table(func(key[0].as_py(), table)), schema
    )


def bucket_count(total: int, per_bucket: int) -> int:
    """Return the number of buckets needed to hold ``total`` with at most ``per_bucket`` in each."""
    return max(1, math.ceil(total / per_bucket))


class RecordLayout:
    """Packed binary layout for shuffling integer records.

    A Spark row is several times the size of a small record, so records from the same input batch
    with the same target bucket are packed into one row. Each field is a binary column, with its
    bytes per record given by ``widths``. Fields narrower than eight bytes are unsigned.
    """

    def __init__(self, **widths: int) -> None:
        self.widths = widths
        self.schema = ", ".join(["bucket long", *(f"{name} binary" for name in widths)])

    def pack(self, buckets: np.ndarray, *fields: np.ndarray) -> pa.RecordBatch:
        """Pack records into one row per bucket, preserving input order within each bucket."""
        if (buckets[1:] < buckets[:-1]).any():
            min_dtype = np.min_scalar_type(buckets.max())
            order = np.argsort(buckets.astype(min_dtype), kind="stable")
            buckets, fields = buckets.take(order), (
                field.take(order) for field in fields
            )
        offsets = run_offsets(buckets)
        columns = {"bucket": buckets[offsets[:-1]].astype(np.int64)}
        for (name, width), field in zip(self.widths.items(), fields, strict=True):
            columns[name] = to_binary_array(
                pack_integers(field, width), offsets * width
            )
        return pa.record_batch(columns)

    def unpack(self, table: pa.Table) -> list[np.ndarray]:
        """Unpack all records in ``table`` into one array per field."""
        return [
            unpack_integers(TextBatch.of(table[name]).data, width)
            for name, width in self.widths.items()
        ]


def byte_width(max_value: int) -> int:
    """Return the number of bytes needed to store integers from 0 to ``max_value``."""
    return max(1, math.ceil(int(max_value).bit_length() / 8))


def pack_integers(values: np.ndarray, width: int) -> bytes:
    """Serialize the lowest ``width`` bytes of each integer in little-endian order."""
    if width in NATIVE_WIDTHS:
        return values.astype(f"<u{width}", copy=False).tobytes()
    return (
        np.ndarray(len(values), f"V{width}", values.astype("<i8"), strides=(8,))
        .copy()
        .tobytes()
    )


def unpack_integers(data: bytes, width: int) -> np.ndarray:
    """Deserialize integers written by ``pack_integers``."""
    if width in NATIVE_WIDTHS:
        return np.frombuffer(data, f"<u{width}").astype(np.int64)
    return (unaligned_words(data)[:-1:width] & LOW_BYTE_MASKS[width]).view(np.int64)
