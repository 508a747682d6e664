"""Pack tokenized documents into fixed-length training sequences with balanced compute cost.

Attention does not cross document boundaries, so a piece's cost has a linear and a quadratic term in
its length. Two full sequences can therefore differ in cost, and the most expensive sequence
determines the duration of a training step.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.llm.arrays import to_binary_array, concat_ranges
from stratalake.llm.corpus import total_text_bytes, texts_by_id
from stratalake.llm.encoding import broadcast_encoder
from stratalake.llm.tasks import bucket_count, reduce_buckets
from stratalake.sources.inputs import read_input

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "cost double, ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 1024,
    attention_cost: float = 1 / 4096,
    min_split_tokens: int = 8,
    end_id: int = 0,
    bucket_bytes: int = 4 << 20,
) -> DataFrame:
    """Return one row per packed piece, with its position in its document and in its sequence.

    Each document is encoded as its token ids followed by ``end_id``, and each token belongs to
    exactly one piece. ``ids`` holds a piece's token ids as little-endian 32-bit integers. Its
    ``cost`` is ``length + attention_cost * length**2``. A piece that fits in no sequence is split
    to fill gaps of at least ``min_split_tokens`` tokens.

    Documents are hash-partitioned by id into buckets of about ``bucket_bytes`` of text. Buckets are
    packed independently, so the result does not depend on input partitioning or task retries. Ties
    go to the lower id. A null or empty text encodes to just ``end_id``, and a long text fills
    sequences of its own. Rows are deduplicated as in ``deduplicate_by_id``, and columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    texts = texts_by_id(docs)
    n_buckets = bucket_count(total_text_bytes(texts), bucket_bytes)
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)

    def pack_bucket(bucket, rows):
        rows = rows.sort_by("doc_id")
        ids, doc_offsets = encoder.value.encode(rows["text"])
        doc_tokens = np.diff(doc_offsets)
        doc, start, length, sequence, offset = place(
            doc_tokens, capacity, attention_cost, min_split_tokens
        )
        return pa.record_batch(
            {
                "doc_id": rows["doc_id"].to_numpy()[doc],
                "start": start,
                "length": length,
                "doc_tokens": doc_tokens[doc],
                "sequence_id": sequence * n_buckets + bucket,
                "offset": offset,
                "cost": length + attention_cost * length.astype(float) ** 2,
                "ids": to_binary_array(
                    ids, 4 * np.append(doc_offsets[doc] + start, len(ids))
                ),
            }
        )

    bucketed = texts.withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id"), F.lit(n_buckets))
    )
    return reduce_buckets(bucketed, pack_bucket, PIECE_SCHEMA)


def place(
    lengths: np.ndarray, capacity: int, attention_cost: float, min_split_tokens: int
) -> np.ndarray:
    """Return the pieces' document index, start, length, sequence and offset, in document order.

    Each document first fills as many full sequences as it can. The remainders are assigned, longest
    first, to the lowest-cost sequence with enough space, among the minimum number of sequences that
    could hold them all. Remainders that do not fit are deferred, then split to fill the largest gaps.
    """
    full_counts, remainders = np.divmod(lengths, capacity)
    free_space = np.full(-(-remainders.sum() // capacity), capacity)
    costs = np.zeros(len(free_space))
    pieces, deferred = [], []

    def add_piece(doc: int, length: int, sequence: int) -> None:
        start = lengths[doc] - remainders[doc]
        pieces.append((doc, start, length, sequence, capacity - free_space[sequence]))
        remainders[doc] -= length
        free_space[sequence] -= length
        costs[sequence] += length + attention_cost * length**2

    def try_place_remainder(doc: int) -> bool:
        cheapest = np.where(free_space >= remainders[doc], costs, np.inf).argmin()
        if fits := free_space[cheapest] >= remainders[doc]:
            add_piece(doc, remainders[doc], cheapest)
        return fits

    for doc in np.argsort(-remainders, kind="stable")[: np.count_nonzero(remainders)]:
        if not try_place_remainder(doc):
            deferred.append(doc)
    for doc in deferred:
        while not try_place_remainder(doc):
            emptiest = free_space.argmax()
            if free_space[emptiest] >= max(min_split_tokens, 1):
                add_piece(doc, free_space[emptiest], emptiest)
            else:
                free_space, costs = np.append(free_space, capacity), np.append(costs, 0)

    doc_indices = np.repeat(np.arange(len(lengths)), full_counts)
    full_pieces = np.broadcast_arrays(
        doc_indices,
        capacity * concat_ranges(0, full_counts),
        capacity,
        len(free_space) + np.arange(len(doc_indices)),
        0,
    )
    placements = np.hstack([full_pieces, np.array(pieces, np.int64).reshape(-1, 5).T])
    return placements[:, np.lexsort(placements[1::-1])]


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and piece ``lengths`` for the attention mask."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("cost").alias("cost")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.length").alias("lengths"), "cost"
    )


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """Replace each piece's token ids with their CRC-32 checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 1,024-token sequences and return each piece's position and checksum."""
    return piece_checksums(pack_documents(read_input(spark, data_dir, "documents")))
