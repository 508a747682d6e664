"""Count hashed keys across a corpus and group the postings of recurring keys by document."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalake.llm.arrays import mix64, run_offsets
from stratalake.llm.tasks import RecordLayout, bucket_count, map_texts, reduce_buckets

TEXT_BYTES_PER_BUCKET = 6 << 20
PIECE_BYTES = 4 << 20

MAX_COUNT = 32
SKEW_PROBE_SHARE = 1 / 256
MAX_HOT_KEYS = 250_000

Postings = tuple[np.ndarray, ...]


def recurring_postings(
    texts: DataFrame,
    total_bytes: int,
    extract_postings: Callable[[pa.RecordBatch], Postings],
    field_widths: Mapping[str, int],
    reduce_postings: Callable[..., pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``reduce_postings`` to the postings whose key occurs more than once in the corpus.

    ``extract_postings`` maps a batch of ``texts`` to arrays of document ids, keys and any extra
    fields. ``field_widths`` gives the names and byte widths of the key and the extra fields.
    ``reduce_postings`` receives each key's posting count, capped at ``MAX_COUNT``, followed by the
    same arrays. All of a document's recurring postings arrive in one call, in no particular order.

    Hot keys need no counting, so they are salted with the document id to avoid skewed buckets.
    """
    n_buckets = np.uint64(bucket_count(total_bytes, TEXT_BYTES_PER_BUCKET))
    key_layout = RecordLayout(doc_id=8, **field_widths)
    doc_layout = RecordLayout(count=1, doc_id=8, **field_widths)
    hot_keys = texts.sparkSession.sparkContext.broadcast(
        _find_hot_keys(texts, extract_postings)
    )

    def is_hot(keys):
        return pc.is_in(keys, pa.array(hot_keys.value)).to_numpy(zero_copy_only=False)

    def partition_by_key(batch):
        doc_ids, keys, *_ = postings = extract_postings(batch)
        salted = keys + np.where(is_hot(keys), doc_ids, 0)
        return key_layout.pack(mix64(salted.view(np.uint64)) % n_buckets, *postings)

    def count_keys(_, rows):
        _, keys, *_ = postings = key_layout.unpack(rows)
        order = np.argsort(keys)
        run_lengths = np.diff(run_offsets(keys[order]))
        counts = np.empty(len(keys), np.uint8)
        counts[order] = np.repeat(np.minimum(run_lengths, MAX_COUNT), run_lengths)
        counts[is_hot(keys)] = MAX_COUNT
        recurring = np.flatnonzero(counts > 1)
        counts, doc_ids, *rest = (field[recurring] for field in (counts, *postings))
        return doc_layout.pack(
            mix64(doc_ids.view(np.uint64)) % n_buckets, counts, doc_ids, *rest
        )

    bucketed = map_texts(texts, partition_by_key, key_layout.schema, PIECE_BYTES)
    counted = reduce_buckets(bucketed, count_keys, doc_layout.schema)
    return reduce_buckets(
        counted, lambda _, rows: reduce_postings(*doc_layout.unpack(rows)), schema
    )


def _find_hot_keys(
    texts: DataFrame, extract_postings: Callable[[pa.RecordBatch], Postings]
) -> np.ndarray:
    """Find keys that reach ``MAX_COUNT`` in a sample. They affect partitioning, never the counts."""
    sample = texts.sample(SKEW_PROBE_SHARE, seed=0)
    keys = map_texts(
        sample,
        lambda batch: pa.record_batch({"key": extract_postings(batch)[1]}),
        "key long",
    )
    hot_keys = keys.groupBy("key").count().filter(F.col("count") >= MAX_COUNT)
    return (
        hot_keys.orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
        .toArrow()["key"]
        .to_numpy()
    )
