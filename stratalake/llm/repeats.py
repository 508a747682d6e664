"""Exact substring deduplication using a suffix array over the corpus.

Suffix sorting shuffles tens of bytes per suffix, so two exact prefilters reduce its input: an exact
duplicate document is repeated in full, and a window whose minimizer is unique in the corpus cannot
occur twice. All remaining windows are checked with the suffix array.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    counts_to_offsets,
    run_start_mask,
    to_list_array,
    mix64,
    parent_indices,
    sliding_min,
    unaligned_words,
)
from stratalake.llm.corpus import split_exact_duplicates, store, texts_by_id
from stratalake.llm.postings import Postings, recurring_postings
from stratalake.llm.suffix_array import repeated_prefixes
from stratalake.llm.tasks import bucket_count, map_texts, byte_width
from stratalake.llm.texts import LOW_BYTE_MASKS, TextBatch
from stratalake.operators import joins
from stratalake.operators.ordered import with_row_numbers
from stratalake.runtime import new_scratch_path
from stratalake.sources.inputs import read_input
from stratalake.sources.tables import Table

TEXT_BYTES_PER_SHARD = 64 << 30
WINDOWS_PER_REGION = 4000
# Hash this many windows at a time so that the arrays fit in the CPU cache.
WINDOWS_PER_STEP = 1 << 15


def remove_repeats(docs: DataFrame, window: int = 100) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that starts earlier in the corpus too.

    Occurrences are ordered by document id, then offset. Substrings are matched against the original
    input, may overlap, and never cross documents. The result has ``doc_id``, ``n_bytes``, the
    maximal removed ``spans`` with ``start`` and exclusive ``end``, and the ``kept`` bytes. A span
    boundary may split a multi-byte character.

    Null texts are treated as empty, texts shorter than the window are unchanged, and long texts are
    checked in full. Rows are deduplicated as in ``deduplicate_by_id``; other columns are ignored.
    """
    texts = texts_by_id(docs)
    originals, duplicates, total_bytes = split_exact_duplicates(texts)
    shards = bucket_count(total_bytes, TEXT_BYTES_PER_SHARD)
    regions = _find_candidate_regions(originals, total_bytes, window, shards)
    regions = store(with_row_numbers(regions, ["doc_id", "start"], "number", after=-1))
    region_struct = F.struct("start", "length", "number", "affinity")
    strings = map_texts(
        _attach_sorted_parts(texts, regions, region_struct, "inner"),
        _extract_regions,
        "number long, affinity long, data binary",
    )
    repeat_spans = (
        _find_repeats_by_shard(strings, window, shards)
        .join(regions, "number")
        .select(
            "doc_id",
            (F.col("start") + F.col("first")).alias("start"),
            (F.col("start") + F.col("last") + window).alias("end"),
        )
    )
    duplicate_spans = duplicates.filter(F.col("n_bytes") >= window).select(
        "doc_id", F.lit(0), "n_bytes"
    )
    return map_texts(
        _attach_sorted_parts(
            texts,
            store(repeat_spans.union(duplicate_spans)),
            F.struct("start", "end"),
            "left",
        ),
        _remove_spans,
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )


def _find_repeats_by_shard(strings: DataFrame, window: int, shards: int) -> DataFrame:
    """Run ``repeated_prefixes`` on one shard at a time, using the whole cluster for each.

    Identical windows share a minimizer, so they land in the same shard. Sharding bounds each sort's
    disk usage and the number of splitters it collects, regardless of corpus size.
    """
    if shards == 1:
        return repeated_prefixes(strings, window)
    spark = strings.sparkSession
    scratch_dir = new_scratch_path(spark, "shards")
    staging = Table(
        spark, f"{scratch_dir}/strings", dict(strings.dtypes, shard="long"), ("shard",)
    )
    staging.append(strings.withColumn("shard", F.pmod("affinity", F.lit(shards))))
    runs = Table(
        spark, f"{scratch_dir}/runs", dict.fromkeys(("number", "first", "last"), "long")
    )
    for path in staging.partitions().values():
        runs.append(repeated_prefixes(staging.read_folders([path]), window))
    return runs.read()


def _attach_sorted_parts(
    texts: DataFrame, parts: DataFrame, part_col: Column, how: str
) -> DataFrame:
    """Join each text to a sorted array of its ``parts``, which should already be materialized.

    The array size is bounded because a text has fewer parts than bytes.
    """
    doc_parts = parts.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(part_col)).alias("parts")
    )
    can_broadcast = parts.count() <= joins.MAX_BROADCAST_ROWS
    return texts.join(
        F.broadcast(doc_parts) if can_broadcast else doc_parts, "doc_id", how
    )


def _find_candidate_regions(
    originals: DataFrame, total_bytes: int, window: int, shards: int
) -> DataFrame:
    """Find text regions that cover each window with a recurring minimizer exactly once.

    A region's ``affinity`` is its smallest minimizer, which near-duplicate regions tend to share.
    All minimizers in a region are congruent modulo ``shards``.
    """
    # Hash collisions only cost extra work; one extra key byte keeps them rare.
    key_bytes = min(byte_width(total_bytes) + 1, 8)
    return store(
        recurring_postings(
            originals,
            total_bytes,
            partial(_minimizer_postings, window, key_bytes),
            {"minimizer": key_bytes, "start": 4, "windows": byte_width(window)},
            partial(_merge_runs, window, shards),
            "doc_id long, start int, length int, affinity long",
        )
    )


def _minimizer_postings(window: int, key_bytes: int, piece: pa.RecordBatch) -> Postings:
    """Build one posting per run of windows that share the same leftmost minimizer position.

    Identical windows at different offsets have different minimizer positions, so they always fall
    into separate runs.
    """
    texts = TextBatch.of(piece["text"])
    gram = 1 << (max(2 * window // 3, 1).bit_length() - 1)
    is_text_start = np.zeros(len(texts.data) + 1, bool)
    is_text_start[texts.bounds] = True
    starts = [np.empty(0, np.int64)]
    keys = [np.empty(0, np.uint64)]
    for offset in range(0, len(texts.data) - window + 1, WINDOWS_PER_STEP):
        # Overlap the previous chunk by one window to detect a run that continues from it.
        overlap = min(offset, 1)
        hashes = _byte_gram_hashes(
            texts.data[offset - overlap : offset + WINDOWS_PER_STEP + window - 1], gram
        )
        minimizers = sliding_min(hashes, window - gram + 1)
        is_run_start = (
            run_start_mask(minimizers)
            | is_text_start[offset - overlap :][: len(minimizers)]
        )
        is_run_start[1:] |= hashes[: len(minimizers) - 1] == minimizers[:-1]
        run_starts = np.flatnonzero(is_run_start[overlap:])
        starts.append(offset + run_starts)
        keys.append(minimizers[overlap + run_starts])

    starts = np.concatenate(starts)
    keys = mix64(np.concatenate(keys)) & LOW_BYTE_MASKS[key_bytes]
    text_idx = np.repeat(
        np.arange(len(piece)), np.diff(np.searchsorted(starts, texts.bounds))
    )
    windows = np.minimum(
        np.diff(starts, append=len(texts.data)),
        texts.bounds[text_idx + 1] - window + 1 - starts,
    )
    valid_idx = np.flatnonzero(windows > 0)
    text_idx = text_idx[valid_idx]
    return (
        piece["doc_id"].to_numpy()[text_idx],
        keys[valid_idx].view(np.int64),
        starts[valid_idx] - texts.bounds[text_idx],
        windows[valid_idx],
    )


def _byte_gram_hashes(data: bytes, gram: int) -> np.ndarray:
    """Hash every ``gram``-byte n-gram by prefix doubling. ``gram`` must be a power of two."""
    hashed_bytes = min(gram, 8)
    hashes = (
        unaligned_words(data)[:-hashed_bytes] & LOW_BYTE_MASKS[hashed_bytes]
    ) * GOLDEN_GAMMA
    while hashed_bytes < gram:
        hashes ^= hashes >> np.uint64(29)
        hashes = hashes[:-hashed_bytes] * GOLDEN_GAMMA + hashes[hashed_bytes:]
        hashed_bytes *= 2
    return hashes


def _merge_runs(
    window: int, shards: int, _, doc_ids, minimizers, starts, windows
) -> pa.RecordBatch:
    order = np.lexsort((starts, doc_ids))
    doc_ids, starts, ends = doc_ids[order], starts[order], (starts + windows)[order]
    is_region_start = run_start_mask(
        doc_ids, starts // WINDOWS_PER_REGION, minimizers[order] % shards
    )
    is_region_start |= starts != np.roll(ends, 1)
    lengths = ends[np.roll(is_region_start, -1)] - starts[is_region_start] + window - 1
    return pa.record_batch(
        {
            "doc_id": doc_ids[is_region_start],
            "start": starts[is_region_start].astype(np.int32),
            "length": lengths.astype(np.int32),
            "affinity": np.minimum.reduceat(
                minimizers[order], np.flatnonzero(is_region_start)
            ),
        }
    )


def _unpack_parts(
    piece: pa.RecordBatch,
) -> tuple[TextBatch, np.ndarray, list[np.ndarray]]:
    """Return the texts, each part's parent text index, and the flattened part fields."""
    counts = piece["parts"].value_lengths().fill_null(0).to_numpy()
    fields = [field.to_numpy() for field in piece["parts"].flatten().flatten()]
    return (
        TextBatch.of(piece["text"]),
        parent_indices(counts_to_offsets(counts)),
        fields,
    )


def _extract_regions(piece: pa.RecordBatch) -> pa.RecordBatch:
    texts, text_idx, (starts, lengths, region_ids, affinities) = _unpack_parts(piece)
    starts = texts.bounds[text_idx] + starts
    data = [texts.data[start:end] for start, end in zip(starts, starts + lengths)]
    return pa.record_batch({"number": region_ids, "affinity": affinities, "data": data})


def _remove_spans(piece: pa.RecordBatch) -> pa.RecordBatch:
    texts, text_idx, (starts, ends) = _unpack_parts(piece)
    is_span_start = run_start_mask(text_idx) | (starts > np.roll(ends, 1))
    text_idx = text_idx[is_span_start]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    offsets = texts.bounds[text_idx]
    span_bounds = np.searchsorted(text_idx, np.arange(len(piece) + 1))
    kept_ranges = zip(
        np.append(0, offsets + ends), np.append(offsets + starts, len(texts.data))
    )
    kept_bytes = b"".join(texts.data[start:end] for start, end in kept_ranges)
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.record_batch(
        {
            "doc_id": piece["doc_id"],
            "n_bytes": np.diff(texts.bounds),
            "spans": to_list_array(spans, span_bounds),
            "kept": to_binary_array(
                kept_bytes, texts.bounds - counts_to_offsets(ends - starts)[span_bounds]
            ),
        }
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removal counts for 100-byte windows and a hash of the remaining bytes."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeats(read_input(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
