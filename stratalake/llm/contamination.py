"""Detect benchmark contamination in training texts using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003) selects the minimum k-gram hash of every
window, so two texts that share a window also share a fingerprint at the same offset within it.
Candidates are joined on fingerprint, then verified and extended by comparing the actual words, so
hash collisions cannot affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.llm.arrays import (
    counts_to_offsets,
    to_list_array,
    parent_indices,
    concat_ranges,
    sliding_min,
)
from stratalake.llm.corpus import deduplicate_by_id, store, texts_by_id, exclude_ids
from stratalake.llm.tasks import map_texts
from stratalake.llm.texts import TextBatch, byte_classes, ngram_hashes
from stratalake.operators.joins import salted_join
from stratalake.sources.inputs import read_input

WORD_BYTES = byte_classes(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
FINGERPRINT_SCHEMA = (
    "n_words long, fingerprints array<struct<fingerprint: long, position: long, "
    "gram: array<binary>, before: array<binary>, after: array<binary>>>"
)
# The Bloom filter has a fixed size. A larger benchmark only raises the false positive rate.
BLOOM_FILTER_BITS = 1 << 26


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 13,
    ngram_size: int = 8,
    percent: int = 5,
) -> DataFrame:
    """Find the words in each document that are covered by a matching benchmark window.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is ``window`` consecutive words of an item's ``text``, or the entire item if it is shorter.
    Returns ``doc_id``, ``n_words``, ``hit_words`` (matched positions), ``item_ids`` (sorted
    strings) and ``contaminated`` (true if matches cover at least ``percent`` percent of the words).

    Null and empty texts have no words, and long texts are not truncated. Duplicate items are
    allowed; an item with a null id still matches but is omitted from ``item_ids``. Documents are
    deduplicated with ``deduplicate_by_id``. Other columns in both inputs are ignored.
    """
    if not 0 < ngram_size <= window:
        raise ValueError("A gram needs from one word to as many as a window")
    items = items.select(F.col("item_id").cast("string"), "text")
    item_fingerprints = map_texts(
        items,
        lambda batch: _compute_fingerprints(batch, window, ngram_size),
        f"item_id string, {FINGERPRINT_SCHEMA}",
    )
    item_fingerprints = store(
        item_fingerprints.select("item_id", F.inline("fingerprints"))
        .drop("position")
        .distinct()
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_fingerprints)
    )
    is_whole_item = F.size("before") + F.size("after") == 0
    short_lengths = [
        row[0]
        for row in item_fingerprints.filter(is_whole_item)
        .select(F.size("gram"))
        .distinct()
        .collect()
    ]

    doc_fingerprints = store(
        map_texts(
            texts_by_id(docs),
            lambda batch: _compute_fingerprints(
                batch, window, ngram_size, short_lengths, bloom_filter.value
            ),
            f"doc_id long, {FINGERPRINT_SCHEMA}",
        )
    )
    item_fingerprints = item_fingerprints.withColumn(
        "whole", is_whole_item
    ).withColumnsRenamed({name: f"item_{name}" for name in ("gram", "before", "after")})
    candidates = doc_fingerprints.select("doc_id", F.inline("fingerprints"))
    pairs = salted_join(
        candidates,
        item_fingerprints,
        ["fingerprint"],
        F.expr("gram = item_gram"),
        "doc_id",
    )
    spans = pairs.select(
        "doc_id",
        "item_id",
        "whole",
        (F.col("position") - _count_matching_words("before")).alias("start"),
        (F.col("position") + F.size("gram") + _count_matching_words("after")).alias(
            "end"
        ),
    ).filter(F.col("whole") | (F.col("end") - F.col("start") >= window))
    positions = F.flatten(F.collect_set(F.sequence("start", F.col("end") - 1)))
    hits = spans.groupBy("doc_id").agg(
        F.sort_array(F.array_distinct(positions)).alias("hit_words"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )

    result = doc_fingerprints.drop("fingerprints").join(hits, "doc_id", "left")
    result = result.withColumns(
        {name: F.coalesce(name, F.array()) for name in hits.columns[1:]}
    )
    n_hit = F.size("hit_words").cast("long")
    is_contaminated = (n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))
    return result.withColumn("contaminated", is_contaminated)


def _compute_fingerprints(
    batch: pa.RecordBatch,
    window: int,
    ngram_size: int,
    short_lengths: Sequence[int] | None = None,
    bloom_filter: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Compute each text's fingerprints and their context words within a window, nearest first.

    A benchmark item shorter than a window yields a single fingerprint with no context. For
    documents, pass ``short_lengths`` to also fingerprint every n-gram of those lengths.
    """
    words = TextBatch.of(batch["text"]).lowered().words(WORD_BYTES)
    hashes = words.hashes()
    text_indices = parent_indices(words.bounds)
    word_counts = np.diff(words.bounds)
    remaining = words.bounds[1:][text_indices] - np.arange(len(hashes))

    gram_hashes = ngram_hashes(hashes, ngram_size)
    candidates = [
        (
            ngram_size,
            gram_hashes,
            _winnow(gram_hashes, remaining >= window, window - ngram_size + 1),
        )
    ]
    if short_lengths is None:
        for length in np.unique(
            word_counts[(word_counts > 0) & (word_counts < window)]
        ):
            candidates.append(
                (
                    length,
                    ngram_hashes(hashes, length),
                    words.bounds[:-1][word_counts == length],
                )
            )
    else:
        for length in short_lengths:
            candidates.append(
                (
                    length,
                    ngram_hashes(hashes, length),
                    np.flatnonzero(remaining >= length),
                )
            )

    columns = []
    for length, values, starts in candidates:
        if bloom_filter is not None:
            block, bit = np.divmod(
                values[starts] % np.uint64(BLOOM_FILTER_BITS), np.uint64(64)
            )
            starts = starts[bloom_filter[block] >> bit & np.uint64(1) > 0]
        columns.append(
            [starts, np.full(len(starts), length), values[starts].view(np.int64)]
        )
    table = np.hstack(columns)
    starts, lengths, fingerprints = table[:, np.argsort(table[0], kind="stable")]
    position = starts - words.bounds[text_indices[starts]]

    def gather_words(
        first: np.ndarray, counts: np.ndarray, direction: int = 1
    ) -> pa.Array:
        word_indices = np.repeat(first, counts) + direction * concat_ranges(0, counts)
        return to_list_array(words.spell(word_indices), counts_to_offsets(counts))

    fields = {
        "fingerprint": fingerprints,
        "position": position,
        "gram": gather_words(starts, lengths),
        "before": gather_words(
            starts - 1, np.minimum(position, window - ngram_size), -1
        ),
        "after": gather_words(
            starts + lengths,
            np.minimum(remaining[starts] - lengths, window - ngram_size),
        ),
    }
    structs = pa.record_batch(fields).to_struct_array()
    fingerprint_lists = to_list_array(structs, np.searchsorted(starts, words.bounds))
    return pa.record_batch(
        [batch[0], word_counts, fingerprint_lists], ["id", "n_words", "fingerprints"]
    )


def _winnow(
    gram_hashes: np.ndarray, is_window_start: np.ndarray, width: int
) -> np.ndarray:
    """Return the position of the minimum hash in each window of ``width`` n-grams, keeping ties."""
    min_hashes = sliding_min(gram_hashes, width)
    selected = np.zeros(len(gram_hashes), bool)
    for offset in range(width):
        span = slice(offset, offset + len(min_hashes))
        selected[span] |= (gram_hashes[span] == min_hashes) & is_window_start[
            : len(min_hashes)
        ]
    return np.flatnonzero(selected)


def _build_bloom_filter(item_fingerprints: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter of benchmark fingerprints to prune before the shuffle."""
    bit_index = F.pmod("fingerprint", F.lit(BLOOM_FILTER_BITS)).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
    blocks, bits = (
        item_fingerprints.groupBy(F.shiftright(bit_index, 6))
        .agg(F.bit_or(bit_mask))
        .toArrow()
        .columns
    )
    bloom_filter = np.zeros(BLOOM_FILTER_BITS // 64, np.int64)
    bloom_filter[blocks.to_numpy()] = bits.to_numpy()
    return bloom_filter.view(np.uint64)


def _count_matching_words(side: str) -> Column:
    """Count the consecutive words that match between document and item on one side of the n-gram."""
    matches = F.zip_with(
        side, f"item_{side}", lambda doc_word, item_word: doc_word.eqNullSafe(item_word)
    )
    return F.array_position(F.array_append(matches, False), False) - 1


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Deduplicate documents by id and drop the contaminated ones, preserving all columns."""
    return exclude_ids(
        deduplicate_by_id(docs), find_contamination(docs, items).filter("contaminated")
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's matched words and benchmark items, using 13-word windows."""
    docs, items = (
        read_input(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
