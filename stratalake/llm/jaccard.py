"""Exact Jaccard similarity self-join on word shingles, for clustering near duplicates.

1. Separate out exact duplicates and count every shingle in the remaining texts.
2. Generate signatures from a prefix of each text's rarest shingles, combining frequent ones.
3. Verify texts that share a signature on all their recurring shingles, either pairwise or in
   tiles for dense clusters where most pairs are candidates.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.llm import prefixes, tiles
from stratalake.llm.arrays import (
    counts_to_offsets,
    run_start_mask,
    to_list_array,
    parent_indices,
    concat_ranges,
    run_offsets,
    sort_lists,
)
from stratalake.llm.corpus import (
    skew_join,
    deduplicate_by_id,
    split_exact_duplicates,
    store,
    texts_by_id,
    exclude_ids,
)
from stratalake.llm.postings import Postings, recurring_postings
from stratalake.llm.tasks import map_batches
from stratalake.llm.texts import TextBatch, byte_classes, ngram_hashes
from stratalake.operators.graphs import connected_components
from stratalake.operators.joins import broadcast_if_small, lookup_join, salted_join
from stratalake.sources.inputs import read_input

WORD_BYTES = byte_classes(rb"[^\x20\x09-\x0D]")

# Keys below this value are reserved for set sizes rather than shingle hashes.
SIZE_KEYS = 1 << 31
TOKENS_PER_PIECE = 500_000
# Up to this many comparisons per unresolved signature row, another pivot pass is not worth its cost.
COMPARISONS_PER_ROW = 50
# Tiling pays off for clusters with at least this many pairs, unless the pair count far exceeds the
# number of candidate comparisons.
MIN_TILED_PAIRS = 1_000
TILED_PAIRS_PER_COMPARISON = 8


class JaccardJoin:
    """Matches texts whose word shingle sets have a Jaccard similarity of ``percent`` or more.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. Null and blank texts have no shingles and never
    match. Long texts are not truncated. Rows are deduplicated with ``deduplicate_by_id``, and only
    ``doc_id`` and ``text`` are read. Shingles are compared by hashes of ``hash_bytes`` bytes.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        percent: int = 80,
        hash_bytes: int = 6,
    ) -> None:
        if not (shingle_words > 0 and 0 < percent <= 100 and 6 <= hash_bytes <= 8):
            raise ValueError(
                "Need shingle_words from 1, percent of 1 to 100, hash_bytes of 6 to 8"
            )
        self.percent = percent
        originals, self._copies, total_bytes = split_exact_duplicates(texts_by_id(docs))
        self._sets = store(
            recurring_postings(
                originals,
                total_bytes,
                partial(_shingle_postings, shingle_words, hash_bytes),
                {"token": hash_bytes},
                partial(_build_recurring_sets, percent),
                "doc_id long, size long, tokens array<long>, counts array<byte>",
            )
        )
        self._linkable = self._sets.filter(F.size("tokens") > 0)
        self._signatures = store(
            map_batches(
                self._linkable,
                partial(_generate_signatures, percent),
                prefixes.SIGNATURE_SCHEMA,
            )
        )

    def membership(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``original``, the lowest id with identical text."""
        sizes = self._sets.select("doc_id", "size").toDF("original", "n_shingles")
        duplicated_sizes = store(
            sizes.join(self._copies.select("original").distinct(), "original")
        )
        duplicates = skew_join(
            self._copies.drop("n_bytes"), duplicated_sizes, "original", "doc_id"
        )
        rows = sizes.withColumn("doc_id", F.col("original")).unionByName(duplicates)
        original = F.when(F.col("n_shingles") > 0, F.col("original")).otherwise(
            F.col("doc_id")
        )
        return rows.select("doc_id", "n_shingles", original.alias("original"))

    def links(self) -> DataFrame:
        """Return all edges between originals: ``doc_id``, a higher ``other_id`` and ``similarity``.

        The edge count is quadratic in the size of a near-duplicate cluster; ``components`` avoids
        enumerating them all.
        """
        is_ordered = F.col("doc_id") < F.col("other_id")
        return self._verify(
            self._candidates(self._signatures, self._signatures, is_ordered)
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in the component.

        Pairs already in the same connected component need no verification. Texts that share a
        signature are first verified against a single pivot, which connects a near-duplicate cluster
        in linear time. All remaining cross-component pairs are then verified.
        """
        members = self._signatures.withColumn("component", F.col("doc_id"))
        components = _merge_components(
            self._verify(self._pivot_pairs(members, members)), None
        )
        max_comparisons = None
        while True:
            members = self._open_members(components)
            pivot_candidates = members.filter("component != home")
            n_rows, n_comparisons = members.agg(
                F.count("*"), F.sum(F.when(F.expr("component != home"), F.col("crowd")))
            ).first()
            if not n_comparisons:
                break
            stalled = max_comparisons is not None and n_comparisons > max_comparisons
            if stalled or n_comparisons <= COMPARISONS_PER_ROW * n_rows:
                components = _merge_components(
                    self._remaining_links(members), components
                )
                break
            components = _merge_components(
                self._verify(self._pivot_pairs(members, pivot_candidates)), components
            )
            max_comparisons = n_comparisons // 2

        assignments = lookup_join(
            self.membership(), components.toDF("original", "component"), "original"
        )
        component = F.coalesce("component", "original").alias("component_id")
        return assignments.select("doc_id", "n_shingles", component)

    def _can_link(self, overlap: Column, size: str, other_size: str) -> Column:
        return (
            overlap * (100 + self.percent)
            >= (F.col(size) + F.col(other_size)) * self.percent
        )

    def _can_reach(self) -> Column:
        return self._can_link(F.least("reach", "other_reach"), "size", "other_size")

    def _candidates(
        self, rows: DataFrame, other_rows: DataFrame, where: Column
    ) -> DataFrame:
        """Return pairs that share a signature, satisfy ``where`` and may have enough overlap."""
        right = _prefix_other_columns(other_rows.drop("home", "crowd"))
        return salted_join(
            rows, right, ["signature"], where & self._can_reach(), "doc_id"
        )

    def _pivot_pairs(
        self, members: DataFrame, pivot_candidates: DataFrame
    ) -> DataFrame:
        """Pair each member with its signature's pivot, the text with the fewest rare shingles."""
        n_rare_shingles = (F.col("size") - F.col("reach")).alias("rarities")
        pivots = pivot_candidates.groupBy("signature").agg(
            F.min(
                F.struct(n_rare_shingles, "doc_id", "size", "reach", "component")
            ).alias("pivot"),
            F.count("*").alias("n"),
        )
        pivots = _prefix_other_columns(
            pivots.filter("n > 1").select("signature", "pivot.*").drop("rarities")
        )
        is_cross_component = F.col("component") != F.col("other_component")
        return salted_join(
            members,
            pivots,
            ["signature"],
            is_cross_component & self._can_reach(),
            "doc_id",
        )

    def _open_members(self, components: DataFrame) -> DataFrame:
        """Return the rows of signatures that could still merge two components.

        Adds ``component``, ``home`` (the signature's largest component) and ``crowd`` (the
        signature's row count).
        """
        members = lookup_join(
            self._signatures, broadcast_if_small(components), "doc_id"
        )
        members = members.withColumn("component", F.coalesce("component", "doc_id"))
        # The smaller set in a pair needs an overlap bound high enough to match a set of equal size.
        smaller_size = F.when(
            self._can_link(F.col("reach"), "size", "size"), F.col("size")
        )
        component_stats = members.groupBy("signature", "component").agg(
            F.count("*").alias("n"), F.min(smaller_size).alias("least_size")
        )
        # Break ties by hash so that signatures in the same cluster pick the same home component.
        signature_stats = component_stats.groupBy("signature").agg(
            F.max_by("component", F.shiftleft("n", 32) + F.hash("component")).alias(
                "home"
            ),
            F.sum("n").alias("crowd"),
            F.min("least_size").alias("least_size"),
            F.count("*").alias("parts"),
        )
        signature_stats = store(
            signature_stats.filter("parts > 1 AND least_size IS NOT NULL").drop("parts")
        )
        members = skew_join(members, signature_stats, "signature", "doc_id")
        can_meet_threshold = self._can_link(F.col("reach"), "size", "least_size")
        return store(members.filter(can_meet_threshold).drop("least_size"))

    def _remaining_links(self, members: DataFrame) -> DataFrame:
        """Find the edges needed to finish merging the components in ``_open_members``.

        In a large near-duplicate cluster even the edits recur, so signatures cannot prune texts
        that fall just below the threshold. Such dense clusters are compared in tiles.
        """
        is_outside_home = F.expr("component != home")
        weight = F.col("size") + tiles.SET_TOKENS
        cluster_docs = members.groupBy("home", "doc_id", "component", "size").agg(
            F.sum("crowd").alias("comparisons")
        )
        clusters = cluster_docs.groupBy("home").agg(
            F.sum(weight).alias("weight"),
            F.sum(F.when(is_outside_home, weight)).alias("outside_weight"),
            (F.count("*") * F.count_if(is_outside_home)).alias("pairs"),
            F.sum(F.when(is_outside_home, F.col("comparisons"))).alias("comparisons"),
        )
        max_pairs = TILED_PAIRS_PER_COMPARISON * F.col("comparisons")
        clusters = clusters.filter(F.col("pairs").between(MIN_TILED_PAIRS, max_pairs))
        clusters = store(clusters.drop("pairs", "comparisons"))

        untiled = lookup_join(
            members, broadcast_if_small(clusters.select("home")), "home", "left_anti"
        )
        pair_condition = F.expr("other_component = home OR other_component < component")
        edges = self._verify(
            self._candidates(untiled.filter(is_outside_home), untiled, pair_condition)
        )
        if clusters.isEmpty():
            return edges
        cluster_docs = skew_join(
            cluster_docs.drop("comparisons"), clusters, "home", "doc_id"
        )
        sets = lookup_join(
            cluster_docs, self._linkable.select("doc_id", "tokens"), "doc_id", "inner"
        )
        return edges.drop("similarity").union(
            tiles.find_edges_by_tile(sets, self.percent)
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the similarity threshold.

        The pivot side is joined last, when the rows are large enough to trigger skew splitting.
        """
        sets = self._linkable.select("doc_id", "size", "tokens")
        pairs = lookup_join(
            pairs.select("doc_id", "other_id").distinct(), sets, "doc_id", "inner"
        )
        pairs = lookup_join(pairs, _prefix_other_columns(sets), "other_id", "inner")
        overlap = F.size(F.array_intersect("tokens", "other_tokens")).cast("long")
        similarity = overlap / (F.col("size") + F.col("other_size") - overlap)
        return pairs.filter(self._can_link(overlap, "size", "other_size")).select(
            "doc_id", "other_id", similarity.alias("similarity")
        )


def _merge_components(edges: DataFrame, components: DataFrame | None) -> DataFrame:
    """Merge in new ``edges`` and return ``doc_id`` and ``component`` for all connected texts."""
    edges = store(edges.select("doc_id", "other_id"))
    if components is not None:
        if edges.isEmpty():
            return components
        edges = edges.union(components)
    return connected_components(edges).toDF("doc_id", "component")


def _prefix_other_columns(rows: DataFrame) -> DataFrame:
    overrides = {"signature": "signature", "doc_id": "other_id"}
    return rows.toDF(*(overrides.get(name, f"other_{name}") for name in rows.columns))


def _shingle_postings(
    shingle_words: int, hash_bytes: int, piece: pa.RecordBatch
) -> Postings:
    """Emit one posting per distinct shingle of each text, plus two that encode its set size.

    The size posting is emitted twice so that it always passes the filter for recurring keys.
    """
    words = TextBatch.of(piece["text"]).lowered().words(WORD_BYTES)
    hashes = words.hashes()
    starts = words.bounds[:-1]
    lengths = np.diff(words.bounds)
    counts = np.maximum(lengths - shingle_words + 1, np.minimum(lengths, 1))
    shingles = ngram_hashes(hashes, shingle_words)[concat_ranges(starts, counts)]
    offsets = counts_to_offsets(counts)
    for length in range(1, shingle_words):
        short_indices = np.flatnonzero(lengths == length)
        short_hashes = ngram_hashes(
            hashes[concat_ranges(starts[short_indices], lengths[short_indices])], length
        )
        shingles[offsets[short_indices]] = short_hashes[::length]

    sort_lists(shingles, offsets)
    text_indices = parent_indices(offsets)
    distinct = run_start_mask(shingles, text_indices)
    text_indices = text_indices[distinct]
    tokens = shingles[distinct] >> np.uint64(max(64 - 8 * hash_bytes, 1))
    tokens[tokens < SIZE_KEYS] += np.uint64(SIZE_KEYS)
    doc_ids = piece["doc_id"].to_numpy()
    sizes = np.bincount(text_indices, minlength=len(piece))
    return (
        np.concatenate([doc_ids[text_indices], doc_ids, doc_ids]),
        np.concatenate([tokens.view(np.int64), sizes, sizes]),
    )


def _build_recurring_sets(
    percent: int, counts: np.ndarray, doc_ids: np.ndarray, keys: np.ndarray
) -> pa.RecordBatch:
    """Collect each document's recurring tokens, rarest first, or none if too few recur to match."""
    counts = np.where(keys < SIZE_KEYS, 0, counts).astype(np.int8)
    order = np.lexsort((keys, counts, doc_ids))
    offsets = run_offsets(doc_ids[order])
    size_indices = order[offsets[:-1]]
    n_recurring = np.diff(offsets) - 2
    n_recurring[100 * n_recurring < percent * keys[size_indices]] = 0
    token_indices = order[concat_ranges(offsets[:-1] + 2, n_recurring)]
    token_offsets = counts_to_offsets(n_recurring)
    return pa.record_batch(
        {
            "doc_id": doc_ids[size_indices],
            "size": keys[size_indices],
            "tokens": to_list_array(keys[token_indices], token_offsets),
            "counts": to_list_array(counts[token_indices], token_offsets),
        }
    )


def _generate_signatures(percent: int, batches):
    for batch in batches:
        offsets = run_offsets(np.cumsum(batch["size"].to_numpy()) // TOKENS_PER_PIECE)
        for start, end in zip(offsets[:-1], offsets[1:]):
            yield from prefixes.compute_signatures(
                batch.slice(start, end - start), percent
            )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Deduplicate by id, then keep the lowest-id row of each component, preserving all columns."""
    components = JaccardJoin(docs, shingle_words, percent).components()
    return exclude_ids(
        deduplicate_by_id(docs), components.filter("doc_id != component_id")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and component at a 0.8 Jaccard threshold."""
    return JaccardJoin(read_input(spark, data_dir, "documents")).components()
