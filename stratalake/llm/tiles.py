"""Tiled all-pairs set similarity within each candidate group.

Each set is shuffled once per block it is compared with rather than once per pair, and the
intersection sizes between two blocks are a matrix product. Every pair is still verified exactly,
using all of its tokens.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalake.llm.arrays import (
    counts_to_offsets,
    from_list_array,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from stratalake.llm.tasks import reduce_buckets

TOKENS_PER_BLOCK = 1 << 19
# Fixed per-set overhead, in tokens, so that blocks of small sets are bounded too.
SET_TOKENS = 256
# Once a token is shared by one in this many of a tile's pairs, matrix multiplication is cheaper
# than enumerating the pairs.
PAIRS_PER_MEETING = 512
COLUMNS_PER_STEP = 1 << 10
MEETINGS_PER_STEP = 1 << 20


def find_edges_by_tile(sets: DataFrame, percent: int) -> DataFrame:
    """Find edges (``doc_id``, ``other_id``) between components with similar sets in the same group.

    ``sets`` has ``doc_id``, ``component``, ``size`` and ``tokens``. Sets are grouped by ``home``,
    and an outside set is one whose ``component`` differs from its ``home``. ``weight`` and
    ``outside_weight`` are the sums of ``size + SET_TOKENS`` over the group and its outside sets.
    """
    num_rows, num_cols = (
        F.ceil(sets[name] / TOKENS_PER_BLOCK) for name in ("outside_weight", "weight")
    )
    # Replicate every set across one column of tiles, and each outside set across one row as well.
    sides = F.expr("IF(component = home, array(false), array(false, true))")
    is_outside = F.col("outside")
    other_block = F.col("met")
    doc_hash = F.xxhash64("doc_id")
    replicated = sets.withColumn("outside", F.explode(sides)).withColumn(
        "met",
        F.explode(
            F.sequence(F.lit(0), F.when(is_outside, num_cols).otherwise(num_rows) - 1)
        ),
    )
    tile_row = F.when(is_outside, F.pmod(doc_hash, num_rows)).otherwise(other_block)
    tile_col = F.when(is_outside, other_block).otherwise(F.pmod(doc_hash, num_cols))
    tile_key = F.xxhash64("home", tile_row, tile_col).alias("bucket")
    tiles = replicated.select(tile_key, "outside", "component", "size", "tokens")
    return reduce_buckets(
        tiles, partial(_find_tile_edges, percent), "doc_id long, other_id long"
    )


def _find_tile_edges(percent: int, _: int, tile: pa.Table) -> pa.RecordBatch:
    is_outside = tile["outside"].to_numpy()
    sizes = tile["size"].to_numpy()
    scores = intersection_sizes(
        *from_list_array(tile["tokens"].combine_chunks()), is_outside
    )
    scores *= 100 + percent
    scores -= percent * sizes[~is_outside]
    rows, columns = np.nonzero(scores >= percent * sizes[is_outside, None])
    component_ids, component_idx = np.unique(
        tile["component"].to_numpy(), return_inverse=True
    )
    adjacency = np.zeros((len(component_ids), len(component_ids)), bool)
    adjacency[component_idx[is_outside][rows], component_idx[~is_outside][columns]] = (
        True
    )
    src, dst = np.nonzero(np.triu(adjacency | adjacency.T, 1))
    return pa.record_batch(
        {"doc_id": component_ids[src], "other_id": component_ids[dst]}
    )


def intersection_sizes(
    tokens: np.ndarray, offsets: np.ndarray, is_row: np.ndarray
) -> np.ndarray:
    """Return the matrix of intersection sizes between the ``is_row`` sets and the remaining sets."""
    order = np.argsort(tokens)
    set_idx = parent_indices(offsets)[order]
    token_offsets = run_offsets(tokens[order])
    token_ids = parent_indices(token_offsets)
    sides = (is_row, ~is_row)
    # Build an inverted index for each side: distinct token -> sets that contain it.
    postings = [(np.cumsum(side) - 1)[set_idx[side[set_idx]]] for side in sides]
    counts = [
        np.bincount(token_ids[side[set_idx]], minlength=len(token_offsets) - 1)
        for side in sides
    ]
    starts = [counts_to_offsets(count) for count in counts]
    overlaps = np.zeros([side.sum() for side in sides], np.int64)

    def get_postings(side: int, selected: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = counts[side][selected]
        return postings[side][concat_ranges(starts[side][selected], n)], parent_indices(
            counts_to_offsets(n)
        )

    def build_incidence_matrix(side: int, selected: np.ndarray) -> np.ndarray:
        matrix = np.zeros((overlaps.shape[side], len(selected)), np.float32)
        matrix[get_postings(side, selected)] = 1
        return matrix

    pair_counts = counts[0] * counts[1]
    is_common = pair_counts * PAIRS_PER_MEETING > overlaps.size
    common = np.flatnonzero(is_common)
    rare = np.flatnonzero(~is_common & (pair_counts > 0))
    for start in range(0, len(common), COLUMNS_PER_STEP):
        chunk = common[start : start + COLUMNS_PER_STEP]
        overlaps += (
            build_incidence_matrix(0, chunk) @ build_incidence_matrix(1, chunk).T
        ).astype(np.int32)
    for start, end in pairwise(
        run_offsets(np.cumsum(pair_counts[rare]) // MEETINGS_PER_STEP)
    ):
        rows, token_idx = get_postings(0, rare[start:end])
        columns, posting_idx = get_postings(1, rare[start:end][token_idx])
        np.add.at(overlaps.ravel(), rows[posting_idx] * overlaps.shape[1] + columns, 1)
    return overlaps
