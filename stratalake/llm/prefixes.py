"""Prefix-filter signatures for Jaccard similarity joins, using combinations of frequent tokens.

Implements the partitioned k-wise scheme of Wang et al., "Local Similarity Search for Unstructured
Text" (SIGMOD 2016). All sets use one global token order, rarest first. A token's frequency class
determines k, the number of tokens per signature. Each class is hash-partitioned into groups, and
tokens combine only within a group. A candidate that shares no signature from a group shares at most
k - 1 of its tokens. The prefix is therefore extended until a candidate that shares none of its
signatures would be missing more tokens than the threshold allows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from stratalake.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    from_list_array,
    mix64,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from stratalake.llm.postings import MAX_COUNT

# Minimum document frequencies at which a token is indexed in pairs and in triples, respectively.
CLASS_BOUNDARIES = (8, MAX_COUNT)
SIGNATURE_SCHEMA = "signature long, doc_id long, size long, reach long"


def compute_signatures(
    sets: pa.RecordBatch, threshold_percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield signatures for sets given by ``size`` and their recurring ``tokens`` and ``counts``.

    Any two sets with at least ``threshold_percent`` similarity share a signature. At their first
    shared signature, each set's ``reach`` is an upper bound on their overlap.

    Larger sets need more groups, so the grouping depends on a power-of-two size band. A pair is
    matched in its smaller set's band, so each set emits signatures for every band in which it could
    be matched.
    """
    sizes = sets["size"].to_numpy()
    band = np.frexp(sizes)[1].astype(np.int64) - 1
    min_match_size = _ceil_percent(sizes, threshold_percent)
    while (eligible := (band >= 0) & (2 << np.maximum(band, 0) > min_match_size)).any():
        yield _band_signatures(sets.filter(eligible), band[eligible], threshold_percent)
        band = band - 1


def _band_signatures(
    sets: pa.RecordBatch, band: np.ndarray, threshold_percent: int
) -> pa.RecordBatch:
    (tokens, offsets), (counts, _) = from_list_array(sets["tokens"]), from_list_array(
        sets["counts"]
    )
    sizes = sets["size"].to_numpy()
    set_index = parent_indices(offsets)

    # Each group id leaves up to three tokens inactive: one for pairs and two for triples. Enough
    # must remain for a full prefix; sets too small for one group use only single-token signatures.
    n_groups = ((_ceil_percent(1 << band, threshold_percent) - 1) // 6)[set_index]
    n_extra_tokens = np.where(
        n_groups > 0, np.searchsorted(CLASS_BOUNDARIES, counts, "right"), 0
    )
    group = np.where(n_extra_tokens > 0, tokens % np.maximum(n_groups, 1), 0)
    group_order = np.lexsort((group, n_extra_tokens, set_index))
    group_sizes = np.diff(
        run_offsets(
            set_index[group_order], n_extra_tokens[group_order], group[group_order]
        )
    )
    rank_in_group = concat_ranges(0, group_sizes)

    # A token is active once its group holds enough earlier tokens to form a signature with it.
    active = np.empty(len(tokens), bool)
    active[group_order] = rank_in_group >= n_extra_tokens[group_order]
    active_before = counts_to_offsets(active)
    max_overlap = (np.diff(offsets) + active_before[offsets[:-1]])[
        set_index
    ] - active_before[:-1]
    in_prefix = active & (
        max_overlap >= _ceil_percent(sizes, threshold_percent)[set_index]
    )

    # Build each combination backward from its last token, adding earlier tokens of the same group.
    position = np.flatnonzero(in_prefix[group_order])
    last_index = group_order[position]
    signature = band[set_index[last_index]].view(np.uint64)
    last_indices, signatures = [], []
    for n_added in range(len(CLASS_BOUNDARIES) + 1):
        signature = mix64(
            signature * GOLDEN_GAMMA + tokens[group_order[position]].view(np.uint64)
        )
        complete = n_extra_tokens[last_index] == n_added
        last_indices.append(last_index[complete])
        signatures.append(signature[complete])
        n_choices = np.where(complete, 0, rank_in_group[position])
        position = concat_ranges(position - n_choices, n_choices)
        last_index = np.repeat(last_index, n_choices)
        signature = np.repeat(signature, n_choices)

    last_index = np.concatenate(last_indices)
    return pa.record_batch(
        {
            "signature": np.concatenate(signatures).view(np.int64),
            "doc_id": sets["doc_id"].take(set_index[last_index]),
            "size": sizes[set_index[last_index]],
            "reach": max_overlap[last_index],
        }
    )


def _ceil_percent(sizes: np.ndarray, percent: int) -> np.ndarray:
    return -(-sizes * percent // 100)
