"""In-memory sorting of multi-field integer records within a task.

NumPy sorts plain integers with SIMD instructions, several times faster than ``argsort``. To exploit
this, each record's leading bits are packed into one word with its row index and the words are
sorted. Only records that tie on this prefix but differ in later bits are sorted again.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from stratalake.llm.arrays import run_start_mask, concat_ranges


def sort_records(fields: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable lexicographic sort indices for records with non-negative fields.

    Also returns a mask, in sorted order, of the records that differ from their predecessor.
    """
    num_rows = len(fields[0])
    row_bits = num_rows.bit_length()
    keys, remaining_fields = _leading_bits(fields, 64 - row_bits)
    keys <<= row_bits
    keys |= np.arange(num_rows, dtype=np.uint64)
    keys.sort()
    order = (keys & ((1 << row_bits) - 1)).view(np.int64)
    keys >>= row_bits
    is_run_start = run_start_mask(keys)

    if remaining_fields and len(
        tie_idx := _unsettled(order, is_run_start, remaining_fields)
    ):
        rows = order[tie_idx]
        run_ids = np.cumsum(is_run_start[tie_idx])
        tie_order, is_run_start[tie_idx] = sort_records(
            [run_ids, *(field.take(rows) for field in remaining_fields)]
        )
        order[tie_idx] = rows[tie_order]
    return order, is_run_start


def dense_ranks(fields: Sequence[np.ndarray]) -> np.ndarray:
    """Return the zero-based dense rank of each record."""
    order, is_run_start = sort_records(fields)
    is_run_start[:1] = False
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(is_run_start)
    return ranks


def _leading_bits(
    fields: Sequence[np.ndarray], available_bits: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Pack the first ``available_bits`` significant bits of each record into a sort key.

    Returns the keys and the remaining fields.
    """
    keys = np.zeros(len(fields[0]), np.uint64)
    for i, field in enumerate(fields):
        bits = int(field.max(initial=0)).bit_length()
        overflow_bits = max(bits - available_bits, 0)
        keys <<= bits - overflow_bits
        keys |= (field >> overflow_bits if overflow_bits else field).astype(np.uint64)
        if overflow_bits:
            return keys, [field & ((1 << overflow_bits) - 1), *fields[i + 1 :]]
        available_bits -= bits
    return keys, []


def _unsettled(
    order: np.ndarray, is_run_start: np.ndarray, remaining_fields: Sequence[np.ndarray]
) -> np.ndarray:
    """Return all sorted positions in tied runs whose records differ in ``remaining_fields``."""
    tie_idx = np.flatnonzero(~is_run_start)
    current = order[tie_idx]
    previous = order[tie_idx - 1]
    differs = np.zeros(len(tie_idx), bool)
    for field in remaining_fields:
        differs |= field.take(current) != field.take(previous)
    # Every earlier position that is not a tie starts a run, so counting them gives the run id.
    mismatch_idx = np.flatnonzero(differs)
    run_ids = tie_idx[mismatch_idx] - mismatch_idx - 1
    run_ids = run_ids[run_start_mask(run_ids)]
    offsets = np.append(np.flatnonzero(is_run_start), len(is_run_start))
    return concat_ranges(offsets[run_ids], offsets[run_ids + 1] - offsets[run_ids])
