"""Vectorized tokenization and hashing for batches of texts stored in a single byte buffer."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from stratalake.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    counts_to_offsets,
    run_start_mask,
    mix64,
    concat_ranges,
    sum_lists,
    unaligned_words,
)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_classes(*patterns: bytes) -> bytes:
    """Map each byte value to the 1-based index of its first matching pattern, or 0 if none match."""
    return bytes(
        next(
            (
                n
                for n, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([value]))
            ),
            0,
        )
        for value in range(256)
    )


@dataclass(frozen=True)
class TextBatch:
    """A batch of UTF-8 texts, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBatch:
        """Build a batch from a string or binary column, treating nulls as empty texts."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int32, len(column) + 1, 4 * column.offset)
        bounds = bounds.astype(np.int64)
        return cls(
            bytes(memoryview(data or b"")[bounds[0] : bounds[-1]]), bounds - bounds[0]
        )

    def lowered(self) -> TextBatch:
        """Return a copy with ASCII letters lowercased."""
        return TextBatch(self.data.lower(), self.bounds)

    def translated(self, table: bytes) -> np.ndarray:
        """Map each byte through the lookup ``table``."""
        return np.frombuffer(self.data.translate(table), np.uint8)

    def words(self, class_table: bytes) -> WordBatch:
        """Tokenize into maximal runs of bytes of the same class, skipping class 0."""
        class_ids = self.translated(class_table)
        is_boundary = np.append(run_start_mask(class_ids), True)
        is_boundary[self.bounds] = True
        offsets = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(class_ids[offsets[:-1]])
        starts = offsets[word_runs]
        return WordBatch(
            self.data,
            starts,
            offsets[word_runs + 1],
            np.searchsorted(starts, self.bounds),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each text."""
        return _hash_slices(self.data, self.bounds[:-1], self.bounds[1:])


@dataclass(frozen=True)
class WordBatch:
    """Tokenized texts: word ``j`` is ``data[starts[j]:ends[j]]``; ``bounds`` groups words by text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return _hash_slices(self.data, self.starts, self.ends)

    def spell(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as a binary column."""
        lengths = self.ends[indices] - self.starts[indices]
        word_bytes = np.frombuffer(self.data, np.uint8)[
            concat_ranges(self.starts[indices], lengths)
        ]
        return to_binary_array(word_bytes, counts_to_offsets(lengths))


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` words starting at each word, ignoring text boundaries."""
    ngrams = hashes.copy()
    for step in range(1, length):
        ngrams *= GOLDEN_GAMMA
        ngrams[:-step] += hashes[step:]
    return mix64(ngrams)


def _hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash slices eight bytes at a time; most words need only the first eight."""
    chunks = unaligned_words(data)
    lengths = ends - starts
    hashes = mix64(
        chunks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_idx = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_idx] - 1) // 8
    slice_idx = np.repeat(long_idx, tail_counts)
    offsets = 8 * concat_ranges(1, tail_counts)
    tail = (
        chunks[starts[slice_idx] + offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[slice_idx] - offsets, 8)]
    )
    hashes[long_idx] += sum_lists(
        mix64(mix64(tail) + offsets.view(np.uint64)), counts_to_offsets(tail_counts)
    )
    return mix64(hashes)
