"""Distributed, depth-limited suffix sorting using the difference cover modulo 3 (DC3).

This is the skew algorithm of Kärkkäinen and Sanders, "Simple Linear Work Suffix Array Construction"
(ICALP 2003), with each sort implemented as a distributed sample sort:

1. Sort the triples at positions 1 and 2 modulo 3 and assign them lexicographic names
   (order-preserving integer ids).
2. Recursively rank the string of names to a third of the depth. This ranks the sample suffixes.
3. Merge all suffixes. Any two reach sample positions together within two steps, so a comparison
   needs at most two symbols, one sample rank and the few symbols beyond that rank's depth.
4. Report adjacent suffixes with equal prefixes as repeats.

Strings are concatenated into blocks, one block per row. Prefixes never cross string boundaries, so
names are a block's only dependency on other blocks. Each block deduplicates its records before the
shuffle, so a range partition gets at most one copy per block of even the most frequent prefix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalake.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    run_start_mask,
    concat_ranges,
)
from stratalake.llm.corpus import store
from stratalake.llm.sorting import dense_ranks, sort_records
from stratalake.llm.tasks import (
    RecordLayout,
    map_batches,
    pack_integers,
    reduce_buckets,
    unpack_integers,
    byte_width,
)
from stratalake.runtime import new_scratch_path
from stratalake.sources.storage import StorageDirectory

BLOCK_BYTES = 1 << 19
SAMPLES_PER_BLOCK = 32
# Capacity of a range partition, as a multiple of its expected record count.
RANGE_SLACK = 8
# Recursion base case: prefixes of at most this many symbols are sorted directly.
DIRECT_DEPTH = 10

# For each residue modulo 3, the two offsets (0 to 2) that lead to sample positions.
SAMPLE_STEPS = np.array([[1, 2], [0, 1], [0, 2]])

Block = dict
Records = list[np.ndarray]


@dataclass(frozen=True)
class RecursionLevel:
    """One recursion level, with accessors for a block's symbols and its mask of suffixes to rank."""

    depth: int
    width: int
    symbols: Callable[[Block], np.ndarray]
    wanted: Callable[[Block], np.ndarray]


@dataclass(frozen=True)
class SortOrder:
    """Defines how to build and compare sort records for selected positions in each block.

    ``rank`` returns the zero-based dense rank of each record within its input.
    """

    widths: Sequence[int]
    positions: Callable[[Block], np.ndarray]
    records: Callable[[Block, np.ndarray], Records]
    rank: Callable[[Records], np.ndarray]


def repeated_prefixes(strings: DataFrame, depth: int) -> DataFrame:
    """Find suffixes that share their first ``depth`` bytes with an earlier suffix.

    ``strings`` has a unique zero-based ``number``, binary ``data`` of at least ``depth`` bytes, and
    an ``affinity``. Strings with equal affinity are co-located, which reduces shuffle volume when
    they are similar. "Earlier" compares the string number, then the offset. The result has one row
    per run of such suffixes: the ``number`` and the inclusive offsets ``first`` and ``last``.
    """
    spark = strings.sparkSession
    sorter = _SuffixSorter(StorageDirectory(spark, new_scratch_path(spark, "suffixes")))
    sorted_strings = strings.orderBy("affinity", "number").select("number", "data")
    block_bytes = BLOCK_BYTES
    sorter.advance(
        map_batches(
            sorted_strings,
            lambda batches: _build_blocks(batches, block_bytes),
            "bucket long, numbers array<long>, lengths array<long>, text binary",
        )
    )
    return sorter.repeats(depth)


def _build_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    def iter_groups():
        group, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                group.append(row)
                size += len(row["data"])
                if size >= block_bytes:
                    yield group
                    group, size = [], 0
        if group:
            yield group

    for block_id, group in enumerate(
        iter_groups(), TaskContext.get().partitionId() << 32
    ):
        yield pa.record_batch(
            {
                "bucket": [block_id],
                "numbers": [[row["number"] for row in group]],
                "lengths": [[len(row["data"]) for row in group]],
                "text": [b"".join(row["data"] for row in group)],
            }
        )


class _SuffixSorter:
    """Manages the block table, adding and dropping name columns as the recursion proceeds."""

    def __init__(self, scratch_dir: StorageDirectory) -> None:
        self._folder = scratch_dir
        self._stored = ExitStack()
        self.blocks: DataFrame | None = None

    def advance(self, blocks: DataFrame) -> None:
        """Materialize the new blocks, then delete the previous version they were derived from."""
        previous, self._stored = self._stored, ExitStack()
        workspace = self._stored.enter_context(self._folder.workspace())
        self.blocks = store(blocks, f"{workspace.path}/blocks")
        previous.close()

    def repeats(self, depth: int) -> DataFrame:
        """Merge all suffixes and return all but the earliest of each group with equal prefixes."""
        max_string_id, max_length = self.blocks.agg(
            F.max(F.array_max("numbers")), F.max(F.array_max("lengths"))
        ).first()
        stride = max((max_length or 0) - depth + 2, 1)
        origin_width = byte_width(((max_string_id or 0) + 1) * stride)
        response_layout = RecordLayout(origin=origin_width)

        def get_origins(block):
            counts = np.array(block["lengths"]) - depth + 1
            return concat_ranges(np.array(block["numbers"]) * stride, counts)

        def get_required_mask(block):
            lengths = np.array(block["lengths"])
            counts = np.column_stack(
                [lengths - depth + 1, np.full_like(lengths, depth - 1)]
            )
            return np.repeat(np.tile([True, False], len(lengths)), counts.ravel())

        def find_earliest(_, ranks, offsets, origins):
            first_idx = np.flatnonzero(origins == _min_per_rank(ranks, origins)[ranks])
            return origins[first_idx], np.searchsorted(first_idx, offsets)

        def find_repeat_runs(block, rows):
            origins = np.sort(get_origins(block))
            origins = np.delete(
                origins,
                np.searchsorted(origins, np.sort(response_layout.unpack(rows)[0])),
            )
            is_run_start = run_start_mask(origins - np.arange(len(origins)))
            string_ids, starts = np.divmod(origins[is_run_start], stride)
            return {
                "number": string_ids,
                "first": starts,
                "last": origins[np.roll(is_run_start, -1)] % stride,
            }

        top_level = RecursionLevel(
            depth,
            1,
            lambda block: np.frombuffer(block["text"], np.uint8),
            get_required_mask,
        )
        order, _ = self._suffix_order(top_level)
        splitters, _ = self._splitters(order)
        earliest_df = self._sort(
            order, splitters, find_earliest, response_layout, get_origins, origin_width
        )
        strings = self.blocks.select("bucket", "numbers", "lengths")
        result = store(
            _map_blocks_with_responses(
                strings,
                earliest_df,
                find_repeat_runs,
                "number long, first long, last long",
            )
        )
        self._stored.close()
        return result

    def _suffix_order(self, level: RecursionLevel) -> tuple[SortOrder, list[str]]:
        """Return the sort order for a level's suffixes and the block columns added to support it."""
        if level.depth <= DIRECT_DEPTH:
            return _prefix_order(level, level.depth, _required_positions(level)), []

        triple_order = _prefix_order(
            level, 3, lambda block: _sample_positions(len(level.wanted(block)))
        )
        if level.width == 1:
            # Three bytes read as an integer are already an order-preserving name.
            temp_cols, width = [], 3

            def get_names(block):
                return _byte_triples(level.symbols(block).astype(np.uint8).tobytes())

        else:
            temp_cols = [f"names_{level.depth}"]
            get_names, width = self._name(triple_order, temp_cols[0], [])

        reduced_level = RecursionLevel(
            (level.depth - 2) // 3,
            width,
            get_names,
            lambda block: _required_sample_mask(level.wanted(block)),
        )
        reduced_order, added_cols = self._suffix_order(reduced_level)
        rank_col = f"ranks_{level.depth}"
        get_ranks, rank_width = self._name(
            reduced_order, rank_col, [*temp_cols, *added_cols]
        )
        return _merge_order(level, get_ranks, rank_width, 3 * reduced_level.depth), [
            rank_col
        ]

    def _name(
        self, order: SortOrder, output_col: str, drop_cols: list[str]
    ) -> tuple[Callable, int]:
        """Write the records' lexicographic names to ``output_col`` and drop ``drop_cols``.

        Returns an accessor for a block's names, and their byte width. Each range partition gets a
        disjoint interval of names, so it does not have to wait for the other partitions' counts.
        """
        splitters, max_records = self._splitters(order)
        capacity = RANGE_SLACK * max(max_records, SAMPLES_PER_BLOCK)
        width = byte_width((len(splitters[0]) + 1) * capacity)
        response_layout = RecordLayout(name=width)
        base_schema = self.blocks.drop(*drop_cols).schema

        def assign_names(range_id, ranks, offsets):
            if ranks.max() >= capacity:
                raise OverflowError(
                    f"Range {range_id} of a sort has over {capacity} distinct records"
                )
            return range_id * capacity + ranks, offsets

        def attach_names(block, rows):
            # Once sorted, the names can be indexed by the block-local dense ranks.
            names = np.sort(response_layout.unpack(rows)[0])
            local_ranks = order.rank(order.records(block, order.positions(block)))
            block[output_col] = pack_integers(names[local_ranks], width)
            return {key: [block[key]] for key in [*base_schema.names, output_col]}

        # Materialize the names first so the record shuffle is released before the block shuffle.
        with self._folder.workspace() as workspace:
            names_df = store(
                self._sort(order, splitters, assign_names, response_layout),
                f"{workspace.path}/names",
            )
            self.advance(
                _map_blocks_with_responses(
                    self.blocks,
                    names_df,
                    attach_names,
                    f"{base_schema.toDDL()}, {output_col} binary",
                )
            )
        return lambda block: unpack_integers(block[output_col], width), width

    def _splitters(self, order: SortOrder) -> tuple[Records, int]:
        """Return splitters for as many ranges as blocks, and the maximum record count per block."""
        layout = _build_layout(order, count=8)

        def sample_block(block):
            positions = order.positions(block)
            sampled = np.random.default_rng(block["bucket"]).choice(
                positions, SAMPLES_PER_BLOCK
            )
            counts = np.full(len(sampled), len(positions))
            return layout.pack(
                np.zeros_like(sampled), *order.records(block, sampled), counts
            )

        *records, counts = layout.unpack(
            _map_blocks(self.blocks, sample_block, layout.schema).toArrow()
        )
        splitter_idx = np.argsort(order.rank(records))[
            SAMPLES_PER_BLOCK::SAMPLES_PER_BLOCK
        ]
        return [field[splitter_idx] for field in records], int(counts.max(initial=0))

    def _sort(
        self,
        order: SortOrder,
        splitters: Records,
        build_response: Callable[..., tuple[np.ndarray, np.ndarray]],
        response_layout: RecordLayout,
        get_origins: Callable[[Block], np.ndarray] | None = None,
        origin_width: int = 0,
    ) -> DataFrame:
        """Range-partition each block's distinct records, rank them, and return per-block responses.

        ``build_response`` receives the range id, each record's rank, and the offsets that delimit
        each source block's records. With ``get_origins``, it also receives each record's minimum
        origin within its block. It returns the values for the single field of ``response_layout``
        and their per-block offsets.
        """
        layout = _build_layout(
            order, **({"origin": origin_width} if get_origins else {})
        )
        ((response_col, response_width),) = response_layout.widths.items()
        splitters_bc = self.blocks.sparkSession.sparkContext.broadcast(splitters)

        def partition_block(block):
            records = order.records(block, order.positions(block))
            combined = [
                np.concatenate([field, splitter_field.astype(field.dtype)])
                for field, splitter_field in zip(records, splitters_bc.value)
            ]
            ranks, splitter_ranks = np.split(order.rank(combined), [len(records[0])])
            row_idx = np.full(ranks.max() + 1, -1)
            row_idx[ranks] = np.arange(len(ranks))
            distinct_ranks = np.flatnonzero(row_idx >= 0)
            row_idx = row_idx[distinct_ranks]
            fields = [field.take(row_idx) for field in records]
            if get_origins:
                fields.append(_min_per_rank(ranks, get_origins(block))[distinct_ranks])
            rows = layout.pack(np.searchsorted(splitter_ranks, distinct_ranks), *fields)
            return rows.append_column("sender", pa.array([block["bucket"]] * len(rows)))

        def rank_range(range_id, rows):
            fields = layout.unpack(rows)
            ranks = order.rank(list(map(_downcast, fields, order.widths)))
            offsets = counts_to_offsets(
                pc.binary_length(rows["field_0"]).to_numpy() // order.widths[0]
            )
            values, offsets = build_response(
                range_id, ranks, offsets, *fields[len(order.widths) :]
            )
            packed = to_binary_array(
                pack_integers(values, response_width), offsets * response_width
            )
            return pa.record_batch(
                {"bucket": rows["sender"].to_numpy(), response_col: packed}
            )

        bucketed_df = _map_blocks(
            self.blocks, partition_block, f"{layout.schema}, sender long"
        )
        return reduce_buckets(bucketed_df, rank_range, response_layout.schema)


def _build_layout(order: SortOrder, **extra_widths: int) -> RecordLayout:
    return RecordLayout(
        **{f"field_{n}": width for n, width in enumerate(order.widths)}, **extra_widths
    )


def _map_blocks(
    blocks: DataFrame, func: Callable[[Block], pa.RecordBatch], schema: str
) -> DataFrame:
    def process_batches(batches):
        for batch in batches:
            for row in range(len(batch)):
                yield func(batch.slice(row, 1).to_pylist()[0])

    return map_batches(blocks, process_batches, schema)


def _map_blocks_with_responses(
    blocks: DataFrame, responses: DataFrame, func: Callable, schema: str
) -> DataFrame:
    """Cogroup each block with its responses and apply ``func``."""
    cogrouped = blocks.groupBy("bucket").cogroup(responses.groupBy("bucket"))
    return cogrouped.applyInArrow(
        lambda block, rows: pa.table(func(block.to_pylist()[0], rows)), schema
    )


def _min_per_rank(ranks: np.ndarray, values: np.ndarray) -> np.ndarray:
    min_values = np.full(ranks.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_values, ranks, values)
    return min_values


def _sample_positions(length: int) -> np.ndarray:
    """Return the sample positions in reduced-string order: residue 1, then residue 2."""
    return np.concatenate([np.arange(1, length, 3), np.arange(2, length, 3)])


def _required_sample_mask(required: np.ndarray) -> np.ndarray:
    """Return a mask of the reduced-string suffixes at most two positions after a required suffix."""
    reachable = required.copy()
    reachable[1:] |= required[:-1]
    reachable[2:] |= required[:-2]
    return np.concatenate([reachable[1::3], reachable[2::3]])


def _required_positions(level: RecursionLevel) -> Callable[[Block], np.ndarray]:
    return lambda block: np.flatnonzero(level.wanted(block))


def _byte_triples(data: bytes) -> np.ndarray:
    """Read the three bytes at each sample position as a big-endian integer."""
    words = np.ndarray(len(data), ">u4", data + bytes(3), strides=(1,))
    return np.concatenate([words[1::3], words[2::3]]) >> 8


def _downcast(values: np.ndarray, width: int) -> np.ndarray:
    """Cast to the smallest dtype that holds ``width`` bytes, which is faster to permute."""
    return values.astype(np.min_scalar_type((1 << 8 * width) - 1), copy=False)


def _prefix_order(
    level: RecursionLevel, length: int, get_positions: Callable[[Block], np.ndarray]
) -> SortOrder:
    """Build a lexicographic sort order on the ``length`` symbols starting at each position."""

    def build_records(block, positions):
        symbols = np.pad(_downcast(level.symbols(block), level.width), (0, length))
        return [symbols[step:].take(positions) for step in range(length)]

    return SortOrder([level.width] * length, get_positions, build_records, dense_ranks)


def _merge_order(
    level: RecursionLevel,
    get_sample_ranks: Callable[[Block], np.ndarray],
    rank_width: int,
    ranked: int,
) -> SortOrder:
    """Build the sort order for all suffixes from sample ranks that cover ``ranked`` symbols.

    Each record holds the residue, two leading symbols, two sample ranks and the trailing symbols.
    """
    trailing = range(ranked, level.depth)
    widths = [1, *[level.width] * 2, *[rank_width] * 2, *[level.width] * len(trailing)]

    def build_records(block, positions):
        symbols = _downcast(level.symbols(block), level.width)
        sample_ranks = _downcast(get_sample_ranks(block), rank_width)
        has_rank = _required_sample_mask(level.wanted(block))
        reduced = np.zeros(len(has_rank), sample_ranks.dtype)
        ranks = np.zeros(len(symbols), sample_ranks.dtype)
        reduced[has_rank] = sample_ranks
        ranks[1::3], ranks[2::3] = np.split(reduced, [len(ranks[1::3])])
        residues = (positions - positions // 3 * 3).astype(np.uint8)
        return [
            residues,
            *(symbols[step:].take(positions) for step in (0, 1)),
            *(ranks.take(positions + steps.take(residues)) for steps in SAMPLE_STEPS.T),
            *(symbols[step:].take(positions) for step in trailing),
        ]

    return SortOrder(widths, _required_positions(level), build_records, _merged_ranks)


def _merged_ranks(fields: Records) -> np.ndarray:
    """Compute dense ranks for the records built by ``_merge_order``.

    Each step sorts the two residue classes that reach sample positions at that offset. A suffix is
    compared with its own class twice and with each other class once, so weighting the other classes
    by two gives twice the number of smaller suffixes.
    """
    rows = [np.flatnonzero(fields[0] == residue) for residue in range(3)]
    groups = [[field.take(indices) for field in fields[1:]] for indices in rows]
    doubled_ranks = [np.zeros(len(indices), np.int64) for indices in rows]

    def sort_key(residue, step):
        prefix = groups[residue][:2]
        sample_ranks = groups[residue][2:4]
        tail = groups[residue][4:]
        return [
            *prefix[:step],
            sample_ranks[SAMPLE_STEPS[residue].tolist().index(step)],
            *tail[step:],
        ]

    for step in range(3):
        left, right = np.flatnonzero((SAMPLE_STEPS == step).any(axis=1))
        order, is_run_start = sort_records(
            [*map(np.concatenate, zip(sort_key(left, step), sort_key(right, step)))]
        )
        is_left = order < len(rows[left])
        run_starts = np.flatnonzero(is_run_start)
        num_left_before = np.cumsum(is_left).take(run_starts) - is_left.take(run_starts)
        run_ids = np.empty(len(order), np.int64)
        run_ids[order] = np.cumsum(is_run_start) - 1
        doubled_ranks[left] += (2 * run_starts - num_left_before).take(
            run_ids[: len(rows[left])]
        )
        doubled_ranks[right] += (run_starts + num_left_before).take(
            run_ids[len(rows[left]) :]
        )

    ranks = np.empty(len(fields[0]), np.int64)
    for indices, counts in zip(rows, doubled_ranks):
        ranks[indices] = counts >> 1
    rank_exists = np.zeros(len(ranks), bool)
    rank_exists[ranks] = True
    return np.cumsum(rank_exists).take(ranks) - 1
