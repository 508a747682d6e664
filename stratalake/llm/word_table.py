"""A distributed vocabulary table of any size, keyed by token hash, with a row of sums per word.

Rows for the most frequent (hot) words are broadcast to every task. Texts are partitioned into
groups of bounded size, and each group looks up each remaining (cold) word once, in the bucket that
holds it. The choice of hot words affects shuffle volume, never the results.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratalake.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    to_list_array,
    run_offsets,
)
from stratalake.llm.corpus import store, text_or_empty
from stratalake.llm.tasks import (
    RecordLayout,
    bucket_count,
    map_batches,
    map_texts,
    reduce_buckets,
)
from stratalake.llm.texts import TextBatch
from stratalake.llm.vocabulary import (
    NUM_SHAPES,
    TOKEN_BYTES,
    word_shape_ids,
    count_tokens,
)

# Words seen only once serve as a proxy for out-of-vocabulary words, which can only be
# distinguished by word shape.
MIN_COUNT = 2
MAX_HOT_WORDS = 250_000
TEXT_BYTES_PER_GROUP = 8 << 20
# Per-row overhead added to the text size, so that groups of short texts are bounded too.
ROW_BYTES = 128
TOKENS_PER_BUCKET = 2 << 20
WORDS_PER_BUCKET = 50_000
# Each extra pass rereads the texts and reshuffles the table, but keeps fewer texts on disk at once.
MAX_PASSES = 4
GROUPS_PER_PASS = 6
PACKED_PARTS = 32

PARTIAL_SUMS = "bucket long, numbers binary, sums binary"
_ANSWERS = "bucket long, source long, numbers binary, sums binary"
_QUESTIONS = RecordLayout(asker=4, key=8)
_HEADER = struct.Struct("<QB")


@dataclass(frozen=True)
class TokenEntries:
    """Maps token ``i`` to row ``places[i]`` of ``numbers`` and ``sums``.

    The last row belongs to the boundary token.
    """

    places: np.ndarray
    numbers: np.ndarray
    sums: np.ndarray


@dataclass(frozen=True)
class TextGroup:
    """A group of texts, with their passthrough columns and token offsets, hashes and entries."""

    columns: dict[str, pa.Array]
    bounds: np.ndarray
    hashes: np.ndarray
    entries: TokenEntries


@dataclass(frozen=True)
class VocabularyIndex:
    """The index broadcast to every task: each bucket's first word id, and the hot word hashes.

    ``numbers`` (word ids) and ``sums`` cover the word shapes, the hot words and the boundary token,
    in that order. The first bucket holds the shapes, the last holds the boundary token, and every
    other bucket holds a range of hashes.
    """

    offsets: np.ndarray
    hashes: np.ndarray
    numbers: np.ndarray
    sums: np.ndarray

    def __getstate__(self) -> dict:
        """Compress the sums for serialization, since every executor stores a broadcast on disk."""
        chunks = np.array_split(self.sums, PACKED_PARTS)
        return {
            **vars(self),
            "sums": (self.sums.shape, self.sums.dtype, _compress_arrays(chunks)),
        }

    def __setstate__(self, state: dict) -> None:
        shape, dtype, packed = state["sums"]
        sums = np.empty(shape, dtype)
        for chunk, values in zip(
            np.array_split(sums, len(packed)), _decompress_arrays(packed)
        ):
            chunk[:] = values.reshape(chunk.shape)
        vars(self).update(state, sums=sums)

    def bucket_of(self, numbers: np.ndarray) -> np.ndarray:
        """Return the bucket that holds each word id in ``numbers``."""
        return np.searchsorted(self.offsets, numbers, "right") - 1

    def deal(self, numbers: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        """Partition word ids and their sums by bucket into ``PARTIAL_SUMS`` rows.

        ``numbers`` must be distinct, with one row of ``sums`` each.
        """
        order = np.argsort(numbers)
        buckets = self.bucket_of(numbers[order])
        runs = run_offsets(buckets)
        parts = [order[start:end] for start, end in pairwise(runs)]
        packed = (
            _compress_arrays(values[part] for part in parts)
            for values in (numbers, sums)
        )
        return pa.record_batch(
            [buckets[runs[:-1]], *packed], ["bucket", "numbers", "sums"]
        )

    def totals(self, bucket: int, rows: pa.Table, width: int) -> np.ndarray:
        """Aggregate a bucket's partial-sum ``rows`` from ``deal`` into totals per word id."""
        first_id, end_id = self.offsets[bucket : bucket + 2]
        totals = np.zeros((end_id - first_id, width), np.int64)
        for word_ids, sums in zip(
            _decompress_arrays(rows["numbers"]), _decompress_arrays(rows["sums"])
        ):
            totals[word_ids.astype(np.int64) - first_id] += sums.reshape(-1, width)
        return totals

    def entries(
        self,
        codes: np.ndarray,
        cold_idx: np.ndarray,
        keys: np.ndarray,
        responses: pa.Table,
    ) -> TokenEntries:
        """Resolve each token's entry from the broadcast index or the lookup ``responses``.

        Token ``i`` uses index row ``codes[i]``, unless it is in ``cold_idx`` and its key was found.
        Buckets are range-partitioned by key, so their responses follow the sorted distinct ``keys``.
        """
        responses = responses.sort_by("source")
        word_ids = np.concatenate(
            [np.zeros(0, np.int64), *_decompress_arrays(responses["numbers"])]
        )
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        if len(unique_keys) != len(word_ids):
            raise RuntimeError(
                "The rows changed between two readings; store them first."
            )
        found = word_ids >= 0
        used = np.zeros(len(self.numbers), bool)
        used[codes] = used[-1] = True
        row_idx = (found.sum() + np.cumsum(used) - 1)[codes]
        row_idx[cold_idx] = np.where(
            found[inverse], np.cumsum(found)[inverse] - 1, row_idx[cold_idx]
        )
        width = self.sums.shape[1]
        sums = np.concatenate(
            [*_decompress_arrays(responses["sums"]), self.sums[used].ravel()]
        )
        word_ids = np.append(word_ids[found], self.numbers[used])
        return TokenEntries(row_idx, word_ids, sums.reshape(len(word_ids), width))


@dataclass(frozen=True)
class WordTable:
    """Assigns a word id to every repeated token. Other tokens fall back to their word shape id.

    A token's shape depends on its first and last character. Word ids follow the shape ids, in hash
    order. The id ``len(table)`` is reserved for the text boundary token.
    """

    directory: Broadcast[VocabularyIndex]
    rows: DataFrame

    @classmethod
    def count(cls, docs: DataFrame, max_hot_words: int = MAX_HOT_WORDS) -> WordTable:
        """Build a table, without sums, of tokens seen at least ``MIN_COUNT`` times in ``text``."""
        counts = store(count_tokens(docs).filter(F.col("n") >= MIN_COUNT))
        histogram = counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
        frequencies, num_words = (column.to_numpy() for column in histogram.columns)
        hot_threshold = frequencies[np.cumsum(num_words) > max_hot_words].max(initial=0)
        num_buckets = max(
            bucket_count(frequencies @ num_words, TOKENS_PER_BUCKET),
            bucket_count(num_words.sum(), WORDS_PER_BUCKET),
        )
        count_layout = RecordLayout(token=8, n=8)
        hot_layout = RecordLayout(home=4, place=4, token=8, n=8)

        def partition_counts(batch):
            tokens, n = (column.to_numpy() for column in batch.columns)
            return count_layout.pack(
                _hash_bucket(tokens.view(np.uint64), num_buckets), tokens, n
            )

        def build_bucket(bucket, rows):
            tokens, n = count_layout.unpack(rows)
            order = np.argsort(tokens.view(np.uint64))
            tokens, n = tokens[order], n[order]
            hot_idx = np.flatnonzero(n > hot_threshold)
            buckets = np.full(len(hot_idx), bucket)
            bucket_row = {
                "bucket": [bucket],
                "size": [len(tokens)],
                "hashes": [tokens.tobytes()],
            }
            parts = [
                hot_layout.pack(buckets, buckets, hot_idx, tokens[hot_idx], n[hot_idx]),
                bucket_row,
            ]
            return pa.concat_tables(map(pa.table, parts), promote_options="default")

        bucketed = map_batches(
            counts, lambda batches: map(partition_counts, batches), count_layout.schema
        )
        rows = store(
            reduce_buckets(
                bucketed, build_bucket, f"{hot_layout.schema}, size long, hashes binary"
            )
        )
        summary = rows.drop("hashes").toArrow()
        sizes = np.array([NUM_SHAPES, *[0] * num_buckets, 1])
        np.add.at(
            sizes, summary["bucket"].to_numpy(), summary["size"].fill_null(0).to_numpy()
        )
        offsets, (buckets, hot_idx, tokens, n) = counts_to_offsets(
            sizes
        ), hot_layout.unpack(summary)
        # Put the most frequent words first, because small codes compress best.
        order = np.lexsort((tokens, -n))
        word_ids = np.r_[:NUM_SHAPES, (offsets[buckets] + hot_idx)[order], offsets[-2]]
        empty_sums = np.zeros((len(word_ids), 0), np.int8)
        index = VocabularyIndex(
            offsets, tokens[order].view(np.uint64), word_ids, empty_sums
        )
        rows = rows.filter("size > 0").selectExpr(
            "bucket", "hashes", "binary(NULL) AS sums"
        )
        return cls(docs.sparkSession.sparkContext.broadcast(index), rows)

    def __len__(self) -> int:
        return int(self.directory.value.offsets[-2])

    def with_sums(self, partial_sums: DataFrame, width: int) -> WordTable:
        """Return a table with the same vocabulary and the aggregated ``partial_sums``.

        ``partial_sums`` holds rows from ``VocabularyIndex.deal``, with ``width`` values per word.
        """
        index_bc = self.directory

        def aggregate_bucket(bucket, rows):
            hot_ids, (first_id, end_id) = (
                index_bc.value.numbers,
                index_bc.value.offsets[bucket : bucket + 2],
            )
            totals = index_bc.value.totals(bucket, rows, width)
            hot_ids = (
                np.sort(hot_ids[(first_id <= hot_ids) & (hot_ids < end_id)]) - first_id
            )
            columns = [
                [bucket],
                _compress_arrays([totals]),
                _compress_arrays([totals[hot_ids]]),
            ]
            return pa.record_batch(columns, ["bucket", "sums", "hot"])

        totals = store(
            reduce_buckets(
                partial_sums, aggregate_bucket, "bucket long, sums binary, hot binary"
            )
        )
        hot_totals = totals.drop("sums").toArrow().sort_by("bucket")
        index = index_bc.value
        values = np.concatenate(
            [np.zeros(0, np.int8), *_decompress_arrays(hot_totals["hot"])]
        ).reshape(-1, width)
        order = np.argsort(index.numbers)
        has_sums = np.isin(
            index.bucket_of(index.numbers[order]), hot_totals["bucket"].to_numpy()
        )
        sums = np.zeros((len(order), width), values.dtype)
        sums[order[has_sums]] = values
        rows = self.rows.filter("sums IS NULL").unionByName(totals.drop("hot"), True)
        index = replace(index, sums=sums)
        return WordTable(rows.sparkSession.sparkContext.broadcast(index), rows)

    def with_sums_over(
        self, rows: DataFrame, func: Callable[[TextGroup], pa.RecordBatch], width: int
    ) -> WordTable:
        """Apply ``func`` to ``rows`` in passes and aggregate its partial sums via ``with_sums``."""
        index_bc = self.directory

        def aggregate_bucket(bucket, partial_sums):
            totals = index_bc.value.totals(bucket, partial_sums, width)
            nonzero = np.flatnonzero(totals.any(axis=1))
            return index_bc.value.deal(
                index_bc.value.offsets[bucket] + nonzero, totals[nonzero]
            )

        def aggregate_pass(partial_sums):
            return reduce_buckets(partial_sums, aggregate_bucket, PARTIAL_SUMS)

        return self.with_sums(
            self.map_in_passes(rows, func, PARTIAL_SUMS, aggregate_pass), width
        )

    def collect_sums(self) -> np.ndarray:
        """Collect the sums for all word ids to the driver. The table must fit in memory."""
        index = self.directory.value
        rows = self.rows.filter("sums IS NOT NULL").toArrow()
        sums = np.zeros((index.offsets[-1], index.sums.shape[1]), np.int64)
        for bucket, values in zip(
            rows["bucket"].to_pylist(), _decompress_arrays(rows["sums"])
        ):
            sums[index.offsets[bucket] : index.offsets[bucket + 1]].flat = values
        return sums

    def map_texts(
        self, rows: DataFrame, func: Callable[[TextGroup], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply ``func`` to groups of ``rows``. Columns besides ``text`` must be of type long."""
        return self._map_groups(*_assign_groups(rows), func, schema)

    def map_in_passes(
        self,
        rows: DataFrame,
        func: Callable[[TextGroup], pa.RecordBatch],
        schema: str,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Like ``map_texts``, but for results that are small, at least after ``combine``.

        Each pass processes a subset of the groups and materializes its results, which releases its
        shuffle files.
        """
        rows, num_groups = _assign_groups(rows)
        num_passes = min(bucket_count(num_groups, GROUPS_PER_PASS), MAX_PASSES)
        results = []
        for start, end in pairwise(
            num_groups * i // num_passes for i in range(num_passes + 1)
        ):
            pass_rows = rows.filter(F.col("bucket").between(start, end - 1))
            results.append(
                store(combine(self._map_groups(pass_rows, end - start, func, schema)))
            )
        return reduce(DataFrame.union, results)

    def _map_groups(
        self, rows: DataFrame, count: int, func: Callable, schema: str
    ) -> DataFrame:
        index_bc = self.directory
        passthrough_cols = [
            name for name in rows.columns if name not in ("text", "bucket")
        ]

        def encode(chunk):
            chunk = chunk.sort_by("bucket")
            words = TextBatch.of(chunk["text"]).words(TOKEN_BYTES)
            group_ids = chunk["bucket"].to_numpy()
            hashes = words.hashes()
            runs = run_offsets(group_ids)
            codes = _lookup_indices(hashes, index_bc.value.hashes) + NUM_SHAPES
            group_offsets = words.bounds[runs]
            cold_idx = np.flatnonzero(codes < NUM_SHAPES)
            codes[cold_idx] = word_shape_ids(words, cold_idx)
            columns = {
                "bucket": group_ids[runs[:-1]],
                "codes": _compress_arrays(
                    codes[start:end] for start, end in pairwise(group_offsets)
                ),
                "hashes": to_binary_array(
                    hashes[cold_idx], 8 * np.searchsorted(cold_idx, group_offsets)
                ),
                "lengths": to_list_array(np.diff(words.bounds), runs),
            }
            columns |= {
                name: to_list_array(chunk[name], runs) for name in passthrough_cols
            }
            return pa.record_batch(columns)

        def decode_and_apply(group, responses):
            codes = np.concatenate([*_decompress_arrays(group["codes"])])
            keys = _hashes(group)
            cold_idx = np.flatnonzero(codes < NUM_SHAPES)
            hashes = np.append(np.zeros(NUM_SHAPES, np.uint64), index_bc.value.hashes)[
                codes
            ]
            hashes[cold_idx] = keys
            columns = {
                name: group[name].combine_chunks().flatten()
                for name in passthrough_cols
            }
            offsets = counts_to_offsets(pc.list_flatten(group["lengths"]).to_numpy())
            entries = index_bc.value.entries(codes, cold_idx, keys, responses)
            return func(TextGroup(columns, offsets, hashes, entries))

        array_fields = ", ".join(
            f"{name} array<long>" for name in ["lengths", *passthrough_cols]
        )
        encoded_schema = f"bucket long, codes binary, hashes binary, {array_fields}"
        groups = map_texts(rows, encode, encoded_schema, TEXT_BYTES_PER_GROUP)
        return _apply_with_lookups(
            groups,
            self._answers(groups, count, _hashes, True),
            decode_and_apply,
            schema,
        )

    def map_numbers(
        self,
        groups: DataFrame,
        count: int,
        get_word_ids: Callable[[pa.Table], np.ndarray],
        func: Callable[[pa.Table, TokenEntries], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each of ``count`` buckets of rows and the entries for its word ids."""
        index_bc = self.directory

        def get_cold_ids(group):
            word_ids = get_word_ids(group)
            return word_ids[_lookup_indices(word_ids, index_bc.value.numbers) < 0]

        def resolve_and_apply(group, responses):
            word_ids = get_word_ids(group)
            codes = _lookup_indices(word_ids, index_bc.value.numbers)
            cold_idx = np.flatnonzero(codes < 0)
            return func(
                group,
                index_bc.value.entries(codes, cold_idx, word_ids[cold_idx], responses),
            )

        responses = self._answers(groups, count, get_cold_ids, False)
        return _apply_with_lookups(groups, responses, resolve_and_apply, schema)

    def _answers(
        self, groups: DataFrame, count: int, get_keys: Callable, by_hash: bool
    ) -> DataFrame:
        """Look up each group's distinct keys, returning word ids (-1 if absent) and matched sums."""
        index_bc = self.directory
        num_buckets = len(self.directory.value.offsets) - 3
        # When many groups query a small table, replicate its buckets to spread the lookup load.
        num_replicas = bucket_count(count, 2 * num_buckets)

        def build_requests(group_id, group):
            keys = np.unique(get_keys(group))
            buckets = (
                _hash_bucket(keys, num_buckets)
                if by_hash
                else index_bc.value.bucket_of(keys)
            )
            return _QUESTIONS.pack(
                buckets * num_replicas + group_id % num_replicas,
                np.full(len(keys), group_id),
                keys,
            )

        def serve_requests(key, requests, vocab_rows):
            bucket, (group_ids, keys) = key[
                0
            ].as_py() // num_replicas, _QUESTIONS.unpack(requests)
            first_id, end_id = index_bc.value.offsets[bucket : bucket + 2]
            shape = end_id - first_id, index_bc.value.sums.shape[1]
            sums = next(
                _decompress_arrays(vocab_rows["sums"]), np.zeros(shape, np.int8)
            ).reshape(shape)
            row_idx = (
                _lookup_indices(keys.view(np.uint64), _hashes(vocab_rows))
                if by_hash
                else keys - first_id
            )
            runs = run_offsets(group_ids)
            parts = [row_idx[start:stop] for start, stop in pairwise(runs)]
            columns = {
                "bucket": group_ids[runs[:-1]],
                "source": np.full(len(parts), bucket),
                "numbers": _compress_arrays(
                    np.where(part < 0, -1, first_id + part) for part in parts
                ),
                "sums": _compress_arrays(sums[part[part >= 0]] for part in parts),
            }
            return pa.table(columns)

        first_replica = F.col("bucket") * num_replicas
        replica_ids = F.explode(
            F.sequence(first_replica, first_replica + num_replicas - 1)
        )
        vocab_rows = self.rows.withColumn("bucket", replica_ids).groupBy("bucket")
        requests = reduce_buckets(groups, build_requests, _QUESTIONS.schema).groupBy(
            "bucket"
        )
        return requests.cogroup(vocab_rows).applyInArrow(serve_requests, _ANSWERS)


def salt_column(docs: DataFrame) -> Column:
    """Return a salt that spreads duplicate texts across groups, provided they have a ``doc_id``."""
    return F.xxhash64("doc_id" if "doc_id" in docs.columns else F.lit(0)).alias(
        "spread"
    )


def _assign_groups(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows with their group id in ``bucket``, and the number of groups."""
    total_bytes = (
        rows.agg(F.sum(F.octet_length(text_or_empty()) + ROW_BYTES)).first()[0] or 0
    )
    num_groups = bucket_count(total_bytes, TEXT_BYTES_PER_GROUP)
    # The group depends only on the row's values, so it is deterministic across task retries.
    return (
        rows.withColumn("bucket", F.pmod(F.xxhash64(*rows.columns), F.lit(num_groups))),
        num_groups,
    )


def _apply_with_lookups(
    groups: DataFrame, responses: DataFrame, func: Callable, schema: str
) -> DataFrame:
    cogrouped = (
        groups.toDF(*groups.columns)
        .groupBy("bucket")
        .cogroup(responses.groupBy("bucket"))
    )
    return cogrouped.applyInArrow(
        lambda group, lookups: pa.table(func(group, lookups)), schema
    )


def _hash_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Assign hashes to equal-width range buckets, numbered from 1."""
    shift = np.uint64(32)
    return 1 + ((hashes >> shift) * np.uint64(num_buckets) >> shift).astype(np.int64)


def _hashes(rows: pa.Table) -> np.ndarray:
    return np.frombuffer(TextBatch.of(rows["hashes"]).data, np.uint64)


def _lookup_indices(keys: np.ndarray, known_keys: np.ndarray) -> np.ndarray:
    return (
        pc.index_in(keys, pa.array(known_keys))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def _compress_arrays(arrays: Iterable[np.ndarray]) -> pa.Array:
    """Compress each integer array into one binary value, using a few bits per small integer.

    Values are zigzag-encoded and split into byte planes, and each plane is compressed with zstd.
    """
    packed = []
    for values in arrays:
        lower_bound = min(int(values.min(initial=0)), ~int(values.max(initial=0)))
        values = values.ravel().astype(np.min_scalar_type(lower_bound))
        zigzag = (values << 1) ^ (values >> (8 * values.itemsize - 1))
        planes = zigzag.view(np.uint8).reshape(-1, values.itemsize).T
        frames = (
            pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes
        )
        packed.append(b"".join([_HEADER.pack(*planes.shape[::-1]), *frames]))
    return pa.array(packed, pa.binary())


def _decompress_arrays(column: pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Yield the flat arrays packed by ``_compress_arrays``, each in the narrowest dtype that fits."""
    for data in column.drop_null().to_pylist():
        count, width = _HEADER.unpack_from(data)
        planes = pa.decompress(
            data[_HEADER.size :], count * width, "zstd", asbytes=True
        )
        planes = np.frombuffer(planes, np.uint8).reshape(width, count)
        zigzag = np.stack(planes, axis=1).ravel().view(f"<u{width}")
        yield ((zigzag >> 1) ^ -(zigzag & 1)).view(f"<i{width}")
