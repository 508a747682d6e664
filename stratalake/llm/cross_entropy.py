"""Score texts by cross-entropy difference: target model loss minus background model loss.

This follows Moore and Lewis, "Intelligent Selection of Language Model Training Data" (ACL 2010).
Both bigram models use the target vocabulary and the same smoothing, so their losses are comparable.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.llm.arrays import (
    mix64,
    parent_indices,
    run_offsets,
    sort_lists,
    sum_lists,
)
from stratalake.llm.corpus import store, total_text_bytes, texts_by_id
from stratalake.llm.tasks import (
    RecordLayout,
    bucket_count,
    map_batches,
    reduce_buckets,
    byte_width,
)
from stratalake.llm.word_table import (
    MAX_HOT_WORDS,
    PARTIAL_SUMS,
    TokenEntries,
    TextGroup,
    WordTable,
    salt_column,
)
from stratalake.operators.joins import broadcast_if_small
from stratalake.sources.inputs import read_input
from stratalake.sources.tables import to_ddl

TEXT_BYTES_PER_BUCKET = 12 << 20
# Fixed-point units per bit. Losses are summed as integers so that results are order-independent.
LOSS_UNITS = 1 << 20
MODELS = ("target", "background")
SCORES = {
    "doc_id": "long",
    "n_tokens": "long",
    "target_loss": "double",
    "background_loss": "double",
    "score": "double",
}


@dataclass(frozen=True)
class _Smoothing:
    """Smoothing parameters for converting bigram counts to losses. Arrays have one row per model.

    Uses absolute discounting: each count is reduced by one and the freed mass goes to the unigram
    distribution. Singleton bigrams therefore need no entry, and a text gains little from having
    been in the training data.
    """

    unigram: np.ndarray
    context: np.ndarray
    discounted: np.ndarray

    @classmethod
    def of(cls, entries: TokenEntries, totals: np.ndarray) -> _Smoothing:
        context, followers = np.split(entries.sums.T.astype(np.float64, order="C"), 2)
        unigram = (context + 1) / totals[:, None]
        return cls(unigram, np.maximum(context, 1), np.maximum(followers, 1))

    def losses(self, bigrams: np.ndarray, counts: np.ndarray | int = 0) -> np.ndarray:
        previous, token = np.divmod(bigrams, self.unigram.shape[1])
        weight = (
            np.maximum(counts - 1, 0)
            + self.discounted[:, previous] * self.unigram[:, token]
        )
        return np.rint(np.log2(self.context[:, previous] / weight) * LOSS_UNITS).astype(
            np.int64
        )


@dataclass(frozen=True)
class ModelPair:
    """Target and background models, backed by materialized word and bigram tables of any size.

    ``totals`` holds each model's unigram denominator. ``savings`` holds the loss reduction of each
    repeated bigram, relative to scoring it as unseen.
    """

    vocabulary: WordTable
    totals: np.ndarray
    savings: DataFrame
    hot_savings: pa.Table
    least_buckets: int

    @classmethod
    def fit(
        cls,
        target: DataFrame,
        background: DataFrame,
        max_hot_words: int = MAX_HOT_WORDS,
        max_hot_bigrams: int = 1_000_000,
    ) -> ModelPair:
        """Fit both models by counting bigrams in ``text``, padding each text with boundary tokens.

        Null texts are treated as empty, duplicate rows are all counted, and an empty corpus gives
        a uniform model. A bigram is hot if its relative frequency is at least
        ``1 / max_hot_bigrams``, which caps the number of hot bigrams. The vocabulary contains every
        word repeated in the target; ``max_hot_words`` only limits how many are broadcast.
        """
        vocabulary = WordTable.count(target, max_hot_words)
        vocab_size = len(vocabulary) + 1
        texts = target.select(
            "text", salt_column(target), F.lit(0).cast("long").alias("model")
        )
        texts = texts.union(
            background.select("text", salt_column(background), F.lit(1))
        )
        n_buckets = bucket_count(total_text_bytes(texts), TEXT_BYTES_PER_BUCKET)
        layout = RecordLayout(entry=byte_width(2 * vocab_size * vocab_size), n=4)

        def count_bigrams(group):
            (bigrams, offsets), word_ids = _encode_bigrams(group), group.entries.numbers
            bigrams = _to_global_ids(bigrams, word_ids, vocab_size)
            models = np.repeat(group.columns["model"].to_numpy(), np.diff(offsets))
            keys, counts = np.unique(2 * bigrams + models, return_counts=True)
            return layout.pack(_hash_bucket(keys // 2, n_buckets), keys, counts)

        def merge_counts(_, rows):
            keys, counts = layout.unpack(rows)
            model = keys % 2
            bigrams, totals = _sum_by_key(
                keys // 2, counts * (1 - model), counts * model
            )
            return pa.record_batch(
                [bigrams, *totals], ["bigram", "target", "background"]
            )

        partial_counts = vocabulary.map_texts(texts, count_bigrams, layout.schema)
        counts = store(
            reduce_buckets(
                partial_counts,
                merge_counts,
                "bigram long, target long, background long",
            )
        )
        token_counts = np.array(
            [total or 0 for total in counts.agg(*map(F.sum, MODELS)).first()]
        )
        vocabulary = _add_context_counts(vocabulary, counts)
        totals = token_counts + vocab_size
        repeated = counts.filter(F.greatest(*MODELS) > 1)
        reductions = store(
            _compute_loss_reductions(repeated, vocabulary, totals, n_buckets)
        )
        hot_reductions = reductions.filter(
            F.col("n") >= float(token_counts.sum()) / max_hot_bigrams
        ).drop("n")
        return cls(
            vocabulary,
            totals,
            reductions.drop("n"),
            hot_reductions.toArrow().combine_chunks(),
            n_buckets,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, both losses in bits per token, and their difference.

        A lower ``score`` means the text is closer to the target. The end of a text counts as a
        token, so null and empty texts have one token. Long texts are not truncated. Rows are
        deduplicated with ``deduplicate_by_id``, and only ``doc_id`` and ``text`` are read.

        Every bigram is first scored as unseen, which needs only the counts of its two words. Loss
        reductions for hot bigrams are applied map-side from a broadcast table. The other bigrams
        are shuffled to their hash bucket for lookup, and the partial sums are merged per document.
        """
        texts = texts_by_id(docs)
        n_buckets = max(
            self.least_buckets,
            bucket_count(total_text_bytes(texts), TEXT_BYTES_PER_BUCKET),
        )
        hot_broadcast = docs.sparkSession.sparkContext.broadcast(self.hot_savings)
        vocab_size = len(self.vocabulary) + 1
        totals = self.totals
        bigram_width = byte_width(vocab_size * vocab_size)
        lookup_layout = RecordLayout(bigram=bigram_width, target=8, background=8)
        request_layout = RecordLayout(asker=8, bigram=bigram_width, times=4)
        sum_layout = RecordLayout(doc_id=8, n_tokens=4, target=8, background=8)

        def pack_partial_sums(doc_ids, n_tokens, losses):
            doc_ids, sums = _sum_by_key(doc_ids, n_tokens, *losses)
            return sum_layout.pack(_hash_bucket(doc_ids, n_buckets), doc_ids, *sums)

        def score_group(group):
            bigrams, offsets = _encode_bigrams(group)
            sort_lists(bigrams, offsets)
            doc_ids = group.columns["doc_id"].to_numpy()[parent_indices(offsets)]
            runs = run_offsets(doc_ids, bigrams)
            doc_ids = doc_ids[runs[:-1]]
            bigrams = bigrams[runs[:-1]]
            counts = np.diff(runs)
            losses = _Smoothing.of(group.entries, totals).losses(bigrams)
            bigrams = _to_global_ids(bigrams, group.entries.numbers, vocab_size)
            reductions = _lookup_counts(
                bigrams, *(column.to_numpy() for column in hot_broadcast.value.columns)
            )
            misses = np.flatnonzero(~reductions.any(axis=0))
            requests = doc_ids[misses], bigrams[misses], counts[misses]
            parts = [
                request_layout.pack(_hash_bucket(requests[1], n_buckets), *requests),
                pack_partial_sums(doc_ids, counts, counts * (losses - reductions)),
            ]
            combined = pa.concat_tables(map(pa.table, parts), promote_options="default")
            return combined.combine_chunks().to_batches()[0]

        def partition_by_bigram(batch):
            fields = [column.to_numpy() for column in batch.columns]
            return lookup_layout.pack(_hash_bucket(fields[0], n_buckets), *fields)

        def resolve_requests(rows, lookup):
            doc_ids, bigrams, counts = request_layout.unpack(rows)
            reductions = counts * _lookup_counts(bigrams, *lookup_layout.unpack(lookup))
            hits = np.flatnonzero(reductions.any(axis=0))
            sums = pack_partial_sums(
                doc_ids[hits], np.zeros_like(hits), -reductions[:, hits]
            )
            passthrough = rows.filter(rows["doc_id"].is_valid()).select(
                ["bucket", *sum_layout.widths]
            )
            return pa.concat_tables([pa.table(sums), passthrough])

        def finalize_scores(_, rows):
            doc_ids, (n_tokens, *losses) = _sum_by_key(*sum_layout.unpack(rows))
            target, background = (loss / (n_tokens * LOSS_UNITS) for loss in losses)
            columns = [doc_ids, n_tokens, target, background, target - background]
            return pa.record_batch(columns, list(SCORES))

        combined_schema = request_layout.schema + sum_layout.schema.removeprefix(
            "bucket long"
        )
        requests = self.vocabulary.map_texts(
            texts, score_group, combined_schema
        ).groupBy("bucket")
        lookup = self.savings.mapInArrow(
            lambda batches: map(partition_by_bigram, batches), lookup_layout.schema
        )
        partial_sums = requests.cogroup(lookup.groupBy("bucket")).applyInArrow(
            resolve_requests, sum_layout.schema
        )
        return reduce_buckets(partial_sums, finalize_scores, to_ddl(SCORES))


def _add_context_counts(vocabulary: WordTable, counts: DataFrame) -> WordTable:
    """Attach each word's count per model, followed by its number of distinct followers per model."""
    directory = vocabulary.directory
    sums = counts.groupBy(
        F.expr(f"bigram DIV {len(vocabulary) + 1}").alias("number")
    ).agg(
        *(F.sum(model).alias(model) for model in MODELS),
        *(F.count_if(F.col(model) > 0).alias(f"{model}_followers") for model in MODELS),
    )

    def partition_by_word(batch):
        word_ids, *columns = (column.to_numpy() for column in batch.columns)
        return directory.value.deal(word_ids, np.column_stack(columns))

    partitioned = map_batches(
        sums, lambda batches: map(partition_by_word, batches), PARTIAL_SUMS
    )
    return vocabulary.with_sums(partitioned, 2 * len(MODELS))


def _compute_loss_reductions(
    counts: DataFrame, vocabulary: WordTable, totals: np.ndarray, n_buckets: int
) -> DataFrame:
    """Return each ``bigram`` with its loss reduction per model and its combined count ``n``."""
    vocab_size = len(vocabulary) + 1
    layout = RecordLayout(
        bigram=byte_width(vocab_size * vocab_size), target=8, background=8
    )

    def partition_by_bigram(batch):
        fields = [column.to_numpy() for column in batch.columns]
        return layout.pack(_hash_bucket(fields[0], n_buckets), *fields)

    def extract_word_ids(rows):
        return np.concatenate(np.divmod(layout.unpack(rows)[0], vocab_size))

    def compute_reductions(rows, entries):
        (bigrams, *model_counts), smoothing = layout.unpack(rows), _Smoothing.of(
            entries, totals
        )
        previous, token = np.split(entries.places, 2)
        local_bigrams = previous * len(entries.numbers) + token
        reductions = smoothing.losses(local_bigrams) - smoothing.losses(
            local_bigrams, np.stack(model_counts)
        )
        return pa.record_batch(
            [bigrams, *reductions, sum(model_counts)], ["bigram", *MODELS, "n"]
        )

    partitioned = map_batches(
        counts, lambda batches: map(partition_by_bigram, batches), layout.schema
    )
    schema = "bigram long, target long, background long, n long"
    return vocabulary.map_numbers(
        partitioned, n_buckets, extract_word_ids, compute_reductions, schema
    )


def _encode_bigrams(group: TextGroup) -> tuple[np.ndarray, np.ndarray]:
    """Encode each bigram's local token indices as one integer, treating the boundary as a token."""
    offsets = group.bounds
    vocab_size = len(group.entries.numbers)
    padded = np.insert(group.entries.places, offsets[1:], vocab_size - 1)
    return np.roll(padded, 1) * vocab_size + padded, offsets + np.arange(len(offsets))


def _to_global_ids(bigrams: np.ndarray, numbers: np.ndarray, size: int) -> np.ndarray:
    """Convert group-local bigram ids to global ones, using the global word ids in ``numbers``."""
    previous, token = np.divmod(bigrams, len(numbers))
    return numbers[previous] * size + numbers[token]


def _lookup_counts(
    bigrams: np.ndarray, lookup_keys: np.ndarray, *counts: np.ndarray
) -> np.ndarray:
    indices = (
        pc.index_in(bigrams, pa.array(lookup_keys))
        .fill_null(len(lookup_keys))
        .to_numpy()
    )
    return np.stack([np.append(column, 0)[indices] for column in counts])


def _sum_by_key(
    keys: np.ndarray, *values: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    order = np.argsort(keys, kind="stable")
    runs = run_offsets(keys[order])
    return keys[order[runs[:-1]]], [sum_lists(column[order], runs) for column in values]


def _hash_bucket(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return mix64(keys.view(np.uint64)) % np.uint64(n_buckets)


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents, using those labeled high quality as target and all as background."""
    docs = read_input(spark, data_dir, "documents")
    high_quality_ids = (
        read_input(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    )
    target = docs.join(broadcast_if_small(high_quality_ids), "doc_id", "semi")
    return ModelPair.fit(target, docs).score(docs)
