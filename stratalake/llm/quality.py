"""A text quality classifier built on word vectors learned from the corpus by random indexing.

Each token has a fixed sparse random index vector. A token's context vector is the sum of its
neighbours' index vectors over all its occurrences, so tokens in similar contexts get similar vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.llm.arrays import GOLDEN_GAMMA, to_list_array, from_list_array, mix64
from stratalake.llm.corpus import store
from stratalake.llm.network import MLPClassifier
from stratalake.llm.word_table import MAX_HOT_WORDS, TextGroup, WordTable, salt_column
from stratalake.sources.inputs import read_input

# Number of +1 entries in an index vector, which has the same number of -1 entries.
INDEX_PAIRS = 2
OWN_VECTORS = 1024
DISTANCES = (1, 2)
CALIBRATION_FRACTION = 0.2
TOKENS_PER_STEP = 1 << 13
MIN_QUALITY_SCORE = 0.3


@dataclass(frozen=True)
class WordVectors:
    """Context vectors: one per repeated word, and one per word shape for all other words."""

    vocabulary: WordTable
    dimensions: int

    @classmethod
    def learn(
        cls, docs: DataFrame, dimensions: int = 64, max_hot_words: int = MAX_HOT_WORDS
    ) -> WordVectors:
        """Learn context vectors from every ``text`` in ``docs``.

        Left and right neighbours use different index vectors. The context vectors are stored as a
        table; ``max_hot_words`` only limits how many are broadcast.
        """
        vocabulary = WordTable.count(docs, max_hot_words)
        vocab_size = len(vocabulary)
        directory = vocabulary.directory

        def accumulate_contexts(group):
            tokens = group.entries.places
            word_ids = group.entries.numbers
            slots = _index_slots(word_ids, vocab_size, dimensions)
            sums = np.zeros(len(word_ids) * dimensions, np.int64)
            right_positions = np.flatnonzero(~_text_start_mask(group.bounds))
            left = tokens[right_positions - 1]
            right = tokens[right_positions]
            for side_slots, token, neighbour in zip(
                slots, (right, left), (left, right)
            ):
                row_start = token * dimensions
                for index, slot in enumerate(side_slots):
                    np.add.at(sums, row_start + slot[neighbour], (-1) ** index)
            return directory.value.deal(word_ids, sums.reshape(-1, dimensions))

        texts = docs.select("text", salt_column(docs))
        return cls(
            vocabulary.with_sums_over(texts, accumulate_contexts, dimensions),
            dimensions,
        )

    @property
    def vectors(self) -> np.ndarray:
        """All L2-normalized context vectors, for inspection. The vocabulary must fit in memory."""
        return _l2_normalize(self.vocabulary.collect_sums()[:-1])

    def pool(self, column: pa.Array) -> np.ndarray:
        """Compute pooled features for a small in-memory array of texts."""
        table = pa.table(
            {"place": np.arange(len(column)), "text": column.cast(pa.string())}
        )
        return self.pool_rows(self.vocabulary.rows.sparkSession.createDataFrame(table))[
            1
        ]

    def pool_rows(self, df: DataFrame) -> tuple[pa.Table, np.ndarray]:
        """Collect the non-text columns and pooled text features of a small DataFrame.

        The non-text columns must be of type long. Results are sorted by the first of them.
        """
        names = [name for name in df.columns if name != "text"]
        n_features = self.dimensions + len(DISTANCES)

        def extract_features(group):
            features = to_list_array(
                _pool_features(group).ravel(), np.arange(len(group.bounds)) * n_features
            )
            return pa.record_batch({**group.columns, "inputs": features})

        schema = ", ".join(
            [*(f"{name} long" for name in names), "inputs array<double>"]
        )
        table = (
            self.vocabulary.map_in_passes(df, extract_features, schema)
            .toArrow()
            .sort_by(names[0])
        )
        return table.select(names), from_list_array(table["inputs"].combine_chunks())[
            0
        ].reshape(-1, n_features)


def _pool_features(group: TextGroup) -> np.ndarray:
    """Compute each text's mean context vector and mean token similarity at each of ``DISTANCES``.

    Each token's index vector is added before computing similarity. This distinguishes tokens that
    share a word shape's context vector and exposes repetitive text. Empty texts get zeros.
    """
    tokens = group.entries.places
    offsets = group.bounds
    contexts = _l2_normalize(group.entries.sums)
    dimensions = contexts.shape[1]
    token_buckets = (group.hashes % np.uint64(OWN_VECTORS)).astype(np.int64)
    bucket_ids = np.arange(OWN_VECTORS)
    index_vectors = np.zeros((OWN_VECTORS, dimensions), np.float32)
    for index, slot in enumerate(_index_slots(bucket_ids, OWN_VECTORS, dimensions)[0]):
        index_vectors[bucket_ids, slot] += (-1) ** index / np.sqrt(2 * INDEX_PAIRS)

    pooled = np.zeros((len(offsets) - 1, dimensions + len(DISTANCES)))
    for row, start, end in zip(pooled, offsets[:-1].tolist(), offsets[1:].tolist()):
        for chunk_start in range(start, end, TOKENS_PER_STEP):
            chunk = slice(
                chunk_start, min(chunk_start + TOKENS_PER_STEP + max(DISTANCES), end)
            )
            vectors = contexts.take(tokens[chunk], 0)
            row[:dimensions] += vectors[:TOKENS_PER_STEP].sum(axis=0)
            vectors += index_vectors.take(token_buckets[chunk], 0)
            for feature_index, distance in enumerate(DISTANCES, dimensions):
                shifted = vectors[distance : TOKENS_PER_STEP + distance]
                row[feature_index] += np.vdot(vectors[: len(shifted)], shifted)
    n_terms = np.diff(offsets)[:, None] - np.array([0] * dimensions + list(DISTANCES))
    return pooled / np.maximum(n_terms, 1)


def _l2_normalize(sums: np.ndarray) -> np.ndarray:
    """Scale rows to unit length without allocating a float64 copy of the matrix."""
    norms = np.sqrt(np.einsum("ij,ij->i", sums, sums, dtype=np.float64))
    return np.divide(
        sums, np.maximum(norms, 1)[:, None], out=np.empty(sums.shape, np.float32)
    )


def _index_slots(word_ids: np.ndarray, vocab_size: int, dimensions: int) -> np.ndarray:
    """Return index vectors' nonzero positions, shaped (side, entry, token). Entry signs alternate."""
    seeds = 1 + vocab_size * np.arange(4 * INDEX_PAIRS)[:, None] + word_ids
    hashes = mix64(seeds.astype(np.uint64) * GOLDEN_GAMMA)
    return (
        (hashes % np.uint64(dimensions)).astype(np.int64).reshape(2, -1, len(word_ids))
    )


def _text_start_mask(offsets: np.ndarray) -> np.ndarray:
    is_start = np.zeros(offsets[-1] + 1, bool)
    is_start[offsets] = True
    return is_start[:-1]


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and a calibrated classifier over their pooled features."""

    words: WordVectors
    network: MLPClassifier

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = 20_000,
        hidden_units: int = 32,
    ) -> QualityModel:
        """Learn word vectors from all ``docs`` and train the classifier on ``labels``.

        ``labels`` has ``doc_id`` and ``quality`` columns. At most ``max_training_rows`` labelled
        documents are sampled by id hash, and 20% of them are reserved for temperature scaling. Null
        labels are ignored. Duplicate ids resolve to the minimum label and the maximum text. With no
        labels, every score is 0.5.
        """
        word_vectors = WordVectors.learn(docs)
        valid_labels = labels.filter("quality IN (0, 1)").join(
            docs.select("doc_id").distinct(), "doc_id"
        )
        doc_labels = valid_labels.groupBy("doc_id").agg(
            F.min("quality").cast("long").alias("label")
        )
        doc_labels = doc_labels.withColumn("draw", F.xxhash64("doc_id")).orderBy("draw")
        examples = (
            docs.select("doc_id", "text")
            .join(F.broadcast(doc_labels.limit(max_training_rows)), "doc_id")
            .groupBy("draw", "label")
            .agg(F.max("text").alias("text"))
        )
        table, features = word_vectors.pool_rows(store(examples))
        # Weight the whole mean vector like one similarity feature to avoid overfitting on few labels.
        dimensions = word_vectors.dimensions
        feature_weights = np.array(
            [dimensions**-0.5] * dimensions + [1.0] * len(DISTANCES)
        )
        targets = table["label"].to_numpy()
        n_calibration = int(CALIBRATION_FRACTION * len(table))
        network = MLPClassifier.fit(
            features[n_calibration:],
            targets[n_calibration:],
            hidden_units,
            feature_weights,
        )
        return cls(
            word_vectors,
            network.calibrated(features[:n_calibration], targets[:n_calibration]),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability that ``text`` is high quality.

        The score depends only on the text, which is not truncated. Null and empty texts get the
        same score. Null and duplicate ids pass through, and other columns are ignored.
        """
        network = self.network

        def score_group(group):
            return pa.record_batch(
                {**group.columns, "score": network.probabilities(_pool_features(group))}
            )

        texts = docs.select(F.col("doc_id").cast("long"), "text")
        return self.words.vocabulary.map_in_passes(
            texts, score_group, "doc_id long, score double"
        )


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the 20% split held out for evaluation."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the held-out labels."""
    docs = read_input(spark, data_dir, "documents")
    labels = read_input(spark, data_dir, "labels").filter(~is_held_out())
    scores = QualityModel.fit(docs, labels).score(docs)
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
