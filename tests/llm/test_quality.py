"""Test word vectors, classifier calibration and accuracy on held-out labels."""

from __future__ import annotations

import pickle
import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stratalake.llm import word_table
from stratalake.llm.network import MLPClassifier
from stratalake.llm.quality import QualityModel, WordVectors, quality_scores
from tests.comparison import assert_rows
from tests.llm.corpora import make_corpus_df, make_edge_case_rows, generate_text

LABEL_SCHEMA = "doc_id long, quality int, text string"


def test_similar_contexts_yield_similar_vectors_regardless_of_partitioning(spark):
    rng = random.Random(0)
    phrases = ["the cat sleeps", "the dog sleeps", "pay tax now", "pay rent now"]
    docs = make_corpus_df(
        spark, [(doc_id, " ".join(rng.choices(phrases, k=9))) for doc_id in range(50)]
    )
    word_vectors = WordVectors.learn(docs)
    cat, dog, tax = word_vectors.pool(pa.array(["cat", "dog", "tax"]))
    assert cat @ dog > 0.99 and cat @ tax < 0.5
    assert np.array_equal(
        WordVectors.learn(docs.repartition(5)).vectors, word_vectors.vectors
    )

    long_text_vector = word_vectors.pool(pa.array(["cat " * 20_000 + "tax " * 20_000]))[
        0
    ]
    assert long_text_vector[:-2] == pytest.approx((cat + tax)[:-2] / 2, abs=1e-3)


def test_words_seen_twice_keep_their_own_vectors_in_a_large_corpus(spark):
    phrases = ["the cat sleeps", "the dog sleeps", "pay tax now"] * 2
    docs = make_corpus_df(spark, list(enumerate([*phrases, "filler " * 150_000])))
    cat, dog, tax = WordVectors.learn(docs).pool(pa.array(["cat", "dog", "tax"]))
    assert cat @ dog > 0.99 and cat @ tax < 0.5


def test_pooled_vectors_are_independent_of_hot_word_limit(spark, monkeypatch):
    docs = make_corpus_df(
        spark, [(doc_id, generate_text(doc_id, 200)) for doc_id in range(20)]
    )
    texts = pa.array([generate_text(3, 200), generate_text(99, 200), None, "Unseen 42"])
    expected = WordVectors.learn(docs).pool(texts)
    monkeypatch.setattr(word_table, "TEXT_BYTES_PER_GROUP", 5_000)
    monkeypatch.setattr(word_table, "WORDS_PER_BUCKET", 100)
    word_vectors = WordVectors.learn(docs, max_hot_words=20)
    assert len(word_vectors.vocabulary.directory.value.hashes) <= 20
    assert np.array_equal(word_vectors.pool(texts), expected)


def test_multi_pass_processing_preserves_vectors_and_scores(spark, monkeypatch):
    docs = make_corpus_df(
        spark, [(doc_id, generate_text(doc_id, 200)) for doc_id in range(40)]
    )
    labels = spark.createDataFrame(
        [(doc_id, doc_id % 2, "") for doc_id in range(5)], LABEL_SCHEMA
    )
    baseline_model = QualityModel.fit(docs, labels)
    expected = dict(baseline_model.score(docs).collect())
    stored_dfs = []
    original_store = word_table.store
    monkeypatch.setattr(word_table, "TEXT_BYTES_PER_GROUP", 5_000)
    word_vectors = WordVectors.learn(docs, max_hot_words=20)
    assert np.array_equal(word_vectors.vectors, baseline_model.words.vectors)

    def store_spy(df):
        stored_dfs.append(original_store(df))
        return stored_dfs[-1]

    monkeypatch.setattr(word_table, "store", store_spy)
    scores = replace(baseline_model, words=word_vectors).score(docs).collect()
    assert len(scores) == 40 and dict(scores) == pytest.approx(expected, abs=1e-12)
    assert len(stored_dfs) == 2 and all(
        0 < batch_df.count() < 40 for batch_df in stored_dfs
    )


def test_hot_word_sums_are_compressed_for_broadcast():
    indices = np.arange(5_000)
    sums = np.random.default_rng(0).integers(-3, 4, (len(indices), 64), np.int32)
    sums[0, :2] = np.iinfo(np.int32).min, np.iinfo(np.int32).max
    serialized = pickle.dumps(
        word_table.VocabularyIndex(indices[:3], indices.view(np.uint64), indices, sums)
    )
    assert len(serialized) < sums.nbytes / 4
    restored_sums = pickle.loads(serialized).sums
    assert restored_sums.dtype == sums.dtype and np.array_equal(restored_sums, sums)


def test_mlp_learns_nonlinear_rule_and_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(9000, 2))
    true_probs = 1 / (1 + np.exp(-2 * inputs.prod(axis=1)))
    labels = (rng.random(9000) < true_probs).astype(int)
    network = MLPClassifier.fit(inputs[:6000], labels[:6000], 16)
    hidden_weights, hidden_bias, output_weights, output_bias = network.weights
    overconfident = replace(
        network,
        weights=(hidden_weights, hidden_bias, 4 * output_weights, 4 * output_bias),
    )
    calibrated = overconfident.calibrated(inputs[6000:], labels[6000:])
    errors = [
        np.abs(model.probabilities(inputs) - true_probs).mean()
        for model in (calibrated, overconfident)
    ]
    assert errors[0] < 0.05 < errors[1] and 3 < calibrated.temperature < 5


def test_handles_edge_case_rows_and_labels(spark):
    # Every third text is intentionally corrupted.
    rows = [
        (n, generate_text(n, 60).replace(" ", " " if n % 3 else "### "))
        for n in range(90)
    ]
    labels = [(n, int(n % 3 > 0), "x") for n in [*range(60), 5, 777]]
    labels += [(None, 1, ""), (61, None, "")]
    docs = make_corpus_df(spark, rows + make_edge_case_rows())
    scores = (
        QualityModel.fit(docs, spark.createDataFrame(labels, LABEL_SCHEMA), 50)
        .score(docs)
        .collect()
    )
    assert len(scores) == len(rows + make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scores
    )
    scores = dict(scores)
    assert all((scores[n] > 0.5) == (n % 3 > 0) for n in range(60, 90))
    assert scores[9000] == pytest.approx(scores[9002])


@pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, None)]])
def test_scores_default_to_half_without_labels(spark, rows):
    docs = make_corpus_df(spark, rows)
    scores = QualityModel.fit(docs, spark.createDataFrame([], LABEL_SCHEMA)).score(docs)
    assert_rows(scores, [(doc_id, 0.5) for doc_id, _ in rows])


def test_held_out_accuracy(spark, data_root):
    dataset_dir = data_root / "sf0.01"
    table = pq.read_table(dataset_dir / "labels.parquet").to_pydict()
    labels = dict(zip(table["doc_id"], table["quality"]))
    rows = quality_scores(spark, str(dataset_dir)).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0
