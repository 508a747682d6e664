"""Test the target and background bigram models against a pure-Python reference implementation."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import pairwise
from statistics import mean

import pytest

from stratalake.llm import cross_entropy, word_table
from stratalake.llm.cross_entropy import ModelPair, cross_entropy_scores
from tests.llm.corpora import (
    index_docs_by_id,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
)

OTHER_SYLLABLES = "ka lo Pu 7 gri ost".split()
TARGET = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(20)] + [(20, None)]
BACKGROUND = [
    *TARGET[:10],
    *((n, generate_text(n, 200, OTHER_SYLLABLES)) for n in range(30, 50)),
]


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9A-Za-z\x80-\xff]+|[!-/:-@\[-`{-~]+", (text or "").encode())


def build_loss_function(target: list[tuple], corpus: list[tuple]):
    token_counts = Counter(token for _, text in target for token in tokenize(text))
    vocabulary = {token for token, count in token_counts.items() if count > 1}

    def classify_char(char):
        return char.islower(), char.isupper(), char.isdigit(), char.isascii()

    def get_bigrams(text):
        tokens = (
            t if t in vocabulary else (classify_char(t[:1]), classify_char(t[-1:]))
            for t in tokenize(text)
        )
        return list(pairwise([None, *tokens, None]))

    bigram_counts = Counter(
        bigram for _, text in corpus for bigram in get_bigrams(text)
    )
    context_counts = Counter(a for a, _ in bigram_counts.elements())
    distinct_successors = Counter(a for a, _ in bigram_counts)
    smoothed_total = context_counts.total() + len(vocabulary) + 26

    def compute_loss(context, token):
        unigram_prob = (context_counts[token] + 1) / smoothed_total
        bigram_prob = (
            max(bigram_counts[context, token] - 1, 0)
            + distinct_successors[context] * unigram_prob
        ) / max(context_counts[context], 1)
        return -math.log2(bigram_prob or unigram_prob)

    return lambda text: [compute_loss(*bigram) for bigram in get_bigrams(text)]


@pytest.mark.parametrize(("target", "hot"), [(TARGET, 300), (TARGET, 1), ([], 10**6)])
def test_losses_match_brute_force(spark, monkeypatch, target, hot):
    monkeypatch.setattr(cross_entropy, "TEXT_BYTES_PER_BUCKET", 20_000)
    rows = [*BACKGROUND[5:15], *make_edge_case_rows()]
    models = ModelPair.fit(
        make_corpus_df(spark, target),
        make_corpus_df(spark, BACKGROUND),
        max_hot_bigrams=hot,
    )
    scores = {
        row.doc_id: row[1:]
        for row in models.score(make_corpus_df(spark, rows)).collect()
    }
    target_loss_fn, background_loss_fn = (
        build_loss_function(target, corpus) for corpus in (target, BACKGROUND)
    )
    assert scores.keys() == index_docs_by_id(rows).keys()
    for doc_id, text in index_docs_by_id(rows).items():
        target_losses = target_loss_fn(text)
        background_losses = background_loss_fn(text)
        expected = (
            len(target_losses),
            mean(target_losses),
            mean(background_losses),
            mean(target_losses) - mean(background_losses),
        )
        assert scores[doc_id] == pytest.approx(expected, abs=1e-5)


def assert_brute_force_losses(spark, models, target, rows):
    scores = {
        row.doc_id: row[2:4]
        for row in models.score(make_corpus_df(spark, rows)).collect()
    }
    loss_fns = [build_loss_function(target, corpus) for corpus in (target, BACKGROUND)]
    assert scores.keys() == index_docs_by_id(rows).keys()
    for doc_id, text in index_docs_by_id(rows).items():
        assert scores[doc_id] == pytest.approx(
            [mean(loss_fn(text)) for loss_fn in loss_fns], abs=1e-5
        )


def test_word_seen_twice_stays_in_vocabulary_for_large_target(spark):
    target = [*TARGET, (21, "filler " * 600_000), (22, "seldom seen, seldom seen")]
    models = ModelPair.fit(
        make_corpus_df(spark, target), make_corpus_df(spark, BACKGROUND)
    )
    assert_brute_force_losses(
        spark, models, target, [(1, "seldom seen"), *BACKGROUND[5:15]]
    )


@pytest.mark.parametrize(("hot", "words_per_bucket"), [(0, 100), (40, 10**6)])
def test_losses_are_independent_of_hot_word_limit(
    spark, monkeypatch, hot, words_per_bucket
):
    monkeypatch.setattr(cross_entropy, "TEXT_BYTES_PER_BUCKET", 20_000)
    monkeypatch.setattr(word_table, "TEXT_BYTES_PER_GROUP", 10_000)
    monkeypatch.setattr(word_table, "WORDS_PER_BUCKET", words_per_bucket)
    corpora = make_corpus_df(spark, TARGET), make_corpus_df(spark, BACKGROUND)
    models = ModelPair.fit(*corpora, max_hot_words=hot, max_hot_bigrams=300)
    assert len(models.vocabulary.directory.value.hashes) <= hot
    assert_brute_force_losses(
        spark, models, TARGET, [*BACKGROUND[5:15], *make_edge_case_rows()]
    )


def test_unseen_in_domain_text_scores_lower(spark):
    models = ModelPair.fit(
        make_corpus_df(spark, TARGET), make_corpus_df(spark, BACKGROUND)
    )
    unseen_df = make_corpus_df(
        spark,
        [(1, generate_text(90, 200)), (2, generate_text(91, 200, OTHER_SYLLABLES))],
    )
    in_domain_score, out_of_domain_score = (
        row.score for row in models.score(unseen_df).orderBy("doc_id").collect()
    )
    assert in_domain_score < 0 < out_of_domain_score


def test_empty_corpus(spark):
    empty_df = make_corpus_df(spark, [])
    assert ModelPair.fit(empty_df, empty_df).score(empty_df).isEmpty()


def test_report_ranks_low_quality_documents_last(spark, data_dir, given):
    scores = {
        row.doc_id: row.score for row in cross_entropy_scores(spark, data_dir).collect()
    }
    labels = given("labels", "doc_id", "quality")
    high_quality_scores, low_quality_scores = (
        [scores[doc_id] for doc_id in labels if labels[doc_id] == label]
        for label in (1, 0)
    )
    assert scores.keys() == given().keys()
    assert mean(a < b for a in high_quality_scores for b in low_quality_scores) > 0.9
