"""Test winnowing-based contamination detection against a brute-force n-gram search."""

from __future__ import annotations

import hashlib
import random

import pytest

from stratalake.llm.contamination import contamination_report, find_contamination
from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    index_docs_by_id,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
)


def assert_matches_brute_force(spark, rows, items, window=13, gram=8):
    result_df = find_contamination(
        make_corpus_df(spark, rows),
        make_corpus_df(spark, items, "item_id"),
        window,
        gram,
    )
    assert_rows(
        result_df,
        brute_force.compute_contamination(index_docs_by_id(rows), items, window),
    )


def test_finds_all_shared_ngrams(spark, as_if_large):
    rng = random.Random(0)
    items = [
        (n, generate_text(n, length))
        for n, length in enumerate([*range(2, 16), 60, 90])
    ]
    items += [
        items[-1],
        (10, generate_text(50, 20)),
        (None, generate_text(51, 20)),
        (30, "la " * 20),
        (31, "One"),
    ]
    rows = []
    for doc_id in range(300):
        words = rng.choice(items)[1].split()
        copied_words = words[rng.choice([0, 0, 1, 9]) :][: rng.choice([12, 13, 14, 99])]
        text = rng.choice([" ", ", ", "_\n"]).join(copied_words).replace("k", "K")
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id + 100, doc_id % 3 * 9)} {text} {generate_text(7, doc_id)}",
            )
        )
    assert_matches_brute_force(
        spark, rows + make_edge_case_rows(), [*items, (40, None), (41, "?!")]
    )


@pytest.mark.parametrize(("window", "gram"), [(13, 8), (9, 9), (7, 1)])
def test_handles_hash_ties_with_two_word_vocabulary(spark, window, gram):
    rng = random.Random(gram)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(6, 40))) for _ in range(90)]
    rows = list(enumerate(texts))
    assert_matches_brute_force(spark, rows[10:], rows[:10], window, gram)


def test_five_percent_contamination_threshold_is_inclusive(spark):
    item_text = generate_text(1, 13)
    docs_df = make_corpus_df(
        spark, [(size, f"{item_text}{' filler' * (size - 13)}") for size in (260, 261)]
    )
    result_df = find_contamination(
        docs_df, make_corpus_df(spark, [(1, item_text)], "item_id")
    )
    assert_rows(result_df.select("doc_id", "contaminated"), [(260, True), (261, False)])


def test_empty_tables(spark):
    assert_matches_brute_force(spark, make_edge_case_rows(), [])
    assert_matches_brute_force(spark, [], [(1, generate_text(1, 20))])


def test_report_matches_brute_force(spark, data_dir, given):
    reference_rows = brute_force.compute_contamination(
        given(), list(given("benchmark", "item_id").items())
    )
    expected = [
        (
            doc_id,
            num_words,
            len(positions),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, num_words, positions, item_ids, contaminated in reference_rows
    ]
    assert_rows(contamination_report(spark, data_dir), expected)
