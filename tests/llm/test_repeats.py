"""Test repeated passage removal and its suffix sort against a brute-force sliding window."""

from __future__ import annotations

import hashlib
import random

import pytest

from stratalake.llm import repeats, suffix_array
from stratalake.llm.repeats import remove_repeats, repeated_passage_report
from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    index_docs_by_id,
    replace_random_words,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
)


def make_repetitive_corpus() -> list[tuple]:
    passage = generate_text(1, 60).encode("ascii", "ignore").decode()
    base = generate_text(2, 400)
    texts = [
        *(
            f"{generate_text(seed, 20)} {passage} {generate_text(seed + 50, 9)}"
            for seed in range(10, 60)
        ),
        *(replace_random_words(base, seed, seed % 4) for seed in range(12)),
        *(char * length for char, length in zip("abcd", (99, 100, 101, 105))),
        "a" * 99,
        "b" * 100,
        "ab" * 300 + "c" + "ab" * 70,
        "é" * 51 + "è" + "é" * 60,
        # A passage split across a document boundary, then overlaps of 99 and 100 bytes.
        passage[:80],
        passage[80:160],
        f"<{passage[:99]}>",
        f"[{passage[:100]}]",
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows(), (9500, generate_text(77, 3000))]


def test_removal_matches_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(suffix_array, "BLOCK_BYTES", 5000)
    rows = make_repetitive_corpus()
    assert_rows(
        remove_repeats(make_corpus_df(spark, rows)),
        brute_force.remove_repeated_spans(index_docs_by_id(rows)),
    )


def test_removal_with_short_window_across_multiple_shards(spark, monkeypatch):
    monkeypatch.setattr(repeats, "TEXT_BYTES_PER_SHARD", 8000)
    rows = make_repetitive_corpus()[:30]
    assert_rows(
        remove_repeats(make_corpus_df(spark, rows), 7),
        brute_force.remove_repeated_spans(index_docs_by_id(rows), 7),
    )


@pytest.mark.parametrize("depth", [11, 12, 37, 110])
def test_suffix_sort_finds_equal_prefixes_at_any_depth(spark, monkeypatch, depth):
    monkeypatch.setattr(suffix_array, "BLOCK_BYTES", 900)
    rng = random.Random(depth)
    fibonacci_word = b"\x00"
    previous = b"\xff"
    while len(fibonacci_word) < 2000:
        fibonacci_word, previous = fibonacci_word + previous, fibonacci_word
    strings = []
    for string_id in range(40):
        data = bytearray(
            fibonacci_word[rng.randrange(1000) :][: depth + rng.randrange(150)]
        )
        data[rng.randrange(len(data))] ^= string_id % 2
        strings.append((string_id, rng.randrange(5), bytes(data)))

    seen, expected = set(), []
    for string_id, _, data in strings:
        for start in range(len(data) - depth + 1):
            expected += [(string_id, start)] * (data[start : start + depth] in seen)
            seen.add(data[start : start + depth])
    strings_df = spark.createDataFrame(
        strings, "number long, affinity long, data binary"
    )
    runs = suffix_array.repeated_prefixes(strings_df, depth).collect()
    assert (
        sorted(
            (n, offset) for n, first, last in runs for offset in range(first, last + 1)
        )
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(1, generate_text(1, 100)), (2, None)]])
def test_corpus_without_repeats(spark, rows):
    assert_rows(
        remove_repeats(make_corpus_df(spark, rows)),
        brute_force.remove_repeated_spans(index_docs_by_id(rows)),
    )


def test_report_matches_brute_force(spark, data_dir, given):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force.remove_repeated_spans(
            given()
        )
    ]
    assert_rows(repeated_passage_report(spark, data_dir), expected)
