"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stratalake.llm import jaccard, tiles
from stratalake.llm.arrays import counts_to_offsets
from stratalake.llm.jaccard import JaccardJoin, near_duplicate_groups
from stratalake.llm.prefixes import compute_signatures
from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    index_docs_by_id,
    replace_random_words,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
)


def make_overlapping_corpus() -> list[tuple]:
    """Build a corpus with two large overlapping clusters, a chain, a shared footer and short texts."""
    base = generate_text(1, 150)
    footer = generate_text(2, 60)
    chain_words = generate_text(3, 500).split(" ")
    variant = replace_random_words(base, 500, 5)
    texts = [
        *(replace_random_words(base, seed, seed % 6) for seed in range(60)),
        *(replace_random_words(variant, seed, seed % 3) for seed in range(100, 140)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 400, 8)),
        *(f"{generate_text(seed, seed % 12)} {footer}" for seed in range(200, 250)),
        *(" " * indent + "Same few words" for indent in range(40)),
        # These share four of five shingles, so their similarity is exactly the threshold.
        "a b c d e f g h i",
        "a b c d e f g h",
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


def test_links_and_components_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(jaccard, "COMPARISONS_PER_ROW", 0)
    rows = make_overlapping_corpus()
    join = JaccardJoin(make_corpus_df(spark, rows))
    docs = index_docs_by_id(rows)
    assert_rows(join.components(), brute_force.components(docs))

    first_id_by_text = {text: doc_id for doc_id, text in reversed(docs.items())}
    expected = brute_force.links(
        dict(sorted((doc_id, text) for text, doc_id in first_id_by_text.items()))
    )
    assert_rows(
        join.links(), [(*pair, similarity) for pair, similarity in expected.items()]
    )


def test_components_match_brute_force_with_custom_parameters(spark):
    rows = make_overlapping_corpus()[::3]
    join = JaccardJoin(
        make_corpus_df(spark, rows), shingle_words=2, percent=45, hash_bytes=8
    )
    assert_rows(
        join.components(), brute_force.components(index_docs_by_id(rows), 2, 45)
    )


def make_near_duplicates(count: int) -> list[tuple]:
    """Build variants of one text from a shared pool of edits; most fall just below the threshold."""
    rng = random.Random(0)
    words = generate_text(1, 200).split(" ")
    edits = [
        rng.sample(range(5, 195, 5), rng.choice([2, 5, 6, 6, 7])) for _ in range(count)
    ]
    texts = (
        " ".join("new" if n in positions else word for n, word in enumerate(words))
        for positions in edits
    )
    return list(enumerate(texts))


def test_dense_cluster_below_threshold_avoids_pairwise_verification(spark, monkeypatch):
    pair_counts = []
    original_verify = JaccardJoin._verify

    def verify_spy(join, pairs):
        pair_counts.append(pairs.select("doc_id", "other_id").distinct().count())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    rows = make_near_duplicates(600)
    assert_rows(
        JaccardJoin(make_corpus_df(spark, rows)).components(),
        brute_force.components(index_docs_by_id(rows)),
    )
    assert sum(pair_counts) < 100 * len(rows)


def test_finds_all_edges_in_cluster_spanning_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TOKENS_PER_BLOCK", 10)
    rng = random.Random(0)
    sets = {n: set(rng.sample(range(14), rng.randint(8, 10))) for n in range(60)}
    component = {n: 0 if n < 20 else n for n in sets}
    cluster_df = spark.createDataFrame(
        [
            (n, component[n], len(token_set), list(token_set), 0, 70, 40)
            for n, token_set in sets.items()
        ],
        "doc_id long, component long, size long, tokens array<long>, home long, weight long, "
        "outside_weight long",
    )
    expected = {
        (component[a], component[b])
        for a, b in combinations(sets, 2)
        if component[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    }
    assert expected
    assert_rows(tiles.find_edges_by_tile(cluster_df, 80).distinct(), list(expected))


def test_batched_intersection_sizes_with_common_and_rare_tokens(monkeypatch):
    monkeypatch.setattr(tiles, "COLUMNS_PER_STEP", 7)
    monkeypatch.setattr(tiles, "MEETINGS_PER_STEP", 50)
    rng = random.Random(0)
    sets = [
        {*rng.sample(range(30), n % 25), *rng.sample(range(900), n % 9)}
        for n in range(300)
    ]
    tokens = np.array([token for token_set in sets for token in token_set])
    offsets = counts_to_offsets([len(token_set) for token_set in sets])
    actual = tiles.intersection_sizes(tokens, offsets, np.arange(300) % 2 == 0)
    assert actual.tolist() == [
        [len(row & column) for column in sets[1::2]] for row in sets[::2]
    ]
    assert tiles.intersection_sizes(tokens, offsets, np.ones(300, bool)).shape == (
        300,
        0,
    )


def signed(tokens: set[int], counts: dict[int, int], percent: int) -> dict[int, int]:
    repeated_tokens = sorted(
        (counts[token], token) for token in tokens if counts[token] > 1
    )
    row = {
        "doc_id": [0],
        "size": [len(tokens)],
        "tokens": pa.array(
            [[token for _, token in repeated_tokens]], pa.list_(pa.int64())
        ),
        "counts": pa.array(
            [[count for count, _ in repeated_tokens]], pa.list_(pa.int8())
        ),
    }
    signatures = pa.Table.from_batches(
        compute_signatures(pa.record_batch(row), percent)
    ).to_pydict()
    return dict(zip(signatures["signature"], signatures["reach"]))


@pytest.mark.parametrize("percent", [40, 80, 100])
def test_sets_at_threshold_share_signature_with_sufficient_reach(percent):
    rng = random.Random(percent)
    for union_size in [*range(1, 150), 700, 2500]:
        tokens = rng.sample(range(1 << 40), union_size)
        overlap = -(-union_size * percent // 100)
        split_index = rng.randint(overlap, union_size)
        frequencies = rng.choice([[2], [8], [32], [2, 9, 32]])
        counts = {token: rng.choice(frequencies) for token in tokens[:overlap]}
        counts |= {token: rng.choice([1, *frequencies]) for token in tokens[overlap:]}
        left = signed(set(tokens[:split_index]), counts, percent)
        right = signed({*tokens[:overlap], *tokens[split_index:]}, counts, percent)
        assert any(
            min(left[key], right[key]) >= overlap for key in left.keys() & right.keys()
        )


def test_single_shared_frequent_token_yields_no_candidate_pair():
    counts = dict.fromkeys(range(400), 32)
    left = signed(set(range(200)), counts, 80)
    right = signed({0, *range(201, 400)}, counts, 80)
    assert not left.keys() & right.keys()
    assert len(left) < 4 * 200


def test_empty_corpus(spark):
    assert_rows(JaccardJoin(make_corpus_df(spark, [])).components(), [])


def test_report_matches_brute_force(spark, data_dir, given):
    assert_rows(near_duplicate_groups(spark, data_dir), brute_force.components(given()))
