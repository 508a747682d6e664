"""Test the corpus pipeline per stage and end to end."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from stratalake.llm.anchors import find_spans, mask_spans
from stratalake.llm.corpus import store
from tests.llm import brute_force
from tests.llm.corpora import (
    replace_random_words,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
)


def documents(spark, rows):
    """Build a documents DataFrame with lang, source and n_chars set only for even doc IDs."""
    is_even = F.col("doc_id") % 2 == 0
    return make_corpus_df(spark, rows).withColumns(
        {
            "lang": F.when(is_even, "xx"),
            "source": F.when(is_even, "web"),
            "n_chars": F.when(is_even, F.length("text").cast("long")),
        }
    )


def unpack_token_ids(pieces_df) -> dict[int, list[int]]:
    ids_by_doc = {}
    for piece in pieces_df.orderBy("doc_id", "start").collect():
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    return ids_by_doc


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    base = generate_text(1, 200)
    benchmark_text = generate_text(2, 30)
    make_corpus_df(spark, [(1, benchmark_text)], "item_id").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    # The email address is synthetic test data.
    texts = [
        "1 2 3",
        base,
        base,
        replace_random_words(base, 0, 1),
        f"{generate_text(3, 50)} {benchmark_text}",
        generate_text(4, 50),
    ]
    docs = documents(
        spark, [*enumerate(texts), (6, f"{generate_text(5, 50)} ann@example.org")]
    )
    expected_dtypes = docs.dtypes
    doc_ids_by_stage = []
    for _, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == expected_dtypes
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert doc_ids_by_stage == [[1, 2, 3, 4, 5, 6], [1, 4, 5, 6], [1, 5, 6], [1, 5, 6]]
    assert all(
        row.lang == "xx" and row.n_chars == len(row.text) for row in docs.collect()
    )

    expected = {1: base, 5: texts[5], 6: f"{generate_text(5, 50)} <EMAIL>"}
    assert unpack_token_ids(
        STAGES[-1][1](spark, docs, str(tmp_path))
    ) == brute_force.encode_documents(expected)


@pytest.mark.parametrize(
    ("name", "gone"),
    [
        ("language_id", {9000, 9001, 9002, 9003}),
        ("near_duplicates", {None, 9005}),
        ("decontamination", {None}),
        ("personal_data", set()),
        ("packing", {None}),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, data_dir, name, gone):
    rows = [*make_edge_case_rows(), (2, generate_text(9, 5000))]
    stage = dict(STAGES)[name]
    remaining_ids = {
        row.doc_id for row in stage(spark, documents(spark, rows), data_dir).collect()
    }
    assert {doc_id for doc_id, _ in rows} - remaining_ids == gone
    assert stage(spark, documents(spark, []), data_dir).isEmpty()


def test_pipeline_matches_python_reference(spark, data_dir, given):
    docs = given()
    docs = {
        doc_id: docs[doc_id]
        for doc_id, _, group_id in brute_force.components(docs)
        if doc_id == group_id
    }
    contamination_rows = brute_force.compute_contamination(
        docs, list(given("benchmark", "item_id").items())
    )
    docs = {
        doc_id: docs[doc_id]
        for doc_id, *_, contaminated in contamination_rows
        if not contaminated
    }
    docs = {doc_id: mask_spans(text, find_spans(text)) for doc_id, text in docs.items()}
    assert unpack_token_ids(run(spark, data_dir)) == brute_force.encode_documents(docs)
