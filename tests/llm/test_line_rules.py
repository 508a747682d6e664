"""Test line cleaning on synthetic pages and check its metrics against a Python reference."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from stratalake.llm.line_rules import (
    clean_lines,
    first_failed_rule,
    line_quality_report,
)
from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import make_corpus_df, make_edge_case_rows, generate_text

METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)

# Synthetic test lines, some of them intentionally malformed.
EXPECTED_LINE_VIOLATIONS = {
    "A sentence that ends.": None,
    "He said “stop.” and then the line was cut": None,
    "これは文です。": None,
    "Home | News | Sport | Weather.": "navigation",
    "« Previous page": "navigation",
    "© 2020 Nobody. All rights reserved.": "boilerplate",
    f"{generate_text(1, 40)} Their privacy policy was discussed.": None,
    "a heading without an end": "punctuation",
    "BUY!! THIS!! NOW!!": "punctuation",
    "one### two$$$ three. four***": "punctuation",
}


def test_reports_first_failed_rule_for_each_line(spark):
    lines = make_corpus_df(spark, list(enumerate(EXPECTED_LINE_VIOLATIONS)))
    assert_rows(
        lines.select("text", first_failed_rule(F.col("text"))),
        EXPECTED_LINE_VIOLATIONS.items(),
    )


def test_filters_lines_then_rejects_documents_with_too_much_removed(spark):
    body = generate_text(1, 100)[:299] + "."
    texts = [
        f"Menu\n{body}\n\n{'x' * 196}",
        f"Menu\n{body}\n\n{'x' * 197}",
        f"Yes.\n{body}\nYes.",
    ]
    cleaned_df = clean_lines(make_corpus_df(spark, list(enumerate(texts))))
    assert_rows(
        cleaned_df.select("doc_id", "kept", "n_removed_lines", "clean_text"),
        [(0, True, 2, body), (1, False, 2, body), (2, True, 1, f"Yes.\n{body}")],
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "b ",
        "a b c d\n",
        "\n",
        " \r\n",
        "#| ",
        "é\xa0🙂\x0b",
        "a b a b a b a b ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(400)]
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (500, generate_text(1, 9000) * 2),
    ]
    cleaned_df = clean_lines(make_corpus_df(spark, rows))
    expected = [
        (doc_id, *brute_force.compute_text_metrics(text)) for doc_id, text in rows
    ]
    assert_rows(cleaned_df.select(METRIC_COLUMNS), expected)
    assert cleaned_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()
    assert_rows(clean_lines(make_corpus_df(spark, [])), [])


def test_report_matches_labels_without_shuffles_or_python_udfs(spark, data_dir, given):
    report = line_quality_report(spark, data_dir)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
    expected = [
        (doc_id, *brute_force.compute_text_metrics(text))
        for doc_id, text in given().items()
    ]
    assert_rows(report.select(METRIC_COLUMNS), expected)

    labels = given("labels", "doc_id", "quality")
    labeled_rows = [
        row for row in report.filter("n_words >= 20").collect() if row.doc_id in labels
    ]
    assert sum(row.kept == labels[row.doc_id] for row in labeled_rows) >= 0.9 * len(
        labeled_rows
    )
