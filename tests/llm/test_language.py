"""Test how text, declared language and host affect language identification."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from stratalake.llm.language import (
    TextModel,
    identify_language,
    extract_page_features,
    page_languages,
)
from tests.comparison import assert_rows, to_sorted_tuples
from tests.llm.corpora import make_corpus_df, make_edge_case_rows, generate_text

# The two synthetic languages differ only by letter substitution, so "mu" is equally likely in both.
LETTER_SUBSTITUTIONS = str.maketrans("kalotir", "zepybsn")
PAGE_SCHEMA = "doc_id long, text string, declared string, host string"


def generate_language_text(language: str, seed: int) -> str:
    text = generate_text(seed, 60, "ka lo ti ri mu".split())
    return text if language == "aa" else text.translate(LETTER_SUBSTITUTIONS)


@pytest.fixture(scope="module")
def model(spark) -> TextModel:
    rows = [
        (generate_language_text(tag[:2].lower(), n), tag)
        for tag in ("aa", "BB-x")
        for n in range(20)
    ]
    docs = spark.createDataFrame(
        [*rows, (None, "aa"), ("zzz", None)], "text string, tag string"
    )
    return TextModel.fit(docs, F.col("tag"))


def predict_language_codes(spark, model, rows) -> dict[int, str]:
    docs = spark.createDataFrame(rows, PAGE_SCHEMA)
    predictions_df = identify_language(docs, model, F.col("declared"), F.col("host"))
    return dict(
        predictions_df.filter("doc_id > 0").select("doc_id", "language.code").collect()
    )


def test_metadata_decides_language_only_for_ambiguous_text(spark, model, as_if_large):
    sites = [
        ("aa", "www.big.one", 60),
        ("bb", "a.shop.one", 25),
        ("aa", "b.shop.one", 9),
    ]
    sites.append(("bb", "www.far.two", 20))
    context_rows = [
        (0, generate_language_text(tag, 50 + n), tag, host)
        for tag, host, size in sites
        for n in range(size)
    ]
    cases = [
        ("mu", None, "a.shop.one", "bb"),
        ("mu", None, "B.shop.one", "aa"),
        ("mu", None, "unseen.shop.one", "bb"),
        ("mu", None, "unseen.one", "aa"),
        ("mu", "xx", "unseen.two", "bb"),
        ("mu", None, None, "aa"),
        ("mu", "bb-XY", "other.one", "bb"),
        (generate_language_text("aa", 7), "bb", "www.far.two", "aa"),
        ("совсем другой язык и другие буквы " * 5, "aa", "www.big.one", "und"),
        ("12 345 !!!", "aa", "www.big.one", "und"),
    ]
    case_rows = [(doc_id, *case[:3]) for doc_id, case in enumerate(cases, 1)]
    expected = {doc_id: case[3] for doc_id, case in enumerate(cases, 1)}
    assert predict_language_codes(spark, model, context_rows + case_rows) == expected


def test_preserves_input_columns_for_edge_case_rows(spark, model):
    docs = make_corpus_df(spark, make_edge_case_rows())
    predictions_df = identify_language(
        docs, model, F.col("claim"), F.col("host"), "verdict"
    )
    assert_rows(predictions_df.drop("verdict"), to_sorted_tuples(docs))
    blank_df = predictions_df.filter("doc_id BETWEEN 9000 AND 9003").select("verdict.*")
    assert_rows(blank_df, [("und", 1.0, False)] * 4)


def test_empty_tables(spark, model):
    assert predict_language_codes(spark, model, []) == {}
    untrained = TextModel.fit(make_corpus_df(spark, []), F.lit("aa"))
    assert predict_language_codes(
        spark, untrained, [(1, "some text", "aa", "x.one")]
    ) == {1: "und"}


def test_extracts_page_features(spark):
    html = "<HTML dir=ltr LANG='de-AT'><script>a='</p>'</script><nav>menu</nav>"
    html += "<p>Wort&amp;<!-- x -->"
    pages = [(1, "https://who@Sub.Example.org:8080/a?b", html), (2, "no address", None)]
    features_df = extract_page_features(
        spark.createDataFrame(pages, "page_id long, url string, html string")
    )
    assert_rows(
        features_df.withColumn("text", F.trim("text")),
        [(1, "Sub.Example.org", "de-AT", "Wort"), (2, "", None, None)],
    )


def test_report_matches_language_in_url_path(spark, data_dir, given):
    urls = given("pages", "page_id", "url")
    rows = page_languages(spark, data_dir).collect()
    matches = [
        row.lang == re.search(r"//[^/]+/(\w+)/", urls[row.page_id])[1] for row in rows
    ]
    assert len(matches) == len(urls) and sum(matches) >= 0.98 * len(matches)
