"""Line-level cleaning: drop lines that fail a rule, then reject documents that lose too much text.

All logic uses row-level Spark expressions, so the job is a scan with no shuffle or Python UDFs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.llm.corpus import text_or_empty
from stratalake.sources.inputs import read_input

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
NOISE_PATTERN = r"[#*$%&<>!?=~^]"
SEPARATOR_PATTERN = r"[|»›•·]"
SENTENCE_END_PATTERN = r"""[.!?…:;]["'”’»)\]]*+(?:\s|$)|[。！？।؟]"""
# Lines that consist only of a link or button label.
NAVIGATION_PATTERN = (
    r"(?i)^\W*+(?:home|menu|search|log ?in|log ?out|sign (?:in|up)|(?:next|previous)(?: page)?"
    r"|back to top|skip to (?:main )?content|read more|share this|contact us|about us)\W*+$"
)
# Lowercase phrases found in legal and technical notices.
BOILERPLATE_PATTERN = (
    "all rights reserved|licensed under|public license|privacy policy|cookie policy|uses? cookies"
    "|terms of (?:use|service)|enable javascript|lorem ipsum|©"
)
# Longer lines that contain a boilerplate phrase are treated as prose.
MAX_NOTICE_BYTES = 160
REPEAT_WINDOW = 8


def first_failed_rule(line: Column) -> Column:
    """Return the name of the first rule that a line fails, or null if it passes them all.

    ``navigation``: a menu label, or at least two separators and at least one per 30 bytes.
    ``boilerplate``: a short legal or technical notice.
    ``punctuation``: no sentence terminator, or at least four noise characters and at least one per
    8 bytes.
    """
    n_bytes = F.octet_length(line)

    def is_dense(pattern: str, min_matches: int, bytes_per_match: int) -> Column:
        return F.regexp_count(line, F.lit(pattern)) >= F.greatest(
            F.lit(min_matches), n_bytes / bytes_per_match
        )

    return (
        F.when(
            line.rlike(NAVIGATION_PATTERN) | is_dense(SEPARATOR_PATTERN, 2, 30),
            "navigation",
        )
        .when(
            (n_bytes <= MAX_NOTICE_BYTES) & F.lower(line).rlike(BOILERPLATE_PATTERN),
            "boilerplate",
        )
        .when(
            ~line.rlike(SENTENCE_END_PATTERN) | is_dense(NOISE_PATTERN, 4, 8),
            "punctuation",
        )
    )


def clean_lines(
    docs: DataFrame,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    max_lost_percent: int = 40,
) -> DataFrame:
    """Return quality metrics, ``clean_text`` and a ``kept`` flag for each row's ``text``.

    Cleaning removes blank lines, lines flagged by ``first_failed_rule`` and duplicates of earlier
    lines. ``base_failed`` is true if a text has fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them are in repeated n-grams. Other texts are kept unless cleaning
    removes more than ``max_lost_percent`` of the characters in their non-blank lines. Values exactly
    at a threshold pass.

    Null and empty texts have no words and fail; long texts are not truncated. Null and duplicate
    ids pass through, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    tokenized = docs.select(
        "doc_id",
        F.regexp_count(text_or_empty(), F.lit(SYMBOL_PATTERN))
        .cast("long")
        .alias("n_symbols"),
        F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(
            F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines"),
    )
    distinct_lines = F.array_distinct("lines")
    metrics = F.struct(
        F.size("words").cast("long").alias("n_words"),
        _count_characters("words").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(distinct_lines)).cast("long").alias("n_dup_lines"),
        _evaluate_once(F.col("words"), _count_repeated_words).alias("n_repeat_words"),
        "lines",
        F.filter(distinct_lines, lambda line: first_failed_rule(line).isNull()).alias(
            "good_lines"
        ),
    )
    # The generator blocks predicate pushdown, so filtering on a flag does not recompute the metrics.
    with_metrics = tokenized.select("doc_id", F.inline(F.array(metrics)))
    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    within_loss_limit = 100 * _count_characters("good_lines") >= (
        100 - max_lost_percent
    ) * _count_characters("lines")
    result_columns = {
        "base_failed": failed,
        "kept": ~failed & within_loss_limit,
        "n_removed_lines": (F.size("lines") - F.size("good_lines")).cast("long"),
        "clean_text": F.array_join("good_lines", "\n"),
    }
    return with_metrics.withColumns(result_columns).drop("lines", "good_lines")


def _count_characters(array_col: str) -> Column:
    return F.length(F.array_join(array_col, "")).cast("long")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams of ``REPEAT_WINDOW`` words that occur more than once.

    Most texts have no repeated n-grams, so a hash check lets them skip the sort.
    """
    starts = F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1))
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    all_distinct = F.size(F.array_distinct(hashes)) == F.size(words) - (
        REPEAT_WINDOW - 1
    )

    def build_ngram(start: Column) -> Column:
        ngram_text = F.array_join(F.slice(words, start, REPEAT_WINDOW), " ")
        return F.struct(ngram_text.alias("words"), start.alias("start"))

    def find_repeat_starts(ngrams: Column) -> Column:
        def matches_neighbour(ngram: Column, index: Column) -> Column:
            before, after = (F.get(ngrams, index + step)["words"] for step in (-1, 1))
            return (ngram["words"] == before) | (ngram["words"] == after)

        return F.sort_array(F.filter(ngrams, matches_neighbour)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        gaps = F.transform(
            repeat_starts, lambda start, index: start - F.get(repeat_starts, index - 1)
        )
        ngram_size = F.lit(REPEAT_WINDOW)
        return F.aggregate(
            gaps, F.lit(0), lambda total, gap: total + F.least(gap, ngram_size)
        )

    count = _evaluate_once(
        _evaluate_once(
            F.sort_array(F.transform(starts, build_ngram)), find_repeat_starts
        ),
        count_covered_words,
    )
    fast_path = F.when(F.size(words) <= REPEAT_WINDOW, 0).when(all_distinct, 0)
    return fast_path.otherwise(count).cast("long")


def line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word, symbol and repetition counts, and whether cleaning keeps it."""
    return clean_lines(read_input(spark, data_dir, "documents")).drop("clean_text")
