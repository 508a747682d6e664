"""Tests comparing column expressions with their plain Python equivalents."""

from __future__ import annotations

import json
import math
import statistics
import sys
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stratalake.functions import documents, geo, numbers, text, times
from tests.builders import make_df


def evaluate(spark, column_fn, data_type: str, values) -> list:
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return df.select(column_fn(F.col("x"))).toArrow().column(0).to_pylist()


def is_json(body: str | None) -> bool:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return False
    return True


def test_strip_removes_exactly_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    spaces = {char for char in map(chr, range(sys.maxunicode)) if char.isspace()}
    assert set(text.WHITESPACE) == spaces - set(separators)
    padded = [
        f"{text.WHITESPACE}a b{text.WHITESPACE}",
        "\N{ZERO WIDTH SPACE}a",
        " ",
        None,
    ]
    assert evaluate(spark, text.strip, "string", padded) == ["a b", padded[1], "", None]


def test_region_is_the_text_after_the_last_comma(spark):
    places = ["Bay, North Coast,\tChile ", "Mid-Atlantic Ridge", "Nowhere,", None]
    assert evaluate(spark, text.region_of, "string", places) == [
        "Chile",
        places[1],
        "",
        None,
    ]


def test_year_parsing_requires_exactly_four_ascii_digits(spark):
    periods = [
        "2020",
        "0007",
        "2020Q1",
        "2020\n",
        " 2020",
        "+202",
        "\N{FULLWIDTH DIGIT TWO}020",
        "",
    ]
    assert evaluate(spark, text.year_of, "string", periods) == [2020, 7, *[None] * 6]


def test_surrogate_keys_are_zero_padded_without_truncation(spark):
    ids = evaluate(
        spark,
        lambda n: text.format_surrogate_key(n, "1%-", 4),
        "bigint",
        [7, 9999, 10000],
    )
    assert ids == ["1%-0007", "1%-9999", "1%-10000"]
    parsed = evaluate(
        spark, lambda x: text.parse_surrogate_key(x, "1%-"), "string", ids
    )
    assert parsed == [7, 9999, 10000]


def test_unmapped_and_null_codes_use_default(spark):
    mapped = evaluate(
        spark,
        lambda x: text.map_values(x, {"a": "A"}, "other"),
        "string",
        ["a", "b", None],
    )
    assert mapped == ["A", "other", "other"]


def test_fold_normalizes_unicode_and_lowercases(spark):
    normalized = evaluate(
        spark, text.fold, "string", ["PERU\N{COMBINING ACUTE ACCENT} I", "", None]
    )
    assert normalized == ["per\N{LATIN SMALL LETTER U WITH ACUTE} i", "", None]


def test_ratio_is_null_unless_finite(spark):
    denominators = [1e300, 0.0, 1e-300, math.nan, math.inf, None]
    ratios = evaluate(
        spark, lambda x: numbers.safe_ratio(F.lit(1e300), x), "double", denominators
    )
    assert ratios == [1.0, None, None, None, 0.0, None]


def test_array_median(spark):
    arrays = [[3.0], [4.0, 1.0], [5.0, 1.0, 2.0], [9.0, 1.0, 2.0, 4.0]]
    medians = evaluate(spark, numbers.array_median, "array<double>", [*arrays, []])
    assert medians == [*map(statistics.median, arrays), None]


def test_epoch_milliseconds_convert_to_utc_including_before_1970(spark):
    assert evaluate(
        spark, times.from_epoch_ms, "bigint", [-1, 1704110399999, None]
    ) == [
        datetime(1969, 12, 31, 23, 59, 59, 999000),
        datetime(2024, 1, 1, 11, 59, 59, 999000),
        None,
    ]
    days = evaluate(spark, times.day_of, "bigint", [-1, 0])
    assert days == [date(1969, 12, 31), date(1970, 1, 1)]


def test_trailing_window_includes_start_and_end_dates():
    dates = times.TrailingWindow(datetime(2024, 1, 31, 12)).dates
    assert (len(dates), dates[0], dates[-1]) == (
        31,
        date(2024, 1, 1),
        date(2024, 1, 31),
    )
    with pytest.raises(ValueError, match="without a zone"):
        times.TrailingWindow(datetime(2024, 1, 31, tzinfo=UTC))


def test_distance_across_antimeridian_and_pole(spark):
    points_df = make_df(
        spark, "longitude double, latitude double", [(179, 0), (-179, 0), (0, 89)]
    )
    antimeridian = {"x": F.lit(-1.0), "y": F.lit(0.0), "z": F.lit(0.0)}
    distances = [
        km
        for (km,) in points_df.select(
            geo.distance_km(geo.unit_vector(), antimeridian)
        ).collect()
    ]
    assert distances == pytest.approx(
        [6371 * math.radians(degrees) for degrees in (1, 1, 91)]
    )


def test_json_validation_edge_cases(spark):
    # Synthetic documents, deliberately malformed.
    bodies = [
        '{"a":1} x',
        "[1]]",
        "1,2",
        '1,"a":2',
        "[NaN]",
        "{'a':1}",
        '"a\tb"',
        "[01]",
        "",
        None,
    ]
    bodies += ['{"a":1,"a":2}', " null\r\n", "1e400", '"\\u00e9"']
    assert evaluate(spark, documents.is_valid_json, "string", bodies) == list(
        map(is_json, bodies)
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*'[]{},:" \\1-.', '"a"', "null"]), max_size=7),
        min_size=80,
    )
)
def test_json_validation_matches_python(spark, token_lists):
    bodies = ["".join(tokens) for tokens in token_lists]
    assert evaluate(spark, documents.is_valid_json, "string", bodies) == list(
        map(is_json, bodies)
    )
