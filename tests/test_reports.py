"""Test reports on small inputs with hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime

from stratalake.cli import discover_queries
from stratalake.plans.indicators.figures import GDP, POPULATION
from tests.awkward import write_tables
from tests.builders import feature, iso_to_epoch_ms, observation
from tests.comparison import assert_rows

FIRST = date(2024, 1, 10)
SECOND = date(2024, 1, 31)
SEQUENCE_COLUMNS = {
    "quake_features": "feature_seq",
    "indicator_observations": "obs_seq",
}


def run_report(spark, data_dir, query_name: str, table_name: str, rows: list):
    if table_name in SEQUENCE_COLUMNS:
        rows = [
            {SEQUENCE_COLUMNS[table_name]: seq, **row} for seq, row in enumerate(rows)
        ]
    return discover_queries()[query_name](
        spark, write_tables(data_dir, {table_name: rows})
    )


def test_change_feed(spark, tmp_path):
    rows = [
        *(feature("same", run_date=run_date, mag=4.0) for run_date in (FIRST, SECOND)),
        feature("revised", run_date=FIRST, mag=5.0),
        feature("revised", run_date=SECOND, mag=5.5),
        feature(
            "aged",
            run_date=FIRST,
            mag=3.0,
            time=iso_to_epoch_ms("2024-01-01T23:59:59.999"),
        ),
        feature(
            "retracted", run_date=FIRST, mag=2.0, time=iso_to_epoch_ms("2024-01-02")
        ),
        feature("new", run_date=SECOND, mag=6.0),
    ]
    assert_rows(
        run_report(spark, tmp_path, "snapshot_change_feed", "quake_features", rows),
        [
            (SECOND, "revised", "changed", 5.0, 5.5),
            (SECOND, "aged", "expired", 3.0, None),
            (SECOND, "retracted", "withdrawn", 2.0, None),
            (SECOND, "new", "added", None, 6.0),
        ],
    )


def test_cube_distinguishes_totals_from_null_region(spark, tmp_path):
    rows = [
        feature(
            "a",
            mag=9.0,
            place="Town, Avalon",
            time=iso_to_epoch_ms("2024-01-05"),
            updated=1,
        ),
        feature(
            "a",
            mag=4.0,
            place="Town, Avalon",
            time=iso_to_epoch_ms("2024-01-05"),
            updated=2,
            tsunami=1,
        ),
        feature("b", mag=6.0, time=iso_to_epoch_ms("2024-01-31T23:59")),
        feature("untimed", mag=7.0),
    ]
    avalon_measures = (1, 1, 1, 4.0, 4.0)
    null_region_measures = (1, 0, 0, 6.0, 6.0)
    totals = (2, 1, 1, 5.0, 6.0)
    regions = [
        (0, "Avalon", avalon_measures),
        (0, None, null_region_measures),
        (4, None, totals),
    ]
    january = date(2024, 1, 1)
    grouping_keys = [
        (january, "unknown"),
        (january, None),
        (None, "unknown"),
        (None, None),
    ]
    assert_rows(
        run_report(spark, tmp_path, "activity_cube", "quake_features", rows),
        [
            (grouping_bits + region_bit, region, *key, *measures)
            for grouping_bits, key in enumerate(grouping_keys)
            for region_bit, region, measures in regions
        ],
    )


def test_later_run_changes_only_its_own_vintage(spark, tmp_path):
    rows = [
        observation("A", GDP, 2020, 10.0, FIRST),
        observation("A", POPULATION, 2020, 2.0, FIRST),
        observation("A", GDP, 2020, 12.0, SECOND),
        observation("A", POPULATION, 2020, None, SECOND),
        observation("B", GDP, 2020, 7.0, SECOND),
    ]
    assert_rows(
        run_report(
            spark, tmp_path, "macro_panel_by_vintage", "indicator_observations", rows
        ),
        [
            (FIRST, "A", 2020, 10.0, 2.0, 5.0),
            (SECOND, "A", 2020, 12.0, 2.0, 6.0),
            (SECOND, "B", 2020, 7.0, None, None),
        ],
    )


def test_gini_is_population_weighted(spark, tmp_path):
    # Per-capita incomes of 1 and 5 with population shares of 3/4 and 1/4:
    # Gini = 2 * (3/16) * 4 / (2 * 2) = 0.375.
    economies = [("A", 2020, 3.0, 3.0), ("B", 2020, 5.0, 1.0), ("C", 2020, 9.0, 0.0)]
    rows = [
        observation(country, code, year, value)
        for country, year, *values in [*economies, ("A", 2021, 8.0, 2.0)]
        for code, value in zip((GDP, POPULATION), values)
    ]
    assert_rows(
        run_report(
            spark, tmp_path, "world_inequality_by_year", "indicator_observations", rows
        ),
        [(2020, 2, 8.0, 4.0, 2.0, 0.375), (2021, 1, 8.0, 2.0, 4.0, 0.0)],
    )


def test_second_batch_preserves_keys_and_overwrites_partially_covered_day(
    spark, tmp_path
):
    times = [
        datetime(2024, 1, *day_hour)
        for day_hour in ((2, 0), (15, 6), (15, 18), (25, 0))
    ]
    rows = list(zip([7, 3, 8, 1], times, [40, 50, None, 60], [1.0] * 4))
    facts_df = run_report(spark, tmp_path, "load_star_from_any_table", "events", rows)
    assert_rows(
        facts_df.select("event_id", "user_key"),
        [(7, "USR-0002"), (8, None), (1, "USR-0003")],
    )
