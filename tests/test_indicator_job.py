"""Tests for the indicator job using small inputs with hand-computed expected results."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest

from stratalake.plans.indicators import revisions, star
from stratalake.plans.indicators.figures import GDP, POPULATION
from stratalake.plans.indicators.job import run_indicator_job
from stratalake.sources import schemas
from tests.builders import (
    RUN_DATE,
    list_data_files,
    make_df,
    observation,
    observations,
    response,
    responses,
)
from tests.comparison import assert_rows

RUN_DATES = [date(2024, 1, day) for day in (1, 2, 3, 4)]
GDP_RECORDS = [
    observation("NA", GDP, 2021, 50.0, name="Namibia", iso3="NAM"),
    observation("NA", GDP, 2020, None, name="Renamed", iso3="NAM"),
    observation("ID", GDP, 2021, 1200.0, name="Indonesia", iso3="IDN"),
    observation("ID", GDP, 2021, 1.0),
    observation("ID", GDP, 2020, 1000.0),
    observation("ID", GDP, "2020Q1", 250.0),
    observation("XD", GDP, 2021, 9000.0, name="High income", iso3=""),
    observation("ZZ", GDP, 2021, 7.0, name="No Iso"),
]
POPULATION_RECORDS = [
    observation("ID", POPULATION, 2021, 300),
    observation("NA", POPULATION, 2021, 0),
    observation("NA", POPULATION, 2020, 2),
    observation("XD", POPULATION, 2021, 900),
    observation("QQ", POPULATION, 2021, 5),
    {**observation("ID", "NOT.IN.CATALOG", 2020, 9), "dataset": "population"},
]
CATALOG = [
    {"id": POPULATION},
    {"id": GDP, "name": "GDP"},
    {"id": GDP, "name": "Again"},
    {},
]


def catalog(spark, entries, run_date=RUN_DATE):
    rows = [
        {"entry_seq": n, "run_date": run_date, **entry}
        for n, entry in enumerate(entries)
    ]
    return make_df(spark, schemas.CATALOG, rows)


def read_stored_rows(path: str, *columns: str) -> list[tuple]:
    """Read the rows of a Parquet directory in file order."""
    tables = (
        pq.read_table(file, columns=list(columns) or None)
        for file in sorted(list_data_files(path))
    )
    return [tuple(row.values()) for table in tables for row in table.to_pylist()]


@pytest.mark.usefixtures("many_tasks")
def test_job_builds_sorted_mart_idempotently(spark, lake):
    bodies = {
        "gdp": GDP_RECORDS,
        "population": POPULATION_RECORDS,
        "indicator_metadata": CATALOG,
    }
    responses_df = responses(spark, [response(*body) for body in bodies.items()])
    run_indicator_job(lake, responses_df)
    mart = run_indicator_job(lake, responses_df, [RUN_DATE])
    assert_rows(
        lake.dim_country.read().drop("first_run"),
        [
            ("CNT-001", "NA", "Namibia", "NAM"),
            ("CNT-002", "ID", "Indonesia", "IDN"),
            ("CNT-003", "XD", "High income", ""),
            ("CNT-004", "ZZ", "No Iso", None),
        ],
    )
    partition_rows = read_stored_rows(
        f"{lake.fact_indicator.path}/year=2021", "country_id", "indicator_id", "value"
    )
    assert partition_rows == [
        ("CNT-001", "IND-001", 0.0),
        ("CNT-001", "IND-002", 50.0),
        ("CNT-002", "IND-001", 300.0),
        ("CNT-002", "IND-002", 1200.0),
        ("CNT-002", "IND-002", 1.0),
        ("CNT-003", "IND-001", 900.0),
        ("CNT-003", "IND-002", 9000.0),
        ("CNT-004", "IND-002", 7.0),
    ]
    assert read_stored_rows(mart.path) == [
        ("", "High income", 2021, 9000.0, 900.0, 10.0),
        ("IDN", "Indonesia", 2020, 1000.0, None, None),
        ("IDN", "Indonesia", 2021, 1200.0, 300.0, 4.0),
        ("NAM", "Namibia", 2020, None, 2.0, None),
        ("NAM", "Namibia", 2021, 50.0, 0.0, None),
    ]


def test_every_record_is_accepted_or_quarantined_unchanged(spark, lake):
    early_arriving_fact = observation("NA", POPULATION, 1999, 1.0, RUN_DATES[0])
    observations_df = observations(
        spark, [*GDP_RECORDS, *POPULATION_RECORDS, early_arriving_fact]
    )
    star.load_dimensions(lake, observations_df, catalog(spark, CATALOG, RUN_DATES[0]))
    load_result = star.load_facts(lake, observations_df)
    expected_rejections = {
        "no_value": 1,
        "bad_year": 1,
        "unknown_country": 2,
        "unknown_indicator": 1,
    }
    assert (load_result.accepted, load_result.rejected, load_result.unmatched) == (
        10,
        expected_rejections,
        3,
    )
    assert (
        load_result.quarantine.read()
        .drop("reason")
        .intersectAll(observations_df)
        .count()
        == 5
    )


def test_country_history_merges_incrementally_with_replayed_run(spark, lake):
    names = dict(zip(RUN_DATES, ["Old", "Old", "New", "Old"]))
    for run_date in [*RUN_DATES, RUN_DATES[2]]:
        record = observation("A", GDP, 2020, 1.0, run_date, names[run_date])
        revisions.merge_country_history(lake, observations(spark, [record]))
    assert_rows(
        revisions.country_history_table(lake).read().drop("country_code", "iso3_code"),
        [
            (1, "Old", RUN_DATES[0], RUN_DATES[2]),
            (2, "New", RUN_DATES[2], RUN_DATES[3]),
            (3, "Old", RUN_DATES[3], None),
        ],
    )


def test_repeated_description_refresh_skips_write(spark, lake):
    lake.dim_indicator.append(
        make_df(spark, schemas.INDICATOR.columns, [("IND-007", GDP, "Old", "")])
    )
    catalog_df = catalog(spark, CATALOG)
    assert_rows(
        revisions.refresh_descriptions(lake, catalog_df),
        [("IND-007", "updated", RUN_DATE)],
    )
    files = list_data_files(lake.dim_indicator.path)
    assert_rows(
        revisions.refresh_descriptions(lake, catalog_df),
        [("IND-007", "unchanged", RUN_DATE)],
    )
    assert_rows(lake.dim_indicator.read(), [("IND-007", GDP, "GDP", None, None, None)])
    assert list_data_files(lake.dim_indicator.path) == files
