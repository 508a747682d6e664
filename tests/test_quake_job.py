"""Test the earthquake job on two small snapshots with hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from stratalake import cli
from stratalake.functions.times import TrailingWindow
from stratalake.plans.quakes import mart, places, reconciliation, revisions, star
from stratalake.plans.quakes.cleansing import Cleansing
from stratalake.plans.quakes.job import run_quake_job
from stratalake.plans.warehouse.registration import register_lake
from stratalake.sources import bronze, schemas
from tests.builders import (
    RUN_DATE,
    list_data_files,
    make_response_body,
    feature,
    features,
    make_df,
    iso_to_epoch_ms,
    response,
    responses,
)
from tests.comparison import assert_rows, to_sorted_tuples

PREVIOUS_RUN_DATE = date(2024, 1, 30)
WINDOW = TrailingWindow(datetime(2024, 1, 31, 12))
TONGA = "10 km S of Town, Tonga"
RIDGE = "Mid-Atlantic Ridge"
CHILE = "Bay, North Coast,\t\x1cChile "


def make_quake(
    mag, place, time, alert=None, at=(1.0, 2.0, 3.0), type="earthquake"
) -> dict:
    return feature(
        None,
        at,
        mag=mag,
        place=place,
        time=time and iso_to_epoch_ms(time),
        alert=alert,
        type=type,
    )


SNAPSHOTS = {
    PREVIOUS_RUN_DATE: [
        make_quake(5.1, TONGA, "2024-01-01T11:59:59.999"),
        make_quake(6, RIDGE, "2024-01-01T12:00", "green", at=(-30.5, 1.5)),
        make_quake(5.5, None, "2024-01-15", at=None, type="volcanic eruption"),
        make_quake(5.2, TONGA, "2024-01-20", "green"),
        make_quake(5.3, CHILE, "2024-01-20T01:00"),
    ],
    RUN_DATE: [
        make_quake(5.4, TONGA, "2024-01-20", "yellow"),
        make_quake(7.0, "Adak, Alaska", "2024-01-31T12:00", "red", at="bad", type=None),
        make_quake(5.0, "Adak, Alaska", "2024-01-31T12:00:00.001", "unknown"),
        make_quake(5.6, "Nowhere,", None, at=()),
    ],
}


@pytest.fixture
def sent(spark):
    return responses(
        spark,
        [
            response("earthquake", body, run_date)
            for run_date, body in SNAPSHOTS.items()
        ],
    )


@pytest.mark.parametrize(
    "loads",
    [[[PREVIOUS_RUN_DATE], [RUN_DATE]], [None, None]],
    ids=["run by run", "twice"],
)
def test_builds_star_schema_and_mart_from_responses(lake, sent, loads):
    for run_dates in loads:
        mart_table = run_quake_job(lake, sent, WINDOW, run_dates)
    assert_rows(
        lake.dim_place.read(),
        [
            ("PLC-0001", TONGA, "Tonga", PREVIOUS_RUN_DATE),
            ("PLC-0002", RIDGE, RIDGE, PREVIOUS_RUN_DATE),
            ("PLC-0003", CHILE, "Chile", PREVIOUS_RUN_DATE),
            ("PLC-0004", "Adak, Alaska", "Alaska", RUN_DATE),
            ("PLC-0005", "Nowhere,", "", RUN_DATE),
        ],
    )
    assert_rows(
        lake.dim_alert.read().drop("first_run"),
        [
            ("ALT-01", "unknown"),
            ("ALT-02", "green"),
            ("ALT-03", "yellow"),
            ("ALT-04", "red"),
        ],
    )
    assert_rows(
        lake.fact_earthquake.read().select(
            "dt", "magnitude", "place_id", "alert_id", "type_id"
        ),
        [
            (date(2024, 1, 1), 5.1, "PLC-0001", "ALT-01", "TYP-01"),
            (date(2024, 1, 1), 6.0, "PLC-0002", "ALT-02", "TYP-01"),
            (date(2024, 1, 15), 5.5, None, "ALT-01", "TYP-02"),
            (date(2024, 1, 20), 5.4, "PLC-0001", "ALT-03", "TYP-01"),
            (date(2024, 1, 31), 7.0, "PLC-0004", "ALT-04", None),
            (date(2024, 1, 31), 5.0, "PLC-0004", "ALT-01", "TYP-01"),
        ],
    )
    assert_rows(
        mart_table.read().drop("updated", "tsunami", "sig"),
        [
            (
                6.0,
                datetime(2024, 1, 1, 12),
                -30.5,
                1.5,
                None,
                RIDGE,
                "green",
                "earthquake",
            ),
            (
                5.5,
                datetime(2024, 1, 15),
                None,
                None,
                None,
                None,
                "unknown",
                "volcanic eruption",
            ),
            (5.4, datetime(2024, 1, 20), 1.0, 2.0, 3.0, TONGA, "yellow", "earthquake"),
            (
                7.0,
                datetime(2024, 1, 31, 12),
                None,
                None,
                None,
                "Adak, Alaska",
                "red",
                None,
            ),
        ],
    )


def test_applies_optional_cleansing_filters(lake, sent):
    mart_table = run_quake_job(
        lake, sent, WINDOW, min_magnitude=5.4, event_types=["earthquake"]
    )
    assert_rows(mart_table.read().select("magnitude"), [(6.0,), (5.4,)])


def test_reconciliation_detects_partition_overwritten_by_older_run(spark, lake, sent):
    cleansing = Cleansing(min_magnitude=5.25)
    run_quake_job(lake, sent, WINDOW, None, *cleansing)
    star.load_facts(lake, features(spark, SNAPSHOTS[PREVIOUS_RUN_DATE][4:]))
    mismatches_df = reconciliation.reconcile_lake(lake, WINDOW, cleansing).filter(
        "NOT in_balance"
    )
    assert_rows(
        mismatches_df, [(date(2024, 1, 20), RUN_DATE, 1, 1, 1, 1, 1, 1, 0, 0, False)]
    )
    run_quake_job(lake, None, WINDOW, [RUN_DATE], *cleansing)
    assert (
        reconciliation.reconcile_lake(lake, WINDOW, cleansing)
        .filter("NOT in_balance")
        .isEmpty()
    )


def test_cli_loads_snapshot_files_and_runs_sql(spark, lake, tmp_path, capsys):
    for run_date, snapshot in SNAPSHOTS.items():
        (tmp_path / f"events_{run_date}.json").write_text(
            make_response_body("earthquake", snapshot, indent=1)
        )
    source_args = ["--snapshots", "earthquake", f"{tmp_path}/*.json"]
    cli.main(["quakes", lake.root, *source_args, "--as-of", "2024-01-31T13:00+01:00"])
    assert "Published 4 rows" in capsys.readouterr().out
    cli.main(["compact", lake.root, "--day", "2024-01-20"])
    cli.main(
        [
            "reconcile",
            lake.root,
            "--as-of",
            "2024-01-31T12:00",
            "--output",
            f"{tmp_path}/off",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/off").isEmpty()
    statement = "SELECT (SELECT count(*) FROM fact_earthquake), max(magnitude) FROM dm_earthquake"
    cli.main(
        [
            "sql",
            lake.root,
            statement,
            "--database",
            "default",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), [(6, 7.0)])


def test_reports_run_on_extracted_lake_tables(spark, lake, sent, tmp_path):
    bronze.land_responses(lake, sent)
    cli.main(["quakes", lake.root, "--as-of", "2024-01-31"])
    cli.main(["extract", lake.root, f"{tmp_path}/inputs"])
    extracted_df = spark.read.parquet(f"{tmp_path}/inputs/quake_features.parquet")
    magnitudes = [
        row.properties.mag for row in extracted_df.orderBy("feature_seq").collect()
    ]
    assert magnitudes == [5.1, 6.0, 5.5, 5.2, 5.3, 5.4, 7.0, 5.0, 5.6]
    cli.main(
        [
            "query",
            "regional_summary",
            f"{tmp_path}/inputs",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    summary_df = spark.read.parquet(f"{tmp_path}/out").select("country", "events")
    assert_rows(summary_df, [("Tonga", 2), (RIDGE, 1), ("Alaska", 2), (None, 1)])


def test_backfill_from_bronze_loads_only_new_runs(lake, sent):
    bronze.land_responses(lake, sent, run_dates=[PREVIOUS_RUN_DATE])
    cli.main(["backfill", lake.root])
    files_before = list_data_files(f"{lake.fact_earthquake.path}/dt=2024-01-01")
    bronze.land_responses(lake, sent)
    cli.main(["backfill", lake.root, "--runs-per-step", "1"])
    magnitudes_df = lake.fact_earthquake.read().select("magnitude")
    assert_rows(magnitudes_df, zip([5.1, 6.0, 5.5, 5.4, 7.0, 5.0]))
    assert list_data_files(f"{lake.fact_earthquake.path}/dt=2024-01-01") == files_before


def test_sql_reads_current_daily_mart_version(spark, lake):
    star.load_facts(lake, features(spark, SNAPSHOTS[PREVIOUS_RUN_DATE]))
    later_window = TrailingWindow(datetime(2024, 2, 18))
    mart.publish_daily_mart(lake, WINDOW)
    mart.slide_daily_mart(lake, WINDOW, later_window)
    register_lake(lake, "sliding")
    result_df = spark.sql("SELECT magnitude FROM sliding.dm_earthquake_daily")
    assert_rows(result_df, [(5.2,), (5.3,)])
    assert_rows(
        spark.read.parquet(*result_df.inputFiles()).select("magnitude"),
        [(5.2,), (5.3,)],
    )
    assert spark.catalog.getTable("sliding.dm_earthquake_daily").tableType == "EXTERNAL"


def test_mart_requires_facts_on_window_dates_but_allows_empty_result(spark, lake):
    star.load_facts(lake, features(spark, [make_quake(5.0, TONGA, "2023-12-31T23:59")]))
    with pytest.raises(ValueError, match="no event facts from 2024-01-01"):
        mart.publish_mart(lake, WINDOW)
    star.load_facts(lake, features(spark, SNAPSHOTS[PREVIOUS_RUN_DATE][:1]))
    assert mart.publish_mart(lake, WINDOW).read().isEmpty()


@pytest.mark.parametrize("new_day", [8, 4, 20])
def test_sliding_mart_matches_full_rebuild_and_reuses_interior_partitions(
    spark, lake, new_day
):
    times = [
        f"2024-01-{day:02d}T{hour}:00" for day in range(1, 10) for hour in ("06", "18")
    ]
    star.load_facts(
        lake, features(spark, [make_quake(5.0, TONGA, time) for time in times])
    )
    old_window, new_window = (
        TrailingWindow(datetime(2024, 1, day, 12), days=5) for day in (6, new_day)
    )
    table = mart.daily_mart_table(lake)
    mart.publish_daily_mart(lake, old_window)
    partitions_before = table.version().folders
    mart.slide_daily_mart(lake, old_window, new_window)
    incremental_rows = to_sorted_tuples(table.read())
    reused_partitions = dict(
        partitions_before.items() & table.version().folders.items()
    )
    assert set(reused_partitions) == {
        str(day) for day in old_window.dates[1:-1] if day in new_window.dates[1:-1]
    }
    mart.publish_daily_mart(lake, new_window)
    assert_rows(table.read(), incremental_rows)


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 0)])
def test_revised_event_moves_to_new_date_partition(spark, lake, order):
    original = feature(
        "a",
        run_date=PREVIOUS_RUN_DATE,
        mag=5.0,
        time=iso_to_epoch_ms("2024-01-20T23:59"),
        updated=1,
    )
    revised = feature("a", time=iso_to_epoch_ms("2024-01-21T00:01"), updated=2)
    batches = [
        [original, feature("untimed", run_date=PREVIOUS_RUN_DATE)],
        [revised, feature(None, mag=1.0)],
    ]
    for batch_index in order:
        revisions.merge_events(lake, features(spark, batches[batch_index]))
    current_df = revisions.current_events_table(lake).read()
    assert_rows(
        current_df.select("event_id", "dt", "magnitude", "first_run", "last_run"),
        [
            ("a", date(2024, 1, 21), None, PREVIOUS_RUN_DATE, RUN_DATE),
            ("untimed", None, None, PREVIOUS_RUN_DATE, PREVIOUS_RUN_DATE),
        ],
    )
    assert (
        spark.read.parquet(f"{lake.root}/quarantine/features_without_id").count() == 1
    )


def test_merged_facts_keep_null_and_unknown_ids(spark, lake):
    places_df = make_df(
        spark, schemas.PLACE.columns, [("PLC-10000", " A  b"), ("PLC-9999", "a\tB")]
    )
    place_ids = ["PLC-10000", "PLC-10000", "PLC-9999", "PLC-0404", None]
    facts_df = make_df(
        spark,
        schemas.QUAKE_FACTS_SCHEMA,
        [{"dt": RUN_DATE, "place_id": id_} for id_ in place_ids],
    )
    _, merged_table = places.merge_spellings(lake, places_df, facts_df)
    assert_rows(
        merged_table.read().select("place_id"), zip(["PLC-9999"] * 3 + place_ids[3:])
    )
