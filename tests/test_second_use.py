"""Test reruns, late-arriving runs, failures, compaction and sliding windows on an existing lake."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql import functions as F

from stratalake import cli
from stratalake.functions.times import HOUR_MS, TrailingWindow
from stratalake.plans.indicators.figures import GDP
from stratalake.plans.indicators.job import run_indicator_job
from stratalake.plans.indicators.quarantine import read_quarantined_records
from stratalake.plans.quakes import star
from stratalake.plans.quakes.events import ARRIVAL_ORDER
from stratalake.plans.warehouse.backfill import backfill_lake
from stratalake.sources import bronze
from stratalake.streaming import quake_loads, swarms
from stratalake.streaming.replay import Replay
from tests.builders import (
    list_data_files,
    feature,
    features,
    make_df,
    iso_to_epoch_ms,
    observation,
    response,
    responses,
)
from tests.comparison import assert_rows

OLD, MIDDLE, NEW = (date(2024, 1, day) for day in (20, 25, 31))


def events(
    run_date: date, magnitudes_by_day: dict[int, list], **response_kwargs
) -> dict:
    """Build an earthquake response from magnitudes keyed by day of January 2024."""
    body = [
        feature(None, mag=magnitude, time=iso_to_epoch_ms(f"2024-01-{day:02d}"))
        for day in magnitudes_by_day
        for magnitude in magnitudes_by_day[day]
    ]
    return response("earthquake", body, run_date, **response_kwargs)


def held(lake) -> dict[int, list]:
    facts_by_day = lake.fact_earthquake.read().groupBy(F.day("dt"))
    return dict(facts_by_day.agg(F.sort_array(F.collect_list("magnitude"))).collect())


@pytest.fixture
def deliver(spark, lake, monkeypatch):
    """Provide a helper that lands a response, backfills and returns the bronze run dates read."""
    read_documents = bronze.read_documents
    run_dates_read = []

    def spy_read_documents(lake, datasets, run_dates):
        run_dates_read.extend(run_dates)
        return read_documents(lake, datasets, run_dates)

    def land_and_backfill(api_response: dict) -> list[date]:
        run_dates_read.clear()
        bronze.land_responses(lake, responses(spark, [api_response]))
        backfill_lake(lake, runs_per_step=30)
        return run_dates_read

    monkeypatch.setattr(bronze, "read_documents", spy_read_documents)
    return land_and_backfill


def test_reruns_and_late_arrivals_load_only_affected_runs(lake, deliver):
    assert deliver(events(NEW, {10: [5.0], 11: [5.1]})) == [NEW]
    assert deliver(events(NEW, {10: [6.0, 7.0]}, hour=1)) == [NEW]
    assert held(lake) == {10: [6.0, 7.0]}

    files_before = list_data_files(f"{lake.fact_earthquake.path}/dt=2024-01-10")
    assert deliver(late_response := events(OLD, {9: [1.5], 10: [1.0]})) == [OLD]
    assert deliver(late_response) == []
    assert held(lake) == {9: [1.5], 10: [6.0, 7.0]}
    assert list_data_files(f"{lake.fact_earthquake.path}/dt=2024-01-10") == files_before

    assert deliver(events(NEW, {12: [8.0]}, hour=2)) == [NEW, OLD]
    assert held(lake) == {9: [1.5], 10: [1.0], 12: [8.0]}


def test_backfill_repairs_partitions_after_crash_even_if_run_changes(
    lake, deliver, monkeypatch
):
    write_days = star.write_days

    def write_then_crash(*args):
        write_days(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(star, "write_days", write_then_crash)
        deliver(events(NEW, {10: [5.0]}))
    deliver(events(NEW, {11: [6.0]}, hour=1))
    assert held(lake) == {11: [6.0]}


def test_catalog_correction_or_release_loads_quarantined_records(spark, lake):
    def load_responses(first_id: int, *api_responses: dict) -> None:
        run_indicator_job(lake, responses(spark, api_responses, first_id))

    def assert_values(accepted: list[float], quarantined: list[float]) -> None:
        assert_rows(lake.fact_indicator.read().select("value"), zip(accepted))
        assert_rows(read_quarantined_records(lake).select("value"), zip(quarantined))

    def make_catalog_response(run_date: date, *codes: str, hour: int = 0) -> dict:
        return response(
            "indicator_metadata", [{"id": code} for code in codes], run_date, hour=hour
        )

    records = [
        observation("A", code, 2020, value)
        for value, code in enumerate([GDP, "B", "C"])
    ]
    load_responses(1, response("gdp", records, OLD), make_catalog_response(OLD, GDP))
    assert_values([0.0], [1.0, 2.0])
    load_responses(10, make_catalog_response(OLD, GDP, "B", hour=1))
    files_before = list_data_files(lake.fact_indicator.path)
    load_responses(20, make_catalog_response(NEW, "C"))
    assert_values([0.0, 1.0], [2.0])
    assert list_data_files(lake.fact_indicator.path) == files_before
    cli.main(["release", lake.root])
    assert_values([0.0, 1.0, 2.0], [])


def test_failed_publish_preserves_previous_mart(spark, lake):
    lake.publish("mart", spark.range(5))
    with pytest.raises(Exception, match="lost"):
        lake.publish(
            "mart",
            spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) AS id"),
        )
    assert lake.published_tables()["mart"].read().count() == 5
    lake.publish("mart", spark.range(2))
    assert {name: t.read().count() for name, t in lake.published_tables().items()} == {
        "mart": 2
    }


def test_streamed_pages_are_appended_and_survive_compaction(spark, lake):
    def load_batch(batch_id: int, api_response: dict) -> None:
        quake_loads.load_document_batch(
            lake, responses(spark, [api_response]), batch_id
        )

    load_batch(0, events(MIDDLE, {10: [5.0]}))
    cli.main(["compact", lake.root])
    files_before = list_data_files(lake.fact_earthquake.path)
    load_batch(1, events(MIDDLE, {10: [6.0]}, page=2))
    load_batch(2, events(OLD, {10: [1.0]}))
    assert held(lake) == {10: [5.0, 6.0]} and files_before < list_data_files(
        lake.fact_earthquake.path
    )


def test_live_mart_updates_when_window_advances(spark, lake):
    features_df = features(
        spark,
        [
            feature(day, time=iso_to_epoch_ms(day))
            for day in ("2024-01-05", "2024-02-05")
        ],
    )
    replay = Replay(lake, "features", features_df, ARRIVAL_ORDER, deliveries=1)
    for as_of, expected in (((1, 31), "2024-01-05"), ((2, 25), "2024-02-05")):
        window = TrailingWindow(datetime(2024, *as_of))
        replay.feed(partial(quake_loads.live_mart_job, window=window))
        assert_rows(
            quake_loads.get_live_quake_mart(lake).read().select("event_id"),
            [(expected,)],
        )


def test_event_from_1970_does_not_rewrite_unrelated_session_partitions(spark, lake):
    def merge_batch(batch_id: int, *times: str) -> dict[str, str]:
        rows = [("Avalon", iso_to_epoch_ms(time), 5.0) for time in times]
        batch_df = make_df(spark, "region string, time_ms long, magnitude double", rows)
        swarms.merge_session_batch(lake, batch_df, batch_id, 6 * HOUR_MS)
        return swarms.get_sessions_table(lake).version().folders

    partitions_before = merge_batch(0, "2023-11-15", "2024-01-01T02:00")
    partitions_after = merge_batch(1, "1970-01-01", "2023-12-31T20:00")
    assert {
        month for month, _ in partitions_before.items() & partitions_after.items()
    } == {"2023-11-01"}
    assert_rows(swarms.get_sessions_table(lake).read().select("events"), zip([1, 1, 2]))
