"""Test that streaming results are independent of micro-batch boundaries and batch replays."""

from __future__ import annotations

import threading
from contextlib import suppress
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from stratalake.cli import discover_queries
from stratalake.streaming import expected_sql, indicators, replay
from tests.awkward import EdgeCaseGenerator, write_tables
from tests.builders import make_df
from tests.comparison import assert_rows, assert_same_table, run_sql
from tests.concurrency import submit_selected_cases

STREAMING_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name.startswith("stream_")
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), EdgeCaseGenerator(seed=2).tables()
    )


@pytest.fixture(scope="class")
def crashed_runs(request, spark, data_dir):
    """Run each selected stream, crashing batch 1 once after its writes but before its commit.

    Yields futures that resolve to each stream's batch IDs and result.
    """
    for_each_batch = DataStreamWriter.foreachBatch
    run_available = replay.run_available
    thread_state = threading.local()

    def foreach_batch_with_crash(writer, sink):
        batch_ids = thread_state.batches

        def write_then_crash(batch_df, batch_id):
            sink(batch_df, batch_id)
            batch_ids.append(batch_id)
            if batch_ids == [0, 1]:
                raise OSError("the process is gone")

        return for_each_batch(writer, write_then_crash)

    def run_with_restart(lake, writers):
        with suppress(StreamingQueryException):
            return run_available(lake, writers)
        run_available(lake, writers)

    def run_query(name: str):
        thread_state.batches = []
        return (
            thread_state.batches,
            STREAMING_QUERIES[name](spark, data_dir, deliveries=4).toArrow(),
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)
        for module in (replay, indicators):
            patch.setattr(module, "run_available", run_with_restart)
        yield from submit_selected_cases(request, run_query, "name")


class TestCrashBeforeCommit:
    @pytest.mark.parametrize("name", STREAMING_QUERIES)
    def test_batch_replay_does_not_lose_or_duplicate_rows(
        self, name, crashed_runs, data_dir
    ):
        batch_ids, result = crashed_runs[(name,)].result()
        assert batch_ids[:5] == [0, 1, 1, 2, 3]
        assert_same_table(
            result, run_sql(getattr(expected_sql, name.upper()), data_dir)
        )


def test_replay_delivers_all_rows_in_ordered_batches(spark, lake):
    input_df = make_df(spark, "run int, seq long", [(n % 3, -n) for n in range(90)])
    source = replay.Replay(lake, "rows", input_df, ["run", "seq"], deliveries=4)
    batches = []

    def build_writers(_, stream_df):
        return {
            "rows": stream_df.writeStream.foreachBatch(
                lambda batch_df, _: batches.append(sorted(batch_df.collect()))
            )
        }

    source.feed(build_writers)
    assert len(batches) == 4 and sum(batches, []) == sorted(input_df.collect())


def test_emits_matches_immediately_and_unmatched_rows_after_both_streams_advance(
    spark, lake
):
    first_run = date(2024, 1, 1)
    second_run = date(2024, 2, 1)
    schema = {"obs_seq": "bigint", "run_date": "date", **indicators.MACRO_VALUES}

    def process_batch(batch_id: int, *records: tuple):
        indicators.pair_batch(lake, make_df(spark, schema, records), batch_id)
        return (
            indicators.get_pairs_table(lake)
            .read()
            .select("run_date", "country_code", "pairing")
        )

    population_rows = [
        (1, first_run, "A", 2020, None, 2.0),
        (2, first_run, "B", 2020, None, 2.0),
    ]
    assert_rows(
        process_batch(0, *population_rows, (3, second_run, "A", 2020, None, 2.0)), []
    )
    matched_rows = [(first_run, "A", "both")]
    assert_rows(process_batch(1, (4, first_run, "A", 2020, 8.0, None)), matched_rows)
    gdp_rows = [
        (5, first_run, "A", 2020, 9.0, None),
        (6, second_run, "C", 2020, 8.0, None),
    ]
    assert_rows(
        process_batch(2, *gdp_rows),
        [*matched_rows, (first_run, "B", "population_only")],
    )
    assert list(indicators.get_open_runs_table(lake).version().folders) == [
        str(second_run)
    ]
