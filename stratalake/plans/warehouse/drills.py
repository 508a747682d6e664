"""Recovery drills: inject a failure mid-job, then restart using only the state in the lake.

The drills use real data and storage to show that a restarted job produces the same result as an
uninterrupted one, and what readers see in the meantime.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import datetime
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.functions.times import TrailingWindow
from stratalake.operators.runs import distinct_values, of_runs
from stratalake.plans.indicators import star as indicator_star
from stratalake.plans.indicators.figures import CATALOG_ORDER, OBSERVATION_ORDER
from stratalake.plans.quakes import mart
from stratalake.plans.quakes.events import ARRIVAL_ORDER
from stratalake.plans.warehouse.backfill import (
    RunDates,
    Stages,
    build_indicator_stages,
    progress_table,
    build_quake_stages,
    run_backfill,
)
from stratalake.plans.warehouse.registration import create_database, register_marts
from stratalake.runtime import materialize
from stratalake.sources.inputs import read_input
from stratalake.sources.lake import INDICATOR_DIMENSIONS, QUAKE_DIMENSIONS, Lake
from stratalake.sources.tables import NoRowsError, Table, require_rows

logger = logging.getLogger(__name__)

INJECTED_FAILURE_MESSAGE = "The drill broke this write off"


class SimulatedCrash(BaseException):
    """Simulates process termination. Unlike an ordinary exception, it is not retried."""


def simulate_crash_and_resume(
    progress: Table,
    stages: Stages,
    run_dates: RunDates,
    before_stop: Callable[[RunDates], object] | None = None,
) -> None:
    """Run a backfill, crash at the middle run's facts stage, then resume."""
    midpoint = len(run_dates) // 2
    first_batch = run_dates[:midpoint]
    crash_batch = run_dates[midpoint : midpoint + 1]

    def load_facts_or_crash(runs: RunDates) -> None:
        if runs != crash_batch:
            stages["facts"](runs)
            return
        if before_stop:
            before_stop(runs)
        raise SimulatedCrash

    with suppress(SimulatedCrash):
        run_backfill(
            progress,
            {**stages, "facts": load_facts_or_crash},
            [first_batch, crash_batch],
        )
    run_backfill(progress, stages, [run_dates])


def resume_quake_load_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all event runs and return the facts.

    The backfill crashes between one run's dimension and fact loads, then resumes.
    """
    lake = Lake.scratch(spark).restore(data_dir, *QUAKE_DIMENSIONS, "fact_earthquake")
    features = read_input(spark, data_dir, "quake_features")
    simulate_crash_and_resume(
        progress_table(lake, "quakes"),
        build_quake_stages(lake, partial(of_runs, features), ARRIVAL_ORDER),
        distinct_values(features, "run_date"),
    )
    facts = lake.fact_earthquake.read()
    return facts.select("dt", "time", "magnitude", "place_id", "alert_id", "type_id")


def resume_indicator_load_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all indicator runs and return the facts.

    The backfill crashes after writing half of one run's year partitions, then resumes.
    """
    lake = Lake.scratch(spark).restore(
        data_dir, *INDICATOR_DIMENSIONS, "fact_indicator"
    )
    observations = read_input(spark, data_dir, "indicator_observations")
    catalog = read_input(spark, data_dir, "indicator_catalog")

    def simulate_partial_write(runs: RunDates) -> None:
        records = indicator_star.validate_and_quarantine(
            lake, of_runs(observations, runs)
        ).records
        years = distinct_values(records, "year")
        indicator_star.write_years(lake, records.filter(F.col("year").isin(years[::2])))

    readers = partial(of_runs, observations), partial(of_runs, catalog)
    simulate_crash_and_resume(
        progress_table(lake, "indicators"),
        build_indicator_stages(lake, *readers, OBSERVATION_ORDER, CATALOG_ORDER),
        distinct_values(
            observations.unionByName(catalog, allowMissingColumns=True), "run_date"
        ),
        before_stop=simulate_partial_write,
    )
    return lake.fact_indicator.read().drop("fact_seq")


def _inject_write_failure(df: DataFrame) -> DataFrame:
    """Sort events by time within partitions and make the write fail on the latest one."""
    time_str = F.col("time").cast("string")
    check_passed = F.assert_true(
        time_str != F.lit(df.agg(F.max(time_str)).first()[0]), INJECTED_FAILURE_MESSAGE
    ).isNull()
    return df.sortWithinPartitions("time").withColumn(
        "time", F.when(check_passed, F.col("time"))
    )


def serve_mart_through_failed_publish(
    spark: SparkSession,
    data_dir: str,
    as_of_times: Sequence[datetime] = tuple(
        datetime(2023, 8, day, 12) for day in (1, 8, 8, 15)
    ),
    failing_attempt: int = 2,
) -> DataFrame:
    """Republish the event mart with one injected failure; return what SQL reads per attempt."""
    lake = Lake.scratch(spark).restore(data_dir, *QUAKE_DIMENSIONS)
    facts = read_input(spark, data_dir, "stored_quake_facts")
    lake.fact_earthquake.fill(facts.withColumn("dt", F.col("time").cast("date")))
    database = f"lake_{uuid.uuid4().hex}"
    create_database(lake, database)
    table_name = f"{database}.{mart.MART_NAME}"
    snapshots = []
    for attempt, as_of in enumerate(as_of_times, 1):
        try:
            mart_df = mart.build_mart(lake, TrailingWindow(as_of))
            if attempt == failing_attempt:
                mart_df = _inject_write_failure(
                    require_rows(mart_df, INJECTED_FAILURE_MESSAGE)
                )
            lake.publish(mart.MART_NAME, mart_df)
            register_marts(lake, database)
        except (NoRowsError, PySparkException, Py4JJavaError) as error:
            if not isinstance(
                error, NoRowsError
            ) and INJECTED_FAILURE_MESSAGE not in str(error):
                raise
            logger.warning("Attempt %d to publish failed: %s", attempt, error)
        is_registered = spark.catalog.tableExists(table_name)
        served_df = (
            spark.table(table_name)
            if is_registered
            else mart.published_mart_table(lake).read()
        )
        snapshots.append(
            materialize(served_df.select(F.lit(attempt).alias("attempt"), "*"))
        )
    return reduce(DataFrame.unionByName, snapshots)
