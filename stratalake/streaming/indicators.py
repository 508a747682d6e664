"""Streaming jobs that combine GDP and population records by country and year."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.functions.numbers import nan_to_null
from stratalake.functions.text import year_of
from stratalake.plans.indicators.figures import (
    COUNTRY_YEAR_KEY,
    GDP,
    MACRO_METRICS,
    OBSERVATION_ORDER,
    POPULATION,
    gdp_per_capita,
    latest_value_aggregates,
    get_metric_records,
)
from stratalake.runtime import materialize, run_concurrently
from stratalake.sources.inputs import read_input
from stratalake.sources.lake import Lake
from stratalake.sources.merges import upsert
from stratalake.sources.schemas import OBSERVATION_DATASETS
from stratalake.sources.tables import Table
from stratalake.sources.versioned import VersionedTable
from stratalake.streaming.replay import DELIVERIES, Replay, Writers, run_available
from stratalake.streaming.state import append_batch, for_each_batch

MACRO_VALUES = {
    "country_code": "string",
    "year": "bigint",
    "gdp_usd": "double",
    "population": "double",
}
PAIR_KEY = ("run_date", *COUNTRY_YEAR_KEY)


def get_live_macro_mart(lake: Lake) -> VersionedTable:
    """Return the mart of current metrics for each country and year, partitioned by year."""
    columns = {**MACRO_VALUES, "gdp_per_capita": "double", "last_run": "date"}
    return lake.versioned("gold/dm_macroeconomics_live", columns, "year")


def macro_mart_job(lake: Lake, observations: DataFrame) -> Writers:
    """Upsert the country-years updated in each batch and quarantine values with an invalid year."""
    latest_metrics = (
        get_metric_records(observations, MACRO_METRICS)
        .groupBy(*COUNTRY_YEAR_KEY)
        .agg(
            *latest_value_aggregates(MACRO_METRICS), F.max("run_date").alias("last_run")
        )
        .select("*", gdp_per_capita())
    )
    has_value = nan_to_null(F.col("value")).isNotNull()
    invalid_year_df = observations.filter(has_value & year_of(F.col("date")).isNull())
    return {
        "macro_mart": for_each_batch(
            latest_metrics,
            lambda updates, _: upsert(
                get_live_macro_mart(lake), updates, COUNTRY_YEAR_KEY
            ),
        ),
        "bad_years": invalid_year_df.writeStream.format("parquet").option(
            "path", f"{lake.root}/quarantine/streamed_observations"
        ),
    }


def get_pairs_table(lake: Lake) -> Table:
    """Return the table of outer-joined GDP and population, one row per run, country and year."""
    columns = {
        "run_date": "date",
        **MACRO_VALUES,
        "gdp_per_capita": "double",
        "pairing": "string",
    }
    return lake.table(
        "silver/gdp_population_pairs", {**columns, "batch_id": "bigint"}, "batch_id"
    )


def get_open_runs_table(lake: Lake) -> VersionedTable:
    """Return the join state table: first-seen values for runs that may still receive records."""
    return lake.versioned(
        "progress/open_pairs", {"run_date": "date", **MACRO_VALUES}, "run_date"
    )


def _is_paired() -> Column:
    return F.col("gdp_usd").isNotNull() & F.col("population").isNotNull()


def _write_pairs(lake: Lake, rows: DataFrame) -> None:
    """Append ``rows`` with the state table's version as the batch ID, so retries are idempotent."""
    match_status = (
        F.when(_is_paired(), "both")
        .when(F.col("gdp_usd").isNotNull(), "gdp_only")
        .otherwise("population_only")
    )
    rows = rows.select("*", gdp_per_capita(), match_status.alias("pairing"))
    append_batch(
        get_pairs_table(lake), rows, get_open_runs_table(lake).version().number
    )


def pair_batch(lake: Lake, records: DataFrame, batch_id: int) -> None:
    """Write newly matched pairs and the unmatched records of runs closed by this batch.

    A run is closed once both streams have advanced to a later run. Its state is then evicted,
    so state size is bounded by how far one stream lags behind the other.
    """
    state = get_open_runs_table(lake)
    if state.has_batch(batch_id):
        return
    # State rows have a null obs_seq, so they sort before the rows of the incoming batch.
    first_values = (
        F.min_by(name, F.when(F.col(name).isNotNull(), F.struct("obs_seq"))).alias(name)
        for name in MACRO_METRICS
    )
    merged_df = materialize(
        state.read()
        .unionByName(records, allowMissingColumns=True)
        .groupBy(*PAIR_KEY)
        .agg(*first_values, F.bool_or(_is_paired()).alias("written"))
    )
    latest_runs = merged_df.agg(
        *(
            F.max(F.when(F.col(name).isNotNull(), F.col("run_date")))
            for name in MACRO_METRICS
        )
    ).first()
    is_closed = (
        F.col("run_date") < min(latest_runs) if all(latest_runs) else F.lit(False)
    )
    _write_pairs(lake, merged_df.filter(~F.col("written") & (_is_paired() | is_closed)))
    state.commit(
        merged_df.filter(~is_closed),
        replacing=state.version().folders,
        batch_id=batch_id,
    )


def close_open_runs(lake: Lake) -> None:
    """Flush unmatched records and clear the state. Call only once all open runs are complete."""
    state = get_open_runs_table(lake)
    _write_pairs(lake, state.read().filter(~_is_paired()))
    state.commit(state.read_partitions([]), replacing=state.version().folders)


def build_pairing_writers(lake: Lake, gdp: DataFrame, population: DataFrame) -> Writers:
    """Join the two streams on run, country and year. Each stream must be in arrival order."""
    gdp_df, population_df = (
        get_metric_records(stream, {name: code}).select(
            *PAIR_KEY, "obs_seq", F.col("value").alias(name)
        )
        for stream, name, code in (
            (gdp, "gdp_usd", GDP),
            (population, "population", POPULATION),
        )
    )
    records = gdp_df.unionByName(population_df, allowMissingColumns=True)
    return {"gdp_population_pairs": for_each_batch(records, partial(pair_batch, lake))}


def stream_macro_mart(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Update GDP, population and GDP per capita from a stream of records and revisions."""
    lake = Lake.scratch(spark)
    observations = read_input(spark, data_dir, "indicator_observations")
    Replay(lake, "observations", observations, OBSERVATION_ORDER, deliveries).feed(
        macro_mart_job
    )
    return get_live_macro_mart(lake).read()


def stream_pair_gdp_population(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Join each run's GDP and population streams, including unmatched records from either side."""
    lake = Lake.scratch(spark)
    observations = read_input(spark, data_dir, "indicator_observations")

    def create_replay(dataset: str) -> Replay:
        rows = observations.filter(F.col("dataset") == dataset)
        return Replay(lake, dataset, rows, OBSERVATION_ORDER, deliveries)

    gdp, population = run_concurrently(
        spark, (partial(create_replay, name) for name in OBSERVATION_DATASETS)
    )
    writers = build_pairing_writers(lake, gdp.stream(), population.stream())
    # The GDP stream stays one delivery ahead of the population stream.
    delivered = [gdp.deliver() or population.deliver()]
    while any(delivered):
        run_available(lake, writers)
        delivered = [gdp.deliver(), population.deliver()]
    close_open_runs(lake)
    return get_pairs_table(lake).read().drop("batch_id")
