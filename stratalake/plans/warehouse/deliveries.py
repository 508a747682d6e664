"""Track lake state across out-of-order deliveries: reruns and late-arriving runs and pages."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.functions.documents import EVENT_DATASET
from stratalake.functions.numbers import json_literal
from stratalake.functions.times import TrailingWindow
from stratalake.operators.joins import broadcast_if_small, lookup_join
from stratalake.plans.indicators.figures import parse_observations
from stratalake.plans.indicators.job import run_indicator_job
from stratalake.plans.indicators.quarantine import read_quarantined_records
from stratalake.plans.indicators.star import UNMATCHED_REASONS
from stratalake.plans.quakes.job import run_quake_job
from stratalake.plans.quakes.mart import published_mart_table
from stratalake.runtime import materialize
from stratalake.sources.bronze import DOCUMENT_KEY, FETCH_ORDER
from stratalake.sources.inputs import read_input
from stratalake.sources.lake import Lake
from stratalake.sources.ledger import Ledger
from stratalake.sources.schemas import GDP_DATASET
from stratalake.sources.tables import NoRowsError

logger = logging.getLogger(__name__)


def day_summary(lake: Lake) -> DataFrame:
    """Summarize event facts by day: source run date, fact statistics and mart row count."""
    places = lake.dim_place.read().select("place_id", "place")
    daily_stats = (
        lookup_join(lake.fact_earthquake.read(), places, "place_id")
        .groupBy("dt")
        .agg(
            F.max("run_date").alias("run_date"),
            F.count("*").alias("facts"),
            F.sum("sig").alias("sig_sum"),
            F.count_distinct("place").alias("places"),
        )
    )
    mart_by_day = (
        published_mart_table(lake)
        .read()
        .groupBy(F.col("time").cast("date").alias("dt"))
    )
    mart_counts = mart_by_day.agg(F.count("*").alias("mart_rows"))
    return daily_stats.join(mart_counts, "dt", "left").fillna(0, "mart_rows")


def year_summary(lake: Lake) -> DataFrame:
    """Summarize indicators by year: source run date, fact counts and quarantined unmatched rows."""
    fact_counts = (
        lake.fact_indicator.read()
        .groupBy("year")
        .agg(
            F.count("*").alias("facts"),
            F.count_distinct("country_id").alias("countries"),
        )
    )
    rejects = read_quarantined_records(lake).filter(
        F.col("reason").isin(*UNMATCHED_REASONS)
    )
    unmatched = (
        parse_observations(rejects).groupBy("year").agg(F.count("*").alias("unmatched"))
    )
    run_by_year = {
        year: str(run) for year, run in Ledger(lake.fact_indicator).holders().items()
    }
    run = json_literal(run_by_year, "map<string, date>")[F.col("year").cast("string")]
    yearly_stats = fact_counts.join(unmatched, "year", "full").fillna(0)
    return yearly_stats.select(
        "year", run.alias("run_date"), "facts", "countries", "unmatched"
    )


def process_deliveries(
    responses: DataFrame,
    num_deliveries: int,
    job: Callable[[Lake, DataFrame], object],
    summarize: Callable[[Lake], DataFrame],
) -> DataFrame:
    """Run ``job`` on each ``delivery`` in order against a new lake, summarizing it after each.

    A delivery with nothing to publish logs a warning and does not block later deliveries.
    """
    lake = Lake.scratch(responses.sparkSession)
    summaries = []
    for delivery in range(1, num_deliveries + 1):
        try:
            job(lake, responses.filter(F.col("delivery") == delivery))
        except NoRowsError as error:
            logger.warning("Delivery %d publishes no mart: %s", delivery, error)
        summaries.append(
            materialize(summarize(lake).select(F.lit(delivery).alias("delivery"), "*"))
        )
    return reduce(DataFrame.unionByName, summaries)


def load_new_quake_responses(
    spark: SparkSession,
    data_dir: str,
    late_run: date = date(2024, 1, 31),
    as_of: datetime = datetime(2024, 2, 10, 12),
) -> DataFrame:
    """Load events incrementally: early runs, later runs, their reruns, then a late-arriving run."""
    responses = read_input(spark, data_dir, "feed_responses")
    run = F.col("run_date")
    is_event = F.col("dataset") == EVENT_DATASET
    by_page = responses.filter(is_event & (run > late_run)).groupBy(*DOCUMENT_KEY)
    first_fetches = by_page.agg(F.min(F.struct(*FETCH_ORDER)).alias("fetch"))
    first_fetches = materialize(
        first_fetches.select("fetch.response_id", F.lit(True).alias("is_first"))
    )
    delivery = (
        F.when(run < late_run, 1).when(run == late_run, 4).when(F.col("is_first"), 2)
    )
    tagged_responses = responses.join(
        broadcast_if_small(first_fetches), "response_id", "left"
    )
    tagged_responses = tagged_responses.withColumn("delivery", delivery.otherwise(3))
    job = partial(run_quake_job, window=TrailingWindow(as_of))
    return process_deliveries(tagged_responses, 4, job, day_summary)


def load_new_indicator_responses(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2024, 2, 10)
) -> DataFrame:
    """Load indicators incrementally: early runs, later runs, then late-arriving GDP pages."""
    is_late_page = (F.col("dataset") == GDP_DATASET) & (F.col("page") > 1)
    delivery = (
        F.when(F.col("run_date") >= cutoff_date, 2).when(is_late_page, 3).otherwise(1)
    )
    responses = read_input(spark, data_dir, "feed_responses").withColumn(
        "delivery", delivery
    )
    return process_deliveries(responses, 3, run_indicator_job, year_summary)
