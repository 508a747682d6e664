"""Reports that match free-text event regions to countries and their indicators."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratalake.functions.numbers import is_finite
from stratalake.functions.text import fold, region_of, strip
from stratalake.operators.dedupe import first_per_key, last_per_key
from stratalake.operators.fuzzy import closest_within_one_edit
from stratalake.operators.joins import lookup_join
from stratalake.plans.indicators.figures import (
    POPULATION,
    country_names,
    build_metric_panel,
    gdp_per_capita,
    parse_observations,
)
from stratalake.plans.quakes.events import (
    ARRIVAL_ORDER,
    current_events,
    add_typed_columns,
)
from stratalake.runtime import materialize, run_concurrently
from stratalake.sources.inputs import read_input


def _normalize_name(name: Column) -> Column:
    return F.regexp_replace(strip(fold(name)), r" region\z", "").alias("text")


def map_regions_to_countries(features: DataFrame, observations: DataFrame) -> DataFrame:
    """Fuzzy-match each region to a country by normalized name, within an edit distance of one."""
    regions = (
        features.select(region_of(F.col("properties.place")).alias("region"))
        .filter(F.col("region") != "")
        .distinct()
        .select("region", _normalize_name(F.col("region")))
    )
    countries = country_names(observations).select(
        _normalize_name(F.substring_index("country_name", ",", 1)),
        F.struct("country_code", "country_name").alias("entry"),
    )
    regions, countries = run_concurrently(
        features.sparkSession,
        [partial(materialize, regions), partial(materialize, countries)],
    )
    matches = closest_within_one_edit(regions, countries)
    return lookup_join(regions, matches, "text").select("region", "entry.*", "edits")


def quake_exposure(
    features: DataFrame, observations: DataFrame, min_magnitude: float = 5
) -> DataFrame:
    """Compute strong events per million residents using each country's latest valid population."""
    with_population = build_metric_panel(observations).filter(F.col("population") > 0)
    strong_event_counts = (
        current_events(features, "region", "magnitude")
        .filter((F.col("magnitude") >= min_magnitude) & F.col("region").isNotNull())
        .groupBy(F.col("region").alias("country_name"))
        .count()
    )
    latest_metrics = last_per_key(with_population, ["country_code"], ["year"]).join(
        country_names(observations), "country_code", "left"
    )
    event_count = F.coalesce("count", F.lit(0))
    return lookup_join(latest_metrics, strong_event_counts, "country_name").select(
        "country_code",
        "country_name",
        "year",
        "population",
        gdp_per_capita(),
        event_count.alias("strong_events"),
        (1_000_000 * event_count / F.col("population")).alias("events_per_million"),
    )


def join_population_as_of(features: DataFrame, observations: DataFrame) -> DataFrame:
    """Join each event to its region's latest known population as of the event's first run.

    The as-of join first builds non-overlapping validity intervals per country name, from each run
    to the next, so an event matches at most one row.
    """
    reports = add_typed_columns(features).filter(F.col("event_id").isNotNull())
    events = first_per_key(
        reports.select("event_id", "region", *ARRIVAL_ORDER),
        ["event_id"],
        ARRIVAL_ORDER,
    ).select("event_id", F.col("run_date").alias("first_run"), "region")

    population_record = F.struct("year", "run_date", "obs_seq", "country_code", "value")
    run_window = Window.partitionBy("region").orderBy("known_from")
    population_history = (
        parse_observations(observations)
        .filter((F.col("indicator_code") == POPULATION) & is_finite(F.col("value")))
        .dropna(subset=["country_name", "year"])
        .groupBy(
            F.col("country_name").alias("region"), F.col("run_date").alias("known_from")
        )
        .agg(F.max(population_record).alias("figure"))
        .withColumn("figure", F.max("figure").over(run_window))
        .withColumn("known_until", F.lead("known_from").over(run_window))
    )
    first_run = F.col("first_run")
    valid_to = F.col("known_until")
    is_effective = (F.col("known_from") <= first_run) & (
        valid_to.isNull() | (first_run < valid_to)
    )
    return lookup_join(events, population_history, "region", where=is_effective).select(
        *events.columns,
        "figure.country_code",
        F.col("figure.year").alias("population_year"),
        F.col("figure.value").alias("population"),
    )


def _read_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    table_names = ("quake_features", "indicator_observations")
    return [read_input(spark, data_dir, name) for name in table_names]


def match_regions_to_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match event regions to countries, tolerating case differences and minor misspellings."""
    return map_regions_to_countries(*_read_sources(spark, data_dir))


def country_quake_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report strong events per million residents and GDP per capita for each country."""
    return quake_exposure(*_read_sources(spark, data_dir))


def events_with_known_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with its country's point-in-time population, avoiding look-ahead bias."""
    return join_population_as_of(*_read_sources(spark, data_dir))
