"""Flattened, typed views of indicator records, shared by all indicator jobs.

A *figure* is the latest finite value received for a country, indicator and year. A *series* is all
the figures for one country and indicator. Years have four digits, so it always fits in one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratalake.functions.numbers import is_finite, safe_ratio
from stratalake.functions.text import year_of

# Source indicator codes for GDP in USD and population, and their output column names.
GDP = "NY.GDP.MKTP.CD"
POPULATION = "SP.POP.TOTL"
MACRO_METRICS = {"gdp_usd": GDP, "population": POPULATION}

OBSERVATION_ORDER = ("run_date", "obs_seq")
CATALOG_ORDER = ("run_date", "entry_seq")
SERIES_KEY = ("country_code", "indicator_code")
COUNTRY_YEAR_KEY = ("country_code", "year")


def parse_observations(observations: DataFrame) -> DataFrame:
    """Add flattened code, name and ``period`` columns, and parse the period into ``year``."""
    return observations.withColumns(
        {
            "indicator_code": F.col("indicator.id"),
            "country_code": F.col("country.id"),
            "country_name": F.col("country.value"),
            "iso3_code": F.col("countryiso3code"),
            "period": F.col("date"),
            "year": year_of(F.col("date")),
        }
    )


def parse_catalog(catalog: DataFrame) -> DataFrame:
    """Rename the catalog columns to match the indicator dimension."""
    return catalog.withColumnsRenamed(
        {
            "id": "indicator_code",
            "name": "indicator_name",
            "source_note": "description",
            "source_organization": "source_org",
        }
    )


def get_valid_records(observations: DataFrame) -> DataFrame:
    """Return the parsed records that have a country, an indicator, a year and a finite value."""
    return parse_observations(observations).filter(
        F.col("country_code").isNotNull()
        & F.col("indicator_code").isNotNull()
        & F.col("year").isNotNull()
        & is_finite(F.col("value"))
    )


def get_metric_records(
    observations: DataFrame, metrics: Mapping[str, str]
) -> DataFrame:
    """Return the valid records for the indicators in ``metrics`` (column name to code)."""
    return get_valid_records(observations).filter(
        F.col("indicator_code").isin(list(metrics.values()))
    )


def figures(observations: DataFrame) -> DataFrame:
    """Return the latest valid ``value`` for each country, indicator and year."""
    latest_value = F.max_by("value", F.struct(*OBSERVATION_ORDER)).alias("value")
    return (
        get_valid_records(observations).groupBy(*SERIES_KEY, "year").agg(latest_value)
    )


def build_sparse_panel(observations: DataFrame) -> DataFrame:
    """Return one row per country and year, with a ``figures`` map of indicator code to value."""
    values_by_code = F.map_from_entries(
        F.collect_list(F.struct("indicator_code", "value"))
    )
    return (
        figures(observations)
        .groupBy(*COUNTRY_YEAR_KEY)
        .agg(values_by_code.alias("figures"))
    )


def latest_value_aggregates(metrics: Mapping[str, str]) -> list[Column]:
    """Build aggregate expressions that select each metric's latest value from valid records."""
    arrival_order = F.struct(*OBSERVATION_ORDER)
    return [
        F.max_by("value", F.when(F.col("indicator_code") == code, arrival_order)).alias(
            name
        )
        for name, code in metrics.items()
    ]


def build_metric_panel(
    observations: DataFrame, metrics: Mapping[str, str] = MACRO_METRICS
) -> DataFrame:
    """Pivot the latest metric values to one row per country and year, using a single shuffle."""
    return (
        get_metric_records(observations, metrics)
        .groupBy(*COUNTRY_YEAR_KEY)
        .agg(*latest_value_aggregates(metrics))
    )


def get_valid_country_years(observations: DataFrame) -> DataFrame:
    """Return the country-year rows with positive GDP and population."""
    panel = build_metric_panel(observations)
    return panel.filter((F.col("gdp_usd") > 0) & (F.col("population") > 0))


def gdp_per_capita() -> Column:
    """Return GDP divided by population, or null if the result is not finite."""
    return safe_ratio("gdp_usd", "population").alias("gdp_per_capita")


def country_names(observations: DataFrame) -> DataFrame:
    """Return the first non-null name received for each country code."""
    named_records = parse_observations(observations).dropna(
        subset=["country_code", "country_name"]
    )
    first_name = F.min_by("country_name", F.struct(*OBSERVATION_ORDER)).alias(
        "country_name"
    )
    return named_records.groupBy("country_code").agg(first_name)
