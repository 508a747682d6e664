"""Change tracking across runs: revised values, renamed countries and updated descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratalake.functions.numbers import safe_ratio
from stratalake.operators.dedupe import first_per_key
from stratalake.operators.runs import distinct_values, split_into_loads
from stratalake.plans.indicators.figures import (
    COUNTRY_YEAR_KEY,
    MACRO_METRICS,
    SERIES_KEY,
    gdp_per_capita,
    get_metric_records,
    parse_catalog,
    parse_observations,
    get_valid_records,
)
from stratalake.runtime import materialize
from stratalake.sources.inputs import read_input
from stratalake.sources.lake import Lake
from stratalake.sources.merges import merge_history
from stratalake.sources.schemas import GDP_DATASET
from stratalake.sources.versioned import VersionedTable

COUNTRY_ATTRIBUTES = ("country_name", "iso3_code")
COUNTRY_HISTORY = {
    "country_code": "string",
    "version": "int",
    "country_name": "string",
    "iso3_code": "string",
    "valid_from": "date",
    "valid_to": "date",
}
INDICATOR_TEXTS = ("indicator_name", "description", "source_org")


def build_panel_by_vintage(observations: DataFrame) -> DataFrame:
    """Return GDP, population and GDP per capita by country and year, as of each run.

    Each country-year snapshot is computed once per run that updated it, then forward-filled
    across vintages until the next update.
    """
    metric_aggregates = (
        F.max_by(
            "value", F.when(F.col("indicator_code") == code, F.col("obs_seq"))
        ).alias(name)
        for name, code in MACRO_METRICS.items()
    )
    run_window = Window.partitionBy(*COUNTRY_YEAR_KEY).orderBy("run_date")
    snapshots = (
        get_metric_records(observations, MACRO_METRICS)
        .groupBy(*COUNTRY_YEAR_KEY, "run_date")
        .agg(*metric_aggregates)
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(run_window)
                for name in MACRO_METRICS
            }
        )
        .withColumn("next_run", F.lead("run_date").over(run_window))
    )
    runs = F.lit(distinct_values(observations, "run_date")).cast("array<date>")
    vintages = F.filter(
        runs,
        lambda run: (run >= F.col("run_date"))
        & ~(run >= F.col("next_run")).eqNullSafe(True),
    )
    return snapshots.select(
        F.explode(vintages).alias("vintage"),
        *COUNTRY_YEAR_KEY,
        *MACRO_METRICS,
        gdp_per_capita(),
    )


def detect_value_revisions(observations: DataFrame) -> DataFrame:
    """Return a row for each value that changed since the previous run that reported it."""
    key_columns = [*SERIES_KEY, "year"]
    run_window = Window.partitionBy(*key_columns).orderBy("run_date")
    old_value = F.col("old_value")
    new_value = F.col("new_value")
    return (
        get_valid_records(observations)
        .groupBy(*key_columns, "run_date")
        .agg(F.max_by("value", "obs_seq").alias("new_value"))
        .select(
            *key_columns,
            "run_date",
            F.lag("run_date").over(run_window).alias("previous_run"),
            F.lag(new_value).over(run_window).alias("old_value"),
            new_value,
        )
        .filter(old_value != new_value)
        .withColumn(
            "relative_change", safe_ratio(new_value - old_value, F.abs(old_value))
        )
    )


def country_history_table(lake: Lake) -> VersionedTable:
    """Return the SCD Type 2 country dimension, which tracks changes ``dim_country`` ignores."""
    return lake.versioned("silver/country_history", COUNTRY_HISTORY, "valid_to")


def merge_country_history(lake: Lake, observations: DataFrame) -> None:
    """Merge each country's first GDP record from every newer run into the country history."""
    key_columns = ["country_code", "run_date"]
    gdp_records = parse_observations(observations).filter(
        (F.col("dataset") == GDP_DATASET) & F.col("country_code").isNotNull()
    )
    snapshots = first_per_key(
        gdp_records.select(*key_columns, *COUNTRY_ATTRIBUTES, "obs_seq"),
        key_columns,
        ["obs_seq"],
    )
    merge_history(
        country_history_table(lake), snapshots, "country_code", COUNTRY_ATTRIBUTES
    )


def refresh_descriptions(lake: Lake, catalog: DataFrame) -> DataFrame:
    """Update the text attributes of ``dim_indicator`` from the latest catalog entries (SCD Type 1).

    IDs are preserved, no members are inserted, and the write is skipped if nothing changed. Returns
    the ``action`` taken for each ID and the last run whose catalog listed it.
    """
    entries = parse_catalog(catalog).select(
        "indicator_code",
        "entry_seq",
        (-F.unix_date("run_date")).alias("age"),
        F.col("run_date").alias("listed_on"),
        F.struct(*INDICATOR_TEXTS).alias("listed"),
    )
    latest_entries = first_per_key(entries, ["indicator_code"], ["age", "entry_seq"])
    stored_attrs = F.struct(*INDICATOR_TEXTS)
    catalog_attrs = F.col("listed")
    action = (
        F.when(catalog_attrs.isNull(), "not_listed")
        .when(catalog_attrs == stored_attrs, "unchanged")
        .otherwise("updated")
    )
    updated_attrs = {
        name: F.coalesce(catalog_attrs, stored_attrs)[name] for name in INDICATOR_TEXTS
    }
    lake.dim_indicator.recover()
    members = lake.dim_indicator.read().join(latest_entries, "indicator_code", "left")
    refreshed = materialize(members.withColumns({"action": action, **updated_attrs}))
    if not refreshed.filter(F.col("action") == "updated").isEmpty():
        lake.dim_indicator.swap_in(refreshed)
    return refreshed.select("indicator_id", "action", "listed_on")


def macro_panel_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild GDP, population and GDP per capita as of each run, to reproduce past reports."""
    return build_panel_by_vintage(read_input(spark, data_dir, "indicator_observations"))


def indicator_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every published value that a later run revised, with the relative change."""
    return detect_value_revisions(read_input(spark, data_dir, "indicator_observations"))


def country_attribute_history(
    spark: SparkSession, data_dir: str, num_loads: int = 2
) -> DataFrame:
    """Build the SCD Type 2 country dimension over several incremental loads."""
    lake = Lake.scratch(spark)
    for observations in split_into_loads(
        read_input(spark, data_dir, "indicator_observations"), num_loads
    ):
        merge_country_history(lake, observations)
    return (
        country_history_table(lake)
        .read()
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def refresh_indicator_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored indicators' text attributes from the latest catalog, preserving IDs."""
    lake = Lake.scratch(spark).restore(data_dir, "dim_indicator")
    actions = refresh_descriptions(
        lake, read_input(spark, data_dir, "indicator_catalog")
    )
    return lake.dim_indicator.read().drop("first_run").join(actions, "indicator_id")
