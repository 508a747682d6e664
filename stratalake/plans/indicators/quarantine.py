"""List records rejected by the fact load, report their missing codes, and reprocess them."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.operators.joins import lookup_join
from stratalake.operators.runs import distinct_values
from stratalake.plans.indicators import star
from stratalake.plans.indicators.figures import parse_observations
from stratalake.plans.indicators.job import load_runs
from stratalake.runtime import materialize
from stratalake.sources.inputs import read_input
from stratalake.sources.lake import Lake
from stratalake.sources.schemas import (
    COUNTRY,
    DOCUMENT_KEY,
    INDICATOR,
    OBSERVATION_FIELDS,
)


def get_releasable_records(lake: Lake, rejects: DataFrame) -> DataFrame:
    """Return records rejected only for late-arriving codes, available as of run ``known_from``."""
    candidates = _get_unmatched_records(rejects).withColumn(
        "known_from", F.col("run_date")
    )
    for table, dimension in (
        (lake.dim_country, COUNTRY),
        (lake.dim_indicator, INDICATOR),
    ):
        members = star.read_members_with_first_run(lake, table, dimension).select(
            dimension.key, "first_run"
        )
        matched = lookup_join(candidates, members, dimension.key, "inner")
        known_from = F.greatest("known_from", "first_run")
        candidates = matched.withColumn("known_from", known_from).drop("first_run")
    return candidates


def release(
    lake: Lake, rejects: DataFrame, reload_runs: Callable[[list[date]], object]
) -> DataFrame:
    """Reprocess and return the records selected by ``get_releasable_records``.

    Their codes are permanently backdated to the records' runs, which ``reload_runs`` then reloads.
    This removes the records from quarantine and loads them as facts, except in year partitions
    written by a later run.
    """
    released = materialize(get_releasable_records(lake, rejects))
    if runs := distinct_values(released, "run_date"):
        codes = released.unpivot(
            "run_date", [COUNTRY.key, INDICATOR.key], "kind", "code"
        )
        lake.released_codes.append(codes.distinct())
        reload_runs(runs)
    return released


def read_quarantined_records(lake: Lake) -> DataFrame:
    """Read the records quarantined by loads from bronze, with their rejection ``reason``."""
    schema = {**DOCUMENT_KEY, "pos": "int", **OBSERVATION_FIELDS, "reason": "string"}
    return lake.table("quarantine/observations", schema, "run_date", "reason").read()


def release_quarantine(lake: Lake) -> DataFrame:
    """Release eligible quarantined records by reloading their runs from bronze."""
    return release(lake, read_quarantined_records(lake), partial(load_runs, lake))


def summarize_missing_codes(rejects: DataFrame) -> DataFrame:
    """Count unmatched records by reason and missing code, with the first and last run affected."""
    is_unknown_country = F.col("reason") == "unknown_country"
    code = F.when(is_unknown_country, F.col("country_code")).otherwise(
        F.col("indicator_code")
    )
    return (
        _get_unmatched_records(rejects)
        .groupBy("reason", code.alias("code"))
        .agg(
            F.count("*").alias("records"),
            F.min("run_date").alias("first_run"),
            F.max("run_date").alias("last_run"),
        )
    )


def _get_unmatched_records(rejects: DataFrame) -> DataFrame:
    return parse_observations(
        rejects.filter(F.col("reason").isin(*star.UNMATCHED_REASONS))
    )


def _load_quarantine(lake: Lake, data_dir: str) -> DataFrame:
    observations = read_input(lake.spark, data_dir, "indicator_observations")
    star.load_dimensions(
        lake, observations, read_input(lake.spark, data_dir, "indicator_catalog")
    )
    return star.validate_and_quarantine(lake, observations).quarantine.read()


def quarantine_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the GDP and population records rejected by a load into an empty lake, with reasons."""
    return parse_observations(_load_quarantine(Lake.scratch(spark), data_dir)).select(
        "obs_seq",
        "run_date",
        "dataset",
        "country_code",
        "indicator_code",
        "period",
        "reason",
    )


def releasable_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the quarantined records whose codes arrived in a later run."""
    lake = Lake.scratch(spark)
    observations = read_input(spark, data_dir, "indicator_observations")

    def reload_runs(runs: list[date]) -> None:
        star.load_facts(lake, observations.filter(F.col("run_date") >= runs[0]))

    return release(lake, _load_quarantine(lake, data_dir), reload_runs).select(
        "obs_seq",
        "run_date",
        "country_code",
        "indicator_code",
        "year",
        "value",
        "known_from",
    )


def missing_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rejected record count and run range for each unknown country or indicator."""
    return summarize_missing_codes(_load_quarantine(Lake.scratch(spark), data_dir))
