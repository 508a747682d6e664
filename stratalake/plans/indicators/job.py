"""End-to-end indicator job, from raw responses to the mart."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stratalake.plans.indicators import mart, star
from stratalake.runtime import run_concurrently
from stratalake.sources import bronze, records
from stratalake.sources.inputs import read_input
from stratalake.sources.lake import Lake
from stratalake.sources.ledger import Ledger
from stratalake.sources.records import RECORD_ORDER, make_quarantine_handler
from stratalake.sources.schemas import (
    CATALOG_DATASET,
    GDP_DATASET,
    OBSERVATION_DATASETS,
)
from stratalake.sources.tables import Table

DATASETS = (*OBSERVATION_DATASETS, CATALOG_DATASET)


def read_observations(lake: Lake, run_dates: Sequence[date] | None = None) -> DataFrame:
    """Read the runs' observations from bronze, parsing once and quarantining invalid documents."""
    documents = bronze.read_documents(lake, OBSERVATION_DATASETS, run_dates)
    quarantine_handler = make_quarantine_handler(lake, "observation", run_dates)
    return records.parse_observations(documents, quarantine_handler)


def read_catalog(lake: Lake, run_dates: Sequence[date] | None = None) -> DataFrame:
    """Read the runs' catalog entries from bronze, quarantining invalid documents."""
    documents = bronze.read_documents(lake, [CATALOG_DATASET], run_dates)
    return records.parse_catalog(
        documents, make_quarantine_handler(lake, "catalog", run_dates)
    )


def get_pending_runs(lake: Lake) -> list[date]:
    """Return the bronze runs that are new, or whose documents or available codes have changed."""
    return Ledger(lake.fact_indicator).due(_compute_fingerprints(lake))


def load_runs(lake: Lake, run_dates: Sequence[date]) -> None:
    """Load the runs from bronze, dimensions first, preserving years written by later runs."""
    fingerprints = _compute_fingerprints(lake)
    observations, catalog = run_concurrently(
        lake.spark,
        (
            partial(reader, lake, run_dates)
            for reader in (read_observations, read_catalog)
        ),
    )
    run_concurrently(
        lake.spark,
        [
            partial(
                star.load_dimensions,
                lake,
                observations,
                catalog,
                RECORD_ORDER,
                RECORD_ORDER,
            ),
            partial(star.record_sightings, lake, observations, catalog, run_dates),
        ],
    )
    Ledger(lake.fact_indicator).load(
        {run: fingerprints[run] for run in run_dates if run in fingerprints},
        star.validate_and_quarantine(lake, observations, run_dates).records,
        lambda runs: star.validate_and_quarantine(
            lake, read_observations(lake, runs)
        ).records,
        partial(star.write_years, lake, order=RECORD_ORDER),
    )


def _compute_fingerprints(lake: Lake) -> dict[date, str]:
    """Fingerprint each run's dependencies: its own documents and earlier ones that supply codes."""
    dimension_fingerprints = bronze.compute_run_fingerprints(
        lake, [GDP_DATASET, CATALOG_DATASET]
    )
    fingerprints = {}
    cumulative_hash = hashlib.sha256()
    for run, run_fingerprint in bronze.compute_run_fingerprints(lake, DATASETS).items():
        fingerprints[run] = f"{run_fingerprint} {cumulative_hash.hexdigest()}"
        cumulative_hash.update(dimension_fingerprints.get(run, "").encode())
    return fingerprints


def run_indicator_job(
    lake: Lake,
    responses: DataFrame | None,
    run_dates: Sequence[date] | None = None,
    keep_absent_metrics: bool = False,
) -> Table:
    """Land any indicator ``responses``, load new or changed runs, and publish the mart.

    If ``run_dates`` is given, only those runs are landed, and they are loaded even if unchanged.
    Each stage is idempotent, so rerun the job to recover from a failure.
    """
    if responses is not None:
        bronze.land_responses(lake, responses, DATASETS, run_dates)
    if runs := get_pending_runs(lake) if run_dates is None else run_dates:
        load_runs(lake, runs)
    return mart.publish_mart(lake, keep_absent_metrics)


def indicator_lake_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full indicator job on an empty lake and return the country-year mart."""
    responses = read_input(spark, data_dir, "feed_responses")
    return mart.with_all_metrics(
        run_indicator_job(Lake.scratch(spark), responses).read()
    )
