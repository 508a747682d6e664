"""The end-to-end event job, from raw responses to the mart."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stratalake.functions.documents import EVENT_DATASET
from stratalake.functions.numbers import nan_to_null
from stratalake.functions.times import TrailingWindow
from stratalake.plans.quakes import mart, star
from stratalake.plans.quakes.cleansing import Cleansing, cleanse
from stratalake.plans.quakes.events import add_typed_columns
from stratalake.sources import bronze, records
from stratalake.sources.inputs import read_input
from stratalake.sources.lake import Lake
from stratalake.sources.ledger import Ledger
from stratalake.sources.tables import Table


def read_features(lake: Lake, run_dates: Sequence[date] | None = None) -> DataFrame:
    """Read the given runs' features from bronze, parsing once and quarantining invalid documents."""
    documents = bronze.read_documents(lake, [EVENT_DATASET], run_dates)
    return records.parse_features(
        documents, records.make_quarantine_handler(lake, "event", run_dates)
    )


def due_runs(lake: Lake, cleansing: Cleansing = Cleansing()) -> list[date]:
    """Return bronze runs that are new, changed, or were loaded with a different cleansing config."""
    return Ledger(lake.fact_earthquake).due(_compute_fingerprints(lake, cleansing))


def load_runs(
    lake: Lake, run_dates: Sequence[date], cleansing: Cleansing = Cleansing()
) -> None:
    """Load the given runs from bronze, dimensions first.

    Date partitions already loaded from a later run are not overwritten.
    """
    fingerprints = _compute_fingerprints(lake, cleansing)
    features = cleanse(read_features(lake, run_dates), *cleansing)
    star.load_dimensions(lake, features, records.RECORD_ORDER)
    Ledger(lake.fact_earthquake).load(
        {run: fingerprints[run] for run in run_dates if run in fingerprints},
        add_typed_columns(features, nan_to_null),
        lambda runs: add_typed_columns(
            cleanse(read_features(lake, runs), *cleansing), nan_to_null
        ),
        partial(star.write_days, lake),
    )


def _compute_fingerprints(lake: Lake, cleansing: Cleansing) -> dict[date, str]:
    bronze_fingerprints = bronze.compute_run_fingerprints(lake, [EVENT_DATASET])
    return {
        run: f"{fingerprint} {list(cleansing)}"
        for run, fingerprint in bronze_fingerprints.items()
    }


def run_quake_job(
    lake: Lake,
    responses: DataFrame | None,
    window: TrailingWindow,
    run_dates: Sequence[date] | None = None,
    min_magnitude: float | None = None,
    event_types: Sequence[str] | None = None,
) -> Table:
    """Ingest any event ``responses`` into bronze, load new or changed runs, and publish the mart.

    With ``run_dates``, only those runs are ingested, and they are loaded even if unchanged. Each
    stage is idempotent, so rerun the job to recover from a failure.
    """
    if responses is not None:
        bronze.land_responses(lake, responses, [EVENT_DATASET], run_dates)
    cleansing = Cleansing(min_magnitude, event_types)
    if runs := due_runs(lake, cleansing) if run_dates is None else run_dates:
        load_runs(lake, runs, cleansing)
    return mart.publish_mart(lake, window)


def quake_lake_end_to_end(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2024, 2, 10, 12)
) -> DataFrame:
    """Run the event job end to end on an empty lake and return the 30-day mart."""
    responses = read_input(spark, data_dir, "feed_responses")
    return run_quake_job(Lake.scratch(spark), responses, TrailingWindow(as_of)).read()
