"""Resumable backfills over multiple run dates, with progress tracked in the lake."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import functions as F

from stratalake.plans.indicators import job as indicator_job
from stratalake.plans.indicators import star as indicator_star
from stratalake.plans.quakes import job as quake_job
from stratalake.plans.quakes import star as quake_star
from stratalake.plans.quakes.cleansing import Cleansing
from stratalake.sources.lake import Lake
from stratalake.sources.ledger import Reader
from stratalake.sources.tables import Table

logger = logging.getLogger(__name__)

PROGRESS_SCHEMA = {"run_date": "date", "stage": "string", "finished_at": "timestamp"}

RunDates = Sequence[date]
Stages = Mapping[str, Callable[[RunDates], object]]


def progress_table(lake: Lake, job_name: str) -> Table:
    """Return the table that tracks a job's completed run dates and stages."""
    return lake.table(f"progress/{job_name}", PROGRESS_SCHEMA)


def run_backfill(
    progress: Table,
    stages: Stages,
    batches: Iterable[RunDates],
    retry_delay_seconds: float = 0,
) -> None:
    """Run each batch of run dates through the stages, skipping completed work.

    A stage loads all pending run dates of a batch in one pass, so batch size only affects how much
    work a crash can lose. Progress is recorded after a stage completes, so a stage may run twice.
    A failed stage is retried once.
    """
    completed = set(map(tuple, progress.read().select("run_date", "stage").collect()))
    for batch in batches:
        for name, stage in stages.items():
            pending = [
                run_date for run_date in batch if (run_date, name) not in completed
            ]
            if not pending:
                continue
            # Reload completed runs dated after a late-arriving run so they still take precedence.
            later_runs = [
                run
                for run, stage_name in completed
                if stage_name == name and run > min(pending)
            ]
            pending = sorted([*pending, *later_runs])
            _run_with_retry(name, stage, pending, retry_delay_seconds)
            progress.append(
                progress.spark.range(1, numPartitions=1).select(
                    F.explode(F.lit(pending)).alias("run_date"),
                    F.lit(name).alias("stage"),
                    F.current_timestamp().alias("finished_at"),
                )
            )
            completed.update((run_date, name) for run_date in pending)


def _run_with_retry(
    name: str, stage: Callable, runs: RunDates, delay_seconds: float
) -> None:
    try:
        stage(runs)
    except Exception:
        logger.warning(
            "Stage %s failed for %s; trying again", name, runs, exc_info=True
        )
        time.sleep(delay_seconds)
        stage(runs)


def build_quake_stages(
    lake: Lake, read_features: Reader, order: Sequence[str]
) -> Stages:
    """Build the load stages for event features: dimensions first, then facts."""
    return {
        "dimensions": lambda runs: quake_star.load_dimensions(
            lake, read_features(runs), order
        ),
        "facts": lambda runs: quake_star.load_facts(lake, read_features(runs)),
    }


def build_indicator_stages(
    lake: Lake,
    read_observations: Reader,
    read_catalog: Reader,
    order: Sequence[str],
    catalog_order: Sequence[str],
) -> Stages:
    """Build the load stages for indicator records: dimensions first, then facts."""
    return {
        "dimensions": lambda runs: indicator_star.load_dimensions(
            lake, read_observations(runs), read_catalog(runs), order, catalog_order
        ),
        "facts": lambda runs: indicator_star.load_facts(
            lake, read_observations(runs), order
        ),
    }


def backfill_lake(
    lake: Lake,
    runs_per_step: int,
    retry_delay_seconds: float = 0,
    cleansing: Cleansing = Cleansing(),
) -> None:
    """Load all new or changed bronze runs into both star schemas, in batches.

    Progress is tracked in the fact tables' ledgers, so backfills and daily jobs do not repeat each
    other's work.
    """
    load_events = partial(quake_job.load_runs, lake, cleansing=cleansing)
    for name, load, pending in (
        ("quakes", load_events, quake_job.due_runs(lake, cleansing)),
        (
            "indicators",
            partial(indicator_job.load_runs, lake),
            indicator_job.get_pending_runs(lake),
        ),
    ):
        for batch in batched(pending, runs_per_step):
            _run_with_retry(name, load, batch, retry_delay_seconds)
