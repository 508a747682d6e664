"""Bronze layer: valid source documents, stored verbatim and partitioned by dataset and run date.

Documents are written as JSON Lines with the body as a string. This keeps files large and
splittable even when there are many small documents.
"""

from __future__ import annotations

import hashlib
import logging
import math
from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratalake.functions.documents import is_valid_json, record_count
from stratalake.operators.dedupe import last_per_key
from stratalake.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from stratalake.operators.runs import of_runs
from stratalake.runtime import materialize, run_concurrently
from stratalake.sources import schemas
from stratalake.sources.lake import Lake
from stratalake.sources.tables import Table

logger = logging.getLogger(__name__)

DOCUMENT_KEY = tuple(schemas.DOCUMENT_KEY)
FETCH_ORDER = ("fetched_at", "response_id")
RESPONSES_PER_FILE = 2000


def has_failed() -> Column:
    """Return whether the response timed out or has a non-200 status."""
    return ~F.col("status").eqNullSafe(200)


def is_valid_response() -> Column:
    """Return whether the response succeeded and its body is valid JSON."""
    return ~has_failed() & is_valid_json(F.col("body"))


def get_latest_valid_responses(responses: DataFrame) -> DataFrame:
    """Return the latest valid response for each document, ignoring any later failures."""
    valid_df = responses.filter(is_valid_response()).select(*schemas.DOCUMENTS_SCHEMA)
    return last_per_key(valid_df, DOCUMENT_KEY, FETCH_ORDER)


def land_responses(
    lake: Lake,
    responses: DataFrame,
    datasets: Sequence[str] | None = None,
    run_dates: Sequence[date] | None = None,
    require_records: bool = False,
) -> None:
    """Upsert valid responses into bronze and the rest into the rejected responses table.

    A response only replaces an earlier fetch of the same document, so landing is idempotent and
    independent of order and batching. ``datasets`` and ``run_dates`` filter the input.
    With ``require_records``, valid JSON without a record array is also rejected.
    """
    if datasets is not None:
        responses = responses.filter(F.col("dataset").isin(list(datasets)))
    if run_dates is not None:
        responses = of_runs(responses, run_dates)

    # Parsing dominates the cost, so parse once and materialize only the validation results.
    outcome = F.when(has_failed(), "failed").when(
        ~is_valid_json(F.col("body")), "malformed"
    )
    if require_records:
        outcome = outcome.when(record_count().isNull(), "no_records")
    outcomes_df = materialize(
        responses.select(*FETCH_ORDER, *DOCUMENT_KEY, outcome.alias("outcome"))
    )
    run_stats = (
        outcomes_df.groupBy("dataset", "run_date")
        .agg(F.count("*"), F.count("outcome"))
        .collect()
    )
    run_sizes = {(dataset, run_date): size for dataset, run_date, size, _ in run_stats}
    is_rejected = F.col("outcome").isNotNull()
    rejected_df = outcomes_df.filter(is_rejected).select("response_id", "outcome")
    can_broadcast = (
        sum(rejected_count for *_, rejected_count in run_stats) <= MAX_BROADCAST_ROWS
    )
    classified_df = responses.join(
        F.broadcast(rejected_df) if can_broadcast else rejected_df,
        "response_id",
        "left",
    )
    upsert_specs = [
        (lake.documents, ~is_rejected, DOCUMENT_KEY),
        (lake.rejected_responses, is_rejected, ("dataset", "run_date", "response_id")),
    ]
    run_concurrently(
        lake.spark,
        (
            partial(
                _upsert_fetches,
                table,
                classified_df.filter(condition),
                outcomes_df.filter(condition),
                key,
                run_sizes,
            )
            for table, condition, key in upsert_specs
        ),
    )


def _upsert_fetches(
    table: Table,
    rows: DataFrame,
    fetches: DataFrame,
    key: Sequence[str],
    run_sizes: dict,
) -> None:
    """Upsert ``rows``, keeping the latest fetch per ``key``; ``fetches`` is ``rows`` without bodies.

    New keys are appended. A run's partition is rewritten only if an existing fetch is superseded.
    """
    table.recover()
    rows = rows.select(*table.columns)
    existing_df = table.read_partitions(run_sizes)
    if not existing_df.inputFiles():
        table.append(
            _get_latest_fetches(rows, key, max(run_sizes.values(), default=1)),
            keep_layout=True,
        )
        return

    existing_fetches_df = materialize(
        existing_df.select(*dict.fromkeys([*key, *FETCH_ORDER]))
    )
    fetch_order = F.struct(*FETCH_ORDER)
    latest_df = fetches.groupBy(*key).agg(F.max(fetch_order).alias("fetch"))
    run_stats = (
        latest_df.join(
            existing_fetches_df.select(*key, fetch_order.alias("known")),
            list(key),
            "full",
        )
        .groupBy(*table.partition_by)
        .agg(
            F.count_if(F.col("fetch") > F.col("known")).alias("displaced"),
            F.count_if(F.col("known").isNull()).alias("added"),
            F.count("*").alias("size"),
        )
        .collect()
    )
    max_run_size = max(row.size for row in run_stats)
    partition_key = F.concat_ws("/", *table.partition_by)
    if runs_to_append := [row for row in run_stats if row.added and not row.displaced]:
        inserts_df = rows.filter(
            partition_key.isin([f"{row[0]}/{row[1]}" for row in runs_to_append])
        )
        inserts_df = inserts_df.join(
            broadcast_if_small(existing_fetches_df), list(key), "left_anti"
        )
        table.append(
            _get_latest_fetches(inserts_df, key, max_run_size), keep_layout=True
        )
    if runs_to_rewrite := [row for row in run_stats if row.displaced]:
        candidates_df = rows.filter(
            partition_key.isin([f"{row[0]}/{row[1]}" for row in runs_to_rewrite])
        )
        candidates_df = candidates_df.unionByName(
            table.read_partitions(row[:2] for row in runs_to_rewrite)
        )
        table.rewrite_partitions(_get_latest_fetches(candidates_df, key, max_run_size))


def _get_latest_fetches(
    rows: DataFrame, key: Sequence[str], max_run_size: int
) -> DataFrame:
    """Return the latest fetch per key, using one shuffle to deduplicate and partition for writing."""
    num_files = math.ceil(max_run_size / RESPONSES_PER_FILE)
    bucketed_df = rows.withColumn("file", F.pmod(F.xxhash64(*key), F.lit(num_files)))
    newest_first = Window.partitionBy(*key, "file").orderBy(*map(F.desc, FETCH_ORDER))
    ranked_df = bucketed_df.repartition("dataset", "run_date", "file").withColumn(
        "place", F.row_number().over(newest_first)
    )
    return ranked_df.filter(F.col("place") == 1)


def compute_run_fingerprints(lake: Lake, datasets: Iterable[str]) -> dict[date, str]:
    """Return a fingerprint per landed run, oldest first, that changes whenever its documents do.

    Every write produces new file names, so hashing the names avoids reading any documents.
    """
    requested_datasets, digests = set(datasets), {}
    for (dataset, run_date), directory in sorted(
        lake.documents.partition_folders().items()
    ):
        if dataset in requested_datasets:
            digest = digests.setdefault(date.fromisoformat(run_date), hashlib.sha256())
            digest.update(repr((dataset, directory.names())).encode())
    return {run_date: digests[run_date].hexdigest() for run_date in sorted(digests)}


def list_landed_run_dates(lake: Lake, datasets: Iterable[str]) -> list[date]:
    """Return the run dates that have bronze data for any of ``datasets``, oldest first."""
    requested_datasets = set(datasets)
    run_dates = {
        run_date
        for dataset, run_date in lake.documents.partitions()
        if dataset in requested_datasets
    }
    return sorted(map(date.fromisoformat, run_dates))


def read_documents(
    lake: Lake, datasets: Sequence[str], run_dates: Iterable[date] | None = None
) -> DataFrame:
    """Read the bronze documents for ``datasets`` and ``run_dates`` (all run dates by default)."""
    landed_dates = set(list_landed_run_dates(lake, datasets))
    requested_dates = landed_dates if run_dates is None else set(run_dates)
    for run_date in sorted(requested_dates - landed_dates):
        logger.warning(
            "Bronze holds no %s documents for %s", " or ".join(datasets), run_date
        )
    return lake.documents.read_partitions(product(datasets, requested_dates))


def select_snapshot(
    lake: Lake, dataset: str, run_date: date | None = None
) -> DataFrame:
    """Read the documents of one run (the latest by default); raise if ``run_date`` never landed."""
    landed_dates = list_landed_run_dates(lake, [dataset])
    if run_date is not None and run_date not in landed_dates:
        raise FileNotFoundError(f"Bronze holds no {dataset} documents for {run_date}")
    return read_documents(
        lake, [dataset], [run_date] if run_date else landed_dates[-1:]
    )
