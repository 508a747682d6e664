"""Ingest an archive with one dated JSON file per snapshot into the bronze layer."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.functions.documents import EVENT_DATASET
from stratalake.functions.times import from_epoch_ms
from stratalake.sources import bronze, records
from stratalake.sources.lake import Lake
from stratalake.sources.schemas import CATALOG_DATASET, OBSERVATION_DATASETS


def read_snapshot_files(
    spark: SparkSession,
    path: str,
    dataset: str | None = None,
    run_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Recursively read the JSON files under ``path`` as responses, for all run dates by default.

    The run date and optional page are parsed from the file name, e.g. ``gdp_2024-01-31_page2.json``.
    Unless ``dataset`` is given, it is parsed from a prefix such as ``earthquake_data_`` or
    ``wb_gdp_data_``. The feed ID comes from a directory such as ``feed_id=7`` or ``feed-7`` and
    defaults to 1. The file modification time is used as ``fetched_at``.
    """
    file_path = F.col("_metadata.file_path")
    file_name = F.col("_metadata.file_name")
    modified_at = F.col("_metadata.file_modification_time")

    def require_non_null(value: Column, label: str) -> Column:
        return F.coalesce(
            value, F.raise_error(F.concat(F.lit(f"No {label} in the name "), file_name))
        )

    parsed_dataset = F.nullif(
        F.regexp_extract(file_name, r"^(?:wb_)?(.+)_data_", 1), F.lit("")
    )
    date_str = F.regexp_extract(file_name, r".*([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    feed_id = F.regexp_extract(file_path, r".*/feed(?:_id)?[-_=](-?[0-9]+)/", 1)
    page = F.regexp_extract(file_name, r"page[-_]?([0-9]+)", 1)
    glob_pattern = (
        "*.json" if run_dates is None else f"*{{{','.join(map(str, run_dates))}}}*.json"
    )
    files_df = spark.read.text(
        path, wholetext=True, pathGlobFilter=glob_pattern, recursiveFileLookup=True
    )
    return files_df.select(
        F.xxhash64(file_path, modified_at).alias("response_id"),
        (
            F.lit(dataset) if dataset else require_non_null(parsed_dataset, "dataset")
        ).alias("dataset"),
        require_non_null(date_str.try_cast("date"), "run date").alias("run_date"),
        F.coalesce(feed_id.try_cast("bigint"), F.lit(1)).alias("feed_id"),
        F.coalesce(page.try_cast("int"), F.lit(1)).alias("page"),
        from_epoch_ms(F.unix_millis(modified_at)).alias("fetched_at"),
        F.col("value").alias("body"),
        F.lit(200).alias("status"),
    )


def import_archive(
    lake: Lake, path: str, run_dates: Sequence[date] | None = None
) -> None:
    """Land archive files unmodified; quarantine those without valid JSON or a record array."""
    responses_df = read_snapshot_files(lake.spark, path, run_dates=run_dates)
    bronze.land_responses(lake, responses_df, run_dates=run_dates, require_records=True)


def list_bronze_records(lake: Lake) -> DataFrame:
    """Return every bronze record with its lineage columns, ``code``, ``label`` and ``value``."""
    dataset_specs = (
        (
            [EVENT_DATASET],
            records.parse_features,
            "id",
            "properties.place",
            "properties.mag",
        ),
        ([CATALOG_DATASET], records.parse_catalog, "id", "name", F.lit(None)),
        (
            OBSERVATION_DATASETS,
            records.parse_observations,
            "country.id",
            "date",
            "value",
        ),
    )
    lineage_cols = ("feed_id", "dataset", "run_date", "pos")
    events_df, catalog_df, observations_df = (
        parse(bronze.read_documents(lake, datasets)).select(*lineage_cols, *fields)
        for datasets, parse, *fields in dataset_specs
    )
    return (
        events_df.union(catalog_df)
        .union(observations_df)
        .toDF(*lineage_cols, "code", "label", "value")
    )
