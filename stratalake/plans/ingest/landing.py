"""Land source responses in bronze and parse each document type into rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.functions.documents import EVENT_DATASET, record_count
from stratalake.plans.indicators.figures import parse_catalog, parse_observations
from stratalake.plans.indicators.job import read_observations
from stratalake.plans.quakes.events import add_typed_columns
from stratalake.plans.quakes.job import read_features
from stratalake.sources import bronze, records
from stratalake.sources.bronze import DOCUMENT_KEY
from stratalake.sources.inputs import read_input
from stratalake.sources.lake import Lake
from stratalake.sources.schemas import (
    CATALOG_DATASET,
    EVENT_MEASURES,
    OBSERVATION_DATASETS,
)


def build_landing_report(lake: Lake, responses: DataFrame) -> DataFrame:
    """Return each response's outcome and landed record count, as recorded in the lake."""
    landed = lake.documents.read().select(
        "response_id", F.lit("landed").alias("outcome"), record_count().alias("records")
    )
    rejected = lake.rejected_responses.read().select("response_id", "outcome")
    outcomes = landed.unionByName(rejected, allowMissingColumns=True)
    return responses.join(outcomes, "response_id", "left").select(
        "response_id",
        *DOCUMENT_KEY,
        F.coalesce("outcome", F.lit("replaced")).alias("outcome"),
        F.col("records").cast("bigint"),
    )


def create_bronze_lake(spark: SparkSession, data_dir: str, *datasets: str) -> Lake:
    """Create a scratch lake and land the responses for ``datasets`` in its bronze layer."""
    lake = Lake.scratch(spark)
    bronze.land_responses(lake, read_input(spark, data_dir, "feed_responses"), datasets)
    return lake


def land_feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all responses and report each as landed, replaced, failed or malformed."""
    lake = Lake.scratch(spark)
    responses = read_input(spark, data_dir, "feed_responses")
    bronze.land_responses(lake, responses)
    return build_landing_report(lake, responses)


def read_event_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read landed GeoJSON documents into typed rows with their source document and position."""
    features = read_features(create_bronze_lake(spark, data_dir, EVENT_DATASET))
    return add_typed_columns(features, clean=None).select(
        "run_date",
        "feed_id",
        "page",
        "pos",
        "event_id",
        *EVENT_MEASURES,
        "place",
        F.col("reported_alert").alias("alert"),
        "type",
    )


def read_observation_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read landed GDP and population envelopes into one typed table."""
    observations = read_observations(
        create_bronze_lake(spark, data_dir, *OBSERVATION_DATASETS)
    )
    return parse_observations(observations).select(
        *DOCUMENT_KEY,
        "pos",
        "indicator_code",
        "country_code",
        "country_name",
        "iso3_code",
        "period",
        "year",
        "value",
    )


def read_catalog_snapshot(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Read one run's indicator catalog from bronze, defaulting to the latest run."""
    lake = create_bronze_lake(spark, data_dir, CATALOG_DATASET)
    entries = records.parse_catalog(
        bronze.select_snapshot(lake, CATALOG_DATASET, run_date)
    )
    return parse_catalog(entries).drop("dataset")
