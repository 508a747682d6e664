"""Input tables: Parquet files or directories named ``<table>.parquet`` in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratalake.sources import schemas
from stratalake.sources.tables import to_ddl

INPUT_TABLES = {
    "feed_responses": schemas.RESPONSES_SCHEMA,
    "quake_features": schemas.FEATURES_SCHEMA,
    "indicator_observations": schemas.OBSERVATIONS_SCHEMA,
    "indicator_catalog": schemas.CATALOG,
    "stored_places": schemas.PLACE.columns,
    "stored_alerts": schemas.ALERT.columns,
    "stored_types": schemas.EVENT_TYPE.columns,
    "stored_countries": schemas.COUNTRY.columns,
    "stored_indicators": schemas.INDICATOR.columns,
    "stored_quake_facts": schemas.QUAKE_FACTS_SCHEMA,
    "stored_indicator_facts": schemas.INDICATOR_FACTS_SCHEMA,
    "live_quake_facts": {**schemas.QUAKE_MART_SCHEMA, "dt": "date"},
    "live_quake_mart": schemas.QUAKE_MART_SCHEMA,
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, or infer the schema of a user-defined table."""
    reader = (
        spark.read.schema(to_ddl(INPUT_TABLES[name]))
        if name in INPUT_TABLES
        else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")
