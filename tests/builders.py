"""Builders for small test inputs. All places, countries and figures in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime, time
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stratalake.functions.times import to_epoch_ms
from stratalake.plans.indicators.figures import GDP, POPULATION
from stratalake.sources import schemas
from stratalake.sources.tables import to_ddl

RUN_DATE = date(2024, 1, 31)


def make_arrow_table(schema: str | Mapping[str, str], rows: Iterable) -> pa.Table:
    """Build an Arrow table from a Spark schema and rows given as tuples or dicts."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema if isinstance(schema, str) else to_ddl(schema))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str | Mapping[str, str], rows: Iterable
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def iso_to_epoch_ms(timestamp: str) -> int:
    return to_epoch_ms(datetime.fromisoformat(timestamp))


def feature(event_id, at=(10.0, 20.0, 5.0), run_date=RUN_DATE, **properties) -> dict:
    geometry = {"coordinates": list(at) if isinstance(at, tuple) else at}
    return {
        "id": event_id,
        "run_date": run_date,
        "properties": properties,
        "geometry": geometry,
    }


def features(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    numbered_rows = ({"feature_seq": seq, **row} for seq, row in enumerate(rows))
    return make_df(spark, schemas.FEATURES_SCHEMA, numbered_rows)


def observation(
    country, code, year, value, run_date=RUN_DATE, name=None, iso3=None
) -> dict:
    return {
        "run_date": run_date,
        "dataset": {GDP: "gdp", POPULATION: "population"}.get(code, "other"),
        "indicator": {"id": code},
        "country": {"id": country, "value": name},
        "countryiso3code": iso3,
        "date": str(year),
        "value": value,
    }


def observations(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    numbered_rows = ({"obs_seq": seq, **row} for seq, row in enumerate(rows))
    return make_df(spark, schemas.OBSERVATIONS_SCHEMA, numbered_rows)


def make_response_body(
    dataset: str, records: Iterable[dict], header: dict | None = None, **json_options
) -> str:
    """Serialize records in the JSON response format of the dataset's source API."""
    internal_columns = ("run_date", "dataset", "feature_seq", "obs_seq")
    payload = [
        {key: record[key] for key in record if key not in internal_columns}
        for record in records
    ]
    if dataset == "earthquake":
        return json.dumps({"metadata": header, "features": payload}, **json_options)
    return json.dumps([header or {}, payload], **json_options)


def response(
    dataset: str, body, run_date=RUN_DATE, page=1, status=200, hour=0, feed_id=1
) -> dict:
    """Build a response row; ``body`` is raw text or a list of records to serialize as JSON."""
    return {
        "dataset": dataset,
        "run_date": run_date,
        "feed_id": feed_id,
        "page": page,
        "fetched_at": datetime.combine(run_date, time(hour)),
        "status": status,
        "body": make_response_body(dataset, body) if isinstance(body, list) else body,
    }


def responses(
    spark: SparkSession, rows: Iterable[dict], first_id: int = 1
) -> DataFrame:
    numbered_rows = (
        {"response_id": seq, **row} for seq, row in enumerate(rows, first_id)
    )
    return make_df(spark, schemas.RESPONSES_SCHEMA, numbered_rows)


def list_data_files(path: str) -> set[Path]:
    """Return the data files under a directory; every write produces new file names."""
    return set(Path(path).rglob("part-*"))
