"""Extract the input tables for reports and models from a loaded lake."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.functions.documents import EVENT_DATASET
from stratalake.operators.joins import broadcast_if_small
from stratalake.operators.ordered import with_row_numbers
from stratalake.plans.ingest.landing import create_bronze_lake
from stratalake.plans.quakes.events import current_events
from stratalake.sources import bronze, records, schemas
from stratalake.sources.inputs import INPUT_TABLES
from stratalake.sources.lake import STORED_INPUT_NAMES, Lake

# A record's position is an int, so it fits in the low bits below the document number.
POSITION_BITS = 31


def read_sequenced_records(
    lake: Lake,
    datasets: Sequence[str],
    parse: Callable[[DataFrame], DataFrame],
    seq_col: str,
) -> DataFrame:
    """Read bronze records and add ``seq_col``, a unique sequence number in arrival order.

    Only the document keys are sorted and numbered, which avoids sorting the far larger record set.
    """
    documents = bronze.read_documents(lake, datasets)
    key_cols = list(records.DOCUMENT_ORDER)
    document_numbers = with_row_numbers(
        documents.select(key_cols), key_cols, "_document"
    )
    numbered = parse(documents).join(broadcast_if_small(document_numbers), key_cols)
    sequence = F.shiftleft("_document", POSITION_BITS) + F.col("pos")
    return numbered.withColumn(seq_col, sequence).drop("_document")


def landed_features(lake: Lake) -> DataFrame:
    """Read all bronze features in the schema expected by the event reports."""
    return read_sequenced_records(
        lake, [EVENT_DATASET], records.parse_features, "feature_seq"
    )


def extract_inputs(lake: Lake, data_dir: str) -> None:
    """Write the lake's snapshots and silver tables as input tables; fail if one already exists."""
    tables = {
        "quake_features": landed_features(lake),
        "indicator_observations": read_sequenced_records(
            lake, schemas.OBSERVATION_DATASETS, records.parse_observations, "obs_seq"
        ),
        "indicator_catalog": read_sequenced_records(
            lake, [schemas.CATALOG_DATASET], records.parse_catalog, "entry_seq"
        ),
        **{
            STORED_INPUT_NAMES[name]: table.read()
            for name, table in lake.star_tables.items()
        },
    }
    for name, df in tables.items():
        df.select(*INPUT_TABLES[name]).write.parquet(f"{data_dir}/{name}.parquet")


def current_events_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover each event's latest version from bronze, even if missing from the fact table."""
    features = landed_features(create_bronze_lake(spark, data_dir, EVENT_DATASET))
    return current_events(features, "run_date", *schemas.QUAKE_MART_SCHEMA)
