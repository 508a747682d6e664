"""Parse bronze documents into one row per record using explicit record schemas.

Each record keeps its document key and its position ``pos`` within the document. Spark does not
guarantee row order, so these columns define the record order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratalake.functions.documents import parse_envelope_records, parse_feature_records
from stratalake.runtime import stage
from stratalake.sources import schemas
from stratalake.sources.lake import Lake
from stratalake.sources.tables import to_ddl

DOCUMENT_ORDER = ("run_date", "dataset", "feed_id", "page")
RECORD_ORDER = (*DOCUMENT_ORDER, "pos")

# Coordinates are not always an array, so parse them as a variant and cast afterwards.
FEATURE_RECORD_SCHEMA = (
    f"struct<id:string, properties:{schemas.EVENT_PROPERTIES_SCHEMA},"
    " geometry:struct<coordinates:variant>>"
)
OBSERVATION_RECORD_SCHEMA = f"struct<{to_ddl(schemas.OBSERVATION_FIELDS)}>"
CATALOG_RECORD_SCHEMA = (
    "struct<id:string, name:string, sourceNote:string, sourceOrganization:string>"
)

QuarantineHandler = Callable[[DataFrame], object]


def make_quarantine_handler(
    lake: Lake, kind: str, run_dates: Sequence[date] | None = None
) -> QuarantineHandler:
    """Return a handler that quarantines documents with no record array, overwriting ``run_dates``."""
    return lambda invalid_df: lake.quarantine(
        f"{kind}_documents",
        invalid_df,
        "dataset",
        "run_date",
        run_dates=run_dates or (),
    )


def parse_features(
    documents: DataFrame, set_aside: QuarantineHandler | None = None
) -> DataFrame:
    """Parse event documents into features with ``id``, ``properties`` and ``geometry``."""
    features_df = _explode_records(
        documents,
        parse_feature_records(F.col("body"), FEATURE_RECORD_SCHEMA),
        set_aside,
    )
    coordinates = F.try_variant_get("geometry.coordinates", "$", "array<double>")
    return features_df.withColumn(
        "geometry", F.struct(coordinates.alias("coordinates"))
    )


def parse_observations(
    documents: DataFrame, set_aside: QuarantineHandler | None = None
) -> DataFrame:
    """Parse records from GDP and population envelopes, or any series with the same schema."""
    return _explode_records(
        documents,
        parse_envelope_records(F.col("body"), OBSERVATION_RECORD_SCHEMA),
        set_aside,
    )


def parse_catalog(
    documents: DataFrame, set_aside: QuarantineHandler | None = None
) -> DataFrame:
    """Parse entries from indicator catalog envelopes."""
    entries_df = _explode_records(
        documents,
        parse_envelope_records(F.col("body"), CATALOG_RECORD_SCHEMA),
        set_aside,
    )
    return entries_df.withColumnsRenamed(
        {"sourceNote": "source_note", "sourceOrganization": "source_organization"}
    )


def _explode_records(
    documents: DataFrame, records: Column, set_aside: QuarantineHandler | None
) -> DataFrame:
    """Explode to one row per record, passing documents with no record array to ``set_aside`` if given.

    With a handler, the rows are staged so the JSON is parsed once for it and all downstream uses.
    """
    # With a plain posexplode, Spark would filter on the array first and parse the JSON twice.
    exploded_df = documents.withColumn("records", records).select(
        *schemas.DOCUMENT_KEY,
        F.when(F.col("records").isNull(), F.struct(*documents.columns)).alias(
            "unusable"
        ),
        F.posexplode_outer("records"),
    )
    flattened_df = exploded_df.select(*schemas.DOCUMENT_KEY, "unusable", "pos", "col.*")
    if set_aside:
        flattened_df = stage(flattened_df)
        set_aside(
            flattened_df.filter(F.col("unusable").isNotNull()).select("unusable.*")
        )
    return flattened_df.dropna(subset="pos").drop("unusable")
