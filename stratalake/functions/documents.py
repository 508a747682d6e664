"""Column expressions for parsing JSON source responses.

Event documents are GeoJSON objects: ``{"metadata": header, "features": [records]}``. All other
datasets use an array envelope: ``[header, [records]]``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_DATASET = "earthquake"

# By default, Spark's JSON parser rejects strings longer than 20 million characters.
UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **UNLIMITED_STRING_OPTIONS,
}


def is_valid_json(body: Column) -> Column:
    """Check whether ``body`` is exactly one JSON value; return false for null.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, wrap the
    body in an array with its hash as a sentinel second element, then check that the sentinel is
    parsed back unchanged.
    """
    sentinel = F.xxhash64(body).cast("string")
    wrapped_json = F.concat(F.lit("["), body, F.lit(","), sentinel, F.lit("]"))
    return F.get(
        F.from_json(wrapped_json, "array<string>", STRICT_JSON_OPTIONS), 1
    ).eqNullSafe(sentinel)


def parse_feature_records(body: Column, record_schema: str) -> Column:
    """Parse GeoJSON features with ``record_schema``; return null if there is no features array."""
    return F.from_json(
        body, f"features array<{record_schema}>", UNLIMITED_STRING_OPTIONS
    )["features"]


def parse_envelope_records(body: Column, record_schema: str) -> Column:
    """Parse envelope records with ``record_schema``; return null unless index 1 is an array.

    The envelope mixes a header and an array, so it has no static schema and the element at index 1
    is first extracted as text. The JSON path wildcard preserves quotes around strings, so a string
    containing a serialized array is not mistaken for an actual array.
    """
    records_json = F.get_json_object(F.concat(F.lit("["), body, F.lit("]")), "$[*][1]")
    return parse_feature_records(
        F.concat(F.lit('{"features":'), records_json, F.lit("}")), record_schema
    )


def parse_document_records(record_schema: str) -> Column:
    """Parse the records in ``body`` using the document format of the row's ``dataset``."""
    body = F.col("body")
    return F.when(
        F.col("dataset") == EVENT_DATASET, parse_feature_records(body, record_schema)
    ).otherwise(parse_envelope_records(body, record_schema))


def record_count() -> Column:
    """Count the records in ``body``; return null if there is no record array."""
    return F.array_size(parse_document_records("struct<id:string>"))


def parse_document_header() -> Column:
    """Parse the pagination header in ``body``: the feed's ``pages`` and ``total`` record count."""
    header_json = F.when(
        F.col("dataset") == EVENT_DATASET, F.get_json_object("body", "$.metadata")
    ).otherwise(F.get_json_object("body", "$[0]"))
    return F.from_json(header_json, "pages bigint, total bigint")
