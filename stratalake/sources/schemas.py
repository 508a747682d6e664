"""Explicit schemas for all input and lake tables, to prevent schema drift between loads."""

from __future__ import annotations

from stratalake.operators.dimensions import Dimension

GDP_DATASET = "gdp"
POPULATION_DATASET = "population"
CATALOG_DATASET = "indicator_metadata"
OBSERVATION_DATASETS = (GDP_DATASET, POPULATION_DATASET)

# The five dimensions and their surrogate key formats. ``first_run`` is the date of the run that
# added a member; it is null for members that were stored without one.
PLACE = Dimension(
    "place_id", "place", "PLC-", 4, {"country": "string", "first_run": "date"}
)
ALERT = Dimension("alert_id", "alert", "ALT-", 2, {"first_run": "date"})
EVENT_TYPE = Dimension("type_id", "event_type", "TYP-", 2, {"first_run": "date"})
COUNTRY = Dimension(
    "country_id",
    "country_code",
    "CNT-",
    3,
    {"country_name": "string", "iso3_code": "string", "first_run": "date"},
)
INDICATOR = Dimension(
    "indicator_id",
    "indicator_code",
    "IND-",
    3,
    {
        "indicator_name": "string",
        "description": "string",
        "source_org": "string",
        "first_run": "date",
    },
)

DOCUMENT_KEY = {
    "dataset": "string",
    "run_date": "date",
    "feed_id": "bigint",
    "page": "int",
}
DOCUMENTS_SCHEMA = {
    "response_id": "bigint",
    **DOCUMENT_KEY,
    "fetched_at": "timestamp_ntz",
    "body": "string",
}
RESPONSES_SCHEMA = {**DOCUMENTS_SCHEMA, "status": "int"}

EVENT_PROPERTIES_SCHEMA = (
    "struct<mag:double, place:string, time:bigint, updated:bigint, alert:string, tsunami:bigint,"
    " sig:bigint, type:string, status:string, net:string, ids:string>"
)
FEATURES_SCHEMA = {
    "feature_seq": "bigint",
    "run_date": "date",
    "id": "string",
    "properties": EVENT_PROPERTIES_SCHEMA,
    "geometry": "struct<coordinates:array<double>>",
}
OBSERVATION_FIELDS = {
    "indicator": "struct<id:string, value:string>",
    "country": "struct<id:string, value:string>",
    "countryiso3code": "string",
    "date": "string",
    "value": "double",
}
OBSERVATIONS_SCHEMA = {
    "obs_seq": "bigint",
    "run_date": "date",
    "dataset": "string",
    **OBSERVATION_FIELDS,
}
CATALOG = {
    "entry_seq": "bigint",
    "run_date": "date",
    "id": "string",
    "name": "string",
    "source_note": "string",
    "source_organization": "string",
}

EVENT_MEASURES = {
    "magnitude": "double",
    "time": "timestamp_ntz",
    "updated": "timestamp_ntz",
    "tsunami": "bigint",
    "sig": "bigint",
    "longitude": "double",
    "latitude": "double",
    "depth": "double",
}
QUAKE_FACTS_SCHEMA = {
    **EVENT_MEASURES,
    "place_id": "string",
    "alert_id": "string",
    "type_id": "string",
    "dt": "date",
}
# Lineage columns that identify a fact's source document, where known.
LINEAGE_FIELDS = {"run_date": "date", "feed_id": "bigint", "page": "int"}
FACTS_WITH_LINEAGE_SCHEMA = {**LINEAGE_FIELDS, **QUAKE_FACTS_SCHEMA}
QUAKE_MART_SCHEMA = {
    **EVENT_MEASURES,
    "place": "string",
    "alert": "string",
    "type": "string",
}
INDICATOR_FACTS_SCHEMA = {
    "country_id": "string",
    "indicator_id": "string",
    "value": "double",
    "fact_seq": "bigint",
    "year": "bigint",
}
CODE_OCCURRENCES_SCHEMA = {"kind": "string", "code": "string", "run_date": "date"}
