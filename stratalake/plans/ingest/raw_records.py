"""Jobs that process raw source records, including fields not declared in any schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratalake.functions.documents import parse_document_records
from stratalake.functions.text import map_values
from stratalake.operators.reshape import flatten_structs
from stratalake.runtime import default_settings, materialize
from stratalake.sources import schemas
from stratalake.sources.bronze import DOCUMENT_KEY, get_latest_valid_responses
from stratalake.sources.inputs import read_input
from stratalake.sources.lake import Lake
from stratalake.sources.tables import Table

JSON_LINES_SCHEMA = {**schemas.DOCUMENT_KEY, "pos": "int", "record": "variant"}

# Keep the last value of a duplicate key, as most JSON parsers do.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Maps variant types to JSON type names; all unlisted types are numbers.
JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def parse_raw_records(documents: DataFrame) -> DataFrame:
    """Explode documents into one row per record, stored in full in the variant column ``record``.

    Records are parsed individually, so the variant size limit applies per record, not per document.
    """
    records = F.posexplode_outer(parse_document_records("string")).alias(
        "pos", "record"
    )
    record_strings = documents.select(*DOCUMENT_KEY, records).dropna(subset="pos")
    is_object = F.col("record").startswith("{")
    return record_strings.withColumn(
        "record",
        F.when(is_object, F.parse_json("record")).otherwise(
            F.coalesce(F.try_parse_json("record"), F.col("record").cast("variant"))
        ),
    )


def export_records(lake: Lake, documents: DataFrame) -> Table:
    """Export records as splittable JSON Lines files, partitioned by dataset and run date."""
    table = lake.table(
        "bronze/records", JSON_LINES_SCHEMA, "dataset", "run_date", format="json"
    )
    with default_settings(lake.spark, ALLOW_DUPLICATE_KEYS_CONF):
        table.replace_partitions(parse_raw_records(documents))
    return table


def infer_record_schemas(documents: DataFrame) -> DataFrame:
    """Count records by dataset, run, leaf ``path`` and ``json_type``.

    Records are first counted by schema hash, so only one sample record per schema is flattened,
    one nesting level at a time.
    """
    base_cols = ["dataset", "run_date", "shape", "records"]
    schema_hash = F.sha2(F.schema_of_variant("record"), 256).alias("shape")
    with default_settings(documents.sparkSession, ALLOW_DUPLICATE_KEYS_CONF):
        objects = materialize(
            parse_raw_records(documents)
            .groupBy("dataset", "run_date", schema_hash)
            .agg(F.count("*").alias("records"), F.any_value("record").alias("value"))
            .withColumn("path", F.lit(None).cast("string"))
        )
    variant_type = F.substring_index(F.schema_of_variant("value"), "<", 1)
    levels = []
    while not levels or not objects.isEmpty():
        members = F.explode(F.try_variant_get("value", "$", "map<string, variant>"))
        fields = objects.select(*base_cols, "path", members).select(
            *base_cols,
            F.concat_ws(".", "path", "key").alias("path"),
            map_values(variant_type, JSON_TYPES, "number").alias("json_type"),
            "value",
        )
        levels.append(materialize(fields))
        objects = levels[-1].filter(F.col("json_type") == "object")

    leaves = reduce(DataFrame.unionByName, levels).filter(
        F.col("json_type") != "object"
    )
    first_run = F.min("run_date").over(
        Window.partitionBy("dataset", "path", "json_type")
    )
    return (
        # Deduplicate, since a dotted key and a nested key in one record can produce the same path.
        leaves.select(*base_cols, "path", "json_type")
        .distinct()
        .groupBy("dataset", "run_date", "path", "json_type")
        .agg(F.sum("records").alias("records"))
        .withColumn("first_run", first_run)
    )


def export_records_as_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export landed documents as JSON Lines, preserving all fields, and read them back."""
    documents = get_latest_valid_responses(
        read_input(spark, data_dir, "feed_responses")
    )
    exported = export_records(Lake.scratch(spark), documents).read()
    return exported.select(
        *DOCUMENT_KEY, "pos", F.to_json("record").alias("record_json")
    )


def discover_record_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the fields and JSON types in each run's records to detect schema drift."""
    return infer_record_schemas(
        get_latest_valid_responses(read_input(spark, data_dir, "feed_responses"))
    )


def flatten_feature_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested event features into one column per leaf field."""
    return flatten_structs(read_input(spark, data_dir, "quake_features"))
