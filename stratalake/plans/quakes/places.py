"""Place dimension enrichment: parse descriptions and deduplicate spelling variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.functions.text import (
    fold,
    parse_surrogate_key,
    region_of,
    normalize_whitespace,
    strip,
)
from stratalake.operators.joins import lookup_join
from stratalake.runtime import materialize
from stratalake.sources.inputs import read_input
from stratalake.sources.lake import Lake
from stratalake.sources.schemas import PLACE, QUAKE_FACTS_SCHEMA
from stratalake.sources.tables import Table

# Captures distance, bearing and locality, as in "12 km NNE of Town".
RELATIVE_POSITION_PATTERN = r"(?s)\A([0-9]{1,9}) ?km ([NESW]{1,3}) of (.+)\z"


def parse_places(features: DataFrame) -> DataFrame:
    """Return one row per distinct place, parsed into distance, bearing, locality and region."""
    place = F.col("place")
    first_segment = F.col("head")
    distance, bearing, locality = (
        F.nullif(
            F.regexp_extract(first_segment, RELATIVE_POSITION_PATTERN, group), F.lit("")
        )
        for group in (1, 2, 3)
    )
    return (
        features.groupBy("properties.place")
        .agg(F.count("*").alias("features"))
        .filter(place.isNotNull())
        .withColumn(
            "head", F.when(place.contains(","), strip(F.substring_index(place, ",", 1)))
        )
        .select(
            place,
            distance.cast("int").alias("distance_km"),
            bearing.alias("bearing"),
            F.coalesce(strip(locality), first_segment).alias("locality"),
            region_of(place).alias("region"),
            "features",
        )
    )


def place_survivors(places: DataFrame, facts: DataFrame) -> DataFrame:
    """Map each place to the oldest matching member, ignoring case, spacing and Unicode form."""
    fact_counts = facts.groupBy("place_id").agg(F.count("*").alias("facts"))
    members = materialize(
        places.select(
            "place_id", normalize_whitespace(fold(F.col("place"))).alias("spelling")
        )
        .join(fact_counts, "place_id", "left")
        .fillna(0, "facts")
    )
    spelling_groups = members.groupBy("spelling").agg(
        F.min_by(
            "place_id", parse_surrogate_key(F.col("place_id"), PLACE.prefix)
        ).alias("survivor_id"),
        F.count("*").alias("group_size"),
        F.sum("facts").alias("group_facts"),
    )
    return lookup_join(members, spelling_groups, "spelling").select(
        "place_id", "survivor_id", "group_size", "facts", "group_facts"
    )


def merge_spellings(
    lake: Lake, places: DataFrame, facts: DataFrame
) -> tuple[Table, Table]:
    """Write the survivor ID mapping and a copy of the facts remapped to those IDs.

    Null and unmatched IDs are left unchanged, and the fact row count is preserved.
    """
    survivors = place_survivors(places, facts)
    mapping_table = lake.table("silver/place_survivors", dict(survivors.dtypes))
    mapping_table.replace(survivors)

    changed_ids = mapping_table.read().filter(F.col("place_id") != F.col("survivor_id"))
    joined_facts = lookup_join(
        facts, changed_ids.select("place_id", "survivor_id"), "place_id"
    )
    merged_table = lake.table("silver/fact_earthquake_merged", QUAKE_FACTS_SCHEMA, "dt")
    merged_table.replace(
        joined_facts.withColumn("place_id", F.coalesce("survivor_id", "place_id"))
    )
    return mapping_table, merged_table


def parse_place_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse free-text place descriptions into distance, bearing, locality and region."""
    return parse_places(read_input(spark, data_dir, "quake_features"))


def merge_place_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap facts to one survivor ID per group of spelling variants and return the mapping."""
    places = read_input(spark, data_dir, "stored_places")
    facts = read_input(spark, data_dir, "stored_quake_facts")
    mapping_table, _ = merge_spellings(Lake.scratch(spark), places, facts)
    return mapping_table.read()
