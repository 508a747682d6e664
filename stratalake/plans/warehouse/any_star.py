"""Apply the load pattern of the two built-in star schemas to a user-supplied table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.functions.times import timestamp_literal
from stratalake.operators.dimensions import Dimension
from stratalake.operators.joins import lookup_join
from stratalake.sources.inputs import read_input
from stratalake.sources.lake import Lake
from stratalake.sources.merges import extend_dimension
from stratalake.sources.tables import Table


@dataclass(frozen=True)
class StarSchema:
    """Star schema definition: name, dimensions, fact partition column and arrival order columns."""

    name: str
    dimensions: Sequence[Dimension]
    partition_by: str
    arrival_order: Sequence[str]


def load_star(lake: Lake, star: StarSchema, batch: DataFrame) -> Table:
    """Insert new dimension members, look up surrogate keys and overwrite the batch's partitions.

    All columns except dimension keys and attributes become fact measures. A row with a null
    partition value still adds its keys to the dimensions but produces no fact row.
    """
    incoming = batch.withColumn("arrival", F.struct(*star.arrival_order))
    facts = batch.filter(F.col(star.partition_by).isNotNull())
    for dimension in star.dimensions:
        dim_table = lake.table(
            f"silver/{star.name}/dim_{dimension.key}", dimension.columns
        )
        extend_dimension(dim_table, incoming, dimension)
        lookup = dim_table.read().select(dimension.key, dimension.id_column)
        facts = lookup_join(facts, lookup, dimension.key).drop(
            dimension.key, *dimension.attributes
        )
    fact_table = lake.table(
        f"silver/{star.name}/facts", dict(facts.dtypes), star.partition_by
    )
    fact_table.replace_partitions(facts)
    return fact_table


def load_star_from_any_table(
    spark: SparkSession,
    data_dir: str,
    first_batch_end: datetime = datetime(2024, 1, 20),
    second_batch_start: datetime = datetime(2024, 1, 15, 12),
) -> DataFrame:
    """Load a user event log into a star schema in two overlapping batches."""
    user_dim = Dimension(
        "user_key", "user_id", prefix="USR-", width=4, key_type="bigint"
    )
    star = StarSchema(
        "user_events", [user_dim], partition_by="dt", arrival_order=["event_id"]
    )
    events = read_input(spark, data_dir, "events").select(
        "event_id", "ts", "value", "user_id", F.col("ts").cast("date").alias("dt")
    )
    lake = Lake.scratch(spark)
    load_star(
        lake, star, events.filter(F.col("ts") < timestamp_literal(first_batch_end))
    )
    fact_table = load_star(
        lake, star, events.filter(F.col("ts") >= timestamp_literal(second_batch_start))
    )
    return fact_table.read().select("event_id", "ts", "value", "user_key", "dt")
