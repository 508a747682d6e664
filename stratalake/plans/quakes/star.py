"""Event star schema: a date-partitioned fact table with place, alert and type dimensions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.functions.numbers import nan_to_null
from stratalake.functions.text import extract_country
from stratalake.operators.joins import lookup_join
from stratalake.operators.runs import last_load_per_partition
from stratalake.plans.quakes.events import ARRIVAL_ORDER, add_typed_columns
from stratalake.runtime import materialize, run_concurrently
from stratalake.sources import schemas
from stratalake.sources.inputs import read_input
from stratalake.sources.lake import QUAKE_DIMENSIONS, Lake
from stratalake.sources.merges import extend_dimension
from stratalake.sources.tables import Table

# Maps each event label column to its dimension.
DIMENSIONS = {
    "place": schemas.PLACE,
    "alert": schemas.ALERT,
    "type": schemas.EVENT_TYPE,
}

Members = Mapping[str, DataFrame]


def dimension_tables(lake: Lake) -> dict[str, Table]:
    """Return the dimension tables, keyed by label column."""
    return {"place": lake.dim_place, "alert": lake.dim_alert, "type": lake.dim_type}


def read_members(lake: Lake) -> Members:
    """Read the stored members of each dimension, keyed by label column."""
    return {label: table.read() for label, table in dimension_tables(lake).items()}


def get_first_occurrences(
    features: DataFrame, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the first ``arrival`` per ``label``, ``key`` and all but the last ``order`` column.

    This is a numeric minimum, so one scan and one hash aggregation cover all three dimensions.
    """
    *group_columns, seq_column = order
    label_map = F.create_map(
        *(part for label in DIMENSIONS for part in (F.lit(label), label))
    )
    natural_keys = add_typed_columns(features).select(
        *order, F.explode(label_map).alias("label", "key")
    )
    first_occurrences = natural_keys.groupBy("label", "key", *group_columns).agg(
        F.min(seq_column).alias(seq_column)
    )
    return first_occurrences.select(
        "label",
        "key",
        F.col("run_date").alias("first_run"),
        F.struct(*order).alias("arrival"),
    )


def load_dimensions(
    lake: Lake, features: DataFrame, order: Sequence[str] = ARRIVAL_ORDER
) -> None:
    """Insert new places, alerts and types, assigning surrogate keys in order of first occurrence."""
    first_occurrences = materialize(get_first_occurrences(features, order))

    def load_dimension(label: str, table: Table) -> None:
        columns = {
            DIMENSIONS[label].key: F.col("key"),
            "country": extract_country(F.col("key")),
        }
        candidate_members = first_occurrences.filter(
            F.col("label") == label
        ).withColumns(columns)
        extend_dimension(table, candidate_members, DIMENSIONS[label])

    run_concurrently(
        lake.spark,
        (partial(load_dimension, *entry) for entry in dimension_tables(lake).items()),
    )


def with_ids(events: DataFrame, members: Members) -> DataFrame:
    """Replace the three labels with surrogate keys. Unmatched rows are kept with a null key."""
    for label, dimension in DIMENSIONS.items():
        id_lookup = members[label].select(
            F.col(dimension.key).alias(label), dimension.id_column
        )
        events = lookup_join(events, id_lookup, label).drop(label)
    return events


def with_labels(facts: DataFrame, members: Members) -> DataFrame:
    """Replace the three surrogate keys with labels. Unmatched rows are kept with a null label."""
    for label, dimension in DIMENSIONS.items():
        label_lookup = members[label].select(
            dimension.id_column, F.col(dimension.key).alias(label)
        )
        facts = lookup_join(facts, label_lookup, dimension.id_column).drop(
            dimension.id_column
        )
    return facts


def write_days(lake: Lake, events: DataFrame, days: Iterable = ()) -> None:
    """Overwrite the date partitions present in typed ``events`` and clear any others in ``days``.

    Surrogate keys are looked up in the stored dimensions to guarantee referential integrity.
    """
    lineage_defaults = {
        name: F.lit(None)
        for name in schemas.LINEAGE_FIELDS
        if name not in events.columns
    }
    facts = with_ids(events, read_members(lake)).withColumns(lineage_defaults)
    lake.fact_earthquake.replace_within("dt", days, facts)


def load_facts(lake: Lake, features: DataFrame) -> None:
    """Load facts, overwriting each affected date partition with its latest snapshot by run date.

    Every feature with a timestamp produces a fact row.
    """
    events = add_typed_columns(features, nan_to_null)
    write_days(lake, last_load_per_partition(events, "dt", "run_date"))


def load_quake_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the stored place, alert and type dimensions, and list all their members."""
    lake = Lake.scratch(spark).restore(data_dir, *QUAKE_DIMENSIONS)
    load_dimensions(lake, read_input(spark, data_dir, "quake_features"))
    dimension_dfs = (
        members.select(
            F.lit(label).alias("dimension"),
            F.col(DIMENSIONS[label].id_column).alias("member_id"),
            F.col(DIMENSIONS[label].key).alias("member"),
            "country" if label == "place" else F.lit(None).alias("country"),
            F.col("first_run").isNotNull().alias("is_new"),
        )
        for label, members in read_members(lake).items()
    )
    return reduce(DataFrame.unionByName, dimension_dfs)


def load_quake_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all event snapshots into the fact table, overwriting only the affected partitions."""
    lake = Lake.scratch(spark).restore(data_dir, *QUAKE_DIMENSIONS, "fact_earthquake")
    load_facts(lake, read_input(spark, data_dir, "quake_features"))
    return lake.fact_earthquake.read().select(*schemas.QUAKE_FACTS_SCHEMA)
