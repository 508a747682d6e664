"""Insert-only dimensions: each new natural key gets the next surrogate key, which never changes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalake.functions.text import format_surrogate_key, parse_surrogate_key
from stratalake.operators.dedupe import first_per_key
from stratalake.operators.ordered import with_row_numbers


@dataclass(frozen=True)
class Dimension:
    """A dimension's surrogate key column and format, natural key and attributes (name to type)."""

    id_column: str
    key: str
    prefix: str
    width: int
    attributes: Mapping[str, str] = field(default_factory=dict)
    key_type: str = "string"

    @property
    def columns(self) -> dict[str, str]:
        """The dimension table's column names and types, with the surrogate key first."""
        return {self.id_column: "string", self.key: self.key_type, **self.attributes}


def max_surrogate_number(members: DataFrame, dimension: Dimension) -> int:
    """Return the highest surrogate key number in ``members``, or 0 if there are none."""
    key_number = parse_surrogate_key(F.col(dimension.id_column), dimension.prefix)
    return members.agg(F.max(key_number)).first()[0] or 0


def build_new_members(
    members: DataFrame, source_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the rows to insert for natural keys that are missing from ``members``.

    ``source_df`` holds the natural key, the attributes and a sortable ``arrival`` column. A new key
    takes all attributes from its earliest record, including nulls, and surrogate keys are assigned
    in the arrival order of those records. Rows with a null key are ignored.
    """
    candidates = source_df.filter(F.col(dimension.key).isNotNull())
    candidates = candidates.select(dimension.key, *dimension.attributes, "arrival")
    first_seen = first_per_key(candidates, [dimension.key], ["arrival"])
    new_members = first_seen.join(
        members.select(dimension.key), dimension.key, "left_anti"
    )
    order = ["arrival", dimension.key]
    numbered = with_row_numbers(
        new_members, order, "_number", max_surrogate_number(members, dimension)
    )
    surrogate_key = format_surrogate_key(
        F.col("_number"), dimension.prefix, dimension.width
    )
    return numbered.withColumn(dimension.id_column, surrogate_key).select(
        *dimension.columns
    )
