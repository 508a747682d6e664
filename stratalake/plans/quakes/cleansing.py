"""Optional cleansing of event features. By default, loads keep every type and magnitude."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.functions.numbers import is_finite
from stratalake.plans.quakes.events import add_typed_columns
from stratalake.sources.inputs import read_input
from stratalake.sources.schemas import EVENT_MEASURES


class Cleansing(NamedTuple):
    """Filter settings that jobs pass to ``cleanse``."""

    min_magnitude: float | None = None
    event_types: Sequence[str] | None = None


def cleanse(
    features: DataFrame,
    min_magnitude: float | None = None,
    event_types: Sequence[str] | None = None,
) -> DataFrame:
    """Filter features by ``min_magnitude`` (inclusive) and ``event_types`` (exact match), if given.

    The predicates use the stored fields directly, so they are pushed down to the Parquet reader.
    """
    if min_magnitude is not None:
        magnitude = F.col("properties.mag")
        features = features.filter(
            (magnitude >= float(min_magnitude)) & is_finite(magnitude)
        )
    if event_types is not None:
        features = features.filter(F.col("properties.type").isin(list(event_types)))
    return features


def clean_strong_earthquakes(
    spark: SparkSession,
    data_dir: str,
    min_magnitude: float = 5.0,
    event_types: Sequence[str] = ("earthquake",),
) -> DataFrame:
    """Return earthquakes of magnitude 5 or more, with typed columns and missing alerts filled."""
    features = cleanse(
        read_input(spark, data_dir, "quake_features"), min_magnitude, event_types
    )
    timestamped_events = add_typed_columns(features).filter(
        F.col("time_ms").isNotNull()
    )
    return timestamped_events.select(
        "feature_seq", *EVENT_MEASURES, "place", "alert", "dt"
    )
