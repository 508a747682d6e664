"""Flattened, typed views of event features, shared by all event jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratalake.functions.geo import has_valid_coordinates, split_coordinates
from stratalake.functions.numbers import finite
from stratalake.functions.text import region_of
from stratalake.functions.times import day_of, from_epoch_ms
from stratalake.operators.dedupe import last_per_key

ARRIVAL_ORDER = ("run_date", "feature_seq")
VERSION_ORDER = ("updated_ms", "feature_seq")

# Alert levels in ascending severity, and the placeholder for a missing alert.
ALERT_LEVELS = ("green", "yellow", "orange", "red")
UNKNOWN = "unknown"

# Formulas that grow exponentially with the magnitude are only applied within these limits.
PLAUSIBLE_MAGNITUDES = (-5, 10)


def add_typed_columns(
    features: DataFrame, clean: Callable[[Column], Column] | None = finite
) -> DataFrame:
    """Flatten the feature fields into typed columns; Spark prunes any that are unused.

    ``clean`` determines which magnitudes and coordinates are treated as missing. ``alert`` is
    'unknown' where ``reported_alert`` is null, and ``dt`` is the UTC date of ``time``.
    """
    properties = F.col("properties")
    numeric_cols = {
        "magnitude": properties["mag"],
        **split_coordinates(F.col("geometry.coordinates")),
    }
    return features.withColumns(
        {
            "event_id": F.col("id"),
            **{
                name: clean(column) if clean else column
                for name, column in numeric_cols.items()
            },
            **{
                name: properties[name]
                for name in ("tsunami", "sig", "place", "type", "net")
            },
            "time_ms": properties["time"],
            "updated_ms": properties["updated"],
            "time": from_epoch_ms(properties["time"]),
            "updated": from_epoch_ms(properties["updated"]),
            "dt": day_of(properties["time"]),
            "region": region_of(properties["place"]),
            "reported_alert": properties["alert"],
            "alert": F.coalesce(properties["alert"], F.lit(UNKNOWN)),
        }
    )


def current_events(features: DataFrame, *columns: str) -> DataFrame:
    """Return ``event_id`` and the requested typed columns for the latest version of each event.

    Snapshots overlap and resend stale versions, so versions are ordered by update time rather than
    arrival time. Unused columns are pruned from the read and the shuffle.
    """
    versions = add_typed_columns(features).filter(F.col("event_id").isNotNull())
    latest_versions = last_per_key(
        versions.select("event_id", *VERSION_ORDER, *columns),
        ["event_id"],
        VERSION_ORDER,
    )
    return latest_versions.select("event_id", *columns)


def get_geolocated_events(features: DataFrame, *columns: str) -> DataFrame:
    """Return ``current_events`` with valid coordinates, adding ``longitude`` and ``latitude``."""
    return current_events(features, "longitude", "latitude", *columns).filter(
        has_valid_coordinates()
    )
