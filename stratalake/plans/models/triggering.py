"""A self-exciting (Hawkes) model of seismicity on a grid of map cells and days, and its forecast.

A cell's expected daily event count is the sum of

* a constant base rate (``floor``) shared by all cells,
* a background rate proportional to the fraction of other days on which the cell was active, and
* a contribution from every recent event in the same or a neighbouring cell, which depends on that
  event's magnitude band, age and location (same or neighbouring cell).

The contributions are free parameters, as in Marsan and Lengline (2008), fitted by maximum
Poisson likelihood. Events are pre-aggregated by cell and day, so downstream work is bounded by
the grid size and date range, however dense a swarm is.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratalake.functions.geo import grid_cell, wrap_cell_x
from stratalake.functions.numbers import json_literal
from stratalake.functions.times import EPOCH, to_epoch_day
from stratalake.operators.joins import lookup_join
from stratalake.operators.poisson import fit_additive_rates
from stratalake.plans.quakes.events import get_geolocated_events
from stratalake.runtime import materialize
from stratalake.sources.inputs import read_input

CELL_KEY = ("cell_x", "cell_y")

# Inclusive band boundaries: lower bounds for magnitude, upper bounds for age in days.
MAGNITUDE_BANDS = (5.0, 6.0, 7.0)
AGE_BANDS = (1, 3, 7, 28)
LOOKBACK_DAYS = AGE_BANDS[-1]
AGE_BAND_LOOKUP = np.searchsorted(AGE_BANDS, np.arange(1, LOOKBACK_DAYS + 1))
KERNEL_SHAPE = (len(MAGNITUDE_BANDS) + 1, 2, len(AGE_BANDS))
NUM_NEIGHBOURS = 8


@dataclass(frozen=True)
class TriggerModel:
    """Fitted daily event rates.

    ``kernel`` holds per-event rates, indexed by magnitude band, same/neighbour cell and age band.
    """

    floor: float
    background: float
    kernel: np.ndarray
    band_shares: np.ndarray
    observed_days: int

    def family_sizes(self, days: int) -> np.ndarray:
        """Return the expected cluster size for an event on each day of a ``days``-day horizon.

        The size includes the event itself and its descendants within the horizon.
        """
        neighbourhood_kernel = self.kernel[:, 0] + NUM_NEIGHBOURS * self.kernel[:, 1]
        rate_by_age = (self.band_shares @ neighbourhood_kernel)[AGE_BAND_LOOKUP]
        sizes = np.ones(days)
        for day in reversed(range(days)):
            later_sizes = sizes[day + 1 : day + 1 + LOOKBACK_DAYS]
            sizes[day] += rate_by_age[: len(later_sizes)] @ later_sizes
        return sizes

    def descendants(self, days: int) -> np.ndarray:
        """Return an observed event's expected number of descendants over the next ``days`` days.

        The result is indexed by magnitude band, same/neighbour cell and event age.
        """
        daily_kernel = np.pad(
            self.kernel[..., AGE_BAND_LOOKUP], [(0, 0), (0, 0), (0, days - 1)]
        )
        return sliding_window_view(daily_kernel, days, axis=-1) @ self.family_sizes(
            days
        )


def count_daily_cell_events(features: DataFrame, cell_degrees: float) -> DataFrame:
    """Count ``events`` by grid cell, epoch ``day`` and magnitude ``band``."""
    band = sum(
        (F.col("magnitude") >= bound).eqNullSafe(True).cast("int")
        for bound in MAGNITUDE_BANDS
    )
    return (
        get_geolocated_events(features, "time_ms", "magnitude")
        .dropna(subset="time_ms")
        .withColumns(grid_cell(cell_degrees))
        .groupBy(
            *CELL_KEY, to_epoch_day(F.col("time_ms")).alias("day"), band.alias("band")
        )
        .agg(F.count("*").alias("events"))
    )


def fit_trigger_model(counts: DataFrame, cell_degrees: float) -> TriggerModel:
    """Fit the model to the output of ``count_daily_cell_events``.

    Days with no events in any cell are treated as unobserved.
    """
    daily_counts = counts.groupBy("day", "band").sum("events").collect()
    observed_days = {day for day, _, _ in daily_counts}
    band_counts = np.zeros(KERNEL_SHAPE[0])
    kernel_exposure = np.zeros(KERNEL_SHAPE)
    for day, band, count in daily_counts:
        band_counts[band] += count
        for age, age_band in enumerate(AGE_BAND_LOOKUP, start=1):
            if day + age in observed_days:
                kernel_exposure[band, :, age_band] += (count, NUM_NEIGHBOURS * count)
    if not observed_days:
        return TriggerModel(0.0, 0.0, kernel_exposure, band_counts, 1)

    active_cell_days = materialize(
        _compute_exposures(counts, cell_degrees, len(observed_days))
    )
    # Total exposure per model term over all cell-days, including those with no events.
    total_cell_days = np.prod(_grid_shape(cell_degrees)) * len(observed_days)
    total_exposure = np.maximum(
        [total_cell_days, active_cell_days.count(), *kernel_exposure.ravel()], 1
    )

    initial_guess = band_counts.sum() * np.array(
        [0.05, 0.45, *np.full(kernel_exposure.size, 0.5 / kernel_exposure.size)]
    )
    rates = fit_additive_rates(active_cell_days, total_exposure, initial_guess)
    (floor, background), kernel = rates[:2].tolist(), rates[2:].reshape(KERNEL_SHAPE)
    return TriggerModel(
        floor, background, kernel, band_counts / band_counts.sum(), len(observed_days)
    )


def _grid_shape(cell_degrees: float) -> tuple[int, int]:
    """Return the grid's column and row counts, including the extra row for latitude 90."""
    return int(360 / cell_degrees), int(90 // cell_degrees - -90 // cell_degrees) + 1


def _build_cell_grid(spark: SparkSession, cell_degrees: float) -> DataFrame:
    num_cols, num_rows = _grid_shape(cell_degrees)
    return spark.range(num_cols * num_rows).select(
        (F.col("id") % num_cols - num_cols // 2).cast("int").alias("cell_x"),
        (F.floor(F.col("id") / num_cols) + int(-90 // cell_degrees))
        .cast("int")
        .alias("cell_y"),
    )


def _expand_to_neighbours(counts: DataFrame, cell_degrees: float) -> DataFrame:
    """Replicate each count to its own cell and its eight neighbours.

    ``source`` encodes the magnitude band and whether the count comes from a neighbouring cell.
    """
    offsets = F.explode(F.sequence(F.lit(-1), F.lit(1)))
    east, north = F.col("east"), F.col("north")
    return (
        counts.withColumn("east", offsets)
        .withColumn("north", offsets)
        .select(
            wrap_cell_x(F.col("cell_x") + east, cell_degrees).alias("cell_x"),
            (F.col("cell_y") + north).alias("cell_y"),
            F.col("day").alias("source_day"),
            (2 * F.col("band") + ((east != 0) | (north != 0)).cast("int")).alias(
                "source"
            ),
            F.col("events").cast("double").alias("amount"),
        )
    )


def _compute_exposures(
    counts: DataFrame, cell_degrees: float, num_observed_days: int
) -> DataFrame:
    """Return one row per active cell-day: ``events``, then one exposure column per model term."""
    other_active_days = F.count("*").over(Window.partitionBy(*CELL_KEY)) - 1
    targets = (
        counts.groupBy(*CELL_KEY, "day")
        .agg(F.sum("events").alias("events"))
        .withColumn("activity", other_active_days / max(num_observed_days - 1, 1))
        .withColumn("period", F.floor(F.col("day") / LOOKBACK_DAYS))
    )
    period = F.floor(F.col("source_day") / LOOKBACK_DAYS)
    sources = _expand_to_neighbours(counts, cell_degrees).withColumn(
        "period", F.explode(F.sequence(period, period + 1))
    )
    age = F.col("day") - F.col("source_day")
    is_recent = age.between(1, LOOKBACK_DAYS)
    age_band = F.get(json_literal(AGE_BAND_LOOKUP.tolist(), "array<int>"), age - 1)
    kernel_index = (F.col("source") * len(AGE_BANDS) + age_band).alias("cause")
    exposure_map = F.map_from_entries(
        F.collect_list(F.struct("cause", "amount"))
    ).alias("amounts")
    # Size estimates miss the 18x row explosion, so hint a sort-merge join to prevent a broadcast.
    trigger_exposures = (
        lookup_join(
            targets, sources.hint("merge"), [*CELL_KEY, "period"], "inner", is_recent
        )
        .groupBy(*CELL_KEY, "day", kernel_index)
        .agg(F.sum("amount").alias("amount"))
        .groupBy(*CELL_KEY, "day")
        .agg(exposure_map)
    )
    trigger_exprs = (
        f"coalesce(amounts[{index}], 0)" for index in range(np.prod(KERNEL_SHAPE))
    )
    exposures = targets.join(trigger_exposures, [*CELL_KEY, "day"], "left")
    return exposures.selectExpr("events", "1 AS floor", "activity", *trigger_exprs)


def forecast_cells(
    features: DataFrame,
    as_of: date | None = None,
    days: int = 7,
    cell_degrees: float = 1.0,
) -> DataFrame:
    """Forecast each grid cell's expected event count for the ``days`` days after ``as_of``.

    Only events up to ``as_of`` (default: the latest run date) are used. ``background_events``
    occur independently of observed events, while ``triggered_events`` are caused by them. Both
    include secondary triggering, which is attributed to the same cell.
    """
    as_of = as_of or features.agg(F.max("run_date")).first()[0] or EPOCH.date()
    as_of_day = (as_of - EPOCH.date()).days
    counts = materialize(
        count_daily_cell_events(features, cell_degrees).filter(
            F.col("day") <= as_of_day
        )
    )
    model = fit_trigger_model(counts, cell_degrees)

    flat_index = F.col("source") * LOOKBACK_DAYS + as_of_day - F.col("source_day")
    descendants_per_event = json_literal(model.descendants(days).ravel().tolist())[
        flat_index
    ]
    triggered = (
        _expand_to_neighbours(
            counts.filter(F.col("day") > as_of_day - LOOKBACK_DAYS), cell_degrees
        )
        .groupBy(*CELL_KEY)
        .agg(F.sum(F.col("amount") * descendants_per_event).alias("triggered_events"))
    )
    active_days = counts.groupBy(*CELL_KEY).agg(
        F.count_distinct("day").alias("active_days")
    )

    daily_rate = (
        model.floor + model.background * F.col("active_days") / model.observed_days
    )
    return (
        _build_cell_grid(features.sparkSession, cell_degrees)
        .join(active_days, list(CELL_KEY), "left")
        .join(triggered, list(CELL_KEY), "left")
        .fillna(0)
        .select(
            *CELL_KEY,
            F.lit(as_of + timedelta(days=1)).alias("first_day"),
            F.lit(as_of + timedelta(days=days)).alias("last_day"),
            (daily_rate * float(model.family_sizes(days).sum())).alias(
                "background_events"
            ),
            "triggered_events",
        )
        .withColumn(
            "expected_events", F.col("background_events") + F.col("triggered_events")
        )
    )


def forecast_aftershock_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a self-exciting model and forecast next week's event count for every grid cell."""
    return forecast_cells(read_input(spark, data_dir, "quake_features"))
