"""Fit the Omori-Utsu law: after a mainshock, the aftershock rate decays as (t + c) ** -p.

In log time, u = ln(1 + t / c), a delay observed up to a horizon has a truncated exponential
density. The maximum likelihood estimate of p is therefore the value at which the expected sum of u
over a region's delays equals the observed sum. The expected sum is smooth in p: one aggregation
evaluates it at Chebyshev nodes, and barycentric interpolation is accurate to about ten digits.
The fit thus takes a single pass and never collects a region's delays in one place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.functions.numbers import array_sum, json_literal
from stratalake.functions.times import DAY_MS
from stratalake.operators.ordered import scan_groups
from stratalake.plans.quakes.events import current_events
from stratalake.sources.inputs import read_input

OMORI_C_DAYS = 0.05
LOWEST_P, HIGHEST_P = 0.1, 3.0

NUM_CHEBYSHEV_NODES = 32
CHEBYSHEV_ANGLES = [
    math.pi * (index + 0.5) / NUM_CHEBYSHEV_NODES
    for index in range(NUM_CHEBYSHEV_NODES)
]
CHEBYSHEV_NODES = [
    LOWEST_P + (HIGHEST_P - LOWEST_P) * (1 + math.cos(angle)) / 2
    for angle in CHEBYSHEV_ANGLES
]
BARYCENTRIC_WEIGHTS = [
    (-1) ** index * math.sin(angle) for index, angle in enumerate(CHEBYSHEV_ANGLES)
]
BISECTION_ITERATIONS = 40


def fit_decay_by_region(
    features: DataFrame,
    mainshock_magnitude: float = 6,
    max_days: float = 7,
    min_delays: int = 10,
) -> DataFrame:
    """Fit ``decay_p`` to each region's aftershock delays by maximum likelihood.

    Aftershocks are observed until the region's next mainshock, for at most ``max_days``.
    """
    is_strong = F.col("is_strong")
    days = F.col("days")
    events = current_events(features, "region", "time_ms", "magnitude").select(
        "event_id",
        "region",
        "time_ms",
        (F.col("magnitude") >= mainshock_magnitude).eqNullSafe(True).alias("is_strong"),
    )
    # Mainshocks sort last on timestamp ties, so other events only match strictly earlier ones.
    timeline = scan_groups(
        events.dropna(),
        ["region"],
        ["time_ms", "is_strong", "event_id"],
        previous={"shock_ms": F.when(is_strong, F.col("time_ms"))},
    )
    horizon = F.coalesce(F.min(F.when(is_strong, days)), F.lit(max_days))
    mainshocks = (
        timeline.withColumn("days", (F.col("time_ms") - F.col("shock_ms")) / DAY_MS)
        .filter((days > 0) & (days <= max_days))
        .groupBy("region", "shock_ms")
        .agg(
            F.count_if(~is_strong).alias("delays"),
            F.sum(F.when(~is_strong, F.log1p(days / OMORI_C_DAYS))).alias("observed"),
            F.log1p(horizon / OMORI_C_DAYS).alias("horizon"),
        )
        .withColumn(
            "expected",
            F.transform(json_literal(CHEBYSHEV_NODES), _expected_log_delay_sum),
        )
    )
    regions = mainshocks.groupBy("region").agg(
        F.sum("delays").alias("delays"),
        F.sum("observed").alias("observed"),
        F.array(
            *(F.sum(F.col("expected")[index]) for index in range(NUM_CHEBYSHEV_NODES))
        ).alias("curve"),
    )
    return regions.filter(F.col("delays") >= min_delays).select(
        "region",
        "delays",
        _solve_by_bisection(F.col("curve"), F.col("observed")).alias("decay_p"),
    )


def _expected_log_delay_sum(p: Column) -> Column:
    """Return the expected sum of a mainshock's log delays under exponent ``p``."""
    tilt = (1 - p) * F.col("horizon")
    # Near zero the closed form suffers catastrophic cancellation, and a Taylor series suffices.
    fraction = F.when(F.abs(tilt) < 1e-3, 0.5 + tilt / 12).otherwise(
        -1 / F.expm1(-tilt) - 1 / tilt
    )
    return F.col("delays") * F.col("horizon") * fraction


def _solve_by_bisection(curve: Column, observed: Column) -> Column:
    """Use bisection to find the p at which the decreasing ``curve`` is closest to ``observed``."""
    weights = json_literal(BARYCENTRIC_WEIGHTS)
    nodes = json_literal(CHEBYSHEV_NODES)

    def bisect_step(p: Column, iteration: Column) -> Column:
        terms = F.zip_with(weights, nodes, lambda weight, node: weight / (p - node))
        expected = array_sum(
            F.zip_with(terms, curve, lambda term, y: term * y)
        ) / array_sum(terms)
        return p + F.signum(expected - observed) * (HIGHEST_P - LOWEST_P) / F.pow(
            2.0, iteration
        )

    midpoint = F.lit((LOWEST_P + HIGHEST_P) / 2)
    return F.round(
        F.aggregate(
            F.sequence(F.lit(2), F.lit(BISECTION_ITERATIONS)), midpoint, bisect_step
        ),
        10,
    )


def fit_aftershock_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the aftershock decay exponent for each region."""
    return fit_decay_by_region(read_input(spark, data_dir, "quake_features"))
