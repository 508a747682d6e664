"""Impute an indicator from a country's other indicators using cross-fitted linear regression.

Countries are assigned to folds, and each fold is predicted by a model trained on the other folds.
The error on known values is therefore an out-of-sample estimate of the error on missing values.
All models are fitted from a single pass that sums cross products per fold.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.functions.numbers import array_sum, json_literal
from stratalake.operators.statistics import (
    repartition_deterministically,
    sum_over_batches,
)
from stratalake.plans.indicators.figures import (
    COUNTRY_YEAR_KEY,
    GDP,
    POPULATION,
    build_sparse_panel,
)
from stratalake.plans.indicators.mart import PANEL_METRICS
from stratalake.runtime import materialize
from stratalake.sources.inputs import read_input

NUM_FOLDS = 5
MIN_COVERAGE = 0.05

# Values more than this many interdecile ranges outside [P10, P90] are treated as unit errors.
FENCE_WIDTH = 2.0
RIDGE_PENALTY = 1e-3


def impute(observations: DataFrame, target: str, max_predictors: int = 32) -> DataFrame:
    """Return the ``actual`` value of the ``target`` indicator, if any, and its ``estimate``.

    The result has one row per country and year with positive GDP and population. Up to
    ``max_predictors`` predictors are selected from the indicators that co-occur with the target.
    """
    panel = _build_imputation_panel(observations).withColumn(
        "actual", _indicator_value(target)
    )
    panel = materialize(repartition_deterministically(panel, *COUNTRY_YEAR_KEY))
    predictors = _predictors(_select_predictor_codes(panel, target, max_predictors))
    panel = panel.withColumn("raw", F.array(*predictors))
    panel = panel.withColumn("fold", _assign_fold(panel))
    fold, actual = F.col("fold"), F.col("actual")

    # Compute the target's outlier bounds per model, from its training folds only, to avoid leakage.
    raw_cols = [F.when(fold != held_out, actual) for held_out in range(NUM_FOLDS)]
    raw_cols += [F.col("raw")[index] for index in range(len(predictors))]
    deciles = panel.agg(
        *(F.percentile_approx(x, [0.1, 0.5, 0.9]) for x in raw_cols)
    ).first()
    masked_cols = [
        _mask_outliers(x, col_deciles) for x, col_deciles in zip(raw_cols, deciles)
    ]

    inputs = [F.lit(1.0)]
    for value, col_deciles in zip(masked_cols[NUM_FOLDS:], deciles[NUM_FOLDS:]):
        if col_deciles:
            inputs += [
                F.coalesce(value - col_deciles[1], F.lit(0.0)),
                value.isNull().cast("double"),
            ]

    models = _fit_models(
        panel.filter(actual.isNotNull()).select(*masked_cols[:NUM_FOLDS], *inputs)
    )
    weights = json_literal(models, "array<array<double>>")[fold]
    estimate = array_sum(
        F.zip_with(F.array(*inputs), weights, lambda x, weight: x * weight)
    )
    return panel.select(*COUNTRY_YEAR_KEY, "actual", estimate.alias("estimate"))


def _indicator_value(code: str) -> Column:
    return F.try_element_at("figures", F.lit(code))


def _build_imputation_panel(observations: DataFrame) -> DataFrame:
    return build_sparse_panel(observations).filter(
        (_indicator_value(GDP) > 0) & (_indicator_value(POPULATION) > 0)
    )


def _select_predictor_codes(panel: DataFrame, target: str, limit: int) -> list[str]:
    """Return the indicators that co-occur most often with the target and meet ``MIN_COVERAGE``."""
    labelled = panel.filter(F.col("actual").isNotNull())
    counts = (
        labelled.select(F.explode(F.map_keys("figures")).alias("code"))
        .groupBy("code")
        .count()
    )
    top_codes = counts.orderBy(F.desc("count"), F.col("code") != target, "code").take(
        limit + 1
    )
    return [
        code
        for code, num_rows in top_codes[1:]
        if num_rows >= MIN_COVERAGE * top_codes[0][1]
    ]


def _predictors(codes: Sequence[str]) -> list[Column]:
    """Build predictors from the year and asinh-scaled indicators (logarithmic for large values)."""
    scaled = {code: F.asinh(_indicator_value(code)) for code in sorted(codes)}
    if {GDP, POPULATION} <= scaled.keys():
        scaled[GDP] -= scaled[POPULATION]
    return [F.col("year") / 10, *scaled.values()]


def _assign_fold(panel: DataFrame) -> Column:
    """Hash countries into folds, skipping seeds that put all labelled countries in one fold."""
    labelled = panel.filter(F.col("actual").isNotNull())
    for seed in count():
        fold = F.pmod(F.xxhash64(F.lit(seed), "country_code"), F.lit(NUM_FOLDS)).cast(
            "int"
        )
        is_degenerate = (F.min(fold) == F.max(fold)) & (
            F.min("country_code") < F.max("country_code")
        )
        if not labelled.agg(is_degenerate).first()[0]:
            return fold


def _mask_outliers(value: Column, deciles: Sequence[float] | None) -> Column:
    if not deciles:
        return value
    p10, median, p90 = deciles
    margin = FENCE_WIDTH * (p90 - p10 or abs(median))
    return F.when(value.between(p10 - margin, p90 + margin), value)


def _fit_models(training: DataFrame) -> list[list[float] | None]:
    """Return each fold's ridge regression weights, or None if the other folds have no samples.

    ``training`` has one target column per model, with its held-out fold masked, then the inputs.
    """
    num_inputs = len(training.columns) - NUM_FOLDS

    def compute_cross_products(batch: np.ndarray) -> np.ndarray:
        targets = batch[:, :NUM_FOLDS]
        inputs = batch[:, NUM_FOLDS:]
        train_sets = [
            np.column_stack([inputs, target])[~np.isnan(target)] for target in targets.T
        ]
        return np.stack([rows[:, :-1].T @ rows for rows in train_sets])

    def solve_ridge(gram: np.ndarray, moments: np.ndarray) -> list[float] | None:
        num_rows = gram[0, 0]
        penalty = np.diag([0.0] + [RIDGE_PENALTY * num_rows] * (num_inputs - 1))
        return np.linalg.solve(gram + penalty, moments).tolist() if num_rows else None

    sums = sum_over_batches(
        training, compute_cross_products, (NUM_FOLDS, num_inputs, num_inputs + 1)
    )
    return [solve_ridge(fold_sums[:, :-1], fold_sums[:, -1]) for fold_sums in sums]


def impute_missing_indicator(
    spark: SparkSession, data_dir: str, target: str = PANEL_METRICS["life_years"]
) -> DataFrame:
    """Impute missing country-year values of an indicator, life expectancy by default."""
    return impute(read_input(spark, data_dir, "indicator_observations"), target)
