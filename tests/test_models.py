"""Test models against held-out data, brute force and ground truth, and check for data leakage."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratalake.functions.times import DAY_MS, EPOCH
from stratalake.plans.indicators.figures import GDP, POPULATION
from stratalake.plans.models import (
    decay,
    economies,
    event_labels,
    imputation,
    triggering,
)
from stratalake.sources.inputs import read_input
from tests.builders import feature, features, iso_to_epoch_ms, observation, observations
from tests.comparison import assert_rows, to_sorted_tuples

PAST = iso_to_epoch_ms("2023-12-31T23:59:59.999")
NEW = iso_to_epoch_ms("2024-01-01")
LIFE = "ZQ.LIFE.YRS"


@pytest.fixture
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def estimate_p_by_max_likelihood(
    event_times: list[int], mainshock_times: list[int]
) -> tuple[int, float]:
    """Return the delay count and the maximum-likelihood decay exponent, found by ternary search."""
    delays = []
    for time in event_times:
        if prior_mainshocks := [shock for shock in mainshock_times if shock < time]:
            start = max(prior_mainshocks)
            end = min(
                [
                    start + 7 * DAY_MS,
                    *(shock for shock in mainshock_times if shock > start),
                ]
            )
            if time <= end:
                delays.append(
                    ((time - start) / DAY_MS + 0.05, (end - start) / DAY_MS + 0.05)
                )

    def log_likelihood(p: float) -> float:
        return math.fsum(
            -p * math.log(t) - math.log((end ** (1 - p) - 0.05 ** (1 - p)) / (1 - p))
            for t, end in delays
        )

    low, high = 0.1, 3.0
    while high - low > 1e-8:
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        low, high = (
            (left, high)
            if log_likelihood(left) < log_likelihood(right)
            else (low, right)
        )
    return len(delays), low


@pytest.mark.usefixtures("many_tasks")
def test_decay_exponent_maximizes_the_likelihood(spark):
    rng = random.Random(5)
    mainshock_times = [-DAY_MS, 0, 0, 1, 2 * DAY_MS, 20 * DAY_MS]
    times_by_region = {
        "": [
            *mainshock_times,
            9 * DAY_MS,
            *(int(rng.random() ** 4 * 30 * DAY_MS) for _ in range(300)),
        ],
        "steep": [20 * DAY_MS + n for n in range(1, 12)],
        "fast": [20 * DAY_MS + 1 + int(rng.expovariate(5) * DAY_MS) for _ in range(40)],
        "flat": [27 * DAY_MS - n for n in range(10)],
        "few": [*range(1, 10), -2 * DAY_MS, 28 * DAY_MS],
    }

    def choose_magnitude(position: int) -> float | None:
        return (
            6.0
            if position < len(mainshock_times)
            else rng.choice([5.9, None, math.inf])
        )

    rows = [
        feature(f"{region}{n}", place=f"A,{region}", time=time, mag=choose_magnitude(n))
        for region, times in times_by_region.items()
        for n, time in enumerate(mainshock_times + times)
    ]
    fits = {
        region: fit
        for region, *fit in decay.fit_decay_by_region(features(spark, rows)).collect()
    }
    assert fits.keys() == times_by_region.keys() - {"few"}
    for region, fit in fits.items():
        assert fit == pytest.approx(
            estimate_p_by_max_likelihood(times_by_region[region], mainshock_times),
            abs=1e-6,
        )
    assert (fits["steep"][1], fits["flat"][1]) == (3.0, 0.1)


def test_held_out_alert_accuracy_beats_majority_baseline(spark, data_dir):
    scored_pdf = event_labels.predict_alert_level(spark, data_dir).toPandas()
    assert scored_pdf.predicted_alert.notna().all()
    labelled_pdf = scored_pdf.dropna()
    accuracy = (labelled_pdf.actual_alert == labelled_pdf.predicted_alert).mean()
    assert (
        accuracy >= 0.83
        and accuracy > labelled_pdf.actual_alert.value_counts(normalize=True).max()
    )


@pytest.mark.parametrize(
    ("past_alert", "predicted"), [("orange", "orange"), ("ORANGE", None)]
)
def test_alert_predictions_use_only_training_labels(spark, past_alert, predicted):
    rows = [
        feature("past", time=PAST, mag=6.0, alert=past_alert),
        feature("new", time=NEW, mag=6.0, alert="red"),
        feature("bare", None, time=NEW, mag=1.0),
        feature("unmeasured", time=NEW, mag=math.nan),
    ]
    predictions_df = event_labels.predict_alerts(features(spark, rows))
    assert_rows(predictions_df, [("new", "red", predicted), ("bare", None, predicted)])


def test_scores_are_independent_of_held_out_labels_and_partitioning(spark, data_dir):
    events_df = read_input(spark, data_dir, "quake_features")
    event_type = F.when(F.col("properties.time") >= NEW, "blast").otherwise(
        F.col("properties.type")
    )
    relabelled_df = events_df.withColumn(
        "properties", F.col("properties").withField("type", event_type)
    )
    before_df, after_df = (
        event_labels.score_non_earthquakes(df).drop("is_other")
        for df in (events_df, relabelled_df.repartition(5))
    )
    assert_rows(after_df, to_sorted_tuples(before_df))


def test_non_earthquake_classifier_meets_held_out_auc_threshold(spark, data_dir):
    scored_pdf = event_labels.classify_non_earthquakes(spark, data_dir).toPandas()
    assert scored_pdf.score.between(0, 1).all()
    non_quake_scores, quake_scores = (
        scored_pdf.score[scored_pdf.is_other.eq(label)].to_numpy()
        for label in (True, False)
    )
    assert (np.sign(non_quake_scores[:, None] - quake_scores).mean() + 1) / 2 >= 0.9


def test_events_with_missing_fields_are_scored_without_training_data(spark):
    rows = [
        feature("padded", (math.inf, 0.0, math.nan), time=NEW, type="\tEarthQuake "),
        feature("blank", None, time=NEW, type=""),
        feature("untyped", time=NEW),
    ]
    scored_df = event_labels.score_non_earthquakes(features(spark, rows))
    assert_rows(
        scored_df,
        [("padded", False, 0.5), ("blank", True, 0.5), ("untyped", None, 0.5)],
    )


def test_gdp_forecasts_beat_last_value_baseline(spark, data_dir):
    forecasts_pdf = economies.forecast_gdp(spark, data_dir).toPandas().dropna()
    forecast_error, baseline_error = (
        np.log(forecasts_pdf[column] / forecasts_pdf.actual).abs().median()
        for column in ("forecast", "baseline")
    )
    assert len(forecasts_pdf) >= 100 and forecast_error <= 0.7 * baseline_error


def test_gdp_forecast_ignores_gaps_unit_errors_and_future_values(spark):
    history = {
        year: 1.05 ** (year - 2000)
        for year in range(2000, 2021)
        if year not in (2004, 2018)
    }
    history.update({2010: 1e-3, 2020: 1000 * history[2020], 2021: 77.0, 2022: -1.0})
    rows = [observation("A", GDP, year, value) for year, value in history.items()]
    rows += [observation("short", GDP, year, 1.0) for year in range(2012, 2024)]
    assert_rows(
        economies.compute_gdp_forecasts(observations(spark, rows)),
        [
            ("A", year, 1.05 ** (year - 2000), actual, history[2020])
            for year, actual in ((2021, 77.0), (2022, None), (2023, None))
        ],
    )


def test_peer_groups_are_compact_and_stable(spark, data_dir):
    countries_pdf = economies.cluster_economies(spark, data_dir).toPandas()
    points = countries_pdf[list(economies.CLUSTER_FEATURES)].to_numpy()
    points = (points - points.mean(0)) / points.std(0)
    assert set(countries_pdf.cluster) == {0, 1, 2, 3}
    centroids = np.array(
        [points[countries_pdf.cluster == cluster].mean(0) for cluster in range(4)]
    )
    nearest_cluster = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest_cluster == countries_pdf.cluster).mean() >= 0.95
    assert ((points - centroids[countries_pdf.cluster]) ** 2).sum() <= 0.6 * (
        points**2
    ).sum()


@pytest.mark.parametrize("countries", [1, 2])
def test_peer_groups_with_fewer_countries_than_clusters(spark, countries):
    rows = [
        observation(str(country), code, year, value)
        for country in range(countries)
        for year, gdp in ((2000, 1.0), (2004, math.e), (2005, 0.0))
        for code, value in ((GDP, gdp * math.exp(country)), (POPULATION, 1.0))
    ]
    expected = [(str(n), n + 1.0, 0.0, 0.25, n) for n in range(countries)]
    assert_rows(economies.assign_peer_groups(observations(spark, rows)), expected)


def test_imputation_beats_median_baseline(spark, data_dir):
    imputed_pdf = imputation.impute_missing_indicator(spark, data_dir).toPandas()
    assert np.isfinite(imputed_pdf.estimate).all()
    labelled_pdf = imputed_pdf.dropna()
    baseline_error = (labelled_pdf.actual - labelled_pdf.actual.median()).abs().median()
    assert (
        len(labelled_pdf) >= 300
        and (labelled_pdf.estimate - labelled_pdf.actual).abs().median()
        <= 0.75 * baseline_error
    )


def test_imputation_selects_predictors_from_data(spark):
    rows = [
        observation(f"C{n}", code, 2020, value)
        for n in range(40)
        for code, value in {
            GDP: 5,
            POPULATION: 5,
            "ANY.CODE": np.sinh(n / 9),
            LIFE: 50 + n,
        }.items()
    ]
    imputed_pdf = imputation.impute(observations(spark, rows), LIFE).toPandas()
    assert (imputed_pdf.estimate - imputed_pdf.actual).abs().max() < 0.1


def test_imputation_does_not_leak_targets_from_same_country(spark):
    def impute_by_country(targets: dict[str, float]) -> dict:
        rows = [
            observation(c, code, 2020, 5.0) for c in "ABC" for code in (GDP, POPULATION)
        ]
        rows += [
            observation(country, LIFE, 2020, value)
            for country, value in targets.items()
        ]
        imputed_df = imputation.impute(observations(spark, rows), LIFE)
        return dict(to_sorted_tuples(imputed_df.select("country_code", "estimate")))

    assert impute_by_country({}) == {"A": None, "B": None, "C": None}
    one_label_estimates = impute_by_country({"A": 70.0})
    assert one_label_estimates.pop(
        "A"
    ) is None and one_label_estimates == pytest.approx({"B": 70.0, "C": 70.0})
    two_label_estimates = impute_by_country({"A": 70.0, "B": 50.0})
    assert (two_label_estimates["A"], two_label_estimates["B"]) == pytest.approx(
        (50.0, 70.0)
    )


def test_triggering_forecast_beats_constant_rate_baseline_on_held_out_week(
    spark, data_dir
):
    events_df = read_input(spark, data_dir, "quake_features")
    as_of = date(2024, 2, 2)
    as_of_day = (as_of - EPOCH.date()).days
    cell_cols = ["cell_x", "cell_y"]
    forecast = (
        triggering.forecast_cells(events_df, as_of)
        .toPandas()
        .set_index(cell_cols)
        .expected_events
    )
    counts_pdf = triggering.count_daily_cell_events(events_df, 1.0).toPandas()

    def sum_events_by_cell(pdf):
        return pdf.groupby(cell_cols).events.sum().reindex(forecast.index, fill_value=0)

    history_pdf = counts_pdf[counts_pdf.day <= as_of_day]
    actual = sum_events_by_cell(
        counts_pdf[counts_pdf.day.between(as_of_day + 1, as_of_day + 7)]
    )
    baseline = (
        7 * sum_events_by_cell(history_pdf) / history_pdf.day.nunique() + forecast.min()
    )
    log_likelihoods = [
        (actual * np.log(rates) - rates).sum() for rates in (forecast, baseline)
    ]
    assert len(forecast) == 360 * 181 and forecast.index.is_unique
    assert (
        log_likelihoods[0] > log_likelihoods[1]
        and 0.5 < forecast.sum() / actual.sum() < 2
    )


def test_recent_mainshock_raises_forecast_across_antimeridian(spark):
    rows = [
        feature(f"quiet{day}", (0.5, 0.5), time=day * DAY_MS, mag=3.0)
        for day in range(120)
    ]
    for shock_index, day in enumerate([*range(0, 80, 4), 119]):
        latitude = 3.0 * shock_index
        rows.append(
            feature(
                f"shock{shock_index}", (179.5, latitude), time=day * DAY_MS, mag=7.5
            )
        )
        rows += [
            feature(
                f"after{shock_index}-{n}", (180.0, latitude), time=(day + 1) * DAY_MS
            )
            for n in range(16)
        ]
    forecast_df = triggering.forecast_cells(
        features(spark, rows), EPOCH.date() + timedelta(119)
    )
    antimeridian_df = forecast_df.where(
        (F.col("cell_x") == -180) & F.col("cell_y").isin(30, 60)
    )
    triggered = dict(
        to_sorted_tuples(antimeridian_df.select("cell_y", "triggered_events"))
    )
    # Each of the eight adjacent cells expects two events, of which 21 in 461 trigger further events.
    cascade_multiplier = sum((16 * 21 / 461) ** generation for generation in range(7))
    assert triggered[30] == 0 and triggered[60] == pytest.approx(
        2 * cascade_multiplier, rel=0.01
    )
