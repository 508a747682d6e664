"""Country-level economic models: GDP forecasting and peer group clustering."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.functions.numbers import array_median
from stratalake.plans.indicators.figures import (
    GDP,
    get_valid_country_years,
    build_metric_panel,
    gdp_per_capita,
)
from stratalake.runtime import materialize, run_concurrently
from stratalake.sources.inputs import read_input

# Growth is measured between observations this many apart; the level uses the last few observations.
GROWTH_STRIDE = 4
LEVEL_WINDOW_SIZE = 3

# Clamp log values to this magnitude so that exp() does not overflow or underflow a double.
MAX_LOG = 700.0

CLUSTER_FEATURES = ("log_income", "log_population", "growth")


def compute_gdp_forecasts(
    observations: DataFrame,
    cutoff_year: int = 2020,
    horizon: int = 3,
    min_observations: int = 10,
) -> DataFrame:
    """Forecast each country's GDP after ``cutoff_year``, alongside the ``actual`` value.

    The forecast extrapolates an exponential trend. Its growth rate and starting level are medians,
    so it is robust to missing years and to a value in the wrong unit, even the latest one.
    """
    is_training = F.col("year") <= cutoff_year
    history = F.col("history")
    slope = F.col("slope")
    point = F.struct("year", F.log("gdp").alias("log_gdp"), "gdp")
    countries = (
        build_metric_panel(observations, {"gdp": GDP})
        .filter((F.col("gdp") > 0) & (F.col("year") <= cutoff_year + horizon))
        .groupBy("country_code")
        .agg(
            F.sort_array(F.collect_list(F.when(is_training, point))).alias("history"),
            F.collect_list(F.when(~is_training, F.struct("year", "gdp"))).alias(
                "later"
            ),
        )
        .filter(F.size(history) >= max(min_observations, GROWTH_STRIDE + 1))
    )
    num_pairs = F.size(history) - GROWTH_STRIDE
    slopes = F.zip_with(
        F.slice(history, 1, num_pairs),
        F.slice(history, 1 + GROWTH_STRIDE, num_pairs),
        lambda start, end: (end["log_gdp"] - start["log_gdp"])
        / (end["year"] - start["year"]),
    )
    levels = F.transform(
        F.slice(history, -LEVEL_WINDOW_SIZE, LEVEL_WINDOW_SIZE),
        lambda obs: obs["log_gdp"] + slope * (F.col("year") - obs["year"]),
    )
    forecast = F.exp(
        F.least(F.greatest(array_median(levels), F.lit(-MAX_LOG)), F.lit(MAX_LOG))
    )
    years = F.sequence(
        F.lit(cutoff_year + 1).cast("bigint"), F.lit(cutoff_year + horizon)
    )
    return (
        countries.withColumn("slope", array_median(slopes))
        .withColumn("year", F.explode(years))
        .select(
            "country_code",
            "year",
            forecast.alias("forecast"),
            F.try_element_at(F.map_from_entries("later"), "year").alias("actual"),
            F.element_at(history, -1)["gdp"].alias("baseline"),
        )
    )


def assign_peer_groups(
    observations: DataFrame, k: int = 4, num_runs: int = 3
) -> DataFrame:
    """Return each country's income, population, growth and k-means ``cluster`` on their z-scores.

    The lowest-cost model of ``num_runs`` is kept, and clusters are numbered by ascending income.
    """
    log_income = F.coalesce(
        F.log(gdp_per_capita()), F.log("gdp_usd") - F.log("population")
    )
    profile = F.struct(
        "year",
        log_income.alias("log_income"),
        F.log("population").alias("log_population"),
    )
    first, last = F.col("first"), F.col("last")
    growth = (last["log_income"] - first["log_income"]) / (last["year"] - first["year"])
    countries = materialize(
        get_valid_country_years(observations)
        .groupBy("country_code")
        .agg(F.min(profile).alias("first"), F.max(profile).alias("last"))
        .filter(last["year"] > first["year"])
        .select(
            "country_code",
            "last.log_income",
            "last.log_population",
            growth.alias("growth"),
        )
    )
    # k-means cannot form more clusters than there are distinct points.
    k = countries.select(*CLUSTER_FEATURES).distinct().limit(k).count()
    if k < 2:
        return countries.withColumn("cluster", F.lit(0))

    stats = countries.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in CLUSTER_FEATURES)
    )
    z_scores = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(CLUSTER_FEATURES, stats.first())
    ]
    points = countries.withColumn("features", array_to_vector(F.array(*z_scores)))
    estimators = (
        KMeans(k=k, seed=seed, maxIter=50, tol=0.02) for seed in range(num_runs)
    )
    models = run_concurrently(
        points.sparkSession, (partial(kmeans.fit, points) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    incomes = [centroid[0] for centroid in best_model.clusterCenters()]
    clusters_by_income = F.lit(sorted(range(len(incomes)), key=incomes.__getitem__))
    cluster = (F.array_position(clusters_by_income, F.col("prediction")) - 1).cast(
        "int"
    )
    return best_model.transform(points).select(
        *countries.columns, cluster.alias("cluster")
    )


def forecast_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's GDP three years ahead, alongside the published actuals."""
    return compute_gdp_forecasts(read_input(spark, data_dir, "indicator_observations"))


def cluster_economies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster countries into four peer groups by income, population and growth."""
    return assign_peer_groups(read_input(spark, data_dir, "indicator_observations"))
