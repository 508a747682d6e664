"""Cross-country reports: rankings, inequality and indicator correlations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratalake.operators.joins import lookup_join
from stratalake.operators.ordered import rank_values, scan_groups, with_mean_ranks
from stratalake.operators.overlaps import join_on_shared_slots
from stratalake.plans.indicators.figures import (
    COUNTRY_YEAR_KEY,
    get_valid_country_years,
    figures,
    gdp_per_capita,
)
from stratalake.runtime import materialize
from stratalake.sources.inputs import read_input


def compute_rankings(observations: DataFrame) -> DataFrame:
    """Compute each country's annual GDP per capita rank, quintile and year-over-year rank gain."""
    incomes = materialize(
        get_valid_country_years(observations)
        .select(*COUNTRY_YEAR_KEY, gdp_per_capita())
        .dropna()
    )
    n_higher = F.col("ranked") - F.col("last_rank")
    rankings = rank_values(incomes, ["year"], "gdp_per_capita").select(
        "year",
        "gdp_per_capita",
        (n_higher + 1).alias("standing"),
        (F.floor(5 * n_higher / F.col("ranked")) + 1).cast("int").alias("quintile"),
    )
    prior_year_window = (
        Window.partitionBy("country_code").orderBy("year").rangeBetween(-1, -1)
    )
    return lookup_join(incomes, rankings, ["year", "gdp_per_capita"]).withColumn(
        "places_gained", F.max("standing").over(prior_year_window) - F.col("standing")
    )


def compute_inequality(observations: DataFrame) -> DataFrame:
    """Compute annual world totals and the population-weighted Gini coefficient between countries.

    Sorting countries by income reduces the pairwise sum to a single pass: each country's GDP is
    weighted by the population share with lower income minus the share with higher income.
    """
    population = F.col("population")
    cumulative_df = scan_groups(
        get_valid_country_years(observations).withColumn(
            "income", F.col("gdp_usd") / population
        ),
        ["year"],
        ["income", "country_code"],
        running={"people_so_far": population},
        totals={"people": population},
    )
    pop_below = F.col("people_so_far") - population
    pop_above = F.col("people") - F.col("people_so_far")
    gini = F.sum(
        F.col("gdp_usd") * ((pop_below - pop_above) / F.col("people"))
    ) / F.sum("gdp_usd")
    return cumulative_df.groupBy("year").agg(
        F.count("*").alias("countries"),
        F.sum("gdp_usd").alias("gdp_usd"),
        F.sum(population).alias("population"),
        (F.sum("gdp_usd") / F.sum(population)).alias("gdp_per_capita"),
        F.greatest(gini, F.lit(0.0)).alias("gini"),
    )


def compute_correlations(observations: DataFrame, min_pairs: int = 10) -> DataFrame:
    """Compute Pearson and Spearman correlations between indicators.

    Only indicator pairs that share at least ``min_pairs`` country-years are included.
    """
    pair_cols = ["code_a", "code_b"]
    indicator_values = figures(observations).withColumnRenamed("indicator_code", "code")
    paired_df = join_on_shared_slots(
        indicator_values, COUNTRY_YEAR_KEY, "code", "value", min_pairs
    )
    ranked_df = with_mean_ranks(
        paired_df, pair_cols, {"rank_a": "value_a", "rank_b": "value_b"}
    )
    return ranked_df.groupBy(*pair_cols).agg(
        F.count("*").alias("pairs"),
        _safe_corr("value_a", "value_b").alias("pearson"),
        _safe_corr("rank_a", "rank_b").alias("spearman"),
    )


def _safe_corr(x_col: str, y_col: str) -> Column:
    """Compute ``corr``, returning null instead of raising if either column is constant."""
    has_variance = (F.min(x_col) < F.max(x_col)) & (F.min(y_col) < F.max(y_col))
    stddev_product = F.stddev_pop(x_col) * F.stddev_pop(y_col)
    correlation = F.when(
        has_variance, F.try_divide(F.covar_pop(x_col, y_col), stddev_product)
    )
    return F.when(F.abs(correlation) > 1, F.signum(correlation)).otherwise(correlation)


def per_capita_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by GDP per capita for each year, with year-over-year rank changes."""
    return compute_rankings(read_input(spark, data_dir, "indicator_observations"))


def world_inequality_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total GDP, total population and between-country income inequality for each year."""
    return compute_inequality(read_input(spark, data_dir, "indicator_observations"))


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairwise indicator correlations across countries and years."""
    return compute_correlations(read_input(spark, data_dir, "indicator_observations"))
