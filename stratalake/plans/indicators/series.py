"""Annual time series reports: coverage, outliers, growth rates and gap filling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratalake.functions.numbers import array_median, finite
from stratalake.plans.indicators.figures import (
    CATALOG_ORDER,
    SERIES_KEY,
    figures,
    parse_catalog,
)
from stratalake.sources.inputs import read_input

# Scales the median absolute deviation (MAD) to a standard deviation for normally distributed data.
MAD_TO_SIGMA = 1.4826


def compute_coverage(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the country count, year range and fill rate per cataloged or observed indicator."""
    catalog_indicators = (
        parse_catalog(catalog)
        .filter(F.col("indicator_code").isNotNull())
        .groupBy("indicator_code")
        .agg(
            F.lit(True).alias("in_catalog"),
            F.min_by("indicator_name", F.struct(*CATALOG_ORDER)).alias(
                "indicator_name"
            ),
        )
    )
    year_span = F.col("last_year") - F.col("first_year") + 1
    coverage = (
        figures(observations)
        .groupBy("indicator_code")
        .agg(
            F.count("*").alias("figures"),
            F.count_distinct("country_code").alias("countries"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
        .withColumn("fill_rate", F.col("figures") / (F.col("countries") * year_span))
    )
    defaults = {"in_catalog": False, "figures": 0, "countries": 0}
    return catalog_indicators.join(coverage, "indicator_code", "full").fillna(defaults)


def detect_outliers(
    observations: DataFrame, sigmas: float = 6, min_points: int = 5
) -> DataFrame:
    """Return values more than ``sigmas`` robust standard deviations from their series median."""
    values = F.col("points.value")
    median = F.col("series_median")
    mad = F.col("series_mad")
    return (
        figures(observations)
        .groupBy(*SERIES_KEY)
        .agg(F.collect_list(F.struct("year", "value")).alias("points"))
        .filter(F.size("points") >= min_points)
        .withColumn("series_median", array_median(values))
        .withColumn(
            "deviations", F.transform(values, lambda value: F.abs(value - median))
        )
        .withColumn("series_mad", array_median(F.col("deviations")))
        .select(*SERIES_KEY, F.inline("points"), median, mad)
        .filter(
            F.when(
                mad > 0, F.abs(F.col("value") - median) > sigmas * MAD_TO_SIGMA * mad
            )
        )
    )


def compute_growth_rates(observations: DataFrame) -> DataFrame:
    """Compute each value's compound annual growth rate (CAGR) over exactly one and five years."""
    year_window = Window.partitionBy(*SERIES_KEY).orderBy("year")

    def compute_cagr(years: int) -> Column:
        current = F.col("value")
        base = F.max("value").over(year_window.rangeBetween(-years, -years))
        rate = F.when(
            (current > 0) & (base > 0),
            finite(F.pow(F.try_divide(current, base), 1 / years) - 1),
        )
        return rate.alias(f"growth_{years}y")

    return figures(observations).select("*", compute_cagr(1), compute_cagr(5))


def interpolate_series(observations: DataFrame) -> DataFrame:
    """Linearly interpolate missing years between the first and last year of each series."""
    next_point = F.lead(F.struct("year", "value")).over(
        Window.partitionBy(*SERIES_KEY).orderBy("year")
    )
    year_span = F.coalesce(F.col("next.year") - F.col("year"), F.lit(1))
    step, start_value = F.col("step"), F.col("value")
    # Halving is exact and prevents overflow when subtracting two very large values.
    interpolated_value = 2 * (
        start_value / 2 + (F.col("next.value") / 2 - start_value / 2) / year_span * step
    )
    return (
        figures(observations)
        .withColumn("next", next_point)
        .withColumn("step", F.explode(F.sequence(F.lit(0), year_span - 1)))
        .select(
            *SERIES_KEY,
            (F.col("year") + step).alias("year"),
            F.when(step > 0, interpolated_value).otherwise(start_value).alias("value"),
            start_value.alias("carried_value"),
            (step > 0).alias("interpolated"),
        )
    )


def indicator_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report country and year coverage per indicator, including unused and uncataloged codes."""
    observations = read_input(spark, data_dir, "indicator_observations")
    return compute_coverage(
        observations, read_input(spark, data_dir, "indicator_catalog")
    )


def indicator_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outliers within each series, such as values in the wrong unit."""
    return detect_outliers(read_input(spark, data_dir, "indicator_observations"))


def yearly_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the year-over-year growth and five-year CAGR for each value."""
    return compute_growth_rates(read_input(spark, data_dir, "indicator_observations"))


def fill_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per series and year, interpolating missing years."""
    return interpolate_series(read_input(spark, data_dir, "indicator_observations"))
