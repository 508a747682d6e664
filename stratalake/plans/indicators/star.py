"""The indicator star schema: country and indicator dimensions and a year-partitioned fact table."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.functions.numbers import nan_to_null
from stratalake.operators.dimensions import Dimension
from stratalake.operators.joins import lookup_join
from stratalake.operators.runs import last_load_per_partition
from stratalake.plans.indicators.figures import (
    CATALOG_ORDER,
    OBSERVATION_ORDER,
    parse_catalog,
    parse_observations,
)
from stratalake.runtime import materialize, run_concurrently
from stratalake.sources.inputs import read_input
from stratalake.sources.lake import INDICATOR_DIMENSIONS, Lake
from stratalake.sources.merges import extend_dimension
from stratalake.sources.schemas import (
    COUNTRY,
    GDP_DATASET,
    INDICATOR,
    OBSERVATION_DATASETS,
)
from stratalake.sources.tables import Table

logger = logging.getLogger(__name__)

UNMATCHED_REASONS = ("unknown_country", "unknown_indicator")


@dataclass(frozen=True)
class ValidationResult:
    """Fact load validation output: valid records with IDs, the quarantine table and row counts."""

    records: DataFrame
    quarantine: Table
    accepted: int
    rejected: Mapping[str, int]

    @property
    def unmatched(self) -> int:
        """Number of records rejected because their code is missing from a dimension."""
        return sum(self.rejected.get(reason, 0) for reason in UNMATCHED_REASONS)


def load_dimensions(
    lake: Lake,
    observations: DataFrame,
    catalog: DataFrame,
    observation_order: Sequence[str] = OBSERVATION_ORDER,
    catalog_order: Sequence[str] = CATALOG_ORDER,
) -> None:
    """Insert new countries from the GDP records and new indicators from the catalog."""

    def build_arrival_columns(order: Sequence[str]) -> dict[str, Column]:
        return {"first_run": F.col("run_date"), "arrival": F.struct(*order)}

    gdp_records = parse_observations(
        observations.filter(F.col("dataset") == GDP_DATASET)
    )
    countries = gdp_records.withColumns(build_arrival_columns(observation_order))
    indicators = parse_catalog(catalog).withColumns(
        build_arrival_columns(catalog_order)
    )
    run_concurrently(
        lake.spark,
        [
            partial(extend_dimension, lake.dim_country, countries, COUNTRY),
            partial(extend_dimension, lake.dim_indicator, indicators, INDICATOR),
        ],
    )


def record_sightings(
    lake: Lake, observations: DataFrame, catalog: DataFrame, run_dates: Sequence[date]
) -> None:
    """Record the country and indicator codes seen in each run, overwriting its previous entries."""
    gdp_records = observations.filter(F.col("dataset") == GDP_DATASET)
    codes = gdp_records.select(F.lit(COUNTRY.key), "country.id", "run_date").union(
        catalog.select(F.lit(INDICATOR.key), "id", "run_date")
    )
    codes = codes.toDF(*lake.code_sightings.columns).dropna().distinct()
    lake.code_sightings.replace_within("run_date", run_dates, codes)


def read_members_with_first_run(
    lake: Lake, table: Table, dimension: Dimension
) -> DataFrame:
    """Read a dimension's members, with ``first_run`` set to the earliest run each is valid for.

    Members are immutable, but a late-arriving page or a rerun can change the run in which a code
    first appeared, so ``code_sightings`` takes precedence if it exists. A quarantine release may
    backdate ``first_run`` further.
    """
    members, join_key = table.read(), dimension.key

    def with_earliest_run(code_runs: DataFrame, column_name: str) -> DataFrame:
        runs_by_code = code_runs.filter(F.col("kind") == join_key).groupBy(
            F.col("code").alias(join_key)
        )
        return members.join(
            runs_by_code.agg(F.min("run_date").alias(column_name)), join_key, "left"
        )

    has_first_run = F.col("first_run").isNotNull()
    if lake.code_sightings.exists():
        members = with_earliest_run(lake.code_sightings.read(), "seen")
        members = members.filter(~has_first_run | F.col("seen").isNotNull())
        members = members.withColumn("first_run", F.when(has_first_run, F.col("seen")))
    if lake.released_codes.exists():
        members = with_earliest_run(lake.released_codes.read(), "released")
        earliest_run = F.least("first_run", "released")
        members = members.withColumn("first_run", F.when(has_first_run, earliest_run))
    return members.select(*dimension.columns)


def validate_records(
    observations: DataFrame, countries: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Return GDP and population records with dimension IDs and a rejection ``reason`` if invalid.

    A code is only valid from the run that introduced it, so loading many runs at once or reloading
    an old run gives the same result as loading the runs sequentially.
    """
    records = parse_observations(
        observations.filter(F.col("dataset").isin(*OBSERVATION_DATASETS))
    )
    is_effective = F.col("first_run").isNull() | (
        F.col("first_run") <= F.col("run_date")
    )
    for members, dimension in ((countries, COUNTRY), (indicators, INDICATOR)):
        id_lookup = members.select(dimension.key, dimension.id_column, "first_run")
        records = lookup_join(
            records, id_lookup, dimension.key, where=is_effective
        ).drop("first_run")
    reason = (
        F.when(nan_to_null(F.col("value")).isNull(), "no_value")
        .when(F.col("year").isNull(), "bad_year")
        .when(F.col("country_id").isNull(), "unknown_country")
        .when(F.col("indicator_id").isNull(), "unknown_indicator")
    )
    return records.withColumn("reason", reason)


def validate_and_quarantine(
    lake: Lake, observations: DataFrame, run_dates: Iterable[date] = ()
) -> ValidationResult:
    """Validate complete runs against the dimensions and quarantine the rejects by run and reason.

    Overwrites existing rejects for the validated runs and for any additional ``run_dates``.
    """
    countries = read_members_with_first_run(lake, lake.dim_country, COUNTRY)
    indicators = read_members_with_first_run(lake, lake.dim_indicator, INDICATOR)
    validated = materialize(validate_records(observations, countries, indicators))
    counts, runs = Counter(), set(run_dates)
    for run, reason, count in validated.groupBy("run_date", "reason").count().collect():
        counts[reason] += count
        runs.add(run)
    rejects = validated.dropna(subset="reason").select(*observations.columns, "reason")
    quarantine = lake.quarantine(
        "observations", rejects, "run_date", "reason", run_dates=runs
    )
    accepted_count = counts.pop(None, 0)
    result = ValidationResult(
        validated.filter(F.col("reason").isNull()), quarantine, accepted_count, counts
    )
    logger.info(
        "%d records accepted, %d unmatched; %s",
        accepted_count,
        result.unmatched,
        counts,
    )
    return result


def write_years(
    lake: Lake,
    records: DataFrame,
    years: Iterable = (),
    order: Sequence[str] = OBSERVATION_ORDER,
) -> None:
    """Overwrite the year partitions of the valid ``records`` and clear any others in ``years``.

    Each partition is sorted by country ID, indicator ID and arrival order. ``fact_seq`` stores that
    order, because the mart keeps the first of any duplicates and files do not guarantee row order.
    """
    facts = records.orderBy("year", "country_id", "indicator_id", *order)
    facts = facts.withColumn("fact_seq", F.monotonically_increasing_id())
    lake.fact_indicator.replace_within("year", years, facts, keep_layout=True)


def load_facts(
    lake: Lake, observations: DataFrame, order: Sequence[str] = OBSERVATION_ORDER
) -> ValidationResult:
    """Validate the runs and overwrite each affected year partition with its latest input run."""
    result = validate_and_quarantine(lake, observations)
    write_years(
        lake, last_load_per_partition(result.records, "year", "run_date"), order=order
    )
    return result


def load_indicator_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the stored country and indicator dimensions, and list all their members."""
    lake = Lake.scratch(spark).restore(data_dir, *INDICATOR_DIMENSIONS)
    observations = read_input(spark, data_dir, "indicator_observations")
    load_dimensions(
        lake, observations, read_input(spark, data_dir, "indicator_catalog")
    )
    countries, indicators = (
        table.read()
        .withColumn("dimension", F.lit(dim_name))
        .withColumnsRenamed(
            {
                f"{dim_name}_id": "member_id",
                f"{dim_name}_code": "code",
                f"{dim_name}_name": "name",
            }
        )
        for dim_name, table in (
            ("country", lake.dim_country),
            ("indicator", lake.dim_indicator),
        )
    )
    return countries.unionByName(indicators, allowMissingColumns=True).select(
        "dimension",
        "member_id",
        "code",
        "name",
        "iso3_code",
        "description",
        "source_org",
        F.col("first_run").isNotNull().alias("is_new"),
    )


def load_indicator_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all GDP and population runs into the fact table, overwriting the affected years."""
    lake = Lake.scratch(spark).restore(
        data_dir, *INDICATOR_DIMENSIONS, "fact_indicator"
    )
    load_facts(lake, read_input(spark, data_dir, "indicator_observations"))
    return lake.fact_indicator.read().drop("fact_seq")
