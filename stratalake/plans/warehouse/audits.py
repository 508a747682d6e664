"""Audits for issues that loads and marts silently ignore: invalid foreign keys and date gaps."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratalake.sources.inputs import read_input


def check_referential_integrity(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Count null IDs, orphaned IDs and unused dimension members for each foreign key column.

    Facts and members are counted per ID in one aggregation, so facts are read once and not joined.
    """
    fact_ids = facts.unpivot([], list(dimensions), "id_column", "id").withColumn(
        "uses", F.lit(1)
    )
    dim_ids = [
        dim_df.unpivot([], [id_column], "id_column", "id").withColumn("held", F.lit(1))
        for id_column, dim_df in dimensions.items()
    ]
    # Ensure every ID column gets a row, even if its fact and dimension tables are both empty.
    id_columns = facts.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(dimensions))).alias("id_column")
    )
    counts_by_id = (
        reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True),
            [fact_ids, *dim_ids, id_columns],
        )
        .groupBy("id_column", "id")
        .agg(F.count("uses").alias("uses"), F.count("held").alias("held"))
    )
    fact_count = F.col("uses")
    is_null = F.col("id").isNull()
    is_orphan = ~is_null & (F.col("held") == 0)
    return counts_by_id.groupBy("id_column").agg(
        F.sum(fact_count).alias("facts"),
        F.sum(F.when(is_null, fact_count).otherwise(0)).alias("null_facts"),
        F.sum(F.when(is_orphan, fact_count).otherwise(0)).alias("orphan_facts"),
        F.count_if(is_orphan).alias("orphan_ids"),
        F.sum("held").alias("members"),
        F.sum(F.when(fact_count == 0, F.col("held")).otherwise(0)).alias(
            "unused_members"
        ),
    )


def build_partition_calendar(facts: DataFrame) -> DataFrame:
    """Build a date spine from the first to the last ``dt``, with fact counts and gap details.

    ``days_present_31`` is the number of partitions available to a 30-day mart as of that date. The
    window functions run over one row per day, regardless of the size of the fact table.
    """
    date_window = Window.orderBy(F.unix_date("dt"))
    range_end = F.coalesce(F.date_sub(F.lead("dt").over(date_window), 1), "dt")
    date_ranges = (
        facts.groupBy("dt")
        .count()
        .select(F.col("dt").alias("present"), range_end.alias("until"), "count")
    )
    date_spine = date_ranges.withColumn("dt", F.explode(F.sequence("present", "until")))
    is_missing = F.col("dt") > F.col("present")
    return date_spine.select(
        "dt",
        F.when(is_missing, 0).otherwise(F.col("count")).alias("facts"),
        F.when(is_missing, F.date_add("present", 1)).alias("gap_start"),
        F.when(is_missing, F.datediff("until", "present")).alias("gap_days"),
        F.count_if(~is_missing)
        .over(date_window.rangeBetween(-30, 0))
        .cast("int")
        .alias("days_present_31"),
    )


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check both stored star schemas for null IDs, orphaned IDs and unused dimension members."""

    def audit_star(fact_name: str, **dim_names: str) -> DataFrame:
        dims = {
            column: read_input(spark, data_dir, name)
            for column, name in dim_names.items()
        }
        return check_referential_integrity(read_input(spark, data_dir, fact_name), dims)

    quake_audit = audit_star(
        "stored_quake_facts",
        place_id="stored_places",
        alert_id="stored_alerts",
        type_id="stored_types",
    )
    indicator_audit = audit_star(
        "stored_indicator_facts",
        country_id="stored_countries",
        indicator_id="stored_indicators",
    )
    return quake_audit.unionByName(indicator_audit)


def fact_partition_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing daily partitions in the stored event facts, which the mart silently skips."""
    return build_partition_calendar(read_input(spark, data_dir, "stored_quake_facts"))
