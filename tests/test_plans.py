"""Tests for the query plan properties that determine how the jobs scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from stratalake.plans.quakes.cleansing import clean_strong_earthquakes
from stratalake.plans.quakes.regions import strongest_events_per_region
from stratalake.plans.quakes.star import (
    DIMENSIONS,
    get_first_occurrences,
    with_ids,
    with_labels,
)
from stratalake.sources import bronze, records
from stratalake.sources.inputs import read_input
from stratalake.sources.tables import Table


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(query) -> str:
        query(spark, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_cleansing_filters_are_pushed_down_to_parquet(plan_of):
    plan = plan_of(clean_strong_earthquakes)
    pushed_filters = re.search("PushedFilters: .*", plan).group()
    assert "GreaterThanOrEqual(properties.mag,5.0)" in pushed_filters
    assert "EqualTo(properties.type,earthquake)" in pushed_filters
    assert "Exchange" not in plan


def test_reports_prune_columns_and_reduce_before_each_shuffle(plan_of):
    plan = plan_of(strongest_events_per_region)
    read_schema = re.search("ReadSchema: .*", plan).group()
    assert (
        "properties:struct<mag:double,place:string,time:bigint,updated:bigint>"
        in read_schema
    )
    assert "geometry" not in read_schema
    assert "partial_max" in plan and "row_number(), 3, Partial" in plan


def test_documents_are_parsed_once(plan_of):
    plan = plan_of(
        lambda *args: records.parse_features(read_input(*args, "feed_responses"))
    )
    assert plan.count("from_json") == 1 and "Python" not in plan


def test_three_dimensions_share_one_scan_and_hash_aggregation(plan_of):
    plan = plan_of(
        lambda *args: get_first_occurrences(read_input(*args, "quake_features"))
    )
    assert re.findall(r"\(\d+\) (Scan|Exchange|Sort)", plan) == ["Scan", "Exchange"]


def test_landing_shuffles_response_bodies_once(spark, lake, data_root, monkeypatch):
    plans = []

    def capture_plan(table, rows, mode, overwrite_mode, keep_layout):
        assert keep_layout
        plans.append(rows._jdf.queryExecution().executedPlan().toString())

    monkeypatch.setattr(Table, "_write", capture_plan)
    bronze.land_responses(
        lake, read_input(spark, str(data_root / "sf0.001"), "feed_responses")
    )
    assert [plan.count(" Exchange ") for plan in plans] == [1, 1]


@pytest.mark.parametrize("swap", [with_ids, with_labels])
def test_star_joins_avoid_skew_from_hot_and_null_place_keys(spark, configure, swap):
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.autoBroadcastJoinThreshold", "10k")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    id_string = F.col("id").cast("string")
    # A third of the rows share one place and a third have a null place. Only the place dimension is
    # too large to broadcast. Each member's ID equals its label, so the data works for both lookups.
    place = F.when(F.col("id") % 3 == 0, "0").when(F.col("id") % 3 == 1, id_string)
    dimension_dfs = {}
    fact_df = spark.range(90_000, numPartitions=16).withColumn("v", F.md5(id_string))
    for label, dimension in DIMENSIONS.items():
        columns = {dimension.key: id_string, dimension.id_column: id_string}
        dimension_dfs[label] = spark.range(
            90_000 if label == "place" else 3
        ).withColumns(columns)
        join_key = label if swap is with_ids else dimension.id_column
        fact_df = fact_df.withColumn(
            join_key, place if label == "place" else F.lit("0")
        )

    output_col = DIMENSIONS["place"].id_column if swap is with_ids else "place"
    by_partition = swap(fact_df, dimension_dfs).groupBy(F.spark_partition_id())
    _, partition_sizes, match_counts, _ = zip(
        *by_partition.agg(F.count("*"), F.count(output_col), F.max("v")).collect()
    )
    assert (sum(partition_sizes), sum(match_counts)) == (90_000, 60_000)
    assert max(partition_sizes) < 90_000 / 20
