"""Reconciliation of the event fact table and mart against the bronze layer."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.functions.documents import EVENT_DATASET
from stratalake.functions.numbers import nan_to_null
from stratalake.functions.times import TrailingWindow
from stratalake.operators.runs import last_load_per_partition
from stratalake.plans.quakes import star
from stratalake.plans.quakes.cleansing import Cleansing, cleanse
from stratalake.plans.quakes.events import add_typed_columns
from stratalake.plans.quakes.mart import published_mart_table
from stratalake.runtime import stage
from stratalake.sources import bronze, records
from stratalake.sources.inputs import read_input
from stratalake.sources.lake import Lake
from stratalake.sources.schemas import QUAKE_MART_SCHEMA


def reconcile(
    documents: DataFrame,
    facts: DataFrame,
    mart: DataFrame,
    window: TrailingWindow,
    cleansing: Cleansing = Cleansing(),
) -> DataFrame:
    """Compare each day's latest bronze snapshot with the denormalized fact and mart rows.

    Full rows are compared, including duplicates, so a changed value counts as one missing row and
    one extra row even if the row counts match. To repair a day, reload its ``run_date``.
    """
    events = add_typed_columns(
        cleanse(records.parse_features(documents), *cleansing), nan_to_null
    )
    staged_events = stage(events.select(*QUAKE_MART_SCHEMA, "dt", "run_date"))
    expected_rows = last_load_per_partition(staged_events, "dt", "run_date")
    all_rows = expected_rows.drop("dt").withColumn("layer", F.lit("bronze"))
    for layer, actual_rows in (("facts", facts), ("mart", mart)):
        actual_rows = actual_rows.select(
            *QUAKE_MART_SCHEMA, F.lit(layer).alias("layer")
        )
        all_rows = all_rows.unionByName(actual_rows, allowMissingColumns=True)

    is_expected = F.col("layer") == "bronze"
    count_conditions = {
        "expected_facts": is_expected,
        "expected_in_mart": is_expected & window.contains(F.col("time")),
        "facts": F.col("layer") == "facts",
        "in_mart": F.col("layer") == "mart",
    }
    diff_exprs = {
        "missing_facts": "expected_facts - facts",
        "extra_facts": "facts - expected_facts",
        "missing_in_mart": "expected_in_mart - in_mart",
        "extra_in_mart": "in_mart - expected_in_mart",
    }
    latest_run = F.max("run_date").alias("run_date")
    daily_counts = (
        all_rows.groupBy(*QUAKE_MART_SCHEMA)
        .agg(
            latest_run,
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
        .groupBy(F.col("time").cast("date").alias("dt"))
        .agg(
            latest_run,
            *(F.sum(name).alias(name) for name in count_conditions),
            *(
                F.expr(f"sum(greatest({diff}, 0)) AS {name}")
                for name, diff in diff_exprs.items()
            ),
        )
    )
    return daily_counts.withColumn("in_balance", F.greatest(*diff_exprs) == 0)


def reconcile_lake(
    lake: Lake, window: TrailingWindow, cleansing: Cleansing = Cleansing()
) -> DataFrame:
    """Run ``reconcile`` on a lake's layers, given the window and cleansing config its job used."""
    facts = star.with_labels(lake.fact_earthquake.read(), star.read_members(lake))
    documents = bronze.read_documents(lake, [EVENT_DATASET])
    return reconcile(
        documents, facts, published_mart_table(lake).read(), window, cleansing
    )


def reconcile_quake_layers(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2024, 2, 10, 12)
) -> DataFrame:
    """Reconcile a lake's exported facts and mart against the raw feed responses, by day."""
    responses, facts, mart = (
        read_input(spark, data_dir, name)
        for name in ("feed_responses", "live_quake_facts", "live_quake_mart")
    )
    documents = bronze.get_latest_valid_responses(
        responses.filter(F.col("dataset") == EVENT_DATASET)
    )
    return reconcile(documents, facts, mart, TrailingWindow(as_of))
