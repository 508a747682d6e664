"""Classifiers trained on historical events to predict the alert level and type of new events."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.functions.text import map_values, strip
from stratalake.functions.times import DAY_MS, to_epoch_ms
from stratalake.operators.statistics import repartition_deterministically
from stratalake.plans.quakes.events import ALERT_LEVELS, current_events
from stratalake.runtime import materialize
from stratalake.sources.inputs import read_input

TRAIN_CUTOFF = datetime(2024, 1, 1)

# Lower than any real feature value, so that a tree split can isolate missing values.
MISSING_SENTINEL = -1e9
DEFAULT_DEPTH_KM = 10.0


def _predict_class_probabilities(
    events: DataFrame,
    inputs: Sequence[Column],
    label: Column,
    num_classes: int,
    cutoff: datetime,
) -> DataFrame:
    """Train on events before ``cutoff`` and return the rest with class ``probabilities``.

    ``label`` is a zero-based class index. Probabilities are null if no training event is labelled.
    """
    feature_array = F.array(
        *(F.coalesce(value.cast("double"), F.lit(MISSING_SENTINEL)) for value in inputs)
    )
    vectorized = materialize(events).withColumn(
        "features", array_to_vector(feature_array)
    )
    is_past = F.col("time_ms") < to_epoch_ms(cutoff)
    training = vectorized.filter(is_past & label.isNotNull())
    if training.isEmpty():
        return vectorized.filter(~is_past).withColumn(
            "probabilities", F.lit(None).cast("array<double>")
        )
    classifier = RandomForestClassifier(
        numTrees=12,
        maxDepth=7,
        maxBins=64,
        minInstancesPerNode=3,
        featureSubsetStrategy="0.6",
        seed=1,
    )
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    examples = repartition_deterministically(training, "event_id").select(
        "features", label.cast("double").alias("label", metadata=label_metadata)
    )
    scored = classifier.fit(examples).transform(vectorized.filter(~is_past))
    return scored.withColumn("probabilities", vector_to_array("probability"))


def predict_alerts(features: DataFrame, cutoff: datetime = TRAIN_CUTOFF) -> DataFrame:
    """Return a ``predicted_alert`` for each new event from its magnitude, depth and remoteness."""
    events = current_events(features, "time_ms", "magnitude", "depth", "place", "alert")
    magnitude = F.col("magnitude")
    place = F.col("place")
    alert = F.col("alert")
    depth = F.coalesce("depth", F.lit(DEFAULT_DEPTH_KM))
    # A place with no town or region name is offshore, far from populated areas.
    is_remote = (~place.rlike("(?i),|region")).eqNullSafe(True).cast("int")
    # Shaking intensity increases with magnitude and decreases with depth and remoteness. Trees
    # split on one feature at a time, so provide several linear combinations as extra features.
    intensity_features = [
        magnitude - depth / km_per_magnitude - is_remote * remote_penalty
        for km_per_magnitude in (150, 300)
        for remote_penalty in (0.0, 0.5)
    ]
    label = map_values(alert, {name: rank for rank, name in enumerate(ALERT_LEVELS)})
    scored = _predict_class_probabilities(
        events.dropna(subset=["time_ms", "magnitude"]),
        [magnitude, depth, is_remote, *intensity_features],
        label,
        len(ALERT_LEVELS),
        cutoff,
    )
    argmax_pos = F.array_position("probabilities", F.array_max("probabilities")).cast(
        "int"
    )
    return scored.select(
        "event_id",
        F.when(label.isNotNull(), alert).alias("actual_alert"),
        F.get(F.lit(list(ALERT_LEVELS)), argmax_pos - 1).alias("predicted_alert"),
    )


def score_non_earthquakes(
    features: DataFrame, cutoff: datetime = TRAIN_CUTOFF
) -> DataFrame:
    """Return a ``score`` for each new event: the probability that it is not an earthquake.

    Blasts are weak, shallow and occur during working hours, so local solar time is a feature.
    """
    events = current_events(
        features, "time_ms", "magnitude", "longitude", "depth", "type"
    )
    is_non_earthquake = ~strip(F.col("type")).rlike(r"(?iu)\Aearthquake\z")
    solar_time = F.pmod(
        F.col("time_ms") / DAY_MS + F.col("longitude") / 360, F.lit(1.0)
    )
    scored = _predict_class_probabilities(
        events.dropna(subset="time_ms"),
        [
            F.col("magnitude"),
            F.col("depth"),
            solar_time,
            F.cos(2 * math.pi * solar_time),
        ],
        is_non_earthquake,
        2,
        cutoff,
    )
    score = F.coalesce(F.get("probabilities", 1), F.lit(0.5))
    return scored.select(
        "event_id", is_non_earthquake.alias("is_other"), score.alias("score")
    )


def predict_alert_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on historical events and predict the alert level of each new event."""
    return predict_alerts(read_input(spark, data_dir, "quake_features"))


def classify_non_earthquakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect blasts and other non-earthquakes so that events without a type can be cleaned too."""
    return score_non_earthquakes(read_input(spark, data_dir, "quake_features"))
