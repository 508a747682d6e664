"""Model-fitting helpers: distributed sums of small matrices and deterministic partitioning."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def sum_over_batches(
    df: DataFrame, statistic: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum ``statistic`` over Arrow batches of ``df``, each passed as a matrix with NaN for null.

    Partial sums are computed per partition and combined by Spark, so the driver only collects one
    array of ``shape``.
    """

    def sum_partition(batches):
        total = np.zeros(shape)
        for batch in batches:
            columns = [
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            ]
            total += statistic(np.column_stack(columns))
        yield pa.record_batch([np.arange(total.size), total.ravel()], ["cell", "total"])

    df = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    sums = (
        df.mapInArrow(sum_partition, "cell bigint, total double")
        .groupBy("cell")
        .sum("total")
    )
    result = np.zeros(shape)
    for flat_index, total in sums.collect():
        result.flat[flat_index] = total
    return result


def repartition_deterministically(df: DataFrame, *key: str) -> DataFrame:
    """Repartition ``df`` by a unique key and sort each partition by that key.

    Bagging and approximate quantiles depend on partitioning and row order. This makes them
    reproducible for the same rows, regardless of upstream filtering or partitioning.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n_partitions, *key).sortWithinPartitions(*key)
