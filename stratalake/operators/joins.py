"""Joins that tolerate heavily skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 2_000_000
ROWS_PER_SALT = 20_000
MAX_SALTED_KEYS = 10_000


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is small. Expects narrow, checkpointed ``rows``."""
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` using the join keys ``on`` and the optional ``where``.

    No broadcast is forced: Spark broadcasts ``lookup_df`` only if its size is under the session's
    threshold. Otherwise both sides are shuffled, and adaptive query execution (AQE) splits a hot
    key's rows across tasks. AQE can only split a skewed join if each side has its own shuffle.
    Null-safe equality guarantees that, even if ``lookup_df`` was just grouped by the join key,
    and it also lets null keys match each other.
    """
    key_aliases = {
        key: f"_entry_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    return rows.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def salted_join(
    rows: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    where: Column,
    salt_by: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner join ``rows`` and ``right_df`` using the salted keys ``on``, filtered by ``where``.

    In a many-to-many join, a key's cost far exceeds what its size in bytes suggests, and size is
    all that adaptive query execution measures. So the rows of each hot key are salted by hashing
    ``salt_by``, and only that key's rows in ``right_df`` are replicated to every salt.
    """
    max_salts = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The limit bounds the broadcast size. Any key beyond it holds under 1/MAX_SALTED_KEYS of the
    # rows and is joined without salting.
    hot_keys = F.broadcast(
        rows.groupBy(*on)
        .agg(
            F.least(F.ceil(F.count("*") / rows_per_salt), F.lit(max_salts)).alias(
                "_salts"
            )
        )
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"), *on)
        .limit(MAX_SALTED_KEYS)
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = lookup_join(rows, hot_keys, on).withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), num_salts)
    )
    replicated = lookup_join(right_df, hot_keys, on).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    # Force a sort-merge join: size estimates ignore the replication, so a broadcast is unsafe.
    joined = salted.drop("_salts").join(
        replicated.drop("_salts").hint("merge"), [*on, "_salt"]
    )
    return joined.filter(where).drop("_salt")
