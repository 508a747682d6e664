"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratalake.operators import joins
from stratalake.runtime import default_settings, stage

# Upstream shuffle files are no longer needed once a result is materialized.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Rows may be megabytes long, so check the page size after every row and keep row groups small.
SCRATCH_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` to shared storage so they survive executor loss, and read them back."""
    with default_settings(rows.sparkSession, SHUFFLE_CLEANUP_CONF):
        return stage(rows, path, **SCRATCH_WRITE_OPTIONS)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that use it as a unique key.

    Rows with a null id are dropped. Among duplicates, the row whose text sorts last is kept.
    Only the ids are shuffled to detect duplicates.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = store(
        docs.groupBy("doc_id").count().filter("count > 1").drop("count")
    )
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = joins.broadcast_if_small(duplicate_ids)
    best_row = F.max_by(
        F.struct("*"), F.struct("text", F.struct("*").cast("string"))
    ).alias("best")
    deduplicated = (
        docs.join(duplicate_ids, "doc_id", "semi").groupBy("doc_id").agg(best_row)
    )
    unique_docs = docs.join(duplicate_ids, "doc_id", "anti")
    return (
        docs.limit(0)
        .unionByName(unique_docs)
        .unionByName(deduplicated.select("best.*"))
    )


def exclude_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``excluded`` on ``doc_id``, broadcasting a small id set to avoid shuffling text."""
    ids = store(excluded.select("doc_id"))
    return docs.join(
        joins.broadcast_if_small(ids), docs["doc_id"] == ids["doc_id"], "anti"
    )


def texts_by_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, fill null texts with empty strings, and deduplicate by id."""
    return deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), text_or_empty()))


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def split_exact_duplicates(texts: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Split the output of ``texts_by_id`` into originals and their exact duplicates.

    Returns the row with the lowest id for each distinct text; the ``doc_id``, ``original`` and
    ``n_bytes`` of each duplicate; and the total size of all texts in bytes.
    """
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    digests = store(
        texts.select("doc_id", digest, F.octet_length("text").alias("n_bytes"))
    )
    digest_counts = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("n")
    )
    groups = skew_join(
        digests, store(digest_counts.filter("n > 1").drop("n")), "digest", "doc_id"
    )
    duplicates = store(groups.filter("doc_id != original").drop("digest"))
    originals = texts.join(
        joins.broadcast_if_small(duplicates.select("doc_id")), "doc_id", "anti"
    )
    return originals, duplicates, digests.agg(F.sum("n_bytes")).first()[0] or 0


def skew_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str, weight: int = 1
) -> DataFrame:
    """Inner-join ``rows`` to a narrow, materialized ``lookup`` table on a possibly skewed key.

    Broadcasts ``lookup`` if its row count is small enough; otherwise salts the hot keys.
    ``weight`` scales that count, to account for lookup rows wider than a few numeric columns.
    """
    if weight * lookup.count() <= joins.MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), key)
    return joins.salted_join(rows, lookup, [key], F.lit(True), salt_by)
