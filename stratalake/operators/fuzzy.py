"""Fuzzy matching within edit distance 1, using an equi-join instead of comparing all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalake.operators.joins import lookup_join


def closest_within_one_edit(texts: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return the ``entry`` with the fewest ``edits`` (0 or 1) for each distinct matched ``text``.

    Both inputs have a ``text`` column; ties are broken by the smallest ``entry``. Two strings are
    within one edit if and only if they share the prefix and suffix around a gap of at most one
    character in each. Entries are reduced to the best one per such blocking key before the join,
    so a text matches at most one entry per blocking key, however many entries are similar.
    """
    texts = texts.select("text").distinct()
    join_keys = ["before", "after", "edits"]
    best_entries = (
        _blocking_keys(lookup_df, texts)
        .groupBy(*join_keys)
        .agg(F.min("entry").alias("entry"))
    )
    return (
        lookup_join(_blocking_keys(texts, lookup_df), best_entries, join_keys, "inner")
        .groupBy("text")
        .agg(F.min(F.struct("edits", "entry")).alias("match"))
        .select("text", "match.*")
    )


def _blocking_keys(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Generate blocking keys for each text: one for an exact match and one per gap position.

    Texts whose length alone rules out any match in ``other_df`` are dropped.
    """
    text, length = F.col("text"), F.length("text")
    lengths = other_df.select(
        F.explode(F.sequence(length - 1, length + 1)).alias("length")
    )
    candidates = lookup_join(
        df.withColumn("length", length), lengths.distinct(), "length", "left_semi"
    )

    # Gap 2i is the empty gap after i characters, gap 2i + 1 is character i, and -1 means no gap.
    gap = F.col("gap")
    return candidates.withColumn(
        "gap", F.explode(F.sequence(F.lit(-1), 2 * length))
    ).withColumns(
        {
            "before": F.left(text, F.shiftright(gap, 1)),
            "after": F.substr(text, F.shiftright(gap + 1, 1) + 1),
            "edits": (gap >= 0).cast("int"),
        }
    )
