"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the data directory. Every stage
except the last preserves its input columns, so extra columns pass through. Empty input produces
empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.llm.contamination import drop_contaminated
from stratalake.llm.corpus import unique_column_name, store
from stratalake.llm.jaccard import drop_near_duplicates
from stratalake.llm.language import TextModel, identify_language
from stratalake.llm.packing import pack_documents
from stratalake.llm.personal_data import mask_personal_data
from stratalake.sources.inputs import read_input


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with an identified language and write its code to ``lang``.

    The input ``lang`` values serve as both training labels and declared languages; ``source`` is
    the host. Documents whose text is null or has no letters are dropped. If no row is labeled, no
    language can be identified and all documents are dropped.
    """
    result_col = unique_column_name(docs, "language")
    model = TextModel.fit(docs, F.col("lang"))
    scored_df = identify_language(
        docs, model, F.col("lang"), F.col("source"), result_col
    )
    return (
        scored_df.filter(scored_df[result_col].accepted)
        .withColumn("lang", scored_df[result_col].code)
        .drop(result_col)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, the one with the lowest ID; drop null IDs."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. Null text stays null."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token IDs and positions in 1,024-token sequences."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
