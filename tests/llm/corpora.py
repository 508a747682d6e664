"""Small synthetic corpora for tests."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ka lo mi ne ru sa ti vo zé ür".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "bucket count size start spans ids parts score host claim key prior language row best"


def generate_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate ``num_words`` random words, grouped into ten-word sentences."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(word + "." * (i % 10 == 9) for i, word in enumerate(words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build null, empty, blank, tiny and very long texts, plus duplicate rows/ids and a null id."""
    texts = [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "x" * 30_000,
        generate_text(77, 30_000),
        "日本語 🙂 \x00 é",
    ]
    return [
        *enumerate(texts, first_id),
        *[(first_id + 20, generate_text(78, 40))] * 2,
        (first_id + 21, generate_text(79, 40)),
        (first_id + 21, generate_text(80, 40)),
        (-5, generate_text(81, 40)),
        (None, generate_text(82, 40)),
    ]


def make_corpus_df(
    spark: SparkSession, rows: list[tuple], key: str = "doc_id"
) -> DataFrame:
    """Build a DataFrame from (id, text) rows, with extra columns to expose name collisions."""
    schema = pa.schema({key: pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {
        name: F.lit("extra") for name in [*CONFLICTING_COLUMN_NAMES.split(), "with.dot"]
    }
    extra_columns["words"] = F.create_map(F.lit("cannot be sorted"), F.lit(1))
    return spark.createDataFrame(table).repartition(2).withColumns(extra_columns)


def index_docs_by_id(rows: list[tuple]) -> dict[int, str]:
    """Map each non-null id to one text, in id order, deduplicating as id-keyed operators do."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )
