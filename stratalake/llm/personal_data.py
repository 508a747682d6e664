"""Detect and mask personal data (PII) in a single pass over the texts, with no shuffle."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.llm.anchors import find_spans, mask_spans
from stratalake.llm.corpus import text_or_empty
from stratalake.llm.tasks import map_texts, with_computed_column
from stratalake.sources.inputs import read_input

# PII kinds identified by format alone; the others rely on a context cue or a less common notation.
BASE_KINDS = ("email", "ip", "card", "phone")
SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``: ``kind``, with ``start``/``end`` in code points.

    Null and empty texts have no spans, and long texts are not truncated. Null and duplicate ids
    pass through, and other columns are ignored.
    """

    def scan_batch(batch):
        spans = pa.array(list(map(find_spans, batch["text"].to_pylist())), SPANS_TYPE)
        return pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})

    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    return map_texts(
        docs.select(F.col("doc_id").cast("long"), text_or_empty()), scan_batch, schema
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a tag. Null texts and other columns are unchanged."""

    def mask_batch(batch):
        texts = [
            text and mask_spans(text, find_spans(text))
            for text in batch["text"].to_pylist()
        ]
        return pa.array(texts, batch["text"].type)

    return with_computed_column(docs, docs.schema["text"], mask_batch)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a SHA-256 digest for ``BASE_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_personal_data(read_input(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
