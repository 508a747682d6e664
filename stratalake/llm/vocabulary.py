"""Tokenize a corpus, count its tokens and classify them by word shape."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalake.llm.tasks import map_texts, split_text_batches
from stratalake.llm.texts import TextBatch, WordBatch, byte_classes

# A token is a run of letters and digits, or a run of ASCII punctuation.
TOKEN_BYTES = byte_classes(rb"[0-9A-Za-z\x80-\xFF]", rb"[!-~]")
SHAPE_PATTERNS = (rb"[a-z]", rb"[A-Z]", rb"[0-9]", rb"[!-~]")
SHAPE_OF_BYTE = np.frombuffer(byte_classes(*SHAPE_PATTERNS), np.uint8)
NUM_SHAPES = (len(SHAPE_PATTERNS) + 1) ** 2

COUNT_CHUNK_BYTES = 16 << 20


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return each distinct ``token`` hash in ``text`` with its occurrence count ``n``."""
    partial_counts = map_texts(
        docs.select("text"),
        _count_chunk_tokens,
        "token long, n long",
        COUNT_CHUNK_BYTES,
    )
    return partial_counts.groupBy("token").agg(F.sum("n").alias("n"))


def word_shape_ids(words: WordBatch, indices: np.ndarray) -> np.ndarray:
    """Map each selected word's first and last character to a shape id below ``NUM_SHAPES``."""
    data = np.frombuffer(words.data, np.uint8)
    first, last = (
        SHAPE_OF_BYTE[data[pos]]
        for pos in (words.starts[indices], words.ends[indices] - 1)
    )
    return first * (len(SHAPE_PATTERNS) + 1) + last


def _count_chunk_tokens(piece: pa.RecordBatch) -> pa.RecordBatch:
    hashes = [
        TextBatch.of(batch["text"]).words(TOKEN_BYTES).hashes()
        for batch in split_text_batches([piece])
    ]
    tokens, counts = np.unique(
        np.concatenate(hashes).view(np.int64), return_counts=True
    )
    return pa.record_batch({"token": tokens, "n": counts})
