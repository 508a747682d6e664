"""Encode batches of texts as token ids, with a cache so each distinct word is tokenized once."""

from __future__ import annotations

import json
import os
from array import array
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stratalake.llm.arrays import to_binary_array, counts_to_offsets, concat_ranges
from stratalake.llm.texts import TextBatch, byte_classes
from stratalake.sources.storage import StorageDirectory

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_REMEMBERED_IDS = 8_000_000
WORDS_PER_CALL = 64
TEXTS_PER_BATCH = 64

# Non-ASCII whitespace starts with the UTF-8 lead byte C2, E1, E2 or E3. These bytes and
# continuation bytes are left unclassified, so no split depends on them.
SPACE, LINE_FEED, LETTER, OTHER_ASCII, WIDE_START = range(1, 6)
CLASSES = byte_classes(rb" ", rb"\n", rb"[A-Za-z]", rb"[!-~]", rb"[\xC3-\xE0\xE4-\xF4]")


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str | None, end_id: int
) -> Broadcast:
    """Broadcast an ``Encoder``. Each worker reuses the encoder and its cache across tasks.

    The path defaults to the byte-level tokenizer in the ``TOKENIZER_DIR`` directory.
    """
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    directory, _, name = (
        path if "://" in path else f"file://{os.path.abspath(path)}"
    ).rpartition("/")
    return spark.sparkContext.broadcast(
        Encoder(StorageDirectory(spark, directory).read_text(name), end_id)
    )


class Encoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, then ``end_id``.

    A byte-level tokenizer never merges across pre-token boundaries. Texts are split wherever such
    a boundary is guaranteed, and each resulting word's token ids are cached under a 64-bit hash.
    Texts are encoded unsplit for other tokenizers, or if they contain an added token.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        self._definition = definition
        self._end_id = end_id
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._can_cut = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not config["normalizer"]
            and config["model"].get("type") == "BPE"
            and not config["model"].get("continuing_subword_prefix")
            and not config["model"].get("end_of_word_suffix")
        )
        self._forget()

    def encode(
        self, column: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets, treating nulls as empty strings."""
        texts = TextBatch.of(column)
        word_offsets = self._word_edges(texts, column)
        words = pc.dictionary_encode(to_binary_array(texts.data, word_offsets))
        # Arrow would otherwise retain its hash table's memory, which NumPy cannot reuse for the ids.
        pa.default_memory_pool().release_unused()
        starts, counts = self._recall(words.dictionary)
        # The end id is at index 0 of the cache; append it to each text as an extra word.
        text_offsets = np.searchsorted(word_offsets, texts.bounds)
        word_indices = np.insert(
            words.indices.to_numpy().astype(np.int64), text_offsets[1:], len(starts)
        )
        starts = np.append(starts, 0)[word_indices]
        counts = np.append(counts, 1)[word_indices]
        return (
            self._ids[concat_ranges(starts, counts)],
            counts_to_offsets(counts)[text_offsets + np.arange(len(text_offsets))],
        )

    def _word_edges(
        self, texts: TextBatch, column: pa.Array | pa.ChunkedArray
    ) -> np.ndarray:
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        if self._can_cut:
            classes = texts.translated(CLASSES)
            before, after = classes[:-1], classes[1:]
            is_non_space = np.append(classes >= LETTER, False)
            is_non_space[texts.bounds] = False
            is_boundary[:-1] = (
                (classes == SPACE) | (classes == LINE_FEED)
            ) & is_non_space[1:]
            is_boundary[1:] |= (classes == LINE_FEED) & is_non_space[1:]
            is_boundary[1:-1] |= (before == LETTER) & (after == OTHER_ASCII)
            for token in self._added_tokens:
                if token.encode() in texts.data:
                    for text_index in np.flatnonzero(
                        pc.match_substring(column, token).fill_null(False)
                    ):
                        is_boundary[
                            texts.bounds[text_index] : texts.bounds[text_index + 1]
                        ] = False
        is_boundary[texts.bounds] = True
        return np.flatnonzero(is_boundary)

    def _recall(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct word's offset and token count in ``_ids``, caching any misses."""
        if len(self._ids) > MAX_REMEMBERED_IDS:
            self._forget()
        hashes = TextBatch.of(words).hashes()
        order = np.argsort(hashes)
        hashes = hashes[order]
        positions = np.searchsorted(self._hashes, hashes)
        is_miss = self._hashes[positions] != hashes
        if is_miss.any():
            ids, starts, counts = self._tokenize(
                words.take(order[is_miss]).cast(pa.string())
            )
            self._hashes = np.insert(self._hashes, positions[is_miss], hashes[is_miss])
            self._starts = np.insert(
                self._starts, positions[is_miss], starts + len(self._ids)
            )
            self._counts = np.insert(self._counts, positions[is_miss], counts)
            self._ids = np.concatenate([self._ids, ids])
        cache_indices = np.empty(len(words), np.int64)
        cache_indices[order] = positions + counts_to_offsets(is_miss)[:-1]
        return self._starts[cache_indices], self._counts[cache_indices]

    def _forget(self) -> None:
        # Reset the cache. The maximum hash is a sentinel that keeps binary searches in bounds.
        self._hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._starts, self._counts = np.zeros(1, np.int32), np.zeros(1, np.int32)
        self._ids = np.array([self._end_id], np.int32)

    def _tokenize(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened token ids, with each word's start offset and token count.

        Per-call overhead exceeds the cost of tokenizing a word, so words made of a space followed
        by letters are concatenated. Their boundaries are recovered from the tokens' byte lengths.
        """
        can_concat = (
            pc.match_substring_regex(words, r"\A \pL+\z").to_numpy(False)
            & self._can_cut
        )
        concat_words = words.filter(can_concat)
        single_words = words.filter(~can_concat)
        texts = TextBatch.of(concat_words)
        chunk_offsets = np.append(texts.bounds[:-1:WORDS_PER_CALL], len(texts.data))
        concat_ids, _ = self._call(
            to_binary_array(texts.data, chunk_offsets).cast(pa.string())
        )
        concat_offsets = np.searchsorted(
            counts_to_offsets(self._token_bytes[concat_ids]), texts.bounds
        )
        single_ids, single_offsets = self._call(single_words)

        starts, counts = np.empty((2, len(words)), np.int64)
        starts[can_concat], counts[can_concat] = concat_offsets[:-1], np.diff(
            concat_offsets
        )
        starts[~can_concat] = len(concat_ids) + single_offsets[:-1]
        counts[~can_concat] = np.diff(single_offsets)
        return np.concatenate([concat_ids, single_ids]), starts, counts

    def _call(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize in small batches to limit memory, as encodings take about 100 bytes per id."""
        ids, offsets = array("i"), [0]
        for batch in batched(texts.to_pylist(), TEXTS_PER_BATCH):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        return np.asarray(ids, np.int32), np.array(offsets)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token by id. A byte-level vocabulary uses one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths
