"""Test token ID encoding, packing and storage against tokenizer output for full texts."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stratalake.llm import encoding
from stratalake.llm.packing import (
    assemble_sequences,
    pack_documents,
    packed_pieces,
    place,
)
from stratalake.llm.token_store import TokenStore, stored_token_checksums
from tests.comparison import assert_rows, to_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpora import (
    index_docs_by_id,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
)

ROWS = [
    *(
        (doc_id, generate_text(doc_id, doc_id * 37 % 700))
        for doc_id in range(150, 0, -1)
    ),
    *make_edge_case_rows(),
]
FRAGMENTS = [*"  \n\n\t\r.,'1aZé日🙂\x1c\x85\xa0 　́", "'s", "'ll", " the", "ing"]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_REMEMBERED_IDS", 20_000)
    rng = random.Random(0)
    encoder = encoding.Encoder(Path(os.environ["TOKENIZER_DIR"], name).read_text(), 7)
    for batch in range(20):
        fragments = FRAGMENTS + ["<|endoftext|>"] * (batch % 2)
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(300)
        ]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts, None])[1:])
        expected = brute_force.tokenizer(name).encode_batch(
            [*texts, ""], add_special_tokens=False
        )
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
            [*encoded.ids, 7] for encoded in expected
        ]


def test_packs_every_token_once_into_contiguous_sequences(spark):
    pieces_df = pack_documents(make_corpus_df(spark, ROWS), bucket_bytes=200_000)
    ids_by_doc = defaultdict(list)
    sequences = defaultdict(list)
    expected = brute_force.encode_documents(index_docs_by_id(ROWS))
    rows = pieces_df.collect()
    for piece in sorted(rows, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == tuple(
            map(len, (ids_by_doc[piece.doc_id], expected[piece.doc_id]))
        )
        ids_by_doc[piece.doc_id] += np.frombuffer(
            piece.ids, "<u4", piece.length
        ).tolist()
    assert ids_by_doc == expected

    for piece in sorted(rows, key=lambda piece: piece.offset):
        assert 4 * piece.offset == sum(map(len, sequences[piece.sequence_id]))
        sequences[piece.sequence_id].append(piece.ids)
    assembled = {
        row.sequence_id: row.ids for row in assemble_sequences(pieces_df).collect()
    }
    assert assembled == {
        sequence_id: b"".join(parts) for sequence_id, parts in sequences.items()
    }
    assert max(map(len, assembled.values())) == 4 * 1024
    assert sum(map(len, expected.values())) > 0.99 * 1024 * len(sequences)

    reshuffled_df = pack_documents(
        make_corpus_df(spark, ROWS[::-1]).repartition(5), bucket_bytes=200_000
    )
    assert_rows(reshuffled_df, to_sorted_tuples(pieces_df))


def test_placement_prefers_lowest_cost_over_most_free_space():
    # Two 30-token pieces use more space than one 50-token piece but cost less with attention included.
    lengths = np.array([50, 30, 30, 20])
    assert place(lengths, 100, 1.0, 8)[3].tolist() == [0, 1, 1, 1]
    assert place(lengths, 100, 0.0, 8)[3].tolist() == [0, 1, 1, 0]


def test_splits_documents_that_do_not_fit_unless_gaps_are_too_small():
    lengths = np.array([60, 60, 60, 200])
    assert place(lengths, 100, 0.0, 8)[2].tolist() == [60, 60, 40, 20, 100, 100]
    assert place(lengths, 100, 0.0, 41)[3].tolist() == [0, 1, 2, 3, 4]
    assert place(lengths[3:], 100, 0.0, 8)[1].tolist() == [0, 100]


@pytest.mark.parametrize(
    ("chosen", "stored"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_store_round_trip_and_layout(spark, tmp_path, many_tasks, chosen, stored):
    store = TokenStore(spark, str(tmp_path))
    store.write(
        make_corpus_df(spark, ROWS),
        encoding=chosen,
        row_group_bytes=8000,
        page_documents=2,
    )
    expected = brute_force.encode_documents(index_docs_by_id(ROWS))
    starts = accumulate(map(len, expected.values()), initial=0)
    rows = [
        (doc_id, start, len(ids), ids)
        for (doc_id, ids), start in zip(expected.items(), starts)
    ]
    assert_rows(store.documents(), rows)

    token_stream = [token for ids in expected.values() for token in ids]
    for start, end in [(5000, 40_001), (len(token_stream), len(token_stream) + 9)]:
        parts = store.token_range(start, end).orderBy("start").collect()
        assert [token for part in parts for token in part.ids] == token_stream[
            start:end
        ]

    files = [pq.ParquetFile(path) for path in sorted(tmp_path.glob("shards/*.parquet"))]
    assert [
        doc_id for file in files for doc_id in file.read()["doc_id"].to_pylist()
    ] == list(expected)
    assert len(files) > 1 and sum(file.num_row_groups for file in files) > len(files)
    doc_id_metadata, *_, ids_metadata = map(
        files[0].metadata.row_group(0).column, range(5)
    )
    assert (
        stored in ids_metadata.encodings
        and ids_metadata.has_offset_index
        and doc_id_metadata.has_column_index
    )

    filtered_df = store.documents().filter("doc_id = 7").select("n_tokens")
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,7)" in plan and "ids:array" not in plan


def test_empty_corpus(spark, tmp_path):
    assert_rows(pack_documents(make_corpus_df(spark, [])), [])
    assert_rows(
        TokenStore(spark, str(tmp_path)).write(make_corpus_df(spark, [])).documents(),
        [],
    )


def test_reports_match_brute_force(spark, data_dir, given):
    expected = brute_force.encode_documents(given())
    starts = accumulate(map(len, expected.values()), initial=0)
    assert_rows(
        stored_token_checksums(spark, data_dir),
        [
            (doc_id, start, len(ids), checksum(ids))
            for (doc_id, ids), start in zip(expected.items(), starts)
        ],
    )
    pieces = packed_pieces(spark, data_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, expected.values()))
    for piece in pieces:
        assert piece.ids_crc32 == checksum(
            expected[piece.doc_id][piece.start :][: piece.length]
        )
