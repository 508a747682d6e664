"""Fixtures for the smallest input corpus and for forcing large-table code paths on small data."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow.parquet as pq
import pytest

from stratalake.llm import postings
from stratalake.operators import joins


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def given(data_dir) -> Callable[[str, str, str], dict]:
    """Return a function that reads two columns of an input table as a key-value dict."""

    def read_mapping(
        table: str = "documents", key: str = "doc_id", value: str = "text"
    ) -> dict:
        columns = pq.read_table(f"{data_dir}/{table}.parquet").sort_by(key).to_pydict()
        return dict(zip(columns[key], columns[value]))

    return read_mapping


@pytest.fixture
def as_if_large(monkeypatch, configure) -> None:
    """Disable broadcast joins, split postings into many buckets, and treat frequent keys as hot."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(postings, "TEXT_BYTES_PER_BUCKET", 20_000)
    monkeypatch.setattr(postings, "PIECE_BYTES", 30_000)
    monkeypatch.setattr(postings, "SKEW_PROBE_SHARE", 0.7)
