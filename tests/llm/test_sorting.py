"""Test integer record sorting and packing against a Python reference."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from stratalake.llm.sorting import dense_ranks, sort_records
from stratalake.llm.tasks import RecordLayout


def make_field_with_ties(
    rng: np.random.Generator, count: int, dtype: str
) -> np.ndarray:
    """Generate a low-cardinality field where some values differ only in the lowest or highest bit."""
    max_value = np.iinfo(dtype).max
    return rng.choice(
        np.array([0, 1, max_value // 2, max_value - 1, max_value], dtype), count
    )


@pytest.mark.parametrize("count", [0, 1, 2, 255, 256, 5000])
@pytest.mark.parametrize("dtypes", ["u1", "u8", "u1 u4 u2", "i8 u1 u8 u4", "u4 " * 10])
def test_order_and_ranks_match_sorted_tuples(count, dtypes):
    rng = np.random.default_rng(count)
    fields = [make_field_with_ties(rng, count, dtype) for dtype in dtypes.split()]
    records = list(zip(*(field.tolist() for field in fields)))
    ranks = {record: rank for rank, record in enumerate(sorted(set(records)))}

    assert sort_records(fields)[0].tolist() == sorted(
        range(count), key=records.__getitem__
    )
    assert dense_ranks(fields).tolist() == [ranks[record] for record in records]
    assert list(zip(*(field.tolist() for field in fields))) == records


@pytest.mark.parametrize("buckets", [[0, 0, 3, 700], [700, 0, 3, 0]])
@pytest.mark.parametrize("width", range(1, 9))
def test_packed_records_round_trip_in_bucket_order(width, buckets):
    values = [0, 1, 200, -1 if width == 8 else 256**width - 1]
    layout = RecordLayout(value=width)
    packed = pa.table(layout.pack(np.array(buckets), np.array(values)))
    expected = [values[index] for index in sorted(range(4), key=buckets.__getitem__)]
    assert packed["bucket"].to_pylist() == [0, 3, 700]
    assert layout.unpack(packed)[0].tolist() == expected
