from itertools import chain

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tallyloom.llm.cells import encode_counts, decode_counts, encode_keys, decode_keys


def flatten_with_lengths(groups: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain(*groups), np.int64), np.fromiter(
        map(len, groups), np.int64
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1))))
@example([[0, 127, 128], [], [2**14 - 1, 2**14], [2**56 - 1, 2**63 - 1]])
def test_counts_round_trip_per_cell(groups):
    cells = encode_counts(*flatten_with_lengths(groups))
    assert [
        decode_counts(pa.chunked_array([cells[i : i + 1]])).tolist()
        for i in range(len(cells))
    ] == groups
    assert decode_counts(pa.chunked_array([cells[1:], cells[:1]])).tolist() == list(
        chain(*groups[1:], *groups[:1])
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1))))
def test_keys_round_trip_in_cell_order(groups):
    cells = encode_keys(*flatten_with_lengths(groups))
    decoded = decode_keys(pa.chunked_array([cells[1:], cells[:1]]))
    assert all(
        map(np.array_equal, decoded, flatten_with_lengths(groups[1:] + groups[:1]))
    )


def test_small_counts_encode_to_one_byte_each():
    assert list(
        map(len, encode_counts(*flatten_with_lengths([[0, 1, 127], [128]])).to_pylist())
    ) == [3, 2]
