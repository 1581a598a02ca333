"""Vectorised encoding of integer segments as the values of a binary column, with no per-segment overhead."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.llm.words import segment_positions, segment_sums

_KEY_TYPE = np.dtype("<i8")

# Counts are varints with seven bits per byte, least significant first. The high bit is set on every byte but the first.
_VARINT_PAYLOAD_BITS = 7
_CONTINUATION_BIT = 1 << _VARINT_PAYLOAD_BITS


def encode_keys(keys: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Encode each segment of 64-bit keys as one binary value."""
    return _to_binary_array(keys.astype(_KEY_TYPE), lengths * _KEY_TYPE.itemsize)


def decode_keys(encoded: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `encode_keys` into a flat array of keys and the length of each segment."""
    return (
        _concat_bytes(encoded).view(_KEY_TYPE),
        pc.binary_length(encoded).to_numpy() // _KEY_TYPE.itemsize,
    )


def encode_counts(counts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Varint-encode each segment of non-negative counts as one binary value. A count below 128 takes one byte."""
    multibyte_indices = np.flatnonzero(counts >= _CONTINUATION_BIT)
    n_extra_bytes = (np.frexp(counts[multibyte_indices])[1] - 1) // _VARINT_PAYLOAD_BITS
    count_indices = np.repeat(multibyte_indices, n_extra_bytes)
    high_bits = counts[count_indices] >> _VARINT_PAYLOAD_BITS * (
        segment_positions(n_extra_bytes) + 1
    )
    data = np.insert(
        counts.astype(np.uint8) & _CONTINUATION_BIT - 1,
        count_indices + 1,
        high_bits.astype(np.uint8) | _CONTINUATION_BIT,
    )
    ends = np.cumsum(lengths)
    return _to_binary_array(
        data, np.diff(ends + np.searchsorted(count_indices, ends), prepend=0)
    )


def decode_counts(encoded: pa.ChunkedArray) -> np.ndarray:
    """Decode the output of `encode_counts` into a flat array of counts."""
    data = _concat_bytes(encoded)
    counts = data[data < _CONTINUATION_BIT].astype(np.int64)
    continuation_offsets = np.flatnonzero(data >= _CONTINUATION_BIT)
    multibyte_indices, n_extra_bytes = np.unique(
        continuation_offsets - np.arange(len(continuation_offsets)) - 1,
        return_counts=True,
    )
    high_bits = (data[continuation_offsets] - _CONTINUATION_BIT).astype(
        np.int64
    ) << _VARINT_PAYLOAD_BITS * (segment_positions(n_extra_bytes) + 1)
    counts[multibyte_indices] += segment_sums(high_bits, n_extra_bytes)
    return counts


def _to_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets.buffers()[1], pa.py_buffer(data)]
    )


def _concat_bytes(encoded: pa.ChunkedArray) -> np.ndarray:
    single_list = pa.ListArray.from_arrays([0, len(encoded)], encoded.combine_chunks())
    return np.frombuffer(
        pc.binary_join(single_list, pa.scalar(b"", encoded.type))[0].as_buffer(),
        np.uint8,
    )
