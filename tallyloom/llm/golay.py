"""Locality-sensitive hashing (LSH) keys for 64-bit fingerprints, based on the perfect (23, 12) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one codeword. A word's *indices* are the 12-bit messages of
the codewords that it and its one-bit neighbours decode to: one or six of them. Words at most two bits apart share a
neighbour, and therefore an index.

A fingerprint is split into three segments. For fingerprints within Hamming distance 4, there are two cases:

* One segment is equal. Then one of the others differs by at most two bits, so a segment and an index form a key.
* Each segment differs, by one bit or, for at most one of them, by two. Then three indices form a key.

This gives about 130 keys of 33 to 36 bits. Two unrelated fingerprints collide with a probability of about 1e-7.
"""

from itertools import combinations, permutations

import numpy as np

MAX_DISTANCE = 4

_LENGTH, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_KIND_SHIFT = 3 * _INDEX_BITS


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word modulo the generator polynomial, which is 0 for a codeword."""
    for bit in reversed(range(_CHECK_BITS, _LENGTH)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _build_error_patterns() -> np.ndarray:
    """Build a table of each syndrome's error patterns of up to four bits, in ascending weight and padded with -1."""
    patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(_LENGTH), weight)
    ]
    table = np.full((1 << _CHECK_BITS, 6), -1)
    next_slot = [0] * (1 << _CHECK_BITS)
    for pattern, syndrome in zip(
        patterns, compute_syndromes(np.array(patterns)).tolist(), strict=True
    ):
        table[syndrome, next_slot[syndrome]] = pattern
        next_slot[syndrome] += 1
    return table


_ERROR_PATTERNS = _build_error_patterns()


def find_nearby_codeword_indices(words: np.ndarray) -> np.ndarray:
    """Return six indices per word: that of its nearest codeword first, then any others, padded with -1."""
    errors = _ERROR_PATTERNS[compute_syndromes(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> _CHECK_BITS)


def compute_lsh_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of row indices and LSH keys. Fingerprints within `MAX_DISTANCE` bits always share a key."""
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    indices = [find_nearby_codeword_indices(segment) for segment in segments]
    row_indices, keys = [], []
    for kind, (exact_segment, near_segment) in enumerate(
        permutations(range(len(segments)), 2), 1
    ):
        rows, columns = np.nonzero(indices[near_segment] >= 0)
        row_indices.append(rows)
        keys.append(
            kind << _KIND_SHIFT
            | segments[exact_segment][rows] << _INDEX_BITS
            | indices[near_segment][rows, columns]
        )

    # If two segments differ by one bit, one has even parity, and the other's indices include that one's nearest codeword.
    # An even-parity segment thus needs its extra indices only for a two-bit difference, which at most one segment has.
    first_cost, second_cost, third_cost = (
        np.where(
            codeword_indices < 0,
            2,
            (np.bitwise_count(segment) % 2 == 0)[:, None] & (np.arange(6) > 0),
        ).astype(np.int8)
        for segment, codeword_indices in zip(segments, indices, strict=True)
    )
    total_cost = (
        first_cost[:, :, None, None]
        + second_cost[:, None, :, None]
        + third_cost[:, None, None, :]
    )
    rows, *columns = np.nonzero(total_cost <= 1)
    row_indices.append(rows)
    keys.append(
        sum(
            indices[i][rows, columns[i]] << i * _INDEX_BITS
            for i in range(len(segments))
        )
    )
    return np.concatenate(row_indices), np.concatenate(keys)
