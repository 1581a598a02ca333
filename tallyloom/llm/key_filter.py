"""A size-bounded Bloom filter for pre-filtering join keys during a scan.

There are no false negatives. The false positive rate rises as the filter saturates, but the join stays exact.
"""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.scratch import releasing_shuffles

_MIN_WORDS = 1 << 16
_MAX_WORDS = 1 << 22
_KEYS_PER_WORD = 4

# A key's low bits select a 64-bit word, and the six-bit fields at these offsets select the three bits to set in it.
_BIT_FIELDS = (40, 48, 56)


def build_bloom_filter(df: DataFrame, key: str) -> Broadcast:
    """Build and broadcast a Bloom filter of at most 32 MiB for a column of 64-bit hashes. `df` is read twice."""
    n_words = min(
        max(1 << (df.count() // _KEYS_PER_WORD).bit_length(), _MIN_WORDS), _MAX_WORDS
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({key}, {offset}) & 63))"
        for offset in _BIT_FIELDS
    )
    with releasing_shuffles(df.sparkSession):
        by_word = df.groupBy(F.expr(f"int({key} & {n_words - 1}) AS word"))
        nonzero_words = by_word.agg(F.expr(f"bit_or({bitmask_sql}) AS bits")).toArrow()
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(words)


def probe_bloom_filter(bloom_filter: Broadcast, keys: np.ndarray) -> np.ndarray:
    """Return the indices of the `keys` that may be in the filter."""
    words = bloom_filter.value[keys & (len(bloom_filter.value) - 1)]
    indices = np.flatnonzero(words >> (keys >> _BIT_FIELDS[0] & 63) & 1)
    for offset in _BIT_FIELDS[1:]:
        indices = indices[words[indices] >> (keys[indices] >> offset & 63) & 1 == 1]
    return indices
