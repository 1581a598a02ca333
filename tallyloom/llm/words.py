"""Split and hash the texts of an Arrow batch within a task, without creating a Python object per word."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 4 << 20

# Padding key for the n-gram context before a text's first token.
START_TOKEN = 0


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about `size` bytes of `text`, to bound a task's memory use."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        split_points = np.flatnonzero(np.diff(end_offsets // size)) + 1
        for start, stop in pairwise([0, *split_points, len(batch)]):
            if stop > start:
                yield batch.slice(start, stop - start)


def segment_starts(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, given the lengths of consecutive segments."""
    return np.cumsum(lengths) - lengths


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its segment."""
    return np.arange(lengths.sum()) - np.repeat(segment_starts(lengths), lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(len(lengths), np.result_type(values, np.int64))
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, segment_starts(lengths)[non_empty], dtype=sums.dtype
    )
    return sums


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string to a 64-bit key."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings)
    ).view(np.int64)


def mix_hashes(keys: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to 64-bit keys, so that combined hashes depend on the order of the keys."""
    mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return mixed.view(np.int64)


def normalise_words(words: pa.Array) -> pa.Array:
    """Lowercase words and remove all characters except letters and digits."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pN]+", "")


@dataclass(frozen=True)
class Words:
    """Flattened, dictionary-encoded words of several texts: `codes` index `vocabulary`; text i has `lengths[i]` words."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. Texts must not be null."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        lengths = pc.list_value_length(word_lists).to_numpy().astype(np.int64)
        return Words(
            encoded.dictionary, encoded.indices.to_numpy(), lengths
        )._without_empty()

    def respelled(self, replacements: pa.Array) -> "Words":
        """Map each vocabulary entry to its replacement, merging duplicate entries and dropping empty words."""
        encoded = replacements.dictionary_encode()
        return Words(
            encoded.dictionary, encoded.indices.to_numpy()[self.codes], self.lengths
        )._without_empty()

    def document_counts(self) -> np.ndarray:
        """Return the document frequency of each vocabulary entry."""
        pairs = np.sort(segment_ids(self.lengths) << 32 | self.codes)
        distinct = pairs[np.diff(pairs, prepend=-1) != 0]
        return np.bincount(distinct & 0xFFFFFFFF, minlength=len(self.vocabulary))

    def _without_empty(self) -> "Words":
        non_empty = (pc.binary_length(self.vocabulary).to_numpy() > 0)[self.codes]
        return (
            self
            if non_empty.all()
            else Words(
                self.vocabulary,
                self.codes[non_empty],
                segment_sums(non_empty, self.lengths),
            )
        )


def tokenise_for_lm(texts: pa.Array) -> Words:
    """Tokenise each text for the language models: lowercase ASCII letters, split into words and append an end token."""
    words = Words.of(pc.ascii_lower(texts))
    end_token = pa.array([" "], words.vocabulary.type)
    codes = np.insert(words.codes, np.cumsum(words.lengths), len(words.vocabulary))
    return Words(
        pa.concat_arrays([words.vocabulary, end_token]), codes, words.lengths + 1
    )


def lag_tokens(values: np.ndarray, lengths: np.ndarray, fill_value: int) -> np.ndarray:
    """Lag `values` by one token, using `fill_value` at the start of each text. Texts must not be empty."""
    shifted = np.roll(values, 1)
    shifted[segment_starts(lengths)] = fill_value
    return shifted


def compute_ngram_keys(
    tokens: np.ndarray, lengths: np.ndarray, order: int
) -> list[np.ndarray]:
    """Compute the hash key of the n-gram ending at each token, for n from 1 to `order`. Texts are left-padded."""
    keys = [tokens]
    for size in range(2, order + 1):
        keys.append(
            mix_hashes(lag_tokens(keys[-1], lengths, START_TOKEN) + size) ^ tokens
        )
    return keys
