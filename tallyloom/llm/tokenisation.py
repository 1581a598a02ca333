"""Tokenise texts and split the token ids into pieces that fit a training sequence."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from tallyloom.llm.corpus import texts
from tallyloom.llm.words import Words, iter_chunks

ID_TYPE = np.dtype("<u4")

_PIECE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
    ]
)
_MAX_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 256
# Word delimiter: a control character that is rare in text, inserted as a separate word after each word.
_WORD_END = "\x03"


def tokenise_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | Path,
    capacity: int = 2048,
    end_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenise each text in full, append `end_id`, and split it into pieces of `capacity` tokens plus a remainder.

    Each row has `doc_id`, a zero-based `piece` index, `start` (the token offset in the document), `length` and `ids`
    as little-endian unsigned 32-bit integers. Null or empty text yields only `end_id`. Rows are not deduplicated,
    and rows with a null id are dropped.

    Set `by_word` if the tokenizer discards whitespace and encodes each word independently. Each worker process then
    caches token ids per word, which gives the same ids several times faster. Only the driver reads `tokenizer_file`.
    """
    sc = docs.sparkSession.sparkContext
    definition = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    # Each worker process reuses its copy of a broadcast value across tasks, so it serves as a per-process word cache.
    encode = (
        partial(_encode_by_word, memory=sc.broadcast({})) if by_word else _encode_whole
    )
    tokenise = partial(
        _tokenise_batches,
        definition=definition,
        encode=encode,
        capacity=capacity,
        end_id=end_id,
    )
    return texts(docs).mapInArrow(tokenise, from_arrow_schema(_PIECE_SCHEMA))


def _encode_whole(tokenizer: Tokenizer, contents: pa.Array) -> list[bytes]:
    encodings = (
        tokenizer.encode(text, add_special_tokens=False)
        for text in contents.to_pylist()
    )
    return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    delimiter_ids = tokenizer.encode(_WORD_END, add_special_tokens=False).ids
    encoded = [pa.array([], pa.binary())]
    for start in range(0, len(words), _WORDS_PER_CALL):
        ids, ends = _encode_with_end_offsets(
            tokenizer, words.slice(start, _WORDS_PER_CALL), delimiter_ids
        )
        offsets = np.append(0, ends * ID_TYPE.itemsize).astype(np.int32)
        encoded.append(
            pa.Array.from_buffers(
                pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
            )
        )
    return pa.concat_arrays(encoded)


def _encode_with_end_offsets(
    tokenizer: Tokenizer, words: pa.Array, delimiter_ids: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of `words` and the end offset of each word.

    Encoding one delimited string is much faster than encoding a list of words. Fall back to the list if the
    delimiter is not a single token, or if a word also produces the delimiter's id.
    """
    word_list = words.to_numpy(zero_copy_only=False).tolist()
    if len(delimiter_ids) == 1:
        (encoding,) = tokenizer.encode_batch_fast(
            [f" {_WORD_END} ".join([*word_list, ""])], add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        is_delimiter = ids == delimiter_ids[0]
        if np.count_nonzero(is_delimiter) == len(word_list):
            return ids[~is_delimiter], np.flatnonzero(is_delimiter) - np.arange(
                len(word_list)
            )
    encoding = tokenizer.encode(
        word_list, is_pretokenized=True, add_special_tokens=False
    )
    return np.array(encoding.ids, ID_TYPE), np.searchsorted(
        encoding.word_ids, np.arange(len(word_list)), side="right"
    )


def _encode_by_word(
    tokenizer: Tokenizer, contents: pa.Array, memory: Broadcast
) -> list[bytes]:
    """Encode texts using a per-word cache, stored as two Arrow arrays because they are much smaller than a dict."""
    words = Words.of(contents)
    cached_words, cached_ids = memory.value.get(
        "words", (pa.array([], words.vocabulary.type), pa.array([], pa.binary()))
    )
    codes = pc.index_in(cached_words, words.vocabulary)
    hits = codes.drop_null().to_numpy()
    misses = np.delete(np.arange(len(words.vocabulary)), hits)
    new_ids = _encode_words(tokenizer, words.vocabulary.take(misses))
    if len(cached_words) < _MAX_CACHED_WORDS:
        cache_parts = [cached_words, words.vocabulary.take(misses)], [
            cached_ids,
            new_ids,
        ]
        memory.value["words"] = tuple(map(pa.concat_arrays, cache_parts))
    encoded_vocab = pa.concat_arrays(
        [cached_ids.filter(codes.is_valid()), new_ids]
    ).take(np.argsort(np.append(hits, misses)))
    encoded_words = encoded_vocab.take(words.codes)
    return pc.binary_join(
        pa.ListArray.from_arrays(np.append(0, np.cumsum(words.lengths)), encoded_words),
        b"",
    ).to_pylist()


def _tokenise_batches(
    batches: Iterable[pa.RecordBatch],
    definition: Broadcast,
    encode: Callable,
    capacity: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    tokenizer = Tokenizer.from_str(definition.value)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    end_token = np.array([end_id], ID_TYPE).tobytes()
    id_size = ID_TYPE.itemsize
    for chunk in iter_chunks(batches):
        pieces = []
        for doc_id, encoded in zip(
            chunk["doc_id"].to_pylist(), encode(tokenizer, chunk["text"]), strict=True
        ):
            ids = encoded + end_token
            for piece_index, start in enumerate(
                range(0, len(ids) // id_size, capacity)
            ):
                piece = ids[start * id_size : (start + capacity) * id_size]
                pieces.append(
                    (doc_id, piece_index, start, len(piece) // id_size, piece)
                )
        yield pa.record_batch(list(zip(*pieces, strict=True)), _PIECE_SCHEMA)
        pa.default_memory_pool().release_unused()
