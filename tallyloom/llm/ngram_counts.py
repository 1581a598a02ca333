"""Exact, distributed training counts for the n-gram at every token of a corpus. No table has to fit on one machine.

The corpus is tokenised once into blocks of a few megabytes. Each block sends its distinct n-gram keys and local
counts to range-partitioned shards. Each shard sums the counts and responds in request order, so responses need no
keys or positions. A block sends each n-gram only once, regardless of its frequency.
The shard count grows with the corpus, so a block's requests are sliced from one buffer, never processed individually.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.cells import encode_counts, decode_counts, encode_keys, decode_keys
from tallyloom.llm.corpus import texts
from tallyloom.llm.scratch import get_shuffle_partitions, stored
from tallyloom.llm.words import (
    iter_chunks,
    hash_strings,
    tokenise_for_lm,
    compute_ngram_keys,
)

TOKENS_PER_SHARD = 1 << 20

_BLOCK_SCHEMA = (
    "deleted boolean, n_tokens long, train_tokens long, train_texts long,"
    " doc_ids binary, training binary, lengths binary, vocabulary binary, codes binary"
)


@dataclass(frozen=True)
class TrainingTotals:
    """The number of texts, tokens and distinct tokens in the training set."""

    texts: int
    tokens: int
    types: int


@dataclass(frozen=True)
class CountedBlock:
    """A block of complete texts. `keys[n - 1]` and `counts[n - 1]` describe the n-gram ending at each token."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    keys: list[np.ndarray]
    counts: list[np.ndarray]


class CorpusCounts:
    """A tokenised corpus with n-gram counts computed over the texts matching the `training` predicate.

    Training texts matching `deleted` are stored in separate blocks so they can be processed independently.
    """

    def __init__(self, docs: DataFrame, training: Column, deleted: Column, order: int):
        self._order = order
        flagged_df = texts(
            docs,
            training.eqNullSafe(True).alias("training"),
            (training & deleted).alias("deleted"),
        )
        blocks_df = flagged_df.fillna(False, "deleted").mapInArrow(
            _encode_blocks, _BLOCK_SCHEMA
        )
        self._blocks = stored(
            blocks_df.withColumn("block", F.monotonically_increasing_id()),
            "token-blocks",
        )

        sums = self._blocks.agg(
            F.sum("n_tokens"), F.sum("train_texts"), F.sum("train_tokens")
        ).first()
        n_tokens, train_texts, train_tokens = (value or 0 for value in sums)
        shards = max(
            n_tokens // TOKENS_PER_SHARD, get_shuffle_partitions(docs.sparkSession)
        )
        response_dfs = [self._count(size, shards) for size in range(1, order + 1)]
        self._answers = reduce(DataFrame.unionByName, response_dfs).drop("types")
        self.totals = TrainingTotals(
            train_texts,
            train_tokens,
            response_dfs[0].agg(F.sum("types")).first()[0] or 0,
        )

    def visit(
        self,
        func: Callable[[CountedBlock], pa.Table],
        schema: str,
        only_deleted: bool = False,
    ) -> DataFrame:
        """Cogroup each block with its n-gram counts and apply `func` to the result."""
        blocks_df = self._blocks
        responses_df = self._answers
        order = self._order
        if only_deleted:
            blocks_df = blocks_df.filter("deleted")
            responses_df = responses_df.filter("deleted")
        cogrouped = blocks_df.groupBy("block").cogroup(responses_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, responses: func(
                _build_counted_block(block, responses, order)
            ),
            schema,
        )

    def _count(self, size: int, shards: int) -> DataFrame:
        routing_schema = "block long, deleted boolean, shard long"
        requests_df = self._blocks.mapInArrow(
            partial(_build_shard_requests, size=size, shards=shards),
            f"{routing_schema}, keys binary, own binary",
        )
        responses_df = requests_df.groupBy("shard").applyInArrow(
            _build_shard_responses, f"{routing_schema}, counts binary, types long"
        )
        return stored(responses_df.withColumn("size", F.lit(size)), "ngram-answers")


def _compress_ints(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers, so that small values take about one byte each."""
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(planes.tobytes(), 1)


def _decompress_ints(compressed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(8, -1)
    return np.stack(planes, axis=1).view("<i8").ravel()


def _encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    split_batches = (
        batch.filter(pc.equal(batch["deleted"], flag))
        for batch in batches
        for flag in (False, True)
    )
    for chunk in iter_chunks(split_batches):
        tokens = tokenise_for_lm(chunk["text"])
        is_training = chunk["training"].to_numpy(zero_copy_only=False)
        block = {
            "deleted": chunk["deleted"][0].as_py(),
            "n_tokens": len(tokens.codes),
            "train_tokens": tokens.lengths[is_training].sum(),
            "train_texts": is_training.sum(),
            "doc_ids": _compress_ints(chunk["doc_id"].to_numpy()),
            "training": _compress_ints(is_training),
            "lengths": _compress_ints(tokens.lengths),
            "vocabulary": _compress_ints(hash_strings(tokens.vocabulary)),
            "codes": _compress_ints(tokens.codes),
        }
        yield pa.RecordBatch.from_pylist([block])


def _compute_block_keys(block: dict, order: int) -> list[np.ndarray]:
    return compute_ngram_keys(
        _decompress_ints(block["vocabulary"])[_decompress_ints(block["codes"])],
        _decompress_ints(block["lengths"]),
        order,
    )


def _build_shard_requests(
    batches: Iterable[pa.RecordBatch], size: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Range-partition each block's sorted keys, so that responses sorted by shard align with the keys."""
    for block in (
        batch.slice(row_idx, 1).to_pylist()[0]
        for batch in batches
        for row_idx in range(len(batch))
    ):
        keys, inverse = np.unique(
            _compute_block_keys(block, size)[-1], return_inverse=True
        )
        is_training = np.repeat(
            _decompress_ints(block["training"]) == 1, _decompress_ints(block["lengths"])
        )
        local_counts = np.bincount(inverse[is_training], minlength=len(keys))
        shard_ids, lengths = np.unique(
            ((keys >> 33) + (1 << 30)) * shards >> 31, return_counts=True
        )
        yield pa.record_batch(
            {
                "block": np.full(len(shard_ids), block["block"]),
                "deleted": np.full(len(shard_ids), block["deleted"]),
                "shard": shard_ids,
                "keys": encode_keys(keys, lengths),
                "own": encode_counts(local_counts, lengths),
            }
        )


def _build_shard_responses(asked: pa.Table) -> pa.Table:
    """Return total counts for one shard's requests. The first row also holds its number of distinct training keys."""
    keys, lengths = decode_keys(asked["keys"])
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    totals = np.zeros(len(unique_keys), np.int64)
    np.add.at(totals, inverse, decode_counts(asked["own"]))
    type_counts = np.zeros(len(asked), np.int64)
    type_counts[0] = np.count_nonzero(totals)
    responses = asked.drop_columns(["keys", "own"]).append_column(
        "counts", encode_counts(totals[inverse], lengths)
    )
    return responses.append_column("types", pa.array(type_counts))


def _build_counted_block(
    blocks: pa.Table, responses: pa.Table, order: int
) -> CountedBlock:
    (block,) = blocks.to_pylist()
    keys = _compute_block_keys(block, order)
    counts = []
    for size in range(1, order + 1):
        encoded_counts = responses.filter(pc.equal(responses["size"], size)).sort_by(
            "shard"
        )["counts"]
        _, inverse = np.unique(keys[size - 1], return_inverse=True)
        counts.append(decode_counts(encoded_counts)[inverse])
    return CountedBlock(
        _decompress_ints(block["doc_ids"]),
        _decompress_ints(block["lengths"]),
        keys,
        counts,
    )
