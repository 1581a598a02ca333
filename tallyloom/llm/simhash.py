"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002), joined on Golay-code LSH keys.

Fingerprints are deduplicated before the search, then bucketed by key. Hamming distances are verified within each
bucket, which emits only a spanning forest of its edges. Skewed buckets are split into tiles that are verified by
separate tasks. Connectivity is preserved, and the number of edges emitted grows only with the number of keys.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.corpus import hash_uniform, texts
from tallyloom.llm.golay import MAX_DISTANCE, compute_lsh_keys
from tallyloom.llm.scratch import get_shuffle_partitions, stored
from tallyloom.operators.components import connected_components
from tallyloom.operators.skew import join_lookup
from tallyloom.runtime import broadcast_if_small

_SEED = 42
_SHINGLES_PER_RUN = 1 << 15
_FINGERPRINTS_PER_BATCH = 2_000

# Skewed buckets are detected by sampling about this many fingerprints per block of a bucket.
_DRAWS_PER_BLOCK = 16


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of each full text as a signed long.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set in the XXH64 of more
    than half the shingles. A text with fewer than `shingle_words` words forms a single shingle. Null texts and texts
    without words hash to 0.
    """

    def compute_fingerprints(text_array: pa.Array) -> pa.Array:
        fingerprints = (
            _compute_fingerprint(text.as_py() or b"", shingle_words)
            for text in text_array.cast(pa.large_binary())
        )
        return pa.array(np.fromiter(fingerprints, np.int64, len(text_array)))

    return F.arrow_udf(compute_fingerprints, "long")(text)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the minimum id in the connected component) for each row.

    Documents are linked if their fingerprints differ by at most `max_distance` bits. Null and empty texts have
    fingerprint 0 and are linked like any other. Duplicate rows are preserved, and rows with a null id are dropped.
    """
    fingerprints_df = texts(docs).select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    return link_fingerprints(stored(fingerprints_df, "fingerprints"), max_distance)


def link_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = 1_024,
) -> DataFrame:
    """Add `component_id` to materialised `doc_id` and `fingerprint` rows. `block_size` only affects parallelism."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"Golay keys find every link only up to a distance of {MAX_DISTANCE} bits."
        )
    nodes_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies")
    )
    nodes_df = stored(nodes_df, "fingerprint-classes")
    buckets_df = (
        _split_skewed_buckets(nodes_df.drop("copies"), block_size)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    edges_df = buckets_df.mapInArrow(
        partial(_verify_buckets, max_distance=max_distance), "node long, peer long"
    )
    components_df = connected_components(
        stored(edges_df.distinct(), "near-links"), "node", "peer"
    )

    groups_df = nodes_df.join(components_df, "node", "left").filter(
        "copies > 1 OR root IS NOT NULL"
    )
    groups_df = stored(
        groups_df.selectExpr("fingerprint", "coalesce(root, node) AS root"),
        "near-groups",
    )
    labelled_df = join_lookup(fingerprints_df, groups_df, ["fingerprint"])
    return labelled_df.selectExpr(
        "doc_id", "fingerprint", "coalesce(root, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep one copy of the minimum-id row in each group from `find_near_duplicate_groups`, preserving all columns."""
    groups_df = find_near_duplicate_groups(docs, shingle_words, max_distance)
    id_stats_df = groups_df.groupBy("doc_id").agg(
        F.expr("bool_or(doc_id = component_id) AS stays"), F.expr("count(*) AS rows")
    )
    duplicate_ids_df = broadcast_if_small(
        stored(
            id_stats_df.filter("NOT stays OR rows > 1").drop("rows"), "near-duplicates"
        )
    )
    unaffected_df = docs.filter(F.col("doc_id").isNotNull()).join(
        duplicate_ids_df, "doc_id", "left_anti"
    )
    deduplicated_df = docs.join(
        duplicate_ids_df.filter("stays"), "doc_id", "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return unaffected_df.unionByName(deduplicated_df).select(*docs.columns)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    chunks = (
        hashes[offset : offset + _SHINGLES_PER_RUN].view(np.uint8)
        for offset in range(0, len(hashes), _SHINGLES_PER_RUN)
    )
    bit_counts = sum(
        np.unpackbits(chunk)
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint16)
        .astype(np.int64)
        for chunk in chunks
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def _explode_lsh_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _FINGERPRINTS_PER_BATCH):
            chunk = batch.slice(start, _FINGERPRINTS_PER_BATCH)
            row_indices, keys = compute_lsh_keys(chunk["fingerprint"].to_numpy())
            yield chunk.take(row_indices).append_column("key", pa.array(keys))


def _split_skewed_buckets(nodes_df: DataFrame, block_size: int) -> DataFrame:
    """Return one row per fingerprint and `bucket`. Skewed keys are split into blocks, with a bucket per block pair."""
    schema = "fingerprint long, node long, key long"
    sample_fraction = min(_DRAWS_PER_BLOCK / block_size, 1.0)
    sample_counts_df = (
        nodes_df.filter(hash_uniform("fingerprint") < sample_fraction)
        .mapInArrow(_explode_lsh_keys, schema)
        .groupBy("key")
        .count()
    )
    skewed_keys_df = sample_counts_df.select(
        "key", F.ceil(F.col("count") / sample_fraction / block_size).alias("blocks")
    ).filter("blocks > 2")
    # Each fingerprint explodes into over a hundred rows, so the default input partitions would be far too coarse.
    repartitioned_df = nodes_df.repartition(
        get_shuffle_partitions(nodes_df.sparkSession), "fingerprint"
    )
    keyed_df = repartitioned_df.mapInArrow(_explode_lsh_keys, schema).join(
        broadcast_if_small(stored(skewed_keys_df, "crowded-keys")), "key", "left"
    )

    other_blocks_expr = "array_remove(sequence(0, blocks - 1), block)"
    tiled_df = keyed_df.withColumn(
        "block", F.expr("pmod(xxhash64(fingerprint, key), blocks)")
    )
    tiled_df = tiled_df.withColumn("other", F.explode_outer(F.expr(other_blocks_expr)))
    bucket_expr = "if(blocks IS NULL, key, xxhash64(key, least(block, other), greatest(block, other))) AS bucket"
    return tiled_df.selectExpr(bucket_expr, "fingerprint", "node")


def _verify_buckets(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs in a partition sorted by bucket, buffering each batch's last bucket until complete."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending, np.stack([column.to_numpy() for column in batch.columns])]
        )
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield _build_spanning_edges(*complete, max_distance)
    yield _build_spanning_edges(*pending, max_distance)


def _build_spanning_edges(
    buckets: np.ndarray,
    fingerprints: np.ndarray,
    node_ids: np.ndarray,
    max_distance: int,
) -> pa.RecordBatch:
    """Run union-find on same-bucket pairs within `max_distance` and link each node to its component's minimum node."""
    nodes, node_indices = np.unique(node_ids, return_inverse=True)
    roots = np.arange(len(nodes))
    active_rows = np.arange(len(buckets))
    bucket_ends = np.searchsorted(buckets, buckets, "right")
    for offset in count(1):
        active_rows = active_rows[active_rows + offset < bucket_ends[active_rows]]
        if not len(active_rows):
            break
        matched_rows = active_rows[
            np.bitwise_count(
                (fingerprints[active_rows] ^ fingerprints[active_rows + offset]).view(
                    np.uint64
                )
            )
            <= max_distance
        ]
        left = node_indices[matched_rows]
        right = node_indices[matched_rows + offset]
        while (roots[left] != roots[right]).any():
            np.minimum.at(
                roots,
                np.maximum(roots[left], roots[right]),
                np.minimum(roots[left], roots[right]),
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "peer": nodes[roots[has_parent]]}
    )
