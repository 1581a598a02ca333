"""Training sequence packing using the sum-of-squares bin packing algorithm (Csirik et al., 2006).

Let N(g) be the number of open sequences with remaining capacity g. Each piece is placed to minimise the sum of all
N(g) squared. This fills a sequence exactly where possible, and otherwise keeps a range of gap sizes for later pieces.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.scratch import stored


def pack_pieces(
    pieces_df: DataFrame, capacity: int = 2048, pieces_per_shard: int = 20_000
) -> DataFrame:
    """Add `sequence_id` and `offset` to the output of `tokenise_into_pieces`, replacing those columns if present.

    Pieces are hash-partitioned evenly across shards regardless of their texts or ids. Each shard is packed in
    descending length order, with ties broken by `doc_id` and `piece`. Packing tasks receive lengths, not token data.
    Every row is packed, including duplicates, and a null `length` counts as 0. A piece longer than `capacity` raises
    an error.
    """
    rows_df = pieces_df.drop("sequence_id", "offset").select(F.struct("*").alias("row"))
    rows_df = stored(
        rows_df.withColumn("number", F.monotonically_increasing_id()), "pieces"
    )
    n_shards = rows_df.count() // pieces_per_shard + 1
    lengths_df = rows_df.selectExpr(
        f"pmod(xxhash64(row.doc_id, row.piece), {n_shards}) AS shard",
        "number",
        "row.doc_id",
        "row.piece",
        "coalesce(row.length, 0) AS length",
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        sorted_pieces = shard.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        bin_ids, offsets = pack_sum_of_squares(
            sorted_pieces["length"].to_pylist(), capacity
        )
        sequence_ids = bin_ids * n_shards + shard["shard"][0].as_py()
        return pa.table(
            {
                "number": sorted_pieces["number"],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    assignments_df = lengths_df.groupBy("shard").applyInArrow(
        pack_shard, "number long, sequence_id long, offset long"
    )
    return rows_df.join(assignments_df.hint("shuffle_hash"), "number").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its `length`, concatenated `ids`, and its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    concat_expr = (
        "aggregate(pieces.ids, binary(''), (so_far, ids) -> concat(so_far, ids)) AS ids"
    )
    return sequences_df.selectExpr(
        "sequence_id",
        "length",
        concat_expr,
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def pack_sum_of_squares(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in input order and return each item's bin and offset. Ties are broken by the smallest gap."""
    if max(lengths, default=0) > capacity:
        raise ValueError(
            f"A piece of {max(lengths)} tokens does not fit a sequence of {capacity}."
        )
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    # Change in the sum of squares from removing or adding a bin at each gap size. Full and unopened bins are excluded.
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost = np.ones(capacity + 1)
    remove_cost[capacity] = add_cost[0] = 0

    def update_costs(gap: int) -> None:
        count = len(bins_by_gap[gap])
        remove_cost[gap], add_cost[gap] = (
            1 - 2 * count if count else np.inf
        ), 1 + 2 * count

    bin_ids = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    n_bins = 0
    for item_idx, length in enumerate(lengths):
        if not length:
            continue
        remaining_gap = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        gap = remaining_gap + length
        if gap == capacity:
            bin_id, n_bins = n_bins, n_bins + 1
        else:
            bin_id = bins_by_gap[gap].pop()
            update_costs(gap)
        if remaining_gap:
            bins_by_gap[remaining_gap].append(bin_id)
            update_costs(remaining_gap)
        bin_ids[item_idx], offsets[item_idx] = bin_id, capacity - gap
    return bin_ids, offsets
