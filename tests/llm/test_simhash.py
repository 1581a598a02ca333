import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyloom.llm.golay import (
    compute_lsh_keys,
    find_nearby_codeword_indices,
    compute_syndromes,
)
from tallyloom.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.builders import frame
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_edge_case_documents_df,
)
from tests.support import assert_same_rows, collect_multiset, collect_as_map


def to_signed_int64(fingerprint: int) -> int:
    return fingerprint - (fingerprint >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    labels = {doc_id: doc_id for doc_id in fingerprints}
    for left_id, right_id in combinations(fingerprints, 2):
        if (
            fingerprints[left_id] ^ fingerprints[right_id]
        ).bit_count() <= max_distance and labels[left_id] != labels[right_id]:
            labels_to_merge = labels[left_id], labels[right_id]
            labels = {
                doc_id: min(labels_to_merge) if label in labels_to_merge else label
                for doc_id, label in labels.items()
            }
    return labels


def test_codewords_form_perfect_golay_code():
    messages = np.arange(4_096) << 11
    codewords = messages | compute_syndromes(messages)
    weights = Counter(np.bitwise_count(codewords).tolist())
    assert weights == {
        0: 1,
        7: 253,
        8: 506,
        11: 1_288,
        12: 1_288,
        15: 506,
        16: 253,
        23: 1,
    }
    words = np.random.default_rng(1).integers(1 << 23, size=200)
    for word, indices in zip(words, find_nearby_codeword_indices(words), strict=True):
        distances = np.bitwise_count(codewords ^ word)
        assert indices[0] == distances.argmin() and set(indices) - {-1} == set(
            np.flatnonzero(distances <= 4)
        )


@pytest.mark.parametrize("seed", range(12))
def test_fingerprints_within_four_bits_share_lsh_key_and_random_ones_do_not(seed):
    rng = np.random.default_rng(seed)
    centre = rng.integers(-(2**63), 2**63, 1) * (seed > 0)
    neighbours = centre ^ np.bitwise_or.reduce(1 << rng.integers(64, size=(4, 8_000)))
    row_indices, keys = compute_lsh_keys(
        np.concatenate([neighbours, rng.integers(-(2**63), 2**63, 1_000)])
    )
    assert set(row_indices[np.isin(keys, compute_lsh_keys(centre)[1])]) == set(
        range(len(neighbours))
    )


@pytest.mark.parametrize(("distance", "block_size"), [(4, 1_024), (4, 8), (2, 1_024)])
def test_components_match_brute_force_with_and_without_bucket_tiling(
    spark, distance, block_size
):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(280):
        base_value = rng.choice([values[0], values[-1], rng.choice(values)])
        values.append(
            base_value
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        )
    fingerprints = dict(zip(rng.sample(range(-500, 500), 300), values, strict=True))
    df = frame(
        spark,
        "doc_id long, fingerprint long",
        [(doc_id, to_signed_int64(value)) for doc_id, value in fingerprints.items()],
    )
    actual = collect_as_map(
        link_fingerprints(df, distance, block_size), "doc_id", "component_id"
    )
    assert actual == reference_connected_components(fingerprints, distance)


def test_edge_case_fingerprints_and_components_match_reference(spark):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    labels = reference_connected_components(fingerprints)
    expected = Counter(
        (doc_id, to_signed_int64(fingerprints[doc_id]), labels[doc_id])
        for doc_id in [*EDGE_CASE_TEXTS, 4]
    )
    assert (
        collect_multiset(
            find_near_duplicate_groups(create_edge_case_documents_df(spark))
        )
        == expected
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    docs = create_edge_case_documents_df(spark)
    near_duplicate_df = (
        docs.filter("doc_id = 8")
        .replace(8, 12, "doc_id")
        .replace(EDGE_CASE_TEXTS[8], f"{EDGE_CASE_TEXTS[8]} a b", "text")
    )
    assert_same_rows(
        drop_near_duplicates(docs.union(near_duplicate_df)),
        docs.filter("doc_id NOT IN (2, 3, 7)").distinct(),
    )


def test_empty_input_returns_no_groups_and_unsupported_distance_raises(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="4 bits"):
        link_fingerprints(
            frame(spark, "doc_id long, fingerprint long", []), max_distance=5
        )
