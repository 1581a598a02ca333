"""Benchmark contamination detection with spaced seeds (Ma, Tromp and Li, "PatternHunter", 2002).

A seed hashes the terms at the 1s of a mask and ignores those at its 0s, so it tolerates word substitutions.
Matching seeds give a candidate alignment of a document with a benchmark item, which is then verified term by term.
Terms are words without case or punctuation. Passages are deduplicated, so each is joined and verified only once.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.corpus import text_or_empty, texts
from tallyloom.llm.key_filter import build_bloom_filter, probe_bloom_filter
from tallyloom.llm.scratch import stored
from tallyloom.llm.words import (
    Words,
    normalise_words,
    iter_chunks,
    hash_strings,
    segment_positions,
    segment_starts,
    mix_hashes,
)
from tallyloom.operators.skew import join_lookup
from tallyloom.runtime import broadcast_if_small

_PASSAGE_SCHEMA = "doc_id long, first long, terms array<long>, seeds array<struct<seed: long, place: long>>"

# Maximum span of a passage's seed hits, in terms. This avoids copying a long document for each alignment.
_PASSAGE_TERMS = 512


@dataclass(frozen=True)
class OverlapRule:
    """A document overlaps an item if it contains `window` consecutive item terms with at most `max_substitutions`.

    Shorter items must match exactly and in full, and items below `min_item_terms` are ignored as common phrases.
    The default masks are lossless for the default window: at least one seed matches wherever the substitutions are.
    """

    window: int = 13
    max_substitutions: int = 3
    min_item_terms: int = 8
    masks: tuple[str, ...] = ("101111", "111011", "1100001011")


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per alignment of a document with a benchmark item (`item_id`, `text`) that satisfies the rule.

    The columns are `doc_id`, `item_id`, `start` and `end` (the matching term range in the document, end
    exclusive), `matched` (matching terms within qualifying windows) and `item_terms`. Null and empty texts never
    match, duplicate rows on either side are reported once, and documents with a null id are dropped.
    """
    hashed_items = benchmark.select(
        "item_id", text_or_empty().alias("text")
    ).withColumn("item", F.xxhash64("text"))
    distinct_items = hashed_items.selectExpr("item AS doc_id", "text").distinct()
    items = stored(
        distinct_items.mapInArrow(
            partial(_extract_passages, rule=rule, wanted=None), _PASSAGE_SCHEMA
        ),
        "benchmark-seeds",
    )
    item_seeds = items.select(
        F.col("doc_id").alias("item"), F.inline("seeds")
    ).withColumnRenamed("place", "item_place")

    extract_passages = partial(
        _extract_passages, rule=rule, wanted=build_bloom_filter(item_seeds, "seed")
    )
    occurrences = (
        texts(docs)
        .mapInArrow(extract_passages, _PASSAGE_SCHEMA)
        .withColumn("passage", F.xxhash64("terms", "seeds"))
    )
    occurrences = stored(occurrences, "seeded-passages")
    passages = stored(
        occurrences.select("passage", "terms", "seeds").distinct(), "distinct-passages"
    )
    hits = passages.select("passage", F.inline("seeds")).join(
        broadcast_if_small(item_seeds), "seed"
    )
    alignments = hits.selectExpr(
        "passage", "item", "place - item_place AS shift"
    ).distinct()

    candidates = alignments.join(passages.drop("seeds"), "passage")
    candidates = join_lookup(
        candidates,
        items.selectExpr("doc_id AS item", "terms AS item_text"),
        ["item"],
        "inner",
    )
    verified = stored(_verify_alignments(candidates, rule), "verified-passages")
    passage_matches = join_lookup(
        occurrences.select("doc_id", "first", "passage"), verified, ["passage"], "inner"
    )
    overlaps = _merge_passage_matches(passage_matches).join(
        broadcast_if_small(hashed_items.select("item", "item_id").distinct()), "item"
    )
    return overlaps.select("doc_id", "item_id", "start", "end", "matched", "item_terms")


def build_contamination_report(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return one row per document id with `contaminated`, `n_items`, and the maximum `matched` and item `coverage`."""
    overlap_stats = overlaps.groupBy("doc_id").agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.max("matched").alias("matched"),
        F.max(F.col("matched") / F.col("item_terms")).alias("coverage"),
    )
    report = (
        texts(docs)
        .select("doc_id")
        .distinct()
        .join(overlap_stats, "doc_id", "left")
        .fillna(0)
    )
    return report.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "matched", "coverage"
    )


def _verify_alignments(candidates: DataFrame, rule: OverlapRule) -> DataFrame:
    """Compare each passage with its aligned item, and list the `matches` inside qualifying windows.

    `same` holds the item positions whose terms match. A window qualifies if `need` consecutive entries of `same`
    are less than a window apart.
    """
    shared_positions_sql = (
        "sequence(greatest(-shift, 0), least(size(terms) - shift, size(item_text)) - 1)"
    )
    compared = candidates.selectExpr(
        "passage",
        "item",
        "shift",
        "bigint(size(item_text)) AS item_terms",
        f"if(size(item_text) < {rule.window}, size(item_text), {rule.window - rule.max_substitutions}) AS need",
        f"filter({shared_positions_sql}, at -> item_text[at] = terms[at + shift]) AS same",
    )
    window_matches_sql = f"if(get(same, i + need - 1) - at < {rule.window}, slice(same, i + 1, need), array())"
    matches_sql = f"array_distinct(flatten(transform(same, (at, i) -> {window_matches_sql}))) AS matches"
    return compared.filter("size(same) >= need").selectExpr(
        "passage", "item", "shift", "item_terms", matches_sql
    )


def _merge_passage_matches(passage_matches: DataFrame) -> DataFrame:
    """Convert each passage's matches to document positions, and merge those that share an alignment."""
    matches = passage_matches.selectExpr(
        "doc_id",
        "item",
        "first + shift AS shift",
        "item_terms",
        "explode(matches) AS at",
    )
    return matches.groupBy("doc_id", "item", "shift", "item_terms").agg(
        F.expr("min(at + shift) AS start"),
        F.expr("max(at + shift) + 1 AS end"),
        F.expr("bigint(size(collect_set(at))) AS matched"),
    )


def _compute_seeds(terms: np.ndarray, mask: str) -> np.ndarray:
    """Compute the seed hash starting at each term. The caller discards seeds that cross a document boundary."""
    n_seeds = max(len(terms) - len(mask) + 1, 0)
    seeds = np.full(n_seeds, int(mask, 2))
    for offset in (offset for offset, bit in enumerate(mask) if bit == "1"):
        seeds *= 0x100000001B3
        seeds += terms[offset : offset + n_seeds]
    return mix_hashes(seeds)


def _extract_passages(
    batches: Iterable[pa.RecordBatch], rule: OverlapRule, wanted: Broadcast | None
) -> Iterator[pa.RecordBatch]:
    """Yield passages around seeds that pass the Bloom filter `wanted`, or whole texts with all seeds if it is None.

    Seed positions are relative to the passage's `first` term, so identical passages compare equal at any offset.
    """
    for chunk in iter_chunks(batches):
        words = Words.of(pc.replace_substring_regex(chunk["text"], r"[^\PZ ]", " "))
        words = words.respelled(normalise_words(words.vocabulary))
        terms = hash_strings(words.vocabulary)[words.codes]
        starts = segment_starts(words.lengths)
        ends = np.cumsum(words.lengths)

        hits_by_mask = []
        for mask in rule.masks:
            seeds = _compute_seeds(terms, mask)
            positions = (
                np.arange(len(seeds))
                if wanted is None
                else probe_bloom_filter(wanted, seeds)
            )
            doc_indices = np.searchsorted(ends, positions, "right")
            is_valid = (positions + len(mask) <= ends[doc_indices]) & (
                words.lengths[doc_indices] >= rule.min_item_terms
            )
            hits_by_mask.append(
                np.stack([positions, doc_indices, seeds[positions]])[:, is_valid]
            )
        hits = np.concatenate(hits_by_mask, axis=1)
        positions, doc_indices, seeds = hits[:, np.argsort(hits[0], kind="stable")]
        if not len(positions):
            continue

        positions_in_doc = positions - starts[doc_indices]
        is_passage_start = np.diff(doc_indices, prepend=-1) != 0
        if wanted is not None:
            is_passage_start[1:] |= (
                np.diff(positions_in_doc // _PASSAGE_TERMS) != 0
            ) | (np.diff(positions) > 2 * rule.window)
        offsets = np.append(np.flatnonzero(is_passage_start), len(positions))
        passage_doc_indices = doc_indices[offsets[:-1]]
        passage_starts = np.maximum(
            positions[offsets[:-1]] - rule.window, starts[passage_doc_indices]
        )
        lengths = (
            np.minimum(
                positions[offsets[1:] - 1] + rule.window, ends[passage_doc_indices]
            )
            - passage_starts
        )
        passage_terms = terms[
            np.repeat(passage_starts, lengths) + segment_positions(lengths)
        ]
        seed_structs = pa.StructArray.from_arrays(
            [seeds, positions - np.repeat(passage_starts, np.diff(offsets))],
            ["seed", "place"],
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(passage_doc_indices),
                "first": passage_starts - starts[passage_doc_indices],
                "terms": pa.ListArray.from_arrays(
                    np.append(0, np.cumsum(lengths)), passage_terms
                ),
                "seeds": pa.ListArray.from_arrays(offsets, seed_structs),
            }
        )
