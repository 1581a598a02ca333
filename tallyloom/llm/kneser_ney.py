"""Quality classification by perplexity under an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

Interpolation gives P(w | h) = discounted(h, w) + backoff(h) * P(w | shorter h). In log space this is a sum with
one term for each n-gram in the model, and none for unseen n-grams. The model is therefore a table of n-gram keys
and weights, and a text's log probability is computed by joining its n-gram counts with that table and summing.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.corpus import bounded_sample, texts
from tallyloom.llm.key_filter import build_bloom_filter, probe_bloom_filter
from tallyloom.llm.scratch import get_shuffle_partitions, stored, temporary_tables
from tallyloom.llm.words import (
    START_TOKEN,
    iter_chunks,
    hash_strings,
    tokenise_for_lm,
    compute_ngram_keys,
    lag_tokens,
    segment_ids,
    segment_positions,
    segment_sums,
    mix_hashes,
)
from tallyloom.operators.quantiles import exact_percentiles
from tallyloom.runtime import broadcast_if_small

# Weights are stored as fixed-point integers with this scale, so their sums do not depend on the order of addition.
_FIXED_POINT_SCALE = 1e9

# Discounts for counts of 1, 2 and 3+, used when the training corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]

_COUNT_COLUMNS = ["doc_id", "key", "times", "n_tokens", "known"]


@dataclass(frozen=True)
class KneserNeyModel:
    """log10 P(text) is `per_text`, plus `per_token` for each token, plus the `weight` of each n-gram's `key`."""

    order: int
    weights: DataFrame
    per_text: float
    per_token: float


class _NgramLevel(NamedTuple):
    """The n-grams of one order, their discounts, and the `total` count and `backoff` weight of their contexts."""

    grams: DataFrame
    discount: Column
    contexts: DataFrame


def sample_trusted_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int = 5_000
) -> DataFrame:
    """Sample at most `max_documents` documents labelled `quality` = 1, and return their full texts."""
    sampled_ids = bounded_sample(
        labels.where("quality = 1").select("doc_id"), max_documents
    )
    return texts(docs).join(F.broadcast(sampled_ids), "doc_id", "left_semi")


def fit_kneser_ney(training_docs: DataFrame, order: int = 3) -> KneserNeyModel:
    """Train on every text in `training_docs`. If there are none, the model assigns probability 1 to every text."""
    with temporary_tables(training_docs.sparkSession, "kneser-ney") as materialise:
        corpus = materialise(
            texts(training_docs).repartition(
                get_shuffle_partitions(training_docs.sparkSession), "doc_id"
            )
        )
        levels: list[_NgramLevel] = []
        for size in range(order, 0, -1):
            ngrams = materialise(
                _count_ngrams(corpus, size, longer=levels[0].grams if levels else None)
            )
            count_of_counts = dict(
                ngrams.groupBy(F.least("adjusted", F.lit(5))).count().collect()
            )
            discount = F.lit(discounts(count_of_counts))[
                F.least("adjusted", F.lit(3)) - 1
            ]
            context_aggs = F.sum("adjusted").alias("total"), (
                F.sum(discount) / F.sum("adjusted")
            ).alias("backoff")
            levels.insert(
                0,
                _NgramLevel(
                    ngrams,
                    discount,
                    materialise(ngrams.groupBy("context").agg(*context_aggs)),
                ),
            )

        uniform_prob = 1 / (levels[0].grams.count() + 1)
        start_contexts = [
            level.contexts.where(F.col("context") == START_TOKEN).first()
            for level in levels
        ]
        unigram_backoff, *start_backoffs = (
            math.log10(row.backoff) if row else 0.0 for row in start_contexts
        )
        level_weights = [
            stored(df, "ngram-weights")
            for df in reversed(_compute_weights(levels, uniform_prob, materialise))
        ]
    weights = reduce(DataFrame.unionByName, level_weights)
    return KneserNeyModel(
        order, weights, sum(start_backoffs), unigram_backoff + math.log10(uniform_prob)
    )


def discounts(count_of_counts: Mapping[int, int]) -> list[float]:
    """Estimate the discounts for counts of 1, 2 and 3+, given the number of n-grams with each count from 1 to 4."""
    if not all(count_of_counts.get(count) for count in (1, 2, 3, 4)):
        return _FALLBACK_DISCOUNTS
    scale = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
    estimates = [
        count
        - (count + 1) * scale * count_of_counts[count + 1] / count_of_counts[count]
        for count in (1, 2, 3)
    ]
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def compute_perplexities(
    docs: DataFrame, model: KneserNeyModel, max_replicated: int = 1 << 20
) -> DataFrame:
    """Return one row per id with `doc_id` and the full text's `n_tokens`, `log10_probability` and `perplexity`.

    The model stays sharded by n-gram key. Only its most frequent n-grams, at most `max_replicated`, are
    broadcast, because they would be hot keys in the join. This limit does not affect the result. An n-gram that
    is rare in the model but frequent in `docs` is handled by Spark's skew join, which splits its partition.

    A null or empty text has only an end token. Rows with a null id are dropped, and rows with the same id are
    averaged, so duplicate rows do not affect the result.
    """
    spark = docs.sparkSession
    replication_threshold = _find_replication_threshold(model.weights, max_replicated)
    frequent_ngrams = (
        model.weights.where(F.col("count") >= replication_threshold)
        .select("key", "weight")
        .toArrow()
    )
    replicated = spark.sparkContext.broadcast(
        (frequent_ngrams["key"].to_numpy(), frequent_ngrams["weight"].to_numpy())
    )
    sharded = model.weights.where(F.col("count") < replication_threshold).select(
        "key", "weight"
    )

    count_doc_ngrams = partial(
        _count_document_ngrams,
        order=model.order,
        replicated=replicated,
        sharded=build_bloom_filter(sharded, "key"),
    )
    ngram_counts = texts(docs).mapInArrow(
        count_doc_ngrams, ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    )

    n_rows = F.count("n_tokens")
    n_tokens = F.avg("n_tokens")
    total_weight = F.sum(F.expr("coalesce(known, times * weight)"))
    log_prob = (
        total_weight / n_rows / _FIXED_POINT_SCALE
        + model.per_token * n_tokens
        + model.per_text
    )
    weighted_counts = ngram_counts.join(sharded, "key", "left")
    return weighted_counts.groupBy("doc_id").agg(
        n_tokens.cast("long").alias("n_tokens"),
        log_prob.alias("log10_probability"),
        F.pow(10.0, -log_prob / n_tokens).alias("perplexity"),
    )


def classify_quality(
    docs: DataFrame, model: KneserNeyModel, keep_percent: int = 90
) -> DataFrame:
    """Extend `compute_perplexities` with `lang`, its exact `keep_percent` percentile as `threshold`, and a `keep` flag.

    Texts with perplexity at or below the threshold are kept. Null languages form their own group.
    """
    languages = texts(docs, "lang").groupBy("doc_id").agg(F.min("lang").alias("lang"))
    scored = stored(
        languages.join(compute_perplexities(docs, model), "doc_id"), "perplexities"
    )
    thresholds = stored(
        exact_percentiles(scored, ["lang"], "perplexity", threshold=keep_percent),
        "perplexity-limits",
    )
    joined = scored.join(
        broadcast_if_small(thresholds), scored["lang"].eqNullSafe(thresholds["lang"])
    )
    return joined.select(
        scored["*"], "threshold", F.expr("perplexity <= threshold AS keep")
    )


def _extract_training_ngrams(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's distinct n-grams, with keys for their context (last token removed) and suffix (first removed)."""
    for chunk in iter_chunks(batches):
        tokens = tokenise_for_lm(chunk["text"])
        keys_by_order = compute_ngram_keys(
            hash_strings(tokens.vocabulary)[tokens.codes], tokens.lengths, size
        )
        lower_order_keys = (
            keys_by_order[-2] if size > 1 else np.full(len(tokens.codes), START_TOKEN)
        )
        keys, first_indices, counts = np.unique(
            keys_by_order[-1], return_index=True, return_counts=True
        )
        yield pa.record_batch(
            {
                "key": keys,
                "context": lag_tokens(lower_order_keys, tokens.lengths, START_TOKEN)[
                    first_indices
                ],
                "suffix": lower_order_keys[first_indices],
                "count": counts,
                "opening": counts
                * (segment_positions(tokens.lengths)[first_indices] < size - 1),
            }
        )


def _count_ngrams(corpus: DataFrame, size: int, longer: DataFrame | None) -> DataFrame:
    """Count n-grams. Below the top order, `adjusted` is the continuation count, unless the n-gram starts a text."""
    schema = "key long, context long, suffix long, count long, opening long"
    partial_counts = corpus.mapInArrow(
        partial(_extract_training_ngrams, size=size), schema
    )
    adjusted_sql = "sum(count)"
    if longer is not None:
        partial_counts = partial_counts.unionByName(
            longer.selectExpr("suffix AS key"), allowMissingColumns=True
        )
        adjusted_sql = "greatest(count_if(count IS NULL), sum(opening))"
    agg_exprs = (
        "max(context) AS context",
        "max(suffix) AS suffix",
        "sum(count) AS count",
        f"{adjusted_sql} AS adjusted",
    )
    return partial_counts.groupBy("key").agg(*map(F.expr, agg_exprs))


def _compute_weights(
    levels: Sequence[_NgramLevel],
    uniform_prob: float,
    materialise: Callable[[DataFrame], DataFrame],
) -> list[DataFrame]:
    """Compute each n-gram's weight: its log probability gain over backing off, plus its log backoff as a context."""
    level_weights, lower_order_probs = [], None
    for level, next_level in zip_longest(levels, levels[1:]):
        scaled_discounted_prob = (
            (F.col("adjusted") - level.discount) / F.col("total") / F.col("backoff")
        ).alias("own")
        ngrams = level.grams.join(level.contexts, "context").select(
            "key", "suffix", "count", scaled_discounted_prob, "backoff"
        )
        ngrams = (
            ngrams.withColumn("lower", F.lit(uniform_prob))
            if lower_order_probs is None
            else ngrams.join(lower_order_probs, "suffix")
        )
        ngrams = ngrams.selectExpr(
            "key", "count", "backoff * (own + lower) AS p", "1 + own / lower AS gain"
        )
        if next_level:
            ngrams = materialise(ngrams)
            lower_order_probs = ngrams.selectExpr("key AS suffix", "p AS lower")
            context_backoffs = next_level.contexts.selectExpr(
                "context AS key", "backoff"
            )
            ngrams = ngrams.join(context_backoffs, "key", "left").withColumn(
                "gain", F.expr("gain * coalesce(backoff, 1)")
            )
        level_weights.append(
            ngrams.select(
                "key",
                "count",
                F.rint(F.log10("gain") * _FIXED_POINT_SCALE)
                .cast("long")
                .alias("weight"),
            )
        )
    return level_weights


def _find_replication_threshold(weights: DataFrame, max_replicated: int) -> int:
    """Return the smallest power-of-two count threshold, at least 2, that selects at most `max_replicated` n-grams."""
    log2_histogram = dict(
        weights.groupBy(F.length(F.bin("count")) - 1).count().collect()
    )
    n_at_or_above = [
        sum(
            n_ngrams
            for bucket, n_ngrams in log2_histogram.items()
            if bucket >= exponent
        )
        for exponent in range(63)
    ]
    return next(
        1 << exponent
        for exponent in range(1, 63)
        if n_at_or_above[exponent] <= max_replicated
    )


def _count_document_ngrams(
    batches: Iterable[pa.RecordBatch],
    order: int,
    replicated: Broadcast,
    sharded: Broadcast,
) -> Iterator[pa.RecordBatch]:
    """Yield per-text counts, as `times`, of the n-grams that pass the Bloom filter `sharded`.

    An extra row per text holds `n_tokens`, the total weight of its replicated n-grams as `known`, and a pseudo-random key.
    """
    key_index = pd.Index(replicated.value[0])
    weights = np.append(replicated.value[1], 0)
    for chunk in iter_chunks(batches):
        tokens = tokenise_for_lm(chunk["text"])
        doc_ids = chunk["doc_id"].to_numpy()
        doc_indices = segment_ids(tokens.lengths)
        replicated_totals = np.zeros(len(chunk), np.int64)
        for keys in compute_ngram_keys(
            hash_strings(tokens.vocabulary)[tokens.codes], tokens.lengths, order
        ):
            replicated_totals += segment_sums(
                weights[key_index.get_indexer(keys)], tokens.lengths
            )
            hits = probe_bloom_filter(sharded, keys)
            _, first_indices, counts = np.unique(
                mix_hashes(keys[hits]) + doc_indices[hits],
                return_index=True,
                return_counts=True,
            )
            nulls = pa.nulls(len(first_indices), pa.int64())
            yield pa.record_batch(
                [
                    doc_ids[doc_indices[hits[first_indices]]],
                    keys[hits[first_indices]],
                    counts,
                    nulls,
                    nulls,
                ],
                _COUNT_COLUMNS,
            )
        yield pa.record_batch(
            [
                doc_ids,
                mix_hashes(doc_ids),
                np.zeros_like(doc_ids),
                tokens.lengths,
                replicated_totals,
            ],
            _COUNT_COLUMNS,
        )
