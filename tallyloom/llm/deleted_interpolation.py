"""Scoring texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

P_n(w | h) = weight * count(h w) / count(h) + (1 - weight) * P_n-1(w | shorter h), down to a uniform distribution
over the training vocabulary and one unknown token. The weight depends on n and on the bucket of count(h): 0 for an
unseen context, whose weight is 0, and otherwise the bit length of the count.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.corpus import hash_uniform
from tallyloom.llm.ngram_counts import CorpusCounts, CountedBlock, TrainingTotals
from tallyloom.llm.scratch import stored
from tallyloom.llm.words import lag_tokens, segment_ids, segment_sums, mix_hashes

NUM_BUCKETS = 65

# Held-out tokens are binned by the ratio of their two estimates, on a log scale with this many bins per doubling.
_STEPS_PER_OCTAVE = 32
_MAX_ITERATIONS = 2_000
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class InterpolatedScores:
    """Per-text `scores` and the fitted interpolation weights, indexed as `weights[n - 1][bucket]`."""

    scores: DataFrame
    weights: list[np.ndarray]


def score_texts(
    docs: DataFrame, is_training: Column, order: int = 3, deleted_share: float = 1 / 16
) -> InterpolatedScores:
    """Count n-grams in the rows where `is_training` is true, fit the weights, and score every text in full.

    The weights are fitted on a `deleted_share` fraction of the training texts, each predicted from leave-one-out
    counts. Texts outside the training set do not affect the model.

    The score columns are `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score`
    (log10 probability under add-one unigrams), `score` (under the interpolated model) and `perplexity`. A null or
    empty text has only an end token, and a null `is_training` is false. Duplicate rows are each counted and scored.
    Rows with a null id are dropped. Both scores are 0 if the training set is empty.
    """
    counts = CorpusCounts(
        docs, is_training, hash_uniform("doc_id") < deleted_share, order
    )
    held_out_schema = ", ".join(
        f"estimate_{size} float, bucket_{size} int" for size in range(1, order + 1)
    )
    held_out = counts.visit(
        partial(_compute_held_out_estimates, totals=counts.totals),
        held_out_schema,
        only_deleted=True,
    )
    weights = _fit_weights(stored(held_out, "held-out-estimates"), order, counts.totals)

    score_schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scores = counts.visit(
        partial(_score_block, totals=counts.totals, weights=weights), score_schema
    )
    return InterpolatedScores(
        scores.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)")), weights
    )


def maximise_likelihood(
    buckets: np.ndarray, ratios: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Fit each bucket's weight by expectation-maximisation, given held-out `token_counts` by bucket and ratio.

    A ratio is the n-gram estimate over the lower-order probability. A pseudocount of 0.5 per component keeps weights
    strictly between 0 and 1. Empty buckets are interpolated from their neighbours, or default to 0.5 if all are empty.
    """
    bucket_totals = np.bincount(buckets, token_counts, NUM_BUCKETS)
    weights = np.full(NUM_BUCKETS, 0.5)
    for _ in range(_MAX_ITERATIONS):
        weighted_ratios = weights[buckets] * ratios
        expected_counts = np.bincount(
            buckets,
            token_counts * weighted_ratios / (weighted_ratios + 1 - weights[buckets]),
            NUM_BUCKETS,
        )
        previous_weights = weights
        weights = (expected_counts + 0.5) / (bucket_totals + 1)
        if np.abs(weights - previous_weights).max() < _TOLERANCE:
            break
    if bucket_totals.any():
        weights = np.interp(
            np.arange(NUM_BUCKETS),
            np.flatnonzero(bucket_totals),
            weights[bucket_totals > 0],
        )
    weights[0] = 0.0
    return weights


def _fit_weights(
    held_out: DataFrame, order: int, totals: TrainingTotals
) -> list[np.ndarray]:
    """Fit weights from the lowest order up. Histogram size is bounded by the float range, regardless of token count."""
    weights = []
    lower_order_prob = F.lit(1 / (totals.types + 1))
    for size in range(1, order + 1):
        estimate = F.col(f"estimate_{size}")
        bucket = F.col(f"bucket_{size}")
        ratio_bin = F.rint(F.log2(estimate / lower_order_prob) * _STEPS_PER_OCTAVE)
        ratio = F.coalesce(F.pow(2.0, ratio_bin / _STEPS_PER_OCTAVE), F.lit(0.0))
        bin_counts = (
            held_out.filter(bucket > 0)
            .groupBy(bucket.alias("bucket"), ratio.alias("ratio"))
            .count()
        )
        histogram = bin_counts.toArrow().sort_by(
            [("bucket", "ascending"), ("ratio", "ascending")]
        )
        weights.append(
            maximise_likelihood(*(column.to_numpy() for column in histogram.columns))
        )
        weight = F.lit(weights[-1])[bucket]
        lower_order_prob = weight * estimate + (1 - weight) * lower_order_prob
    return weights


def _compute_ngram_estimates(
    counts: Sequence[np.ndarray],
    lengths: np.ndarray,
    n_tokens: np.ndarray,
    n_texts: int,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each token's relative frequency and context bucket, for every n-gram order.

    The context count is that of the (n-1)-gram ending one token earlier, or `n_texts` at the start of a text.
    """
    context_counts = [
        n_tokens,
        *(
            lag_tokens(lower_order_counts, lengths, n_texts)
            for lower_order_counts in counts[:-1]
        ),
    ]
    return [
        (count / np.maximum(total, 1), np.frexp(total)[1])
        for count, total in zip(counts, context_counts, strict=True)
    ]


def _compute_held_out_estimates(
    block: CountedBlock, totals: TrainingTotals
) -> pa.Table:
    doc_indices = segment_ids(block.lengths)
    leave_one_out_counts = []
    for keys, counts in zip(block.keys, block.counts, strict=True):
        _, inverse, in_doc_counts = np.unique(
            mix_hashes(keys) + doc_indices, return_inverse=True, return_counts=True
        )
        leave_one_out_counts.append(counts - in_doc_counts[inverse])
    estimates = _compute_ngram_estimates(
        leave_one_out_counts,
        block.lengths,
        totals.tokens - block.lengths[doc_indices],
        totals.texts - 1,
    )
    columns = {}
    for size, (estimate, bucket) in enumerate(estimates, 1):
        columns |= {
            f"estimate_{size}": estimate.astype(np.float32),
            f"bucket_{size}": bucket,
        }
    return pa.table(columns)


def _score_block(
    block: CountedBlock, totals: TrainingTotals, weights: Sequence[np.ndarray]
) -> pa.Table:
    unigram_counts = block.counts[0]
    estimates = _compute_ngram_estimates(
        block.counts, block.lengths, np.array([totals.tokens]), totals.texts
    )
    probability = 1 / (totals.types + 1)
    for (estimate, bucket), bucket_weights in zip(estimates, weights, strict=True):
        probability = probability + bucket_weights[bucket] * (estimate - probability)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_tokens": block.lengths,
            "n_known": segment_sums(unigram_counts > 0, block.lengths),
            "train_tokens": np.full(len(block.lengths), totals.tokens),
            "base_score": segment_sums(
                np.log10((unigram_counts + 1) / (totals.tokens + totals.types + 1)),
                block.lengths,
            ),
            "score": segment_sums(np.log10(probability), block.lengths),
        }
    )
