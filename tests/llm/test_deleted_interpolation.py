import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm.deleted_interpolation import maximise_likelihood, score_texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    reference_ngrams,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import collect_multiset, collect_by_key, collect_records

PHRASE_CORPUS = [
    " ".join(
        f"{word} of {word}s" for word in generate_text(seed, 30, vocabulary=50).split()
    )
    for seed in range(40)
]


def count_ngrams_and_contexts(texts: list[str | None]) -> tuple[Counter, Counter]:
    ngrams = [
        ngram
        for text in texts
        for size in (1, 2, 3)
        for ngram in reference_ngrams(text, size)
    ]
    return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)


def reference_interpolated_probability(
    ngram: tuple,
    ngram_counts: Counter,
    context_counts: Counter,
    weights: list,
    vocab_size: int,
) -> float:
    if not ngram:
        return 1 / (vocab_size + 1)
    context_count = context_counts[ngram[:-1]]
    weight = weights[len(ngram) - 1][context_count.bit_length()]
    return weight * ngram_counts[ngram] / max(context_count, 1) + (
        1 - weight
    ) * reference_interpolated_probability(
        ngram[1:], ngram_counts, context_counts, weights, vocab_size
    )


def test_edge_case_scores_match_reference(spark):
    result = score_texts(
        create_edge_case_documents_df(spark),
        F.expr("nullif(doc_id, 5) != 9"),
        deleted_share=1.0,
    )
    ngram_counts, context_counts = count_ngrams_and_contexts(
        [text for doc_id, text in EDGE_CASE_TEXTS.items() if doc_id not in (5, 9)]
        + [EDGE_CASE_TEXTS[4]]
    )
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)
    rows = collect_records(result.scores)
    assert Counter(row["doc_id"] for row in rows) == Counter([*EDGE_CASE_TEXTS, 4])
    for row in rows:
        unigram_counts = [
            ngram_counts[ngram]
            for ngram in reference_ngrams(EDGE_CASE_TEXTS[row["doc_id"]], 1)
        ]
        assert (row["n_tokens"], row["n_known"]) == (
            len(unigram_counts),
            sum(map(bool, unigram_counts)),
        )
        assert row["train_tokens"] == context_counts[()]
        assert row["base_score"] == pytest.approx(
            sum(
                math.log10((c + 1) / (context_counts[()] + vocab_size + 1))
                for c in unigram_counts
            )
        )
        trigrams = reference_ngrams(EDGE_CASE_TEXTS[row["doc_id"]], 3)
        expected = sum(
            math.log10(
                reference_interpolated_probability(
                    ngram, ngram_counts, context_counts, result.weights, vocab_size
                )
            )
            for ngram in trigrams
        )
        assert row["score"] == pytest.approx(expected)


def test_weights_are_fitted_leave_one_out_on_training_texts_only(spark):
    result = score_texts(
        create_documents_df(spark, PHRASE_CORPUS),
        F.col("doc_id") < 30,
        deleted_share=1.0,
    )
    ngram_counts, context_counts = count_ngrams_and_contexts(PHRASE_CORPUS[:30])
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)
    weights = []
    for size in (1, 2, 3):
        events = []
        for text in PHRASE_CORPUS[:30]:
            doc_ngram_counts, doc_context_counts = count_ngrams_and_contexts([text])
            remaining_counts = (
                ngram_counts - doc_ngram_counts,
                context_counts - doc_context_counts,
            )
            for ngram in (
                ngram
                for ngram in reference_ngrams(text, size)
                if remaining_counts[1][ngram[:-1]]
            ):
                context_count = remaining_counts[1][ngram[:-1]]
                events.append(
                    (
                        context_count.bit_length(),
                        remaining_counts[0][ngram]
                        / context_count
                        / reference_interpolated_probability(
                            ngram[1:], *remaining_counts, weights, vocab_size
                        ),
                    )
                )
        weights.append(
            maximise_likelihood(
                *map(np.array, zip(*events, strict=True)), np.ones(len(events))
            )
        )
        assert result.weights[size - 1] == pytest.approx(weights[-1], abs=0.02)
    held_out_rows = [
        row
        for doc_id, row in collect_by_key(result.scores, "doc_id").items()
        if doc_id >= 30
    ]
    assert len(held_out_rows) == 10 and all(
        row["score"] > row["base_score"] for row in held_out_rows
    )


def test_expectation_maximisation_finds_maximum_likelihood_weight():
    ratios = np.array([0.0, 4.0])
    token_counts = np.array([5e5, 5e5])
    weights = maximise_likelihood(np.array([3, 3]), ratios, token_counts)
    assert weights[0] == 0 and weights[1:] == pytest.approx(1 / 3, abs=1e-4)


def test_empty_training_set_scores_zero_and_empty_input_yields_no_rows(spark):
    scores_df = score_texts(
        create_documents_df(spark, ["a b", None]), F.lit(False), order=2
    ).scores
    assert collect_multiset(
        scores_df, "n_known", "train_tokens", "base_score", "score"
    ) == {(0, 0, 0, 0): 2}
    assert score_texts(
        create_documents_df(spark, []), F.lit(True), order=1
    ).scores.isEmpty()
