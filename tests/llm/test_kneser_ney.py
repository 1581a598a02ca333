import math
from collections import Counter, defaultdict

import pytest

from tallyloom.llm.kneser_ney import (
    classify_quality,
    discounts,
    fit_kneser_ney,
    compute_perplexities,
    sample_trusted_documents,
)
from tests.builders import frame
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    reference_ngrams,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import collect_multiset, collect_by_key, collect_as_map

TRUSTED_CORPUS = [generate_text(seed, 150, vocabulary=300) for seed in range(20)] + [
    "",
    "the end",
]


class ReferenceKneserNey:
    """Reference Kneser-Ney implementation that follows the recursive definition."""

    def __init__(self, texts: list[str], order: int):
        self.followers = defaultdict(dict)
        self.discounts = {}
        for size in range(1, order + 1):
            counts = Counter(
                ngram for text in texts for ngram in reference_ngrams(text, size)
            )
            if size < order:
                continuation_counts = Counter(
                    ngram[1:]
                    for ngram in {
                        g for text in texts for g in reference_ngrams(text, size + 1)
                    }
                )
                counts = {
                    ngram: count if ngram[0] == b"<s> " else continuation_counts[ngram]
                    for ngram, count in counts.items()
                }
            self.discounts[size] = [0, *discounts(Counter(counts.values()))]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
        self.masses = {
            context: (
                sum(next_token_counts.values()),
                sum(
                    self.discounts[len(context) + 1][min(c, 3)]
                    for c in next_token_counts.values()
                ),
            )
            for context, next_token_counts in self.followers.items()
        }

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        if ngram[:-1] not in self.masses:
            return self.probability(ngram[1:])
        (total, backoff_mass), count = self.masses[ngram[:-1]], self.followers[
            ngram[:-1]
        ].get(ngram[-1], 0)
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + backoff_mass * self.probability(ngram[1:])
        ) / total


@pytest.fixture(scope="module")
def model(spark):
    return fit_kneser_ney(create_documents_df(spark, TRUSTED_CORPUS))


def test_discounts_are_estimated_from_counts_of_counts():
    assert discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx([0.5, 1.4, 2.0])
    assert (
        discounts({1: 100}) == discounts({1: 1, 2: 1, 3: 50, 4: 1}) == [0.5, 1.0, 1.5]
    )


def test_reference_model_probabilities_sum_to_one():
    reference_model = ReferenceKneserNey(TRUSTED_CORPUS, 3)
    for context in (
        reference_ngrams(TRUSTED_CORPUS[0], 2)[5],
        (b"<s> ", b"<s> "),
        (b"never", b"seen"),
    ):
        assert sum(
            reference_model.probability((*context, w))
            for w in [*reference_model.followers[()], b"?"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("max_replicated", [0, 100_000])
def test_edge_case_perplexities_match_reference_regardless_of_replication(
    spark, model, max_replicated
):
    reference_model = ReferenceKneserNey(TRUSTED_CORPUS, 3)
    scores = collect_by_key(
        compute_perplexities(
            create_edge_case_documents_df(spark), model, max_replicated
        ),
        "doc_id",
    )
    assert scores.keys() == EDGE_CASE_TEXTS.keys()
    for doc_id, text in EDGE_CASE_TEXTS.items():
        log_probs = [
            math.log10(reference_model.probability(ngram))
            for ngram in reference_ngrams(text, 3)
        ]
        assert scores[doc_id]["n_tokens"] == len(log_probs)
        assert scores[doc_id]["perplexity"] == pytest.approx(
            10 ** (-sum(log_probs) / len(log_probs))
        )


def test_applies_threshold_per_language_and_keeps_ties(spark, model):
    in_domain_rows = [
        (i, generate_text(100 + i, 80, vocabulary=300), "en") for i in range(9)
    ]
    unknown_lang_rows = [(20 + i, "ganz andere worte", None) for i in range(10)]
    docs_df = frame(
        spark,
        "doc_id long, text string, lang string",
        [*in_domain_rows, (9, "zz## qq%% jj$$", "en"), *unknown_lang_rows],
    )
    keep_by_id = collect_as_map(classify_quality(docs_df, model), "doc_id", "keep")
    assert len(keep_by_id) == 20 and [
        doc_id for doc_id, keep in keep_by_id.items() if not keep
    ] == [9]


def test_trusted_sample_is_capped_and_contains_only_high_quality_documents(spark):
    labels_df = frame(
        spark,
        "doc_id long, quality int",
        [(0, 0), (1, None), (None, 1), *[(n, 1) for n in range(2, 9)]],
    )
    sampled_ids = collect_multiset(
        sample_trusted_documents(
            create_documents_df(spark, TRUSTED_CORPUS), labels_df, max_documents=4
        ),
        "doc_id",
    )
    assert 3 <= len(sampled_ids) <= 4 and not {(0,), (1,)} & sampled_ids.keys()


def test_untrained_model_keeps_all_documents_and_empty_input_yields_no_rows(spark):
    untrained_model = fit_kneser_ney(create_documents_df(spark, []))
    assert collect_multiset(
        classify_quality(create_documents_df(spark, ["a b", None]), untrained_model),
        "perplexity",
        "keep",
    ) == {(1, True): 2}
    assert classify_quality(create_documents_df(spark, []), untrained_model).isEmpty()
