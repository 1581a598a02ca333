"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on normalised (folded) text.

The score is sigmoid(bias + sum of match weights / length factor), where the length factor grows with the text's
length. Matches inside an exception phrase are ignored.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.corpus import bounded_sample, texts
from tallyloom.llm.folding import fold_texts
from tallyloom.llm.scratch import stored
from tallyloom.llm.words import Words, iter_chunks

# The text length, in words, at which a match contributes 1 / sqrt(2) of its weight.
PIVOT_WORDS = 1_000

_STEM_LENGTHS = range(4, 9)
_FITTING_STEPS = 600
_REGULARISATION_STRENGTH = 0.01


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases. An entry ending in `*` is matched as a prefix."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -4.0


# Seed lexicon of common English insults. One strong insult or two mild ones flag a short text as toxic.
_STRONG_INSULTS = (
    "asshole*",
    "bastard*",
    "bitch*",
    "fuck*",
    "idiot*",
    "imbecile*",
    "kill yourself",
    "moron*",
)
_MILD_INSULTS = (
    "clown",
    "disgusting",
    "dumb",
    "garbage",
    "jerk",
    "loser*",
    "pathetic",
    "scum*",
    "shut up",
    "stupid",
    "trash",
    "ugly",
    "worthless",
)
_HARMLESS_PHRASES = (
    "bastard sword*",
    "circus clown",
    "clown fish",
    "garbage collect*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash can",
    "ugly duckling",
)
BASIC_LEXICON = Lexicon(
    dict.fromkeys(_STRONG_INSULTS, 6.0) | dict.fromkeys(_MILD_INSULTS, 3.0),
    _HARMLESS_PHRASES,
)


class LexiconMatcher:
    """Match all entries and exceptions of a lexicon in a single pass over the text, using one automaton."""

    def __init__(self, lexicon: Lexicon):
        self._automaton = ahocorasick.Automaton()
        entries = [*lexicon.weights, *lexicon.exceptions]
        for index, (entry, folded_entry) in enumerate(
            zip(entries, fold_texts(pa.array(entries, pa.string())), strict=True)
        ):
            if folded_entry:
                pattern = (
                    f" {folded_entry}" if entry.endswith("*") else f" {folded_entry} "
                )
                weight_index = index if index < len(lexicon.weights) else None
                self._automaton.add_word(
                    pattern, (weight_index, len(pattern), len(folded_entry))
                )
        self._automaton.make_automaton()

    def strengths(self, folded: str) -> dict[int, float]:
        """Return the length-normalised match count of each entry found in a folded text, keyed by entry index."""
        if not len(self._automaton):
            return {}
        matches, exception_ends = [], {}
        for end_index, (entry, pattern_length, entry_length) in self._automaton.iter(
            f" {folded} "
        ):
            start = end_index + 1 - pattern_length
            if entry is not None:
                matches.append((entry, start, start + entry_length))
            else:
                exception_ends |= dict.fromkeys(
                    range(start, start + entry_length), start + entry_length
                )
        counts = Counter(
            entry for entry, start, end in matches if end > exception_ends.get(start, 0)
        )
        scale = math.sqrt(1 + (folded.count(" ") + 1) / PIVOT_WORDS)
        return {entry: count / scale for entry, count in counts.items()}


def toxicity_score(text: Column | str, lexicon: Lexicon = BASIC_LEXICON) -> Column:
    """Return a toxicity score from 0 to 1 for each full text. Null or empty text is scored as having no matches."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon)
        weights = list(lexicon.weights.values())
        for batch in batches:
            chunks = iter_chunks([pa.record_batch({"text": batch.fill_null("")})])
            doc_matches = (
                matcher.strengths(folded)
                for chunk in chunks
                for folded in fold_texts(chunk["text"])
            )
            weighted_sums = [
                sum(weights[entry] * strength for entry, strength in matches.items())
                for matches in doc_matches
            ]
            yield pa.array(_sigmoid(np.array(weighted_sums, np.float64) + lexicon.bias))

    return F.arrow_udf(score, "double")(text)


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = BASIC_LEXICON,
    max_documents: int = 20_000,
    max_entries: int = 500,
    min_evidence: float = 12.0,
) -> Lexicon:
    """Extend and reweight `base_lexicon` using at most `max_documents` documents with a `toxic` label of 0 or 1.

    Words and prefixes are candidates if they are over ten times as frequent in toxic texts and their G statistic is
    at least `min_evidence`. The top `max_entries` are then fitted jointly, so words that only co-occur with an
    insult get little weight. Null labels are ignored, texts are deduplicated, and conflicting labels resolve to
    toxic. If the sample lacks either class, `base_lexicon` is returned unchanged.
    """
    valid_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    labelled_docs = texts(docs).join(
        F.broadcast(bounded_sample(valid_labels, max_documents)), "doc_id"
    )
    sample = stored(
        labelled_docs.groupBy("text").agg(F.max("toxic").alias("toxic")),
        "toxicity-sample",
    )
    class_counts = dict(sample.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return base_lexicon

    candidates = _score_candidates(
        sample, class_counts[True], class_counts[False]
    ).filter(F.col("evidence") >= min_evidence)
    top_candidates = (
        candidates.orderBy(F.desc("evidence"), "entry").limit(max_entries).collect()
    )
    extended = Lexicon(
        {
            **dict.fromkeys((row.entry for row in top_candidates), 0.0),
            **base_lexicon.weights,
        },
        base_lexicon.exceptions,
    )
    schema = "toxic boolean, entries array<long>, strengths array<double>"
    features = sample.mapInArrow(partial(_extract_features, lexicon=extended), schema)
    grouped_features = (
        features.groupBy(*features.columns).count().orderBy(*features.columns).toArrow()
    )
    weights, bias = _fit_logistic_regression(
        grouped_features, np.array(list(extended.weights.values())), base_lexicon.bias
    )
    fitted_weights = {
        entry: weight
        for entry, weight in zip(extended.weights, weights.tolist(), strict=True)
        if weight > 0
    }
    return Lexicon(fitted_weights, base_lexicon.exceptions, bias)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _count_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency of each folded word and prefix, per chunk and label."""
    batches_by_label = (
        batch.filter(pc.equal(batch["toxic"], label))
        for batch in batches
        for label in (False, True)
    )
    for chunk in iter_chunks(batches_by_label):
        words = Words.of(pa.array(fold_texts(chunk["text"]), pa.string()))
        variants = [words]
        for length in _STEM_LENGTHS:
            stems = pc.utf8_replace_slice(words.vocabulary, length, 1 << 31, "*")
            variants.append(
                words.respelled(
                    pc.if_else(
                        pc.less(pc.utf8_length(words.vocabulary), length), "", stems
                    )
                )
            )
        for variant in variants:
            counts = variant.document_counts()
            toxic_counts = counts * chunk["toxic"][0].as_py()
            yield pa.record_batch(
                {
                    "entry": variant.vocabulary,
                    "toxic": toxic_counts,
                    "clean": counts - toxic_counts,
                }
            )


def _score_candidates(sample: DataFrame, n_toxic: int, n_clean: int) -> DataFrame:
    partial_counts = sample.mapInArrow(
        _count_entries, "entry string, toxic long, clean long"
    )
    counts = partial_counts.groupBy("entry").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    pooled_rate = (F.col("toxic") + F.col("clean")) / (n_toxic + n_clean)

    def g_test_term(observed: Column, class_size: int) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / (pooled_rate * class_size))
        ).otherwise(0.0)

    candidates = counts.filter(F.col("toxic") / n_toxic > 10 * F.col("clean") / n_clean)
    return candidates.withColumn(
        "evidence",
        g_test_term(F.col("toxic"), n_toxic) + g_test_term(F.col("clean"), n_clean),
    )


def _extract_features(
    batches: Iterable[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    matcher = LexiconMatcher(lexicon)
    for chunk in iter_chunks(batches):
        doc_matches = [
            matcher.strengths(folded) for folded in fold_texts(chunk["text"])
        ]
        entries = pa.array(
            [list(matches) for matches in doc_matches], pa.list_(pa.int64())
        )
        strengths = pa.array(
            [list(matches.values()) for matches in doc_matches], pa.list_(pa.float64())
        )
        yield pa.record_batch(
            {"toxic": chunk["toxic"], "entries": entries, "strengths": strengths}
        )


def _fit_logistic_regression(
    features: pa.Table, prior: np.ndarray, bias: float
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression by projected RMSProp, with non-negative weights and a small L2 penalty towards `prior`."""
    row_indices = pc.list_parent_indices(
        features["entries"].combine_chunks()
    ).to_numpy()
    entries, strengths = (
        pc.list_flatten(features[name]).to_numpy() for name in ("entries", "strengths")
    )
    labels = features["toxic"].to_numpy()
    sample_weights = features["count"].to_numpy()
    params = np.append(prior, bias)
    mean_sq_grad = np.full(len(prior) + 1, 1e-8)
    for step in range(_FITTING_STEPS):
        logits = (
            np.bincount(row_indices, params[entries] * strengths, len(labels))
            + params[-1]
        )
        errors = sample_weights * (_sigmoid(logits) - labels)
        weight_grad = np.bincount(
            entries, errors[row_indices] * strengths, len(prior)
        ) + _REGULARISATION_STRENGTH * (params[:-1] - prior)
        gradient = np.append(weight_grad, errors.sum() + params[-1] - bias)
        mean_sq_grad += 0.1 * (gradient**2 - mean_sq_grad)
        params -= 0.2 * (1 - step / _FITTING_STEPS) * gradient / np.sqrt(mean_sq_grad)
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1].round(2), round(float(params[-1]), 2)
