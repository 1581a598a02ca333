"""Tests for toxicity scoring. The insults and their obfuscated variants are synthetic."""

import math

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm.folding import fold_texts
from tallyloom.llm.toxicity import (
    BASIC_LEXICON,
    PIVOT_WORDS,
    Lexicon,
    LexiconMatcher,
    fit_lexicon,
    toxicity_score,
)
from tests.builders import frame
from tests.llm.corpora import (
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import collect_multiset, collect_as_map


def scores(spark, texts: list, lexicon: Lexicon = BASIC_LEXICON) -> list[float]:
    scores_by_id = collect_as_map(
        create_documents_df(spark, texts).select(
            "doc_id", toxicity_score("text", lexicon)
        )
    )
    return [scores_by_id[doc_id] for doc_id in range(len(texts))]


@pytest.mark.parametrize(
    "disguised",
    [
        "STUPID, Idiot!!",
        "$tup1d 1d!0t$$$",
        "ѕtuрid іdіοt",
        "ｓｔｕｐｉｄ\n𝐢𝐝𝐢𝐨𝐭",
        "stu​pid 42 i̶d̶i̶o̶t̶",
    ],
)
def test_normalises_obfuscated_text(disguised):
    assert fold_texts(pa.array([disguised, None])) == ["stupid idiot", ""]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(["bad", "badge", "egg", "not", "sinbad", "too"]), max_size=12
    )
)
def test_matcher_agrees_with_word_by_word_reference(words):
    exempt_positions = {
        i + 2 for i in range(len(words)) if words[i : i + 3] == ["not", "too", "bad"]
    }
    counts = [
        sum(
            word == "bad" and i not in exempt_positions for i, word in enumerate(words)
        ),
        sum(
            word.startswith("bad") and i not in exempt_positions
            for i, word in enumerate(words)
        ),
        sum(words[i : i + 2] == ["bad", "egg"] for i in range(len(words))),
    ]
    actual = LexiconMatcher(
        Lexicon({"bad": 1, "bad*": 1, "Bad egg": 1, "?": 1}, ["not too bad"])
    ).strengths(" ".join(words))
    scale = math.sqrt(1 + len(words) / PIVOT_WORDS)
    assert actual == pytest.approx(
        {entry: count / scale for entry, count in enumerate(counts) if count}
    )


def test_score_depends_on_weights_length_and_exceptions(spark):
    long_text = generate_text(1, 30_000)
    toxic = ["you 1d10t", "stupid, worthless trash", f"{long_text} {'moron ' * 9}"]
    clean = [
        "an idiot-proof trash can",
        "a stupid mistake",
        "an oxymoron",
        f"{long_text} idiot",
        "room 10107",
    ]
    assert [score >= 0.5 for score in scores(spark, toxic + clean)] == [True] * 3 + [
        False
    ] * 5


def test_fit_lexicon_learns_new_insults_but_not_cooccurring_words(spark):
    clean = [
        f"{generate_text(seed, 50)} {'weather' * (seed % 40 == 0)}"
        for seed in range(200)
    ]
    toxic = [
        f"{generate_text(seed, 50)} grobnak{'abcdefghij'[seed % 10]} weather"
        for seed in range(200, 230)
    ]
    rows = [(doc_id, int(doc_id >= 200)) for doc_id in range(230)]
    labels = frame(
        spark, "doc_id long, toxic int", [*rows, *rows[:3], (None, 1), (5, None)]
    )
    lexicon = fit_lexicon(create_documents_df(spark, clean + toxic), labels)
    predictions = [
        score >= 0.5
        for score in scores(
            spark, ["GR0BNAKS!", "you idiot", "fine weather", None], lexicon
        )
    ]
    assert predictions == [True, True, False, False]


def test_handles_edge_case_rows_and_missing_labels(spark):
    docs = create_edge_case_documents_df(spark)
    for labels in ([], [(1, 0), (8, 0)]):
        assert (
            fit_lexicon(docs, frame(spark, "doc_id long, toxic int", labels))
            == BASIC_LEXICON
        )
    for lexicon in (
        fit_lexicon(
            docs, frame(spark, "doc_id long, toxic int", [(1, 0), (4, 0), (6, 1)])
        ),
        Lexicon({}),
    ):
        (((score,), row_count),) = collect_multiset(
            docs.select(toxicity_score("text", lexicon))
        ).items()
        assert 0 < score < 0.5 and row_count == docs.count()
    assert scores(spark, []) == []
