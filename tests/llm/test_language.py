from collections import Counter

import numpy as np
import pytest

from tallyloom.llm.byte_network import ByteNetwork
from tallyloom.llm.language import fit_language_model, identify_languages
from tests.builders import frame
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_edge_case_documents_df,
)
from tests.support import collect_multiset, collect_by_key, collect_records

SENTENCES = {
    "en": "the weather was rather warm while they walked through the town with their thoughts ",
    "de": "die schöne Straße führt über eine Brücke zwischen zwei großen Häusern hindurch ",
    "ru": "сегодня мы долго гуляли по старому городу и говорили о хорошей погоде ",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ((text * 9)[shift:], lang)
        for lang, text in SENTENCES.items()
        for shift in range(20)
    ]
    return fit_language_model(
        frame(
            spark,
            "text string, lang string",
            [*rows, (None, "xx"), ("1", "yy"), ("a", None)],
        )
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteNetwork(
        [rng.normal(size=(width, 256, 2)) for width in (1, 3)],
        rng.normal(size=(4, 3)),
        np.zeros(3),
    )
    windows = rng.integers(6, size=(5, 12), dtype=np.uint8)
    labels = np.array([0, 1, 2, 1, 0])

    def compute_perturbed_loss(param: np.ndarray, delta: np.ndarray) -> float:
        param += delta
        loss = -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()
        param -= delta
        return loss

    for param, gradient in zip(
        network.parameters(), network.gradients(windows, labels), strict=True
    ):
        step = rng.normal(size=param.shape) * 1e-3
        assert (
            compute_perturbed_loss(param, step) - compute_perturbed_loss(param, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), 0.01)


def test_identifies_language_of_unseen_text_using_whole_document(spark, model):
    mostly_german = SENTENCES["en"] * 30 + SENTENCES["de"] * 90
    texts = [
        "they thought the town was rather warm",
        "zwischen großen Straßen",
        "мы говорили долго",
        mostly_german,
    ]
    predictions = collect_by_key(
        identify_languages(create_documents_df(spark, texts), model), "doc_id"
    )
    assert model.languages == ["de", "en", "ru"]
    assert [predictions[doc_id]["lang_pred"] for doc_id in range(4)] == [
        "en",
        "de",
        "ru",
        "de",
    ]
    assert predictions[3]["score"] == pytest.approx(0.75, abs=0.03)


def test_edge_case_rows_are_undetermined_only_without_letters(spark, model):
    rows = collect_records(
        identify_languages(create_edge_case_documents_df(spark), model)
    )
    assert Counter(row["doc_id"] for row in rows) == Counter([*EDGE_CASE_TEXTS, 4])
    assert {
        (row["doc_id"], row["score"]) for row in rows if row["lang_pred"] == "und"
    } == {(1, 0), (2, 0), (3, 0)}
    assert all(
        row["lang_pred"] in (*SENTENCES, "und") and 0 <= row["score"] <= 1
        for row in rows
    )
    assert identify_languages(create_documents_df(spark, []), model).isEmpty()


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = fit_language_model(create_documents_df(spark, []))
    assert collect_multiset(
        identify_languages(create_documents_df(spark, ["words"]), untrained_model)
    ) == {(0, "und", 0): 1}
