import random
from itertools import combinations

import pytest

from tallyloom.llm import decontamination
from tallyloom.llm.decontamination import (
    OverlapRule,
    build_contamination_report,
    find_overlaps,
)
from tallyloom.llm.scratch import stored
from tests.builders import frame
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import collect_multiset, collect_as_map

OVERLAP_RULE = OverlapRule()
BENCHMARK_TEXT = "what is the capital of the small country that lies between the two great rivers of the north"


def create_benchmark_df(spark, rows):
    return frame(
        spark,
        "item_id long, text string, seed string",
        [(*row, "own seed") for row in rows],
    )


def reference_overlaps(document: list[str], item: list[str]) -> bool:
    for shift in range(-len(item), len(document)):
        matches = [
            0 <= i + shift < len(document) and document[i + shift] == word
            for i, word in enumerate(item)
        ]
        window_matches = (
            sum(matches[i : i + OVERLAP_RULE.window])
            for i in range(len(item) - OVERLAP_RULE.window + 1)
        )
        if (
            max(window_matches, default=0)
            >= OVERLAP_RULE.window - OVERLAP_RULE.max_substitutions
        ):
            return True
        if len(item) >= OVERLAP_RULE.min_item_terms and all(matches):
            return True
    return False


def test_seed_masks_tolerate_all_substitution_positions():
    seed_positions = [
        {start + i for i, bit in enumerate(mask) if bit == "1"}
        for mask in OVERLAP_RULE.masks
        for start in range(OVERLAP_RULE.window - len(mask) + 1)
    ]
    for substituted in combinations(
        range(OVERLAP_RULE.window), OVERLAP_RULE.max_substitutions
    ):
        assert any(seed.isdisjoint(substituted) for seed in seed_positions)
    assert min(map(len, OVERLAP_RULE.masks)) <= OVERLAP_RULE.min_item_terms


def test_overlaps_match_brute_force_alignment(spark):
    rng = random.Random(1)
    items = [
        generate_text(seed, size).split()
        for seed, size in enumerate((5, 8, 12, 13, 20, 40))
    ]
    tokenized_docs = []
    for seed in range(100, 220):
        excerpt = rng.choice(items)[rng.choice([0, 0, 2]) :]
        substitution_rate = rng.choice([0, 0.1, 0.25, 0.4])
        perturbed = [
            "other" if rng.random() < substitution_rate else word for word in excerpt
        ]
        tokenized_docs.append(
            generate_text(seed, rng.choice([0, 30, 505])).split()
            + perturbed
            + ["end"] * rng.randrange(3)
        )
    expected = {
        (doc_id, item_id)
        for doc_id, doc in enumerate(tokenized_docs)
        for item_id, item in enumerate(items)
        if reference_overlaps(doc, item)
    }
    docs_df = create_documents_df(spark, map(" ".join, tokenized_docs))
    benchmark_df = create_benchmark_df(spark, enumerate(map(" ".join, items)))
    assert 30 < len(expected) < 100
    assert (
        set(collect_multiset(find_overlaps(docs_df, benchmark_df), "doc_id", "item_id"))
        == expected
    )


def test_ignores_case_and_punctuation_and_reports_each_item_id_once(spark):
    perturbed = (
        "Quiz: "
        + BENCHMARK_TEXT.upper().replace(" OF ", ", of - ").replace("SMALL", "tiny")
        + "?"
    )
    overlaps_df = find_overlaps(
        create_documents_df(spark, [perturbed]),
        create_benchmark_df(
            spark, [(1, BENCHMARK_TEXT), (1, BENCHMARK_TEXT), (None, BENCHMARK_TEXT)]
        ),
    )
    assert collect_multiset(overlaps_df) == {
        (0, item_id, 1, 19, 17, 18): 1 for item_id in (1, None)
    }


@pytest.mark.usefixtures("either_size")
def test_deduplicates_shared_passage_and_reports_offsets_per_document(
    spark, monkeypatch
):
    stored_dfs = {}
    monkeypatch.setattr(
        decontamination,
        "stored",
        lambda df, name: stored_dfs.setdefault(name, stored(df, name)),
    )
    texts = [
        f"{generate_text(size, size)} {'filler ' * OVERLAP_RULE.window} {BENCHMARK_TEXT}"
        for size in range(60)
    ]
    overlaps_df = find_overlaps(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, [(1, BENCHMARK_TEXT)]),
    )
    assert collect_multiset(overlaps_df) == {
        (
            size,
            1,
            size + OVERLAP_RULE.window,
            size + OVERLAP_RULE.window + 18,
            18,
            18,
        ): 1
        for size in range(60)
    }
    assert stored_dfs["distinct-passages"].count() == 1


def test_item_spanning_multiple_passages_yields_one_overlap(spark):
    item = " ".join(f"term{i}" for i in range(1_200))
    overlaps_df = find_overlaps(
        create_documents_df(spark, [f"{generate_text(1, 700)} {item}"]),
        create_benchmark_df(spark, [(1, item)]),
    )
    assert collect_multiset(overlaps_df) == {(0, 1, 700, 1_900, 1_200, 1_200): 1}


def test_reports_edge_case_rows_once_and_finds_overlap_at_end_of_long_text(spark):
    docs_df = create_edge_case_documents_df(spark)
    benchmark_df = create_benchmark_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "one"),
            (4, " ".join(EDGE_CASE_TEXTS[8].split()[-20:])),
        ],
    )
    coverage_by_id = collect_as_map(
        build_contamination_report(docs_df, find_overlaps(docs_df, benchmark_df)),
        "doc_id",
        "coverage",
    )
    assert coverage_by_id == {doc_id: float(doc_id == 8) for doc_id in EDGE_CASE_TEXTS}


def test_empty_benchmark_or_corpus_yields_no_overlaps(spark):
    assert find_overlaps(
        create_documents_df(spark, [BENCHMARK_TEXT]), create_benchmark_df(spark, [])
    ).isEmpty()
    assert find_overlaps(
        create_documents_df(spark, []),
        create_benchmark_df(spark, [(1, BENCHMARK_TEXT)]),
    ).isEmpty()
