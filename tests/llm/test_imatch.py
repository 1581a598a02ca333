import math
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from tallyloom.llm.imatch import (
    compare_versions,
    build_idf_lexicon,
    compute_imatch_signatures,
    generate_subset_masks,
)
from tallyloom.llm.scratch import stored
from tallyloom.llm.splicing import splice_with_next
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import collect_multiset, collect_by_key, get_physical_plan

CORPUS = [generate_text(seed, 200) for seed in range(60)]


def reference_splice(texts: dict) -> dict:
    ids = sorted(texts)
    expected = {}
    for doc_id, next_id in zip(ids, ids[1:] + ids[:1], strict=True):
        text = texts[doc_id] or ""
        splice_length = len(texts[doc_id] or "") // 4
        expected[
            doc_id,
            next_id,
            len(text),
            text[: len(text) - splice_length] + (texts[next_id] or "")[:splice_length],
        ] = 1
    return expected


def test_signatures_match_iff_term_sets_match(spark):
    texts = [
        *CORPUS,
        " ".join(reversed(CORPUS[0].upper().split())) + ", w1x unheard!",
        CORPUS[1][:-40],
    ]
    docs_df = create_documents_df(spark, texts)
    signatures_df = compute_imatch_signatures(docs_df, build_idf_lexicon(docs_df))
    assert not any(
        marker in get_physical_plan(signatures_df)
        for marker in ("Python", "Pandas", "Arrow")
    )
    signatures = {
        doc_id: row["signatures"]
        for doc_id, row in collect_by_key(signatures_df, "doc_id").items()
    }
    assert signatures[60] == signatures[0]

    term_sets = [
        set(text.lower().replace(",", "").replace("!", "").split()) for text in texts
    ]
    doc_frequencies = Counter(term for doc_terms in term_sets for term in doc_terms)
    lexicon = {
        term
        for term, count in doc_frequencies.items()
        if count >= 2 and 1.5 <= math.log(len(texts) / count) <= 7.5
    }
    for mask_index, mask in enumerate(generate_subset_masks()):
        subset = {
            term
            for term in lexicon
            if not xxhash.xxh64_intdigest(term.encode(), 42) & mask
        }
        for left_id, right_id in combinations(range(len(texts)), 2):
            terms_match = term_sets[left_id] & subset == term_sets[right_id] & subset
            assert (
                signatures[left_id][mask_index] == signatures[right_id][mask_index]
            ) == terms_match


def test_edited_text_is_more_similar_than_unrelated_text(spark):
    docs_df = create_documents_df(spark, CORPUS)
    comparisons = compare_versions(
        docs_df, stored(splice_with_next(docs_df), "edited")
    ).toPandas()
    assert (comparisons.near_edited > comparisons.near_next).mean() > 0.9
    assert comparisons.near_next.max() < 0.15


@pytest.mark.parametrize(
    "ids", [[], [5], [n * n * 1_000 - 7 for n in range(400)]], ids=len
)
def test_splices_each_text_with_next_across_id_ranges(spark, ids):
    texts = {doc_id: generate_text(doc_id, doc_id % 9) for doc_id in ids}
    assert collect_multiset(
        splice_with_next(create_documents_df(spark, texts))
    ) == reference_splice(texts)


def test_edge_case_texts_match_only_their_duplicates(spark):
    docs_df = create_edge_case_documents_df(spark)
    edited_df = stored(splice_with_next(docs_df), "edited")
    assert collect_multiset(edited_df) == reference_splice(EDGE_CASE_TEXTS)
    comparisons = collect_by_key(compare_versions(docs_df, edited_df), "doc_id")
    assert comparisons.keys() == EDGE_CASE_TEXTS.keys()
    assert {doc_id for doc_id, row in comparisons.items() if row["near_next"] == 1} == {
        1,
        6,
    }
    assert (
        comparisons[1]["fingerprint"]
        == comparisons[2]["fingerprint"]
        == comparisons[2]["edited_fingerprint"]
    )


def test_empty_input_yields_no_signatures(spark):
    empty_df = create_documents_df(spark, [])
    assert compute_imatch_signatures(empty_df, build_idf_lexicon(empty_df)).isEmpty()
