import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm.corpus import bounded_sample
from tallyloom.llm.key_filter import build_bloom_filter, probe_bloom_filter
from tallyloom.llm.words import Words, iter_chunks
from tests.support import collect_multiset

TEXTS_STRATEGY = st.lists(
    st.text("aB é\t\n\x0b\x1c ", max_size=12), min_size=1, max_size=6
)


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS_STRATEGY)
def test_tokenisation_matches_ascii_whitespace_split(texts):
    words = Words.of(pa.array(["cut off", *texts]).slice(1))
    expected = [[word.decode() for word in text.encode().split()] for text in texts]
    assert words.lengths.tolist() == [len(doc_words) for doc_words in expected]
    assert words.vocabulary.take(words.codes).to_pylist() == [
        word for doc_words in expected for word in doc_words
    ]
    assert words.document_counts().tolist() == [
        sum(word in doc_words for doc_words in expected)
        for word in words.vocabulary.to_pylist()
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS_STRATEGY)
def test_chunking_preserves_whole_texts_and_order(texts):
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})], size=8)
    ]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(len("".join(chunk[1:]).encode()) < 8 for chunk in chunks)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(20_000).selectExpr("xxhash64(id) AS key")
    bloom_filter = build_bloom_filter(keys, "key")
    assert (
        len(probe_bloom_filter(bloom_filter, keys.toArrow()["key"].to_numpy()))
        == 20_000
    )
    assert (
        len(
            probe_bloom_filter(
                bloom_filter, np.random.default_rng(1).integers(-(2**63), 2**63, 20_000)
            )
        )
        < 20
    )


def test_bounded_sample_is_independent_of_partitioning(spark):
    expected, actual = (
        collect_multiset(
            bounded_sample(spark.range(0, 5_000, 1, num_partitions).toDF("doc_id"), 50)
        )
        for num_partitions in (1, 7)
    )
    assert expected == actual and len(expected) == 50
