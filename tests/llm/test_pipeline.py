"""Tests for the corpus pipeline. The toxic text, email address and benchmark item are synthetic."""

import pytest

import corpus_pipeline
from tallyloom.llm.scratch import stored
from tests.builders import frame
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import collect_multiset, collect_by_key

BENCHMARK_TEXT = generate_text(900, 25)
INJECTED_TEXTS = {
    20: f"{generate_text(20, 300)} you w0rthless idiot",
    21: generate_text(21, 3_000),
    22: generate_text(21, 3_000) + " more",
    23: f"{generate_text(23, 100)} {BENCHMARK_TEXT} {generate_text(24, 100)}",
    24: "Write to someone@mail.invalid today.",
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    frame(spark, "doc_id long, quality int, toxic int", []).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    frame(spark, "item_id long, text string", [(1, BENCHMARK_TEXT)]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    create_documents_df(spark, []).write.parquet(f"{corpus_dir}/documents.parquet")
    return str(corpus_dir)


def test_each_stage_cleans_documents_and_preserves_schema_with_edge_cases(
    spark, data_dir
):
    docs_df = create_edge_case_documents_df(spark).unionByName(
        create_documents_df(spark, INJECTED_TEXTS), allowMissingColumns=True
    )
    expected_dtypes, remaining_ids = docs_df.dtypes, {*EDGE_CASE_TEXTS, *INJECTED_TEXTS}
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        cleaning_stages, [{20}, {2, 3, 7, 22}, {23}, set()], strict=True
    ):
        docs_df, remaining_ids = (
            stored(stage(spark, docs_df, data_dir), name),
            remaining_ids - dropped_ids,
        )
        assert docs_df.dtypes == expected_dtypes
        assert {
            doc_id for (doc_id,) in collect_multiset(docs_df, "doc_id")
        } == remaining_ids

    rows = collect_by_key(docs_df, "doc_id")
    assert (rows[24]["text"], rows[24]["n_chars"]) == ("Write to <EMAIL> today.", 23)
    assert (rows[1]["text"], rows[8]["text"], rows[8]["edits"]) == (
        None,
        EDGE_CASE_TEXTS[8],
        "own edits",
    )
    assert collect_multiset(
        pack(spark, docs_df, data_dir).filter("piece = 0"), "doc_id"
    ) == {(doc_id,): 1 for doc_id in remaining_ids}


def test_empty_input_yields_empty_output_with_expected_columns(spark, data_dir):
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    ]
    assert packed_df.isEmpty()
