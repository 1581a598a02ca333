"""Test the output schemas and result quality of the built-in corpus queries on the sample data."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pandas as pd
import pytest

from tallyloom.llm import queries
from tallyloom.llm.corpus import in_fold, read_corpus
from tallyloom.llm.identifiers import IDENTIFIER_TYPES, find_identifiers
from tallyloom.llm.kneser_ney import (
    classify_quality,
    fit_kneser_ney,
    sample_trusted_documents,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    simulate_executor_loss,
    settings,
)

EXPECTED_SCHEMAS = {
    "document_quality": "doc_id:bigint,lang:string,n_tokens:bigint,log10_probability:double,perplexity:double",
    "language_model_scores": "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint",
    "personal_data": "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,base_sha256:string",
    "benchmark_contamination": "doc_id:bigint,contaminated:boolean,n_items:bigint",
    "fingerprint_likeness": "doc_id:bigint,n_chars:bigint,edited_sha256:string,fingerprint:string",
    "document_languages": "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    "packed_documents": "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint",
    "document_toxicity": "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    "archived_pages": "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,refers_to:bigint",
    "near_duplicates": "doc_id:bigint,fingerprint:string,component_id:bigint",
}


@pytest.fixture(scope="module")
def sample(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def computed(spark, sample) -> dict:
    def run_query(name: str):
        df = getattr(queries, name)(spark, str(sample))
        return df.schema.simpleString(), df.toArrow()

    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED_SCHEMAS}


@pytest.fixture(scope="module")
def joined(computed, sample):
    """Return a function that joins a query's result to the documents and their labels."""
    docs = pd.read_parquet(sample / "documents.parquet").merge(
        pd.read_parquet(sample / "labels.parquet"), how="left"
    )
    return (
        lambda name: computed[name]
        .result()[1]
        .to_pandas()
        .merge(docs, "outer", "doc_id", suffixes=("", "_given"))
    )


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_output_schema(computed, name):
    assert computed[name].result()[0].startswith(f"struct<{EXPECTED_SCHEMAS[name]}")


@pytest.mark.parametrize(
    "name",
    ["archived_pages", "benchmark_contamination", "near_duplicates", "personal_data"],
)
def test_large_input_plan_returns_same_rows_after_executor_loss(
    spark, computed, sample, name
):
    with settings(spark, LARGE_DATA_SETTINGS):
        df = getattr(queries, name)(spark, str(sample))
        df.toArrow()
        simulate_executor_loss(spark)
        assert_same_rows(df, computed[name].result()[1])


def test_quality_filter_keeps_high_quality_and_rejects_most_low_quality_documents(
    joined,
):
    keep_rate = joined("document_quality").groupby("quality").keep.mean()
    assert keep_rate[1] > 0.98 and keep_rate[0] < 0.4


def test_quality_filter_generalises_to_held_out_documents(spark, sample):
    docs = read_corpus(spark, str(sample))
    labels = read_corpus(spark, str(sample), "labels")
    held_out = in_fold(0, 2)
    classified_df = classify_quality(
        docs, fit_kneser_ney(sample_trusted_documents(docs, labels.where(~held_out)))
    )
    keep_rate = (
        classified_df.join(labels.where(held_out), "doc_id")
        .toPandas()
        .groupby("quality")
        .keep.mean()
    )
    assert keep_rate[1] > 0.9 and keep_rate[0] < 0.5


def test_trigram_model_outperforms_unigram_baseline_on_held_out_text(joined):
    df = joined("language_model_scores")
    assert df.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in df.doc_id
    ]
    assert set(df.train_tokens) == {df.n_tokens[~df.held_out].sum()}
    assert df.score[df.held_out].sum() > 0.95 * df.base_score[df.held_out].sum()


def test_pii_spans_are_sorted_by_start_and_hashed(joined):
    df = joined("personal_data")
    assert all(df[f"n_{kind}"].sum() for kind in IDENTIFIER_TYPES)
    for row in df.itertuples():
        identifiers = sorted(find_identifiers(row.text), key=lambda span: span.start)
        expected_spans = [
            f"{span.kind}:{span.start}:{span.end}" for span in identifiers
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span.startswith(IDENTIFIER_TYPES)
        ] == expected_spans
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected_spans)


def test_detects_benchmark_contamination_with_few_false_positives(joined, sample):
    df = joined("benchmark_contamination")
    items = pd.read_parquet(sample / "benchmark.parquet").text
    contains_item = df.text.map(lambda text: any(item in text for item in items))
    assert (
        contains_item.any()
        and df.contaminated[contains_item].all()
        and df.contaminated[~contains_item].mean() < 0.005
    )


def test_fingerprint_is_closer_to_edited_copy_than_to_next_document(joined):
    df = joined("fingerprint_likeness")
    assert (df.near_edited > df.near_next).mean() > 0.9
    assert (df.groupby("text").fingerprint.nunique() == 1).all()


def test_language_and_toxicity_accuracy_on_held_out_documents(joined):
    languages = joined("document_languages").query("held_out")
    toxicity = joined("document_toxicity").query("held_out")
    assert (languages.lang_pred == languages.lang).mean() > 0.98
    assert (toxicity.predicted == toxicity.toxic)[toxicity.toxic.notna()].mean() > 0.95


def test_packing_overhead_is_under_two_percent(joined):
    df = joined("packed_documents")
    assert (
        df.sequence_id.notna().all()
        and df.sequence_id.nunique() < 1.02 * df.length.sum() / 2048
    )


def test_archived_pages_match_reference_sql(computed, sample):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW pages AS FROM read_parquet('{sample}/pages.parquet')"
        )
        expected = connection.sql(queries.ARCHIVED_PAGES_SQL).to_arrow_table()
    assert_same_rows(computed["archived_pages"].result()[1], expected)


def test_duplicates_share_component_labelled_with_min_doc_id(joined):
    df = joined("near_duplicates")
    assert df.fingerprint.str.fullmatch("[0-9a-f]{16}").all()
    assert (df.groupby("text").component_id.nunique() == 1).all()
    assert (df.groupby("component_id").doc_id.transform("min") == df.component_id).all()
