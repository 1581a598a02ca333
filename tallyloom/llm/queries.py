"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm import imatch
from tallyloom.llm.corpus import in_fold, read_corpus, texts
from tallyloom.llm.decontamination import build_contamination_report, find_overlaps
from tallyloom.llm.deleted_interpolation import score_texts
from tallyloom.llm.identifiers import IDENTIFIER_TYPES
from tallyloom.llm.kneser_ney import (
    classify_quality,
    fit_kneser_ney,
    sample_trusted_documents,
)
from tallyloom.llm.language import fit_language_model, identify_languages
from tallyloom.llm.packing import pack_pieces
from tallyloom.llm.sanitisation import TERM, find_sensitive_spans
from tallyloom.llm.scratch import stored
from tallyloom.llm.simhash import find_near_duplicate_groups
from tallyloom.llm.splicing import splice_with_next
from tallyloom.llm.tokenisation import tokenise_into_pieces
from tallyloom.llm.toxicity import fit_lexicon, toxicity_score
from tallyloom.llm.warc import read_archive, write_archive
from tallyloom.llm.warc_records import build_page_records, parse_pages
from tallyloom.runtime import new_work_folder

# The fold held out from each model's training data, as (remainder, number of folds).
SCORING_HOLD_OUT = (2, 7)
LANGUAGE_HOLD_OUT = (2, 4)
TOXICITY_HOLD_OUT = (0, 5)

TOXICITY_THRESHOLD = 0.5
TOKENIZER_NAME = "word_bpe_49k.json"

# DuckDB SQL equivalent of `archived_pages`.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
    WHERE page_id IS NOT NULL
), compared AS (
    SELECT *, if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS first
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(first IS NULL, 'response', 'revisit') AS record_type,
    first AS refers_to
FROM compared
"""


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a trusted-text model and whether it passes its language's threshold."""
    docs = read_corpus(spark, data_dir)
    model = fit_kneser_ney(
        sample_trusted_documents(docs, read_corpus(spark, data_dir, "labels"))
    )
    return classify_quality(docs, model)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a corpus trigram model and an add-one unigram baseline."""
    held_out = in_fold(*SCORING_HOLD_OUT)
    return _with_held_out_flag(
        score_texts(read_corpus(spark, data_dir), ~held_out).scores, held_out
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's direct identifier counts by kind and all spans that sanitisation would replace."""
    docs = read_corpus(spark, data_dir)
    kind_rank = F.array_position(F.lit([*IDENTIFIER_TYPES, TERM]), F.col("kind"))
    span = F.struct(
        "start", kind_rank, F.concat_ws(":", "kind", "start", "end").alias("written")
    )

    def format_spans(condition: Column) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.when(condition, span)))["written"], ","
        )

    spans_df = (
        texts(docs)
        .select("doc_id")
        .distinct()
        .join(find_sensitive_spans(docs), "doc_id", "left")
    )
    return spans_df.groupBy("doc_id").agg(
        *[
            F.count_if(F.col("kind") == kind).alias(f"n_{kind}")
            for kind in IDENTIFIER_TYPES
        ],
        F.sha2(format_spans(F.col("kind") != TERM), 256).alias("base_sha256"),
        format_spans(F.col("kind").isNotNull()).alias("spans"),
        F.count_if(F.col("kind") == TERM).alias("n_term"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document overlaps a benchmark item, allowing for some word substitutions."""
    docs = read_corpus(spark, data_dir)
    return build_contamination_report(
        docs, find_overlaps(docs, read_corpus(spark, data_dir, "benchmark"))
    )


def fingerprint_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's I-Match fingerprint and its similarity to an edited version and to the next document."""
    docs = read_corpus(spark, data_dir)
    return imatch.compare_versions(docs, stored(splice_with_next(docs), "edited-texts"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a byte-level network trained on the labelled documents."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(*LANGUAGE_HOLD_OUT)
    return _with_held_out_flag(
        identify_languages(docs, fit_language_model(docs.filter(~held_out))), held_out
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the tokenised documents into 2,048-token sequences and return each piece's sequence and offset."""
    return pack_pieces(
        checksummed_pieces(read_corpus(spark, data_dir), tokenizer_dir).drop("ids")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted class, using a lexicon fitted to the labels."""
    docs = read_corpus(spark, data_dir)
    scored_df = texts(docs).select(
        "doc_id", learned_toxicity(spark, docs, data_dir).alias("score")
    )
    predictions_df = scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )
    return _with_held_out_flag(predictions_df, in_fold(*TOXICITY_HOLD_OUT))


def archived_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive with deduplicated payloads, then read it back and return record metadata."""
    archive_dir = target or new_work_folder(spark, "archive")
    write_archive(
        build_page_records(read_corpus(spark, data_dir, "pages"), datetime.now(UTC)),
        archive_dir,
    )
    return parse_pages(read_archive(spark, archive_dir)).drop("url", "payload")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_corpus(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def learned_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> Column:
    """Fit a lexicon to the labels of `docs`, excluding the held-out fold, and return the toxicity score of `text`."""
    train_labels_df = read_corpus(spark, data_dir, "labels").filter(
        ~in_fold(*TOXICITY_HOLD_OUT)
    )
    return toxicity_score("text", fit_lexicon(docs, train_labels_df))


def checksummed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise documents into pieces and add a CRC-32 of their ids. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    return tokenise_into_pieces(docs, tokenizer_path, by_word=True).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def _with_held_out_flag(results_df: DataFrame, held_out: Column) -> DataFrame:
    return results_df.select(
        "doc_id", held_out.alias("held_out"), *results_df.drop("doc_id").columns
    )
