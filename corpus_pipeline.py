"""Build packed training sequences: toxicity filtering, near-deduplication, decontamination, PII masking, packing.

Each stage takes a session, the previous stage's output and the data directory, and fits whatever it needs on
those documents. All stages except the last preserve their input columns, regardless of column names.
Every stage drops rows with a null `doc_id`, treats null text as empty, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.corpus import read_corpus
from tallyloom.llm.decontamination import find_overlaps
from tallyloom.llm.packing import pack_pieces
from tallyloom.llm.queries import (
    TOXICITY_THRESHOLD,
    checksummed_pieces,
    learned_toxicity,
)
from tallyloom.llm.sanitisation import sanitise, find_sensitive_spans
from tallyloom.llm.scratch import stored
from tallyloom.llm.simhash import drop_near_duplicates
from tallyloom.runtime import broadcast_if_small


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a lexicon fitted to the labels. Duplicate rows are kept or dropped together."""
    return docs.filter(
        F.col("doc_id").isNotNull()
        & (learned_toxicity(spark, docs, sf_dir) < TOXICITY_THRESHOLD)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of SimHashes linked by a Hamming distance of at most 4."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows of any document that overlaps a benchmark item."""
    overlaps = find_overlaps(docs, read_corpus(spark, sf_dir, "benchmark"))
    contaminated_ids = broadcast_if_small(
        stored(overlaps.select("doc_id").distinct(), "contaminated")
    )
    return (
        docs.filter(F.col("doc_id").isNotNull())
        .join(contaminated_ids, "doc_id", "left_anti")
        .select(*docs.columns)
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask identifiers and the terms that reveal them in every row, and recompute `n_chars` from the masked text."""
    masked = sanitise(docs, find_sensitive_spans(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(
        *docs.columns
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row and return its chunks with their token ids and positions in 2,048-token sequences."""
    packed = pack_pieces(checksummed_pieces(docs))
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_overlaps),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each stage's output is written to shared storage and read back by the next."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
