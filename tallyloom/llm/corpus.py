"""Helpers for reading, normalising and sampling the corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.runtime import repartition_for_parallelism
from tallyloom.sources.tables import table_path

_PRIMARY_KEYS = {
    "documents": "doc_id",
    "labels": "doc_id",
    "benchmark": "item_id",
    "pages": "page_id",
}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read `documents`, `labels`, `benchmark` or `pages` from a data directory."""
    return repartition_for_parallelism(
        spark.read.parquet(table_path(data_dir, name)), [_PRIMARY_KEYS[name]]
    )


def text_or_empty(column: str = "text") -> Column:
    """Return the column with nulls replaced by the empty string."""
    return F.coalesce(column, F.lit(""))


def texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select only `doc_id`, a non-null `text` and `extra_columns`, to avoid name collisions with intermediate columns.

    Rows with a null id are dropped, since no result could be traced back to them.
    """
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    return docs_with_id.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_columns
    )


def in_fold(fold_index: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold_index`. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold_index)


def hash_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, max_rows: int, key: str = "doc_id") -> DataFrame:
    """Sample at most `max_rows` rows by a hash of `key`, so the result is independent of partitioning.

    Rows are pre-filtered within each partition, so the final limit sees about twice `max_rows` for any input size.
    """
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(hash_uniform(key) < fraction)
        .orderBy(hash_uniform(key), key)
        .limit(max_rows)
    )
