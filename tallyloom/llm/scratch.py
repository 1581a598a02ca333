"""Helpers for materialising intermediate tables in the shared work directory."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyloom.runtime import new_work_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialise `df` as Parquet in the shared work directory, so the result survives executor loss.

    Unlike a checkpoint, the table is columnar and has a known size. Spark is asked to clean up the upstream shuffle
    files as soon as it is written, so a pipeline only needs enough scratch disk for its largest step.
    """
    return _materialise_to_parquet(df, new_work_folder(df.sparkSession, purpose))


@contextmanager
def temporary_tables(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `stored` that writes to a new temporary directory, which is deleted on exit."""
    temp_dir = new_work_folder(spark, purpose)
    try:
        yield lambda df: _materialise_to_parquet(df, f"{temp_dir}/{uuid.uuid4().hex}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
            path, True
        )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _materialise_to_parquet(df: DataFrame, path: str) -> DataFrame:
    with releasing_shuffles(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup on completion of each query that is defined and executed within the context.

    Only a caller that enabled the setting disables it, so concurrent threads cannot leave it enabled.
    """
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false"
    if was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
