"""Helpers for working directories, checkpointing, caching and size estimation."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.session import is_local

# Session settings `spark.tallyloom.<name>` and their defaults; the README describes each.
TUNING_DEFAULTS = {
    "smallInputBytes": 16 << 20,
    "broadcastBytes": 64 << 20,
    "sliceRows": 10_000,
    "buckets": 4,
}

_FIELD_OVERHEAD_BYTES = 16


def get_tuning_value(spark: SparkSession, name: str) -> int:
    """Return a tuning setting from the session, falling back to `TUNING_DEFAULTS`."""
    return int(spark.conf.get(f"spark.tallyloom.{name}", str(TUNING_DEFAULTS[name])))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode may fall back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tallyloom-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory, for a job with no configured location."""
    return f"{get_shared_folder(spark)}/tallyloom/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across actions. Lineage is preserved, so lost blocks are recomputed."""
    if is_small_input(rows):
        # By default Spark does not coalesce the near-empty shuffle partitions of a cached plan.
        rows = rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def kept_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `cached`, but disk-only, for data as large as the input. Any query containing this plan reuses the cache."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def estimate_input_bytes(rows: DataFrame) -> int:
    """Sum Spark's size estimates for the files and checkpoints that `rows` reads. Unknown sizes count as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def is_small_input(rows: DataFrame) -> bool:
    """Return whether the total input of `rows` is smaller than one scan task's input, making skew harmless."""
    return estimate_input_bytes(rows) < get_tuning_value(
        rows.sparkSession, "smallInputBytes"
    )


def repartition_for_parallelism(
    df: DataFrame, columns: Sequence[str], bytes_per_task: int = 512 << 10
) -> DataFrame:
    """Repartition a scan by `columns` if it has too few splits to parallelize expensive per-row work.

    A table of typical size already has enough splits and is not shuffled.
    """
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        estimate_input_bytes(df) // bytes_per_task,
    )
    return (
        df.repartition(num_partitions, *columns)
        if num_partitions > 1 and is_small_input(df)
        else df
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether `rows` is under the broadcast threshold. This runs a job, so pass cached or stored data."""
    values = F.concat_ws("", *[F.col(name).cast("string") for name in rows.columns])
    size_bytes = rows.agg(
        F.sum(F.octet_length(values) + _FIELD_OVERHEAD_BYTES * len(rows.columns))
    ).first()[0]
    return (size_bytes or 0) < get_tuning_value(rows.sparkSession, "broadcastBytes")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size of `rows` allows it; otherwise let the join shuffle."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def create_summary_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few summary rows, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so one step's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
