"""Read a stored input table as a stream, so backfills use the same code as live processing."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.folders import Folder, file_stream_reader
from tallyloom.sources.tables import TABLES, table_path

BATCHES = 3


def stream_table(
    spark: SparkSession, path: str, table_name: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files at or under `path` as they arrive, using the declared schema of `table_name`."""
    reader = (
        file_stream_reader(spark)
        .schema(TABLES[table_name])
        .option("recursiveFileLookup", "true")
    )
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    # Spark can only stream a single file if its path is a glob pattern.
    parent, separator, basename = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{basename}}}")


def replay_table(
    spark: SparkSession, data_dir: str, table_name: str, batches: int = BATCHES
) -> DataFrame:
    """Replay an entire input table in place as a stream of roughly `batches` micro-batches of whole files.

    The checkpoint tracks files by path, so a resumed stream reads exactly the files added since the last run.
    """
    path = table_path(data_dir, table_name)
    file_count, total_bytes = Folder(spark, path).size()
    # A batch stops before exceeding the byte limit, so add headroom for the file that would cross it.
    return stream_table(
        spark,
        path,
        table_name,
        ceil(total_bytes / batches + total_bytes / max(file_count, 1) / 2),
    )
