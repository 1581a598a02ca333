"""Helpers to list, stream from and write to directories on any file system that Spark supports."""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallyloom.runtime import create_summary_df
from tallyloom.schemas import TEXT, layout
from tallyloom.session import stream_session

# Spark creates this marker file when a write completes, unless the cluster disables it.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class Folder:
    """A directory accessed through the Hadoop FileSystem API, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob, or an empty list if the directory does not exist."""
        entries = self._files.globStatus(self._hadoop.Path(self._path, pattern))
        # Fetch all paths as one string, '{<uri>,<uri>}', because each JVM call costs a fraction of a millisecond.
        listing = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(
            self._hadoop.FileUtil.stat2Paths(entries)
        )[1:-1]
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(uri.split("/")[-depth:])
            for uri in re.split(r",(?=[\w+.-]+:/)", listing)
            if uri
        )

    def size(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        summary = self._files.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._files.makeQualified(self._path).toUri().getPath()

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI that a task can use to open the directory with Arrow."""
        return re.sub(
            r"^s3a:",
            "s3:",
            self._files.makeQualified(self._path).toUri().toASCIIString(),
        )

    def create(self) -> None:
        """Create the directory if it does not exist, so that a stream can monitor it."""
        self._files.mkdirs(self._path)

    def read_text(self, name: str) -> str:
        """Read a small text file under the directory."""
        stream = self._files.open(self._hadoop.Path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file under the directory. The file must not already exist."""
        stream = self._files.create(self._hadoop.Path(self._path, name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def add_whole(self, name: str, writer: DataFrameWriter) -> None:
        """Write a new subdirectory atomically, so that a stream never sees partial output from a failed write."""
        with self.adding(name) as staging_path:
            writer.save(staging_path)

    @contextmanager
    def adding(self, name: str) -> Iterator[str]:
        """Yield a staging path that Spark's readers skip, then rename it to the subdirectory `name` on success."""
        staging_name = f"_staging-{uuid.uuid4().hex}"
        yield f"{self.path}/{staging_name}"
        staging_path = self._hadoop.Path(self._path, staging_name)
        target_path = self._hadoop.Path(self._path, name)
        self._files.mkdirs(staging_path)
        if self._files.exists(target_path) or not self._files.rename(
            staging_path, target_path
        ):
            raise FileExistsError(
                f"Could not add {name} to {self.path}; is another job writing there?"
            )


def file_stream_reader(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> DataStreamReader:
    """Return a file stream reader that, unlike Spark's default, does not skip old files."""
    return stream_session(spark, settings).readStream.option("maxFileAge", "36500d")


def daily_overwrite_writer(df: DataFrame, date_column: str) -> DataFrameWriter:
    """Return a writer partitioned by `date_column` that overwrites only the partitions present in `df`.

    Rebalancing writes one file per small partition and splits large ones across tasks.
    """
    writer = df.hint("rebalance", date_column).write.partitionBy(date_column)
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def clear_stale_day_partitions(
    df: DataFrame, root: str, day: date | None, placeholder: str = ""
) -> None:
    """Overwrite existing `dt` partitions absent from `df` with a `placeholder` file. If given, only check `day`."""
    existing_days = [
        name.removeprefix("dt=")
        for name in Folder(df.sparkSession, root).matches(f"dt={day or '*'}")
    ]
    if existing_days:
        days = create_summary_df(
            df.sparkSession, [{"dt": name} for name in existing_days], layout(dt=TEXT)
        )
        stale = days.subtract(df.select(F.col("dt").cast("string")).distinct()).filter(
            "try_to_date(dt) IS NOT NULL"
        )
        daily_overwrite_writer(
            stale.withColumn("value", F.lit(placeholder)), "dt"
        ).text(root)
