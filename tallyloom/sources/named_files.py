"""Read and write small text files directly from tasks, since Spark's writers cannot set file names."""

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from tallyloom.sources.folders import Folder


def write_files(files_df: DataFrame, root: str) -> None:
    """Write each `body` to its `path` under `root`. Each file appears atomically, and task retries are idempotent."""
    uri = Folder(files_df.sparkSession, root).uri()

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            for path, body in zip(
                batch["path"].to_pylist(), batch["body"], strict=True
            ):
                parent_dir = f"{base_path}/{path}".rpartition("/")[0]
                temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
                fs.create_dir(parent_dir)
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(body.as_buffer())
                fs.move(temp_path, f"{base_path}/{path}")
            yield batch.select(["path"])

    files_df.select("path", "body").mapInArrow(
        write_partition, "path string"
    ).write.format("noop").mode("append").save()


def read_files(paths_df: DataFrame, root: str) -> DataFrame:
    """Read only the files listed in `paths_df`, relative to `root`, as `path` and `body`."""
    uri = Folder(paths_df.sparkSession, root).uri()

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with fs.open_input_stream(f"{base_path}/{path}") as stream:
                yield pa.record_batch(
                    {"path": [path], "body": [stream.read().decode(errors="replace")]}
                )

    repartitioned_df = paths_df.select("path").repartition(
        paths_df.sparkSession.sparkContext.defaultParallelism, "path"
    )
    return repartitioned_df.mapInArrow(read_partition, "path string, body string")
