"""WARC archives stored as seekable Zstandard bundles, with an index mapping record ids to frames and offsets.

An archive is a directory containing `bundles/*.warc.zst` and the Parquet table `index`. Each task attempt writes
bundles under unique names, and only bundles listed in the committed index belong to the archive. A failed or
retried task can therefore leave an orphaned file, but never a missing or duplicate record.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tallyloom.llm.scratch import get_shuffle_partitions
from tallyloom.llm.seekable import SeekableReader, SeekableWriter
from tallyloom.sources.folders import Folder

_INDEX_SCHEMA = pa.schema(
    [("record_id", pa.string()), ("bundle", pa.string())]
    + [(name, pa.int64()) for name in ("frame", "offset", "size")]
)
_RECORD_SCHEMA = pa.schema(
    [("header", pa.string()), ("http_header", pa.string()), ("payload", pa.binary())]
)

_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(rb"\r\nContent-Length: (\d+)")


def write_archive(
    records: DataFrame,
    root: str,
    frame_bytes: int = 1 << 20,
    frames_per_bundle: int = 512,
) -> None:
    """Write the output of `build_page_records` to a new archive at `root`, which must be accessible to all executors.

    Records are grouped within each partition into frames of about `frame_bytes`. A record never spans frames,
    regardless of its size. Empty input produces an archive with no bundles. Fails if the archive already exists.
    """
    uri = _get_bundle_dir_uri(records.sparkSession, root)
    write = partial(
        _write_bundles,
        uri=uri,
        frame_bytes=frame_bytes,
        frames_per_bundle=frames_per_bundle,
    )
    records.select("record_id", "record").mapInArrow(
        write, from_arrow_schema(_INDEX_SCHEMA)
    ).write.parquet(f"{root}/index")


def read_index(spark: SparkSession, root: str) -> DataFrame:
    """Read the index: each `record_id` with its `bundle`, `frame`, and `offset` and `size` in the decompressed frame."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(f"{root}/index")


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Read the `header`, `http_header` and `payload` of every record, using each bundle's seek table."""
    bundles = (
        read_index(spark, root)
        .select("bundle")
        .distinct()
        .repartition(get_shuffle_partitions(spark))
    )
    return bundles.mapInArrow(
        partial(_read_bundles, uri=_get_bundle_dir_uri(spark, root)),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def fetch_records(wanted: DataFrame, root: str) -> DataFrame:
    """Read the records in `wanted.record_id`, decompressing only their frames. The schema matches `read_archive`."""
    spark = wanted.sparkSession
    locations = read_index(spark, root).join(
        wanted.select("record_id"), "record_id", "left_semi"
    )
    ordered = locations.repartition("bundle").sortWithinPartitions(
        "bundle", "frame", "offset"
    )
    return ordered.mapInArrow(
        partial(_read_indexed_records, uri=_get_bundle_dir_uri(spark, root)),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _get_bundle_dir_uri(spark: SparkSession, root: str) -> str:
    return Folder(spark, f"{root}/bundles").uri()


def _group_into_frames(
    batches: Iterable[pa.RecordBatch], frame_bytes: int
) -> Iterator[list[tuple[str, bytes]]]:
    frame, size = [], 0
    for batch in batches:
        for record_id, record in zip(
            batch["record_id"].to_pylist(), batch["record"], strict=True
        ):
            frame.append((record_id, record.as_py()))
            size += len(frame[-1][1])
            if size >= frame_bytes:
                yield frame
                frame, size = [], 0
    if frame:
        yield frame


def _write_bundles(
    batches: Iterable[pa.RecordBatch],
    uri: str,
    frame_bytes: int,
    frames_per_bundle: int,
) -> Iterator[pa.RecordBatch]:
    fs, bundle_dir = FileSystem.from_uri(uri)
    frames = _group_into_frames(batches, frame_bytes)
    for first_frame in frames:
        fs.create_dir(bundle_dir)
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        with fs.open_output_stream(
            f"{bundle_dir}/{bundle}", compression=None
        ) as stream:
            writer = SeekableWriter(stream)
            for frame in chain([first_frame], islice(frames, frames_per_bundle - 1)):
                frame_index = writer.write_frame(
                    b"".join(record for _, record in frame)
                )
                entries, offset = [], 0
                for record_id, record in frame:
                    entries.append(
                        (record_id, bundle, frame_index, offset, len(record))
                    )
                    offset += len(record)
                yield _to_record_batch(entries, _INDEX_SCHEMA)
            writer.write_seek_table()


def _split_records(content: bytes) -> Iterator[tuple[bytes, bytes, bytes]]:
    """Split `content` into records by Content-Length, since a payload may itself look like a record."""
    start = 0
    while start < len(content):
        block_start = content.index(_BLANK_LINE, start) + len(_BLANK_LINE)
        header = content[start:block_start]
        block_end = block_start + int(_CONTENT_LENGTH_PATTERN.search(header)[1])
        http_header, _, payload = content[block_start:block_end].partition(_BLANK_LINE)
        yield header, http_header, payload
        start = block_end + len(_BLANK_LINE)


def _read_bundles(
    batches: Iterable[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs, bundle_dir = FileSystem.from_uri(uri)
    for bundle in (name for batch in batches for name in batch["bundle"].to_pylist()):
        with fs.open_input_file(f"{bundle_dir}/{bundle}") as stream:
            reader = SeekableReader(stream)
            for frame_index in range(len(reader)):
                yield _to_record_batch(
                    _split_records(reader.frame(frame_index)), _RECORD_SCHEMA
                )


def _read_indexed_records(
    batches: Iterable[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs, bundle_dir = FileSystem.from_uri(uri)
    for bundle, bundle_entries in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("bundle")
    ):
        with fs.open_input_file(f"{bundle_dir}/{bundle}") as stream:
            reader = SeekableReader(stream)
            for frame_index, entries in groupby(bundle_entries, itemgetter("frame")):
                content = reader.frame(frame_index)
                record_bytes = b"".join(
                    content[entry["offset"] : entry["offset"] + entry["size"]]
                    for entry in entries
                )
                yield _to_record_batch(_split_records(record_bytes), _RECORD_SCHEMA)


def _to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*rows, strict=True)), schema)
