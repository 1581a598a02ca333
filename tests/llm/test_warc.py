"""Tests for WARC archives. The pages and the archive corruption are synthetic."""

import hashlib
import io
from pathlib import Path

import pytest
import zstandard

from tallyloom.llm.seekable import SeekableReader, SeekableWriter
from tallyloom.llm.warc import fetch_records, read_archive, read_index, write_archive
from tallyloom.llm.warc_records import build_page_records, parse_pages, record_id
from tests.builders import frame, utc_datetime
from tests.llm.corpora import generate_text
from tests.support import collect_multiset, collect_records

PAGES_SCHEMA = "page_id long, url string, html string, digest string"
HTML_BY_PAGE_ID = {
    -1: None,
    2: "",
    3: "é" * 50,
    4: "é" * 50,
    5: "x" * 99,
    6: "x" * 99,
    7: "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00😀",
    8: generate_text(8, 50_000),
    9: generate_text(8, 50_000),
} | {page_id: generate_text(page_id, 60) for page_id in range(10, 60)}
REFERS_TO = {4: 3, 9: 8}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("warc") / "an archive")
    urls = {2: None, 7: "http://a.invalid/é\r\nContent-Length: 1"}
    rows = [
        (page_id, urls.get(page_id, "http://a.invalid"), html, "own")
        for page_id, html in HTML_BY_PAGE_ID.items()
    ]
    pages = frame(
        spark, PAGES_SCHEMA, [*rows, rows[3], (None, None, "no id", None)]
    ).repartition(3, "page_id")
    write_archive(
        build_page_records(pages, utc_datetime(8)),
        root,
        frame_bytes=2_000,
        frames_per_bundle=3,
    )
    return root


def test_round_trip_deduplicates_payloads_and_ignores_orphaned_bundles(spark, archive):
    Path(archive, "bundles", "left-by-a-lost-task.warc.zst").write_bytes(b"cut short")
    expected = {}
    for page_id, html in HTML_BY_PAGE_ID.items():
        payload = (html or "").encode()
        original_id = REFERS_TO.get(page_id)
        record_type, stored_payload = (
            ("revisit", None) if original_id else ("response", payload)
        )
        expected[
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            original_id,
            stored_payload,
        ] = 1 + (page_id == 4)
    assert (
        collect_multiset(parse_pages(read_archive(spark, archive)).drop("url"))
        == expected
    )


def test_bundles_are_standard_zstd_and_index_locates_records(spark, archive):
    entries = collect_records(read_index(spark, archive))
    assert len({entry["bundle"] for entry in entries}) > 3 and any(
        entry["offset"] for entry in entries
    )
    for entry in entries:
        compressed = Path(archive, "bundles", entry["bundle"]).read_bytes()
        reader = SeekableReader(io.BytesIO(compressed))
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(compressed, read_across_frames=True)
            .readall()
        )
        assert decompressed == b"".join(map(reader.frame, range(len(reader))))
        record = reader.frame(entry["frame"])[entry["offset"] :][: entry["size"]]
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        assert (
            f"WARC-Record-ID: {entry['record_id']}\r\nWARC-Date: 2026-03-08T00:00:00Z\r\n".encode()
            in record
        )


def test_fetches_records_by_id(spark, archive):
    record_ids_df = frame(spark, "page_id long", [(2,), (7,), (7,), (999,)]).select(
        record_id("page_id").alias("record_id")
    )
    assert collect_multiset(
        parse_pages(fetch_records(record_ids_df, archive)), "url", "payload"
    ) == {
        ("about:blank", b""): 1,
        ("http://a.invalid/é%20%20Content-Length:%201", HTML_BY_PAGE_ID[7].encode()): 1,
    }


def test_corruption_is_detected_and_other_frames_remain_readable():
    stream = io.BytesIO()
    writer = SeekableWriter(stream)
    for content in (b"first frame", b"second frame"):
        writer.write_frame(content)
    writer.write_seek_table()
    corrupted_reader = SeekableReader(
        io.BytesIO(stream.getvalue().replace(b"first", b"worst"))
    )
    assert corrupted_reader.frame(1) == b"second frame"
    with pytest.raises(zstandard.ZstdError):
        corrupted_reader.frame(0)
    for truncated in (stream.getvalue()[:-1], b""):
        with pytest.raises(ValueError, match="seek table"):
            SeekableReader(io.BytesIO(truncated))


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archive(
        build_page_records(frame(spark, PAGES_SCHEMA, []), utc_datetime(8)),
        str(tmp_path),
    )
    assert parse_pages(read_archive(spark, str(tmp_path))).isEmpty()
