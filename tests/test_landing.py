"""Tests for landing broker messages and source extracts as files. The malformed messages are synthetic."""

import json
import time
from pathlib import Path

from tallyloom.plans.load_audit import LoadAudit
from tallyloom.plans.snapshot import land_snapshot
from tallyloom.quality.feed import field_drift, landing_offset_gaps
from tallyloom.sources.broker import from_kafka_rows, select_topics, unwrap_changes
from tallyloom.sources.landing import read_landing
from tallyloom.sources.replay import stream_table
from tallyloom.sources.tables import TABLES, read_table
from tallyloom.streaming.ingest import CHANGE_FILES, Loader
from tallyloom.streaming.landing import land_changes
from tests.builders import frame, utc_datetime, message
from tests.odd_data import write_rows, write_tables
from tests.support import collect_multiset, delete_last_commit

SOURCE_METADATA = {"table": "transactions", "lsn": 2**40, "ts_ms": 5}
ADDED_METADATA_FIELDS = {"__table": "transactions", "__lsn": 2**40, "__source_ts_ms": 5}


def insert(offset: int) -> dict:
    return message(
        offset,
        {
            "op": "c",
            "after": {"transaction_id": f"t{offset}"},
            "source": SOURCE_METADATA,
        },
    )


def unwrap_messages(spark, data_dir: Path, messages: list[dict]) -> list[dict]:
    messages_df = read_table(
        spark,
        str(write_tables(data_dir, {"change_messages": messages})),
        "change_messages",
    )
    return [
        json.loads(row.record)
        for row in unwrap_changes(select_topics(messages_df)).collect()
    ]


def start_landing_job(spark, base_dir: Path):
    messages_df = stream_table(spark, f"{base_dir}/broker", "change_messages")
    return land_changes(messages_df, f"{base_dir}/cdc", f"{base_dir}/checkpoint")


def count_lines_per_file(root: Path) -> list[int]:
    return sorted(
        len(file.read_text().splitlines())
        for file in root.rglob("[!._]*")
        if file.is_file()
    )


def test_unwrap_preserves_all_fields_and_types(spark, tmp_path):
    after_image = {
        "id": "7",
        "n": 7,
        "note": None,
        "ok": True,
        "nested": {"list": [1, None]},
        "text": 'é"\n',
        "x": 0.25,
    }
    records = unwrap_messages(
        spark,
        tmp_path,
        [
            message(
                1,
                {
                    "op": "u",
                    "before": {"id": 0},
                    "after": after_image,
                    "source": SOURCE_METADATA,
                },
            )
        ],
    )
    assert records == [
        {**after_image, **ADDED_METADATA_FIELDS, "__op": "u", "__deleted": "false"}
    ]


def test_delete_uses_before_image_and_missing_metadata_is_null(spark, tmp_path):
    records = unwrap_messages(
        spark,
        tmp_path,
        [message(1, {"op": "d", "before": {"id": 1, "__op": "stale"}, "after": None})],
    )
    assert records == [
        {
            "id": 1,
            **dict.fromkeys(ADDED_METADATA_FIELDS),
            "__op": "d",
            "__deleted": "true",
        }
    ]


def test_unwrap_accepts_empty_image_and_duplicate_field_names(spark, tmp_path):
    records = unwrap_messages(
        spark,
        tmp_path,
        [message(1, '{"after":{}}'), message(2, '{"after":{"id":1,"id":2}}')],
    )
    assert [(record.get("id"), len(record)) for record in records] == [
        (None, 5),
        (2, 6),
    ]


def test_tombstones_malformed_messages_and_unrelated_topics_are_dropped(
    spark, tmp_path
):
    values = [
        None,
        '{"op":"c","after":{"id":1}',
        {"op": "t"},
        {"op": "d", "after": {}},
        {"after": '{"id":1}'},
    ]
    topics = ["payments_public_transactions", "trial.payments.public.transactions"]
    messages = [message(offset, value) for offset, value in enumerate(values)] + [
        {**insert(9), "topic": t} for t in topics
    ]
    assert unwrap_messages(spark, tmp_path, messages) == []


def test_kafka_rows_are_converted_to_change_messages(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    messages_df = from_kafka_rows(
        frame(spark, schema, [(None, "{é}".encode(), "topic", 1, 2, utc_datetime(8))])
    )
    assert messages_df.schema == TABLES["change_messages"]
    assert collect_multiset(messages_df) == {
        ("topic", 1, 2, None, "{é}", utc_datetime(8)): 1
    }


def test_landing_caps_records_per_file_partitions_by_utc_hour_and_survives_restart(
    spark, tmp_path
):
    write_rows(
        tmp_path / "broker/1.parquet",
        "change_messages",
        [insert(offset) for offset in range(2_300)],
    )
    start_landing_job(spark, tmp_path).catch_up()
    assert count_lines_per_file(
        tmp_path / "cdc/payments.public.transactions/dt=2026-03-08/hr=02"
    ) == [300, 1_000, 1_000]

    delete_last_commit(tmp_path / "checkpoint")
    write_rows(tmp_path / "broker/2.parquet", "change_messages", [insert(2_300)])
    start_landing_job(spark, tmp_path).catch_up()
    assert (
        list(collect_multiset(read_landing(spark, f"{tmp_path}/cdc")).values())
        == [1] * 2_301
    )


def test_running_stream_lands_messages_on_arrival(spark, tmp_path):
    (tmp_path / "broker").mkdir()
    query = start_landing_job(spark, tmp_path).keep_running(interval="200 milliseconds")
    try:
        write_rows(tmp_path / "staged.parquet", "change_messages", [insert(1)])
        (tmp_path / "broker/1.parquet").hardlink_to(tmp_path / "staged.parquet")
        deadline = time.monotonic() + 60
        while (
            not any(progress.numInputRows for progress in query.recentProgress)
            and time.monotonic() < deadline
        ):
            query.processAllAvailable()
    finally:
        query.stop()
    assert read_landing(spark, f"{tmp_path}/cdc").count() == 1


def test_snapshot_is_idempotent_and_serializes_amounts_as_strings(
    spark, odd_dir, tmp_path
):
    extract_df = read_table(spark, odd_dir, "source_transactions")
    incomplete_path = Path(
        land_snapshot(
            {"transactions": extract_df.limit(7)}, 5, utc_datetime(8, 2), str(tmp_path)
        )
    )
    (incomplete_path / "_SUCCESS").unlink()
    snapshot_path, rerun_path = (
        land_snapshot(
            {"transactions": extract_df}, 5, utc_datetime(8, 2), str(tmp_path)
        )
        for _ in range(2)
    )
    assert snapshot_path == rerun_path and len(list(tmp_path.iterdir())) == 2
    assert read_landing(spark, snapshot_path).count() == extract_df.count()
    partition_dir = Path(
        snapshot_path, "topic=payments.public.transactions/dt=2026-03-08/hr=02"
    )
    assert count_lines_per_file(partition_dir) == [extract_df.count() - 1_000, 1_000]
    records = [
        json.loads(text)
        for file in partition_dir.glob("part-*")
        for text in file.read_text().splitlines()
    ]
    assert ("5.00", "2026-03-21T23:59:59.999999Z") in {
        (record["amount"], record["created_at"]) for record in records
    }


def test_audits_read_landed_data_and_detect_and_recover_skipped_file(spark, tmp_path):
    topic = "payments.public.transactions"
    messages = [insert(offset) for offset in (10, 11, 11, 12, 13, 14, 15, 17)] + [
        message(16, None),
        message(18, "{"),
    ]
    write_rows(
        tmp_path / "broker/1.parquet",
        "change_messages",
        [*messages, message(1, None, topic="other")],
    )
    stream_df = stream_table(spark, f"{tmp_path}/broker", "change_messages")
    land_changes(
        stream_df,
        f"{tmp_path}/cdc",
        f"{tmp_path}/checkpoint",
        records_per_file=2,
        each_once=True,
    ).catch_up()
    file_names = [
        f"{topic}/dt=2026-03-08/hr=02/{topic}+0+00000000{start_offset}.json"
        for start_offset in (10, 12, 14, 17)
    ]
    assert (
        sorted(
            str(file.relative_to(tmp_path / "cdc"))
            for file in (tmp_path / "cdc").rglob("*.json")
        )
        == file_names
    )

    loader = Loader(spark, CHANGE_FILES, f"{tmp_path}/data")
    loader.load(
        CHANGE_FILES.scan(spark, f"{tmp_path}/cdc").filter(
            f"file_name != 'cdc/{file_names[1]}'"
        )
    )
    assert set(collect_multiset(field_drift(loader.rows.read()), "topic")) == {(topic,)}
    assert set(collect_multiset(landing_offset_gaps(loader.rows.read()))) == {
        (topic, 0, 12, 13, 2),
        (topic, 0, 16, 16, 1),
    }

    audit = LoadAudit(
        spark.read.parquet(f"{tmp_path}/broker"), f"{tmp_path}/cdc", loader
    )
    assert set(
        collect_multiset(audit.outcomes().filter("outcome = 'lost'"), "log_offset")
    ) == {(12,), (13,)}
    assert [audit.recover(), audit.recover()] == [1, 0]
    assert collect_multiset(audit.missed_files.read()) == {(f"cdc/{file_names[1]}",): 1}
    expected = {
        ("loaded",): 5,
        ("recovered",): 2,
        ("tombstone",): 1,
        ("unreadable",): 1,
        ("foreign_topic",): 1,
    }
    assert collect_multiset(audit.outcomes(), "outcome") == expected


def test_snapshot_topic_names_exclude_partition_prefix(spark, odd_dir, tmp_path):
    extract_df = read_table(spark, odd_dir, "source_accounts")
    loader = Loader(spark, CHANGE_FILES, f"{tmp_path}/data")
    loader.load(
        CHANGE_FILES.scan(
            spark,
            land_snapshot(
                {"accounts": extract_df}, 5, utc_datetime(8), f"{tmp_path}/snapshot"
            ),
        )
    )
    assert set(collect_multiset(field_drift(loader.rows.read()), "topic")) == {
        ("payments.public.accounts",)
    }
