"""Tests for file ingestion into the raw tables. The corrupt files are synthetic."""

import os
from pathlib import Path

import pytest

from tallyloom import session
from tallyloom.plain_sql import prepend_dependency_ctes
from tallyloom.schemas import SETTLEMENT_LINE
from tallyloom.sources.inbox import restore_files
from tallyloom.sources.tables import read_table
from tallyloom.streaming import queries
from tallyloom.streaming.ingest import CHANGE_FILES, SETTLEMENT_FILES, FileKind, Loader
from tallyloom.streaming.job import for_each_batch
from tests.builders import day, frame, utc_datetime, money
from tests.support import (
    assert_same_rows,
    collect_multiset,
    delete_last_commit,
    run_sql,
    settings,
)

VALID_LINE = "s1,t1,1.00,USD,0.33,2026-03-09T02:00:00Z,2026-03-08"


def load(
    spark,
    kind: FileKind,
    base_dir: Path,
    files: dict[str, str],
    modified: int | None = None,
) -> Loader:
    for name, body in files.items():
        file = base_dir / "in box" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(body.encode())
        if modified:
            os.utime(file, (modified, modified))
    loader = Loader(spark, kind, f"{base_dir}/data")
    loader.watching(f"{base_dir}/in box", f"{base_dir}/checkpoint").catch_up()
    return loader


def test_cdc_files_load_exactly_once_with_lineage_and_malformed_files_are_rejected(
    spark, tmp_path
):
    valid_file_name = "topic/dt=2026-03-08/hr=02/topic+0+1 %41.json"
    files = {
        valid_file_name: '{"a":1}\r\n  \n\n{"a":1}\n7',
        "cut.json": '{}\n\n{"a":\nx\n',
        "empty.json": "",
    }
    load(spark, CHANGE_FILES, tmp_path, files)
    delete_last_commit(tmp_path / "checkpoint")
    loader = load(
        spark,
        CHANGE_FILES,
        tmp_path,
        {"old.json": '{"new":{"field":[]}}\n'},
        modified=1_000_000_000,
    )

    raw_df = read_table(spark, f"{tmp_path}/data", "cdc_events")
    assert sorted(
        collect_multiset(
            raw_df.filter("loaded_at IS NOT NULL"),
            "file_name",
            "file_row_number",
            "record",
        ).elements()
    ) == [
        ("in box/old.json", 1, '{"new":{"field":[]}}'),
        (f"in box/{valid_file_name}", 1, '{"a":1}'),
        (f"in box/{valid_file_name}", 2, '{"a":1}'),
        (f"in box/{valid_file_name}", 3, "7"),
    ]
    assert collect_multiset(loader.rejected.read()) == {
        ("cdc", "in box/cut.json", 3, 2, 3, "invalid_json"): 1
    }


def test_settlement_lines_are_parsed_by_position_and_load_exactly_once(spark, tmp_path):
    body = f'{VALID_LINE}\r\n"a, ""b"""," T1 ",1.005,usd,"",2026-03-08T21:00:00-05:00,2026-03-08\r\n\r\n,,,,,,'
    load(spark, SETTLEMENT_FILES, tmp_path, {"a.csv": body, "header only.csv": "x\n"})
    delete_last_commit(tmp_path / "checkpoint")
    loader = load(spark, SETTLEMENT_FILES, tmp_path, {})
    assert collect_multiset(loader.rows.read(), *SETTLEMENT_LINE.names) == {
        ('a, "b"', " T1 ", money("1.01"), "usd", None, utc_datetime(9, 2), day(8)): 1,
        (None,) * 7: 1,
    }
    assert loader.rejected.read().isEmpty()


def test_malformed_settlement_line_rejects_entire_file(spark, tmp_path, caplog):
    malformed_cases = {
        "six": ("s,t,1,USD,1,", "field_count"),
        "eight": (f"{VALID_LINE},", "field_count"),
        "spaces": (" ", "field_count"),
        "amount": (',,"1,5",,,,', "bad_value"),
        "time": (",,,,,yesterday,", "bad_value"),
        "date": (",,,,,,2026-02-30", "bad_value"),
    }
    files = {
        name: f"header\n{VALID_LINE}\n\n{line}\n"
        for name, (line, _) in malformed_cases.items()
    }
    loader = load(
        spark, SETTLEMENT_FILES, tmp_path, {**files, "sound": f"\n{VALID_LINE}"}
    )
    assert collect_multiset(loader.rows.read(), "file_name") == {("in box/sound",): 1}
    expected_rejections = {
        ("settlement", f"in box/{name}", 2, 1, 4, reason): 1
        for name, (_, reason) in malformed_cases.items()
    }
    assert collect_multiset(loader.rejected.read()) == expected_rejections
    assert "Rejected 6 settlement files" in caplog.text


@pytest.mark.usefixtures("either_size")
def test_settlement_file_split_across_tasks_preserves_line_numbers(spark, tmp_path):
    lines = [f"s{i},{VALID_LINE.partition(',')[2]}" for i in range(1, 1_001)]
    files = {
        "sound.csv": "\r\n".join(lines),
        "damaged.csv": "\n".join([*lines[:876], "oops", *lines[876:]]),
    }
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "9000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        loader = load(spark, SETTLEMENT_FILES, tmp_path, files)
    assert collect_multiset(loader.rows.read(), "settlement_id") == {
        (f"s{i}",): 1 for i in range(2, 1_001)
    }
    assert collect_multiset(loader.rejected.read(), "line_count", "first_bad_line") == {
        (1_000, 877): 1
    }


def test_restore_files_limits_directory_count_and_preserves_special_names(
    spark, tmp_path
):
    special_names = [
        "_a",
        ".b",
        "c.json.gz",
        "d._COPYING_",
        "e f+%41:*[1]{2}",
        "g/name=h.txt",
        "../i",
        "é" * 300,
    ]
    names = [*special_names, *(f"cdc/topic/{i}.json" for i in range(200))]
    for batch_names in (names[:-1], names):
        restore_files(
            frame(
                spark,
                "file_name string, body string",
                [(name, name) for name in batch_names],
            ),
            str(tmp_path),
        )
    assert collect_multiset(CHANGE_FILES.scan(spark, str(tmp_path))) == {
        (name, f"{name}\n"): 1 for name in names
    }
    files = [path for path in tmp_path.rglob("*") if path.is_file()]
    # Expect 32 directories for the first delivery, plus one for the long file name and one for the second delivery.
    assert (
        len(files) == len(names) and len({file.parent for file in files}) == 32 + 1 + 1
    )


def test_restore_files_skips_existing_file_name_partitions(spark, tmp_path):
    files_df = frame(
        spark,
        "file_name string, body string",
        [("cdc/a.json", "1"), ("cdc/b.json", "2")],
    )
    files_df.filter("body = '1'").write.partitionBy("file_name").text(
        f"{tmp_path}/delivery=1"
    )
    restore_files(files_df, str(tmp_path))
    assert collect_multiset(CHANGE_FILES.scan(spark, str(tmp_path))) == {
        ("cdc/a.json", "1\n"): 1,
        ("cdc/b.json", "2\n"): 1,
    }


def test_micro_batch_task_count_is_bounded_with_many_small_files(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "inbox").mkdir()
    for i in range(500):
        (tmp_path / f"inbox/{i}.json").write_text("{}")
    sc = spark.sparkContext
    task_counts = []
    file_counts = []

    def count_tasks(batch_df, _batch_label):
        file_counts.append(batch_df.count())
        tracker = sc.statusTracker()
        jobs = map(
            tracker.getJobInfo,
            tracker.getJobIdsForGroup(sc.getLocalProperty("spark.jobGroup.id")),
        )
        task_counts.extend(
            stage.numTasks
            for job in jobs
            for stage in map(tracker.getStageInfo, job.stageIds)
            if stage
        )

    monkeypatch.setattr(session, "is_local", lambda _: False)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16m"}):
        stream_df = CHANGE_FILES.scan(spark, f"{tmp_path}/inbox", streaming=True)
        for_each_batch(stream_df, count_tasks, f"{tmp_path}/checkpoint").catch_up()
    assert file_counts == [500] and max(task_counts) <= max(
        64, 2 * sc.defaultParallelism
    )


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root, odd_dir) -> str:
    return odd_dir if request.param == "odd" else str(data_root / "sf0.01")


def test_cdc_file_ingestion_matches_reference_sql(spark, data_dir):
    reference_sql = prepend_dependency_ctes("""-- uses: rejected_files
        SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS file_row_number, record,
               record ->> '__op' AS cdc_op, try_cast(record ->> '__lsn' AS BIGINT) AS cdc_lsn
        FROM change_file_lines ANTI JOIN rejected_files USING (file_name)""")
    assert_same_rows(
        queries.ingest_cdc_files(spark, data_dir).drop("loaded_at"),
        run_sql(reference_sql, data_dir),
    )


def test_settlement_file_ingestion_matches_reference_sql(spark, data_dir):
    reference_sql = prepend_dependency_ctes(
        """-- uses: rejected_files
        SELECT * EXCLUDE (line_no, reason) FROM settlement_file_lines ANTI JOIN rejected_files USING (file_name)"""
    )
    assert_same_rows(
        queries.ingest_settlement_files(spark, data_dir).drop("loaded_at"),
        run_sql(reference_sql, data_dir),
    )
