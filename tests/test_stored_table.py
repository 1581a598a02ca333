from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyloom.sources.appended import AppendOnlyTable
from tallyloom.sources.keyed import KeyedTable
from tallyloom.sources.stored import StoredTable
from tests.builders import frame, utc_datetime
from tests.support import collect_multiset, get_physical_plan, settings


@pytest.fixture
def rows(spark):
    return lambda *pairs: frame(spark, "key string, value int", pairs)


@pytest.fixture
def failing(rows):
    return (
        rows(("a", 2), ("b", 2))
        .repartition(2)
        .filter("assert_true(key = 'a' OR rand() > 1) IS NULL")
    )


@pytest.fixture
def keyed(spark, tmp_path):
    """Return a factory that reopens the table to simulate a new process. The section partition is `value DIV 10`."""
    return lambda: KeyedTable(
        spark, str(tmp_path / "a table"), ["key"], section="value DIV 10"
    )


@pytest.fixture
def appended(spark, tmp_path, rows):
    return lambda **options: AppendOnlyTable(
        spark, str(tmp_path / "a table"), rows().schema, **options
    )


def test_upsert_inserts_updates_and_deletes_including_null_keys(keyed, rows):
    keyed().upsert(rows(("a", 1), ("b", 1), ("c", 1), (None, 1)))
    keyed().upsert(
        rows(("b", 22), ("c", 0), ("d", None), (None, 2)), remove_if=F.col("value") == 0
    )
    assert collect_multiset(keyed().read()) == dict.fromkeys(
        [("a", 1), ("b", 22), ("d", None), (None, 2)], 1
    )
    keyed().upsert(rows(("c", 3), (None, 0), ("b", 0)), remove_if=F.col("value") == 0)
    assert sorted(collect_multiset(keyed().read()).elements()) == [
        ("a", 1),
        ("c", 3),
        ("d", None),
    ]


def test_upsert_rewrites_only_affected_partitions_and_retains_superseded_directories(
    keyed, rows
):
    table = keyed()
    table.replace(rows(*[(str(i), i % 40) for i in range(400)]))
    table.upsert(rows(("7", 31)))
    rewritten_dirs = sorted(Path(table.path, table.newest()).glob("section=*/bucket=*"))
    assert [directory.parent.name for directory in rewritten_dirs] == [
        "section=0",
        "section=3",
    ]
    assert table.read().count() == 400 and collect_multiset(
        table.read().filter("key = '7'")
    ) == {("7", 31): 1}
    assert [Path(directory).exists() for directory in table.superseded_folders()] == [
        True,
        True,
    ]


def test_read_is_scan_only_and_lookup_prunes_partitions(spark, keyed, rows):
    keyed().upsert(rows(("a", 1), ("b", 1), ("c", 1)))
    keyed().upsert(rows(("a", 2), ("b", 0)), remove_if=F.col("value") == 0)
    assert not any(
        operator in get_physical_plan(keyed().read())
        for operator in ("Exchange", "Join", "Window")
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        result_df = keyed().lookup(rows(("a", 0), ("b", 0), ("z", 0)))
        assert "PartitionFilters: [bucket#" in get_physical_plan(result_df)
    assert collect_multiset(result_df) == {("a", 2): 1}


@pytest.mark.parametrize(
    ("written_last", "found"),
    [(utc_datetime(9), "c"), (utc_datetime(5), "bc"), (None, "abc")],
)
def test_read_peak_finds_max_in_any_partition_and_skips_older_rows(
    spark, keyed, written_last, found
):
    schema = "key string, value int, loaded timestamp"
    keyed().upsert(
        frame(spark, schema, [("a", 1, utc_datetime(2)), ("b", 11, utc_datetime(8))])
    )
    keyed().upsert(frame(spark, schema, [("c", 21, written_last)]))
    keyed().upsert(frame(spark, schema, []))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        result_df = keyed().read_peak("loaded")
        assert ("GreaterThanOrEqual(loaded," in get_physical_plan(result_df)) == bool(
            written_last
        )
    assert collect_multiset(result_df, "key") == {(key,): 1 for key in found}


def test_bucket_count_is_preserved_after_config_change(spark, keyed, rows):
    with settings(spark, {"spark.tallyloom.buckets": "3"}):
        keyed().upsert(rows(*[(key, 1) for key in "abcdef"]))
    keyed().upsert(rows(("c", 2)))
    assert collect_multiset(keyed().read(), "value") == {(1,): 5, (2,): 1}


def test_failed_write_leaves_table_readable_and_can_be_retried(keyed, rows, failing):
    keyed().replace(rows(("a", 1)))
    snapshot_df = keyed().read()
    with pytest.raises((PySparkException, Py4JJavaError)):
        keyed().merge(
            rows(("a", 2)), lambda _existing_df, _incoming_df: failing, label="second"
        )
    assert collect_multiset(keyed().read()) == {("a", 1): 1}
    for value in (2, 3):
        keyed().upsert(rows(("a", value)), label="second")
    assert collect_multiset(keyed().read()) == {("a", 2): 1}
    assert collect_multiset(snapshot_df) == {("a", 1): 1}


def test_schema_evolution_retains_new_column_in_later_upserts(spark, keyed, rows):
    keyed().upsert(rows(("a", 1)))
    keyed().upsert(
        frame(spark, "key string, value int, note string", [("b", 11, "new")])
    )
    keyed().upsert(rows(("c", 1)))
    assert set(collect_multiset(keyed().read())) == {
        ("a", 1, None),
        ("b", 11, "new"),
        ("c", 1, None),
    }


def test_writes_without_success_marker_are_ignored(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path))
    table.replace(rows(("a", 1)))
    table.replace(rows(("b", 1)), label="cut-short")
    Path(table.path, table.newest(), "_SUCCESS").unlink()
    assert collect_multiset(table.read()) == {("a", 1): 1}
    assert table.labels() == []


def test_append_is_idempotent_per_label(appended, rows):
    for label in ("first", "second", "first"):
        appended().append(rows((label, 1), (label, 1)), label)
    assert collect_multiset(appended().read()) == {("first", 1): 2, ("second", 1): 2}
    assert collect_multiset(appended().appended_after("first")) == {("second", 1): 2}
    with pytest.raises(ValueError, match="label"):
        appended().append(rows(), "../elsewhere")


def test_small_loads_are_compacted_without_losing_or_duplicating_rows(
    spark, appended, rows
):
    table = appended(
        partitions={"parity": F.expr("string(value % 2)")}, loads_per_fold=2
    )
    for value in range(5):
        table.append(rows(("a", value)), f"load{value}")
    assert collect_multiset(table.read()) == {
        ("a", value, str(value % 2)): 1 for value in range(5)
    }
    assert (
        len({Path(file_path).parents[1] for file_path in table.read().inputFiles()})
        == 3
    )
    assert spark.read.parquet(table.path).count() == 5
    assert collect_multiset(table.appended_after("load2"), "value") == {
        (3,): 1,
        (4,): 1,
    }


def test_write_rejects_directory_with_unrelated_data(keyed, appended, rows):
    rows(("a", 1)).write.parquet(keyed().path)
    for write in (keyed().upsert, appended().append):
        with pytest.raises(FileExistsError):
            write(rows(("b", 1)))


def test_unwritten_table_reads_as_empty_only_if_schema_is_known(keyed, appended, rows):
    assert appended().read().columns == ["key", "value"]
    with pytest.raises(FileNotFoundError):
        keyed().read()
    keyed().upsert(rows())
    assert keyed().read().columns == ["key", "value"]
