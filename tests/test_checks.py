from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tallyloom.operators.checks import (
    RowCheck,
    accepted_values,
    not_null,
    one_current,
    relationships,
    run_checks,
    unique,
)
from tallyloom.quality.gates import FRESHNESS, batch_arrival, freshness_at
from tallyloom.sources.stored import StoredTable
from tests.builders import day, frame, utc_datetime, line, create_settlements_df
from tests.support import collect_multiset, collect_as_map, get_physical_plan

SCHEMA = "id string, parent int, is_current boolean"
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def suite(spark):
    parents_df = frame(spark, "parent int", [(1,), (1,), (2,), (None,)])
    values_check = accepted_values("id", ["a", "b"])
    return [
        not_null("id"),
        values_check,
        unique("id"),
        one_current("parent"),
        relationships("parent", parents_df),
    ]


@pytest.mark.parametrize(
    "rows", [[], [("a", 1, True), ("b", 1, False)]], ids=["empty", "sound"]
)
def test_valid_data_passes_all_checks(spark, suite, rows):
    assert collect_multiset(
        run_checks("model", frame(spark, SCHEMA, rows), suite), "failures", "passed"
    ) == {(0, True): 5}


def test_each_check_counts_and_returns_its_violations(spark, suite):
    rows = (
        [("a", 1, True)] * 3
        + [(None, None, False)] * 2
        + [("A", 9, False), ("", 9, True), ("b ", 2, True)]
    )
    invalid_df = frame(spark, SCHEMA, rows)
    expected = {
        "not_null": 2,
        "accepted_values": 3,
        "unique": 1,
        "one_current": 1,
        "relationship": 2,
    }
    assert (
        collect_as_map(run_checks("model", invalid_df, suite), "check_name", "failures")
        == expected
    )
    assert {
        check.name: check.offenders(invalid_df).count() for check in suite
    } == expected


def test_unique_column_checks_share_scan_and_others_use_predicate_pushdown(
    spark, tmp_path
):
    rows = [("a", 1, True)] * 3 + [(None, None, False)] * 2 + [("b", None, None)]
    stored_df = StoredTable(spark, str(tmp_path)).replace(frame(spark, SCHEMA, rows))
    key_checks = [unique("id"), not_null("id"), accepted_values("id", ["b"])]
    assert (
        get_physical_plan(run_checks("model", stored_df, key_checks)).count("FileScan")
        == 1
    )
    results_df = run_checks(
        "model", stored_df, [*key_checks, not_null("parent", "required")]
    )
    assert "PushedFilters: [IsNull(parent)]" in get_physical_plan(results_df)
    expected = {"unique": 1, "not_null": 2, "accepted_values": 3, "required": 3}
    assert collect_as_map(results_df, "check_name", "failures") == expected


def test_row_check_on_unique_column_can_reference_other_columns(spark):
    orphan_check = RowCheck(
        "orphaned", "id", F.expr("id IS NOT NULL AND parent IS NULL")
    )
    df = frame(spark, SCHEMA, [("a", 1, True), ("a", None, True), (None, None, True)])
    results_df = run_checks(
        "model", df, [unique("id"), unique("is_current"), orphan_check]
    )
    assert collect_multiset(results_df, "check_name", "failures") == {
        ("unique", 1): 2,
        ("orphaned", 1): 1,
    }


@pytest.mark.parametrize(
    ("age", "grade"),
    [
        (timedelta(minutes=30), "pass"),
        (timedelta(minutes=30) + ONE_MICROSECOND, "warn"),
        (timedelta(hours=2), "warn"),
        (timedelta(hours=2) + ONE_MICROSECOND, "error"),
        (-ONE_MICROSECOND, "error"),
    ],
)
def test_freshness_alerts_only_above_thresholds_and_ignores_future_loads(
    spark, age, grade
):
    loads_df = frame(spark, "loaded_at timestamp", [(utc_datetime(8, 6) - age,)])
    assert (
        freshness_at(loads_df, utc_datetime(8, 6), FRESHNESS["cdc_events"])
        .first()
        .grade
        == grade
    )


def test_batch_is_on_time_if_any_line_meets_deadline(spark):
    lines = [
        line("t1", batch_date=day(8), loaded_at=utc_datetime(9, 7)),
        line("t2", batch_date=day(8), loaded_at=utc_datetime(9, 7) + ONE_MICROSECOND),
        line("t3", batch_date=day(2), loaded_at=utc_datetime(3, 7) + ONE_MICROSECOND),
        line("t4", batch_date=None),
    ]
    arrivals_df = batch_arrival(create_settlements_df(spark, lines), day(8), day(9))
    assert set(
        collect_multiset(arrivals_df, "batch_date", "late_lines", "arrival")
    ) == {
        (day(2), 1, "late"),
        (day(8), 1, "on_time"),
        (day(9), 0, "absent"),
    }
