"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from tallyloom.models.books import ModelBuilder
from tallyloom.models.staging import stage_transactions
from tallyloom.operators.merge import get_incremental_changes, merge_changes
from tallyloom.period import RUN_DATE
from tallyloom.reports.queries import top_accounts_at_risk
from tallyloom.sources.stored import StoredTable
from tallyloom.sources.tables import raw_table
from tests.builders import frame, utc_datetime
from tests.support import assert_same_rows, get_physical_plan, settings


@pytest.fixture
def books(spark, odd_dir, as_if_large):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield ModelBuilder(spark, odd_dir)


def find_child_operator(plan: str, parent_operator: str) -> str:
    lines = plan.splitlines()
    return next(
        child for parent, child in zip(lines, lines[1:]) if parent_operator in parent
    )


def test_filtered_staging_has_no_shuffle_and_parses_json_once(books):
    plan = get_physical_plan(
        books.transaction_changes().filter("cdc_lsn > 0 AND status = 'failed'")
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("from_json") == 1
    assert "StringContains(file_name,payments.public.transactions/)" in plan


def test_current_state_deduplicates_each_partition_before_single_shuffle(books):
    plan = get_physical_plan(books.transactions())
    assert plan.count("Exchange") == 1
    assert find_child_operator(plan, "Exchange").endswith("row_number(), 1, Partial")


def test_reconciliation_shuffles_each_side_once_and_prunes_columns(books):
    plan = get_physical_plan(books.reconciliation(RUN_DATE))
    assert plan.count("Exchange") == 2
    assert "row_number(), 1, Partial" in plan and "partial_count" in plan
    assert (
        "ReadSchema: struct<transaction_id:string,amount:decimal(12,2),currency:string,batch_date:date>"
        in plan
    )


def test_merge_scans_and_shuffles_each_side_once(spark, books, tmp_path):
    stored_df, incoming_df = (
        StoredTable(spark, str(tmp_path)).replace(books.transactions())
        for _ in range(2)
    )
    plan = get_physical_plan(merge_changes(stored_df, incoming_df, ["transaction_id"]))
    assert plan.count("FileScan") == plan.count("Exchange") == 2


def test_lookback_filter_is_pushed_down_to_scan(spark, books):
    recent_df = get_incremental_changes(
        books.transaction_changes(),
        frame(spark, "_loaded_at timestamp", [(utc_datetime(8),)]),
    )
    assert "GreaterThan(loaded_at," in get_physical_plan(recent_df)


def test_staging_and_lookback_prune_raw_table_partitions(spark, books, tmp_path):
    raw_table(spark, str(tmp_path), "cdc_events").append(books.raw_events())
    watermark_df = frame(spark, "_loaded_at timestamp", [(utc_datetime(28),)])
    partitioned_df, unpartitioned_df = (
        stage_transactions(get_incremental_changes(builder.raw_events(), watermark_df))
        for builder in (ModelBuilder(spark, str(tmp_path)), books)
    )
    partition_filters = re.search(
        r"PartitionFilters: \[(.*?)\], PushedFilters", get_physical_plan(partitioned_df)
    )[1]
    assert "topic" in partition_filters and "load_date" in partition_filters
    assert_same_rows(partitioned_df, unpartitioned_df)


def test_top_accounts_applies_partial_limit_before_currency_shuffle(spark, books):
    plan = get_physical_plan(top_accounts_at_risk(spark, books.data_dir))
    assert find_child_operator(plan, "Exchange hashpartitioning(currency").endswith(
        "row_number(), 20, Partial"
    )
