"""Check that every query with a SQL equivalent returns the same rows and column types as its reference SQL."""

from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tallyloom.catalog import all_queries
from tallyloom.plain_sql import statement, statement_names
from tallyloom.sources.tables import raw_table, read_table
from tests.odd_data import write_tables
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    simulate_executor_loss,
    run_sql,
    settings,
)

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in statement_names()]

# The queries whose plan depends on the size of the input.
SIZE_DEPENDENT_QUERIES = [
    "account_field_changes",
    "account_state_periods",
    "account_statements",
    "back_out_reloaded_settlements",
    "before_image_gaps",
    "delivery_audit",
    "duplicate_causes",
    "field_drift",
    "history_interval_audit",
    "landing_offset_gaps",
    "linked_accounts",
    "merge_transactions_incremental",
    "orphan_causes",
    "repeated_settlement_ids",
    "status_transitions",
    "stream_account_history",
    "transaction_history",
    "transactions_with_account_version",
    "transactions_without_account",
]


def run_queries_concurrently(
    spark, names: Iterable[str], data_dir: str
) -> dict[str, Future]:
    """Run the queries in a thread pool, since small jobs spend most of their time waiting on stages."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in names
        }


def get_selected_query_names(request, test_name: str) -> set[str]:
    return {
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == test_name
    }


@pytest.fixture(scope="module", params=["sample", "odd"])
def results(request, spark, data_root, odd_dir):
    data_dir = odd_dir if request.param == "odd" else str(data_root / "sf0.01")
    return data_dir, run_queries_concurrently(
        spark, get_selected_query_names(request, "test_query_equals_its_sql"), data_dir
    )


@pytest.fixture(scope="module")
def results_as_if_large(request, spark, odd_dir):
    with settings(spark, LARGE_DATA_SETTINGS):
        return run_queries_concurrently(
            spark,
            get_selected_query_names(
                request, "test_plan_for_large_input_equals_the_sql"
            ),
            odd_dir,
        )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_equals_its_sql(results, name):
    data_dir, futures = results
    assert_same_rows(futures[name].result(), run_sql(statement(name), data_dir))


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_plan_for_large_input_equals_the_sql(results_as_if_large, odd_dir, name):
    assert_same_rows(
        results_as_if_large[name].result(), run_sql(statement(name), odd_dir)
    )


def test_change_log_partition_columns_do_not_affect_results(spark, odd_dir, tmp_path):
    raw_table(spark, str(tmp_path), "cdc_events").append(
        read_table(spark, odd_dir, "cdc_events")
    )
    names = [
        "compact_change_log",
        "delivery_audit",
        "field_drift",
        "landing_offset_gaps",
        "merge_new_columns",
    ]
    for name, future in run_queries_concurrently(spark, names, str(tmp_path)).items():
        assert_same_rows(future.result(), run_sql(statement(name), odd_dir))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name", ["account_statements", "linked_accounts", "transactions_without_account"]
)
def test_query_recovers_from_executor_loss(spark, odd_dir, name):
    result = QUERIES[name](spark, odd_dir)
    result.toArrow()
    simulate_executor_loss(spark)
    assert_same_rows(result, run_sql(statement(name), odd_dir))


def test_all_queries_handle_empty_tables(spark, tmp_path):
    data_dir = str(write_tables(tmp_path, {}))
    for name, future in run_queries_concurrently(spark, QUERIES, data_dir).items():
        if name in QUERIES_WITH_SQL:
            assert_same_rows(future.result(), run_sql(statement(name), data_dir))
        else:
            assert future.result().num_rows == 0
