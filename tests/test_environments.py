"""Tests that environments published together share computation and match independently published ones."""

from unittest.mock import patch

import pytest

from tallyloom.plans import queries
from tallyloom.plans.environments import (
    environment,
    publish_environment,
    publish_together,
    raw_folder,
)
from tallyloom.plans.warehouse import Warehouse
from tallyloom.sources.tables import raw_table
from tests.builders import (
    account,
    day,
    create_events_df,
    utc_datetime,
    line,
    build_raw_row,
    create_settlements_df,
    transaction,
)
from tests.odd_data import write_tables
from tests.support import assert_same_rows, collect_multiset

# Synthetic edge cases: null keys and strings, a corrupt record, and a duplicate of every row.
EDGE_CASE_CHANGES = [
    account(1),
    account(None),
    transaction("recent"),
    transaction("no amount", amount=None, currency=None),
    transaction("undated", created_at=None),
    transaction("overdue", created_at=utc_datetime(2), account_id=7),
    transaction("failed", status="failed"),
    transaction("settled", currency=None),
    transaction("deleted", deleted=True),
    transaction(None),
    build_raw_row("transactions", None),
    build_raw_row("transactions", '{"transaction_id": "cut'),
] * 2
EDGE_CASE_LINES = [
    line("settled"),
    line("deleted"),
    line(None, "9999999999.99"),
    line("stray", None, batch_date=None),
] * 2


def load(spark, location: str, changes: list[dict], lines: list[dict]) -> None:
    raw_table(spark, raw_folder(location), "cdc_events").append(
        create_events_df(spark, changes)
    )
    raw_table(spark, raw_folder(location), "settlements").append(
        create_settlements_df(spark, lines)
    )


def read_all_tables(warehouse: Warehouse) -> dict:
    auxiliary_tables = ("set_aside", "check_results", "releases", "settings")
    return warehouse.stored_models() | {
        name: getattr(warehouse, name).read() for name in auxiliary_tables
    }


def test_two_new_environments_share_one_build(spark, tmp_path):
    data_dir = str(write_tables(tmp_path / "data", {"cdc_events": [transaction("t1")]}))
    with patch.object(
        Warehouse, "build", autospec=True, side_effect=Warehouse.build
    ) as build_spy:
        published_df = queries.publish_environments(
            spark, data_dir, day(9), f"{tmp_path}/lake"
        )
    assert build_spy.call_count == 1
    reconciled_df = published_df.filter("model = 'reconcile_ledger'")
    assert collect_multiset(reconciled_df, "environment", "awaiting", "missing") == {
        ("prod", 0, 1): 1,
        ("dev", 1, 0): 1,
    }


@pytest.mark.parametrize(
    ("changes", "lines"),
    [(EDGE_CASE_CHANGES, EDGE_CASE_LINES), ([], [])],
    ids=["odd", "empty"],
)
def test_shared_build_matches_standalone_build_and_isolates_files(
    spark, tmp_path, changes, lines
):
    location = str(tmp_path)
    load(spark, location, changes, lines)
    publish_together(spark, location, day(9), {"prod": 1, "dev": 2})
    shared = environment(spark, location, "dev")
    standalone = publish_environment(spark, location, "alone", day(9), 2)

    expected = read_all_tables(standalone)
    for name, df in read_all_tables(shared).items():
        assert_same_rows(df, expected[name])
        assert all(f"{shared.root}/" in file for file in df.inputFiles())
    assert shared.polled_accounts.labels() == standalone.polled_accounts.labels()
    assert (
        shared.transactions.layout().settings
        == standalone.transactions.layout().settings
    )
    assert_same_rows(shared.transactions.scan(), standalone.transactions.scan())


def test_existing_environment_extends_its_history_without_leaking_to_others(
    spark, tmp_path
):
    location = str(tmp_path)
    lags = {"prod": 1, "dev": 2, "trial": 3}
    load(spark, location, [account(1)], [])
    publish_environment(spark, location, "prod", day(8))
    load(
        spark,
        location,
        [account(1, 2, tier="plus", updated_at=utc_datetime(8, 12))],
        [],
    )
    publish_together(spark, location, day(9), lags)
    version_counts = {
        name: environment(spark, location, name).polled_accounts.read().count()
        for name in lags
    }
    assert version_counts == {"prod": 2, "dev": 1, "trial": 1}
