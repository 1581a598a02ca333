"""Tests for CDC current state, SCD Type 2 history and incremental merges."""

import random
from datetime import timedelta

import pytest

from tallyloom.models.accounts import account_history, current_accounts
from tallyloom.models.ledger import current_transactions
from tallyloom.models.staging import stage_accounts, stage_transactions
from tallyloom.operators.changes import dedupe_changes
from tallyloom.operators.merge import get_incremental_changes, merge_changes
from tallyloom.plans.account_polls import history_table, poll_accounts
from tallyloom.plans.ledger_merge import ledger_table, merge_transactions
from tests.builders import (
    account,
    naive_datetime,
    day,
    create_events_df,
    frame,
    utc_datetime,
    transaction,
)
from tests.support import assert_same_rows, collect_multiset, collect_as_map

DELETED_ACCOUNT_CHANGES = [
    account(1, 10, committed=utc_datetime(1)),
    account(1, 20, committed=utc_datetime(2), tier="plus"),
    account(1, 20, committed=utc_datetime(2), tier="business", file="b"),
    account(1, 30, committed=utc_datetime(3), deleted=True),
]
INTERVAL_COLUMNS = ("cdc_lsn", "tier", "valid_from", "valid_to", "is_current")
CLOSED_VERSIONS = {
    (10, "standard", naive_datetime(1), naive_datetime(2), False),
    (20, "business", naive_datetime(2), naive_datetime(3), False),
}


def test_deleted_account_has_closed_versions_and_no_current_row(spark):
    changes_df = stage_accounts(create_events_df(spark, DELETED_ACCOUNT_CHANGES))
    assert current_accounts(changes_df).isEmpty()
    assert (
        set(collect_multiset(account_history(changes_df), *INTERVAL_COLUMNS))
        == CLOSED_VERSIONS
    )


def test_recreated_account_has_gap_in_history(spark):
    changes_df = stage_accounts(
        create_events_df(
            spark, [account(1, 40, committed=utc_datetime(5)), *DELETED_ACCOUNT_CHANGES]
        )
    )
    assert collect_multiset(current_accounts(changes_df), "cdc_lsn") == {(40,): 1}
    assert set(collect_multiset(account_history(changes_df), *INTERVAL_COLUMNS)) == {
        *CLOSED_VERSIONS,
        (40, "standard", naive_datetime(5), None, True),
    }


def test_latest_record_is_selected_by_lsn_not_timestamp(spark):
    rows = [
        transaction(
            "t1", 2, amount=None, updated_at=utc_datetime(1), loaded=utc_datetime(1)
        ),
        transaction(
            "t1",
            1,
            amount="1.00",
            updated_at=utc_datetime(9),
            loaded=utc_datetime(9),
            file="z",
        ),
        transaction("t1", None),
        transaction(None, 3),
    ]
    current_df = current_transactions(stage_transactions(create_events_df(spark, rows)))
    assert collect_multiset(current_df, "transaction_id", "cdc_lsn", "amount") == {
        ("t1", 2, None): 1
    }


def test_dedupe_keeps_last_delivery_by_file_then_row_number(spark):
    rows = [
        account(1, tier="b1", file="b"),
        account(1, tier="b2", file="b"),
        account(1, tier="a3", file="a"),
    ]
    deduped_df = dedupe_changes(
        stage_accounts(create_events_df(spark, rows * 2)), ["account_id"]
    )
    assert collect_multiset(deduped_df, "tier", "deliveries") == {("b2", 6): 1}


def test_merge_updates_row_only_for_strictly_greater_lsn(spark):
    schema = "key string, cdc_lsn long, value string"
    target_df = frame(spark, schema, [(key, 30, "stored") for key in "abcd"])
    incoming_df = frame(
        spark,
        schema,
        [("a", 20, "new"), ("b", 30, "new"), ("c", 40, "new"), ("e", 1, "new")],
    )
    merged = collect_as_map(
        merge_changes(target_df, incoming_df, ["key"]), "key", "value"
    )
    assert merged == {
        "a": "stored",
        "b": "stored",
        "c": "new",
        "d": "stored",
        "e": "new",
    }


def test_merge_ignores_stale_update_for_null_key(spark):
    target_df, incoming_df = (
        frame(spark, "key string, cdc_lsn long", [(None, lsn)]) for lsn in (2, 1)
    )
    assert collect_multiset(merge_changes(target_df, incoming_df, ["key"])) == {
        (None, 2): 1
    }


def test_merge_allows_only_additive_schema_evolution(spark):
    target_df = frame(spark, "key int, cdc_lsn long, old string", [(1, 1, "kept")])
    incoming_df = frame(spark, "key int, new string, cdc_lsn long", [(2, "added", 1)])
    assert set(collect_multiset(merge_changes(target_df, incoming_df, ["key"]))) == {
        (1, 1, "kept", None),
        (2, 1, None, "added"),
    }
    with pytest.raises(ValueError, match="type of old"):
        merge_changes(
            target_df, frame(spark, "key int, cdc_lsn long, old int", []), ["key"]
        )


@pytest.mark.parametrize("seed", [1, 2])
def test_incremental_ledger_merge_with_replays_matches_full_rebuild(
    spark, tmp_path, seed
):
    rng = random.Random(seed)

    def make_random_change(lsn: int) -> dict:
        created_at = utc_datetime(8) - timedelta(days=rng.choice([0, 30, 60]))
        return transaction(
            f"t{rng.randrange(15)}",
            lsn,
            amount=lsn,
            deleted=rng.random() < 0.2,
            created_at=created_at,
        )

    rows = rng.sample([make_random_change(lsn) for lsn in range(60)], 60)
    for batch in ([], rows[:25], rows[25:28], rows[28:30], rows[15:], rows[:25]):
        merge_transactions(
            ledger_table(spark, str(tmp_path)),
            stage_transactions(create_events_df(spark, batch)),
        )
    rebuilt_df = current_transactions(stage_transactions(create_events_df(spark, rows)))
    assert_same_rows(ledger_table(spark, str(tmp_path)).read(), rebuilt_df)


def test_lookback_bound_is_exclusive_and_empty_target_reads_all_changes(spark):
    just_after_cutoff = utc_datetime(8, 11) + timedelta(microseconds=1)
    changes_df = frame(
        spark, "loaded_at timestamp", [(utc_datetime(8, 11),), (just_after_cutoff,)]
    )
    target_df = frame(
        spark, "_loaded_at timestamp", [(utc_datetime(8, 12),), (utc_datetime(2),)]
    )
    assert collect_multiset(get_incremental_changes(changes_df, target_df)) == {
        (just_after_cutoff,): 1
    }
    assert get_incremental_changes(changes_df, target_df.limit(0)).count() == 2


def test_polling_opens_version_on_newer_update_and_closes_missing_accounts(
    spark, tmp_path
):
    snapshots_by_day = {
        11: [
            (1, "first", naive_datetime(1)),
            (2, "first", naive_datetime(1)),
            (3, "undated", None),
        ],
        12: [(1, "second", naive_datetime(5)), (2, "same time", naive_datetime(1))],
        13: [(2, "undated", None)],
        14: [
            (1, "back", naive_datetime(2)),
            (2, "earlier", naive_datetime(1) - timedelta(days=1)),
        ],
    }
    history = history_table(spark, str(tmp_path))
    for run_day, rows in snapshots_by_day.items():
        current_df = frame(
            spark, "account_id int, value string, updated_at timestamp_ntz", rows
        )
        poll_accounts(history, current_df, day(run_day))
    assert set(
        collect_multiset(
            history.read(), "account_id", "value", "run_date", "valid_from", "valid_to"
        )
    ) == {
        (1, "first", day(11), naive_datetime(1), naive_datetime(5)),
        (1, "second", day(12), naive_datetime(5), naive_datetime(13, 6)),
        (1, "back", day(14), naive_datetime(2), None),
        (2, "first", day(11), naive_datetime(1), None),
    }
