"""Test parsing and type casting of raw rows. The malformed records are synthetic."""

from tallyloom.models.staging import (
    stage_accounts,
    stage_settlements,
    stage_transactions,
)
from tallyloom.schemas import TRANSACTIONS
from tests.builders import (
    account,
    naive_datetime,
    create_events_df,
    line,
    money,
    build_raw_row,
    create_settlements_df,
    transaction,
)
from tests.support import collect_multiset, collect_by_key, collect_records


def test_amounts_parse_from_strings_or_numbers_and_round_half_away_from_zero(spark):
    expected_amounts = {
        "19.99": "19.99",
        7: "7.00",
        0.125: "0.13",
        "-0.125": "-0.13",
        "1,5": None,
        "": None,
        "1e10": None,
    }
    raw_df = create_events_df(
        spark,
        [
            transaction(repr(raw_amount), amount=raw_amount)
            for raw_amount in expected_amounts
        ],
    )
    staged_by_id = collect_by_key(stage_transactions(raw_df), "transaction_id")
    assert [
        staged_by_id[repr(raw_amount)]["amount"] for raw_amount in expected_amounts
    ] == [money(amount) for amount in expected_amounts.values()]


def test_invalid_field_does_not_affect_other_fields(spark):
    raw_df = create_events_df(
        spark,
        [
            transaction(
                " T1",
                lsn="8589934592",
                account_id="unknown",
                currency=" usd",
                created_at=7,
            )
        ],
    )
    [row] = collect_records(stage_transactions(raw_df))
    assert (row["transaction_id"], row["cdc_lsn"], row["currency"]) == (
        " T1",
        2**33,
        " USD",
    )
    assert (row["account_id"], row["created_at"], row["updated_at"]) == (
        None,
        None,
        naive_datetime(8, 12),
    )


def test_delete_flag_accepts_string_boolean_or_missing_values(spark):
    expected_flags = {
        '"true"': True,
        '"TRUE"': True,
        "true": True,
        '"false"': False,
        "null": False,
        '"yes"': False,
        "1": False,
    }
    rows = [
        build_raw_row("accounts", f'{{"account_id":{account_id},"__deleted":{flag}}}')
        for account_id, flag in enumerate(expected_flags)
    ]
    staged_df = stage_accounts(
        create_events_df(spark, [*rows, build_raw_row("accounts", '{"account_id":99}')])
    )
    assert set(collect_multiset(staged_df, "account_id", "is_deleted")) == {
        *enumerate(expected_flags.values()),
        (99, False),
    }


def test_malformed_records_are_retained_with_null_fields(spark):
    malformed_records = [None, "[]", '{"transaction_id":"t1","amount":']
    staged_df = stage_transactions(
        create_events_df(
            spark,
            [build_raw_row("transactions", record) for record in malformed_records],
        )
    )
    assert collect_multiset(staged_df, *TRANSACTIONS.names, "is_deleted") == {
        (*[None] * 8, False): 3
    }


def test_rows_are_routed_by_source_path_not_payload_table_field(spark):
    archived_row = build_raw_row(
        "transactions_archive", '{"transaction_id":"old","__table":"transactions"}'
    )
    raw_df = create_events_df(
        spark,
        [
            transaction("t1", __table="accounts"),
            account(1, __table="transactions"),
            archived_row,
        ],
    )
    assert collect_multiset(stage_transactions(raw_df), "transaction_id") == {
        ("t1",): 1
    }
    assert collect_multiset(stage_accounts(raw_df), "account_id") == {(1,): 1}


def test_settlement_lines_are_normalised_but_never_dropped(spark):
    duplicate_line = line(" T1", currency="usd ")
    staged_df = stage_settlements(
        create_settlements_df(
            spark,
            [
                duplicate_line,
                duplicate_line,
                line(None, currency=None, settled_at=None),
            ],
        )
    )
    expected = {(" T1", "USD ", naive_datetime(9, 2)): 2, (None, None, None): 1}
    assert (
        collect_multiset(staged_df, "transaction_id", "currency", "settled_at")
        == expected
    )
