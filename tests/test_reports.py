"""Tests for reports that cannot be expressed in plain SQL or have cases the sample data does not cover."""

import random
from collections import Counter

import pytest

from tallyloom.models.staging import stage_settlements, stage_transactions
from tallyloom.plain_sql import statement
from tallyloom.reports import queries
from tallyloom.reports.pairing import pair_orphans_with_missing
from tallyloom.reports.refunds import reconcile_refunds
from tallyloom.runtime import create_summary_df
from tallyloom.schemas import RECONCILIATION
from tallyloom.runtime import create_summary_df
from tallyloom.schemas import REFUND_RECORDS
from tests.builders import (
    day,
    create_events_df,
    utc_datetime,
    line,
    money,
    create_settlements_df,
    transaction,
)
from tests.support import collect_multiset, run_sql


def reference_greedy_pairs(reconciled: list[dict]) -> Counter:
    missing_rows = [
        row for row in reconciled if row["break_type"] == "MISSING_SETTLEMENT"
    ]
    orphan_rows = [
        row for row in reconciled if row["break_type"] == "ORPHAN_SETTLEMENT"
    ]
    candidates = [
        (gap_days, missing["transaction_id"], orphan["transaction_id"], *join_key)
        for missing in missing_rows
        for orphan in orphan_rows
        if None not in (join_key := (missing["currency"], missing["ledger_amount"]))
        and join_key == (orphan["currency"], orphan["settled_amount"])
        and 0
        <= (gap_days := (orphan["business_date"] - missing["business_date"]).days)
        <= 3
    ]
    matched_ids, pairs = set(), Counter()
    for gap_days, missing_id, orphan_id, *join_key in sorted(candidates):
        if not matched_ids & {missing_id, orphan_id}:
            matched_ids |= {missing_id, orphan_id}
            pairs[missing_id, orphan_id, *join_key, gap_days] += 1
    return pairs


@pytest.mark.usefixtures("either_size")
def test_rank_based_pairing_matches_greedy_reference(spark):
    choice = random.Random(5).choice

    def generate_break_row(index: int) -> dict:
        amount = money(choice(["5.00"] * 6 + ["1.00", "2.00", "3.00", None]))
        is_missing = choice([True, False])
        return {
            "transaction_id": f"{choice('abé')}{index}",
            "break_type": "MISSING_SETTLEMENT" if is_missing else "ORPHAN_SETTLEMENT",
            "ledger_amount" if is_missing else "settled_amount": amount,
            "amount_at_risk": amount,
            "currency": choice(["USD"] * 6 + ["EUR", None]),
            "business_date": day(
                choice(
                    [1, 1, 1, 1, 2, 3, 5, 9]
                    if is_missing
                    else [1, 2, 3, 4, 4, 5, 6, 12]
                )
            ),
        }

    rows = [generate_break_row(index) for index in range(700)]
    expected = reference_greedy_pairs(rows)
    assert {pair[-1] for pair in expected} == {0, 1, 2, 3}
    assert (
        collect_multiset(
            pair_orphans_with_missing(create_summary_df(spark, rows, RECONCILIATION))
        )
        == expected
    )


def test_pairing_matches_greedy_reference_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = reference_greedy_pairs(
        run_sql(statement("reconcile_ledger"), data_dir).to_pylist()
    )
    assert (
        collect_multiset(queries.pair_orphans_with_missing(spark, data_dir)) == expected
    )


def test_refunds_are_reconciled_against_processor_records(spark):
    cases = {
        "returned": ({}, ["10.00"], "REFUND_MATCHED", "0"),
        "in parts": ({}, ["4.00", "6.00"], "REFUND_MATCHED", "0"),
        "short": ({}, ["9.00"], "REFUND_AMOUNT_MISMATCH", "1"),
        "twice": ({}, ["10.00", "10.00"], "DUPLICATE_REFUND", "-10"),
        "in euros": ({"currency": "EUR"}, ["10.00"], "REFUND_CURRENCY_MISMATCH", "0"),
        "overdue": ({}, [], "MISSING_REFUND", "10"),
        "no batch that day": (
            {"committed": utc_datetime(2)},
            [],
            "NO_REFUND_BATCH",
            "0",
        ),
        "recent": ({"committed": utc_datetime(10)}, [], "AWAITING_REFUND", "0"),
        "never paid": ({}, [], "NOTHING_TO_RETURN", "0"),
        "not refunded": (
            {"status": "succeeded"},
            ["10.00"],
            "UNEXPECTED_REFUND",
            "-10",
        ),
    }
    changes = [
        transaction(name, **{"status": "refunded", **case[0]})
        for name, case in cases.items()
    ]
    settlements = [line(name) for name in cases if name != "never paid"]
    staged_dfs = stage_transactions(
        create_events_df(spark, changes)
    ), stage_settlements(create_settlements_df(spark, settlements))
    refund_records = [
        line(name, amount, refund_id=index, currency="usd", batch_date=day(1))
        for name, case in cases.items()
        for index, amount in enumerate(case[1])
    ]

    def run_reconciliation(records: list[dict]):
        return reconcile_refunds(
            *staged_dfs, create_summary_df(spark, records, REFUND_RECORDS), day(10)
        )

    actual = collect_multiset(
        run_reconciliation(refund_records * 2),
        "transaction_id",
        "refund_status",
        "owed_to_processor",
    )
    assert actual == {
        (name, status, money(owed)): 1 for name, (_, _, status, owed) in cases.items()
    }
    assert run_reconciliation([]).filter("is_break").isEmpty()
