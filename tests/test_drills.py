import json

import pytest
from tallyloom.models.reconciliation import reconcile
from tallyloom.models.staging import stage_settlements
from tallyloom.runtime import create_summary_df
from tallyloom.schemas import TRANSACTIONS
from tallyloom.sources.answer_key import read_answer_key
from tests.builders import day, utc_datetime, money
from tests.support import collect_multiset


def create_transactions_df(
    spark,
    succeeded_count: int,
    failed_count: int,
    amount: str = "19.99",
    id_prefix: str = "t",
):
    defaults = {
        "amount": money(amount),
        "currency": "USD",
        "created_at": utc_datetime(7, 23, 59),
    }
    statuses = ["succeeded"] * succeeded_count + ["failed"] * failed_count
    rows = [
        {**defaults, "transaction_id": f"{id_prefix}{i}", "status": status}
        for i, status in enumerate(statuses)
    ]
    return create_summary_df(spark, rows, TRANSACTIONS)


def test_reads_answer_key_from_daily_json_arrays(spark, tmp_path):
    (tmp_path / "dt=2026-03-07").mkdir()
    labels = [
        {"transaction_id": txn_id, "expected_break": "ORPHAN_SETTLEMENT"}
        for txn_id in "ab"
    ]
    (tmp_path / "dt=2026-03-07/key.json").write_text(json.dumps(labels, indent=2))
    answer_key_df = read_answer_key(spark, str(tmp_path), as_arrays=True)
    assert collect_multiset(answer_key_df) == {
        (txn_id, "ORPHAN_SETTLEMENT", day(7)): 1 for txn_id in "ab"
    }
