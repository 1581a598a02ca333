import pytest
from pyspark.errors import PySparkException

from tallyloom.models.ledger import current_transactions
from tallyloom.models.publishing import validate_and_publish, publish_reconciliation
from tallyloom.models.reconciliation import assess_transactions, reconcile
from tallyloom.models.scorecard import daily_scorecard
from tallyloom.models.staging import stage_settlements, stage_transactions
from tallyloom.operators.shape import SchemaContractError
from tallyloom.quality.gates import break_rate_gate
from tallyloom.quality.suites import value_conservation
from tallyloom.sources.stored import StoredTable
from tests.builders import (
    day,
    create_events_df,
    utc_datetime,
    line,
    money,
    create_settlements_df,
    transaction,
)
from tests.support import collect_multiset, collect_by_key, collect_records

AS_OF = day(10)

# Each case: (ledger row fields, settled amounts, expected (break type, amount at risk)). None in place of the
# fields or the expected result means no row.
CLASSIFICATION_CASES = {
    "match": ({}, ["10.00"], ("MATCHED", "0")),
    "missing": ({"amount": "20.00"}, [], ("MISSING_SETTLEMENT", "20.00")),
    "awaiting": (
        {"amount": "5.00", "created_at": utc_datetime(10)},
        [],
        ("AWAITING_SETTLEMENT", "0"),
    ),
    "duplicate": (
        {"amount": "7.00"},
        ["7.00", "7.00"],
        ("DUPLICATE_SETTLEMENT", "7.00"),
    ),
    "mismatch": (
        {"amount": "30.00", "status": "refunded"},
        ["29.50"],
        ("AMOUNT_MISMATCH", "0.50"),
    ),
    "failed but settled": (
        {"amount": "12.00", "status": "failed"},
        ["12.00"],
        ("STATUS_MISMATCH", "12.00"),
    ),
    "orphan": (None, ["9.99"], ("ORPHAN_SETTLEMENT", "9.99")),
    "failed": ({"amount": "3.00", "status": "failed"}, [], None),
    "pending": (
        {"amount": "4.00", "status": "pending", "created_at": utc_datetime(10)},
        [],
        None,
    ),
    "deleted": ({"amount": "8.00", "deleted": True}, [], None),
}

EDGE_CASES = {
    "due since midnight": (
        {"created_at": utc_datetime(9, 23, 59, 59, 999_999)},
        [],
        ("MISSING_SETTLEMENT", "10.00"),
    ),
    "dated by its offset": (
        {"created_at": "2026-03-09T23:30:00-05:00"},
        [],
        ("AWAITING_SETTLEMENT", "0"),
    ),
    "pending but settled": (
        {"status": "pending"},
        ["10.00"],
        ("ORPHAN_SETTLEMENT", "10.00"),
    ),
    "deleted but settled": (
        {"deleted": True},
        ["10.00"],
        ("ORPHAN_SETTLEMENT", "10.00"),
    ),
    "without status": ({"status": None}, ["10.00"], ("ORPHAN_SETTLEMENT", "10.00")),
    "paid in parts": ({}, ["4.00", "6.00"], ("DUPLICATE_SETTLEMENT", "0")),
    "underpaid in parts": ({}, ["3.00", "3.00"], ("DUPLICATE_SETTLEMENT", "-4.00")),
    "failed but paid twice": (
        {"status": "failed"},
        ["10.00", "10.00"],
        ("STATUS_MISMATCH", "20.00"),
    ),
    "other currency": ({"currency": "EUR"}, ["10.00"], ("MATCHED", "0")),
    "settled without amount": ({}, [None], ("MATCHED", "0")),
    "missing without amount": ({"amount": None}, [], ("MISSING_SETTLEMENT", None)),
    "unknown status": ({"status": "disputed"}, [], ("MISSING_SETTLEMENT", "10.00")),
}


def build_reconciliation_inputs(spark, changes, lines):
    ledger_df = current_transactions(
        stage_transactions(create_events_df(spark, changes))
    )
    return ledger_df, stage_settlements(create_settlements_df(spark, lines))


def build_inputs_from_cases(spark, cases):
    changes = [
        transaction(name, **fields)
        for name, (fields, _, _) in cases.items()
        if fields is not None
    ]
    return build_reconciliation_inputs(
        spark,
        changes,
        [
            line(name, amount)
            for name, (_, amounts, _) in cases.items()
            for amount in amounts
        ],
    )


@pytest.mark.parametrize(
    "cases", [CLASSIFICATION_CASES, EDGE_CASES], ids=["every class", "edge cases"]
)
def test_break_types_and_amounts_at_risk(spark, cases):
    actual = collect_multiset(
        reconcile(*build_inputs_from_cases(spark, cases), AS_OF),
        "transaction_id",
        "break_type",
        "amount_at_risk",
    )
    assert actual == {
        (name, expected[0], money(expected[1])): 1
        for name, (_, _, expected) in cases.items()
        if expected
    }


def test_value_conservation_and_scorecard_break_rate_gate(spark):
    ledger_df, settlements_df = build_inputs_from_cases(spark, CLASSIFICATION_CASES)
    reconciled_df = reconcile(ledger_df, settlements_df, AS_OF)
    assert collect_multiset(value_conservation(ledger_df, reconciled_df)) == {
        (money("72"), money("72"), 0, True): 1
    }
    assert set(
        collect_multiset(
            break_rate_gate(daily_scorecard(reconciled_df), day(8), day(10))
        )
    ) == {
        (day(8), 6, 5, 0.833333333333, money("49.49"), "too_high"),
        (day(9), None, None, None, None, "no_row"),
        (day(10), 1, 0, 0.0, 0, "pass"),
    }


def test_break_rate_equal_to_threshold_passes_gate(spark):
    transaction_ids = [f"t{i}" for i in range(20)]
    scorecard_df = daily_scorecard(
        reconcile(
            *build_reconciliation_inputs(
                spark, map(transaction, transaction_ids), map(line, transaction_ids[1:])
            ),
            AS_OF,
        )
    )
    assert break_rate_gate(scorecard_df, day(8), day(8)).first().verdict == "pass"
    assert (
        break_rate_gate(scorecard_df, day(8), day(8), threshold=0.049).first().verdict
        == "too_high"
    )


def test_longer_lag_extends_settlement_window(spark):
    ledger_df, settlements_df = build_reconciliation_inputs(
        spark, [transaction("t1")], []
    )
    assert (
        reconcile(ledger_df, settlements_df, AS_OF, lag_days=2).first().break_type
        == "MISSING_SETTLEMENT"
    )
    assert (
        reconcile(ledger_df, settlements_df, AS_OF, lag_days=3).first().break_type
        == "AWAITING_SETTLEMENT"
    )


def test_orphan_uses_earliest_batch_date_and_has_null_ledger_columns(spark):
    lines = [
        line("t1", batch_date=day(9), currency="eur"),
        line("t1", batch_date=day(7)),
        line("t1", batch_date=None),
    ]
    [row] = collect_records(
        reconcile(
            *build_reconciliation_inputs(
                spark, [transaction("t1", status="pending")], lines
            ),
            AS_OF,
        )
    )
    assert (row["business_date"], row["currency"], row["settlement_count"]) == (
        day(7),
        "EUR",
        3,
    )
    assert (row["account_id"], row["ledger_status"], row["transaction_date"]) == (
        None,
        None,
        None,
    )


def test_settlement_sum_raises_on_decimal_overflow(spark):
    with pytest.raises(PySparkException, match="overflows"):
        reconcile(
            *build_reconciliation_inputs(spark, [], [line("t1", "9999999999.99")] * 2),
            AS_OF,
        ).collect()


def test_rows_without_id_or_date_are_quarantined_and_logged(spark, tmp_path, caplog):
    changes = [transaction("undated", created_at=None), transaction("sound")]
    assessed_df = assess_transactions(
        *build_reconciliation_inputs(spark, changes, [line(None, "9999999999.99")] * 2),
        AS_OF,
    )
    table = StoredTable(spark, f"{tmp_path}/published")
    quarantine = StoredTable(spark, f"{tmp_path}/aside")
    assert list(
        collect_by_key(
            publish_reconciliation(assessed_df, table, quarantine), "transaction_id"
        )
    ) == ["sound"]
    assert set(
        collect_multiset(
            quarantine.read(), "transaction_id", "settlement_count", "reason"
        )
    ) == {
        (None, 2, "no_transaction_id"),
        ("undated", 0, "no_business_date"),
    }
    assert "Set 2 rows" in caplog.text


def test_schema_violation_reports_columns_and_keeps_last_valid_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    valid_df = validate_and_publish(
        table, reconcile(*build_inputs_from_cases(spark, CLASSIFICATION_CASES), AS_OF)
    )
    invalid_cases = {
        "missing columns: amount_at_risk; extra columns: risk": valid_df.withColumnRenamed(
            "amount_at_risk", "risk"
        ),
        "retyped columns: ledger_amount": valid_df.withColumn(
            "ledger_amount", valid_df.ledger_amount.cast("decimal(13,2)")
        ),
        "nulls in 1 rows: business_date": valid_df.withColumn(
            "business_date", valid_df.transaction_date
        ),
    }
    for expected_error, invalid_df in invalid_cases.items():
        with pytest.raises(SchemaContractError, match=f"^{expected_error}$"):
            validate_and_publish(table, invalid_df)
    assert collect_multiset(table.read()) == collect_multiset(valid_df)
