"""Reconcile the ledger against processor settlements.

Both sides are reduced to one row per transaction id first, so the join is one-to-one and reuses their shuffle
partitioning. Even a hot key with a third of all settlement lines shuffles only one row per input partition.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.money import cast_money, cast_money_total
from tallyloom.operators.shape import SchemaContract
from tallyloom.schemas import RECONCILIATION

MATCHED = "MATCHED"
AWAITING = "AWAITING_SETTLEMENT"
MISSING = "MISSING_SETTLEMENT"
AMOUNT_MISMATCH = "AMOUNT_MISMATCH"
DUPLICATE = "DUPLICATE_SETTLEMENT"
ORPHAN = "ORPHAN_SETTLEMENT"
STATUS_MISMATCH = "STATUS_MISMATCH"

BREAK_TYPES = (MISSING, AMOUNT_MISMATCH, DUPLICATE, ORPHAN, STATUS_MISMATCH)
CLASSES = (MATCHED, AWAITING, *BREAK_TYPES)

# The processor settles transactions on the next day (T+1).
SETTLEMENT_LAG_DAYS = 1

RECONCILIATION_CONTRACT = SchemaContract(
    RECONCILIATION, required=("transaction_id", "business_date", "break_type")
)

# Columns that the reconciliation reads from current transactions.
RECONCILED_COLUMNS = (
    "transaction_id",
    "account_id",
    "amount",
    "currency",
    "status",
    "transaction_date",
    "is_deleted",
)

# Pending and deleted transactions are not expected to settle, so settlement lines that reference them are orphans.
IS_ELIGIBLE = "NOT is_deleted AND status != 'pending'"

_SHOULD_SETTLE = "ledger_status != 'failed'"
_IS_REPORTABLE = "transaction_id IS NOT NULL AND business_date IS NOT NULL"
_SUM_COLUMNS = ("settled_amount", "amount_at_risk")


def filter_eligible_ledger(transactions_df: DataFrame) -> DataFrame:
    """Filter to eligible current transactions and prefix their status, amount and currency with `ledger_`."""
    return transactions_df.filter(IS_ELIGIBLE).withColumnsRenamed(
        {name: f"ledger_{name}" for name in ("status", "amount", "currency")}
    )


def rollup_settlements(settlements_df: DataFrame) -> DataFrame:
    """Aggregate settlement lines, including duplicates, by transaction id."""
    return settlements_df.groupBy("transaction_id").agg(
        F.count("*").alias("settlement_count"),
        F.sum("amount").alias("settled_amount"),
        F.min("batch_date").alias("batch_date"),
        F.min("currency").alias("settled_currency"),
        F.sum("fee").alias("fee"),
        F.min("settled_at").alias("first_settled_at"),
    )


def match_settlements(ledger_df: DataFrame, rollup_df: DataFrame) -> DataFrame:
    """Full outer join the ledger to the settlement rollup, returning one row per transaction id."""
    return ledger_df.join(rollup_df, "transaction_id", "full").fillna(
        {"settlement_count": 0}
    )


def with_break_type(
    joined_df: DataFrame, as_of: date | Column, lag_days: int = SETTLEMENT_LAG_DAYS
) -> DataFrame:
    """Add `break_type`, which is null for unsettled transactions that were not expected to settle.

    `as_of` only determines whether an unsettled transaction is overdue; it does not filter out later data.
    """
    not_yet_due = F.datediff(F.lit(as_of), "transaction_date") < lag_days
    unsettled_type = F.when(
        F.expr(_SHOULD_SETTLE), F.when(not_yet_due, AWAITING).otherwise(MISSING)
    )
    break_type = (
        F.when(F.expr("settlement_count = 0"), unsettled_type)
        .when(F.expr("ledger_status IS NULL"), ORPHAN)
        .when(F.expr("ledger_status = 'failed'"), STATUS_MISMATCH)
        .when(F.expr("settlement_count > 1"), DUPLICATE)
        .when(F.expr("settled_amount != ledger_amount"), AMOUNT_MISMATCH)
        .otherwise(MATCHED)
    )
    return joined_df.withColumn("break_type", break_type)


def classify_breaks(
    joined_df: DataFrame, as_of: date | Column, lag_days: int = SETTLEMENT_LAG_DAYS
) -> DataFrame:
    """Add `break_type`, dropping failed transactions with no settlement because they are not breaks."""
    return with_break_type(
        joined_df.filter(f"settlement_count > 0 OR {_SHOULD_SETTLE}"), as_of, lag_days
    )


def compute_break_exposure(classified_df: DataFrame) -> DataFrame:
    """Add `currency`, `business_date`, `is_break` and `amount_at_risk`.

    The amount at risk for duplicates is signed, because partial payments can total less than the ledger amount.
    """
    exposure_by_type = {
        MISSING: "ledger_amount",
        AMOUNT_MISMATCH: "abs(settled_amount - ledger_amount)",
        DUPLICATE: "settled_amount - ledger_amount",
        ORPHAN: "settled_amount",
        STATUS_MISMATCH: "settled_amount",
    }
    when_clauses = " ".join(
        f"WHEN '{break_type}' THEN {amount}"
        for break_type, amount in exposure_by_type.items()
    )
    return classified_df.withColumns(
        {
            "currency": F.coalesce("ledger_currency", "settled_currency"),
            "business_date": F.coalesce("transaction_date", "batch_date"),
            "is_break": F.col("break_type").isin(*BREAK_TYPES),
            "amount_at_risk": F.expr(f"CASE break_type {when_clauses} ELSE 0 END"),
        }
    )


def assess_transactions(
    transactions_df: DataFrame,
    settlements_df: DataFrame,
    as_of: date | Column,
    lag_days: int = SETTLEMENT_LAG_DAYS,
) -> DataFrame:
    """Compute the break type and exposure for each transaction id, including unreportable rows."""
    joined_df = match_settlements(
        filter_eligible_ledger(transactions_df), rollup_settlements(settlements_df)
    )
    return compute_break_exposure(classify_breaks(joined_df, as_of, lag_days))


def reassess_with_lag(
    assessed_df: DataFrame, as_of: date | Column, lag_days: int
) -> DataFrame:
    """Recompute break type and exposure for rows in the published schema with a new lag, without rematching."""
    joined_df = assessed_df.withColumns(
        dict.fromkeys(("ledger_currency", "settled_currency"), F.col("currency"))
    )
    return compute_break_exposure(classify_breaks(joined_df, as_of, lag_days))


def select_reportable(
    assessed_df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return rows with a transaction id and business date, in the published schema plus `extra_columns`."""
    money_casts = {name: cast_money(F.col(name)) for name in _SUM_COLUMNS}
    return (
        assessed_df.filter(_IS_REPORTABLE)
        .withColumns(money_casts)
        .select(*RECONCILIATION.names, *extra_columns)
    )


def set_aside(assessed_df: DataFrame) -> DataFrame:
    """Return rows missing an id or business date, with a `reason`. Lines with a null id are aggregated into one row."""
    reason_expr = (
        "if(transaction_id IS NULL, 'no_transaction_id', 'no_business_date') AS reason"
    )
    total_casts = {name: cast_money_total(F.col(name)) for name in _SUM_COLUMNS}
    return (
        assessed_df.filter(f"NOT ({_IS_REPORTABLE})")
        .withColumns(total_casts)
        .selectExpr(*RECONCILIATION.names, reason_expr)
    )


def reconcile(
    transactions_df: DataFrame,
    settlements_df: DataFrame,
    as_of: date | Column,
    lag_days: int = SETTLEMENT_LAG_DAYS,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Compute the break type and exposure for each id in the current transactions or staged settlement lines.

    `extra_columns` passes through columns from either side, so reports can avoid a join back to the ledger.
    """
    return select_reportable(
        assess_transactions(transactions_df, settlements_df, as_of, lag_days),
        extra_columns,
    )
