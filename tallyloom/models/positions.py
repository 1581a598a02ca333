"""Combine the ledger and settlement sides of a transaction into a running position.

A position holds a transaction's latest ledger change and the totals of its settlement lines. Merging positions is
order-independent, so the same definition is used for streaming state and for replaying past daily runs.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.models.reconciliation import (
    IS_ELIGIBLE,
    SETTLEMENT_LAG_DAYS,
    classify_breaks,
    select_reportable,
    compute_break_exposure,
)
from tallyloom.operators.changes import CHANGE_ORDER
from tallyloom.operators.runs import cumulative_state_per_run

# Aggregate function used to merge each column of a position.
MERGE_AGGREGATES = {
    "change": F.max,
    "settlement_count": F.sum,
    "settled_amount": F.sum,
    "batch_date": F.min,
    "settled_currency": F.min,
}


def build_position_updates(changes: DataFrame, settlements: DataFrame) -> DataFrame:
    """Convert each staged change and settlement line into an update to its transaction's position."""
    ledger_expr = f"""CASE WHEN {IS_ELIGIBLE} THEN struct(
        account_id, status AS ledger_status, amount AS ledger_amount, currency AS ledger_currency,
        CAST(created_at AS DATE) AS transaction_date
    ) END"""
    ledger_updates = changes.filter(
        "transaction_id IS NOT NULL AND cdc_lsn IS NOT NULL"
    ).selectExpr(
        "transaction_id",
        "loaded_at",
        f"struct({', '.join(CHANGE_ORDER)}, {ledger_expr} AS ledger) AS change",
        "0 AS settlement_count",
    )
    settlement_updates = settlements.filter("transaction_id IS NOT NULL").selectExpr(
        "transaction_id",
        "loaded_at",
        "1 AS settlement_count",
        "amount AS settled_amount",
        "batch_date",
        "currency AS settled_currency",
    )
    return ledger_updates.unionByName(settlement_updates, allowMissingColumns=True)


def to_matched_schema(positions: DataFrame) -> DataFrame:
    """Flatten merged positions to the schema returned by `match_settlements`."""
    return positions.select("*", "change.ledger.*").drop("change")


def reconcile_runs(
    changes: DataFrame,
    settlements: DataFrame,
    first_run: date,
    last_run: date,
    lag_days: int = SETTLEMENT_LAG_DAYS,
) -> DataFrame:
    """Compute the reconciliation as of each daily `run_date`, in a single scan of the raw tables."""
    positions = cumulative_state_per_run(
        build_position_updates(changes, settlements),
        ["transaction_id"],
        MERGE_AGGREGATES,
        first_run,
        last_run,
    )
    return select_reportable(
        compute_break_exposure(
            classify_breaks(to_matched_schema(positions), F.col("run_date"), lag_days)
        ),
        ["run_date"],
    )
