"""Reconciliation of ledger refunds against the refund records that the processor sends in separate files."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.money import cast_money_total
from tallyloom.models.ledger import KEY, build_transaction_lifecycles
from tallyloom.models.reconciliation import SETTLEMENT_LAG_DAYS
from tallyloom.models.staging import dedupe_settlement_lines
from tallyloom.operators.skew import join_lookup

REFUND_BREAKS = (
    "UNEXPECTED_REFUND",
    "MISSING_REFUND",
    "REFUND_CURRENCY_MISMATCH",
    "DUPLICATE_REFUND",
    "REFUND_AMOUNT_MISMATCH",
)


def reconcile_refunds(
    changes: DataFrame,
    lines: DataFrame,
    refund_records: DataFrame,
    as_of: date,
    lag_days: int = SETTLEMENT_LAG_DAYS,
) -> DataFrame:
    """Return one row per transaction id that is refunded in the ledger or in the processor's `refund_records`.

    Records loaded twice are deduplicated. `refund_status` is the first of these that applies:

    - UNEXPECTED_REFUND: refund records exist, but the ledger has no active refund.
    - NOTHING_TO_RETURN: no record, and the charge was never settled.
    - AWAITING_REFUND: no record, and none is due yet.
    - NO_REFUND_BATCH: no record, because the batch for the refund date never arrived. This is a feed failure.
    - MISSING_REFUND: no record, and one is overdue.
    - REFUND_CURRENCY_MISMATCH: a record's currency differs from the ledger currency.
    - REFUND_MATCHED: one or more records sum to the ledger amount.
    - DUPLICATE_REFUND: multiple records sum to more than the ledger amount.
    - REFUND_AMOUNT_MISMATCH: any other difference, or a null ledger amount.

    `owed_to_processor` is the amount the processor has yet to recover for a break; it is negative if over-recovered.
    """
    ledger_refunds = build_transaction_lifecycles(changes).filter(
        "NOT is_deleted AND status = 'refunded'"
    )
    processor_refunds = dedupe_settlement_lines(
        refund_records.filter("transaction_id IS NOT NULL")
    ).groupBy(*KEY)
    processor_refunds = processor_refunds.agg(
        F.count("*").alias("refund_lines"),
        F.sum("amount").alias("returned_amount"),
        F.min(F.upper("currency")).alias("least_currency"),
        F.max(F.upper("currency")).alias("greatest_currency"),
    )
    settled_keys = lines.selectExpr(*KEY, "true AS was_paid_out").distinct()
    batches = refund_records.selectExpr(
        "batch_date AS refunded_on", "true AS batch_came"
    ).distinct()
    joined = ledger_refunds.join(settled_keys, KEY, "left").join(
        processor_refunds, KEY, "full"
    )
    joined = (
        join_lookup(
            joined.withColumn("refunded_on", F.col("refunded_at").cast("date")),
            batches,
            ["refunded_on"],
        )
        .withColumn(
            "returned_amount", cast_money_total(F.expr("coalesce(returned_amount, 0)"))
        )
        .fillna(0, ["refund_lines"])
        .withColumn("not_yet_due", F.datediff(F.lit(as_of), "refunded_on") < lag_days)
    )
    refund_status = """CASE
        WHEN status IS NULL THEN 'UNEXPECTED_REFUND'
        WHEN refund_lines = 0 AND was_paid_out IS NULL THEN 'NOTHING_TO_RETURN'
        WHEN refund_lines = 0 AND not_yet_due THEN 'AWAITING_REFUND'
        WHEN refund_lines = 0 THEN if(batch_came OR refunded_on IS NULL, 'MISSING_REFUND', 'NO_REFUND_BATCH')
        WHEN least_currency != currency OR greatest_currency != currency THEN 'REFUND_CURRENCY_MISMATCH'
        WHEN returned_amount = amount THEN 'REFUND_MATCHED'
        WHEN refund_lines > 1 AND returned_amount > amount THEN 'DUPLICATE_REFUND'
        ELSE 'REFUND_AMOUNT_MISMATCH'
    END"""
    is_break = F.col("refund_status").isin(*REFUND_BREAKS)
    amount_owed = F.expr("if(status IS NULL, 0, amount) - returned_amount")
    return joined.withColumn("refund_status", F.expr(refund_status)).select(
        *KEY,
        "account_id",
        F.coalesce("currency", "least_currency").alias("currency"),
        F.col("amount").alias("ledger_amount"),
        "refunded_at",
        "refund_lines",
        "returned_amount",
        "refund_status",
        is_break.alias("is_break"),
        cast_money_total(F.when(is_break, amount_owed).otherwise(0)).alias(
            "owed_to_processor"
        ),
    )
