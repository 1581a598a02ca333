"""Cash reports: fees, payouts, settlement lag, receivables and statements."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.money import (
    agreed_fee,
    cast_money,
    cast_money_total,
    sum_money,
)
from tallyloom.models import reconciliation as classes
from tallyloom.models.staging import dedupe_settlement_lines
from tallyloom.operators.ordered import with_window_measures, position, running_sum
from tallyloom.operators.ranges import date_range_array
from tallyloom.schemas import CAPTURED_STATUSES

_BRIDGE_STEPS = {
    "awaiting_diff": classes.AWAITING,
    "missing_diff": classes.MISSING,
    "mismatch_diff": classes.AMOUNT_MISMATCH,
    "duplicate_diff": classes.DUPLICATE,
    "orphan_diff": classes.ORPHAN,
    "status_diff": classes.STATUS_MISMATCH,
    "matched_diff": classes.MATCHED,
}


def _with_cash_amounts(reconciliation_df: DataFrame) -> DataFrame:
    """Add `charged` and `settled` amounts, replacing nulls with 0. Failed transactions are charged 0."""
    charged = F.expr("if(ledger_status = 'failed', 0, coalesce(ledger_amount, 0))")
    return reconciliation_df.withColumns(
        {"charged": charged, "settled": F.expr("coalesce(settled_amount, 0)")}
    )


def _filter_captured(reconciliation_df: DataFrame) -> DataFrame:
    return reconciliation_df.filter(
        F.col("ledger_status").isin(*CAPTURED_STATUSES)
        & F.isnotnull("transaction_date")
    )


def fee_audit(lines_df: DataFrame) -> DataFrame:
    """Return staged settlement lines whose fee is missing or differs from the agreed fee."""
    expected_fees_df = lines_df.filter("amount IS NOT NULL").withColumn(
        "expected_fee", agreed_fee(F.col("amount"))
    )
    output_cols = [
        "settlement_id",
        "transaction_id",
        "batch_date",
        "currency",
        "amount",
        "fee",
        "expected_fee",
    ]
    overcharge = cast_money(F.expr("fee - expected_fee")).alias("overcharge")
    return expected_fees_df.filter("fee IS DISTINCT FROM expected_fee").select(
        *output_cols, overcharge
    )


def net_payouts(lines_df: DataFrame) -> DataFrame:
    """Compute the expected payout net of fees per batch and currency, with a running total."""
    batches_df = (
        dedupe_settlement_lines(lines_df)
        .groupBy("batch_date", "currency")
        .agg(
            F.count("*").alias("line_count"),
            sum_money("amount").alias("gross"),
            sum_money("fee").alias("fees"),
        )
        .withColumn("net", cast_money_total(F.expr("gross - fees")))
    )
    cumulative_window = Window.partitionBy("currency").orderBy(
        F.asc_nulls_last("batch_date")
    )
    return batches_df.withColumn(
        "cumulative_net", cast_money_total(F.sum("net").over(cumulative_window))
    )


def ledger_settlement_bridge(reconciliation_df: DataFrame) -> DataFrame:
    """Break down the difference between ledger and processor totals by break type, per day and currency."""
    diff_aggs = [
        sum_money(
            F.expr(f"CASE WHEN break_type = '{break_type}' THEN settled - charged END")
        ).alias(name)
        for name, break_type in _BRIDGE_STEPS.items()
    ]
    daily_groups = _with_cash_amounts(reconciliation_df).groupBy(
        "business_date", "currency"
    )
    return daily_groups.agg(
        sum_money("charged").alias("expected_total"),
        *diff_aggs,
        sum_money("settled").alias("settled_total"),
    )


def settlement_lag(reconciliation_df: DataFrame) -> DataFrame:
    """Count each day's captured transactions by settlement lag in days, with the cumulative share settled."""
    lag_days = F.datediff("batch_date", "transaction_date").alias("lag_days")
    counts_df = (
        _filter_captured(reconciliation_df)
        .groupBy("transaction_date", lag_days)
        .agg(F.count("*").alias("transactions"))
    )
    cohort_window = Window.partitionBy("transaction_date")
    cumulative_settled = F.sum("transactions").over(
        cohort_window.orderBy(F.asc_nulls_last("lag_days"))
    )
    return (
        counts_df.withColumn("cohort_size", F.sum("transactions").over(cohort_window))
        .withColumn("settled_share", cumulative_settled / F.col("cohort_size"))
        .filter("lag_days IS NOT NULL")
    )


def open_receivables(
    reconciliation_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute the captured amount outstanding at the end of each day. A batch is paid the day after its batch date."""
    cohorts_df = (
        _filter_captured(reconciliation_df)
        .groupBy("currency", "transaction_date", "batch_date")
        .agg(
            F.count("*").alias("transactions"),
            sum_money("ledger_amount").alias("amount"),
        )
    )
    open_dates = date_range_array(
        F.greatest("transaction_date", F.lit(first_day)),
        F.least("batch_date", F.lit(last_day)),
    )
    return (
        cohorts_df.withColumn("balance_date", F.explode(open_dates))
        .groupBy("balance_date", "currency")
        .agg(
            F.sum("transactions").alias("open_transactions"),
            sum_money("amount").alias("open_amount"),
            sum_money(
                F.expr("CASE WHEN transaction_date < balance_date THEN amount END")
            ).alias("overdue_amount"),
        )
    )


def account_statements(reconciliation_df: DataFrame) -> DataFrame:
    """Return each account's transactions per currency, numbered in date order, with running totals."""
    output_cols = [
        "transaction_id",
        "account_id",
        "currency",
        "business_date",
        "break_type",
    ]
    lines_df = _with_cash_amounts(
        reconciliation_df.filter("account_id IS NOT NULL")
    ).select(*output_cols, "charged", "settled")
    running_measures = {
        "running_charged": running_sum("charged"),
        "running_unsettled": running_sum(F.expr("charged - settled")),
    }
    statements_df = with_window_measures(
        lines_df,
        ["account_id", "currency"],
        ["business_date", "transaction_id"],
        line_no=position(),
        **running_measures,
    )
    total_cols = [
        cast_money_total(F.col(name)).alias(name) for name in running_measures
    ]
    return statements_df.select(
        *output_cols, "line_no", "charged", "settled", *total_cols
    )
