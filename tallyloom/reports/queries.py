"""Report entry points. Each report is computed from the input tables in `data_dir`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyloom.models.books import ModelBuilder
from tallyloom.models.reconciliation import reconcile
from tallyloom.period import LOG_START, MONTH_START, RUN_DATE
from tallyloom.reports import (
    accounts,
    breaks,
    cash,
    causes,
    pairing,
    refunds,
    transactions,
)
from tallyloom.sources.tables import read_table


def account_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a column-level audit trail of accounts: the changed field, its old and new values and the change time."""
    return accounts.account_field_changes(
        ModelBuilder(spark, data_dir).account_history()
    )


def account_state_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each account's tier and status were unchanged."""
    return accounts.account_state_periods(
        ModelBuilder(spark, data_dir).account_history()
    )


def daily_account_population(
    spark: SparkSession,
    data_dir: str,
    first_day: date = LOG_START,
    last_day: date = RUN_DATE,
) -> DataFrame:
    """Count accounts by country, tier and status at the start of each day."""
    return accounts.daily_account_population(
        ModelBuilder(spark, data_dir).account_history(), first_day, last_day
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are linked, directly or transitively, by a current or past email address."""
    return accounts.linked_accounts(ModelBuilder(spark, data_dir).account_history())


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transaction status transitions and their durations to expose reversals and retry loops."""
    return transactions.status_transitions(
        ModelBuilder(spark, data_dir).transaction_changes()
    )


def deleted_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions deleted at the source, which an extract would miss, with any settled amounts."""
    models = ModelBuilder(spark, data_dir)
    return transactions.deleted_transactions(
        models.transaction_changes(), models.settlement_lines()
    )


def stale_pending(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return transactions that are still pending although their settlement was due."""
    models = ModelBuilder(spark, data_dir)
    return transactions.stale_pending(
        models.transaction_changes(), models.settlement_lines(), as_of
    )


def refunds_after_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions refunded after settlement, for which money is owed back to the processor."""
    models = ModelBuilder(spark, data_dir)
    return transactions.refunds_after_settlement(
        models.transaction_changes(), models.settlement_lines()
    )


def refund_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Reconcile ledger refunds against the processor's refund records and classify each difference."""
    models = ModelBuilder(spark, data_dir)
    refund_records = read_table(spark, data_dir, "refund_records")
    return refunds.reconcile_refunds(
        models.transaction_changes(), models.settlement_lines(), refund_records, as_of
    )


def break_aging(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Summarize open breaks and their amount at risk by type, currency and age."""
    return breaks.break_aging(
        ModelBuilder(spark, data_dir).reconciliation(as_of), as_of
    )


def risk_subtotals(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Compute dashboard subtotals for every combination of day, currency and merchant category."""
    return breaks.risk_subtotals(
        ModelBuilder(spark, data_dir).reconciliation(as_of, keep=["merchant_category"])
    )


def top_accounts_at_risk(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE, limit: int = 20
) -> DataFrame:
    """Return the accounts with the largest amount at risk in each currency."""
    models = ModelBuilder(spark, data_dir)
    return breaks.top_accounts_at_risk(
        models.reconciliation(as_of), models.accounts(), limit
    )


def break_rate_trend(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Compute the trailing-week break rate, the streak of bad days and the cumulative amount at risk."""
    return breaks.break_rate_trend(ModelBuilder(spark, data_dir).scorecard(as_of))


def break_rate_by_tier(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Compute break rates by account tier and country as of each transaction's creation time."""
    models = ModelBuilder(spark, data_dir)
    return breaks.break_rate_by_tier(
        models.reconciliation(as_of, keep=["created_at"]), models.account_history()
    )


def orphan_causes(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Classify the cause of each orphan settlement."""
    models = ModelBuilder(spark, data_dir)
    ledger = models.checkpointed_transactions()
    return causes.orphan_causes(
        reconcile(ledger, models.settlement_lines(), as_of), ledger
    )


def duplicate_causes(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Distinguish true double payments from partial payments and files loaded twice."""
    models = ModelBuilder(spark, data_dir)
    return causes.duplicate_causes(
        models.reconciliation(as_of), models.settlement_lines()
    )


def hidden_mismatches(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return transactions classified as matched although their currency, amount or status was never confirmed."""
    reconciliation = ModelBuilder(spark, data_dir).reconciliation(
        as_of, keep=["ledger_currency", "settled_currency"]
    )
    return causes.hidden_mismatches(reconciliation)


def pair_orphans_with_missing(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Propose one-to-one matches between orphan and missing settlements of the same amount."""
    return pairing.pair_orphans_with_missing(
        ModelBuilder(spark, data_dir).reconciliation(as_of)
    )


def fee_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return settlement lines whose fee differs from the agreed fee. The reconciliation does not check fees."""
    return cash.fee_audit(ModelBuilder(spark, data_dir).settlement_lines())


def net_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected payout per batch and currency, net of fees, for bank reconciliation."""
    return cash.net_payouts(ModelBuilder(spark, data_dir).settlement_lines())


def ledger_settlement_bridge(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Break down the difference between the ledger and processor totals, to the cent, per day and currency."""
    return cash.ledger_settlement_bridge(
        ModelBuilder(spark, data_dir).reconciliation(as_of)
    )


def settlement_lag(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Summarize how many days each day's captured transactions took to reach a settlement batch."""
    return cash.settlement_lag(ModelBuilder(spark, data_dir).reconciliation(as_of))


def open_receivables(
    spark: SparkSession,
    data_dir: str,
    first_day: date = MONTH_START,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Compute the captured amount that the processor had not yet paid at the end of each day."""
    return cash.open_receivables(
        ModelBuilder(spark, data_dir).reconciliation(as_of), first_day, as_of
    )


def account_statements(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Build a statement per account and currency, with running totals of charged and unsettled amounts."""
    return cash.account_statements(ModelBuilder(spark, data_dir).reconciliation(as_of))
