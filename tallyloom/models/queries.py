"""Core model queries, each computed from the input tables in `data_dir`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyloom import period
from tallyloom.models import accounts, ledger, reconciliation, staging
from tallyloom.models.books import ModelBuilder
from tallyloom.models.publishing import publish_reconciliation
from tallyloom.operators.changes import dedupe_changes
from tallyloom.runtime import new_work_folder
from tallyloom.sources.stored import StoredTable
from tallyloom.sources.tables import read_table


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per transaction CDC record, including duplicates."""
    return ModelBuilder(spark, data_dir).transaction_changes()


def stage_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per account CDC record, including duplicates."""
    return ModelBuilder(spark, data_dir).account_changes()


def stage_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all settlement lines with uppercase currency codes and UTC timestamps."""
    return ModelBuilder(spark, data_dir).settlement_lines()


def unwrap_transaction_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse broker envelopes into typed transaction changes, including the previous amount and status."""
    return staging.stage_transaction_messages(
        read_table(spark, data_dir, "change_messages")
    )


def current_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each transaction, including soft-deleted rows."""
    return ModelBuilder(spark, data_dir).transactions()


def current_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each account, excluding deleted accounts."""
    return ModelBuilder(spark, data_dir).accounts()


def transaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of each transaction's deduplicated changes in commit order."""
    return ledger.transaction_history(
        ModelBuilder(spark, data_dir).transaction_changes()
    )


def account_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest delivery of each account change. Unlike `account_history`, this includes deletes."""
    return dedupe_changes(ModelBuilder(spark, data_dir).account_changes(), accounts.KEY)


def account_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 table of committed account versions and their validity intervals."""
    table = StoredTable(
        spark, f"{target or new_work_folder(spark, 'history')}/account_history"
    )
    return table.replace(ModelBuilder(spark, data_dir).account_history())


def transactions_with_account_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-deleted transaction with its account's tier, country and status as of its creation time."""
    builder = ModelBuilder(spark, data_dir)
    active_df = (
        builder.transactions()
        .filter("NOT is_deleted")
        .select("transaction_id", "account_id", "created_at", "amount")
    )
    return accounts.with_account_version(active_df, builder.account_history())


def settlement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate settlements by transaction id: line count, amount, fees, and earliest batch date and payment time."""
    return reconciliation.rollup_settlements(
        ModelBuilder(spark, data_dir).settlement_lines()
    )


def reconcile_ledger(
    spark: SparkSession,
    data_dir: str,
    as_of: date = period.RUN_DATE,
    lag_days: int = reconciliation.SETTLEMENT_LAG_DAYS,
    target: str | None = None,
) -> DataFrame:
    """Reconcile the ledger against settlements by transaction id, then write and return the result table."""
    builder = ModelBuilder(spark, data_dir)
    output_dir = target or new_work_folder(spark, "reconciliation")
    assessed_df = reconciliation.assess_transactions(
        builder.transactions(), builder.settlement_lines(), as_of, lag_days
    )
    return publish_reconciliation(
        assessed_df,
        StoredTable(spark, f"{output_dir}/reconcile_ledger"),
        StoredTable(spark, f"{output_dir}/set_aside"),
    )


def set_aside_rows(
    spark: SparkSession, data_dir: str, as_of: date = period.RUN_DATE
) -> DataFrame:
    """Return rows excluded from the reconciliation because they lack a transaction id or business date."""
    builder = ModelBuilder(spark, data_dir)
    return reconciliation.set_aside(
        reconciliation.assess_transactions(
            builder.transactions(), builder.settlement_lines(), as_of
        )
    )


def daily_scorecard(
    spark: SparkSession,
    data_dir: str,
    as_of: date = period.RUN_DATE,
    lag_days: int = reconciliation.SETTLEMENT_LAG_DAYS,
    target: str | None = None,
) -> DataFrame:
    """Write and return a table of counts by class, break rate and amount at risk per business day."""
    table = StoredTable(
        spark, f"{target or new_work_folder(spark, 'scorecard')}/daily_scorecard"
    )
    return table.replace(ModelBuilder(spark, data_dir).scorecard(as_of, lag_days))
