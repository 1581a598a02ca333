"""Data quality checks, gates and audits, each computed from the input tables in `data_dir`."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyloom import period
from tallyloom.models.books import ModelBuilder
from tallyloom.models.reconciliation import reconcile
from tallyloom.models.scorecard import BREAK_RATE_LIMIT, daily_scorecard
from tallyloom.models.staging import stage_transaction_messages
from tallyloom.operators.checks import relationships
from tallyloom.quality import feed, gates, replica, suites
from tallyloom.runtime import materialize, run_concurrently
from tallyloom.sources import change_files, settlement_files
from tallyloom.sources.inbox import get_rejected_files
from tallyloom.sources.tables import read_table


def staging_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ten checks on the staged changes and settlement lines, and return their failure counts."""
    return suites.run_suite(
        suites.staging_suite(), ModelBuilder(spark, data_dir).staged()
    )


def mart_checks(
    spark: SparkSession, data_dir: str, as_of: date = period.RUN_DATE
) -> DataFrame:
    """Build the history, ledger, reconciliation and scorecard, and run their thirteen checks."""
    builder = ModelBuilder(spark, data_dir)
    history_df, transactions_df = run_concurrently(
        spark,
        lambda: materialize(builder.account_history()),
        builder.checkpointed_transactions,
    )
    reconciliation_df = materialize(
        reconcile(transactions_df, builder.settlement_lines(), as_of)
    )
    models = {
        "account_history": history_df,
        "current_transactions": transactions_df,
        "reconcile_ledger": reconciliation_df,
        "daily_scorecard": daily_scorecard(reconciliation_df),
    }
    return suites.run_suite(suites.mart_suite(history_df, transactions_df), models)


def source_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per source database constraint violation in non-deleted accounts and transactions."""
    builder = ModelBuilder(spark, data_dir)
    return suites.source_rule_violations(builder.accounts(), builder.transactions())


def transactions_without_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose account has no version in the account history."""
    builder = ModelBuilder(spark, data_dir)
    transactions_df = builder.transactions().select(
        "transaction_id",
        "account_id",
        "amount",
        "status",
        "transaction_date",
        "is_deleted",
    )
    return relationships("account_id", builder.account_history()).offenders(
        transactions_df
    )


def repeated_settlement_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate settlement ids with their file, load and transaction counts."""
    return suites.repeated_settlement_ids(
        ModelBuilder(spark, data_dir).raw_settlements()
    )


def value_conservation(
    spark: SparkSession, data_dir: str, as_of: date = period.RUN_DATE
) -> DataFrame:
    """Compare control totals to check that the reconciliation counts each captured ledger amount exactly once."""
    builder = ModelBuilder(spark, data_dir)
    transactions_df = builder.checkpointed_transactions()
    return suites.value_conservation(
        transactions_df, reconcile(transactions_df, builder.settlement_lines(), as_of)
    )


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    first_run: date = period.MONTH_START + timedelta(days=1),
    last_run: date = period.RUN_DATE,
) -> DataFrame:
    """Return the freshness of each raw table at the start of each daily run."""
    sources = {name: read_table(spark, data_dir, name) for name in gates.FRESHNESS}
    return gates.freshness_by_run(sources, first_run, last_run)


def batch_arrival(
    spark: SparkSession,
    data_dir: str,
    first_day: date = period.MONTH_START,
    last_day: date = period.RUN_DATE,
) -> DataFrame:
    """Check whether each day's settlement batch arrived in time for the next morning's run."""
    return gates.batch_arrival(
        ModelBuilder(spark, data_dir).raw_settlements(), first_day, last_day
    )


def break_rate_gate(
    spark: SparkSession,
    data_dir: str,
    first_day: date = period.MONTH_START,
    last_day: date = period.MONTH_END,
    threshold: float = BREAK_RATE_LIMIT,
    as_of: date = period.RUN_DATE,
) -> DataFrame:
    """Check each business day's break rate against `threshold`."""
    return gates.break_rate_gate(
        ModelBuilder(spark, data_dir).scorecard(as_of), first_day, last_day, threshold
    )


def rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending CDC and settlement files that would fail to load, with the error location and reason."""
    records_df = change_files.inspect_records(
        change_files.split_records(read_table(spark, data_dir, "cdc_files"))
    )
    lines_df = settlement_files.parse_lines(
        settlement_files.split_lines(read_table(spark, data_dir, "settlement_files"))
    )
    return get_rejected_files(records_df, change_files.FILE_KIND).unionByName(
        get_rejected_files(lines_df, settlement_files.FILE_KIND)
    )


def field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each topic's fields and JSON types, and when they were first and last seen, to detect schema drift."""
    return feed.field_drift(ModelBuilder(spark, data_dir).raw_events())


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deliveries per table and day that were invalid, duplicated or out of commit order."""
    return feed.delivery_audit(ModelBuilder(spark, data_dir).raw_events())


def conflicting_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes redelivered with a different payload, where deduplication order affects the result."""
    builder = ModelBuilder(spark, data_dir)
    return feed.conflicting_deliveries(
        builder.transaction_changes(), "transactions"
    ).unionByName(feed.conflicting_deliveries(builder.account_changes(), "accounts"))


def landing_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return broker offset ranges missing from the raw table, which indicate lost or stuck files."""
    return feed.landing_offset_gaps(ModelBuilder(spark, data_dir).raw_events())


def before_image_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages whose before image does not match the previous message, indicating changes lost upstream."""
    return feed.before_image_gaps(
        stage_transaction_messages(read_table(spark, data_dir, "change_messages"))
    )


def source_replica_diff(
    spark: SparkSession, data_dir: str, lsn: int = period.EXTRACT_LSN
) -> DataFrame:
    """Return the differences between the source table extracts and the change log replayed to the same LSN."""
    builder = ModelBuilder(spark, data_dir)
    accounts_df, transactions_df = (
        read_table(spark, data_dir, name)
        for name in ("source_accounts", "source_transactions")
    )
    return replica.source_replica_diff(
        accounts_df, builder.account_changes(), "accounts", lsn
    ).unionByName(
        replica.source_replica_diff(
            transactions_df, builder.transaction_changes(), "transactions", lsn
        )
    )


def history_interval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, empty, reversed or non-contiguous account validity intervals, and extra current versions."""
    return replica.history_interval_audit(
        ModelBuilder(spark, data_dir).account_history()
    )


def versions_lost_by_polling(
    spark: SparkSession,
    data_dir: str,
    first_run: date = period.WEEK_START,
    last_run: date = period.RUN_DATE,
) -> DataFrame:
    """Count the committed versions per account that daily polling would have missed."""
    return replica.versions_lost_by_polling(
        ModelBuilder(spark, data_dir).account_changes(), first_run, last_run
    )


def ledger_as_of(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2026, 3, 11, 6, tzinfo=UTC),
) -> DataFrame:
    """Return the ledger as committed at `moment`, flagging whether the warehouse had loaded each state by then."""
    return replica.ledger_as_of(
        ModelBuilder(spark, data_dir).transaction_changes(), moment
    )
