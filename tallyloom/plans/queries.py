"""Entry points for the stateful jobs, which read their input tables from `data_dir`.

Each job writes its tables under `target` when one is provided, and to a new working directory otherwise.
"""

from collections.abc import Sequence
from contextlib import suppress
from datetime import UTC, date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyloom.functions.times import get_run_start_time
from tallyloom.models import ledger
from tallyloom.models.books import ModelBuilder
from tallyloom.models.reconciliation import SETTLEMENT_LAG_DAYS, reconcile
from tallyloom.models.staging import SOURCE_TABLES, stage_deliveries, stage_settlements
from tallyloom.operators.changes import DELIVERY_ORDER
from tallyloom.period import EXTRACT_DATE, EXTRACT_LSN, RUN_DATE, WEEK_START, date_range
from tallyloom.plans import (
    account_polls,
    back_out,
    break_tracking,
    compaction,
    environments,
    ledger_merge,
    snapshot,
)
from tallyloom.plans.attempts import RETRYABLE_OUTCOMES, DailyRunJob
from tallyloom.plans.catch_up import Backlog, catch_up
from tallyloom.plans.daily_run import RunFailed, run_daily
from tallyloom.plans.warehouse import ChecksFailed, Warehouse
from tallyloom.runtime import materialize, run_concurrently, new_work_folder
from tallyloom.schemas import TEXT, TRANSACTIONS
from tallyloom.sources.inbox import restore_files
from tallyloom.sources.keyed import KeyedTable
from tallyloom.sources.replay import replay_table
from tallyloom.sources.stored import StoredTable
from tallyloom.sources.tables import raw_table, read_table


def _get_warehouse(spark: SparkSession, target: str | None) -> Warehouse:
    return Warehouse(spark, target or new_work_folder(spark, "warehouse"))


def initial_snapshot_load(
    spark: SparkSession,
    data_dir: str,
    lsn: int = EXTRACT_LSN,
    taken_at: datetime = datetime.combine(EXTRACT_DATE, time(), UTC),
    target: str | None = None,
) -> DataFrame:
    """Write both source tables to the landing zone as an initial CDC snapshot, and return the parsed records."""
    root = f"{target or new_work_folder(spark, 'snapshot')}/snapshot"
    extracts = {
        table: read_table(spark, data_dir, f"source_{table}") for table in SOURCE_TABLES
    }
    return snapshot.read_snapshot(
        spark, snapshot.land_snapshot(extracts, lsn, taken_at, root)
    )


def merge_transactions_incremental(
    spark: SparkSession,
    data_dir: str,
    first_run: date = RUN_DATE - timedelta(days=3),
    last_run: date = RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Run one incremental merge per day and return the current transactions table.

    Each run sees only the rows loaded by its start time, except the last run, which has no cutoff.
    """
    table = _get_warehouse(spark, target).transactions
    for run_date in date_range(first_run, last_run):
        builder = ModelBuilder(
            spark,
            data_dir,
            loaded_by=get_run_start_time(run_date) if run_date < last_run else None,
        )
        ledger_merge.merge_recent_transactions(table, builder.raw_events())
    return table.read()


def merge_actions(
    spark: SparkSession,
    data_dir: str,
    last_merge: datetime = datetime(2026, 3, 22, 18, tzinfo=UTC),
) -> DataFrame:
    """Preview what the next merge after `last_merge` would read, and what it would insert, update or ignore."""
    target_df = (
        ModelBuilder(spark, data_dir, loaded_by=last_merge)
        .transactions()
        .select(*ledger.KEY, "cdc_lsn", "_loaded_at")
    )
    return ledger_merge.preview_merge(
        materialize(target_df), ModelBuilder(spark, data_dir).transaction_changes()
    )


def merge_new_columns(
    spark: SparkSession,
    data_dir: str,
    field: str = "channel",
    added_after: date = date(2026, 3, 20),
) -> DataFrame:
    """Return the transactions table after schema evolution, adding a string `field` to staging between two merges."""
    table = _get_warehouse(spark, None).transactions
    ledger_merge.merge_recent_transactions(
        table,
        ModelBuilder(spark, data_dir, get_run_start_time(added_after)).raw_events(),
    )
    evolved_schema = StructType([*TRANSACTIONS, StructField(field, TEXT)])
    ledger_merge.merge_recent_transactions(
        table, ModelBuilder(spark, data_dir).raw_events(), evolved_schema
    )
    return table.read()


def resnapshot_catch_up(
    spark: SparkSession,
    data_dir: str,
    lsn: int = EXTRACT_LSN,
    target: str | None = None,
) -> DataFrame:
    """Rebuild the ledger from a fresh extract of the source table and the changes committed after it."""
    table = ledger_merge.ledger_table(
        spark, f"{target or new_work_folder(spark, 'recovery')}/recovered_transactions"
    )
    extract = read_table(spark, data_dir, "source_transactions")
    ledger_merge.recover_from_extract(
        table, extract, lsn, ModelBuilder(spark, data_dir).transaction_changes()
    )
    return table.read()


def snapshot_accounts_polled(
    spark: SparkSession,
    data_dir: str,
    first_run: date = WEEK_START,
    last_run: date = RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Backfill and return the account version history from daily snapshots of the current accounts."""
    history = _get_warehouse(spark, target).polled_accounts
    account_polls.backfill_polls(
        history, ModelBuilder(spark, data_dir).account_changes(), first_run, last_run
    )
    return history.read()


def compact_change_log(
    spark: SparkSession,
    data_dir: str,
    horizon: int = EXTRACT_LSN,
    target: str | None = None,
) -> DataFrame:
    """Copy the raw change log without redeliveries or old superseded changes, and return the retained changes."""
    root = target or new_work_folder(spark, "compaction")
    compacted = StoredTable(spark, f"{root}/compacted_events")
    leftovers = StoredTable(spark, f"{root}/leftover_events")
    compaction.compact_change_log(
        ModelBuilder(spark, data_dir).raw_events(), horizon, compacted, leftovers
    )
    retained_df = stage_deliveries(compacted.read())
    return retained_df.select(
        "source_table", "row_key", "cdc_lsn", "is_deleted", *DELIVERY_ORDER
    )


def reconciliation_delta(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Update the stored reconciliation to `as_of` and return the changes.

    If the table does not exist, it is first initialized with the previous day's reconciliation.
    """
    root = target or new_work_folder(spark, "delta")
    table = ledger_merge.ledger_table(spark, f"{root}/handed_over")
    if not table.exists():
        prev_date = as_of - timedelta(days=1)
        table.replace(
            ModelBuilder(
                spark, data_dir, loaded_by=get_run_start_time(prev_date)
            ).reconciliation(prev_date)
        )
    current_df = ModelBuilder(spark, data_dir).reconciliation(as_of)
    return break_tracking.update_reconciliation(
        table, f"{root}/deltas", current_df, as_of
    )


def scorecard_restatements(
    spark: SparkSession,
    data_dir: str,
    first_run: date = WEEK_START,
    last_run: date = RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Return the scorecard of each daily run, showing how late-arriving data restated each business day."""
    builder = ModelBuilder(spark, data_dir)
    path = f"{target or new_work_folder(spark, 'restatements')}/run_scorecards"
    changes = builder.transaction_changes()
    settlement_lines = builder.settlement_lines()
    break_tracking.store_run_scorecards(
        path, changes, settlement_lines, first_run, last_run
    )
    return break_tracking.read_restatements(spark, path)


def break_register(
    spark: SparkSession,
    data_dir: str,
    first_run: date = WEEK_START,
    last_run: date = RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Update and return the register of when each reconciliation break appeared, how it changed and when it cleared."""
    builder = ModelBuilder(spark, data_dir)
    path = f"{target or new_work_folder(spark, 'register')}/break_register"
    register = KeyedTable(
        spark, path, ledger.KEY, section="left(string(first_seen), 7)"
    )
    changes = builder.transaction_changes()
    settlement_lines = builder.settlement_lines()
    break_tracking.update_break_register(
        register, changes, settlement_lines, first_run, last_run
    )
    return register.read()


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    lag_days: int = SETTLEMENT_LAG_DAYS,
    target: str | None = None,
) -> DataFrame:
    """Build and validate every model. Unlike `Warehouse.build`, report failed checks in the result without raising."""
    builder = ModelBuilder(spark, data_dir)
    warehouse = _get_warehouse(spark, target)
    with suppress(ChecksFailed):
        warehouse.build(
            builder.raw_events(), builder.raw_settlements(), as_of, lag_days
        )
    environments.Settings(data_dir, as_of, lag_days).store_in(warehouse)
    return warehouse.releases.read()


def publish_environments(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE - timedelta(days=1),
    target: str | None = None,
) -> DataFrame:
    """Publish 'prod' and 'dev' on the morning of `as_of`, append later rows, and query both from a new session."""
    location = target or new_work_folder(spark, "environments")
    lags = {"prod": 1, "dev": 2}
    loaded_before_build = F.col("loaded_at") <= get_run_start_time(as_of)
    raw_tables = {
        name: raw_table(spark, environments.raw_folder(location), name)
        for name in ("cdc_events", "settlements")
    }

    for name, table in raw_tables.items():
        table.append(
            read_table(spark, data_dir, name).filter(loaded_before_build),
            "before-build",
        )
    if "after-build" not in raw_tables["cdc_events"].labels():
        environments.publish_together(spark, location, as_of, lags)
    for name, table in raw_tables.items():
        table.append(
            read_table(spark, data_dir, name).filter(~loaded_before_build),
            "after-build",
        )

    session = spark.newSession()
    return reduce(
        DataFrame.unionByName,
        [environments.describe_environment(session, location, name) for name in lags],
    )


def daily_reconciliation_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    lag_days: int = SETTLEMENT_LAG_DAYS,
    now: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Run the daily job and return its outcome as one row. Unlike `run_daily`, report a failed run without raising."""
    builder = ModelBuilder(spark, data_dir)
    warehouse = _get_warehouse(spark, target)
    raw_inputs = builder.raw_events(), builder.raw_settlements()
    try:
        outcome = run_daily(
            warehouse, *raw_inputs, run_date, lag_days=lag_days, now=now
        )
    except RunFailed as exc:
        outcome = exc.outcome
    return outcome.as_frame(spark)


def daily_run_attempts(
    spark: SparkSession,
    data_dir: str,
    first_run: date = date(2026, 3, 11),
    last_run: date = date(2026, 3, 18),
    times: Sequence[time] = (time(6), time(6, 5), time(6, 10), time(8)),
    target: str | None = None,
) -> DataFrame:
    """Attempt each daily run at the given UTC times until its outcome is not retryable, and return the attempt log."""
    job = DailyRunJob(spark, data_dir, target or new_work_folder(spark, "attempts"))
    for run_date in date_range(first_run, last_run):
        for run_time in times:
            if (
                job.attempt(run_date, datetime.combine(run_date, run_time, UTC))[
                    "outcome"
                ]
                not in RETRYABLE_OUTCOMES
            ):
                break
    return job.log.read()


def back_out_reloaded_settlements(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    lag_days: int = SETTLEMENT_LAG_DAYS,
    target: str | None = None,
) -> DataFrame:
    """Quarantine reloaded settlement rows, restate the reconciliation, and return the changes for each id."""
    builder = ModelBuilder(spark, data_dir)
    warehouse = _get_warehouse(spark, target)
    repaired = StoredTable(spark, f"{warehouse.root}/repaired_settlements")
    quarantine = StoredTable(spark, f"{warehouse.root}/quarantined_settlements")
    run_concurrently(
        spark,
        lambda: back_out.back_out_reloads(
            builder.raw_settlements(), repaired, quarantine
        ),
        lambda: ledger_merge.merge_recent_transactions(
            warehouse.transactions, builder.raw_events()
        ),
    )
    warehouse.reconcile(stage_settlements(repaired.read()), as_of, lag_days)
    original_df = reconcile(
        warehouse.transactions.read(), builder.settlement_lines(), as_of, lag_days
    )
    return back_out.build_restatement(
        quarantine.read(), original_df, warehouse.reconciliation.read()
    )


def broker_to_scorecard(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2026, 4, 2),
    lag_days: int = SETTLEMENT_LAG_DAYS,
    target: str | None = None,
) -> DataFrame:
    """Land, load and merge the backlog of messages and files, and return the resulting scorecard."""
    builder = ModelBuilder(spark, data_dir)
    warehouse = _get_warehouse(spark, target)
    change_inbox = f"{warehouse.root}/inbox/cdc"
    settlement_inbox = f"{warehouse.root}/inbox/settlements"
    run_concurrently(
        spark,
        lambda: restore_files(read_table(spark, data_dir, "cdc_files"), change_inbox),
        lambda: restore_files(
            read_table(spark, data_dir, "settlement_files"), settlement_inbox
        ),
    )
    backlog = Backlog(
        replay_table(spark, data_dir, "change_messages", batches=1),
        change_inbox,
        settlement_inbox,
    )
    return catch_up(
        warehouse,
        builder.raw_events(),
        builder.raw_settlements(),
        backlog,
        as_of,
        lag_days,
    )
