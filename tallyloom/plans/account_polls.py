"""Maintain the SCD Type 2 account history from daily snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.times import first_visible_run_date, get_run_start_time
from tallyloom.models.accounts import KEY, current_accounts
from tallyloom.operators.changes import (
    CHANGE_ORDER,
    get_latest_records,
    filter_valid_changes,
)
from tallyloom.operators.polling import snapshot_scd2
from tallyloom.period import date_range
from tallyloom.runtime import cached
from tallyloom.schemas import TEXT, layout
from tallyloom.sources.partitioned import PartitionedTable

_OPEN_PARTITION = "none"


def history_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the history table, partitioned by closing snapshot date so each run reads and rewrites only open versions."""
    return PartitionedTable(spark, path, layout(closed_by=TEXT))


def poll_accounts(
    history: PartitionedTable, accounts: DataFrame, run_date: date
) -> None:
    """Apply an accounts snapshot to the history. No-op if `run_date` is on or before the last snapshot date."""
    snapshot_labels = history.labels()
    if any(date.fromisoformat(label) >= run_date for label in snapshot_labels):
        return
    open_versions = (
        history.scan().filter(F.col("closed_by") == _OPEN_PARTITION)
        if snapshot_labels
        else None
    )
    versions = snapshot_scd2(open_versions, accounts, KEY, get_run_start_time(run_date))
    closed_by = F.when(F.isnull("valid_to"), _OPEN_PARTITION).otherwise(
        run_date.isoformat()
    )
    history.rewrite(
        versions.withColumn("closed_by", closed_by),
        [f"closed_by={_OPEN_PARTITION}"],
        run_date.isoformat(),
    )


def backfill_polls(
    history: PartitionedTable, changes: DataFrame, first_run: date, last_run: date
) -> None:
    """Backfill daily snapshots in order, each using only the staged changes loaded by the start of its run."""
    # Of an account's changes loaded between two snapshots, only the latest can affect the result.
    dated = filter_valid_changes(changes, KEY).withColumn(
        "first_poll", first_visible_run_date("loaded_at", first_run)
    )
    with cached(
        get_latest_records(dated, [*KEY, "first_poll"], CHANGE_ORDER)
    ) as candidates:
        for run_date in date_range(first_run, last_run):
            poll_accounts(
                history,
                current_accounts(candidates.filter(F.col("first_poll") <= run_date)),
                run_date,
            )
