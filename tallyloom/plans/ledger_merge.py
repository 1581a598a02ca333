"""Incremental merges into the current transactions table."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.models.ledger import (
    KEY,
    LEDGER_COLUMNS,
    current_transactions,
    ledger_from_extract,
)
from tallyloom.models.staging import stage_transactions
from tallyloom.operators.changes import filter_valid_changes
from tallyloom.operators.merge import get_incremental_changes, merge_changes
from tallyloom.schemas import TRANSACTIONS
from tallyloom.sources.keyed import KeyedTable


def ledger_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a table keyed by transaction id, partitioned by month because most changes affect recent rows."""
    return KeyedTable(spark, path, KEY, section="left(string(transaction_date), 7)")


def merge_transactions(
    table: KeyedTable, changes: DataFrame, label: str | None = None
) -> None:
    """Upsert staged changes. A stored row is replaced only by a change with a strictly greater LSN."""
    merge_batches_in_order(table, [changes], label)


def merge_batches_in_order(
    table: KeyedTable, batches: Sequence[DataFrame], label: str | None = None
) -> None:
    """Upsert batches of staged changes in order. The earlier batch takes precedence when LSNs are equal.

    The batches are merged with each other first, which gives the same result and rewrites the table only once.
    """
    merge_fn = partial(merge_changes, keys=KEY)
    table.merge(reduce(merge_fn, map(current_transactions, batches)), merge_fn, label)


def merge_recent_transactions(
    table: KeyedTable, raw_events: DataFrame, schema: StructType = TRANSACTIONS
) -> None:
    """Stage and upsert the raw changes loaded since the table's lookback cutoff, or all of them on the first run."""
    recent = (
        get_incremental_changes(raw_events, table.read_peak("_loaded_at"))
        if table.exists()
        else raw_events
    )
    merge_transactions(table, stage_transactions(recent, schema))


def preview_merge(target_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Dry-run `merge_recent_transactions`, returning the number of rows read and the merge action for each id."""
    incoming_df = (
        filter_valid_changes(get_incremental_changes(changes, target_df), KEY)
        .groupBy(*KEY)
        .agg(F.count("*").alias("rows_read"), F.max("cdc_lsn").alias("incoming_lsn"))
    )
    action = """CASE WHEN incoming_lsn > stored_lsn THEN 'update'
                     WHEN incoming_lsn = stored_lsn THEN 'replay'
                     WHEN incoming_lsn < stored_lsn THEN 'stale'
                     ELSE 'insert' END"""
    joined_df = incoming_df.join(
        target_df.selectExpr(*KEY, "cdc_lsn AS stored_lsn"), KEY, "left"
    )
    return joined_df.withColumn("merge_action", F.expr(action))


def recover_from_extract(
    table: KeyedTable, extract: DataFrame, lsn: int, changes: DataFrame
) -> None:
    """Rebuild the table from an extract taken at `lsn`, then apply only the changes committed after it.

    The `origin` column records whether each row came from the 'snapshot' or the 'log'.
    """
    table.replace(
        ledger_from_extract(extract, lsn).withColumn("origin", F.lit("snapshot")),
        f"extract-{lsn}",
    )
    updates_df = current_transactions(changes.filter(F.col("cdc_lsn") > lsn))
    table.upsert(updates_df.select(*LEDGER_COLUMNS, F.lit("log").alias("origin")))
