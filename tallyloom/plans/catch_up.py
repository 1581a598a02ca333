"""End-to-end pipeline from pending messages and files to a published scorecard."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tallyloom.models.reconciliation import SETTLEMENT_LAG_DAYS
from tallyloom.models.staging import stage_settlements, stage_transactions
from tallyloom.plans.ledger_merge import merge_batches_in_order, merge_transactions
from tallyloom.plans.warehouse import Warehouse
from tallyloom.runtime import run_concurrently
from tallyloom.sources.appended import AppendOnlyTable
from tallyloom.sources.keyed import KeyedTable
from tallyloom.streaming.ingest import CHANGE_FILES, SETTLEMENT_FILES, Loader
from tallyloom.streaming.landing import land_changes


@dataclass(frozen=True)
class Backlog:
    """Pending input: a stream of broker messages and the inbox directories for incoming files."""

    messages: DataFrame
    change_inbox: str
    settlement_inbox: str


def catch_up(
    warehouse: Warehouse,
    raw_events: DataFrame,
    raw_settlements: DataFrame,
    backlog: Backlog,
    as_of: date,
    lag_days: int = SETTLEMENT_LAG_DAYS,
) -> DataFrame:
    """Land, load, merge and reconcile the backlog, and return the stored scorecard.

    `raw_events` and `raw_settlements` are loaded by other jobs; `raw_events` is merged again if it has grown.
    Every stage checkpoints under the warehouse root, so later calls process only unfinished or new work.
    """
    spark, root = warehouse.spark, warehouse.root
    inbox_loader = Loader(spark, CHANGE_FILES, f"{root}/raw/dropped")
    landing_loader = Loader(spark, CHANGE_FILES, f"{root}/raw/landed")
    settlement_loader = Loader(spark, SETTLEMENT_FILES, f"{root}/raw/dropped")

    def seed_ledger() -> None:
        merge_transactions(
            warehouse.transactions,
            stage_transactions(raw_events),
            f"seed-{raw_events.count()}",
        )

    def land_and_load() -> None:
        land_changes(
            backlog.messages, f"{root}/landing", f"{root}/checkpoints/landing"
        ).catch_up()
        landing_loader.watching(
            f"{root}/landing", f"{root}/checkpoints/landed"
        ).catch_up()

    run_concurrently(
        spark,
        seed_ledger,
        land_and_load,
        inbox_loader.watching(
            backlog.change_inbox, f"{root}/checkpoints/dropped"
        ).catch_up,
        settlement_loader.watching(
            backlog.settlement_inbox, f"{root}/checkpoints/settled"
        ).catch_up,
    )
    merge_new_loads(warehouse.transactions, inbox_loader.rows, landing_loader.rows)
    return warehouse.reconcile(
        stage_settlements(raw_settlements.unionByName(settlement_loader.rows.read())),
        as_of,
        lag_days,
    )


def merge_new_loads(transactions: KeyedTable, *raw_tables: AppendOnlyTable) -> None:
    """Merge unprocessed loads into the ledger in table order. The new label lists each merged table's latest load."""
    merged_loads = {
        load for label in transactions.labels() for load in label.split(".")
    }
    pending_batches = []
    for table in raw_tables:
        loads = table.labels()
        last_merged = next(
            (label for label in reversed(loads) if label in merged_loads), None
        )
        if loads and loads[-1] != last_merged:
            pending_batches.append(
                (loads[-1], stage_transactions(table.appended_after(last_merged)))
            )
    if pending_batches:
        labels, batches = zip(*pending_batches, strict=True)
        merge_batches_in_order(transactions, batches, ".".join(labels))
