"""The continuously updated tables, with their sources and storage paths."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyloom.models import staging
from tallyloom.models.reconciliation import SETTLEMENT_LAG_DAYS
from tallyloom.runtime import create_summary_df
from tallyloom.sources.folders import Folder
from tallyloom.sources.stored import StoredTable
from tallyloom.streaming import monitors, tables
from tallyloom.streaming.job import StreamJob, for_each_batch_idempotent


class LiveTable(NamedTuple):
    """A streaming job and a function that reads its output."""

    job: StreamJob
    read: Callable[[], DataFrame]

    def caught_up(self) -> DataFrame:
        """Process all available data and return the result."""
        self.job.catch_up()
        return self.read()


@dataclass(frozen=True)
class LiveTables:
    """Factory for live tables, each stored in a folder under `root`. `source` maps a raw table name to its stream."""

    spark: SparkSession
    source: Callable[[str], DataFrame]
    root: str

    def current_transactions(self) -> LiveTable:
        """Define the table holding the latest state of every transaction."""
        changes_df = staging.stage_transactions(self.source("cdc_events"))
        table = tables.live_transactions(changes_df, f"{self.root}/live_transactions")
        return LiveTable(table.job(), table.read)

    def account_history(self) -> LiveTable:
        """Define the table holding every version of every account."""
        changes_df = staging.stage_accounts(self.source("cdc_events"))
        table = tables.live_account_changes(changes_df, f"{self.root}/account_changes")
        return LiveTable(table.job(), lambda: tables.as_account_history(table.read()))

    def open_breaks(
        self, as_of: date, lag_days: int = SETTLEMENT_LAG_DAYS
    ) -> LiveTable:
        """Define the reconciliation breaks table. Its state is independent of both arguments, so a restart may change them."""
        changes_df = staging.stage_transactions(self.source("cdc_events"))
        settlements_df = staging.stage_settlements(self.source("settlements"))
        table = tables.live_reconciliation(
            changes_df, settlements_df, as_of, f"{self.root}/open_breaks", lag_days
        )
        return LiveTable(table.job(), lambda: tables.as_open_breaks(table.read()))

    def ledger_totals(self) -> LiveTable:
        """Define the table of ledger totals per day, currency and status."""
        changes_df = staging.stage_transactions(self.source("cdc_events"))
        table = StoredTable(self.spark, f"{self.root}/ledger_totals/table")
        job = tables.maintain_ledger_totals(
            changes_df, table, f"{self.root}/ledger_totals/checkpoint"
        )
        return LiveTable(
            job,
            lambda: self._read_or_empty(
                table, StructType.fromDDL(tables.TOTALS_SCHEMA)
            ),
        )

    def distinct_changes(self) -> LiveTable:
        """Define the deduplicated feed, in which every change appears exactly once."""
        deliveries_df = staging.stage_deliveries(self.source("cdc_events"))
        path = f"{self.root}/distinct_changes/table"
        Folder(self.spark, path).create()
        job = monitors.write_distinct_changes(
            deliveries_df, path, f"{self.root}/distinct_changes/checkpoint"
        )
        return LiveTable(
            job, lambda: self.spark.read.schema(monitors.FEED_SCHEMA).parquet(path)
        )

    def hourly_activity(self) -> LiveTable:
        """Define the table of delivery counts and load delays per source table and commit hour."""
        deliveries_df = staging.stage_deliveries(self.source("cdc_events"))
        return self._summary("hourly_activity", monitors.hourly_activity(deliveries_df))

    def load_outages(self) -> LiveTable:
        """Define the table of gaps between a topic's loads that exceed the freshness threshold."""
        spans_table = self._summary(
            "load_spans", monitors.load_spans(self.source("cdc_events"))
        )
        return LiveTable(
            spans_table.job, lambda: monitors.load_outages(spans_table.read())
        )

    def _summary(self, name: str, agg_df: DataFrame) -> LiveTable:
        """Define a table that each batch fully overwrites, for aggregates with a few rows per hour at any input volume."""
        table = StoredTable(self.spark, f"{self.root}/{name}/table")
        job = for_each_batch_idempotent(
            agg_df,
            table.replace,
            table.labels,
            f"{self.root}/{name}/checkpoint",
            "complete",
        )
        return LiveTable(job, lambda: self._read_or_empty(table, agg_df.schema))

    def _read_or_empty(self, table: StoredTable, schema: StructType) -> DataFrame:
        return (
            table.read()
            if table.exists()
            else create_summary_df(self.spark, [], schema)
        )
