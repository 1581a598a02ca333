"""Build all models for a data directory as lazy DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.models import accounts, ledger, staging
from tallyloom.models.reconciliation import (
    RECONCILED_COLUMNS,
    SETTLEMENT_LAG_DAYS,
    reconcile,
)
from tallyloom.models.scorecard import daily_scorecard
from tallyloom.runtime import repartition_for_parallelism, materialize
from tallyloom.sources.tables import read_table


@dataclass(frozen=True)
class ModelBuilder:
    """Build models from the raw tables in `data_dir`, optionally using only rows loaded at or before `loaded_by`."""

    spark: SparkSession
    data_dir: str
    loaded_by: datetime | None = None

    def _raw(self, table_name: str) -> DataFrame:
        df = read_table(self.spark, self.data_dir, table_name)
        return df.filter(F.col("loaded_at") <= self.loaded_by) if self.loaded_by else df

    def raw_events(self) -> DataFrame:
        """Return the raw CDC events for all topics, one row per delivery."""
        return repartition_for_parallelism(
            self._raw("cdc_events"), ["file_name", "file_row_number"]
        )

    def raw_settlements(self) -> DataFrame:
        """Return one row per loaded settlement line."""
        return self._raw("settlements")

    def transaction_changes(self) -> DataFrame:
        """Return the staged transaction changes."""
        return staging.stage_transactions(self.raw_events())

    def account_changes(self) -> DataFrame:
        """Return the staged account changes."""
        return staging.stage_accounts(self.raw_events())

    def settlement_lines(self) -> DataFrame:
        """Return the staged settlement lines."""
        return staging.stage_settlements(self.raw_settlements())

    def staged(self) -> dict[str, DataFrame]:
        """Return the three staging models, keyed by name."""
        return staging.build_staging_models(self.raw_events(), self.raw_settlements())

    def transactions(self) -> DataFrame:
        """Return the current transactions, including soft-deleted rows."""
        return ledger.current_transactions(self.transaction_changes())

    def checkpointed_transactions(self) -> DataFrame:
        """Materialize the current transactions for reuse within a job, keeping only the columns reconciliation needs."""
        return materialize(self.transactions().select(*RECONCILED_COLUMNS))

    def accounts(self) -> DataFrame:
        """Return the current accounts."""
        return accounts.current_accounts(self.account_changes())

    def account_history(self) -> DataFrame:
        """Return the full version history of each account."""
        return accounts.account_history(self.account_changes())

    def reconciliation(
        self, as_of: date, keep: Sequence[str] = (), lag_days: int = SETTLEMENT_LAG_DAYS
    ) -> DataFrame:
        """Return the reconciliation for the `as_of` date. `keep` lists extra ledger or settlement columns to include."""
        return reconcile(
            self.transactions(), self.settlement_lines(), as_of, lag_days, keep
        )

    def scorecard(self, as_of: date, lag_days: int = SETTLEMENT_LAG_DAYS) -> DataFrame:
        """Return the daily scorecard for the `as_of` date."""
        return daily_scorecard(self.reconciliation(as_of, lag_days=lag_days))
