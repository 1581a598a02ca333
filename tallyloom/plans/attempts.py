"""Retry handling for the daily job during outages: timestamped attempts, an attempt log and one alert per failed day."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, StructType

from tallyloom.models.books import ModelBuilder
from tallyloom.models.ledger import current_transactions
from tallyloom.models.reconciliation import SETTLEMENT_LAG_DAYS, reconcile
from tallyloom.models.scorecard import BREAK_RATE_LIMIT, daily_scorecard
from tallyloom.plans.daily_run import evaluate_daily_gate, check_sources
from tallyloom.plans.staged_changes import StagedChanges
from tallyloom.runtime import create_summary_df
from tallyloom.schemas import DATE, TIMESTAMP, LONG, MONEY_TOTAL, TEXT, layout
from tallyloom.sources.stored import StoredTable

# Outcomes that late-arriving data can resolve.
RETRYABLE_OUTCOMES = ("no_batch", "stale")

_ATTEMPTS_SCHEMA = layout(
    run_date=DATE,
    attempt=IntegerType(),
    attempted_at=TIMESTAMP,
    batch_lines=LONG,
    cdc_age_seconds=LONG,
    cdc_freshness=TEXT,
    settlement_freshness=TEXT,
    outcome=TEXT,
    transactions=LONG,
    breaks=LONG,
    break_rate=DoubleType(),
    amount_at_risk=MONEY_TOTAL,
)
_ALERTS_SCHEMA = StructType(
    [
        _ATTEMPTS_SCHEMA[name]
        for name in ("run_date", "outcome", "break_rate", "amount_at_risk")
    ]
)


class DailyRunJob:
    """A retryable job that evaluates each day's batch from the raw tables in `data_dir`, storing state under `root`.

    `log` has one row per attempt, a few per day. `alerts` has one row per run date whose latest attempt did not pass.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        root: str,
        threshold: float = BREAK_RATE_LIMIT,
        lag_days: int = SETTLEMENT_LAG_DAYS,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.root = root
        self.threshold = threshold
        self.lag_days = lag_days
        self.log = StoredTable(spark, f"{root}/attempts")
        self.alerts = StoredTable(spark, f"{root}/alerts")
        self.changes = StagedChanges(spark, f"{root}/staged_changes")

    def scorecard(self, run_date: date) -> StoredTable:
        """Return the scorecard table built by the latest attempt for `run_date`."""
        return StoredTable(self.spark, f"{self.root}/scorecards/{run_date}")

    def attempt(self, run_date: date, now: datetime | None = None) -> dict:
        """Try to evaluate the day before `run_date` using the data loaded by `now`, and return the attempt's log entry.

        Idempotent: repeating an attempt, or retrying after a final outcome, returns the stored entry without writing.
        """
        now = now or datetime.now(UTC)
        log_entries = self.log.read().toArrow().to_pylist() if self.log.exists() else []
        log_entries.sort(key=lambda entry: entry["attempt"])
        previous_attempts = [
            entry for entry in log_entries if entry["run_date"] == run_date
        ]
        for entry in previous_attempts:
            if (
                entry["attempted_at"] >= now
                or entry["outcome"] not in RETRYABLE_OUTCOMES
            ):
                return entry

        metadata = {
            "run_date": run_date,
            "attempt": len(previous_attempts) + 1,
            "attempted_at": now,
        }
        entry = (
            dict.fromkeys(_ATTEMPTS_SCHEMA.names)
            | metadata
            | self._findings(run_date, now)
        )
        # Write the log last, so that an interrupted attempt is not recorded and can simply be rerun.
        self.alerts.replace(self._alerts([*log_entries, entry]))
        self.log.replace(
            create_summary_df(
                self.spark, [*log_entries, entry], _ATTEMPTS_SCHEMA
            ).coalesce(1)
        )
        return entry

    def _findings(self, run_date: date, now: datetime) -> dict:
        models = ModelBuilder(self.spark, self.data_dir, loaded_by=now)
        batch_date = run_date - timedelta(days=1)
        source_status = check_sources(
            models.raw_events(), models.raw_settlements(), batch_date, now
        )
        if not source_status.batch_lines:
            return source_status._asdict() | {"outcome": "no_batch"}
        if "error" in (source_status.cdc_freshness, source_status.settlement_freshness):
            return source_status._asdict() | {"outcome": "stale"}
        transactions = current_transactions(self.changes.refreshed(models.raw_events()))
        reconciled = reconcile(
            transactions, models.settlement_lines(), run_date, self.lag_days
        )
        scorecard = self.scorecard(run_date).replace(daily_scorecard(reconciled))
        verdict, metrics = evaluate_daily_gate(scorecard, batch_date, self.threshold)
        return source_status._asdict() | {"outcome": verdict} | metrics

    def _alerts(self, log_entries: list[dict]) -> DataFrame:
        last_attempts = {entry["run_date"]: entry for entry in log_entries}.values()
        failed_attempts = [
            entry for entry in last_attempts if entry["outcome"] != "pass"
        ]
        return create_summary_df(self.spark, failed_attempts, _ALERTS_SCHEMA).coalesce(
            1
        )
