"""Build all models from the raw tables, run data quality checks, and record each model's release status."""

from collections.abc import Collection
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tallyloom.models import accounts
from tallyloom.models.publishing import publish_reconciliation
from tallyloom.models.reconciliation import (
    SETTLEMENT_LAG_DAYS,
    assess_transactions,
    reassess_with_lag,
)
from tallyloom.models.scorecard import daily_scorecard
from tallyloom.models.staging import build_staging_models
from tallyloom.operators.checks import ValueCheck
from tallyloom.plans.account_polls import history_table, poll_accounts
from tallyloom.plans.ledger_merge import ledger_table, merge_recent_transactions
from tallyloom.quality.suites import CheckSuite, mart_suite, run_suite, staging_suite
from tallyloom.runtime import cached, kept_on_disk, run_concurrently, create_summary_df
from tallyloom.schemas import LONG, TEXT, layout
from tallyloom.sources.stored import StoredTable

# Direct upstream dependencies of each model. Entries must be in topological order.
MODEL_DEPENDENCIES = {
    "stage_accounts": (),
    "stage_transactions": (),
    "stage_settlements": (),
    "account_history": ("stage_accounts",),
    "current_accounts": ("stage_accounts",),
    "snapshot_accounts_polled": ("current_accounts",),
    "current_transactions": ("stage_transactions",),
    "reconcile_ledger": ("current_transactions", "stage_settlements"),
    "daily_scorecard": ("reconcile_ledger",),
}

_LAG_DEPENDENT_MODELS = ("reconcile_ledger", "daily_scorecard")

_CHECK_RESULTS_SCHEMA = layout(
    model=TEXT, check_name=TEXT, column_name=TEXT, failures=LONG, passed=BooleanType()
)
_RELEASES_SCHEMA = layout(
    model=TEXT,
    row_count=LONG,
    checks=LONG,
    failed_checks=LONG,
    blocked=BooleanType(),
    released=BooleanType(),
)
_ROW_COUNT = "row_count"


@dataclass(frozen=True)
class BuildReport:
    """Row counts and data quality check results for the models in a build."""

    row_counts: dict[str, int]
    checks: list[Row]

    def __add__(self, other: "BuildReport") -> "BuildReport":
        return BuildReport(
            self.row_counts | other.row_counts, self.checks + other.checks
        )

    @property
    def failed(self) -> list[Row]:
        """The checks that did not pass."""
        return [check for check in self.checks if not check.passed]

    def without(self, models: Collection[str]) -> "BuildReport":
        """Return a copy of the report that excludes the given models."""
        row_counts = {
            model: count
            for model, count in self.row_counts.items()
            if model not in models
        }
        return BuildReport(
            row_counts, [check for check in self.checks if check.model not in models]
        )

    def releases(self) -> list[dict]:
        """Return each model's counts and release status, including whether a failed upstream check blocks it."""
        statuses: dict[str, dict] = {}
        for model, dependencies in MODEL_DEPENDENCIES.items():
            failed_count = sum(check.model == model for check in self.failed)
            blocked = not all(
                statuses[dependency]["released"] for dependency in dependencies
            )
            statuses[model] = {
                "model": model,
                "row_count": self.row_counts[model],
                "checks": sum(check.model == model for check in self.checks),
                "failed_checks": failed_count,
                "blocked": blocked,
                "released": not blocked and not failed_count,
            }
        return list(statuses.values())


class ChecksFailed(Exception):
    """Raised when a build completes with failed data quality checks. The models are still stored for inspection."""

    def __init__(self, report: BuildReport):
        failures = (
            f"{c.check_name} on {c.model}.{c.column_name} ({c.failures})"
            for c in report.failed
        )
        super().__init__(f"Failed checks: {', '.join(failures)}")
        self.report = report


class Warehouse:
    """The model tables stored under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.transactions = ledger_table(spark, f"{root}/current_transactions")
        self.polled_accounts = history_table(spark, f"{root}/snapshot_accounts_polled")
        self.account_history = StoredTable(spark, f"{root}/account_history")
        self.reconciliation = StoredTable(spark, f"{root}/reconcile_ledger")
        self.set_aside = StoredTable(spark, f"{root}/set_aside")
        self.scorecard = StoredTable(spark, f"{root}/daily_scorecard")
        self.check_results = StoredTable(spark, f"{root}/check_results")
        self.releases = StoredTable(spark, f"{root}/releases")
        self.settings = StoredTable(spark, f"{root}/settings")

    def is_new(self) -> bool:
        """Return True if there is no incremental state, meaning no ledger and no polled account history."""
        return not (self.transactions.exists() or self.polled_accounts.exists())

    def build(
        self,
        raw_events: DataFrame,
        raw_settlements: DataFrame,
        as_of: date,
        lag_days: int = SETTLEMENT_LAG_DAYS,
    ) -> BuildReport:
        """Build and validate all models and store the results, then raise `ChecksFailed` if any check failed.

        The staging models and current accounts are registered as temp views; the other models are stored as tables.
        """
        staged = build_staging_models(raw_events, raw_settlements)
        for name, view in build_views(staged).items():
            view.createOrReplaceTempView(name)

        # Each branch validates its staged changes first to warm the cache, so concurrent steps don't race to fill it.
        def build_accounts() -> BuildReport:
            with cached(staged["stage_accounts"]) as changes:
                staging_report = _validate_models(
                    {"stage_accounts": changes}, staging_suite()
                )
                current_df = accounts.current_accounts(changes)
                current_report, *_ = run_concurrently(
                    self.spark,
                    lambda: _validate_models(
                        {"current_accounts": current_df}, staging_suite()
                    ),
                    lambda: self.account_history.replace(
                        accounts.account_history(changes)
                    ),
                    lambda: poll_accounts(self.polled_accounts, current_df, as_of),
                )
            return staging_report + current_report

        def build_ledger() -> BuildReport:
            changes = staged["stage_transactions"]
            settlement_lines = staged["stage_settlements"]
            # Persist only for the initial merge, which stages all changes just as the checks do.
            # Later merges read only their lookback window.
            with nullcontext() if self.transactions.exists() else kept_on_disk(changes):
                report = _validate_models(
                    {
                        "stage_transactions": changes,
                        "stage_settlements": settlement_lines,
                    },
                    staging_suite(),
                )
                merge_recent_transactions(self.transactions, raw_events)
            self.reconcile(settlement_lines, as_of, lag_days)
            return report

        accounts_report, ledger_report = run_concurrently(
            self.spark, build_accounts, build_ledger
        )
        return self._conclude(accounts_report + ledger_report)

    def build_like(
        self, source: "Warehouse", as_of: date, lag_days: int = SETTLEMENT_LAG_DAYS
    ) -> BuildReport:
        """Build a new warehouse by reusing the outputs of a `source` warehouse that differs only in settlement lag.

        Stores the same tables as `build`. The source must have just been built from scratch, from the same raw rows
        and for the same `as_of`. It is not modified, and the two warehouses share no files afterwards.
        """
        assessed_df = source.reconciliation.read().unionByName(
            source.set_aside.read().drop("reason")
        )
        run_concurrently(
            self.spark,
            lambda: self._publish(reassess_with_lag(assessed_df, as_of, lag_days)),
            lambda: self.transactions.copy_from(source.transactions),
            lambda: self.account_history.replace(source.account_history.read()),
            lambda: self.polled_accounts.copy_from(source.polled_accounts),
        )
        return self._conclude(source.report().without(_LAG_DEPENDENT_MODELS))

    def reconcile(
        self,
        settlement_lines: DataFrame,
        as_of: date,
        lag_days: int = SETTLEMENT_LAG_DAYS,
    ) -> DataFrame:
        """Reconcile stored transactions with staged settlement lines, publish the result, and return its scorecard."""
        return self._publish(
            assess_transactions(
                self.transactions.read(), settlement_lines, as_of, lag_days
            )
        )

    def report(self) -> BuildReport:
        """Load the report of the last build."""
        row_counts = {
            row.model: row.row_count for row in self.releases.read().collect()
        }
        return BuildReport(row_counts, self.check_results.read().collect())

    def stored_models(self) -> dict[str, DataFrame]:
        """Return the five stored models, keyed by name."""
        return {
            "account_history": self.account_history.read(),
            "snapshot_accounts_polled": self.polled_accounts.read(),
            "current_transactions": self.transactions.read(),
            "reconcile_ledger": self.reconciliation.read(),
            "daily_scorecard": self.scorecard.read(),
        }

    def _publish(self, assessed_df: DataFrame) -> DataFrame:
        published_df = publish_reconciliation(
            assessed_df, self.reconciliation, self.set_aside
        )
        return self.scorecard.replace(daily_scorecard(published_df))

    def _conclude(self, partial_report: BuildReport) -> BuildReport:
        """Validate the stored models not covered by `partial_report`, save all results, and raise if a check failed."""
        stored = self.stored_models()
        unchecked = {
            name: df
            for name, df in stored.items()
            if name not in partial_report.row_counts
        }
        report = partial_report + _validate_models(
            unchecked,
            mart_suite(stored["account_history"], stored["current_transactions"]),
        )
        self.check_results.replace(
            create_summary_df(
                self.spark,
                [row.asDict() for row in report.checks],
                _CHECK_RESULTS_SCHEMA,
            )
        )
        self.releases.replace(
            create_summary_df(self.spark, report.releases(), _RELEASES_SCHEMA)
        )
        if report.failed:
            raise ChecksFailed(report)
        return report


def build_views(staged: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the four models exposed as views: the staging models and the current accounts."""
    return {
        **staged,
        "current_accounts": accounts.current_accounts(staged["stage_accounts"]),
    }


def _validate_models(models: dict[str, DataFrame], suite: CheckSuite) -> BuildReport:
    """Run the check suite on the models. An extra check that fails every row gives row counts in the same scan."""
    row_count_check = ValueCheck(_ROW_COUNT, "*", F.lit(True))
    results = run_suite(
        {name: [row_count_check, *suite.get(name, [])] for name in models}, models
    ).collect()
    return BuildReport(
        row_counts={
            row.model: row.failures for row in results if row.check_name == _ROW_COUNT
        },
        checks=[row for row in results if row.check_name != _ROW_COUNT],
    )
