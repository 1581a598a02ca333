"""The daily job: reconcile and validate the settlement batch that is due, normally yesterday's."""

from dataclasses import asdict, dataclass, replace
from datetime import date, datetime, timedelta
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tallyloom.functions.times import get_run_start_time
from tallyloom.models.reconciliation import SETTLEMENT_LAG_DAYS
from tallyloom.models.scorecard import BREAK_RATE_LIMIT
from tallyloom.plans.warehouse import ChecksFailed, Warehouse
from tallyloom.quality.gates import FRESHNESS, break_rate_gate, freshness_at
from tallyloom.runtime import run_concurrently, create_summary_df
from tallyloom.schemas import DATE, LONG, MONEY_TOTAL, TEXT, layout

_OUTCOME_SCHEMA = layout(
    batch_date=DATE,
    batch_lines=LONG,
    cdc_freshness=TEXT,
    settlement_freshness=TEXT,
    failed_checks=LONG,
    transactions=LONG,
    breaks=LONG,
    break_rate=DoubleType(),
    amount_at_risk=MONEY_TOTAL,
    gate=TEXT,
    first_failure=TEXT,
)


@dataclass(frozen=True)
class RunOutcome:
    """The result of a daily run. Fields from `failed_checks` onward are None if the run stopped before the build."""

    batch_date: date
    batch_lines: int
    cdc_freshness: str
    settlement_freshness: str
    failed_checks: int | None = None
    transactions: int | None = None
    breaks: int | None = None
    break_rate: float | None = None
    amount_at_risk: Decimal | None = None
    gate: str | None = None

    @property
    def first_failure(self) -> str | None:
        """The first stage that failed: 'arrival', 'freshness', 'checks' or 'gate'."""
        failures = {
            "arrival": self.batch_lines == 0,
            "freshness": "error" in (self.cdc_freshness, self.settlement_freshness),
            "checks": self.failed_checks,
            "gate": self.gate not in (None, "pass"),
        }
        return next((stage for stage, failed in failures.items() if failed), None)

    def as_frame(self, spark: SparkSession) -> DataFrame:
        """Return the outcome as a single-row DataFrame."""
        return create_summary_df(
            spark,
            [{**asdict(self), "first_failure": self.first_failure}],
            _OUTCOME_SCHEMA,
        )


class RunFailed(Exception):
    """Raised when any stage of a daily run fails."""

    def __init__(self, outcome: RunOutcome):
        message = f"The run for {outcome.batch_date} failed at stage '{outcome.first_failure}'"
        if outcome.break_rate is not None:
            message += f"; the break rate is {outcome.break_rate:.2%} with {outcome.amount_at_risk} at risk"
        super().__init__(message)
        self.outcome = outcome


class SourceStatus(NamedTuple):
    """Batch arrival and freshness status of the raw tables."""

    batch_lines: int
    cdc_age_seconds: int | None
    cdc_freshness: str
    settlement_freshness: str


def check_sources(
    raw_events: DataFrame, raw_settlements: DataFrame, batch_date: date, now: datetime
) -> SourceStatus:
    """Count the batch's settlement lines and check the freshness of both raw tables as of `now`."""
    batch_lines, cdc_freshness, settlement_freshness = run_concurrently(
        raw_events.sparkSession,
        raw_settlements.filter(F.col("batch_date") == batch_date).count,
        freshness_at(raw_events, now, FRESHNESS["cdc_events"]).first,
        freshness_at(raw_settlements, now, FRESHNESS["settlements"]).first,
    )
    return SourceStatus(
        batch_lines,
        cdc_freshness.age_seconds,
        cdc_freshness.grade,
        settlement_freshness.grade,
    )


def evaluate_daily_gate(
    scorecard: DataFrame, day: date, threshold: float
) -> tuple[str, dict]:
    """Evaluate the break rate gate for one business day and return its verdict and metrics."""
    gate_result = break_rate_gate(
        scorecard.filter(F.col("business_date") == day), day, day, threshold
    )
    metrics = gate_result.drop("business_date").first().asDict()
    return metrics.pop("verdict"), metrics


def run_daily(
    warehouse: Warehouse,
    raw_events: DataFrame,
    raw_settlements: DataFrame,
    run_date: date,
    threshold: float = BREAK_RATE_LIMIT,
    lag_days: int = SETTLEMENT_LAG_DAYS,
    now: datetime | None = None,
) -> RunOutcome:
    """Verify batch arrival and source freshness, build the warehouse, run quality checks and apply the break rate gate.

    The batch date is `lag_days` before `run_date`. Freshness is checked as of `now`, by default the scheduled start.

    Raises `RunFailed` with the outcome if any stage fails. The gate is evaluated even when quality checks
    fail, because its metrics are the starting point for investigating the failure.
    """
    batch_date = run_date - timedelta(days=lag_days)
    status = check_sources(
        raw_events, raw_settlements, batch_date, now or get_run_start_time(run_date)
    )
    outcome = RunOutcome(
        batch_date,
        status.batch_lines,
        status.cdc_freshness,
        status.settlement_freshness,
    )
    if outcome.first_failure:
        raise RunFailed(outcome)

    try:
        report = warehouse.build(raw_events, raw_settlements, run_date, lag_days)
    except ChecksFailed as exc:
        report = exc.report
    verdict, metrics = evaluate_daily_gate(
        warehouse.scorecard.read(), batch_date, threshold
    )
    outcome = replace(
        outcome, failed_checks=len(report.failed), gate=verdict, **metrics
    )
    if outcome.first_failure:
        raise RunFailed(outcome)
    return outcome
