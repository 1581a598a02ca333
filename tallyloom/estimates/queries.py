"""Estimation queries over the input tables in `data_dir`."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.estimates import anomalies, fees, forecast, risk, sketches
from tallyloom.models.books import ModelBuilder
from tallyloom.models.staging import stage_deliveries
from tallyloom.period import RUN_DATE
from tallyloom.runtime import materialize, new_work_folder
from tallyloom.schemas import CAPTURED_STATUSES

# Training cutoff: models are trained on earlier dates and applied to the week starting on this date.
_LAST_WEEK = RUN_DATE - timedelta(days=7)


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct paying accounts per day, trailing week and to date."""
    return sketches.estimate_active_accounts(
        ModelBuilder(spark, data_dir).transaction_changes()
    )


def approx_load_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail commit-to-load latency per table and day."""
    return sketches.estimate_load_delay(
        stage_deliveries(ModelBuilder(spark, data_dir).raw_events())
    )


def approx_orphan_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a low-cost check, with no false positives, for settled ids missing from the change log."""
    builder = ModelBuilder(spark, data_dir)
    return sketches.screen_orphan_settlements(
        builder.transaction_changes(), builder.raw_settlements()
    )


def break_risk_model(
    spark: SparkSession,
    data_dir: str,
    learn_before: date = _LAST_WEEK,
    as_of: date = RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Train and save a break risk model on captured transactions before `learn_before`, then score the rest."""
    reconciled = ModelBuilder(spark, data_dir).reconciliation(
        as_of, keep=risk.NEEDED_COLUMNS
    )
    output_cols = ["transaction_id", "business_date", "break_type"]
    feature_cols = ["account_id", "ledger_amount", *risk.NEEDED_COLUMNS]
    captured = reconciled.filter(F.col("ledger_status").isin(*CAPTURED_STATUSES))
    captured = materialize(captured.select(*output_cols, *feature_cols, "is_break"))
    model = risk.RiskModel(
        spark, f"{target or new_work_folder(spark, 'risk')}/break_risk_model"
    )
    model.train(captured.filter(F.col("business_date") < learn_before))
    holdout = captured.filter(F.col("business_date") >= learn_before).drop("is_break")
    return model.score(holdout).select(*output_cols, "break_probability")


def fee_schedule_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fee rate and fixed fee that the processor actually applied, per currency and week."""
    return fees.fit_fee_schedule(ModelBuilder(spark, data_dir).settlement_lines())


def settlement_volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = _LAST_WEEK
) -> DataFrame:
    """Compare a week of forecast and actual line counts per batch and currency to detect incomplete batches."""
    return forecast.forecast_volumes(
        ModelBuilder(spark, data_dir).settlement_lines(), first_day
    )


def unusual_settlements(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return matched settlements that are anomalous for their account in amount, fee, timing or currency."""
    return anomalies.detect_settlement_anomalies(
        ModelBuilder(spark, data_dir).reconciliation(
            as_of, keep=anomalies.REQUIRED_COLUMNS
        )
    )
