"""Reports on reconciliation breaks and amount at risk by age, dimension, account and day."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.money import cast_money_total, sum_money
from tallyloom.functions.numbers import safe_divide
from tallyloom.models.accounts import with_account_version
from tallyloom.models.reconciliation import AWAITING, ORPHAN
from tallyloom.models.scorecard import BREAK_RATE_LIMIT


def _total_amount_at_risk() -> Column:
    return sum_money("amount_at_risk").alias("amount_at_risk")


def break_aging(reconciliation_df: DataFrame, as_of: date) -> DataFrame:
    """Aggregate open breaks by type, currency and age band in days."""
    age_days = F.datediff(F.lit(as_of), "business_date")
    age_band = (
        F.when(age_days <= 1, "0-1")
        .when(age_days <= 7, "2-7")
        .when(age_days <= 14, "8-14")
        .otherwise("15+")
    )
    return (
        reconciliation_df.filter("is_break")
        .groupBy("break_type", "currency", age_band.alias("age_band"))
        .agg(
            F.count("*").alias("breaks"),
            _total_amount_at_risk(),
            F.min("business_date").alias("oldest_business_date"),
        )
    )


def risk_subtotals(reconciliation_df: DataFrame) -> DataFrame:
    """Aggregate breaks and amount at risk by day, currency and `merchant_category`, with all subtotals and totals.

    The cube expands its input eightfold, so rows are pre-aggregated to the finest grain.
    """
    grouping_flags = {
        "business_date": "all_dates",
        "currency": "all_currencies",
        "merchant_category": "all_categories",
    }
    preaggregated_df = reconciliation_df.groupBy(
        *grouping_flags, F.expr("CASE WHEN is_break THEN account_id END AS affected")
    ).agg(
        F.count("*").alias("transactions"),
        F.count_if("is_break").alias("breaks"),
        _total_amount_at_risk(),
    )
    cube_df = preaggregated_df.cube(*grouping_flags).agg(
        *[
            (F.grouping(dimension) == 1).alias(flag)
            for dimension, flag in grouping_flags.items()
        ],
        F.sum("transactions").alias("transactions"),
        F.sum("breaks").alias("breaks"),
        F.count_distinct("affected").alias("accounts_affected"),
        _total_amount_at_risk(),
    )
    return cube_df.select(
        *grouping_flags.values(),
        *grouping_flags,
        "transactions",
        "breaks",
        "accounts_affected",
        "amount_at_risk",
    )


def top_accounts_at_risk(
    reconciliation_df: DataFrame, accounts_df: DataFrame, limit: int
) -> DataFrame:
    """Return the top `limit` accounts by amount at risk in each currency.

    Spark applies the limit within each partition before the shuffle, so no single task sorts all rows for a currency.
    """
    exposure_df = (
        reconciliation_df.filter(
            "is_break AND account_id IS NOT NULL AND currency IS NOT NULL"
        )
        .groupBy("currency", "account_id")
        .agg(F.count("*").alias("breaks"), _total_amount_at_risk())
    )
    rank_window = Window.partitionBy("currency").orderBy(
        F.desc("amount_at_risk"), "account_id"
    )
    top_df = exposure_df.withColumn(
        "risk_rank", F.row_number().over(rank_window)
    ).filter(F.col("risk_rank") <= limit)
    enriched_df = top_df.join(accounts_df, "account_id", "left")
    return enriched_df.select(
        "currency",
        "risk_rank",
        "account_id",
        "customer_name",
        "tier",
        "breaks",
        "amount_at_risk",
    )


def break_rate_trend(
    scorecard_df: DataFrame, threshold: float = BREAK_RATE_LIMIT
) -> DataFrame:
    """Compute the rolling 7-day break rate, consecutive days above `threshold` and cumulative amount at risk.

    The windows are unpartitioned because the scorecard has one row per day regardless of ledger size.
    """
    date_window = Window.orderBy("day")
    week_window = date_window.rangeBetween(-6, 0)
    daily_df = scorecard_df.withColumns(
        {"day": F.unix_date("business_date"), "above": F.col("break_rate") > threshold}
    )
    previous_day_above = F.bool_or("above").over(date_window.rangeBetween(-1, -1))
    daily_df = daily_df.withColumn(
        "run_start", F.when(~previous_day_above.eqNullSafe(True), F.col("day"))
    )
    streak_length = F.col("day") - F.max("run_start").over(date_window) + 1

    week_breaks = F.sum("breaks").over(week_window)
    return daily_df.select(
        "business_date",
        "break_rate",
        week_breaks.alias("week_breaks"),
        safe_divide(
            week_breaks,
            F.sum(F.expr("transactions - awaiting_settlement")).over(week_window),
        ).alias("week_break_rate"),
        F.when(F.col("above"), streak_length).otherwise(0).alias("days_above_limit"),
        cast_money_total(
            F.sum(F.expr("coalesce(amount_at_risk, 0)")).over(date_window)
        ).alias("cumulative_at_risk"),
    )


def break_rate_by_tier(
    reconciliation_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Compute break rates by the account's tier and country as of each transaction's `created_at`."""
    due_df = reconciliation_df.filter(~F.col("break_type").isin(ORPHAN, AWAITING))
    facts_df = due_df.select(
        "transaction_id", "account_id", "created_at", "is_break", "amount_at_risk"
    )
    return (
        with_account_version(facts_df, history_df)
        .groupBy("tier", "country")
        .agg(
            F.count("*").alias("transactions"),
            F.count_if("is_break").alias("breaks"),
            F.expr("count_if(is_break) / count(*) AS break_rate"),
            _total_amount_at_risk(),
        )
    )
