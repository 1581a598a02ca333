"""Forecast the line counts of upcoming settlement batches.

A forecast is a currency's recent level times a weekday factor. The factors are pooled across currencies,
since all have the same weekly seasonality and low-volume currencies are too noisy to estimate it separately.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.ranges import date_range_array
from tallyloom.runtime import materialize

# Half-lives of the exponentially decaying daily weights: the level adapts quickly, weekly seasonality slowly.
LEVEL_HALF_LIFE_DAYS = 4.0
SEASONALITY_HALF_LIFE_DAYS = 56.0

_LATEST_DAY_WEIGHT = 1_000_000


def count_daily_volumes(settlements: DataFrame) -> DataFrame:
    """Count distinct settlement ids per currency and batch date, so reloaded files are not double-counted."""
    valid_settlements = settlements.filter(
        "currency IS NOT NULL AND batch_date IS NOT NULL"
    )
    return valid_settlements.groupBy("currency", "batch_date").agg(
        F.count_distinct("settlement_id").alias("actual_lines")
    )


def forecast_volumes(
    settlements: DataFrame, first_day: date, horizon_days: int = 7
) -> DataFrame:
    """Return forecast and actual line counts per currency for `horizon_days`, fitted on all batches before `first_day`."""
    volumes = materialize(count_daily_volumes(settlements))
    series = _build_date_spine(volumes, first_day, horizon_days).join(
        volumes, ["currency", "batch_date"], "left"
    )
    series = materialize(
        series.fillna(0, ["actual_lines"]).withColumn(
            "weekday", F.weekday("batch_date")
        )
    )
    history = series.filter(F.col("batch_date") < first_day)
    age_days = F.datediff(F.lit(first_day), "batch_date")

    # At most seven rows to broadcast. The weighted median keeps one failed batch from permanently biasing its weekday.
    daily_totals = history.groupBy("batch_date", "weekday").agg(
        F.sum("actual_lines").alias("lines")
    )
    frequency = (
        F.floor(_LATEST_DAY_WEIGHT * F.pow(0.5, age_days / SEASONALITY_HALF_LIFE_DAYS))
        + 1
    )
    factors = F.broadcast(
        daily_totals.groupBy("weekday").agg(
            (F.percentile("lines", 0.5, frequency) + 0.5).alias("factor")
        )
    )

    weight = F.pow(0.5, age_days / LEVEL_HALF_LIFE_DAYS)
    weighted_volume = F.sum(weight * F.col("actual_lines"))
    levels = (
        history.join(factors, "weekday")
        .groupBy("currency")
        .agg(
            (weighted_volume / F.sum(weight * F.col("factor"))).alias("level"),
            (weighted_volume / F.sum(weight)).alias("recent_mean"),
        )
    )
    future = (
        series.filter(F.col("batch_date") >= first_day)
        .join(levels, "currency")
        .join(factors, "weekday", "left")
    )
    # With less than a week of history, some weekdays have no factor yet.
    forecast_expr = "coalesce(level * factor, recent_mean) AS expected_lines"
    return future.selectExpr("currency", "batch_date", "actual_lines", forecast_expr)


def _build_date_spine(
    volumes: DataFrame, first_day: date, horizon_days: int
) -> DataFrame:
    """Build each currency's date spine from its first batch: weeks with a batch, the last week, and the forecast horizon.

    Missing days are zero-filled only within these ranges, so an outlying old date adds a few days rather than years.
    """
    batches = volumes.filter(F.col("batch_date") < first_day)
    week_start = F.date_sub(
        "batch_date", F.pmod(F.datediff("batch_date", F.lit(first_day)), F.lit(7))
    )
    required_dates = date_range_array(
        F.lit(first_day - timedelta(weeks=1)),
        F.lit(first_day + timedelta(days=horizon_days - 1)),
    )
    dates = F.concat(
        date_range_array(week_start, F.date_add(week_start, 6)), required_dates
    )
    first_batch_dates = batches.groupBy("currency").agg(
        F.min("batch_date").alias("since")
    )
    spine = batches.select("currency", F.explode(dates).alias("batch_date")).distinct()
    return (
        spine.join(first_batch_dates, "currency")
        .filter("batch_date >= since")
        .drop("since")
    )
