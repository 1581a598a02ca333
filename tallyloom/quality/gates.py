"""Quality gates for the daily run. Each returns a DataFrame; the caller decides whether to raise an error."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.times import (
    MICROS_PER_SECOND,
    RUN_HOUR,
    first_visible_run_date,
    make_utc_timestamp,
    get_run_start_time,
    floor_to_units,
)
from tallyloom.models.scorecard import BREAK_RATE_LIMIT
from tallyloom.operators.ranges import build_date_spine

# The daily run waits this long for the previous day's batch.
BATCH_WAIT_HOURS = 1

_MICROSECOND = timedelta(microseconds=1)


@dataclass(frozen=True)
class Freshness:
    """Warning and error thresholds for the time since a source's latest load."""

    warn_after: timedelta
    error_after: timedelta

    def grade(self, age_micros: Column) -> Column:
        """Classify an age as 'pass', 'warn' or 'error'. A null age means nothing was ever loaded and is an error."""
        pass_case = F.when(age_micros <= self.warn_after // _MICROSECOND, "pass")
        return pass_case.when(
            age_micros <= self.error_after // _MICROSECOND, "warn"
        ).otherwise("error")


FRESHNESS = {
    "cdc_events": Freshness(
        warn_after=timedelta(minutes=30), error_after=timedelta(hours=2)
    ),
    "settlements": Freshness(
        warn_after=timedelta(hours=26), error_after=timedelta(hours=50)
    ),
}


def _with_freshness_grade(
    latest_load_df: DataFrame, now: Column, thresholds: Freshness
) -> DataFrame:
    age = F.unix_micros(now) - F.unix_micros("newest_loaded_at")
    return latest_load_df.withColumns(
        {
            "age_seconds": floor_to_units(age, MICROS_PER_SECOND),
            "grade": thresholds.grade(age),
        }
    )


def freshness_at(raw_df: DataFrame, now: datetime, thresholds: Freshness) -> DataFrame:
    """Return one row with a raw table's latest load time as of `now`, its age and its freshness grade."""
    latest_load_df = raw_df.filter(F.col("loaded_at") <= now).agg(
        F.max("loaded_at").alias("newest_loaded_at")
    )
    return _with_freshness_grade(latest_load_df, F.lit(now), thresholds)


def freshness_by_run(
    sources: Mapping[str, DataFrame],
    first_run: date,
    last_run: date,
    thresholds: Mapping[str, Freshness] = FRESHNESS,
) -> DataFrame:
    """Return the freshness of each raw table at the start of each daily run, scanning its load times once.

    Loads are aggregated to one row per run before the window forward-fills the latest load time.
    """

    def grade_source(name: str, raw_df: DataFrame) -> DataFrame:
        loads_df = (
            raw_df.filter(F.col("loaded_at") <= get_run_start_time(last_run))
            .groupBy(first_visible_run_date("loaded_at", first_run).alias("run_date"))
            .agg(F.max("loaded_at").alias("loaded_at"))
        )
        runs_df = build_date_spine(
            raw_df.sparkSession, first_run, last_run, "run_date"
        ).join(loads_df, "run_date", "left")
        latest_loaded_at = (
            F.max("loaded_at")
            .over(Window.orderBy("run_date"))
            .alias("newest_loaded_at")
        )
        latest_load_df = runs_df.select(
            "run_date", F.lit(name).alias("source_name"), latest_loaded_at
        )
        return _with_freshness_grade(
            latest_load_df,
            make_utc_timestamp(F.col("run_date"), RUN_HOUR),
            thresholds[name],
        )

    return reduce(
        DataFrame.unionByName,
        [grade_source(name, raw_df) for name, raw_df in sources.items()],
    )


def batch_arrival(lines_df: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Check whether each day's batch arrived by the deadline of the next morning's run, and count late lines.

    Covers the date range and any other dates with lines. One line counts as arrival, so a batch may be incomplete.
    """
    deadline = make_utc_timestamp(
        F.date_add("batch_date", 1), RUN_HOUR + BATCH_WAIT_HOURS
    )
    batches_df = (
        lines_df.filter("batch_date IS NOT NULL")
        .groupBy("batch_date")
        .agg(
            F.count("*").alias("line_count"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.count_if(F.col("loaded_at") > deadline).alias("late_lines"),
        )
    )
    daily_df = build_date_spine(
        lines_df.sparkSession, first_day, last_day, "batch_date"
    ).join(batches_df, "batch_date", "full")
    arrival_sql = "CASE WHEN line_count = 0 THEN 'absent' WHEN late_lines < line_count THEN 'on_time' ELSE 'late' END"
    return daily_df.fillna(0, ["line_count", "late_lines"]).withColumn(
        "arrival", F.expr(arrival_sql)
    )


def break_rate_gate(
    scorecard_df: DataFrame,
    first_day: date,
    last_day: date,
    threshold: float = BREAK_RATE_LIMIT,
) -> DataFrame:
    """Label each date in the range or the scorecard as 'pass', 'too_high', or 'no_row' if it has no metrics."""
    metrics_df = scorecard_df.select(
        "business_date", "transactions", "breaks", "break_rate", "amount_at_risk"
    )
    date_spine_df = build_date_spine(
        scorecard_df.sparkSession, first_day, last_day, "business_date"
    )
    verdict = F.when(F.isnull("transactions"), "no_row").when(
        F.col("break_rate") > threshold, "too_high"
    )
    return date_spine_df.join(metrics_df, "business_date", "full").withColumn(
        "verdict", verdict.otherwise("pass")
    )
