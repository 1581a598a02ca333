"""Reports on the account history."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.models.accounts import KEY, PROFILE_COLUMNS, build_account_timeline
from tallyloom.operators.components import connected_components
from tallyloom.operators.ordered import (
    with_window_measures,
    with_chained_window_measures,
    lag,
    running_max,
    running_min,
)
from tallyloom.operators.ranges import date_range_array
from tallyloom.operators.skew import join_lookup
from tallyloom.runtime import materialize


def account_field_changes(history_df: DataFrame) -> DataFrame:
    """Return one row per version and profile field that differs from the account's previous version."""
    versions_df = history_df.select(*KEY, "cdc_lsn", "valid_from", *PROFILE_COLUMNS)
    with_previous_df = with_window_measures(
        versions_df, KEY, ["cdc_lsn"], before=lag(F.struct(*PROFILE_COLUMNS))
    ).filter("before IS NOT NULL")
    stack_args = ", ".join(
        f"'{name}', before.{name}, {name}" for name in PROFILE_COLUMNS
    )
    unpivot_sql = f"stack({len(PROFILE_COLUMNS)}, {stack_args}) AS (field_name, old_value, new_value)"
    unpivoted_df = with_previous_df.selectExpr(
        *KEY, "cdc_lsn", unpivot_sql, "valid_from AS changed_at"
    )
    return unpivoted_df.filter("old_value IS DISTINCT FROM new_value")


def account_state_periods(history_df: DataFrame) -> DataFrame:
    """Merge contiguous account versions with the same tier and status into periods (gaps and islands)."""
    versions_df = history_df.select(
        *KEY, "cdc_lsn", "tier", "status", "valid_from", "valid_to"
    )
    same_period_sql = "before.valid_to = valid_from AND before.tier <=> tier AND before.status <=> status"
    lag_measures = {"before": lag(F.struct("tier", "status", "valid_to"))}
    period_start_measures = {
        "first_lsn": running_max(F.expr(f"if({same_period_sql}, NULL, cdc_lsn)"))
    }
    periods_df = (
        with_chained_window_measures(
            versions_df, KEY, ["cdc_lsn"], lag_measures, period_start_measures
        )
        .groupBy(*KEY, "first_lsn", "tier", "status")
        .agg(
            F.max("cdc_lsn").alias("last_lsn"),
            F.min_by("valid_from", "cdc_lsn").alias("valid_from"),
            F.max_by("valid_to", "cdc_lsn").alias("valid_to"),
            F.count("*").alias("version_count"),
        )
    )
    return periods_df.select(
        *KEY,
        "first_lsn",
        "last_lsn",
        "tier",
        "status",
        "valid_from",
        "valid_to",
        "version_count",
    )


def daily_account_population(
    history_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count accounts per country, tier and status at 00:00 UTC on each day.

    Accounts are aggregated by date range first to avoid exploding to one row per account per day.
    """

    def date_before_first_snapshot(timestamp_col: str) -> Column:
        return F.expr(f"CAST({timestamp_col} - INTERVAL 1 MICROSECOND AS DATE)")

    group_cols = ["country", "tier", "status"]
    range_start = F.greatest(
        F.date_add(date_before_first_snapshot("valid_from"), 1), F.lit(first_day)
    )
    range_end = F.least(date_before_first_snapshot("valid_to"), F.lit(last_day))
    ranges_df = (
        build_account_timeline(history_df)
        .groupBy(*group_cols, range_start.alias("first"), range_end.alias("last"))
        .count()
    )
    daily_df = ranges_df.withColumn(
        "snapshot_date", F.explode(date_range_array(F.col("first"), F.col("last")))
    )
    return daily_df.groupBy("snapshot_date", *group_cols).agg(
        F.sum("count").alias("accounts")
    )


def linked_accounts(history_df: DataFrame) -> DataFrame:
    """Link accounts by shared email address and return each with its connected component's minimum id and size.

    Each account is linked only to the minimum account id for an address, avoiding all-pairs edges for common addresses.
    """
    emails_df = materialize(
        history_df.selectExpr(*KEY, "lower(trim(email)) AS address").distinct()
    )
    edges_df = with_window_measures(
        emails_df.filter("address != ''"),
        ["address"],
        KEY,
        first_user=running_min("account_id"),
    )
    components_df = connected_components(edges_df, "account_id", "first_user").toDF(
        "account_id", "group_id"
    )
    group_sizes_df = components_df.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    accounts_df = emails_df.select(*KEY).distinct().join(components_df, KEY, "left")
    account_groups_df = accounts_df.withColumn(
        "group_id", F.coalesce("group_id", "account_id")
    )
    return (
        join_lookup(account_groups_df, group_sizes_df, ["group_id"])
        .fillna({"group_size": 1})
        .select(*KEY, "group_id", "group_size")
    )
