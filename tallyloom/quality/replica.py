"""Audits of the CDC replica: consistency with the source, point-in-time correctness and comparison with polling."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.labels import concat_matching_labels, matching_labels
from tallyloom.functions.times import get_run_start_time, to_utc_ntz
from tallyloom.models.accounts import account_history
from tallyloom.models.staging import PRIMARY_KEYS, SOURCE_TABLES, stage_extract
from tallyloom.operators.changes import (
    CHANGE_ORDER,
    get_current_state,
    filter_valid_changes,
)
from tallyloom.operators.ordered import with_window_measures, lead
from tallyloom.operators.polling import get_opened_versions
from tallyloom.operators.runs import cumulative_state_per_run
from tallyloom.schemas import INACTIVE_STATUSES


def source_replica_diff(
    extract_df: DataFrame, changes_df: DataFrame, table: str, lsn: int
) -> DataFrame:
    """Return the keys whose rows differ between an extract taken at `lsn` and the staged changes up to `lsn`."""
    key_col = PRIMARY_KEYS[table]
    compare_cols = [name for name in SOURCE_TABLES[table].names if name != key_col]
    source_df = stage_extract(extract_df).select(
        key_col, F.struct(*compare_cols).alias("source")
    )
    replica_df = get_current_state(
        changes_df.filter(F.col("cdc_lsn") <= lsn), [key_col]
    )
    joined_df = source_df.join(
        replica_df.select(key_col, "cdc_lsn", F.struct(*compare_cols).alias("replica")),
        key_col,
        "full",
    )

    finding_sql = """CASE WHEN replica IS NULL THEN 'missing_in_replica'
                      WHEN source IS NULL THEN 'extra_in_replica' ELSE 'different' END"""
    differing_cols = concat_matching_labels(
        {
            name: F.expr(f"source.{name} IS DISTINCT FROM replica.{name}")
            for name in compare_cols
        }
    )
    return (
        joined_df.filter("source IS DISTINCT FROM replica")
        .withColumn("finding", F.expr(finding_sql))
        .select(
            F.lit(table).alias("source_table"),
            F.col(key_col).cast("string").alias("row_key"),
            "finding",
            F.when(F.col("finding") == "different", differing_cols).alias(
                "differing_columns"
            ),
            F.col("cdc_lsn").alias("replica_lsn"),
        )
    )


def history_interval_audit(history_df: DataFrame) -> DataFrame:
    """Return account versions whose validity interval would break a point-in-time lookup, one row per issue."""
    versions_df = history_df.select(
        "account_id", "cdc_lsn", "valid_from", "valid_to", "is_current"
    )
    with_next_df = with_window_measures(
        versions_df, ["account_id"], ["cdc_lsn"], successor=lead(F.struct("valid_from"))
    )
    issue_conditions = {
        "no_start": F.expr("valid_from IS NULL"),
        "empty": F.expr("valid_to = valid_from"),
        "reversed": F.expr("valid_to < valid_from"),
        "gap": F.expr("valid_to < successor.valid_from"),
        "extra_current": F.expr("is_current AND successor IS NOT NULL"),
    }
    issue = F.explode(matching_labels(issue_conditions)).alias("issue")
    return with_next_df.select("account_id", "cdc_lsn", issue, "valid_from", "valid_to")


def versions_lost_by_polling(
    changes_df: DataFrame, first_run: date, last_run: date
) -> DataFrame:
    """Count, per account, the versions committed between the first and last daily poll that no poll recorded."""
    key_cols = ["account_id"]
    states_df = filter_valid_changes(changes_df, key_cols).select(
        *key_cols,
        "loaded_at",
        F.struct(*CHANGE_ORDER, "is_deleted", "updated_at").alias("state"),
    )
    polls_df = cumulative_state_per_run(
        states_df, key_cols, {"state": F.max}, first_run, last_run
    ).select(*key_cols, "run_date", "state.*")
    recorded_df = (
        get_opened_versions(polls_df.filter("NOT is_deleted"), key_cols)
        .select(*key_cols, "cdc_lsn")
        .distinct()
    )

    first_poll_ts, last_poll_ts = (
        to_utc_ntz(F.lit(get_run_start_time(run_date)))
        for run_date in (first_run, last_run)
    )
    committed_df = account_history(changes_df).filter(
        (F.col("valid_from") > first_poll_ts) & (F.col("valid_from") <= last_poll_ts)
    )
    flagged_df = committed_df.join(
        recorded_df.withColumn("recorded", F.lit(True)), [*key_cols, "cdc_lsn"], "left"
    )
    is_lost = F.isnull("recorded")
    account_counts_df = flagged_df.groupBy(*key_cols).agg(
        F.count("*").alias("log_versions"),
        F.count_if(is_lost).alias("lost_versions"),
        F.min(F.when(is_lost, F.col("cdc_lsn"))).alias("first_lost_lsn"),
        F.count_if(is_lost & F.col("status").isin(*INACTIVE_STATUSES)).alias(
            "lost_inactive"
        ),
    )
    return account_counts_df.filter("lost_versions > 0")


def ledger_as_of(changes_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return non-deleted transactions as committed at `as_of`, flagging whether that state was loaded by then."""
    committed_df = filter_valid_changes(changes_df, ["transaction_id"]).filter(
        F.col("cdc_source_ts") <= to_utc_ntz(F.lit(as_of))
    )
    output_cols = ["account_id", "amount", "currency", "status", "cdc_lsn"]
    states_df = committed_df.groupBy("transaction_id").agg(
        F.max_by(F.struct(*output_cols, "is_deleted"), F.struct(*CHANGE_ORDER)).alias(
            "state"
        ),
        F.max(F.when(F.col("loaded_at") <= as_of, F.col("cdc_lsn"))).alias("known_lsn"),
    )
    non_deleted_df = states_df.select("transaction_id", "state.*", "known_lsn").filter(
        "NOT is_deleted"
    )
    return non_deleted_df.selectExpr(
        "transaction_id",
        *output_cols,
        "known_lsn",
        "known_lsn <=> cdc_lsn AS was_known",
    )
