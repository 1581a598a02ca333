"""Run each streaming job over an entire input table in `data_dir` and return its output.

A job stores its output and checkpoint under `target` and resumes from there. Without one, it uses a new work folder.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from tallyloom.models.reconciliation import SETTLEMENT_LAG_DAYS
from tallyloom.operators.records import string_schema, with_json_object
from tallyloom.period import RUN_DATE
from tallyloom.runtime import new_work_folder
from tallyloom.schemas import TEXT
from tallyloom.sources.inbox import restore_files
from tallyloom.sources.landing import read_landing
from tallyloom.sources.replay import replay_table
from tallyloom.sources.tables import read_table
from tallyloom.streaming.ingest import CHANGE_FILES, SETTLEMENT_FILES, FileKind, Loader
from tallyloom.streaming.landing import land_changes
from tallyloom.streaming.live import LiveTables


def land_change_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write broker messages to the landing zone as hourly JSON files, and return metadata for every record written."""
    root = target or new_work_folder(spark, "landing")
    messages_df = replay_table(spark, data_dir, "change_messages")
    land_changes(messages_df, f"{root}/cdc", f"{root}/checkpoint").catch_up()
    landed_df = with_json_object(
        read_landing(spark, f"{root}/cdc"), "record", MapType(TEXT, TEXT), "fields"
    )
    return landed_df.selectExpr(
        "topic",
        "dt",
        "hr",
        "coalesce(fields.transaction_id, fields.account_id) AS row_key",
        "fields.__op AS cdc_op",
        "fields.__table AS cdc_table",
        "try_cast(fields.__lsn AS BIGINT) AS cdc_lsn",
        "try_cast(fields.__source_ts_ms AS BIGINT) AS source_ts_ms",
        "fields.__deleted = 'true' AS is_deleted",
        "size(fields) AS field_count",
    )


def _ingest_files(files_df: DataFrame, kind: FileKind, target: str | None) -> DataFrame:
    root = target or new_work_folder(files_df.sparkSession, "ingest")
    restore_files(files_df, f"{root}/inbox")
    loader = Loader(files_df.sparkSession, kind, f"{root}/raw")
    loader.watching(f"{root}/inbox", f"{root}/checkpoint").catch_up()
    return loader.rows.read()


def ingest_cdc_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load each pending CDC file exactly once into a raw table, and return every row with its operation and LSN."""
    raw_df = _ingest_files(
        read_table(spark, data_dir, "cdc_files"), CHANGE_FILES, target
    )
    return with_json_object(
        raw_df, "record", string_schema(["__op", "__lsn"]), "fields"
    ).select(
        "file_name",
        "file_row_number",
        "record",
        "loaded_at",
        F.expr("fields.__op AS cdc_op"),
        F.expr("try_cast(fields.__lsn AS BIGINT) AS cdc_lsn"),
    )


def ingest_settlement_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load each pending settlement file exactly once into a typed raw table, rejecting malformed files in full."""
    return _ingest_files(
        read_table(spark, data_dir, "settlement_files"), SETTLEMENT_FILES, target
    )


def _live_tables_from_replay(
    spark: SparkSession, data_dir: str, target: str | None
) -> LiveTables:
    root = target or new_work_folder(spark, "replay")
    return LiveTables(
        spark, lambda table_name: replay_table(spark, data_dir, table_name), root
    )


def stream_current_transactions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally compute the current transactions, handling late, out-of-order and replayed files."""
    return (
        _live_tables_from_replay(spark, data_dir, target)
        .current_transactions()
        .caught_up()
        .drop("_loaded_at")
    )


def stream_account_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally compute the account history, correcting validity intervals for late-arriving changes."""
    return (
        _live_tables_from_replay(spark, data_dir, target).account_history().caught_up()
    )


def stream_distinct_changes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once CDC log into a feed in which every change appears exactly once."""
    return (
        _live_tables_from_replay(spark, data_dir, target).distinct_changes().caught_up()
    )


def stream_open_breaks(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    lag_days: int = SETTLEMENT_LAG_DAYS,
    target: str | None = None,
) -> DataFrame:
    """Incrementally compute the open breaks as ledger changes and settlement lines arrive independently."""
    return (
        _live_tables_from_replay(spark, data_dir, target)
        .open_breaks(as_of, lag_days)
        .caught_up()
    )


def stream_ledger_totals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally compute ledger totals per day, currency and status, applying transaction updates and deletes."""
    return _live_tables_from_replay(spark, data_dir, target).ledger_totals().caught_up()


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return delivery counts by operation and load delay metrics, per source table and commit hour."""
    return (
        _live_tables_from_replay(spark, data_dir, target).hourly_activity().caught_up()
    )


def stream_load_outages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return every gap between a topic's loads that exceeds the freshness threshold."""
    return _live_tables_from_replay(spark, data_dir, target).load_outages().caught_up()
