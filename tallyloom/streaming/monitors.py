"""Streaming queries over the CDC feed itself: deduplication, activity metrics and outage detection."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.times import MICROS_PER_SECOND, hour_start, floor_to_units
from tallyloom.models.staging import load_delay_millis, topic_from_file_name
from tallyloom.quality.gates import FRESHNESS, Freshness
from tallyloom.streaming.job import StreamJob

FEED_SCHEMA = """source_table string, row_key string, cdc_lsn bigint, cdc_op string, is_deleted boolean,
                 file_name string, file_row_number bigint"""

_OPERATION_COUNTS = {"snapshots": "r", "inserts": "c", "updates": "u", "deletes": "d"}
_FRESHNESS_LIMITS = FRESHNESS["cdc_events"]


def write_distinct_changes(
    deliveries_df: DataFrame, path: str, checkpoint: str
) -> StreamJob:
    """Build a job that appends each change to the Parquet feed at `path` on first delivery and drops duplicates."""
    dedup_keys = ["source_table", "row_key", "cdc_lsn"]
    valid_df = deliveries_df.dropna(subset=dedup_keys).select(
        *dedup_keys, "cdc_op", "is_deleted", "file_name", "file_row_number"
    )
    return StreamJob(
        valid_df.dropDuplicates(dedup_keys)
        .writeStream.format("parquet")
        .option("path", path),
        checkpoint,
    )


def hourly_activity(
    deliveries_df: DataFrame, late_threshold: timedelta = _FRESHNESS_LIMITS.warn_after
) -> DataFrame:
    """Aggregate delivery counts by operation and load delay metrics, per source table and commit hour."""
    delays_df = deliveries_df.filter("cdc_source_ts IS NOT NULL").withColumn(
        "delay", load_delay_millis()
    )
    return delays_df.groupBy(
        "source_table", hour_start(F.col("cdc_source_ts")).alias("hour_start")
    ).agg(
        F.count("*").alias("deliveries"),
        *[
            F.count_if(F.col("cdc_op") == operation).alias(name)
            for name, operation in _OPERATION_COUNTS.items()
        ],
        F.max("delay").alias("max_delay_ms"),
        F.count_if(F.col("delay") > late_threshold // timedelta(milliseconds=1)).alias(
            "late_deliveries"
        ),
    )


def load_spans(
    raw_df: DataFrame, thresholds: Freshness = _FRESHNESS_LIMITS
) -> DataFrame:
    """Return the first and last load time per topic and time slot.

    The slot length equals the minimum outage duration, so no outage can fall within one slot and state stays small.
    """
    slot = floor_to_units(
        F.unix_micros("loaded_at"), thresholds.warn_after // timedelta(microseconds=1)
    )
    return raw_df.groupBy(
        topic_from_file_name().alias("topic"), slot.alias("slot")
    ).agg(F.min("loaded_at").alias("first_load"), F.max("loaded_at").alias("last_load"))


def load_outages(
    spans_df: DataFrame, thresholds: Freshness = _FRESHNESS_LIMITS
) -> DataFrame:
    """Return the gaps between `load_spans` that breach `thresholds`. A late-arriving load can shorten or remove a gap."""
    next_load = F.lead("first_load").over(Window.partitionBy("topic").orderBy("slot"))
    gaps_df = spans_df.select(
        "topic",
        F.col("last_load").alias("silent_from"),
        next_load.alias("silent_until"),
    )
    gap_micros = F.unix_micros("silent_until") - F.unix_micros("silent_from")
    gap_columns = {
        "silent_seconds": floor_to_units(gap_micros, MICROS_PER_SECOND),
        "grade": thresholds.grade(gap_micros),
    }
    return gaps_df.withColumns(gap_columns).filter(
        "silent_until IS NOT NULL AND grade != 'pass'"
    )
