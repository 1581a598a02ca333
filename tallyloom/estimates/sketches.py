"""Low-cost approximate queries that run directly on the staged change log, without deduplicating it first."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.times import to_utc_date
from tallyloom.models.staging import load_delay_millis

# 2^14 registers give a standard error below 1% and use 16 kB per day.
_SKETCH_BITS = 14

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5_000


def estimate_active_accounts(changes: DataFrame) -> DataFrame:
    """Estimate the number of distinct paying accounts per day, trailing week and to date.

    Only the daily HyperLogLog sketches are shuffled; longer periods are unions of those sketches.
    """
    daily_sketches = (
        changes.filter("account_id IS NOT NULL")
        .groupBy(F.expr("CAST(created_at AS DATE) AS activity_date"))
        .agg(
            F.count("*").alias("deliveries"),
            F.hll_sketch_agg("account_id", _SKETCH_BITS).alias("sketch"),
        )
        .filter("activity_date IS NOT NULL")
    )
    window = Window.orderBy(F.unix_date("activity_date"))
    return daily_sketches.select(
        "activity_date",
        "deliveries",
        F.hll_sketch_estimate("sketch").alias("day_accounts"),
        F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(window.rangeBetween(-6, 0))
        ).alias("week_accounts"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window)).alias(
            "to_date_accounts"
        ),
    )


def estimate_load_delay(deliveries: DataFrame) -> DataFrame:
    """Return approximate p50, p95 and p99 and the exact maximum of commit-to-load latency (ms) per table and day."""
    delays = deliveries.filter("cdc_source_ts IS NOT NULL").withColumn(
        "delay", load_delay_millis()
    )
    daily_stats = delays.groupBy(
        "source_table", to_utc_date("loaded_at").alias("load_date")
    ).agg(
        F.count("*").alias("deliveries"),
        F.percentile_approx("delay", [0.5, 0.95, 0.99], _PERCENTILE_ACCURACY).alias(
            "at"
        ),
        F.max("delay").alias("max_ms"),
    )
    percentiles = ["at[0] AS p50_ms", "at[1] AS p95_ms", "at[2] AS p99_ms"]
    return daily_stats.selectExpr(
        "source_table", "load_date", "deliveries", *percentiles, "max_ms"
    )


def screen_orphan_settlements(changes: DataFrame, settlements: DataFrame) -> DataFrame:
    """Return settled transaction ids that are missing from the change log, with their totals.

    The log is shuffled as distinct 8-byte hashes instead of ids. Unlike a Bloom filter, these need not fit
    on a single node. A hash collision can cause a false negative, but never a false positive.
    """
    id_hash = F.xxhash64("transaction_id").alias("fingerprint")
    known_hashes = (
        changes.filter("transaction_id IS NOT NULL").select(id_hash).distinct()
    )
    settled_totals = (
        settlements.filter("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("amount").alias("settled_amount"),
            F.min("batch_date").alias("first_batch_date"),
        )
    )
    return (
        settled_totals.select("*", id_hash)
        .join(known_hashes, "fingerprint", "left_anti")
        .drop("fingerprint")
    )
