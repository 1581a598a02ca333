"""SCD Type 2 history built from periodic snapshots. Changes between two snapshots are not captured."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.times import to_utc_ntz


def snapshot_scd2(
    open_versions: DataFrame | None,
    snapshot: DataFrame,
    keys: Sequence[str],
    polled_at: datetime,
    updated_at_col: str = "updated_at",
) -> DataFrame:
    """Apply a snapshot to `open_versions` and return the unchanged, closed and newly opened versions.

    A key without an open version gets a new one. A strictly later `updated_at_col` closes the open version at
    that time and opens another. A key missing from the snapshot is closed at `polled_at`. A snapshot row with
    a null `updated_at_col` changes nothing. `open_versions` is None for the first snapshot.
    """
    poll_time = to_utc_ntz(F.lit(polled_at))
    candidates = snapshot.withColumns(
        {
            "run_date": poll_time.cast("date"),
            "valid_from": F.col(updated_at_col),
            "valid_to": F.lit(None).cast("timestamp_ntz"),
        }
    )
    if open_versions is None:
        return candidates.filter("valid_from IS NOT NULL")

    version = F.struct(*candidates.columns)
    existing = open_versions.select(*keys, version.alias("open"))
    joined = existing.join(
        candidates.select(*keys, version.alias("polled")), list(keys), "full"
    )

    is_new_version = F.expr(
        "polled.valid_from > open.valid_from OR (open IS NULL AND polled.valid_from IS NOT NULL)"
    )
    closed_version = F.col("open").withField(
        "valid_to", F.coalesce("polled.valid_from", poll_time)
    )
    old_version = F.when(is_new_version | F.isnull("polled"), closed_version).otherwise(
        F.col("open")
    )
    versions = F.array(old_version, F.when(is_new_version, F.col("polled")))
    return (
        joined.select(F.explode(versions).alias("version"))
        .filter("version IS NOT NULL")
        .select("version.*")
    )


def get_opened_versions(
    snapshots: DataFrame, keys: Sequence[str], updated_at_col: str = "updated_at"
) -> DataFrame:
    """Return the rows that open a version when daily `snapshots` (one row per key and `run_date`) are applied in order.

    While a key is present on consecutive days, its open version is the one with the latest `updated_at_col` so far,
    so all snapshots can be processed in one pass. Each window partition has at most one row per snapshot.
    """
    by_day = Window.partitionBy(*keys).orderBy("run_date")
    preceding = (
        Window.partitionBy(*keys, "_stay")
        .orderBy("run_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        snapshots.withColumn(
            "_stay", F.date_sub("run_date", F.row_number().over(by_day))
        )
        .withColumn("_open_since", F.max(updated_at_col).over(preceding))
        .filter(
            F.coalesce(
                F.col(updated_at_col) > F.col("_open_since"),
                F.isnotnull(updated_at_col),
            )
        )
        .drop("_stay", "_open_since")
    )
