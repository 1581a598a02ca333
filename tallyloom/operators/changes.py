"""Build current state and version history from an at-least-once CDC log.

A *change* is identified by a key and a log sequence number (LSN). A *delivery* is one received copy of a change.
Only the LSN gives a reliable ordering: timestamps can tie or go backwards, and files can load out of order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.ordered import with_window_measures, lead

LSN = "cdc_lsn"

# Tie-breakers for duplicate deliveries of a change. The last delivery in this order is kept.
DELIVERY_ORDER = ("file_name", "file_row_number", "loaded_at")
CHANGE_ORDER = (LSN, *DELIVERY_ORDER)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to `order`, with all of its columns.

    Spark plans the rank filter as a partial window group limit before the shuffle, so each input
    partition emits at most one row per key and a hot key cannot overload a single task.
    """
    latest_first_window = Window.partitionBy(*keys).orderBy(
        *[F.desc(name) for name in order]
    )
    return (
        df.withColumn("_rank", F.row_number().over(latest_first_window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def filter_valid_changes(
    changes_df: DataFrame, keys: Sequence[str], lsn: str = LSN
) -> DataFrame:
    """Drop deliveries with a null key or LSN."""
    return changes_df.dropna(subset=[*keys, lsn])


def get_current_state(
    changes_df: DataFrame,
    keys: Sequence[str],
    keep_deletes: bool = False,
    order: Sequence[str] = CHANGE_ORDER,
    delete_flag: str = "is_deleted",
) -> DataFrame:
    """Return the latest change per key. `order` lists the LSN column followed by the tie-breakers.

    Deletes are dropped only after ranking, so a deleted key never falls back to an older row.
    """
    latest_df = get_latest_records(
        filter_valid_changes(changes_df, keys, order[0]), keys, order
    )
    return latest_df if keep_deletes else latest_df.filter(~F.col(delete_flag))


def dedupe_changes(
    changes_df: DataFrame, keys: Sequence[str], order: Sequence[str] = CHANGE_ORDER
) -> DataFrame:
    """Deduplicate by key and LSN, keeping the latest delivery and adding a `deliveries` count."""
    lsn, *tie_breakers = order
    value_columns = [name for name in changes_df.columns if name not in (*keys, lsn)]
    latest_delivery = F.max_by(F.struct(*value_columns), F.struct(*tie_breakers))
    return (
        filter_valid_changes(changes_df, keys, lsn)
        .groupBy(*keys, lsn)
        .agg(latest_delivery.alias("_winner"), F.count("*").alias("deliveries"))
        .select(*keys, lsn, "_winner.*", "deliveries")
    )


def with_valid_to(
    deduped_df: DataFrame,
    keys: Sequence[str],
    lsn: str = LSN,
    committed_at: str = "cdc_source_ts",
) -> DataFrame:
    """Add `valid_to`, the commit time of the key's next change, to deduplicated changes including deletes."""
    return with_window_measures(deduped_df, keys, [lsn], valid_to=lead(committed_at))


def to_scd2_versions(
    changes_df: DataFrame,
    keys: Sequence[str],
    lsn: str = LSN,
    committed_at: str = "cdc_source_ts",
    delete_flag: str = "is_deleted",
) -> DataFrame:
    """Drop deletes and add `version_key`, `valid_from` and `is_current`. The input must already have `valid_to`."""
    return changes_df.filter(~F.col(delete_flag)).withColumns(
        {
            "version_key": F.md5(F.concat_ws("|", *keys, lsn)),
            "valid_from": F.col(committed_at),
            "is_current": F.isnull("valid_to"),
        }
    )


def scd2_from_changes(
    changes_df: DataFrame, keys: Sequence[str], order: Sequence[str] = CHANGE_ORDER
) -> DataFrame:
    """Build an SCD Type 2 history in which each committed version is valid until the key's next change.

    A delete closes the previous version without adding a row, so a later insert leaves a gap.
    """
    lsn = order[0]
    deduped_df = get_latest_records(
        filter_valid_changes(changes_df, keys, lsn), [*keys, lsn], order
    )
    return to_scd2_versions(with_valid_to(deduped_df, keys, lsn), keys, lsn)
