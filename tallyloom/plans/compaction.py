"""Compact the raw change log while preserving the current state derived from it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.models.staging import SOURCE_TABLES, in_topic, stage_deliveries
from tallyloom.operators.changes import CHANGE_ORDER, get_latest_records
from tallyloom.runtime import run_concurrently
from tallyloom.sources.stored import StoredTable

_IS_VALID = "row_key IS NOT NULL AND cdc_lsn IS NOT NULL"


def compact_change_log(
    raw: DataFrame, cutoff_lsn: int, compacted: StoredTable, quarantine: StoredTable
) -> None:
    """Write the compacted log to `compacted`, and rows from unmodelled topics or without a key or LSN to `quarantine`.

    Retains one deduplicated delivery of every change after `cutoff_lsn`, plus each key's latest change at or
    before it, even if that is a delete. Records are copied unchanged, and `raw` is not modified.
    """
    deliveries = stage_deliveries(
        raw.withColumn("whole", F.col("record"))
    ).withColumnRenamed("whole", "record")
    # A key's changes at or before the cutoff share one deduplication group, so only the latest is retained.
    keyed = deliveries.filter(_IS_VALID).withColumn(
        "place", F.greatest("cdc_lsn", F.lit(cutoff_lsn))
    )
    retained = get_latest_records(
        keyed, ["source_table", "row_key", "place"], CHANGE_ORDER
    )

    other_topics = raw.filter(
        ~F.greatest(*[in_topic(table) for table in SOURCE_TABLES])
    )
    invalid = deliveries.filter(f"NOT ({_IS_VALID})").select(*raw.columns)
    run_concurrently(
        raw.sparkSession,
        lambda: compacted.replace(retained.select(*raw.columns)),
        lambda: quarantine.replace(invalid.unionByName(other_topics)),
    )
