"""Stream CDC messages from the broker to the landing zone."""

from pyspark.sql import DataFrame

from tallyloom.sources.broker import (
    OFFSET_COLUMNS,
    CAPTURED_TOPICS,
    select_topics,
    unwrap_changes,
)
from tallyloom.sources.landing import RECORDS_PER_FILE, as_offset_files
from tallyloom.sources.named_files import write_files
from tallyloom.streaming.job import StreamJob, for_each_batch


def land_changes(
    messages_df: DataFrame,
    root: str,
    checkpoint: str,
    topics: str = CAPTURED_TOPICS,
    records_per_file: int = RECORDS_PER_FILE,
    each_once: bool = False,
) -> StreamJob:
    """Build a job that writes CDC messages as flat JSON Lines, in hourly partitions with files named by offset.

    A replayed batch rewrites the same files, so a restart neither loses nor duplicates rows. A message that the
    source itself delivers twice is written twice, which is why each batch has its own subfolders. With `each_once`,
    the job instead keeps every message's topic, partition and offset in state and deduplicates on them.
    """
    records_df = unwrap_changes(select_topics(messages_df, topics))

    def write_batch(batch_df: DataFrame, label: str) -> None:
        write_files(
            as_offset_files(batch_df, records_per_file, None if each_once else label),
            root,
        )

    return for_each_batch(
        records_df.dropDuplicates(list(OFFSET_COLUMNS)) if each_once else records_df,
        write_batch,
        checkpoint,
    )
