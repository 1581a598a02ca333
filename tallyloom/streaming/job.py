"""Run a streaming query, either until all available data is processed or continuously."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

TRIGGER_INTERVAL = "60 seconds"

_OPERATION_CHECK_CONF = "spark.sql.streaming.unsupportedOperationCheck"


@dataclass(frozen=True)
class StreamJob:
    """A stream and its sink. Progress is saved in `checkpoint`, so a recreated job resumes where it left off."""

    writer: DataStreamWriter
    checkpoint: str

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self._started(availableNow=True).awaitTermination()

    def keep_running(self, interval: str = TRIGGER_INTERVAL) -> StreamingQuery:
        """Process new data at every `interval` until the returned query is stopped."""
        return self._started(processingTime=interval)

    def _started(self, **trigger: bool | str) -> StreamingQuery:
        return (
            self.writer.trigger(**trigger)
            .option("checkpointLocation", self.checkpoint)
            .start()
        )


@dataclass(frozen=True)
class BatchWindowJob(StreamJob):
    """A job whose stream, defined in `spark`, intentionally applies a window function per micro-batch.

    Spark rejects window functions on streams because they cannot see earlier batches. The unsupported operation
    check is disabled only while this job starts, so it still applies to later streams in the session.
    """

    spark: SparkSession

    def _started(self, **trigger: bool | str) -> StreamingQuery:
        original_value = self.spark.conf.get(_OPERATION_CHECK_CONF)
        self.spark.conf.set(_OPERATION_CHECK_CONF, "false")
        try:
            return super()._started(**trigger)
        finally:
            self.spark.conf.set(_OPERATION_CHECK_CONF, original_value)


def for_each_batch(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, str], object],
    checkpoint: str,
    output_mode: str = "append",
) -> StreamJob:
    """Build a job that calls `batch_fn(batch_df, label)`. A replayed batch keeps its label, so the sink can skip it."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so a stream with a new checkpoint is not mistaken for a replay.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_fn(batch_df, f"{query_id}-{batch_id}")

    return StreamJob(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        checkpoint,
    )


def for_each_batch_idempotent(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    get_committed_labels: Callable[[], list[str]],
    checkpoint: str,
    output_mode: str,
) -> StreamJob:
    """Build a job that writes each batch of a stateful stream, unless its label is already committed.

    A replayed batch is still fully consumed, because Spark only commits state while the batch is being read.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if label in get_committed_labels():
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, label)

    return for_each_batch(stream_df, process_batch, checkpoint, output_mode)
