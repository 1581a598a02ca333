"""A keyed table backed by Spark's state store, so micro-batch cost scales with batch size rather than table size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.runtime import create_summary_df
from tallyloom.sources.appended import AppendOnlyTable
from tallyloom.sources.folders import Folder
from tallyloom.streaming.job import StreamJob, for_each_batch_idempotent

_PLACEHOLDER_QUERY_ID = "00000000-0000-0000-0000-000000000000"


class StateTable:
    """A table with one row per key, stored under `base_path`. Each micro-batch of `stream_df` is merged in on `keys`.

    `aggregations` maps each non-key column to `max`, `min` or, for integers, `sum`: the aggregates whose stored state
    equals their result. Each batch also applies `transform` to the rows it changed and appends them to the Parquet
    table `updates`, for consumers that read incrementally or cannot read a state store.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        keys: Sequence[str],
        aggregations: Mapping[str, Callable[[str], Column]],
        transform: Callable[[DataFrame], DataFrame],
        base_path: str,
    ):
        self._merged = stream_df.groupBy(*keys).agg(
            *[agg_fn(name).alias(name) for name, agg_fn in aggregations.items()]
        )
        self._values = list(aggregations)
        self._present = transform
        self._checkpoint = f"{base_path}/checkpoint"
        self.updates = AppendOnlyTable(
            stream_df.sparkSession,
            f"{base_path}/updates",
            transform(self._merged).schema,
        )

    def job(self) -> StreamJob:
        """Return the streaming job that keeps the table up to date."""

        def append_updates(batch_df: DataFrame, label: str) -> None:
            self.updates.append(self._present(batch_df), label)

        return for_each_batch_idempotent(
            self._merged,
            append_updates,
            self.updates.labels,
            self._checkpoint,
            "update",
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch by scanning the state store."""
        spark = self._merged.sparkSession
        if not Folder(spark, self._checkpoint).matches("commits/[0-9]*"):
            return self._present(create_summary_df(spark, [], self._merged.schema))
        # If this process has not run a stream, the state store coordinator only starts on a StreamingQueryManager call.
        spark.streams.get(_PLACEHOLDER_QUERY_ID)
        # State fields are named after their aggregate function, so names can collide. Cast to rename them by position.
        value_col = F.col("value").cast(
            self._merged.select(F.struct(*self._values)).dtypes[0][1]
        )
        state_df = (
            spark.read.format("statestore")
            .load(self._checkpoint)
            .withColumn("value", value_col)
        )
        return self._present(state_df.select("key.*", "value.*"))
