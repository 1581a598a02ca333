"""The expected breaks injected by a drill, stored as JSON Lines partitioned by batch date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyloom.schemas import DATE, TEXT, layout
from tallyloom.sources.folders import clear_stale_day_partitions, daily_overwrite_writer

_SCHEMA = layout(transaction_id=TEXT, expected_break=TEXT, dt=DATE)


def write_answer_key(
    expected_breaks: DataFrame, root: str, day: date | None = None
) -> None:
    """Write `transaction_id` and `expected_break` by `batch_date`. Overwrite `day` or all days, even with no rows."""
    answer_key = expected_breaks.selectExpr(
        "transaction_id", "expected_break", "batch_date AS dt"
    )
    clear_stale_day_partitions(answer_key, root, day)
    daily_overwrite_writer(answer_key, "dt").json(root)


def read_answer_key(
    spark: SparkSession, root: str, as_arrays: bool = False
) -> DataFrame:
    """Read an answer key. With `as_arrays`, each file holds one JSON array instead of JSON Lines."""
    return (
        spark.read.schema(_SCHEMA)
        .json(root, multiLine=as_arrays)
        .withColumnRenamed("dt", "batch_date")
    )
