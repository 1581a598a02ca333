"""Helpers for generating date and number ranges."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_NUMBERS_PER_BLOCK = 1_024


def date_range_array(start_date: Column, end_date: Column) -> Column:
    """Return an array of dates from `start_date` to `end_date` inclusive, or null if the range is empty."""
    return F.when(start_date <= end_date, F.sequence(start_date, end_date))


def build_date_spine(
    spark: SparkSession, start_date: date, end_date: date, output_col: str
) -> DataFrame:
    """Return one row per date from `start_date` to `end_date` inclusive."""
    offsets = spark.range(max((end_date - start_date).days + 1, 0), numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias(output_col)
    )


def descending_powers(limit: int, base: int) -> list[int]:
    """Return the powers of `base` in descending order, from the largest not exceeding `limit` down to 1."""
    return (
        [*(base * power for power in descending_powers(limit // base, base)), 1]
        if limit >= base
        else [1]
    )


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row `count_col` times, numbering the copies from 1 in `index_col`.

    Long ranges are split into blocks and repartitioned first, so that no single task generates an entire range.
    """
    block_starts = F.expr(f"explode(sequence(1L, {count_col}, {_NUMBERS_PER_BLOCK}))")
    blocks = df.filter(F.col(count_col) > 0).withColumn("_start", block_starts)
    indices = F.expr(
        f"explode(sequence(_start, least(_start + {_NUMBERS_PER_BLOCK - 1}, {count_col})))"
    )
    repartitioned = blocks.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *blocks.columns
    )
    return repartitioned.withColumn(index_col, indices).drop("_start")
