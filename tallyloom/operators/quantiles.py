"""Exact percentiles that scale to groups of any size."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.ordered import with_window_measures, running_sum
from tallyloom.operators.skew import join_lookup

# Histogram bands per factor of e. This keeps a group under 100,000 bands across the full range of doubles.
_BANDS_PER_FACTOR = 64


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value: str, **percents: int
) -> DataFrame:
    """Compute nearest-rank percentiles of the numeric column `value` per group, one column per percentile.

    Null values are ignored, but null keys form their own group. Spark's built-in exact percentile holds a whole group
    in one task, so this uses a histogram to locate each percentile's band and ranks only those bands' distinct values.
    `rows` is read twice, so it should be stored or checkpointed.
    """
    banded = rows.dropna(subset=[value]).select(
        F.struct(*keys).alias("_group"), _log_band(value).alias("_band"), value
    )
    candidates = join_lookup(
        banded,
        _find_percentile_bands(banded, percents.values()),
        ["_group", "_band"],
        "inner",
    )
    counts = candidates.groupBy(*candidates.columns).agg(F.count("*").alias("_count"))
    ranked = with_window_measures(
        counts, ["_group", "_band"], [value], _rank=running_sum("_count")
    )
    percentile_exprs = [
        F.min(
            F.when(F.expr(f"(_below + _rank) * 100 >= _size * {percent}"), F.col(value))
        ).alias(name)
        for name, percent in percents.items()
    ]
    return ranked.groupBy("_group").agg(*percentile_exprs).select("_group.*", *percents)


def _log_band(value: str) -> Column:
    """Map `value` to a log-scale histogram band. The mapping is monotonically non-decreasing."""
    number = F.col(value).cast("double")
    return F.rint(F.signum(number) * F.log1p(F.abs(number)) * _BANDS_PER_FACTOR)


def _find_percentile_bands(banded: DataFrame, percents: Iterable[int]) -> DataFrame:
    """Return the bands containing a percentile rank, with row counts of the group (`_size`) and lower bands (`_below`)."""
    by_group = Window.partitionBy("_group")
    histogram = banded.groupBy("_group", "_band").count()
    running_count = F.sum("count").over(by_group.orderBy("_band"))
    bands = histogram.withColumns(
        {
            "_size": F.sum("count").over(by_group),
            "_below": running_count - F.col("count"),
        }
    )
    predicates = (
        f"_size * {percent} BETWEEN _below * 100 AND (_below + count) * 100"
        for percent in percents
    )
    return bands.filter(" OR ".join(predicates)).drop("count")
