"""Skew-aware window functions that stay parallel when one key holds a large share of the rows.

A standard window sends all rows for a key to one task. Here, hot keys are range-partitioned into slices by sort
order, the window runs within each slice, and a one-row summary per slice carries values across slice boundaries:

    with_window_measures(changes_df, ["account_id"], ["cdc_lsn"], version_no=position(), valid_to=lead("cdc_source_ts"))

The result is identical to that of a standard window, which is used when there are no hot keys.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyloom.operators.ranges import descending_powers
from tallyloom.operators.skew import hot_keys
from tallyloom.runtime import materialize, is_small_input

_BRANCHING_FACTOR = 16


class WindowMeasure(Protocol):
    """A window function that can be computed slice by slice."""

    def summary(self, place: Column) -> Column:
        """Aggregate one slice, ordered by the sort key `place`, into the summary needed by other slices."""

    def carry(self, summary: Column, slices_window: WindowSpec) -> Column:
        """Compute the value carried into each slice from the summaries of the key's other slices."""

    def over(self, rows: WindowSpec, carry: Column | None = None) -> Column:
        """Evaluate the measure for each row of a slice, or of the whole key if `carry` is None."""


@dataclass(frozen=True)
class _OffsetMeasure:
    value: Column | str
    shift: Callable[[Column], Column]
    edge_row: Callable[[Column, Column], Column]

    def _boxed(self) -> Column:
        """Wrap the value in an array to distinguish a null value from having no adjacent row in the slice."""
        return F.array(self.value)

    def summary(self, place: Column) -> Column:
        return self.edge_row(self._boxed(), place)

    def carry(self, summary: Column, slices_window: WindowSpec) -> Column:
        return self.shift(summary).over(slices_window)

    def over(self, rows: WindowSpec, carry: Column | None = None) -> Column:
        if carry is None:
            return self.shift(self.value).over(rows)
        return F.coalesce(self.shift(self._boxed()).over(rows), carry)[0]


@dataclass(frozen=True)
class _RunningMeasure:
    value: Column | str
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    def summary(self, place: Column) -> Column:
        return self.aggregate(self.value)

    def carry(self, summary: Column, slices_window: WindowSpec) -> Column:
        return self.aggregate(summary).over(
            slices_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def over(self, rows: WindowSpec, carry: Column | None = None) -> Column:
        running_value = self.aggregate(self.value).over(
            rows.rowsBetween(Window.unboundedPreceding, 0)
        )
        return running_value if carry is None else self.combine(running_value, carry)


def lag(value: Column | str) -> WindowMeasure:
    """Return the value from the key's previous row, or null for its first row."""
    return _OffsetMeasure(value, F.lag, F.max_by)


def lead(value: Column | str) -> WindowMeasure:
    """Return the value from the key's next row, or null for its last row."""
    return _OffsetMeasure(value, F.lead, F.min_by)


def running_sum(value: Column | str) -> WindowMeasure:
    """Return the running sum per key through the current row, ignoring nulls."""
    return _RunningMeasure(
        value,
        F.sum,
        lambda slice_sum, carry: F.coalesce(slice_sum + carry, slice_sum, carry),
    )


def running_min(value: Column | str) -> WindowMeasure:
    """Return the running minimum per key through the current row, ignoring nulls."""
    return _RunningMeasure(value, F.min, F.least)


def running_max(value: Column | str) -> WindowMeasure:
    """Return the running maximum per key through the current row, ignoring nulls."""
    return _RunningMeasure(value, F.max, F.greatest)


def position() -> WindowMeasure:
    """Return the 1-based row number within each key as a 64-bit integer."""
    return running_sum(F.lit(1))


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add each measure as a column, computed per key in ascending `order`, nulls first.

    Null keys form their own partition. `order` should be unique per key, since tied rows cannot be split across slices.
    Unless the input is small, this call checkpoints it and probes it for hot keys.
    """
    return with_chained_window_measures(rows, keys, order, measures)


def with_chained_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *steps: Mapping[str, WindowMeasure],
) -> DataFrame:
    """Like `with_window_measures`, but each step can use columns from earlier steps. Hot keys are detected once."""
    if not is_small_input(rows):
        rows = materialize(rows)
        boundaries_df = hot_keys(
            rows, keys, F.sort_array(F.collect_list(F.struct(*order))).alias("_cuts")
        )
        if max_boundaries := boundaries_df.agg(F.max("_hits")).first()[0]:
            rows = _assign_slices(rows, keys, order, boundaries_df, max_boundaries)
            for measures in steps:
                rows = _compute_across_slices(rows, keys, order, measures)
            return rows.drop("_key", "_slice")
    key_window = Window.partitionBy(*keys).orderBy(*order)
    for measures in steps:
        rows = rows.withColumns(
            {name: measure.over(key_window) for name, measure in measures.items()}
        )
    return rows


def _assign_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    boundaries_df: DataFrame,
    max_boundaries: int,
) -> DataFrame:
    """Add `_key` (null unless the key is hot) and `_slice` (the number of the key's boundaries at or before the row).

    The slice index is resolved one digit per join, most significant first. Joining all of a key's
    boundaries at once would make Spark copy thousands of them for every row.
    """
    indexed_df = boundaries_df.select("_key", F.posexplode("_cuts")).selectExpr(
        "_key", "pos + 1 AS number", "col AS cut"
    )
    boundary_count_expr = "coalesce(array_size(filter(_cuts, cut -> cut <= _place)), 0)"
    sliced_df = rows.join(
        F.broadcast(boundaries_df.select("_key")),
        F.struct(*keys) == F.col("_key"),
        "left",
    )
    sliced_df = sliced_df.withColumns({"_slice": F.lit(0), "_place": F.struct(*order)})
    for stride in descending_powers(max_boundaries, _BRANCHING_FACTOR):
        offset_expr = f"number % {stride * _BRANCHING_FACTOR}"
        branches_df = (
            indexed_df.filter(f"number % {stride} = 0 AND {offset_expr} > 0")
            .groupBy("_key", F.expr(f"number - {offset_expr} AS _slice"))
            .agg(F.collect_list("cut").alias("_cuts"))
        )
        sliced_df = sliced_df.join(F.broadcast(branches_df), ["_key", "_slice"], "left")
        sliced_df = sliced_df.withColumn(
            "_slice", F.expr(f"_slice + {stride} * {boundary_count_expr}")
        ).drop("_cuts")
    return sliced_df.drop("_place")


def _compute_across_slices(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    summaries_df = (
        sliced_df.filter("_key IS NOT NULL")
        .groupBy("_key", "_slice")
        .agg(
            *[
                measure.summary(F.struct(*order)).alias(name)
                for name, measure in measures.items()
            ]
        )
    )
    slices_window = Window.partitionBy("_key").orderBy("_slice")
    carry_columns = [
        measure.carry(F.col(name), slices_window).alias(name)
        for name, measure in measures.items()
    ]
    # A key with n boundaries has n + 1 slices, so the size of the hot-key probe also bounds this broadcast.
    carry_df = F.broadcast(
        summaries_df.select("_key", "_slice", F.struct(*carry_columns).alias("_carry"))
    )

    rows_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    measure_columns = {
        name: measure.over(rows_window, F.col("_carry")[name])
        for name, measure in measures.items()
    }
    return (
        sliced_df.join(carry_df, ["_key", "_slice"], "left")
        .withColumns(measure_columns)
        .drop("_carry")
    )
