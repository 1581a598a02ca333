"""Point-in-time lookups against a version history, without a range join.

A range join compares every fact with every version of the same key, which is quadratic for hot keys.
Instead, `flatten_versions` resolves overlaps first, so `as_of_join` needs only one ordered pass.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.ordered import (
    with_window_measures,
    lead,
    position,
    running_max,
)
from tallyloom.operators.ranges import descending_powers
from tallyloom.runtime import materialize

# Each pass of `_resolve_version_per_step` splits a step range into at most `_FAN_OUT + 1` segments.
_FAN_OUT = 32


def flatten_versions(
    versions: DataFrame, keys: Sequence[str], priority_col: str
) -> DataFrame:
    """Split versions into non-overlapping intervals, keeping the highest `priority_col` where they overlap.

    A version is valid over [`valid_from`, `valid_to`); a null `valid_to` is open-ended. Versions with a null
    start or an empty or reversed interval are dropped. `priority_col` must be unique within a key.
    The result has the same columns as the input.
    """
    value_cols = [
        name
        for name in versions.columns
        if name not in (*keys, priority_col, "valid_from", "valid_to")
    ]
    valid_versions = versions.filter(
        "valid_from < valid_to OR (valid_from IS NOT NULL AND valid_to IS NULL)"
    )
    boundaries = valid_versions.select(
        *keys,
        priority_col,
        F.struct(priority_col, *value_cols).alias("version"),
        F.explode(F.array("valid_from", "valid_to")).alias("valid_from"),
    ).withColumn("never", F.isnull("valid_from"))

    # A step spans two consecutive boundaries of a key. A version covers the steps between its start and end.
    order_by = ["never", "valid_from", priority_col]
    steps = materialize(
        with_window_measures(
            boundaries, keys, order_by, step=position(), valid_to=lead("valid_from")
        )
    )
    step_ranges = steps.groupBy(*keys, "version").agg(
        F.min("step").alias("step"), F.max("step").alias("stop")
    )
    return (
        steps.filter("valid_from IS DISTINCT FROM valid_to")
        .select(*keys, "step", "valid_from", "valid_to")
        .join(
            _resolve_version_per_step(materialize(step_ranges), keys), [*keys, "step"]
        )
        .select(*keys, "valid_from", "valid_to", "version.*")
        .select(*versions.columns)
    )


def _resolve_version_per_step(step_ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the highest-priority version covering each step, given each version's range [`step`, `stop`).

    Long ranges are split on a progressively finer grid. Segments that fill the same grid cell are reduced to the
    highest version before the next split, so the cost scales with the number of ranges rather than their overlap.
    """
    max_length = step_ranges.selectExpr("max(stop - step)").first()[0] or 1
    segments = step_ranges.filter("stop - step > 1")
    for width in descending_powers(max_length - 1, _FAN_OUT):
        cells = segments.withColumn(
            "cell",
            F.expr(f"explode(sequence(step div {width}, (stop - 1) div {width}))"),
        )
        segments = cells.selectExpr(
            *keys,
            "version",
            f"greatest(step, cell * {width}) AS step",
            f"least(stop, (cell + 1) * {width}) AS stop",
        )
        if width == 1:
            segments = segments.unionByName(step_ranges.filter("stop - step = 1"))
        else:
            segments = segments.groupBy(*keys, "step", "stop").agg(
                F.max("version").alias("version")
            )
    return segments.groupBy(*keys, "step").agg(F.max("version").alias("version"))


def as_of_join(
    facts: DataFrame, intervals: DataFrame, keys: Sequence[str], at: str, fact_id: str
) -> DataFrame:
    """Enrich each fact with the value columns of its key's interval containing timestamp `at`, or nulls if none does.

    `intervals` must not overlap; see `flatten_versions`. `fact_id` must be unique, so that many facts with the
    same key and timestamp can be split across tasks. A null key or timestamp never matches.
    """
    value_cols = [
        name
        for name in intervals.columns
        if name not in (*keys, "valid_from", "valid_to")
    ]
    interval_starts = intervals.dropna(subset=list(keys)).select(
        *keys,
        F.col("valid_from").alias(at),
        F.struct("valid_from", "valid_to", *value_cols).alias("_starting"),
    )
    events = facts.withColumn("_is_fact", F.lit(True)).unionByName(
        interval_starts, allowMissingColumns=True
    )
    filled = with_window_measures(
        events, keys, [at, "_is_fact", fact_id], _stretch=running_max("_starting")
    ).filter("_is_fact")
    active_interval = F.when(
        F.isnull("_stretch.valid_to") | (F.col("_stretch.valid_to") > F.col(at)),
        F.col("_stretch"),
    )
    return filled.select(
        *facts.columns, *[active_interval[name].alias(name) for name in value_cols]
    )
