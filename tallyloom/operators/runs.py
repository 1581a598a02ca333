"""Replay multiple daily runs in a single pass."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.times import first_visible_run_date, get_run_start_time


def cumulative_state_per_run(
    df: DataFrame,
    keys: Sequence[str],
    agg_funcs: Mapping[str, Callable[[str], Column]],
    first_run: date,
    last_run: date,
) -> DataFrame:
    """Compute cumulative aggregates per key and `run_date` over the rows loaded by the start of that run.

    `agg_funcs` maps each column to an aggregate that can be reapplied to partial results, such as sum or max.
    Rows are pre-aggregated by the first run they are visible to, so a window partition has at most one row per run.
    """
    visible = df.filter(F.col("loaded_at") <= get_run_start_time(last_run))
    partial_aggs = visible.groupBy(
        *keys, first_visible_run_date("loaded_at", first_run).alias("since")
    ).agg(*[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()])
    by_run = Window.partitionBy(*keys).orderBy("since")
    states = partial_aggs.select(
        *keys,
        "since",
        F.coalesce(F.date_sub(F.lead("since").over(by_run), 1), F.lit(last_run)).alias(
            "until"
        ),
        *[
            agg_func(name).over(by_run).alias(name)
            for name, agg_func in agg_funcs.items()
        ],
    )
    return states.select(
        *keys, F.explode(F.sequence("since", "until")).alias("run_date"), *agg_funcs
    )
