"""Per-group least absolute deviations (LAD) regression with a bounded optimality gap.

Uses the aggregate-and-disaggregate method (Park and Klabjan, 2016). In each iteration, Spark bins a group's points
into a bounded number of cells. Averaging points can only reduce absolute error, so the optimal fit to the
cell means gives a lower bound on the error of any line. No cell spans both sides of a previous candidate line, so the
same cells give those candidates' exact errors. A group converges when its best error is within tolerance of the bound.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.skew import join_lookup
from tallyloom.runtime import materialize

# Pickle the solver code with the task so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_ITERATIONS = 60

_FIT_SCHEMA = "tried array<array<double>>, slope double, intercept double, mean_abs_error double, slack double"


def fit_lines(
    points_df: DataFrame, keys: Sequence[str], x: str, y: str, tolerance: float
) -> DataFrame:
    """Regress `y` on `x` per group, returning the `points` count, `slope`, `intercept` and `mean_abs_error`.

    The error is within `tolerance` of the optimum. Keys and coordinates must not be null. Groups
    with only one distinct `x` are omitted because their slope is undefined.
    """
    coordinates = [
        F.col(x).cast("double").alias("x"),
        F.col(y).cast("double").alias("y"),
    ]
    weighted_df = materialize(
        points_df.groupBy(*keys, *coordinates).agg(F.count("*").alias("weight"))
    )
    initial_fit = F.array(
        F.array(F.regr_slope("y", "x"), F.regr_intercept("y", "x"))
    ).alias("tried")
    pending_df = (
        weighted_df.groupBy(*keys)
        .agg(initial_fit, F.expr("min(x) < max(x) AS varies"))
        .where("varies")
    )

    key_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in weighted_df.select(*keys).dtypes
    )
    result_df = None
    for _ in range(MAX_ITERATIONS):
        cells = _bin_points(
            join_lookup(weighted_df, pending_df.select(*keys, "tried"), keys, "inner"),
            keys,
            tolerance,
        )
        fits_df = materialize(
            cells.groupBy(*keys).applyInPandas(
                _refit_group, f"{key_schema}, points long, {_FIT_SCHEMA}"
            )
        )
        converged_df = fits_df.where(F.col("slack") <= tolerance).drop("tried", "slack")
        result_df = result_df.unionByName(converged_df) if result_df else converged_df
        pending_df = fits_df.where(F.col("slack") > tolerance)
        if pending_df.isEmpty():
            return result_df
    raise ArithmeticError(
        f"Some lines were not within {tolerance} of the best after {MAX_ITERATIONS} passes."
    )


def _bin_points(
    points_df: DataFrame, keys: Sequence[str], tolerance: float
) -> DataFrame:
    """Average points by their residual sign for each candidate and by log-scale bins of x and the latest residual."""
    residuals_df = points_df.withColumn(
        "residuals", F.expr("transform(tried, line -> y - line[0] * x - line[1])")
    )
    cell_expr = f"""struct(
        transform(residuals, residual -> residual > 0),
        floor(3 * asinh(x)),
        floor(asinh(element_at(residuals, -1) / {tolerance}))
    ) AS cell"""
    weighted_means = [
        F.expr(f"sum({name} * weight) / sum(weight) AS {name}") for name in ("x", "y")
    ]
    return (
        residuals_df.groupBy(*keys, "tried", F.expr(cell_expr))
        .agg(*weighted_means, F.sum("weight").alias("weight"))
        .drop("cell")
    )


def _refit_group(key: tuple[object, ...], cells: pd.DataFrame) -> pd.DataFrame:
    """Return a group's best fit so far, its optimality gap and the next candidate line."""
    x, y, weights = (cells[name].to_numpy(float) for name in ("x", "y", "weight"))

    def mean_abs_error(line: Sequence[float]) -> float:
        return np.average(np.abs(y - line[0] * x - line[1]), weights=weights)

    candidates = [list(line) for line in cells["tried"].iloc[0]]
    best_fit = min(candidates, key=mean_abs_error)
    next_candidate = _fit_weighted_lad(x, y, weights)
    optimality_gap = mean_abs_error(best_fit) - mean_abs_error(next_candidate)
    return pd.DataFrame(
        [
            [
                *key,
                cells["weight"].sum(),
                [*candidates, next_candidate],
                *best_fit,
                mean_abs_error(best_fit),
                optimality_gap,
            ]
        ]
    )


def _fit_weighted_lad(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> list[float]:
    """Fit a weighted LAD line by ternary search over the slope.

    For any slope, the optimal intercept is a weighted median, and the resulting error is convex in the slope.
    """

    def evaluate_slope(asinh_slope: float) -> tuple[float, float, float]:
        slope = np.sinh(asinh_slope)
        offsets = y - slope * x
        sorted_indices = np.argsort(offsets)
        intercept = offsets[
            sorted_indices[
                np.searchsorted(np.cumsum(weights[sorted_indices]), weights.sum() / 2)
            ]
        ]
        return np.abs(offsets - intercept) @ weights, slope, intercept

    low, high = -30.0, 30.0
    for _ in range(100):
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        # Prefer the flatter slope on ties, such as when all cells have the same x.
        if (evaluate_slope(left)[0], abs(left)) < (
            evaluate_slope(right)[0],
            abs(right),
        ):
            high = right
        else:
            low = left
    return list(evaluate_slope(low)[1:])
