"""Estimate the fee schedule that the processor actually applied."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.line_fit import fit_lines

# A fit's mean absolute error is guaranteed to be within this tolerance (a fifth of a cent) of the optimum.
TOLERANCE = 0.002


def fit_fee_parameters(
    settlements: DataFrame, keys: Sequence[str], tolerance: float = TOLERANCE
) -> DataFrame:
    """Fit the fee rate and fixed fee per group. Minimising absolute error makes the fit robust to outliers."""
    charges = settlements.filter("amount > 0").dropna(subset=["fee", *keys])
    return fit_lines(charges, keys, "amount", "fee", tolerance).selectExpr(
        *keys,
        "points AS line_count",
        "slope AS fee_rate",
        "intercept AS fixed_fee",
        "mean_abs_error"
    )


def fit_fee_schedule(settlements: DataFrame) -> DataFrame:
    """Fit the fee parameters per currency and week. Weeks start on Monday."""
    with_week_start = settlements.withColumn(
        "week_start", F.date_sub("batch_date", F.weekday("batch_date"))
    )
    return fit_fee_parameters(with_week_start, ["currency", "week_start"])
