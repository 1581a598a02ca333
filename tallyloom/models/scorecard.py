"""Reconciliation metrics per business day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import safe_divide
from tallyloom.models.reconciliation import AWAITING, BREAK_TYPES, CLASSES, MATCHED

# Alert threshold for the daily break rate.
BREAK_RATE_LIMIT = 0.05


def daily_scorecard(
    reconciliation_df: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Compute counts by class, break rate and amount at risk, grouped by the `within` columns and business date.

    The break rate excludes transactions that are not yet due. Amounts are summed without currency conversion.
    """
    daily_totals_df = reconciliation_df.groupBy(*within, "business_date").agg(
        F.count("*").alias("transactions"),
        F.count_if("is_break").alias("breaks"),
        F.sum("amount_at_risk").alias("amount_at_risk"),
        *[
            F.expr(f"count_if(break_type = '{name}') AS {name.lower()}")
            for name in CLASSES
        ],
    )
    return daily_totals_df.select(
        *within,
        "business_date",
        "transactions",
        MATCHED.lower(),
        AWAITING.lower(),
        "breaks",
        *[name.lower() for name in BREAK_TYPES],
        safe_divide(
            F.col("breaks"), F.expr("transactions - awaiting_settlement")
        ).alias("break_rate"),
        "amount_at_risk",
    )
