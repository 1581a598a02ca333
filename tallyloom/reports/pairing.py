"""Match orphan settlements to missing settlements that are probably the same payment with an incorrect id.

Matching is greedy: smallest day gap first, then by missing id, then by orphan id. Candidate pairs are never
generated. Instead, breaks are grouped by currency, amount and day. At a given gap, each group of missing rows
corresponds to exactly one group of orphans, and their unmatched rows are paired in id order. Group sizes
therefore determine which ranks are paired, and the ids are joined back by rank afterwards.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.models.reconciliation import MISSING, ORPHAN
from tallyloom.operators.ordered import with_window_measures, position
from tallyloom.operators.ranges import repeat_rows
from tallyloom.runtime import materialize

MAX_DAY_GAP = 3

_MATCH_KEYS = ["currency", "amount"]


def pair_orphans_with_missing(
    reconciliation_df: DataFrame, max_day_gap: int = MAX_DAY_GAP
) -> DataFrame:
    """Match missing rows one-to-one on currency and amount to orphans dated up to `max_day_gap` days later."""
    breaks_df = reconciliation_df.filter(
        F.col("break_type").isin(MISSING, ORPHAN)
    ).selectExpr(
        "break_type",
        "currency",
        "amount_at_risk AS amount",
        "unix_date(business_date) AS day",
        "transaction_id",
    )
    partition_cols = ["break_type", *_MATCH_KEYS, "day"]
    ranked_df = materialize(
        with_window_measures(
            breaks_df.dropna(subset=_MATCH_KEYS),
            partition_cols,
            ["transaction_id"],
            rank=position(),
        )
    )

    def select_breaks(break_type: str, prefix: str) -> DataFrame:
        filtered_df = ranked_df.filter(F.col("break_type") == break_type)
        return filtered_df.selectExpr(
            *_MATCH_KEYS,
            f"day AS {prefix}_day",
            f"rank AS {prefix}_rank",
            f"transaction_id AS {prefix}_id",
        )

    rank_pairs_df = repeat_rows(
        _allocate_pairs(ranked_df, max_day_gap), "pairs", "pair_no"
    ).selectExpr(
        *_MATCH_KEYS,
        "day_gap",
        "day AS missing_day",
        "day + day_gap AS orphan_day",
        "missing_used + pair_no AS missing_rank",
        "orphans_used + pair_no AS orphan_rank",
    )
    return (
        rank_pairs_df.join(
            select_breaks(MISSING, "missing"),
            [*_MATCH_KEYS, "missing_day", "missing_rank"],
        )
        .join(
            select_breaks(ORPHAN, "orphan"), [*_MATCH_KEYS, "orphan_day", "orphan_rank"]
        )
        .select("missing_id", "orphan_id", *_MATCH_KEYS, "day_gap")
    )


def _allocate_pairs(ranked_df: DataFrame, max_day_gap: int) -> DataFrame:
    """For each group of missing rows and day gap, count `pairs` and the rows on each side matched at smaller gaps.

    Each window partition holds one row per day with breaks for that currency and amount.
    """
    groups_df = ranked_df.groupBy(*_MATCH_KEYS, "day").agg(
        F.count_if(F.col("break_type") == MISSING).alias("missing"),
        F.count_if(F.col("break_type") == ORPHAN).alias("orphans"),
        F.lit(0).alias("missing_used"),
        F.lit(0).alias("orphans_used"),
    )
    date_window = Window.partitionBy(*_MATCH_KEYS).orderBy("day")
    gaps = range(max_day_gap + 1)
    for gap in gaps:
        lead_window = date_window.rangeBetween(gap, gap)
        lag_window = date_window.rangeBetween(-gap, -gap)
        unmatched_orphans = F.coalesce(
            F.sum(F.expr("orphans - orphans_used")).over(lead_window), F.lit(0)
        )
        allocation = F.struct(
            F.lit(gap).alias("day_gap"),
            F.least(F.expr("missing - missing_used"), unmatched_orphans).alias("pairs"),
            "missing_used",
            F.sum("orphans_used").over(lead_window).alias("orphans_used"),
        )
        pair_count = F.col(f"gap_{gap}.pairs")
        groups_df = groups_df.withColumn(f"gap_{gap}", allocation).withColumns(
            {
                "missing_used": F.col("missing_used") + pair_count,
                "orphans_used": F.col("orphans_used")
                + F.coalesce(F.sum(pair_count).over(lag_window), F.lit(0)),
            }
        )
    return groups_df.select(
        *_MATCH_KEYS, "day", F.inline(F.array(*[f"gap_{gap}" for gap in gaps]))
    )
