"""Predict which captured transactions are likely to break, using features available at transaction time.

The model is multiplicative: a base rate times one factor each for merchant category, currency, size band
and account. Each factor is the ratio of observed breaks to the breaks expected from the preceding features.
Factors are stored as tables, so the model scales to any number of accounts, training takes one aggregation
per feature, and analysts can explain each transaction's score.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.skew import join_lookup
from tallyloom.runtime import materialize
from tallyloom.sources.stored import StoredTable

# Ledger columns that the reconciliation must pass through. Its `currency` column may come from the settlement.
NEEDED_COLUMNS = ("merchant_category", "ledger_currency")

# Pseudocounts added to both observed and expected breaks, shrinking factors towards 1 when data is sparse.
PRIOR_BREAKS = {
    "merchant_category": 2,
    "ledger_currency": 4,
    "size_band": 6,
    "account_id": 8,
}


class RiskModel:
    """A break risk model persisted under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.overall = StoredTable(spark, f"{path}/overall")
        self.factors = {
            feature: StoredTable(spark, f"{path}/by_{feature}")
            for feature in PRIOR_BREAKS
        }

    def train(self, reconciled: DataFrame) -> None:
        """Train on reconciled rows with `is_break` as the label, overwriting the saved model."""
        count_aggs = F.count("*").alias("transactions"), F.count_if("is_break").alias(
            "breaks"
        )
        segments = materialize(
            _with_size_band(reconciled).groupBy(*PRIOR_BREAKS).agg(*count_aggs)
        )
        base_rate_expr = "(coalesce(sum(breaks), 0) + 0.5D) / (coalesce(sum(transactions), 0) + 1) AS rate"
        base_rate = (
            self.overall.replace(segments.selectExpr(base_rate_expr)).first().rate
        )

        segments = segments.withColumn("expected", F.col("transactions") * base_rate)
        for feature, prior in PRIOR_BREAKS.items():
            factor = F.expr(
                f"(sum(breaks) + {prior}) / (sum(expected) + {prior}) AS factor"
            )
            self.factors[feature].replace(
                segments.filter(F.isnotnull(feature)).groupBy(feature).agg(factor)
            )
            segments = self._scaled(segments, feature)

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add `break_probability`. Feature values that are null or unseen in training leave the rate unchanged."""
        scored = _with_size_band(transactions).withColumn(
            "expected", F.lit(self.overall.read().first().rate)
        )
        for feature in PRIOR_BREAKS:
            scored = self._scaled(scored, feature)
        return scored.select(
            *transactions.columns, F.expr("-expm1(-expected) AS break_probability")
        )

    def _scaled(self, df: DataFrame, feature: str) -> DataFrame:
        with_factor = join_lookup(df, self.factors[feature].read(), [feature])
        return with_factor.withColumn(
            "expected", F.expr("expected * coalesce(factor, 1)")
        ).drop("factor")


def _with_size_band(df: DataFrame) -> DataFrame:
    return df.withColumn("size_band", F.expr("floor(log1p(abs(ledger_amount)))"))
