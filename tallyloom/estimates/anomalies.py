"""Anomaly detection for matched settlements that pass the break rules but are outliers for their account."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.estimates.fees import fit_fee_parameters
from tallyloom.functions.labels import concat_matching_labels
from tallyloom.functions.money import cast_money_total
from tallyloom.models.reconciliation import MATCHED
from tallyloom.operators.skew import join_lookup
from tallyloom.runtime import materialize

# Settlement columns that the reconciliation must pass through.
REQUIRED_COLUMNS = ("settled_currency", "fee")

# Minimum number of other settlements an account needs before the amount and currency checks apply.
MIN_HISTORY = 10

# Z-score threshold for a log amount, relative to the account's other settlements.
# The standard deviation is floored at MIN_SPREAD, so an account with constant amounts is allowed some variation.
AMOUNT_DEVIATION_THRESHOLD = 3.5
MIN_SPREAD = 0.5

# A currency or lag is anomalous if it occurs in less than this share of the account's other settlements.
RARE_SHARE_THRESHOLD = 0.01

# A fee is anomalous if its difference from the expected fee exceeds both the absolute and relative tolerances.
FEE_ABS_TOLERANCE = 0.02
FEE_REL_TOLERANCE = 0.02


def detect_settlement_anomalies(reconciliation: DataFrame) -> DataFrame:
    """Return the matched settlements flagged for review, with their `reasons` and expected values.

    - amount: an outlier relative to the account's other amounts.
    - currency: a settlement currency that is rare for the account.
    - timing: the batch date differs from the transaction date by a lag that is rare for the account.
    - fee: differs from the pricing fitted for that batch and currency, so a price change is not flagged.

    Account baselines are leave-one-out, so an outlier cannot mask itself by skewing its own baseline.
    """
    matched = reconciliation.filter(F.col("break_type") == MATCHED).selectExpr(
        "transaction_id",
        "account_id",
        "business_date",
        "batch_date",
        "settled_currency AS currency",
        "settled_amount AS amount",
        "fee",
        "datediff(batch_date, transaction_date) AS lag_days",
        "ln(settled_amount) AS size",
    )
    matched = materialize(matched)
    baseline_aggs = {
        ("account_id",): [
            F.expr("count(*) - 1 AS others"),
            F.expr("count(size) - 1 AS other_sizes"),
            F.expr("sum(size) AS sizes"),
            F.expr("sum(size * size) AS squares"),
        ],
        ("account_id", "currency"): [F.expr("count(*) - 1 AS same_currency")],
        ("account_id", "lag_days"): [F.expr("count(*) - 1 AS same_lag")],
    }
    batch_keys = ["batch_date", "currency"]
    enriched = join_lookup(matched, fit_fee_parameters(matched, batch_keys), batch_keys)
    for keys, aggregates in baseline_aggs.items():
        enriched = join_lookup(enriched, matched.groupBy(*keys).agg(*aggregates), keys)

    enriched = enriched.selectExpr(
        "*",
        "try_divide(sizes - size, other_sizes) AS usual_size",
        "sqrt(greatest(try_divide(squares - size * size, other_sizes) - usual_size * usual_size, 0)) AS spread",
        f"try_divide(size - usual_size, greatest(spread, {MIN_SPREAD})) AS amount_deviations",
        "amount * fee_rate + fixed_fee AS usual_fee",
    )
    rules = {
        "amount": f"other_sizes >= {MIN_HISTORY} AND abs(amount_deviations) > {AMOUNT_DEVIATION_THRESHOLD}",
        "currency": f"others >= {MIN_HISTORY} AND same_currency < others * {RARE_SHARE_THRESHOLD}",
        "timing": f"lag_days != 0 AND same_lag <= others * {RARE_SHARE_THRESHOLD}",
        "fee": f"abs(fee - usual_fee) > greatest({FEE_ABS_TOLERANCE}, abs(usual_fee) * {FEE_REL_TOLERANCE})",
    }
    flagged = enriched.withColumn(
        "reasons",
        concat_matching_labels({name: F.expr(rule) for name, rule in rules.items()}),
    )
    return flagged.filter("reasons != ''").select(
        "transaction_id",
        "account_id",
        "business_date",
        "reasons",
        "currency",
        "amount",
        cast_money_total(F.exp("usual_size")).alias("usual_amount"),
        F.round("amount_deviations", 2).alias("amount_deviations"),
        "fee",
        cast_money_total(F.col("usual_fee")).alias("usual_fee"),
        "lag_days",
        F.col("others").alias("other_settlements"),
    )
