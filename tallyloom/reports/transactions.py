"""Reports on transaction lifecycles and on transactions excluded from the reconciliation."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.money import cast_money
from tallyloom.functions.times import MICROS_PER_HOUR, MICROS_PER_MILLI, units_between
from tallyloom.models.ledger import (
    KEY,
    build_transaction_lifecycles,
    build_transaction_versions,
)
from tallyloom.models.reconciliation import rollup_settlements
from tallyloom.operators.ordered import with_window_measures, lag
from tallyloom.operators.quantiles import exact_percentiles
from tallyloom.runtime import materialize


def status_transitions(changes: DataFrame) -> DataFrame:
    """Count the transitions between each pair of states, with exact percentiles of their durations."""
    states = build_transaction_versions(changes).selectExpr(
        *KEY, "cdc_lsn", "valid_from", "if(is_deleted, 'deleted', status) AS state"
    )
    with_previous = with_window_measures(
        states, KEY, ["cdc_lsn"], before=lag(F.struct("state", "valid_from"))
    )
    transitions = with_previous.filter("before IS NOT NULL").select(
        *KEY,
        F.expr("struct(before.state AS from_state, state AS to_state) AS move"),
        units_between("before.valid_from", "valid_from", MICROS_PER_MILLI).alias(
            "millis"
        ),
    )
    transitions = materialize(transitions)
    counts = transitions.groupBy("move").agg(
        F.count("*").alias("transitions"),
        F.count_distinct(*KEY).alias("transactions"),
        F.max("millis").alias("max_ms"),
    )
    durations = exact_percentiles(
        transitions, ["move"], "millis", median_ms=50, p95_ms=95
    )
    summary = counts.join(durations, "move", "left")
    return summary.select(
        "move.*", "transitions", "transactions", "median_ms", "p95_ms", "max_ms"
    )


def _with_settlements(lifecycles: DataFrame, lines: DataFrame) -> DataFrame:
    return lifecycles.join(rollup_settlements(lines), KEY, "left").fillna(
        {"settlement_count": 0}
    )


def deleted_transactions(changes: DataFrame, lines: DataFrame) -> DataFrame:
    """Return transactions whose latest change is a delete, with any settled amounts."""
    return _with_settlements(
        build_transaction_lifecycles(changes).filter("is_deleted"), lines
    ).select(
        *KEY,
        "account_id",
        "amount",
        "currency",
        "status",
        F.col("changed_at").alias("deleted_at"),
        F.expr("versions - 1 AS earlier_versions"),
        "settlement_count",
        cast_money(F.col("settled_amount")).alias("settled_amount"),
    )


def stale_pending(changes: DataFrame, lines: DataFrame, as_of: date) -> DataFrame:
    """Return pending transactions dated before `as_of`. A settlement for one suggests a lost CDC event."""
    pending = build_transaction_lifecycles(changes).filter(
        "NOT is_deleted AND status = 'pending'"
    )
    return _with_settlements(
        pending.filter(F.col("transaction_date") < as_of), lines
    ).select(
        *KEY,
        "account_id",
        "amount",
        "currency",
        "transaction_date",
        F.datediff(F.lit(as_of), "transaction_date").alias("age_days"),
        F.col("versions").alias("change_count"),
        F.expr("settlement_count > 0 AS has_settlement"),
    )


def refunds_after_settlement(changes: DataFrame, lines: DataFrame) -> DataFrame:
    """Return transactions that were first refunded after the processor had settled them."""
    refunded = build_transaction_lifecycles(changes).filter(
        "NOT is_deleted AND status = 'refunded'"
    )
    late_refunds = _with_settlements(refunded, lines).filter(
        "refunded_at > first_settled_at"
    )
    hours_after = units_between(
        "first_settled_at", "refunded_at", MICROS_PER_HOUR
    ).alias("hours_after")
    return late_refunds.select(
        *KEY,
        "account_id",
        "amount",
        "currency",
        "first_settled_at",
        "refunded_at",
        hours_after,
    )
