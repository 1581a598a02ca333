"""Root cause reports for reconciliation breaks, and checks for issues in matched rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.labels import matching_labels
from tallyloom.functions.money import cast_money_total
from tallyloom.models.reconciliation import DUPLICATE, MATCHED, ORPHAN
from tallyloom.models.staging import dedupe_settlement_lines
from tallyloom.operators.skew import join_lookup
from tallyloom.schemas import CAPTURED_STATUSES


def _normalized_transaction_id() -> Column:
    """Lowercase the transaction id and remove spaces and hyphens, since the processor is known to reformat ids."""
    return F.translate(F.lower("transaction_id"), " -", "").alias("loose_id")


def orphan_causes(
    reconciliation_df: DataFrame, transactions_df: DataFrame
) -> DataFrame:
    """Classify each orphan's cause: a deleted, pending or null-status transaction, a reformatted id, or unknown."""
    orphans_df = reconciliation_df.filter(F.col("break_type") == ORPHAN).select(
        "transaction_id",
        "business_date",
        "settled_amount",
        _normalized_transaction_id(),
    )
    state_sql = "CASE WHEN is_deleted THEN 'deleted' WHEN status = 'pending' THEN 'pending' ELSE 'no_status' END AS state"
    orphan_states_df = orphans_df.join(
        transactions_df.selectExpr("transaction_id", state_sql),
        "transaction_id",
        "left",
    )
    id_lookup_df = transactions_df.groupBy(_normalized_transaction_id()).agg(
        F.min("transaction_id").alias("similar_id")
    )
    return join_lookup(
        orphan_states_df, id_lookup_df.filter("loose_id != ''"), ["loose_id"]
    ).selectExpr(
        "transaction_id",
        "business_date",
        "settled_amount",
        "coalesce(state, if(similar_id IS NULL, 'unknown', 'id_format')) AS cause",
        "if(state IS NULL, similar_id, transaction_id) AS ledger_id",
    )


def duplicate_causes(reconciliation_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Classify each duplicate's cause: a reloaded file, partial payments, a repeated full payment, or other."""
    output_cols = ["transaction_id", "ledger_amount", "settlement_count"]
    duplicates_df = reconciliation_df.filter(F.col("break_type") == DUPLICATE).select(
        *output_cols
    )
    payments_df = (
        dedupe_settlement_lines(
            join_lookup(lines_df, duplicates_df, ["transaction_id"], "inner")
        )
        .groupBy(*output_cols)
        .agg(
            F.count("*").alias("distinct_lines"),
            F.sum("amount").alias("distinct_amount"),
            F.expr("count_if(amount = ledger_amount) AS full_payments"),
        )
    )
    cause_sql = """CASE WHEN distinct_lines = 1 THEN 'reloaded'
                    WHEN distinct_amount = ledger_amount THEN 'part_payments'
                    WHEN full_payments > 1 THEN 'paid_again'
                    ELSE 'other' END AS cause"""
    overpaid = cast_money_total(F.expr("distinct_amount - ledger_amount")).alias(
        "overpaid"
    )
    return payments_df.select(
        *output_cols, "distinct_lines", "distinct_amount", F.expr(cause_sql), overpaid
    )


def hidden_mismatches(reconciliation_df: DataFrame) -> DataFrame:
    """Return one row per conflicting or unverified value in matched rows. Requires ledger and settled currencies."""
    issue_conditions = {
        "currency_differs": F.expr("ledger_currency != settled_currency"),
        "currency_unknown": F.expr(
            "ledger_currency IS NULL OR settled_currency IS NULL"
        ),
        "amount_unknown": F.expr("ledger_amount IS NULL OR settled_amount IS NULL"),
        "status_unknown": ~F.col("ledger_status").isin(*CAPTURED_STATUSES),
    }
    return reconciliation_df.filter(F.col("break_type") == MATCHED).select(
        "transaction_id",
        F.explode(matching_labels(issue_conditions)).alias("issue"),
        "ledger_status",
        "ledger_currency",
        "settled_currency",
        "ledger_amount",
        "settled_amount",
    )
