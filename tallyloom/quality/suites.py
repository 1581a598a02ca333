"""The checks that every build runs, and the source database's own constraints."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.money import cast_money_total, sum_money
from tallyloom.models.reconciliation import CLASSES
from tallyloom.models.staging import PRIMARY_KEYS, SOURCE_TABLES
from tallyloom.operators.checks import (
    Check,
    RowCheck,
    TableCheck,
    accepted_values,
    find_rule_violations,
    not_null,
    one_current,
    positive,
    relationships,
    run_checks,
    unique,
)
from tallyloom.operators.skew import join_lookup
from tallyloom.schemas import (
    ACCOUNT_STATUSES,
    CAPTURED_STATUSES,
    OPERATIONS,
    TIERS,
    TRANSACTION_STATUSES,
)

CheckSuite = dict[str, list[Check]]


def staging_suite() -> CheckSuite:
    """The checks on the staged changes and settlement lines, by model."""
    return {
        "stage_accounts": [
            not_null("account_id"),
            not_null("cdc_lsn"),
            accepted_values("cdc_op", OPERATIONS),
        ],
        "stage_transactions": [
            not_null("transaction_id"),
            not_null("cdc_lsn"),
            accepted_values("status", TRANSACTION_STATUSES),
        ],
        "stage_settlements": [
            unique("settlement_id"),
            not_null("settlement_id"),
            not_null("transaction_id"),
            not_null("amount"),
        ],
    }


def mart_suite(account_history: DataFrame, transactions: DataFrame) -> CheckSuite:
    """The checks on the built models, by model. Some compare a model with one of the two given."""
    conservation = TableCheck(
        "conservation",
        "ledger_amount",
        lambda rows: value_conservation(transactions, rows).filter("NOT passed"),
    )
    return {
        "account_history": [
            unique("account_version_key"),
            not_null("account_version_key"),
            not_null("account_id"),
            one_current("account_id"),
        ],
        "current_transactions": [
            unique("transaction_id"),
            not_null("transaction_id"),
            not_null("account_id"),
            relationships("account_id", account_history),
        ],
        "reconcile_ledger": [
            unique("transaction_id"),
            accepted_values("break_type", CLASSES),
            conservation,
        ],
        "daily_scorecard": [unique("business_date"), not_null("business_date")],
    }


def run_suite(suite: CheckSuite, models: Mapping[str, DataFrame]) -> DataFrame:
    """One row per check, with its number of failures."""
    return reduce(
        DataFrame.unionByName,
        [run_checks(name, models[name], checks) for name, checks in suite.items()],
    )


def value_conservation(transactions: DataFrame, reconciliation: DataFrame) -> DataFrame:
    """One row that compares the captured money in the ledger with that in the reconciliation."""
    captured = transactions.filter(
        F.col("status").isin(*CAPTURED_STATUSES) & ~F.col("is_deleted")
    )
    reconciled = reconciliation.filter(F.col("ledger_status").isin(*CAPTURED_STATUSES))
    return (
        captured.select("amount")
        .unionByName(reconciled.select("ledger_amount"), allowMissingColumns=True)
        .agg(
            sum_money("amount").alias("ledger_total"),
            sum_money("ledger_amount").alias("recon_total"),
        )
        .withColumn(
            "difference", cast_money_total(F.expr("ledger_total - recon_total"))
        )
        .withColumn("passed", F.expr("difference = 0"))
    )


def source_rule_violations(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """The live rows that the source database would not have allowed, so replication must have damaged them."""

    def audit(table: str, rows: DataFrame, *value_rules: RowCheck) -> DataFrame:
        required = [not_null(name, "required") for name in SOURCE_TABLES[table].names]
        return find_rule_violations(rows, [*required, *value_rules]).select(
            F.lit(table).alias("source_table"),
            F.col(PRIMARY_KEYS[table]).cast("string").alias("row_key"),
            "column_name",
            "rule",
            "cdc_lsn",
        )

    account_rules = accepted_values("tier", TIERS, "allowed"), accepted_values(
        "status", ACCOUNT_STATUSES, "allowed"
    )
    transaction_rules = positive("amount"), accepted_values(
        "status", TRANSACTION_STATUSES, "allowed"
    )
    return audit("accounts", accounts, *account_rules).unionByName(
        audit("transactions", transactions.filter("NOT is_deleted"), *transaction_rules)
    )


def repeated_settlement_ids(lines: DataFrame) -> DataFrame:
    """The ids on several lines. Many loads point to a reloaded file, many transactions to a reused id."""
    identified = lines.filter("settlement_id IS NOT NULL").select(
        "settlement_id", "transaction_id", "file_name", "loaded_at"
    )
    # Distinct counts multiply their input, so the few repeated ids are picked out first.
    repeated = unique("settlement_id").offenders(identified).select("settlement_id")
    return (
        join_lookup(identified, repeated, ["settlement_id"], "left_semi")
        .groupBy("settlement_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("file_name").alias("file_count"),
            F.count_distinct("file_name", "loaded_at").alias("load_count"),
            F.count_distinct("transaction_id").alias("transaction_count"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
