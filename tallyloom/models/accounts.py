"""Current state and version history of accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.changes import (
    DELIVERY_ORDER,
    get_current_state,
    scd2_from_changes,
)
from tallyloom.operators.timeline import as_of_join, flatten_versions
from tallyloom.schemas import ACCOUNTS, INACTIVE_STATUSES

KEY = ["account_id"]
PROFILE_COLUMNS = ("customer_name", "email", "country", "tier", "status")

# Staging columns required to build the account history.
HISTORY_INPUT_COLUMNS = (
    *KEY,
    *PROFILE_COLUMNS,
    "created_at",
    "cdc_lsn",
    "cdc_source_ts",
    "is_deleted",
    *DELIVERY_ORDER,
)


def current_accounts(changes: DataFrame) -> DataFrame:
    """Return the latest state of each account, excluding deleted accounts."""
    return get_current_state(changes, KEY).select(*ACCOUNTS.names, "cdc_lsn")


def account_history(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 account history. Each version is valid from its commit until the account's next change."""
    return select_history_columns(
        scd2_from_changes(changes.select(*HISTORY_INPUT_COLUMNS), KEY)
    )


def select_history_columns(versions: DataFrame) -> DataFrame:
    """Project account versions to the published history schema."""
    return versions.selectExpr(
        "version_key AS account_version_key",
        *KEY,
        *PROFILE_COLUMNS,
        "created_at",
        "valid_from",
        "valid_to",
        "is_current",
        "cdc_lsn",
    )


def build_account_timeline(history: DataFrame) -> DataFrame:
    """Build non-overlapping validity intervals per account. Overlaps from clock skew resolve to the highest LSN."""
    versions = history.select(
        *KEY,
        "cdc_lsn",
        "valid_from",
        "valid_to",
        "account_version_key",
        "tier",
        "country",
        "status",
    )
    return flatten_versions(versions, KEY, "cdc_lsn").drop("cdc_lsn")


def with_account_version(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Add the account's version key, tier, country and status as of each transaction's `created_at`."""
    timeline = build_account_timeline(history).withColumnRenamed(
        "status", "account_status"
    )
    matched = as_of_join(
        transactions, timeline, KEY, at="created_at", fact_id="transaction_id"
    )
    return matched.withColumn(
        "on_inactive_account",
        F.col("account_status").isin(*INACTIVE_STATUSES).eqNullSafe(True),
    )
