"""The ledger: current state and history of transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.models.staging import stage_extract
from tallyloom.operators.changes import get_current_state, dedupe_changes
from tallyloom.operators.ordered import with_window_measures, lead, position

KEY = ["transaction_id"]

LEDGER_COLUMNS = (
    "transaction_id",
    "account_id",
    "amount",
    "currency",
    "status",
    "merchant_category",
    "created_at",
    "transaction_date",
    "updated_at",
    "is_deleted",
    "cdc_lsn",
)

_STAGING_ONLY_COLUMNS = (
    "cdc_op",
    "cdc_source_ts",
    "file_name",
    "file_row_number",
    "loaded_at",
)
_AUDITED_COLUMNS = ("account_id", "amount", "currency", "status", "is_deleted")


def as_ledger_rows(changes: DataFrame) -> DataFrame:
    """Project staged changes to the ledger schema, appending any extra columns added in staging."""
    extra_columns = [
        name
        for name in changes.columns
        if name not in (*LEDGER_COLUMNS, *_STAGING_ONLY_COLUMNS)
    ]
    with_date = changes.withColumn(
        "transaction_date", F.expr("CAST(created_at AS DATE)")
    )
    return with_date.selectExpr(
        *LEDGER_COLUMNS, "loaded_at AS _loaded_at", *extra_columns
    )


def current_transactions(changes: DataFrame) -> DataFrame:
    """Return each transaction's latest state. Tombstones are kept so an out-of-order change cannot undo a delete."""
    return as_ledger_rows(get_current_state(changes, KEY, keep_deletes=True))


def ledger_from_extract(extract: DataFrame, lsn: int | None = None) -> DataFrame:
    """Convert a source table extract taken at log position `lsn` to the ledger schema."""
    derived_columns = {
        "transaction_date": F.expr("CAST(created_at AS DATE)"),
        "is_deleted": F.lit(False),
        "cdc_lsn": F.lit(lsn).cast("long"),
    }
    return stage_extract(extract).withColumns(derived_columns).select(*LEDGER_COLUMNS)


def build_transaction_versions(changes: DataFrame) -> DataFrame:
    """Return one row per distinct change, with its commit time as `valid_from` and its `deliveries` count."""
    versions = dedupe_changes(
        changes.drop("merchant_category", "created_at", "updated_at", "cdc_op"), KEY
    )
    return versions.selectExpr(
        *KEY, "cdc_lsn", *_AUDITED_COLUMNS, "cdc_source_ts AS valid_from", "deliveries"
    )


def transaction_history(changes: DataFrame) -> DataFrame:
    """Return each transaction's deduplicated changes, including deletes, numbered in commit order."""
    ordered = with_window_measures(
        build_transaction_versions(changes),
        KEY,
        ["cdc_lsn"],
        version_no=position(),
        valid_to=lead("valid_from"),
        next_lsn=lead("cdc_lsn"),
    )
    validity_columns = ["valid_from", "valid_to", "next_lsn IS NULL AS is_latest"]
    return ordered.selectExpr(
        *KEY,
        "cdc_lsn",
        "version_no",
        *_AUDITED_COLUMNS,
        *validity_columns,
        "deliveries",
    )


def build_transaction_lifecycles(changes: DataFrame) -> DataFrame:
    """Return each transaction's latest state, with `changed_at`, its `versions` count and its first `refunded_at`."""
    versions = dedupe_changes(
        changes.drop("merchant_category", "updated_at", "cdc_op"), KEY
    )
    state = f"struct({', '.join(_AUDITED_COLUMNS)}, CAST(created_at AS DATE) AS transaction_date, cdc_source_ts AS changed_at)"
    lifecycles = versions.groupBy(*KEY).agg(
        F.expr(f"max_by({state}, cdc_lsn) AS state"),
        F.expr("count(*) AS versions"),
        F.expr(
            "min_by(cdc_source_ts, cdc_lsn) FILTER (WHERE status = 'refunded') AS refunded_at"
        ),
    )
    return lifecycles.select(*KEY, "state.*", "versions", "refunded_at")
