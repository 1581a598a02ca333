"""Tables maintained incrementally from streams of staged rows. Per-key state is held in Spark's state store, so
no batch scans or rewrites a table that grows with the ledger.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.money import cast_money_total, sum_money
from tallyloom.models import accounts, ledger
from tallyloom.models.positions import (
    MERGE_AGGREGATES,
    to_matched_schema,
    build_position_updates,
)
from tallyloom.models.reconciliation import (
    SETTLEMENT_LAG_DAYS,
    with_break_type,
    select_reportable,
    compute_break_exposure,
)
from tallyloom.operators.changes import (
    CHANGE_ORDER,
    DELIVERY_ORDER,
    LSN,
    to_scd2_versions,
    get_latest_records,
    with_valid_to,
    filter_valid_changes,
)
from tallyloom.schemas import RECONCILIATION
from tallyloom.sources.folders import Folder
from tallyloom.sources.stored import StoredTable
from tallyloom.streaming.job import BatchWindowJob, StreamJob, for_each_batch_idempotent
from tallyloom.streaming.state_table import StateTable

TOTALS_KEYS = ["transaction_date", "currency", "status"]
TOTALS_SCHEMA = "transaction_date date, currency string, status string, transactions long, total_amount decimal(22, 2)"


def live_transactions(changes_df: DataFrame, base_path: str) -> StateTable:
    """Build a table of each transaction's latest state, regardless of how its changes are ordered or batched."""
    return _latest_state_table(
        filter_valid_changes(changes_df, ledger.KEY),
        ledger.KEY,
        CHANGE_ORDER,
        ledger.as_ledger_rows,
        base_path,
    )


def live_account_changes(changes_df: DataFrame, base_path: str) -> StateTable:
    """Build a table of deduplicated account changes. Deletes are retained because they close the previous version."""
    valid_df = filter_valid_changes(
        changes_df.select(*accounts.HISTORY_INPUT_COLUMNS), accounts.KEY
    )
    return _latest_state_table(
        valid_df, [*accounts.KEY, LSN], DELIVERY_ORDER, lambda df: df, base_path
    )


def as_account_history(account_changes_df: DataFrame) -> DataFrame:
    """Build SCD2 history from `live_account_changes`. Each version ends at the next change, even a late-arriving one."""
    return accounts.select_history_columns(
        to_scd2_versions(with_valid_to(account_changes_df, accounts.KEY), accounts.KEY)
    )


def live_reconciliation(
    changes_df: DataFrame,
    settlements_df: DataFrame,
    as_of: date,
    base_path: str,
    lag_days: int = SETTLEMENT_LAG_DAYS,
) -> StateTable:
    """Classify every transaction ID seen in either stream. `break_type` is null while an ID is out of scope.

    The two streams share one state row per ID, so there is no stream-stream join and no limit on late data.
    """

    def classify_positions(positions_df: DataFrame) -> DataFrame:
        matched_df = to_matched_schema(positions_df).withColumn(
            "settled_amount", cast_money_total(F.expr("settled_amount * 0.01"))
        )
        return compute_break_exposure(
            with_break_type(matched_df, as_of, lag_days)
        ).select(*RECONCILIATION.names)

    updates_in_cents_df = build_position_updates(changes_df, settlements_df).withColumn(
        "settled_amount", F.expr("bigint(settled_amount * 100)")
    )
    return StateTable(
        updates_in_cents_df, ledger.KEY, MERGE_AGGREGATES, classify_positions, base_path
    )


def as_open_breaks(reconciliation_df: DataFrame) -> DataFrame:
    """Filter the output of `live_reconciliation` to open breaks."""
    return select_reportable(reconciliation_df).filter("is_break")


def maintain_ledger_totals(
    changes_df: DataFrame, totals: StoredTable, checkpoint: str
) -> StreamJob:
    """Maintain `totals` per `TOTALS_KEYS` by retracting each changed transaction's old value and adding its new one."""

    def apply_deltas(deltas_df: DataFrame, label: str) -> None:
        signed_df = deltas_df.selectExpr(
            "stack(2, -1L, withdrawn, 1L, entered) AS (transactions, entry)"
        )
        flattened_df = signed_df.filter("entry IS NOT NULL").select(
            "entry.*", "transactions"
        )
        entries_df = flattened_df.selectExpr(
            *TOTALS_KEYS, "transactions", "transactions * amount AS total_amount"
        )
        if totals.exists():
            entries_df = entries_df.unionByName(totals.read())
        totals_df = entries_df.groupBy(*TOTALS_KEYS).agg(
            F.sum("transactions").alias("transactions"),
            sum_money("total_amount").alias("total_amount"),
        )
        totals.replace(totals_df.filter("transactions != 0"), label)

    use_three_stores = _has_three_state_stores(
        Folder(changes_df.sparkSession, checkpoint)
    )
    job = for_each_batch_idempotent(
        _ledger_deltas(changes_df, use_three_stores),
        apply_deltas,
        totals.labels,
        checkpoint,
        "update",
    )
    return (
        job
        if use_three_stores
        else BatchWindowJob(job.writer, checkpoint, changes_df.sparkSession)
    )


def _latest_state_table(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    base_path: str,
) -> StateTable:
    value_columns = [name for name in df.columns if name not in (*keys, *order)]
    keyed_df = df.select(*keys, F.struct(*order, *value_columns).alias("newest"))
    return StateTable(
        keyed_df,
        keys,
        {"newest": F.max},
        lambda state_df: transform(state_df.select(*keys, "newest.*")),
        base_path,
    )


def _has_three_state_stores(checkpoint: Folder) -> bool:
    """Return whether the checkpoint has a third state store. A query must resume with the stores it started with."""
    return bool(checkpoint.matches("state/2"))


def _ledger_deltas(changes_df: DataFrame, use_three_stores: bool) -> DataFrame:
    """Return the entry to retract from the totals (`withdrawn`) and to add (`entered`) for each transaction in a batch.

    A stateless window selects the batch's latest change; with `use_three_stores`, an aggregation does instead.
    A streaming aggregation emits only its new state, so two more are chained on the same shuffle to recover the old one.
    The first tracks the latest change across all batches and counts its updates. The second retains the last odd- and
    even-numbered updates, which are the states before and after the batch. Both use constant state per transaction,
    regardless of how often it changes.
    """
    entry_columns = [*TOTALS_KEYS, "amount"]
    derived_columns = {
        "is_live": F.expr("is_deleted IS NOT TRUE"),
        "transaction_date": F.expr("CAST(created_at AS DATE)"),
    }
    valid_df = filter_valid_changes(changes_df, ledger.KEY).withColumns(derived_columns)
    state_col = F.struct(
        *CHANGE_ORDER, F.when(F.col("is_live"), F.struct(*entry_columns)).alias("entry")
    )
    if use_three_stores:
        latest_df = valid_df.groupBy(*ledger.KEY).agg(F.max(state_col).alias("state"))
    else:
        latest_df = get_latest_records(
            valid_df, ledger.KEY, [*CHANGE_ORDER, "is_live", *entry_columns]
        ).withColumn("state", state_col)
    parity_df = latest_df.groupBy(*ledger.KEY).agg(
        F.max("state").alias("state"), F.expr("count(*) % 2 = 1 AS is_odd")
    )
    last_two_states_df = parity_df.groupBy(*ledger.KEY).agg(
        F.expr("max(if(is_odd, state, NULL)) AS odd"),
        F.expr("max(if(is_odd, NULL, state)) AS even"),
    )
    retraction_expr = "if(even IS NULL, NULL, least(odd, even).entry) AS withdrawn"
    return last_two_states_df.selectExpr(
        retraction_expr, "greatest(odd, even).entry AS entered"
    )
