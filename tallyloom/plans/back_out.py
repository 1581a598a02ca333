"""Remove duplicate file loads from the raw settlements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.money import sum_money
from tallyloom.models.ledger import KEY
from tallyloom.operators.skew import join_lookup
from tallyloom.runtime import cached
from tallyloom.schemas import SETTLEMENT_LINE
from tallyloom.sources.stored import StoredTable


class RowCountMismatchError(Exception):
    """Raised when the retained and quarantined rows do not add up to the input's row count or total amount."""


def flag_reloads(raw: DataFrame) -> DataFrame:
    """Add an `is_reload` flag marking lines that already appeared in an earlier load, regardless of file name.

    Duplicates within a line's first load come from the processor and are not flagged. Only lines with multiple
    loads are joined back, which avoids a second shuffle when there are few reloads.
    """
    keyed = raw.withColumns(
        {
            "line": F.struct(*SETTLEMENT_LINE.names),
            "load": F.struct("loaded_at", "file_name"),
        }
    )
    loads = keyed.groupBy("line").agg(
        F.min("load").alias("first_load"), F.max("load").alias("last_load")
    )
    reloaded = loads.filter("first_load != last_load").drop("last_load")
    is_reload = F.expr("coalesce(load != first_load, false) AS is_reload")
    return join_lookup(keyed, reloaded, ["line"]).select(*raw.columns, is_reload)


def back_out_reloads(
    raw: DataFrame, repaired: StoredTable, quarantine: StoredTable
) -> None:
    """Write reloaded rows unchanged to `quarantine` and all other rows to `repaired`. `raw` is not modified.

    Both tables are overwritten, so an interrupted run is safe to retry. They are then read back, and
    `RowCountMismatchError` is raised if their combined row count or amount differs from `raw`.
    """
    with cached(flag_reloads(raw)) as flagged:
        quarantined = quarantine.replace(flagged.filter("is_reload").drop("is_reload"))
        retained = repaired.replace(flagged.filter("NOT is_reload").drop("is_reload"))
    before, after = (
        tuple(df.agg(F.count("*"), sum_money("amount")).first())
        for df in (raw, retained.union(quarantined))
    )
    if before != after:
        raise RowCountMismatchError(
            f"Rows and amount were {before} before the repair and {after} after it."
        )


def build_restatement(
    quarantined: DataFrame, old_recon: DataFrame, new_recon: DataFrame
) -> DataFrame:
    """Report the removed row count and amount per affected reconciled ID, with old and new break type and amount at risk."""
    removed_totals = quarantined.groupBy(*KEY).agg(
        F.count("*").alias("rows_backed_out"),
        sum_money("amount").alias("amount_backed_out"),
    )
    joined = removed_totals.join(old_recon.alias("old"), KEY).join(
        new_recon.alias("new"), KEY, "left"
    )
    diff_cols = [
        f"{side}.{name} AS {side}_{name}"
        for name in ("break_type", "amount_at_risk")
        for side in ("old", "new")
    ]
    return joined.selectExpr(
        *KEY, "old.business_date", "rows_backed_out", "amount_backed_out", *diff_cols
    )
