"""Incremental reads, schema evolution, upserts and diffs for keyed tables."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.functions.times import to_utc_date
from tallyloom.operators.changes import LSN

# Files load in parallel, so a row can become visible after rows with a later load time.
LOOKBACK = timedelta(hours=1)


def get_incremental_changes(
    changes_df: DataFrame,
    target: DataFrame,
    lookback: timedelta = LOOKBACK,
    loaded_at: str = "loaded_at",
    target_loaded_at: str = "_loaded_at",
) -> DataFrame:
    """Return changes loaded strictly after the target's high watermark (latest load time) minus the lookback.

    If the target is empty, all changes are returned. The watermark is collected first so the cutoff is pushed
    down as a literal, which prunes the raw table's `load_date` partitions if it has them.
    """
    watermark_micros = target.agg(F.max(F.unix_micros(target_loaded_at))).first()[0]
    if watermark_micros is None:
        return changes_df
    cutoff = F.timestamp_micros(
        F.lit(watermark_micros - lookback // timedelta(microseconds=1))
    )
    if "load_date" in changes_df.columns:
        changes_df = changes_df.filter(F.col("load_date") >= to_utc_date(cutoff))
    return changes_df.filter(F.col(loaded_at) > cutoff)


def evolve_schema(incoming: DataFrame, target: StructType) -> DataFrame:
    """Align `incoming` with the target schema, appending any new columns.

    No columns are dropped: those missing from `incoming` are filled with null. Type changes raise `ValueError`.
    """
    incoming_types = dict(incoming.dtypes)
    target_types = {field.name: field.dataType.simpleString() for field in target}
    type_conflicts = [
        name
        for name, data_type in target_types.items()
        if incoming_types.get(name, data_type) != data_type
    ]
    if type_conflicts:
        raise ValueError(
            f"A merge cannot change the type of {', '.join(type_conflicts)}."
        )
    target_columns = [
        (
            name
            if name in incoming_types
            else F.lit(None).cast(target_types[name]).alias(name)
        )
        for name in target_types
    ]
    return incoming.select(
        *target_columns, *[name for name in incoming_types if name not in target_types]
    )


def overwrite_rows(
    target: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    remove_if: Column | None = None,
) -> DataFrame:
    """Return the full target after upserting incoming rows by key, or deleting the key where `remove_if` is true.

    Key matching is null-safe. Unchanged rows have null in any new columns.
    """
    upserts_df = (
        incoming if remove_if is None else incoming.filter(~remove_if.eqNullSafe(True))
    )
    incoming_keys_df = incoming.select(F.struct(*keys).alias("_key"))
    unchanged_df = target.join(
        incoming_keys_df, F.struct(*keys) == F.col("_key"), "left_anti"
    )
    return evolve_schema(upserts_df, target.schema).unionByName(
        unchanged_df, allowMissingColumns=True
    )


def merge_changes(
    target: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (LSN,),
) -> DataFrame:
    """Return the full target after upserting incoming rows that have a new key or are strictly later in `order`.

    The ordering condition makes late and replayed files safe. Both sides must have one row per key, and each is read
    and shuffled once. Key matching is null-safe. Unchanged rows have null in any new columns.
    """
    source_df = evolve_schema(incoming, target.schema)
    target_df = evolve_schema(target, source_df.schema)
    join_key = F.struct(*keys).alias("key")
    versioned_row = F.struct(
        F.struct(*order).alias("place"), F.struct("*").alias("row")
    )
    joined_df = target_df.select(join_key, versioned_row.alias("old")).join(
        source_df.select(join_key, versioned_row.alias("new")), "key", "full"
    )
    return joined_df.selectExpr(
        "if(old IS NULL OR new.place > old.place, new.row, old.row) AS row"
    ).select("row.*")


def diff_by_key(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per 'added', 'removed' or 'changed' key, with its `old` and `new` values as structs."""
    values = F.struct(*[name for name in new_df.columns if name not in keys])
    change_kind_expr = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    return (
        old_df.select(*keys, values.alias("old"))
        .join(new_df.select(*keys, values.alias("new")), list(keys), "full")
        .filter("old IS DISTINCT FROM new")
        .withColumn("change_kind", F.expr(change_kind_expr))
    )
