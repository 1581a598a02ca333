"""Hot key detection and skew-resistant joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.runtime import (
    materialize,
    fits_broadcast,
    is_small_input,
    get_tuning_value,
)

# Maximum sample size, which also bounds every broadcast derived from the sample.
MAX_PROBE_ROWS = 65_536

# A key is hot if it appears at least this many times in the sample.
MIN_HITS = 4


def hot_keys(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Find the keys with enough rows to fill several slices. `df` should be stored or checkpointed.

    Samples about one row per slice. Each result row has the key as struct `_key`, its sample count `_hits`
    and any `aggregates` over the sampled rows. The sample only affects work distribution, never query results.
    """
    sample = materialize(
        df.sample(1 / get_tuning_value(df.sparkSession, "sliceRows"), seed=1)
    )
    # Downsample very large inputs further, which increases their effective slice size.
    capped_sample = sample.sample(
        min(1.0, MAX_PROBE_ROWS / 2 / max(sample.count(), 1)), seed=2
    ).limit(MAX_PROBE_ROWS)
    key_counts = capped_sample.groupBy(F.struct(*keys).alias("_key")).agg(
        F.count("*").alias("_hits"), *aggregates
    )
    return materialize(key_counts.filter(F.col("_hits") >= MIN_HITS))


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed `facts` to a `lookup` table that has one or a few rows per key.

    The lookup is broadcast if its measured size is small enough. Otherwise hot keys are salted to spread their
    facts across tasks, and only the lookup rows for those keys are replicated. `how` is 'inner', 'left',
    'left_semi' or 'left_anti'.
    """
    if is_small_input(facts):
        return facts.join(lookup, list(keys), how)
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(keys), how)

    facts = materialize(facts)
    hot_key_counts = F.broadcast(hot_keys(facts, keys))

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        # Struct equality is null-safe for fields, so a hot null key is salted like any other.
        with_hits = df.join(hot_key_counts, F.struct(*keys) == F.col("_key"), "left")
        return with_hits.withColumn("_salt", F.expr(salt_expr)).drop("_key", "_hits")

    # Row IDs are deterministic here: a retried task reads the same checkpoint file in the same order.
    salted_facts = add_salt(
        facts, "pmod(monotonically_increasing_id(), coalesce(_hits, 1))"
    )
    replicated_lookup = add_salt(lookup, "explode(sequence(0, coalesce(_hits, 1) - 1))")
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
