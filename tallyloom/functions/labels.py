"""Column expressions that label a row with the conditions it matches."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true. Null conditions are treated as false."""
    return F.array_compact(
        F.array(*[F.when(condition, label) for label, condition in conditions.items()])
    )


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels whose condition is true as a sorted, comma-separated string; empty if none match."""
    return F.concat_ws(
        ",", *[F.when(conditions[label], label) for label in sorted(conditions)]
    )
