"""Safe division and deterministic pseudorandom numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def uniform_draw(seed: int, salt: str, key: Column | str) -> Column:
    """Hash the arguments to a deterministic, uniformly distributed value in [0, 1).

    Unlike `rand`, the result is stable across repartitioning and task retries.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}|{salt}|"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / 2**32
