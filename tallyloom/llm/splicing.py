"""Splice each document with the next, to measure how well fingerprints separate near-duplicates from unrelated text."""

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.corpus import texts
from tallyloom.llm.scratch import get_shuffle_partitions

_RANGES_PER_TASK = 16


def splice_with_next(docs: DataFrame, parts: int = 4) -> DataFrame:
    """Replace the last 1 / `parts` of each text (rounded down) with a prefix of the next text, up to the same length.

    Documents are ordered by id, wrapping around from last to first. The result has `doc_id`, `next_id`, the
    original `n_chars` and the edited `text`. Null text is treated as empty, rows with a null id are dropped, and
    duplicate ids are resolved by keeping the text that sorts first.

    The texts are shuffled once, partitioned by id range. The first document of each range is replicated to the
    previous range so that range's last document has a successor.
    """
    corpus = texts(docs)
    num_ranges = _RANGES_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    fractions = F.from_json(
        F.lit(json.dumps([i / num_ranges for i in range(num_ranges)])), "array<double>"
    )
    min_id, quantiles = corpus.agg(
        F.min("doc_id"), F.percentile_approx("doc_id", fractions, 4 * num_ranges)
    ).first()
    lower_bounds = sorted({min_id, *quantiles}) if quantiles else [0]

    bounds_col = F.from_json(F.lit(json.dumps(lower_bounds)), "array<long>")
    search_steps = F.lit(
        [1 << bit for bit in reversed(range(len(lower_bounds).bit_length()))]
    )
    range_index = F.aggregate(
        search_steps,
        F.lit(0),
        lambda idx, step: F.when(
            F.get(bounds_col, idx + step) <= F.col("doc_id"), idx + step
        ).otherwise(idx),
    )
    replica_flags = F.when(
        bounds_col[F.col("home")] == F.col("doc_id"), F.lit([0, 1])
    ).otherwise(F.lit([0]))
    bucketed = corpus.withColumn("home", range_index).withColumn(
        "visiting", F.explode(replica_flags)
    )
    bucketed = bucketed.withColumn(
        "range", F.pmod(F.col("home") - F.col("visiting"), F.lit(len(lower_bounds)))
    )

    window = Window.partitionBy("range").orderBy("visiting", "doc_id", "text")
    dedupe_key = F.struct("visiting", "doc_id")
    deduped = bucketed.withColumn(
        "repeated", F.lag(dedupe_key).over(window).eqNullSafe(dedupe_key)
    ).filter("NOT repeated")
    paired = deduped.withColumns(
        {"next_id": F.lead("doc_id").over(window), "next": F.lead("text").over(window)}
    )
    with_length = paired.filter("visiting = 0").withColumn("n_chars", F.length("text"))
    splice_length = f"int(n_chars DIV {parts})"
    spliced_text = f"concat(left(text, n_chars - {splice_length}), left(next, {splice_length})) AS text"
    return with_length.selectExpr(
        "doc_id", "next_id", "bigint(n_chars) AS n_chars", spliced_text
    )
