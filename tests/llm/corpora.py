"""Small test corpora. All texts, names, addresses and numbers in this directory are synthetic."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Possible input column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "count",
    "term",
    "score",
    "row",
    "start",
    "fingerprint",
    "text_hash",
    "edits",
    "training",
    "stays",
)


def generate_text(seed: int, num_words: int, vocabulary: int = 2_000) -> str:
    """Generate text whose word frequencies follow Zipf's law."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}x" for _ in range(num_words))


EDGE_CASE_TEXTS = {
    1: None,
    2: "",
    3: " \t\r\n\x0b\x0c ",
    4: "one",
    5: "Über STRASSE straße İ 日本語 😀 a b c\x00d é \x1c",
    6: "the same text twice over",
    7: "the same text twice over",
    8: generate_text(8, 60_000),
    9: "x" * 20_000,
    -10: "The END the end",
    2**62: generate_text(11, 40),
}


def create_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[str | None]
) -> DataFrame:
    """Create a documents DataFrame with three partitions. IDs start at 0 unless `texts` is keyed by ID."""
    id_text_pairs = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    rows = [
        (doc_id, text, "en", "made-up", len(text or ""))
        for doc_id, text in id_text_pairs
    ]
    return frame(spark, DOCUMENTS_SCHEMA, rows).repartition(3, "doc_id")


def create_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of `EDGE_CASE_TEXTS` with ID 4 duplicated, a null ID, null metadata and conflicting columns."""
    rows = [*EDGE_CASE_TEXTS.items(), (4, EDGE_CASE_TEXTS[4]), (None, "nobody's text")]
    docs_df = frame(
        spark, DOCUMENTS_SCHEMA, [(*row, None, None, None) for row in rows]
    ).repartition(3, "text")
    return docs_df.withColumns(
        {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS}
    )


def reference_tokenize(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters, split on whitespace and append an end token."""
    return [*(text or "").encode().lower().split(), b"</s> "]


def reference_ngrams(text: str | None, size: int) -> list[tuple]:
    """Return the n-gram ending at each token, left-padded with start tokens."""
    padded = [b"<s> "] * (size - 1) + reference_tokenize(text)
    return [tuple(padded[i : i + size]) for i in range(len(padded) - size + 1)]
