"""Document-level language identification using a convolutional network over fixed-length byte windows."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.byte_network import ByteNetwork, train_network
from tallyloom.llm.corpus import hash_uniform, texts
from tallyloom.llm.scratch import stored
from tallyloom.llm.words import iter_chunks, segment_positions, segment_starts
from tallyloom.runtime import broadcast_if_small

UNDETERMINED = "und"
WINDOW_BYTES = 128

_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its class labels. Without training data, `languages` is empty and `network` is None."""

    languages: list[str]
    network: ByteNetwork | None


def fit_language_model(
    labelled_df: DataFrame, max_documents: int = 8_000, windows_per_document: int = 8
) -> LanguageModel:
    """Train on the `text` and `lang` of at most `max_documents` rows, sampled evenly across languages.

    Each row contributes up to `windows_per_document` evenly spaced windows, which bounds the data collected to the
    driver. Rows with a null language or no letters are ignored, and duplicates are removed. Sampling is deterministic
    and depends only on the texts.
    """
    valid_df = labelled_df.filter(F.col("lang").isNotNull()).select("lang", "text")
    lang_counts_df = stored(valid_df.groupBy("lang").count(), "language-sizes")
    docs_per_lang = max_documents / max(lang_counts_df.count(), 1)
    ranked_df = valid_df.join(broadcast_if_small(lang_counts_df), "lang").withColumn(
        "rank", hash_uniform("text") * F.col("count")
    )
    sampled_df = ranked_df.filter(
        (F.col("rank") < docs_per_lang) & F.col("text").rlike(_LETTER_PATTERN)
    )

    stride_expr = (
        f"greatest({WINDOW_BYTES}, int(ceil(length(bytes) / {windows_per_document})))"
    )
    window_expr = f"rpad(substring(bytes, at, {WINDOW_BYTES}), {WINDOW_BYTES}, x'20')"
    windows_expr = f"transform(sequence(1, greatest(length(bytes) - {WINDOW_BYTES // 2}, 1), {stride_expr}), at -> {window_expr})"
    windows_df = sampled_df.selectExpr(
        "rank", "lang", "binary(text) AS bytes"
    ).selectExpr("rank", "lang", f"{windows_expr} AS windows")
    sample = (
        windows_df.distinct().orderBy("rank", "lang").limit(max_documents).collect()
    )
    if not sample:
        return LanguageModel([], None)

    languages, labels = np.unique(
        [row.lang for row in sample for _ in row.windows], return_inverse=True
    )
    data = np.frombuffer(
        b"".join(window for row in sample for window in row.windows), np.uint8
    )
    return LanguageModel(
        languages.tolist(), train_network(data.reshape(-1, WINDOW_BYTES), labels)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each row, returning `doc_id`, `lang_pred` and `score` (byte-weighted mean probability).

    Null texts and texts without letters get `und` with score 0, as do all texts if the model is untrained.
    Ties are broken by language name. Duplicate rows are preserved, and rows with a null id are dropped.
    """
    if model.network is None:
        return texts(docs).select(
            "doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    return texts(docs).mapInArrow(
        partial(_predict_batches, model=model),
        "doc_id long, lang_pred string, score double",
    )


def _predict_batches(
    batches: Iterable[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        encoded = chunk["text"].cast(pa.large_binary()).to_pylist()
        byte_lengths = np.array([max(len(text), 1) for text in encoded])
        window_counts = -(-byte_lengths // WINDOW_BYTES)
        padded = b"".join(
            text.ljust(count * WINDOW_BYTES)
            for text, count in zip(encoded, window_counts, strict=True)
        )
        window_probs = model.network.probabilities(
            np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES)
        )

        weights = np.minimum(
            np.repeat(byte_lengths, window_counts)
            - segment_positions(window_counts) * WINDOW_BYTES,
            WINDOW_BYTES,
        )
        doc_probs = (
            np.add.reduceat(
                window_probs * weights[:, None], segment_starts(window_counts)
            )
            / byte_lengths[:, None]
        )
        has_letters = pc.match_substring_regex(chunk["text"], _LETTER_PATTERN)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "lang_pred": pc.if_else(
                    has_letters,
                    pa.array(model.languages).take(doc_probs.argmax(axis=1)),
                    UNDETERMINED,
                ),
                "score": pc.if_else(
                    has_letters, np.minimum(doc_probs.max(axis=1), 1.0), 0.0
                ),
            }
        )
