"""Information-theoretic PII sanitisation (Sánchez and Batet, "C-sanitized", 2016).

The protected entities are the values of direct identifiers. Masking them is not enough if a nearby term, such as
a rare name, allows re-identification. A term's *disclosure* is its pointwise mutual information (PMI) with an entity
divided by the entity's information content, -log p(e). It is 1 if the term only ever co-occurs with the entity, and
0 if the two are independent. All probabilities are relative document frequencies in the corpus.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyloom.llm.corpus import text_or_empty, texts
from tallyloom.llm.identifiers import (
    PII_PREFILTER_PATTERN,
    Identifier,
    find_identifiers,
)
from tallyloom.llm.key_filter import build_bloom_filter, probe_bloom_filter
from tallyloom.llm.scratch import stored
from tallyloom.llm.words import (
    Words,
    normalise_words,
    iter_chunks,
    hash_strings,
    segment_starts,
    segment_sums,
)
from tallyloom.operators.skew import join_lookup
from tallyloom.runtime import broadcast_if_small

TERM = "term"

# A term is generalised to a prefix of this length followed by an asterisk.
STEM_LENGTH = 3

_WORD_PATTERN = re.compile(r"[^ \t-\r]+")
_TRIMMED_WORD_PATTERN = re.compile(r"[^\W_](?:.*[^\W_])?")

_SPAN_FIELDS = [
    ("doc_id", pa.int64()),
    ("text_hash", pa.int64()),
    ("start", pa.int64()),
    ("end", pa.int64()),
]
_MENTION_SCHEMA = pa.schema(
    [
        *_SPAN_FIELDS,
        ("kind", pa.string()),
        ("value", pa.string()),
        ("nearby", pa.list_(pa.int64())),
    ]
)
_CANDIDATE_SCHEMA = pa.schema(
    [
        *_SPAN_FIELDS,
        ("term", pa.int64()),
        ("stem", pa.int64()),
        ("stem_text", pa.string()),
    ]
)


def find_sensitive_spans(
    docs: DataFrame, threshold: float = 0.95, window: int = 10, min_texts: int = 2
) -> DataFrame:
    """Return one row per direct identifier and per occurrence of a term whose disclosure is at least `threshold`.

    A term co-occurs with an entity if they are within `window` words of each other. They must co-occur in at least
    `min_texts` distinct texts, since a single text and its duplicates are not evidence. A revealing term is flagged
    in every document, including those that do not contain the entity.

    The columns are `doc_id`, `text_hash`, `kind`, `start`, `end` (code points, end exclusive), `disclosure` and
    `replacement`. An identifier is replaced by its kind. A term is generalised to its stem, or removed if the stem
    would also reach the threshold or mask nothing. Null and empty texts have no spans, spans from duplicate rows are
    deduplicated, and rows with a null id are dropped.
    """
    corpus_df = texts(docs, text_hash().alias("text_hash"))
    raw_mentions_df = corpus_df.mapInArrow(
        partial(_extract_mentions, window=window), from_arrow_schema(_MENTION_SCHEMA)
    )
    mentions_df = stored(
        raw_mentions_df.withColumn("entity", F.xxhash64("kind", "value")).drop("value"),
        "mentions",
    )
    revealing_df = _compute_disclosure_scores(corpus_df, mentions_df, min_texts).where(
        F.col("disclosure") >= threshold
    )
    revealing_df = stored(revealing_df, "revealing-terms")

    extract_candidates = partial(
        _extract_candidate_terms, revealing=build_bloom_filter(revealing_df, "term")
    )
    occurrences_df = join_lookup(
        corpus_df.mapInArrow(extract_candidates, from_arrow_schema(_CANDIDATE_SCHEMA)),
        revealing_df,
        ["term"],
        "inner",
    )
    occurrences_df = join_lookup(
        occurrences_df,
        revealing_df.selectExpr("term AS stem", "true AS stem_reveals"),
        ["stem"],
    )

    span_cols = ["doc_id", "text_hash", "kind", "start", "end"]
    direct_df = mentions_df.selectExpr(
        *span_cols, "1D AS disclosure", "concat('<', upper(kind), '>') AS replacement"
    )
    indirect_df = occurrences_df.withColumn("kind", F.lit(TERM)).selectExpr(
        *span_cols, "disclosure", "if(stem_reveals, '', stem_text)"
    )
    return direct_df.union(indirect_df).distinct()


def sanitise(docs: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Replace the spans from `find_sensitive_spans` in `text`. Overlapping spans use the first span's replacement.

    Texts without spans (including nulls) and all other columns are unchanged. Rows with a null id are dropped
    because they were not scanned.
    """
    span_list = F.collect_list(F.struct("start", "end", "replacement"))
    edits_df = stored(
        spans_df.groupBy("doc_id", "text_hash").agg(span_list.alias("edits")), "edits"
    )
    rows_df = docs.where(F.col("doc_id").isNotNull())
    rows_df = rows_df.select(
        "doc_id", text_hash().alias("text_hash"), F.struct("*").alias("row")
    )
    joined_df = rows_df.join(
        broadcast_if_small(edits_df), ["doc_id", "text_hash"], "left"
    )
    text_to_edit = F.when(F.col("edits").isNotNull(), F.col("row.text"))
    sanitised_text = F.coalesce(
        F.arrow_udf(_replace_spans, "string")(text_to_edit, "edits"), "row.text"
    )
    return joined_df.select(
        F.col("row").withField("text", sanitised_text).alias("row")
    ).select("row.*")


def text_hash() -> Column:
    """Hash the text for use as a join key, so spans match their source text even if two rows share an id."""
    return F.xxhash64(text_or_empty())


def _compute_disclosure_scores(
    corpus_df: DataFrame, mentions_df: DataFrame, min_texts: int
) -> DataFrame:
    """Return the maximum disclosure of each term or stem across all entities."""
    first_mentions_df = mentions_df.where("nearby IS NOT NULL")
    entity_counts_df = first_mentions_df.groupBy("entity").agg(
        F.count("*").alias("with_entity")
    )
    cooccurrences_df = (
        first_mentions_df.select(
            "entity", "text_hash", F.explode("nearby").alias("term")
        )
        .groupBy("entity", "term")
        .agg(
            F.count("*").alias("with_both"),
            F.count_distinct("text_hash").alias("texts"),
        )
        .where(F.col("texts") >= min_texts)
    )
    cooccurrences_df = stored(cooccurrences_df, "co-occurrences")
    partial_counts_df = corpus_df.mapInArrow(
        partial(
            _count_document_frequencies,
            wanted=build_bloom_filter(cooccurrences_df, "term"),
        ),
        "term long, documents long",
    )
    term_counts_df = partial_counts_df.groupBy("term").agg(
        F.sum("documents").alias("with_term")
    )

    information_content = F.log(corpus_df.count() / F.col("with_entity"))
    pmi = information_content + F.log(F.col("with_both") / F.col("with_term"))
    joined_df = join_lookup(
        join_lookup(cooccurrences_df, entity_counts_df, ["entity"]),
        term_counts_df,
        ["term"],
    )
    return joined_df.groupBy("term").agg(
        F.max(F.try_divide(pmi, information_content)).alias("disclosure")
    )


def _stem_terms(terms: pa.Array) -> pa.Array:
    """Generalise each term to its stem, or to an empty string if the stem would contain the whole term."""
    stems = pc.utf8_replace_slice(terms, STEM_LENGTH, 1 << 31, "*")
    return pc.if_else(pc.greater(pc.utf8_length(terms), STEM_LENGTH), stems, "")


def _find_word_bounds(
    text: str, identifiers: Sequence[Identifier]
) -> tuple[np.ndarray, np.ndarray, list[slice]]:
    """Return word offsets, a mask of words outside all identifiers, and the slice of words each identifier overlaps."""
    bounds = np.array([word.span() for word in _WORD_PATTERN.finditer(text)], order="F")
    word_slices = [
        slice(
            np.searchsorted(bounds[:, 1], identifier.start, "right"),
            np.searchsorted(bounds[:, 0], identifier.end),
        )
        for identifier in identifiers
    ]
    non_identifier_mask = np.ones(len(bounds), bool)
    for word_slice in word_slices:
        non_identifier_mask[word_slice] = False
    return bounds, non_identifier_mask, word_slices


def _extract_mentions(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield identifier mentions. An entity's first mention in a row lists the terms and stems near all its mentions."""
    for chunk in iter_chunks(
        batch.filter(pc.match_substring_regex(batch["text"], PII_PREFILTER_PATTERN))
        for batch in batches
    ):
        words = Words.of(chunk["text"])
        terms = normalise_words(words.vocabulary)
        keys = np.stack([hash_strings(terms), hash_strings(_stem_terms(terms))], axis=1)
        empty_hash = hash_strings(pa.array([""])).item()
        records = []
        for row, codes in zip(
            chunk.to_pylist(),
            np.split(words.codes, segment_starts(words.lengths)[1:]),
            strict=True,
        ):
            identifiers = find_identifiers(row["text"])
            if not identifiers:
                continue
            _, non_identifier_mask, word_slices = _find_word_bounds(
                row["text"], identifiers
            )
            context_by_entity: dict[tuple[str, str], set[int]] = {}
            for mention, word_slice in zip(identifiers, word_slices, strict=True):
                context_slice = slice(
                    max(word_slice.start - window, 0), word_slice.stop + window
                )
                context_keys = keys[
                    codes[context_slice][non_identifier_mask[context_slice]]
                ]
                context_by_entity.setdefault(
                    (mention.kind, mention.value), set()
                ).update(context_keys[context_keys != empty_hash].tolist())
            for mention in identifiers:
                records.append(
                    row
                    | mention._asdict()
                    | {
                        "nearby": context_by_entity.pop(
                            (mention.kind, mention.value), None
                        )
                    }
                )
        yield pa.RecordBatch.from_pylist(records, _MENTION_SCHEMA)


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch], wanted: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield per-partition document frequencies for the terms and stems that match the `wanted` Bloom filter."""
    keys = np.empty(0, np.int64)
    counts = np.empty(0, np.int64)
    for chunk in iter_chunks(batches):
        words = Words.of(chunk["text"])
        terms = words.respelled(normalise_words(words.vocabulary))
        for tokens in (terms, terms.respelled(_stem_terms(terms.vocabulary))):
            chunk_keys = hash_strings(tokens.vocabulary)
            match_indices = probe_bloom_filter(wanted, chunk_keys)
            keys, inverse = np.unique(
                np.append(keys, chunk_keys[match_indices]), return_inverse=True
            )
            counts = np.bincount(
                inverse, np.append(counts, tokens.document_counts()[match_indices])
            ).astype(np.int64)
    yield pa.record_batch({"term": keys, "documents": counts})


def _extract_candidate_terms(
    batches: Iterable[pa.RecordBatch], revealing: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield non-identifier words that match the `revealing` Bloom filter, trimming surrounding punctuation."""
    for chunk in iter_chunks(batches):
        words = Words.of(chunk["text"])
        terms = normalise_words(words.vocabulary)
        keys = hash_strings(terms)
        candidate_codes = probe_bloom_filter(revealing, keys)
        stems = _stem_terms(terms.take(candidate_codes))
        candidates = pa.table(
            {
                "term": keys[candidate_codes],
                "stem": hash_strings(stems),
                "stem_text": stems,
            }
        ).to_pylist()
        candidates_by_code = dict(
            zip(candidate_codes.tolist(), candidates, strict=True)
        )
        is_candidate = np.isin(words.codes, candidate_codes)
        starts = segment_starts(words.lengths)
        records = []
        for row_idx in np.flatnonzero(segment_sums(is_candidate, words.lengths)):
            (row,) = chunk.slice(row_idx, 1).to_pylist()
            doc_slice = slice(starts[row_idx], starts[row_idx] + words.lengths[row_idx])
            bounds, non_identifier_mask, _ = _find_word_bounds(
                row["text"], find_identifiers(row["text"])
            )
            for word_idx in np.flatnonzero(
                is_candidate[doc_slice] & non_identifier_mask
            ):
                trimmed_match = _TRIMMED_WORD_PATTERN.search(
                    row["text"], *bounds[word_idx]
                )
                start, end = trimmed_match.span() if trimmed_match else bounds[word_idx]
                records.append(
                    row
                    | candidates_by_code[words.codes[doc_slice][word_idx]]
                    | {"start": start, "end": end}
                )
        yield pa.RecordBatch.from_pylist(records, _CANDIDATE_SCHEMA)


def _replace_spans(contents: pa.Array, edits: pa.Array) -> pa.Array:
    def apply_replacements(text: str, spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in sorted(
            spans, key=lambda span: (span["start"], -span["end"], span["replacement"])
        ):
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], span["replacement"]]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    rows = zip(contents.to_pylist(), edits.to_pylist(), strict=True)
    return pa.array(
        [apply_replacements(text, spans) if spans else None for text, spans in rows],
        pa.string(),
    )
