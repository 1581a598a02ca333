"""I-Match fingerprints with lexicon randomisation (Chowdhury et al., 2002; Kołcz et al., 2004), in pure Spark SQL.

A text's distinct terms with mid-range inverse document frequency (IDF) are sorted and hashed. One changed term
would change that hash, so it is also computed over random subsets of the lexicon, most of which exclude that term.
The subsets vary in size: large ones match only near-duplicates, while smaller ones tolerate larger edits.
"""

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.corpus import texts
from tallyloom.llm.scratch import stored
from tallyloom.runtime import broadcast_if_small


def generate_subset_masks(
    levels: int = 8, per_level: int = 4, seed: int = 0
) -> list[int]:
    """Generate bit masks for the full lexicon, then `per_level` random subsets each of a half, a quarter and so on.

    A term belongs to a subset if its hash has none of the mask's bits set.
    """
    rng = random.Random(seed)
    bit_counts = [level for level in range(1, levels + 1) for _ in range(per_level)]
    return [
        0,
        *(
            sum(1 << bit for bit in rng.sample(range(63), n_bits))
            for n_bits in bit_counts
        ),
    ]


def build_idf_lexicon(
    docs: DataFrame, min_idf: float = 1.5, max_idf: float = 7.5, min_documents: int = 2
) -> DataFrame:
    """Return the hashes, as `term`, of the terms whose IDF, ln(documents / documents with the term), is in range.

    The lexicon size is at most e ** `max_idf` times the mean number of terms per document, regardless of corpus size.
    Terms are lowercased runs of letters and digits. Each row with a non-null id counts as a document.
    """
    corpus = texts(docs)
    doc_frequencies = (
        corpus.select(_explode_distinct_terms())
        .groupBy(F.xxhash64("word").alias("term"))
        .count()
    )
    in_range = F.log(corpus.count() / F.col("count")).between(min_idf, max_idf) & (
        F.col("count") >= min_documents
    )
    return stored(doc_frequencies.filter(in_range).select("term"), "idf-lexicon")


def compute_imatch_signatures(
    docs: DataFrame, lexicon: DataFrame, subset_masks: Sequence[int] | None = None
) -> DataFrame:
    """Return `doc_id` and `signatures`: a hash of the text's sorted terms in each subset, or null if it has none.

    A text with no lexicon terms, such as a null or empty one, falls back to the hash of the full text as its only
    signature, so it matches only exact duplicates. Rows are deduplicated, and rows with a null id are dropped.
    """
    corpus = texts(docs).withColumn("text_hash", F.xxhash64("text"))
    terms = corpus.select("doc_id", "text_hash", _explode_distinct_terms()).withColumn(
        "term", F.xxhash64("word")
    )
    lexicon_terms = terms.join(broadcast_if_small(lexicon), "term", "left_semi")
    term_sets = lexicon_terms.groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_set("term")).alias("terms")
    )
    all_docs = (
        corpus.select("doc_id", "text_hash")
        .distinct()
        .join(term_sets, ["doc_id", "text_hash"], "left")
    )

    def compute_signature(mask: int) -> Column:
        subset_terms = F.filter(
            "terms", lambda term: term.bitwiseAND(F.lit(mask).cast("long")) == 0
        )
        return F.transform(
            F.array(subset_terms),
            lambda subset: F.when(F.size(subset) > 0, F.xxhash64(subset)),
        )[0]

    first, *others = map(compute_signature, subset_masks or generate_subset_masks())
    return all_docs.select(
        "doc_id", F.array(F.coalesce(first, "text_hash"), *others).alias("signatures")
    )


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures, over the subsets in which either text has a term."""
    matches = F.zip_with(
        left, right, lambda a, b: F.when(a.isNotNull() | b.isNotNull(), a.eqNullSafe(b))
    )
    return F.size(F.filter(matches, lambda is_match: is_match)) / F.size(
        F.array_compact(matches)
    )


def compare_versions(docs: DataFrame, edited: DataFrame) -> DataFrame:
    """Fingerprint `docs` and their stored `edited` versions (`doc_id`, `next_id`, `n_chars`, `text`) with one lexicon.

    For each version, `near_edited` is its similarity to the original, and `near_next` is the original's similarity
    to the document referenced by `next_id`. The gap between the two shows how well the fingerprints discriminate.
    """
    lexicon = build_idf_lexicon(docs)
    original_signatures = stored(compute_imatch_signatures(docs, lexicon), "signatures")
    edited_signatures = stored(
        compute_imatch_signatures(edited, lexicon), "edited-signatures"
    )
    joined = (
        edited.select(
            "doc_id", "next_id", "n_chars", F.sha2("text", 256).alias("edited_sha256")
        )
        .join(original_signatures.toDF("next_id", "of_next"), "next_id")
        .join(original_signatures, "doc_id")
        .join(edited_signatures.toDF("doc_id", "of_edited"), "doc_id")
    )
    return joined.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        format_signatures("signatures").alias("fingerprint"),
        format_signatures("of_edited").alias("edited_fingerprint"),
        signature_similarity("signatures", "of_edited").alias("near_edited"),
        signature_similarity("signatures", "of_next").alias("near_next"),
    )


def format_signatures(signatures: Column | str) -> Column:
    """Format the signatures as hyphen-separated hexadecimal, with an empty string for each null."""
    return F.array_join(
        F.transform(signatures, lambda value: F.lower(F.lpad(F.hex(value), 16, "0"))),
        "-",
        "",
    )


def _explode_distinct_terms() -> Column:
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.explode(F.array_distinct(words)).alias("word")
