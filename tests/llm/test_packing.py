import os
import random
import struct
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyloom.llm.packing import assemble_sequences, pack_pieces, pack_sum_of_squares
from tallyloom.llm.tokenisation import _encode_words, tokenise_into_pieces
from tests.builders import frame
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_edge_case_documents_df,
)
from tests.support import collect_multiset, collect_by_key, collect_records

PIECES_SCHEMA = "doc_id long, piece int, length long, ids binary"


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_pieces(
    rows: list[tuple], tokenizer_path: str, capacity: int = 2048
) -> Counter:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(token_ids), capacity):
            chunk = token_ids[start : start + capacity]
            pieces[
                doc_id,
                start // capacity,
                start,
                len(chunk),
                struct.pack(f"<{len(chunk)}I", *chunk),
            ] += 1
    return pieces


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_token_ids_match_reference(spark, name, by_word):
    pieces_df = tokenise_into_pieces(
        create_edge_case_documents_df(spark), get_tokenizer_path(name), by_word=by_word
    )
    assert collect_multiset(pieces_df) == reference_pieces(
        [*EDGE_CASE_TEXTS.items(), (4, EDGE_CASE_TEXTS[4])], get_tokenizer_path(name)
    )


def test_word_cache_preserves_token_ids(spark):
    rng = random.Random(1)
    fragments = [
        *"aΣσİ' \n\x0b\x1c\x85  ́😀1.",
        "'s",
        "'LL",
        "<|endoftext|>",
        "ΟΔΟΣ",
        "ﬁ",
        "한",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(400)
    ] + [" ", "a b c d e f g"]
    pieces_df = tokenise_into_pieces(
        create_documents_df(spark, texts),
        get_tokenizer_path(),
        capacity=8,
        by_word=True,
    )
    assert collect_multiset(pieces_df) == reference_pieces(
        list(enumerate(texts)), get_tokenizer_path(), capacity=8
    )


@pytest.mark.parametrize(("marked", "lists"), [([], 0), (["\x03", "a\x03b"], 1)])
def test_uncached_words_are_encoded_as_one_string_unless_they_contain_delimiter(
    marked, lists
):
    words = [
        "\xa0",
        "\u0301a",
        "it's",
        "<|endoftext|>",
        *marked,
        *(f"Word{i}," for i in range(600)),
        "\x85",
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    tokenizer_spy = Mock(wraps=tokenizer)
    expected = [tokenizer.encode(word, add_special_tokens=False).ids for word in words]
    encoded = _encode_words(tokenizer_spy, pa.array(words))
    assert encoded.to_pylist() == [
        struct.pack(f"<{len(token_ids)}I", *token_ids) for token_ids in expected
    ]
    assert (
        sum("is_pretokenized" in call.kwargs for call in tokenizer_spy.method_calls)
        == lists
    )


@pytest.mark.parametrize("seed", range(5))
def test_each_bin_assignment_minimises_sum_of_squares(seed):
    def sum_of_squares(gaps: dict) -> int:
        return sum(count**2 for gap, count in Counter(gaps.values()).items() if gap)

    lengths, gaps = random.Random(seed).choices(range(1, 13), k=150), {}
    for length, assigned_bin, offset in zip(
        lengths, *pack_sum_of_squares(lengths, 12), strict=True
    ):
        candidates = {
            bin_id: {**gaps, bin_id: gap - length}
            for bin_id, gap in {**gaps, len(gaps): 12}.items()
            if gap >= length
        }
        assert offset == 12 - gaps.get(assigned_bin, 12)
        assert sum_of_squares(candidates[assigned_bin]) == min(
            map(sum_of_squares, candidates.values())
        )
        gaps = candidates[assigned_bin]


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="does not fit"):
        pack_sum_of_squares([13], 12)


def test_sequences_are_contiguous_and_nearly_full_across_shards(spark):
    rng = random.Random(1)
    sizes = [min(int(rng.lognormvariate(3.5, 1)) + 1, 128) for _ in range(3_000)]
    rows = [
        (i // 2, i % 2, size, bytes([i % 256]) * size) for i, size in enumerate(sizes)
    ]
    pieces_df = frame(
        spark, PIECES_SCHEMA, rows + rows[:5] + [(None, None, 3, b"abc")]
    ).withColumn("offset", F.lit("stale"))
    packed_df = pack_pieces(
        pieces_df.withColumn("number", F.lit("own")),
        capacity=128,
        pieces_per_shard=1_000,
    )
    assert collect_multiset(
        packed_df, "doc_id", "piece", "length", "ids"
    ) == collect_multiset(pieces_df.drop("offset"))

    sequences = defaultdict(list)
    for row in sorted(collect_records(packed_df), key=lambda row: row["offset"]):
        sequences[row["sequence_id"]].append(row)
    assembled = collect_by_key(assemble_sequences(packed_df), "sequence_id")
    for sequence_id, sequence_rows in sequences.items():
        end_offsets = list(accumulate(row["length"] for row in sequence_rows))
        assert [row["offset"] for row in sequence_rows] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] <= 128
        assert assembled[sequence_id]["ids"] == b"".join(
            row["ids"] for row in sequence_rows
        )
    assert len(sequences) <= 1.02 * sum(sizes) / 128


def test_empty_input_yields_no_sequences(spark):
    assert pack_pieces(
        tokenise_into_pieces(create_documents_df(spark, []), get_tokenizer_path())
    ).isEmpty()
