"""Tests for packing patterns and the round trip between documents and packed sequences."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_pieces,
    shortest_pack_first,
)
from starmart.llm.tokenizing import resolve_tokenizer_path
from starmart.operators import skew
from tests.llm.corpora import documents, make_edge_case_documents, generate_text
from tests.support import collect_sorted_rows

END_ID, PAD_ID, LENGTH = 0, 77, 128


def reference_pack_sizes(lengths, max_length):
    """Return the sorted pack sizes produced by worst-fit decreasing bin packing."""
    pack_sizes = []
    for length in sorted(lengths, reverse=True):
        pack_sizes.sort()
        if pack_sizes and pack_sizes[0] + length <= max_length:
            pack_sizes[0] += length
        else:
            pack_sizes.append(length)
    return sorted(pack_sizes)


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
@settings(deadline=None, derandomize=True)
def test_patterns_match_reference_packing(histogram):
    packs = list(Counter(shortest_pack_first(histogram, 24)).elements())
    assert Counter(length for pack in packs for length in pack) == histogram
    assert sorted(map(sum, packs)) == reference_pack_sizes(
        Counter(histogram).elements(), 24
    )


def test_pattern_count_is_bounded_for_large_corpus():
    patterns = shortest_pack_first(
        {length: 10**12 // length for length in range(1, 257)}, 256
    )
    assert len(patterns) <= 3 * 256


def test_every_token_is_packed_exactly_once_with_little_padding(spark, as_if_large):
    rows = [
        (doc_id, generate_text(doc_id, doc_id % 70)) for doc_id in range(400)
    ] + make_edge_case_documents()
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    packed = pack_pieces(
        chunk_documents(documents(spark, rows), path, END_ID, LENGTH), LENGTH
    )
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "").ids, END_ID], "<u4")
        expected.update(
            (doc_id, i, len(ids), ids[i : i + LENGTH].tobytes())
            for i in range(0, len(ids), LENGTH)
        )
    assert (
        Counter(
            collect_sorted_rows(
                packed.select("doc_id", "start", "doc_tokens", "token_ids")
            )
        )
        == expected
    )

    sequences = defaultdict(list)
    for seq_id, offset, ids in collect_sorted_rows(
        packed.select("sequence_id", "offset", "token_ids")
    ):
        assert offset == len(sequences[seq_id])
        sequences[seq_id] += np.frombuffer(ids, "<u4").tolist()
    assert list(sequences) == list(range(len(sequences)))
    assert sum(map(len, sequences.values())) > 0.99 * LENGTH * len(sequences)
    for seq_id, padded in collect_sorted_rows(
        assemble_sequences(packed, LENGTH, PAD_ID).select("sequence_id", "token_ids")
    ):
        ids = sequences[seq_id]
        padding = 0 if len(ids).bit_count() == 1 else LENGTH - len(ids)
        assert (len(ids) <= LENGTH, np.frombuffer(padded, "<u4").tolist()) == (
            True,
            ids + [PAD_ID] * padding,
        )


def make_equal_length_pieces(spark, length, count):
    ids = np.arange(length or 0, dtype="<u4").tobytes()
    rows = [(doc_id, 0, length, ids, "old", "mine") for doc_id in range(count)]
    return documents(
        spark,
        rows,
        "doc_id long, start long, length int, token_ids binary, offset string, task string",
    )


def test_equal_length_pieces_with_clashing_columns_and_no_broadcast(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    packed = pack_pieces(make_equal_length_pieces(spark, 3, 7), 10).select(
        "sequence_id", "offset", "task", "rank"
    )
    assert collect_sorted_rows(packed) == [
        (i // 3, i % 3 * 3, "mine", "extra") for i in range(7)
    ]


def test_splits_pieces_to_reduce_padding(spark):
    packed = pack_pieces(make_equal_length_pieces(spark, 10, 40), 16)
    head, tail = (part.tobytes() for part in np.split(np.arange(10, dtype="<u4"), [8]))
    assert collect_sorted_rows(
        packed.select("doc_id", "start", "length", "token_ids")
    ) == [
        part
        for doc_id in range(40)
        for part in ((doc_id, 0, 8, head), (doc_id, 8, 2, tail))
    ]
    token_positions = packed.selectExpr(
        "sequence_id", "explode(sequence(offset, offset + length - 1))"
    )
    assert collect_sorted_rows(token_positions) == [
        divmod(position, 16) for position in range(400)
    ]


@pytest.mark.parametrize("length", [None, 11])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 10"):
        pack_pieces(make_equal_length_pieces(spark, length, 1), 10)


def test_empty_input(spark):
    pieces = chunk_documents(
        documents(spark, []),
        resolve_tokenizer_path("byte_bpe_50k.json"),
        END_ID,
        LENGTH,
    )
    assert collect_sorted_rows(pack_pieces(pieces, LENGTH)) == []
