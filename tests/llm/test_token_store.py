"""Tests for per-word tokenization, directly addressable codes, and token store round trips."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from starmart.frames import local_frame
from starmart.llm import tokenizing
from starmart.llm.addressable_codes import (
    AddressableCodes,
    choose_chunk_widths,
    encode_ids,
)
from starmart.llm.token_store import (
    open_shard,
    read_token_store,
    lookup_tokens,
    write_token_store,
)
from starmart.llm.tokenizing import DocumentEncoder, resolve_tokenizer_path
from tests.llm.corpora import (
    documents,
    sort_nulls_first,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_sorted_rows

EOS_TOKEN_ID = 1
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x7f\x85\xa0\u1680\u2003\u2028\u205f\u3000\u0301\0",
    *"aZΣàİßÅ7語.,!<",
    *["  ", "'s", "the"],
]


def make_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def assert_encodes_like(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array([text.encode() for text in texts]))
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, EOS_TOKEN_ID]
        for text in texts
    ]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
    ] == expected


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer = make_reference_tokenizer(request.param)
    return DocumentEncoder(tokenizer.to_str(), EOS_TOKEN_ID), tokenizer


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=8,
    )
)
@settings(max_examples=300, deadline=None, derandomize=True)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    assert_encodes_like(*encoders, texts)


def test_word_splitting_preserves_token_ids_for_unicode_characters(encoders):
    assert_encodes_like(
        *encoders, [f"{c}a{c}.\n{c} {c} \n" for c in map(chr, range(0x3100))]
    )


def test_full_cache_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 100)
    for seed in range(3):
        assert_encodes_like(*encoders, [generate_text(seed, 200)])


def test_falls_back_to_full_text_when_tokenizer_merges_across_spaces():
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "a b": 2, "a": 3}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Split(",", "removed")
    assert_encodes_like(
        DocumentEncoder(tokenizer.to_str(), EOS_TOKEN_ID), tokenizer, ["a b,a"]
    )


@pytest.mark.parametrize("widths", [None, [16, 16], [1, 2, 4, 8, 16, 1], [8, 8, 8, 8]])
@pytest.mark.parametrize("size", [0, 1, 512, 3001])
def test_addressable_codes_round_trip_by_index_and_range(widths, size):
    rng = np.random.default_rng(size)
    ids = (rng.integers(0, 2**32, size) >> rng.integers(0, 32, size)).astype(np.uint32)
    encoded = encode_ids(ids, widths)
    codes = AddressableCodes(lambda length, offset: encoded[offset : offset + length])
    assert [codes[position] for position in range(len(codes))] == ids.tolist()
    for start, stop in np.sort(rng.integers(0, size + 1, (20, 2))):
        assert codes.between(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(IndexError):
        codes[size]


def test_small_ids_encode_compactly_and_point_lookup_reads_few_bytes():
    ids = np.minimum(np.random.default_rng(0).zipf(1.3, 200_000), 50_000).astype(
        np.uint32
    )
    encoded, read_sizes = encode_ids(ids), []
    codes = AddressableCodes(
        lambda length, offset: read_sizes.append(length)
        or encoded[offset : offset + length]
    )
    read_sizes.clear()
    position = int(np.flatnonzero(ids == 50_000)[-1])
    assert codes[position] == 50_000
    assert sum(read_sizes) <= 72 * len(choose_chunk_widths(ids))
    assert len(encoded) < 1.2 * len(ids)


def test_store_contains_all_documents_in_id_order(spark, as_if_large, tmp_path):
    rows = [
        (doc_id, generate_text(doc_id, doc_id)) for doc_id in range(90, 0, -1)
    ] + make_edge_case_documents()
    folder = str(tmp_path / "a store")
    tokenizer = make_reference_tokenizer("word_bpe_49k.json")
    write_token_store(
        documents(spark, rows),
        folder,
        resolve_tokenizer_path("word_bpe_49k.json"),
        EOS_TOKEN_ID,
        shard_tokens=700,
    )
    # Simulate a truncated, orphaned shard left by a failed task.
    Path(folder, "shards", "unlisted.dac").write_bytes(b"cut off")

    stored_rows = collect_sorted_rows(
        read_token_store(spark, folder).select(
            "start", "n_tokens", "doc_id", "token_ids"
        )
    )
    start_offsets, token_counts, doc_ids, blobs = zip(*stored_rows)
    assert list(start_offsets) == np.cumsum([0, *token_counts[:-1]]).tolist()
    assert list(zip(doc_ids)) == sort_nulls_first(zip(doc_ids))
    assert sort_nulls_first(
        (doc_id, np.frombuffer(blob, "<u4").tolist())
        for doc_id, blob in zip(doc_ids, blobs)
    ) == (
        sort_nulls_first(
            (doc_id, [*tokenizer.encode(text or "").ids, EOS_TOKEN_ID])
            for doc_id, text in rows
        )
    )

    corpus = np.frombuffer(b"".join(blobs), "<u4")
    positions = [0, 0, *start_offsets[1::7], len(corpus) - 1]
    requests_df = local_frame(
        spark, zip([*positions, None, -1, len(corpus)]), "position long"
    )
    assert collect_sorted_rows(lookup_tokens(requests_df, folder)) == [
        (position, corpus[position]) for position in positions
    ]
    with pytest.raises(ValueError, match="Not a token shard"), open_shard(
        f"{folder}/shards/unlisted.dac"
    ):
        pass


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    write_args = (
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path("word_bpe_49k.json"),
        EOS_TOKEN_ID,
    )
    write_token_store(*write_args)
    assert collect_sorted_rows(read_token_store(spark, str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_token_store(*write_args)
