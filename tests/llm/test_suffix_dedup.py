"""Tests for repeated span removal against a brute-force reference that counts every byte window."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import suffix_dedup, suffix_sorting
from starmart.llm.suffix_dedup import remove_repeated_spans, find_repeated_spans
from starmart.llm.suffix_sorting import multikey_quicksort
from starmart.session import session_settings
from tests.llm.corpora import (
    documents,
    sort_nulls_first,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_sorted_rows


def reference_suffix_dedup(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = True
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(text)), duplicate_mask.tolist().__getitem__
            )
            if is_duplicate
        ]
        remaining_bytes = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, len(text), [
            (run[0], run[-1] + 1) for run in runs
        ], remaining_bytes


def assert_matches_reference(spark, rows, length, **options):
    result_rows = find_repeated_spans(
        documents(spark, rows), length, **options
    ).collect()
    actual = [
        (doc_id, size, list(map(tuple, spans)), bytes(remaining_bytes))
        for doc_id, size, spans, remaining_bytes in result_rows
    ]
    assert sort_nulls_first(actual) == sort_nulls_first(
        reference_suffix_dedup(rows, length)
    )


@given(st.lists(st.tuples(*[st.integers(0, 2)] * 4)))
@settings(deadline=None, derandomize=True)
def test_multikey_quicksort_sorts_rows(rows):
    keys = np.array(rows, np.uint64).reshape(-1, 4)
    assert list(map(tuple, keys[multikey_quicksort(keys)])) == sorted(rows)


def test_matches_reference_on_injected_duplicates_and_edge_cases(spark):
    passage = generate_text(1, 100)
    rows = [
        *[
            (
                doc_id,
                f"{generate_text(doc_id, 30)} {passage} {generate_text(-doc_id - 99, 30, 'cc')}",
            )
            for doc_id in range(10, 50)
        ],
        *[
            (1, f"<{generate_text(2, 100)[:200]}>"),
            (2, f"[{generate_text(2, 100)[:200]}]"),
        ],
        *[
            (3, f"<{generate_text(3, 100)[:199]}>"),
            (4, f"[{generate_text(3, 100)[:199]}]"),
        ],
        *[
            (5, "x" * 200),
            (6, "y" * 201),
            (7, "echo " * 5000),
            (8, generate_text(8, 50) + "|" + generate_text(8, 50)),
        ],
        *make_edge_case_documents(),
    ]
    assert_matches_reference(spark, rows, 200)


@pytest.mark.parametrize(
    ("length", "alphabet", "bucket_bytes"),
    [(8, "abc\0", 400), (14, "a\0", 300), (40, "ab", 500)],
)
def test_finds_all_duplicates_with_many_buckets_and_small_blocks(
    spark, monkeypatch, as_if_large, length, alphabet, bucket_bytes
):
    monkeypatch.setattr(suffix_sorting, "BLOCK_WINDOWS", 97)
    monkeypatch.setattr(suffix_dedup, "SORT_ROWS", 20)
    rng = random.Random(length)
    fragments = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 2 * length))) for _ in range(120)
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments + fragments[:1] * 40, k=3)))
        for doc_id in range(100)
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
    ):
        assert_matches_reference(spark, rows, length, bucket_bytes=bucket_bytes)


def test_line_shared_by_all_documents_is_compared_across_batches(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SORT_ROWS", 8)
    monkeypatch.setattr(suffix_sorting, "BLOCK_WINDOWS", 500)
    shared_line = generate_text(1, 20)[:56]
    rows = [
        (doc_id, f"{doc_id % 23:04}{shared_line}{doc_id % 7:04}|{doc_id}")
        for doc_id in range(250)
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        assert_matches_reference(spark, rows, 64)


def test_finds_duplicates_across_bucket_boundaries(spark, monkeypatch):
    # Every window becomes a splitter and is partitioned on its own, so duplicates are only found at bucket boundaries.
    monkeypatch.setattr(suffix_dedup, "SAMPLES_PER_BUCKET", 1)
    monkeypatch.setattr(suffix_sorting, "BLOCK_WINDOWS", 1)
    rows = [
        (1, "<0123456789>"),
        (2, "[0123456789]"),
        (3, "abcdefghij"),
        (4, "abcdefghij"),
        (5, "-abcdefghij"),
    ]
    assert_matches_reference(spark, rows, 10, bucket_bytes=1)


def test_span_removal_preserves_schema_and_character_boundaries(spark):
    # The two accented letters share their first UTF-8 byte.
    passage = generate_text(1, 60)
    docs = documents(
        spark,
        [
            (1, f"A{passage}é!"),
            (2, f"B{passage}è?"),
            (3, passage),
            (4, None),
            (5, ""),
            (6, "é"),
        ],
    )
    deduplicated_df = remove_repeated_spans(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        (1, "A!"),
        (2, "B?"),
        (4, None),
        (5, ""),
        (6, "é"),
    ]


def test_handles_empty_input(spark):
    assert_matches_reference(spark, [], 200)
