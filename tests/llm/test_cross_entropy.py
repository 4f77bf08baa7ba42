"""Tests for cross-entropy difference against pure-Python reference n-gram models."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.cross_entropy import cross_entropy_difference
from starmart.llm.varints import pack_lists, unpack_lists
from starmart.session import session_settings
from tests.llm.corpora import (
    documents,
    sort_nulls_first,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_sorted_rows

PRIOR = 20.0


def reference_cross_entropy(rows, target_texts, order):
    def tokenize(text):
        return re.findall(
            rb"[A-Za-z0-9\x80-\xff]+|[^\sA-Za-z0-9\x80-\xff]+", (text or "").encode()
        )

    frequencies = Counter(token for text in target_texts for token in tokenize(text))
    vocabulary = {token for token in frequencies if frequencies[token] >= 2}

    def extract_ngrams(text):
        tokens = [
            token if token in vocabulary else "unknown" for token in tokenize(text)
        ]
        padded = ["end"] * (order - 1) + tokens + ["end"]
        return [
            tuple(padded[start : start + order])
            for start in range(len(padded) - order + 1)
        ]

    def count_ngrams(texts):
        suffixes = [
            ngram[start:]
            for text in texts
            for ngram in extract_ngrams(text)
            for start in range(order)
        ]
        return Counter(suffixes) + Counter(
            (*suffix[:-1], "anything") for suffix in suffixes
        )

    target_counts = count_ngrams(target_texts)
    background_counts = count_ngrams(text for _, text in rows)
    min_corpus_size = max(
        1, min(target_counts["anything",], background_counts["anything",])
    )

    def compute_loss(text, counts, excluded):
        scale = min_corpus_size / max(1, counts["anything",])
        total_bits = 0
        for ngram, occurrences in Counter(extract_ngrams(text)).items():
            probability = 1 / (len(vocabulary) + 2)
            prior = len(vocabulary) + 2
            for suffix in (ngram[-length:] for length in range(1, order + 1)):
                count, context_count = (
                    scale * (counts[k] - excluded[k])
                    for k in (suffix, (*suffix[:-1], "anything"))
                )
                probability = (count + prior * probability) / (context_count + prior)
                prior = PRIOR
            total_bits -= occurrences * math.log2(probability)
        return total_bits / len(extract_ngrams(text))

    for doc_id, text in rows:
        losses = compute_loss(text, target_counts, Counter()), compute_loss(
            text, background_counts, count_ngrams([text])
        )
        yield doc_id, len(extract_ngrams(text)), *losses, losses[0] - losses[1]


@given(st.lists(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300))))
@settings(deadline=None, derandomize=True)
def test_varint_lists_round_trip(lists):
    values = np.array(sum(lists, []), np.int64)
    offsets = np.cumsum([0, *map(len, lists)])
    assert [part.tolist() for part in unpack_lists(pack_lists(values, offsets))] == [
        values.tolist(),
        offsets.tolist(),
    ]


@pytest.mark.parametrize(
    ("order", "targets", "block_bytes", "broadcast"),
    [
        (1, 40, 1 << 20, 1 << 19),
        (2, 0, 1 << 20, 300),
        (2, 40, 500, 0),
        (3, 40, 8000, 300),
    ],
)
def test_losses_match_reference_models(
    spark, as_if_large, order, targets, block_bytes, broadcast
):
    long_word = "ka" * 100
    rows = [
        (doc_id, generate_text(doc_id, 80, ["aa", "bb"][doc_id % 2]) + "?! ka ka")
        for doc_id in range(60)
    ]
    rows += [
        *make_edge_case_documents(),
        (2000, f"{long_word} lo"),
        (2001, f"{long_word}x lo"),
    ]
    target = [
        *[
            generate_text(-seed - 100, 100) + f". {long_word}"
            for seed in range(targets)
        ],
        *[None][:targets],
    ]
    scores = cross_entropy_difference(
        documents(spark, rows),
        documents(spark, zip(target), "text string"),
        order,
        2,
        PRIOR,
        block_bytes,
        broadcast,
    )
    # Force a shard or block to span multiple Arrow batches.
    with session_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "1k"}):
        actual = collect_sorted_rows(scores)
    assert actual == [
        pytest.approx(row)
        for row in sort_nulls_first(reference_cross_entropy(rows, target, order))
    ]


def test_unseen_in_domain_documents_score_lowest(spark):
    rows = [
        (doc_id, generate_text(doc_id, 50, "aa" if doc_id < 20 else "bb"))
        for doc_id in range(60)
    ]
    target = documents(
        spark, [(None, generate_text(seed, 200)) for seed in range(100, 200)]
    )
    lowest_scores = (
        cross_entropy_difference(documents(spark, rows), target)
        .orderBy("score")
        .limit(20)
    )
    assert collect_sorted_rows(lowest_scores.select("doc_id")) == list(zip(range(20)))


def test_counting_and_scoring_reuse_block_shuffle(spark):
    docs = documents(
        spark, [(doc_id, generate_text(doc_id, 200)) for doc_id in range(20)]
    )
    scores = cross_entropy_difference(docs, docs, broadcast_tokens=10)
    assert len(scores.collect()) == 20
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ReusedExchange \[[^\]]*\btokens#", plan)


def test_rejects_ngram_order_too_high_for_vocabulary(spark):
    docs = documents(spark, [(1, generate_text(1, 2000))])
    with pytest.raises(ValueError, match="63 bits"):
        cross_entropy_difference(docs, docs, order=12)


def test_empty_input(spark):
    assert (
        collect_sorted_rows(
            cross_entropy_difference(
                documents(spark, []), documents(spark, [(1, "ka ka")])
            )
        )
        == []
    )
