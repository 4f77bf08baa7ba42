"""Tests that distinct texts are not conflated when so many share one ID that their 32-bit hashes collide."""

import pytest
from pyspark.sql import functions as F

from starmart.llm.mixing import mix_sources, repeating_weights
from starmart.llm.simhash import drop_near_duplicates
from starmart.llm.suffix_dedup import remove_repeated_spans
from tests.llm.corpora import documents
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def colliding(spark):
    """Return two unrelated synthetic 256-byte texts with the same Murmur3 hash."""
    digests = [F.sha2(F.concat(F.lit(prefix), "id"), 512) for prefix in "ab"]
    texts = spark.range(300_000).select(F.concat(*digests).alias("text"))
    texts_by_hash = texts.groupBy(F.hash("text")).agg(
        F.sort_array(F.collect_list("text")).alias("texts")
    )
    return texts_by_hash.filter("size(texts) = 2").orderBy("texts").first().texts


def test_span_removal_leaves_colliding_text_unchanged(spark, colliding):
    duplicate_text, unique_text = colliding
    docs = documents(
        spark, [(7, duplicate_text), (7, unique_text), (8, duplicate_text)]
    )
    assert collect_sorted_rows(
        remove_repeated_spans(docs).select("doc_id", "text")
    ) == [(7, unique_text)]


def test_near_dedup_keeps_both_colliding_texts(spark, colliding):
    rows = [(7, text) for text in colliding]
    assert (
        collect_sorted_rows(
            drop_near_duplicates(documents(spark, rows)).select("doc_id", "text")
        )
        == rows
    )


def test_single_epoch_mix_includes_each_text_once(spark, colliding):
    rows = [(7, text, "web") for text in colliding]
    mix = mix_sources(
        documents(spark, rows, "doc_id long, text string, source string"),
        repeating_weights([1]),
    )
    assert collect_sorted_rows(mix.select("doc_id", "text", "source")) == rows
