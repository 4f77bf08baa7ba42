"""End-to-end tests for the queries and the pipeline. The injected duplicate documents and passages are synthetic."""

import hashlib
import zlib
from collections import Counter
from functools import partial

import duckdb
import numpy as np
import pytest
import xxhash

import corpus_pipeline
from starmart.concurrency import run_concurrently
from starmart.expected import read_expected_sql
from starmart.llm import queries
from starmart.scratch import materialize
from tests.llm.corpora import (
    documents,
    embeddings,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, get_data_folder, collect_sorted_rows

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def area_under_roc(labelled_scores):
    positives, negatives = (
        [score for score, label in labelled_scores if label == class_id]
        for class_id in (1, 0)
    )
    return np.mean(
        [(pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives]
    )


def collect_held_out_scores(spark, query, score_expr, label_expr):
    folder = get_data_folder("sf0.01")
    labelled = (
        query(spark, folder)
        .filter("held_out")
        .join(queries.read_table(spark, folder, "labels"), "doc_id")
    )
    return collect_sorted_rows(labelled.selectExpr(score_expr, label_expr))


def test_query_digests_match_hand_computed_values(spark, tmp_path):
    def crc(*token_ids):
        return zlib.crc32(np.array(token_ids, "<u4").tobytes())

    def run_query(query):
        return query, collect_sorted_rows(query(spark, str(tmp_path)))

    documents(spark, [(2, "Hello world"), (1, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    vectors = [(100, [3.0, 4.0]), (5, [6.0, 8.0]), (7, [3.0, -4.0]), (200, None)]
    embeddings(spark, vectors).write.parquet(str(tmp_path / "embeddings.parquet"))
    empty_hash, text_hash = (
        hashlib.sha256(text).hexdigest() for text in (b"", b"Hello world")
    )
    expected = {
        queries.addressable_token_store: [
            (1, 0, 1, crc(1)),
            (2, 1, 3, crc(3306, 1002, 1)),
        ],
        queries.suffix_array_dedup: [
            (1, 0, 0, 0, empty_hash),
            (2, 11, 0, 0, text_hash),
        ],
        queries.shortest_pack_first_packing: [
            (1, 0, 1, crc(0), 1, 0, 3),
            (2, 0, 3, crc(15496, 995, 0), 3, 0, 0),
        ],
        queries.simhash_near_dedup: [
            (1, "0" * 16, 1),
            (2, xxhash.xxh64_hexdigest(b"hello world", 42), 2),
        ],
        queries.embedding_near_dedup: [
            (5, 1, 5, True),
            (7, 0, 7, True),
            (100, 1, 5, False),
            (200, 0, 200, True),
        ],
        queries.adaptive_scan_neighbours: [(100, 1, 5, 5.0), (100, 2, 7, 8.0)],
    }
    assert (
        dict(run_concurrently(spark, [partial(run_query, query) for query in expected]))
        == expected
    )


def test_mix_sizes_and_targets_match_reference_sql(spark):
    folder = get_data_folder("sf0.01")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'"
        )
        expected = connection.sql(
            read_expected_sql(queries.pivotal_source_mix)
        ).to_arrow_table()
    assert_same_rows(
        queries.pivotal_source_mix(spark, folder).select(expected.column_names),
        expected,
    )


def test_toxicity_auc_on_held_out_documents(spark):
    assert (
        area_under_roc(
            collect_held_out_scores(spark, queries.lexicon_toxicity, "score", "toxic")
        )
        >= 0.85
    )


def test_cross_entropy_auc_on_held_out_documents(spark):
    assert (
        area_under_roc(
            collect_held_out_scores(
                spark, queries.cross_entropy_scores, "-score", "quality"
            )
        )
        >= 0.8
    )


def test_language_id_accuracy_on_held_out_documents(spark):
    folder = get_data_folder("sf0.01")
    docs = queries.read_table(spark, folder, "documents")
    predictions = queries.subword_language_id(spark, folder).join(docs, "doc_id")
    assert (
        predictions.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred AND NOT rejected))")
        .first()[0]
        >= 0.98
    )


def test_each_pipeline_stage_produces_expected_output(spark):
    passage = generate_text(-1, 70)
    clean = [
        (doc_id, generate_text(doc_id + 2, 150, ["aa", "bb"][doc_id % 2]))
        for doc_id in range(60)
    ]
    duplicates = [
        (100, clean[0][1]),
        (102, clean[2][1].upper()),
        *[(n, f"{generate_text(n, 99)} {passage}") for n in (104, 106)],
    ]
    rows = [
        (doc_id, text, ["aa", "bb"][doc_id % 2], f"s{doc_id % 3}", len(text))
        for doc_id, text in clean + duplicates
    ]
    docs = documents(
        spark,
        rows + [(*row, None, None, None) for row in make_edge_case_documents()[:4]],
        COLUMNS,
    )

    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        result = materialize(stage(spark, docs, "unused"))
        assert name == "packing" or result.dtypes == docs.dtypes
        docs, stage_outputs[name] = result, result.collect()

    id_counts = {
        name: Counter(row.doc_id for row in rows)
        for name, rows in stage_outputs.items()
    }
    assert id_counts["language_id"] == Counter([*range(60), 100, 102, 104, 106])
    assert (
        id_counts["simhash_near_dedup"]
        == id_counts["suffix_array_dedup"]
        == Counter([*range(60), 104, 106])
    )
    texts = {
        row.doc_id: row.text
        for row in stage_outputs["suffix_array_dedup"]
        if row.n_chars == len(row.text)
    }
    assert dict(clean).items() < texts.items()
    assert all(
        generate_text(doc_id, 99).startswith(texts[doc_id]) and len(texts[doc_id]) > 500
        for doc_id in (104, 106)
    )
    assert set(id_counts["source_mixing"].values()) == {1, 2}
    assert (
        Counter(row.doc_id for row in stage_outputs["packing"] if row.start == 0)
        == id_counts["source_mixing"]
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(*row, "aa", None, None) for row in make_edge_case_documents()]],
    ids=["empty", "odd"],
)
def test_pipeline_handles_empty_and_edge_case_tables(spark, tmp_path, rows):
    documents(spark, rows, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    packed_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            corpus_pipeline.run(spark, str(tmp_path)).select("doc_id")
        )
    }
    assert packed_ids >= ({None, 1004, 1005} if rows else set())
    assert packed_ids <= {
        doc_id for doc_id, text, *_ in rows if any(map(str.isalpha, text or ""))
    }
