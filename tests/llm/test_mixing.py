"""Tests for source mixing targets and pivotal rounding."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.llm import mixing
from starmart.llm.mixing import mix_sources, named_weights, plan_mix, repeating_weights
from tests.llm.corpora import documents, make_edge_case_documents
from tests.support import get_physical_plan, collect_sorted_rows

COLUMNS = "doc_id long, text string, source string"


def test_excess_from_capped_sources_is_redistributed(spark):
    rows = [
        (1, "w " * 10, "B"),
        (2, "w " * 30, "a"),
        (3, "w " * 100, "é"),
        (4, "w " * 60, None),
        (5, None, "z"),
    ]
    plan = plan_mix(
        documents(spark, rows, COLUMNS), repeating_weights([5, 2, 1]), volume=1.5
    )
    # Weights are 5, 2, 1, 5, 2 for B, a, z, é and null. B, a and z are capped; é and null split 220 words 5:2.
    targets = {"B": 20, "a": 60, "z": 0, "é": 220 * 5 / 7, None: 220 * 2 / 7}
    assert dict(collect_sorted_rows(plan.select("source", "target"))) == pytest.approx(
        targets
    )


def test_source_totals_are_within_one_document_of_targets_without_udfs(
    spark, as_if_large, monkeypatch
):
    query_plans, materialize = [], mixing.materialize
    monkeypatch.setattr(
        mixing,
        "materialize",
        lambda df: query_plans.append(get_physical_plan(df)) or materialize(df),
    )
    rows = [
        (doc_id, "w " * (doc_id % 37), ["hot", "hot", "warm", None, "out"][doc_id % 5])
        for doc_id in range(1200)
    ]
    docs = documents(spark, rows, COLUMNS)
    weights = named_weights({"hot": 3, "warm": 4, None: 5})
    plan = plan_mix(docs, weights, volume=0.8, fan_in=8)

    totals = plan.groupBy("source").agg(
        F.max("target"), F.expr("sum(size * copies)"), F.max("copies")
    )
    assert all(
        abs(target - size) < 36 and max_copies <= 2
        for _, target, size, max_copies in collect_sorted_rows(totals)
    )
    assert plan.where("source = 'out' AND copies > 0").isEmpty()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian",
        "".join([*query_plans, get_physical_plan(plan)]),
    )
    assert collect_sorted_rows(plan) == collect_sorted_rows(
        plan_mix(docs.repartition(5), weights, volume=0.8, fan_in=8)
    )


def test_sampling_probability_is_independent_of_document_length(spark):
    sizes = (1, 3, 10, 40, 100)
    rows = [
        (doc_id, "w " * sizes[doc_id % 5], f"s{doc_id // 5}")
        for doc_id in range(10_000)
    ]
    plan = plan_mix(
        documents(spark, rows, COLUMNS),
        named_weights({}, default=1),
        volume=0.3,
        fan_in=3,
    )
    sampling_rates = dict(collect_sorted_rows(plan.groupBy("size").avg("copies")))
    assert sampling_rates == pytest.approx(dict.fromkeys(sizes, 0.3), abs=0.035)


def test_mix_replicates_edge_case_rows_as_planned(spark):
    docs = documents(
        spark,
        [(*row, None if row[0] == 1005 else "s") for row in make_edge_case_documents()],
        COLUMNS,
    )
    plan, mix = (
        transform(docs, repeating_weights([1]), volume=1.5)
        for transform in (plan_mix, mix_sources)
    )
    planned = collect_sorted_rows(plan.select("doc_id", "size", "copies"))
    assert len(planned) == len(make_edge_case_documents())
    assert all((size > 0) == (copies > 0) for _, size, copies in planned)
    assert mix.dtypes == docs.dtypes
    assert Counter(collect_sorted_rows(mix.select("doc_id"))) == Counter(
        row[:1] for row in planned for _ in range(row[2])
    )


def test_empty_input(spark):
    assert (
        collect_sorted_rows(
            plan_mix(documents(spark, [], COLUMNS), repeating_weights([1]))
        )
        == []
    )
