"""Tests for nearest neighbour search against a brute-force reference."""

import math
from dataclasses import replace

import numpy as np
import pytest

from starmart.llm.neighbours import build_index, measure_recall, search
from tests.llm.corpora import embeddings, make_invalid_vectors
from tests.support import collect_sorted_rows


def reference_nearest_neighbours(vectors, query_ids, k=10):
    for query_id in query_ids:
        distances = np.sqrt(np.square(vectors - vectors[query_id]).sum(axis=1))
        nearest = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, distances[vec_id])
            for rank, vec_id in enumerate(nearest, start=1)
        )


@pytest.mark.parametrize("clusters", [1, 30])
def test_recall_and_exact_distances(spark, clusters):
    rng = np.random.default_rng(clusters)
    vectors = 3 * rng.normal(size=(clusters, 70))[
        rng.integers(0, clusters, 3000)
    ] + rng.normal(size=(3000, 70))
    df = embeddings(spark, enumerate(vectors.tolist()), "double")
    index = build_index(df, sample_rows=1500)
    queries = df.filter("vec_id % 20 = 0")
    actual = collect_sorted_rows(search(index, queries))

    expected = {
        (i, j)
        for i, _, j, _ in reference_nearest_neighbours(vectors, range(0, 3000, 20))
    }
    recall = len(expected & {(i, j) for i, _, j, _ in actual}) / len(expected)
    assert index.probes < len(index.centroids)
    assert (len(actual), recall >= 0.9) == (len(expected), True)
    assert all(
        math.dist(vectors[i], vectors[j]) == pytest.approx(distance)
        for i, _, j, distance in actual
    )
    if clusters == 1:
        assert measure_recall(index, queries) == pytest.approx(recall)


def test_splits_skewed_inverted_list_and_breaks_ties_by_lowest_id(spark, as_if_large):
    vectors = np.random.default_rng(0).integers(1, 4, (400, 20)).astype(float)
    vectors[::3] = vectors[0]
    df = embeddings(
        spark,
        [
            *enumerate(vectors.tolist()),
            (3, vectors[3].tolist()),
            *make_invalid_vectors(20),
        ],
    )
    index = build_index(df, part_rows=16)
    assert index.part_counts.max() > 8
    exhaustive_index = replace(index, probes=len(index.centroids))
    actual = search(
        exhaustive_index,
        df.filter("vec_id % 10 = 0"),
        confidence=math.inf,
        group_rows=15,
    )
    assert collect_sorted_rows(actual) == list(
        reference_nearest_neighbours(vectors, range(0, 400, 10))
    )


@pytest.mark.parametrize("size", [0, 1, 4, 40])
def test_returns_all_candidates_when_fewer_than_k(spark, size):
    vectors = np.arange(1.0, 2 * size + 1).reshape(size, 2) ** 2
    df = embeddings(spark, enumerate(vectors.tolist()))
    assert collect_sorted_rows(search(build_index(df), df, k=50)) == list(
        reference_nearest_neighbours(vectors, range(size), k=50)
    )
