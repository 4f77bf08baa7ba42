"""Tests for embedding clustering against the full cosine similarity matrix."""

import numpy as np
import pytest

from starmart.llm import embedding_dedup
from starmart.llm.embedding_dedup import cluster_by_embedding
from tests.llm.corpora import (
    embeddings,
    sort_nulls_first,
    reference_component_ids,
    make_invalid_vectors,
)
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    ("dimensions", "threshold", "tile_rows"), [(24, 0.9, 70), (3, 0.999, 20)]
)
def test_degrees_and_clusters_match_brute_force(
    spark, as_if_large, monkeypatch, dimensions, threshold, tile_rows
):
    monkeypatch.setattr(embedding_dedup, "STRIP_ROWS", 16)
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(size=(120, dimensions))
    noisy = centres[rng.integers(0, 6, 150)] + rng.normal(
        scale=0.35, size=(150, dimensions)
    )
    vectors = (
        np.concatenate([centres, noisy, [noisy[0]] * 100, noisy[:5] * 4])
        .astype(np.float32)
        .astype(np.float64)
    )
    ids = rng.permutation(len(vectors)).tolist()
    ids[-6] = ids[-7]

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    labels = reference_component_ids(ids, adjacency)
    expected = [
        (key, count - 1, label, key == label)
        for key, count, label in zip(ids, adjacency.sum(axis=1), labels)
    ]
    invalid = make_invalid_vectors(dimensions)
    clusters = cluster_by_embedding(
        embeddings(spark, [*zip(ids, vectors.tolist()), *invalid]), threshold, tile_rows
    )
    assert collect_sorted_rows(clusters) == sort_nulls_first(
        [*expected, *[(key, 0, key, True) for key, _ in invalid]]
    )


def test_threshold_uses_double_precision_at_any_scale(spark):
    def make_vector(cosine, sign, scale):
        return [scale * cosine, scale * sign * (1 - cosine**2) ** 0.5]

    rows = [
        (1, [1e-200, 0.0]),
        (2, make_vector(0.9 + 1e-12, 1, 1e200)),
        (3, make_vector(0.9 - 1e-12, -1, 1)),
    ]
    clusters = cluster_by_embedding(embeddings(spark, rows, "double"))
    assert collect_sorted_rows(clusters) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_empty_input(spark):
    assert collect_sorted_rows(cluster_by_embedding(embeddings(spark, []))) == []
