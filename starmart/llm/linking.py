"""Group near-duplicates into connected components without enumerating all pairs in a component."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.graphs import connected_components
from starmart.operators.skew import skew_join
from starmart.scratch import materialize


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of each (``left``, ``right``) pair in place using vectorized union-find.

    ``roots`` maps each node to the smallest node in its component. This lets a task emit one row per node instead of
    one per edge: n rows for up to n squared edges.
    """
    while True:
        left, right = roots[left], roots[right]
        needs_merge = left != right
        if not needs_merge.any():
            return
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def with_components(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` label shared by rows whose ``node`` is the same or connected by ``edges``."""
    labelled = skew_join(df, connected_components(edges), "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def with_component_ids(df: DataFrame, edges: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id``: the minimum ``id_column`` in the row's component, or null if all of its ids are null."""
    labelled = materialize(with_components(df, edges))
    components = labelled.groupBy("component").agg(
        F.min(id_column).alias("component_id"), F.count("*").alias("members")
    )
    joined = skew_join(
        labelled, components.filter("members > 1").drop("members"), "component", "left"
    )
    return joined.withColumn(
        "component_id", F.coalesce("component_id", id_column)
    ).drop("component")
