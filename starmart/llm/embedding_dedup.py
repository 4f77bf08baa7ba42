"""Exact near-duplicate detection for embeddings, using a tiled similarity join in the principal component basis.

Identical vectors are deduplicated first. The distinct unit vectors are sorted by the first principal component and
split into tiles, and each tile is compared with the tiles close enough on that axis. Dot products are accumulated over
the leading components first. By Cauchy-Schwarz, the remainder is at most the product of the two suffix norms, so a pair
is pruned as soon as it cannot reach the threshold. The remaining candidates are verified in double precision.

There are no false negatives. The trade-off is that the number of tile pairs is quadratic in the number of distinct
vectors when they are spread uniformly in all directions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import to_matrix
from starmart.llm.linking import union_components, with_component_ids
from starmart.llm.vectors import validate_vectors
from starmart.operators.keys import assign_sequential_keys
from starmart.operators.skew import skew_join
from starmart.scratch import materialize

# Two 64-bit hashes, used as the join key between rows and their results to avoid shuffling the vectors again.
DIGEST_COLUMNS = ["digest", "second_digest"]
# Fractions of cumulative explained variance at which the upper bound is checked.
PRUNING_STAGE_FRACTIONS = (0.5, 0.75, 0.9)
# Bounds are computed in single precision. This per-dimension tolerance is well above their rounding error.
TOLERANCE_PER_DIMENSION = 1e-6
# Rows per side in each matrix multiplication, sized so the products stay in the CPU cache.
STRIP_ROWS = 512
# Number of bands the first component's range [-1, 1] is bucketed into to find nearby tiles.
BANDS = 256


@dataclass(frozen=True)
class _Basis:
    """Principal axes as columns in descending variance order, and the dimension boundaries of the pruning stages."""

    axes: np.ndarray
    stages: list[int]


class _Tile:
    """A tile's vectors, with component blocks and suffix norms precomputed for each pruning stage."""

    def __init__(self, members: pa.StructArray, basis: _Basis):
        self.nodes = members.field("node").to_numpy()
        self.copies = members.field("copies").to_numpy()
        self.vectors, self.norms = _rescale_vectors(
            to_matrix(members.field("vector"), len(basis.axes))
        )
        rotated = (self.vectors / self.norms[:, None] @ basis.axes).astype(np.float32)
        self.blocks = [
            np.ascontiguousarray(rotated[:, start:stop])
            for start, stop in pairwise(basis.stages)
        ]
        self.suffix_norms = [
            np.linalg.norm(rotated[:, stop:], axis=1) for stop in basis.stages[1:]
        ]

    def strips(self) -> list[np.ndarray]:
        return np.split(
            np.arange(len(self.nodes)), range(STRIP_ROWS, len(self.nodes), STRIP_ROWS)
        )


def cluster_by_embedding(
    embeddings: DataFrame, threshold: float = 0.9, tile_rows: int = 4096
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    Two rows are linked if their cosine similarity is at least ``threshold``. ``n_links`` counts the other rows linked
    directly, ``component_id`` is the smallest id in the connected component, and ``kept`` is true if the row has that
    id. ``tile_rows`` controls per-task work and does not affect the result.

    Rows that ``validate_vectors`` marks invalid, such as null or zero vectors and null ids, have no links and are kept.
    Duplicate rows are linked to each other like any other identical vectors. Empty input returns no rows.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"A cosine lies between -1 and 1, not at {threshold}")
    vectors, dimensions = validate_vectors(embeddings)
    hashed = vectors.withColumns(
        {name: F.xxhash64(F.lit(name), "vector") for name in DIGEST_COLUMNS}
    )
    valid = hashed.filter("vector IS NOT NULL")
    distinct = materialize(
        valid.groupBy(*DIGEST_COLUMNS, "vector").agg(F.count("*").alias("copies"))
    )
    basis = _compute_principal_axes(distinct, dimensions)
    nodes = assign_sequential_keys(
        distinct.withColumn("lead", _project_first_component(basis)),
        "node",
        -1,
        ["lead", *DIGEST_COLUMNS],
    )

    compare = partial(_compare_tiles, basis=basis, threshold=threshold)
    tile_pairs = _candidate_tile_pairs(
        nodes.withColumn("tile", F.expr(f"node div {tile_rows}")), threshold
    )
    matches = materialize(
        tile_pairs.mapInArrow(compare, "node long, root long, links long")
    )

    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    node_lookup = nodes.join(link_counts, "node", "left").select(
        *DIGEST_COLUMNS, "node", n_links
    )
    row_keys = materialize(
        hashed.select(
            "vec_id", *DIGEST_COLUMNS, F.col("vector").isNotNull().alias("usable")
        )
    )
    row_nodes = skew_join(
        row_keys.filter("usable"), node_lookup, DIGEST_COLUMNS
    ).select("vec_id", "node", "n_links")
    clustered = with_component_ids(
        row_nodes, matches.select("node", "root"), "vec_id"
    ).drop("node")
    invalid = row_keys.filter("NOT usable").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return invalid.unionByName(clustered).withColumn(
        "kept", F.expr("vec_id <=> component_id")
    )


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled rows and their norms. Power-of-two scaling preserves cosines and avoids overflow on squaring."""
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)


def _normalize_vectors(vectors: pa.Array, dimensions: int) -> np.ndarray:
    scaled, norms = _rescale_vectors(to_matrix(vectors, dimensions))
    return scaled / norms[:, None]


def _compute_principal_axes(distinct: DataFrame, dimensions: int) -> _Basis:
    """Run uncentred PCA on the unit vectors, since centring would not preserve their dot products."""

    def sum_second_moments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions, dimensions))
        for batch in batches:
            unit_vectors = _normalize_vectors(batch["vector"], dimensions)
            total += unit_vectors.T @ unit_vectors
        flat_indices = np.flatnonzero(np.tril(total))
        yield pa.record_batch(
            {"cell": flat_indices, "moment": total.ravel()[flat_indices]}
        )

    partial_sums = distinct.select("vector").mapInArrow(
        sum_second_moments, "cell long, moment double"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("moment").alias("moment")).toArrow()
    moments = np.zeros(dimensions * dimensions)
    moments[sums["cell"].to_numpy()] = sums["moment"].to_numpy()
    variances, axes = np.linalg.eigh(moments.reshape(dimensions, dimensions), "L")
    explained_variance = np.cumsum(variances[::-1])
    cutoffs = (
        np.searchsorted(
            explained_variance,
            np.multiply(PRUNING_STAGE_FRACTIONS, explained_variance[-1]),
        )
        + 1
    )
    return _Basis(
        np.ascontiguousarray(axes[:, ::-1]),
        sorted({0, *cutoffs.clip(max=dimensions).tolist(), dimensions}),
    )


def _project_first_component(basis: _Basis) -> Column:
    def project(vectors: pa.Array) -> pa.Array:
        return pa.array(_normalize_vectors(vectors, len(basis.axes)) @ basis.axes[:, 0])

    return F.arrow_udf(project, "double")("vector")


def _candidate_tile_pairs(rows: DataFrame, threshold: float) -> DataFrame:
    """Pair each tile (``left``) with itself and every later tile that may contain a match (``right``)."""

    def to_band(projection: Column) -> Column:
        return F.least(
            F.greatest(F.floor((projection + 1) * (BANDS / 2)), F.lit(0)),
            F.lit(BANDS - 1),
        ).cast("int")

    max_tile_by_band = np.zeros(BANDS, np.int64)
    for band, tile in rows.groupBy(to_band(F.col("lead"))).agg(F.max("tile")).collect():
        max_tile_by_band[band] = tile
    # Upper bound on the distance between matching unit vectors along any axis.
    max_distance = math.sqrt(2 - 2 * threshold) + TOLERANCE_PER_DIMENSION
    last_tile = F.get(
        F.lit(np.maximum.accumulate(max_tile_by_band).tolist()),
        to_band(F.col("lead") + max_distance),
    )

    member = F.struct("node", "copies", "vector")
    tiles = materialize(
        rows.groupBy("tile").agg(
            F.sort_array(F.collect_list(member)).alias("members"),
            F.max("lead").alias("lead"),
        )
    )
    left_tiles = tiles.select(
        F.col("members").alias("left"),
        F.explode(F.sequence("tile", last_tile)).alias("tile"),
    )
    return left_tiles.join(
        tiles.select("tile", F.col("members").alias("right")), "tile"
    ).select("left", "right")


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], basis: _Basis, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield the link count and local component root of every matched vector in each tile pair."""
    for batch in batches:
        for left_members, right_members in zip(batch["left"], batch["right"]):
            left = _Tile(left_members.values, basis)
            right = _Tile(right_members.values, basis)
            nodes = np.union1d(left.nodes, right.nodes)
            right_offset = len(nodes) - len(right.nodes)
            roots = np.arange(len(nodes))
            link_counts = np.zeros(len(nodes), np.int64)
            for left_rows, right_rows in _find_similar_pairs(left, right, threshold):
                np.add.at(link_counts, left_rows, right.copies[right_rows])
                np.add.at(
                    link_counts, right_rows + right_offset, left.copies[left_rows]
                )
                union_components(roots, left_rows, right_rows + right_offset)
            linked = np.flatnonzero(link_counts)
            yield pa.record_batch(
                {
                    "node": nodes[linked],
                    "root": nodes[roots[linked]],
                    "links": link_counts[linked],
                }
            )


def _find_similar_pairs(
    left: _Tile, right: _Tile, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the left and right row indices of pairs that meet the similarity threshold, once per pair."""
    for left_strip in left.strips():
        for right_strip in right.strips():
            if left.nodes[left_strip[0]] >= right.nodes[right_strip[-1]]:
                continue
            left_rows, right_rows = _prune_candidates(
                left, right, left_strip, right_strip, threshold
            )
            if len(left_rows):
                dot_products = left.vectors[left_rows] @ right.vectors[right_rows].T
                is_similar = (
                    dot_products
                    / np.outer(left.norms[left_rows], right.norms[right_rows])
                    >= threshold
                )
                rows, columns = np.nonzero(
                    is_similar & (left.nodes[left_rows, None] < right.nodes[right_rows])
                )
                yield left_rows[rows], right_rows[columns]


def _prune_candidates(
    left: _Tile,
    right: _Tile,
    left_rows: np.ndarray,
    right_rows: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Filter two strips to the rows of pairs whose similarity upper bound never falls below the threshold."""
    min_bound = threshold - TOLERANCE_PER_DIMENSION * left.vectors.shape[1]
    dot_products = np.float32(0)
    for stage, (left_block, right_block) in enumerate(zip(left.blocks, right.blocks)):
        dot_products = left_block[left_rows] @ right_block[right_rows].T + dot_products
        upper_bound = (
            np.outer(
                left.suffix_norms[stage][left_rows],
                right.suffix_norms[stage][right_rows],
            )
            + dot_products
        )
        is_candidate = upper_bound >= min_bound
        row_mask = is_candidate.any(axis=1)
        col_mask = is_candidate.any(axis=0)
        left_rows = left_rows[row_mask]
        right_rows = right_rows[col_mask]
        dot_products = dot_products[row_mask][:, col_mask]
        if not len(left_rows):
            break
    return left_rows, right_rows
