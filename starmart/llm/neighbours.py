"""Approximate nearest neighbour search by adaptive dimension sampling (Gao and Long, 2023) over an IVF index.

Vectors are randomly rotated, assigned to the inverted list of their nearest centroid, and stored in column blocks.
After rotation, the first d of D dimensions account for about d / D of any squared distance, so after each block the
scan can prune candidates that are unlikely to be within the query's search radius. The radius is the k-th smallest
distance in the query's nearest list. Candidates that pass every block are re-ranked using the original vectors.

Lists are split into parts and their queries into groups. A task holds only a few at once, whatever the list size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.frames import local_frame
from starmart.llm.arrays import to_matrix
from starmart.llm.vectors import validate_vectors
from starmart.scratch import materialize

BLOCK_DIMENSIONS = 16
SAMPLE_ROWS_PER_LIST = 16
CALIBRATION_QUERIES = 256
# K-means stops once an iteration reassigns at most this fraction of the sample.
CONVERGENCE_FRACTION = 0.02
# Batch sizes: rows compared against a whole part or all centroids, and pairs per distance computation.
STRIP_ROWS = 128
PAIR_ROWS = 1 << 14
# Above this fraction of unpruned pairs, one dense matrix product is cheaper than gathering the pairs.
DENSE_FRACTION = 0.1
# Floating-point tolerance for rotated distances, relative to the squared norms. Preserves ties until exact re-ranking.
ROUNDING_TOLERANCE = 1e-12

CELL_KEY = ["list", "part", "group"]
PART_COLUMNS = (
    "list int, part int, ids array<long>, originals binary, blocks array<binary>"
)


@dataclass(frozen=True)
class VectorIndex:
    """IVF index: rotation matrix, rotated centroids, stored ``parts``, part count per list, and probe count."""

    rotation: np.ndarray
    centroids: np.ndarray
    parts: DataFrame
    part_counts: np.ndarray
    probes: int


class _Part:
    """A deserialized part of an inverted list: ids, original vectors, and rotated vectors in column blocks."""

    def __init__(self, row: dict):
        self.ids = np.array(row["ids"], np.int64)
        self.originals = np.frombuffer(row["originals"]).reshape(len(self.ids), -1)
        self.blocks = [
            np.frombuffer(block).reshape(len(self.ids), -1) for block in row["blocks"]
        ]


def build_index(
    embeddings: DataFrame,
    k: int = 10,
    recall: float = 0.97,
    sample_rows: int = 16_384,
    part_rows: int = 4096,
    seed: int = 0,
) -> VectorIndex:
    """Build an IVF index over the valid rows of ``embeddings``.

    Centroids are fitted on a hash-based sample of at most ``sample_rows`` vectors. The number of centroids is the
    square root of the row count, capped at one per 16 sampled vectors. The probe count is the smallest number of lists
    with which sampled queries reach the target ``recall`` of their ``k`` true neighbours in the sample.
    """
    vectors, dimensions = validate_vectors(embeddings)
    vectors = vectors.filter("vector IS NOT NULL")
    num_vectors = vectors.count()
    sample_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "vec_id"), 11) / float(
        1 << 53
    )
    sample_df = (
        vectors.filter(sample_key * num_vectors <= 2 * sample_rows)
        .orderBy(sample_key, "vector")
        .limit(sample_rows)
    )

    rotation = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(dimensions, dimensions))
    ).Q
    sample = to_matrix(sample_df.toArrow()["vector"], dimensions) @ rotation
    num_queries = min(CALIBRATION_QUERIES, len(sample) // 4)
    centroids = _k_means(
        sample[num_queries:],
        min(math.isqrt(num_vectors), len(sample) // SAMPLE_ROWS_PER_LIST),
    )
    num_probes = _estimate_probe_count(sample, num_queries, centroids, k, recall)

    nearest_list = _nearest_lists(rotation, centroids, np.arange(len(centroids)), 1)[0]
    assigned = materialize(vectors.withColumn("list", nearest_list))
    part_counts = _count_splits_per_list(assigned, len(centroids), part_rows)
    partitioned = _with_list_values(assigned, parts=part_counts).withColumn(
        "part", F.pmod(F.hash("vec_id"), "parts")
    )

    def serialize(rows: pa.Table) -> pa.Table:
        return _serialize_part(rows, rotation)

    parts = materialize(
        partitioned.groupBy("list", "part").applyInArrow(serialize, PART_COLUMNS)
    )
    return VectorIndex(rotation, centroids, parts, part_counts, num_probes)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    confidence: float = 2.1,
    group_rows: int = 4096,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours: ``query_id``, 1-based ``rank``, ``vec_id``, ``distance``.

    ``queries`` has ``vec_id`` and ``embedding``; a query never matches its own id. Distances are exact Euclidean
    distances, with ties broken by the smaller id. A candidate is pruned after d dimensions if its estimated distance
    exceeds the radius by a factor of ``1 + confidence / sqrt(d)``; ``math.inf`` disables this pruning.

    Rows rejected by ``validate_vectors`` are excluded from both queries and candidates, and both are deduplicated by
    id. A query with fewer than ``k`` candidates returns all of them. With no queries or candidates the result is empty.
    """
    valid_queries = validate_vectors(queries, len(index.rotation))[0].filter(
        "vector IS NOT NULL"
    )
    query_vectors = valid_queries.select(
        F.col("vec_id").alias("query_id"), F.col("vector").cast("array<double>")
    )
    nonempty_lists = np.flatnonzero(index.part_counts)
    nearest_lists = partial(
        _nearest_lists, index.rotation, index.centroids, nonempty_lists
    )

    first_parts = replace(
        index,
        parts=index.parts.filter("part = 0"),
        part_counts=index.part_counts.clip(max=1),
    )
    assigned = materialize(query_vectors.withColumn("lists", nearest_lists(1)))
    add_radius = partial(_with_search_radius, k=k)
    query_radii = _apply_to_probed_parts(
        first_parts,
        assigned,
        group_rows,
        add_radius,
        "query_id long, vector array<double>, radius double",
    )

    # If a query's nearest list is too small to give a finite radius, probe enough lists to guarantee k candidates.
    max_probes = max(index.probes, k + 1)
    num_probes = F.when(F.col("radius") < math.inf, index.probes).otherwise(max_probes)
    query_probes = materialize(
        query_radii.withColumn(
            "lists", F.slice(nearest_lists(max_probes), 1, num_probes)
        )
    )
    scan = partial(_scan, rotation=index.rotation, k=k, confidence=confidence)
    candidates = _apply_to_probed_parts(
        index,
        query_probes,
        group_rows,
        scan,
        "query_id long, vec_id long, distance double",
    )

    deduplicated = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("distance").alias("distance"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    return deduplicated.select(
        "query_id", rank.alias("rank"), "vec_id", "distance"
    ).filter(F.col("rank") <= k)


def measure_recall(index: VectorIndex, queries: DataFrame, k: int = 10) -> float:
    """Return the recall@k of ``search`` against an exhaustive scan of all lists and dimensions."""
    exact = search(
        replace(index, probes=len(index.centroids)), queries, k, confidence=math.inf
    )
    approximate = search(index, queries, k).select(
        "query_id", "vec_id", F.lit(True).alias("found")
    )
    total, hits = (
        exact.join(approximate, ["query_id", "vec_id"], "left")
        .agg(F.count("*"), F.count("found"))
        .first()
    )
    return hits / total if total else 1.0


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        np.square(left).sum(axis=1)[:, None]
        + np.square(right).sum(axis=1)
        - 2 * left @ right.T
    )


def _pair_distances(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the squared distances of the given index pairs directly from their vector differences."""
    sq_distances = np.empty(len(left_idx))
    for start in range(0, len(left_idx), PAIR_ROWS):
        batch = slice(start, start + PAIR_ROWS)
        sq_distances[batch] = np.square(
            left[left_idx[batch]] - right[right_idx[batch]]
        ).sum(axis=1)
    return sq_distances


def _nearest_indices(
    vectors: np.ndarray, candidates: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each vector's ``count`` nearest candidates, nearest first."""
    nearest = np.empty((len(vectors), min(count, len(candidates))), np.int64)
    for start in range(0, len(vectors), STRIP_ROWS):
        batch = slice(start, start + STRIP_ROWS)
        sq_distances = _squared_distances(vectors[batch], candidates)
        nearest[batch] = (
            sq_distances.argmin(axis=1, keepdims=True)
            if count == 1
            else sq_distances.argsort()[:, :count]
        )
    return nearest


def _k_means(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    if num_clusters <= 1:
        return np.zeros((1, sample.shape[1]))
    centroids, labels, inertia = (
        np.unique(sample[:num_clusters], axis=0),
        np.full(len(sample), -1),
        math.inf,
    )
    while True:
        previous_labels, labels = labels, _nearest_indices(sample, centroids, 1)[:, 0]
        sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        sums = np.stack(
            [np.bincount(labels, column, len(centroids)) for column in sample.T], axis=1
        )
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
        previous_inertia = inertia
        inertia = np.square(sample - centroids[labels]).sum()
        if (
            np.mean(labels != previous_labels) <= CONVERGENCE_FRACTION
            or not inertia < previous_inertia
        ):
            return centroids


def _estimate_probe_count(
    sample: np.ndarray, queries: int, centroids: np.ndarray, k: int, recall: float
) -> int:
    """Estimate how many lists to probe to reach ``recall``, calibrating on the first ``queries`` sample rows."""
    if len(centroids) == 1:
        return 1
    neighbours = _nearest_indices(sample[:queries], sample, k + 1)[:, 1:]
    list_ranks = _nearest_indices(sample[:queries], centroids, len(centroids)).argsort()
    neighbour_list_ranks = np.take_along_axis(
        list_ranks, _nearest_indices(sample, centroids, 1)[neighbours, 0], axis=1
    )
    return int(np.quantile(neighbour_list_ranks, recall, method="higher")) + 1


def _nearest_lists(
    rotation: np.ndarray, centroids: np.ndarray, list_ids: np.ndarray, count: int
) -> Column:
    """Return the ``count`` lists in ``list_ids`` whose centroids are nearest to the ``vector`` column."""

    def nearest_lists(vectors: pa.Array) -> pa.Array:
        lists = list_ids[
            _nearest_indices(
                to_matrix(vectors, len(rotation)) @ rotation, centroids[list_ids], count
            )
        ]
        offsets = np.arange(len(lists) + 1, dtype=np.int32) * lists.shape[1]
        return pa.ListArray.from_arrays(offsets, lists.ravel().astype(np.int32))

    return F.arrow_udf(nearest_lists, "array<int>")("vector")


def _count_splits_per_list(
    df: DataFrame, num_lists: int, rows_per_split: int
) -> np.ndarray:
    split_counts = np.zeros(num_lists, np.int64)
    for list_id, row_count in df.groupBy("list").count().collect():
        split_counts[list_id] = -(-row_count // rows_per_split)
    return split_counts


def _with_list_values(df: DataFrame, **values: np.ndarray) -> DataFrame:
    """Add per-list values as columns with a broadcast join. The sample size bounds the number of lists."""
    records = [
        (list_id, *row)
        for list_id, row in enumerate(
            zip(*(column.tolist() for column in values.values()))
        )
    ]
    schema = ", ".join(f"{name} int" for name in ["list", *values])
    return df.join(F.broadcast(local_frame(df.sparkSession, records, schema)), "list")


def _serialize_part(rows: pa.Table, rotation: np.ndarray) -> pa.Table:
    vectors = to_matrix(rows["vector"], len(rotation))
    ids = rows["vec_id"].to_numpy()
    rotated = vectors @ rotation
    order = np.lexsort((rotated[:, 0], ids))
    unique_idx = order[np.unique(ids[order], return_index=True)[1]]
    blocks = [block.tobytes() for block in _split_column_blocks(rotated[unique_idx])]
    serialized = {
        "ids": [ids[unique_idx]],
        "originals": [vectors[unique_idx].tobytes()],
        "blocks": [blocks],
    }
    return pa.table({"list": rows["list"][:1], "part": rows["part"][:1], **serialized})


def _split_column_blocks(vectors: np.ndarray) -> list[np.ndarray]:
    return np.split(
        vectors, range(BLOCK_DIMENSIONS, vectors.shape[1], BLOCK_DIMENSIONS), axis=1
    )


def _apply_to_probed_parts(
    index: VectorIndex,
    queries: DataFrame,
    group_rows: int,
    func: Callable[[pa.Table, _Part], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of queries, paired with every part of each list in their ``lists`` column.

    Each query gets an ``at_home`` flag, which is true for the first part of its first list.
    """
    probes = queries.select("*", F.posexplode("lists").alias("turn", "list")).drop(
        "lists"
    )
    group_counts = _count_splits_per_list(probes, len(index.centroids), group_rows)
    probes = (
        _with_list_values(probes, parts=index.part_counts, groups=group_counts)
        .withColumn("group", F.pmod(F.hash("query_id"), "groups"))
        .withColumn("part", F.explode(F.expr("sequence(0, parts - 1)")))
    )
    probed_parts = _with_list_values(index.parts, groups=group_counts).filter(
        "groups > 0"
    )
    replicated_parts = probed_parts.withColumn(
        "group", F.explode(F.expr("sequence(0, groups - 1)"))
    )
    query = F.struct(
        *queries.drop("lists").columns, F.expr("turn = 0 AND part = 0").alias("at_home")
    )
    grouped_queries = probes.groupBy(*CELL_KEY).agg(
        F.collect_list(query).alias("queries")
    )

    def process_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part = _Part(
                    {
                        name: batch[name][row].as_py()
                        for name in ("ids", "originals", "blocks")
                    }
                )
                cell_queries = pa.Table.from_struct_array(batch["queries"][row].values)
                for start in range(0, len(cell_queries), STRIP_ROWS):
                    yield from func(
                        cell_queries[start : start + STRIP_ROWS], part
                    ).to_batches()

    return grouped_queries.join(replicated_parts, CELL_KEY).mapInArrow(
        process_cells, schema
    )


def _with_search_radius(queries: pa.Table, part: _Part, k: int) -> pa.Table:
    """Add ``radius``: the squared distance to the part's k-th nearest candidate, or infinity if it has fewer than k."""
    sq_distances = _squared_distances(
        to_matrix(queries["vector"], part.originals.shape[1]), part.originals
    )
    sq_distances[queries["query_id"].to_numpy()[:, None] == part.ids] = np.inf
    return queries.drop_columns("at_home").append_column(
        "radius", pa.array(_kth_smallest(sq_distances, k))
    )


def _kth_smallest(values: np.ndarray, k: int) -> np.ndarray:
    return (
        np.partition(values, k - 1)[:, k - 1]
        if values.shape[1] >= k
        else np.full(len(values), np.inf)
    )


def _scan(
    queries: pa.Table, part: _Part, rotation: np.ndarray, k: int, confidence: float
) -> pa.Table:
    """Return each query's ``k`` nearest candidates in the part, after pruning against its search radius."""
    ids = queries["query_id"].to_numpy()
    vectors = to_matrix(queries["vector"], len(rotation))
    radii = np.abs(queries["radius"].to_numpy())
    # Disable early pruning in the part that set the radius, so a query never ends up with fewer than k candidates.
    confidences = np.where(queries["at_home"].to_numpy(), np.inf, confidence)
    tolerance = ROUNDING_TOLERANCE * (
        np.square(vectors).sum(axis=1) + np.square(part.originals).sum(axis=1).max()
    )
    active = ids[:, None] != part.ids
    sq_distances = np.zeros(active.shape)
    scanned_dims = 0
    for query_block, part_block in zip(
        _split_column_blocks(vectors @ rotation), part.blocks
    ):
        if active.mean() > DENSE_FRACTION:
            sq_distances += _squared_distances(query_block, part_block)
        else:
            sq_distances[active] += _pair_distances(
                query_block, part_block, *np.nonzero(active)
            )
        scanned_dims += part_block.shape[1]
        radius_scale = np.minimum(
            1.0,
            scanned_dims
            / len(rotation)
            * (1 + confidences / math.sqrt(scanned_dims)) ** 2,
        )
        active &= ~(sq_distances > (radius_scale * radii + tolerance)[:, None])

    sq_distances[~active] = np.inf
    query_idx, candidate_idx = np.nonzero(
        active & ~(sq_distances > (_kth_smallest(sq_distances, k) + tolerance)[:, None])
    )
    distances = np.sqrt(
        _pair_distances(vectors, part.originals, query_idx, candidate_idx)
    )
    order = np.lexsort((part.ids[candidate_idx], distances, query_idx))
    top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    return pa.table(
        {
            "query_id": ids[query_idx[top_k]],
            "vec_id": part.ids[candidate_idx[top_k]],
            "distance": distances[top_k],
        }
    )
