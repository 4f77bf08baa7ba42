"""Detect near-duplicate documents with SimHash, using an inverted index on fingerprint bytes.

Fingerprints within Hamming distance d match in at least 8 - d byte positions. The index maps each (position, byte) to
a posting list of distinct fingerprints. Within a list, pairs with at least 8 - d matching bytes become candidates, and
their exact Hamming distance is verified.

The first matching byte of such a pair is among the first d + 1, so only those positions are indexed. A posting list
too large for one task is replaced by its intersections with the lists that could hold the next matching byte. A list
that is still too large with all 8 - d bytes fixed is split into tiles that are compared pairwise. Neither step misses
a pair.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.frames import union_all
from starmart.llm.linking import union_components, with_component_ids, with_components
from starmart.llm.texts import (
    DOCUMENT_KEY,
    document_id,
    document_key,
    wrap_rows_with_key,
    map_text_batches,
    word_shingles,
)
from starmart.operators.skew import skew_join
from starmart.scratch import materialize

FINGERPRINT_BYTES = 8
HASH_SEED = 42
POSTING_LIST_KEY = ["mask", "bytes"]
# Batch sizes: shingle hashes per bit-counting pass, and fingerprints compared against their posting list.
VOTE_ROWS = 1 << 15
BIT_COUNT_ROWS = 128


def simhash(column: str = "text", shingle_words: int = 3) -> Column:
    """Return the text's fingerprint as a long: each bit is 1 if it is set in over half of the shingles' XXH64 hashes.

    Repeated shingles count once per occurrence. A text that is null or has no words gets fingerprint zero.
    """
    return map_text_batches(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long", column
    )


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_postings: int = 8192,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null and empty texts share fingerprint zero and are clustered normally. Duplicate rows each produce an output row.
    Rows with a null id are clustered but never supply the component id, so a cluster of only such rows has a null
    ``component_id``. Empty input returns no rows.
    """
    nodes = materialize(
        docs.select(document_id(), simhash(shingle_words=shingle_words).alias("node"))
    )
    clustered = with_component_ids(
        nodes,
        fingerprint_edges(nodes.select("node"), max_distance, max_postings),
        "doc_id",
    )
    return clustered.select(
        "doc_id", F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_postings: int = 8192,
) -> DataFrame:
    """Keep exactly one row, with all columns, per ``cluster_by_simhash`` cluster: smallest id first, nulls last."""
    fingerprint = simhash(shingle_words=shingle_words).alias("node")
    nodes = materialize(
        docs.select(
            document_id().isNull().alias("unnamed"), *document_key(), fingerprint
        )
    )
    clustered = with_components(
        nodes, fingerprint_edges(nodes.select("node"), max_distance, max_postings)
    )
    canonical_keys = (
        clustered.groupBy("component")
        .agg(F.min(F.struct("unnamed", *DOCUMENT_KEY)).alias("first"))
        .select("first.*")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy(*DOCUMENT_KEY)
    )
    canonical_rows = (
        wrap_rows_with_key(docs)
        .join(canonical_keys, DOCUMENT_KEY, "left_semi")
        .withColumn("copy", row_number)
    )
    return canonical_rows.filter("copy = 1").select("row.*")


def fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 3, max_postings: int = 8192
) -> DataFrame:
    """Return edges connecting, directly or transitively, all fingerprints within Hamming distance ``max_distance``.

    ``fingerprints`` has a single long column. ``max_postings`` bounds the work per task without affecting connectivity.
    """
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError(
            f"A byte index finds distances from 0 to {FINGERPRINT_BYTES - 1}, not {max_distance}"
        )
    pending = materialize(fingerprints.toDF("fingerprint").distinct()).withColumns(
        {"mask": F.lit(0).cast("long"), "position": F.lit(-1)}
    )
    cells = []
    for num_fixed_bytes in range(FINGERPRINT_BYTES - max_distance):
        postings = _extend_posting_keys(
            pending, last_position=max_distance + num_fixed_bytes
        )
        oversized_lists = materialize(
            postings.groupBy(*POSTING_LIST_KEY)
            .count()
            .filter(F.col("count") > max_postings)
        )
        if oversized_lists.isEmpty():
            cells.append(_assign_tile_pairs(postings, tiles=F.lit(1)))
            break
        postings = materialize(
            skew_join(postings, oversized_lists, POSTING_LIST_KEY, "left")
        )
        cells.append(
            _assign_tile_pairs(postings.filter("count IS NULL"), tiles=F.lit(1))
        )
        pending = postings.filter("count IS NOT NULL")
    else:
        cells.append(
            _assign_tile_pairs(pending, tiles=F.ceil(2 * F.col("count") / max_postings))
        )

    def find_edges(cell: pa.Table) -> pa.Table:
        return _cluster_posting_list(
            np.sort(cell["fingerprint"].to_numpy()), max_distance
        )

    return (
        union_all(cells)
        .groupBy(*POSTING_LIST_KEY, "cell")
        .applyInArrow(find_edges, "fingerprint long, root long")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), 8 * FINGERPRINT_BYTES), bool)
    for row, text in enumerate(texts.to_pylist()):
        hashes = np.fromiter(
            map(
                xxhash.xxh64_intdigest,
                word_shingles(text, shingle_words),
                repeat(HASH_SEED),
            ),
            "<u8",
        )
        bit_counts = np.zeros(majority_bits.shape[1], np.int64)
        for start in range(0, len(hashes), VOTE_ROWS):
            bits = np.unpackbits(hashes[start : start + VOTE_ROWS].view(np.uint8))
            bit_counts += bits.reshape(-1, len(bit_counts)).sum(axis=0, dtype=np.uint16)
        majority_bits[row] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(majority_bits).view("<i8"))


def _extend_posting_keys(postings: DataFrame, last_position: int) -> DataFrame:
    """Explode each posting over the later byte positions up to ``last_position``, adding that byte to its list key."""
    next_position = F.explode(
        F.sequence(F.col("position") + 1, F.lit(last_position))
    ).alias("position")
    extended = postings.select("fingerprint", "mask", next_position).withColumn(
        "mask", F.expr("mask | (255L << 8 * position)")
    )
    return extended.withColumn("bytes", F.expr("fingerprint & mask"))


def _assign_tile_pairs(postings: DataFrame, tiles: Column) -> DataFrame:
    """Hash-partition each posting list into ``tiles`` tiles, replicating rows so each tile pair shares a ``cell``."""
    tile = F.pmod(F.xxhash64("fingerprint"), "tiles")
    other_tile = F.col("other")
    cell = F.least(tile, other_tile) * F.col("tiles") + F.greatest(tile, other_tile)
    replicated = postings.withColumn("tiles", tiles).withColumn(
        "other", F.explode(F.sequence(F.lit(0), tiles - 1))
    )
    return replicated.select(*POSTING_LIST_KEY, cell.alias("cell"), "fingerprint")


def _cluster_posting_list(fingerprints: np.ndarray, max_distance: int) -> pa.Table:
    bytes_by_position = np.ascontiguousarray(
        fingerprints.view(np.uint8).reshape(-1, FINGERPRINT_BYTES).T
    )
    roots = np.arange(len(fingerprints))
    for start in range(0, len(fingerprints), BIT_COUNT_ROWS):
        remaining = bytes_by_position[:, start:]
        match_counts = sum(
            (values[:BIT_COUNT_ROWS, None] == values).view(np.uint8)
            for values in remaining
        )
        left, right = np.divmod(
            np.flatnonzero(match_counts >= FINGERPRINT_BYTES - max_distance),
            remaining.shape[1],
        )
        left, right = left + start, right + start
        within_distance = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        union_components(roots, left[within_distance], right[within_distance])
    non_root_idx = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table(
        {
            "fingerprint": fingerprints[non_root_idx],
            "root": fingerprints[roots[non_root_idx]],
        }
    )
