"""Tests for SimHash clustering against a brute-force pairwise comparison."""

import random
import re

import pytest
import xxhash

from starmart.frames import local_frame
from starmart.llm.simhash import (
    drop_near_duplicates,
    fingerprint_edges,
    cluster_by_simhash,
)
from tests.llm.corpora import (
    documents,
    sort_nulls_first,
    make_edge_case_documents,
    generate_text,
    reference_component_ids,
)
from tests.support import collect_sorted_rows


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    bit_strings = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(bit_strings)]
            for column in zip(*bit_strings)
        ),
        2,
    )


def within_hamming_distance(fingerprints, max_distance):
    return [
        [(left ^ right).bit_count() <= max_distance for right in fingerprints]
        for left in fingerprints
    ]


@pytest.fixture(scope="module")
def rows():
    near_duplicates = [
        (i, f"{generate_text(i % 5, 600)} {generate_text(i, i // 5)}")
        for i in range(60)
    ]
    return [
        *near_duplicates,
        (70, "Two  WORDS"),
        (71, "two\twords\n"),
        (72, "É"),
        (73, "é"),
        *make_edge_case_documents(),
    ]


def test_clusters_match_brute_force(spark, as_if_large, rows):
    doc_ids = [row[0] for row in rows]
    fingerprints = [reference_simhash(row[1]) for row in rows]
    cluster_ids = reference_component_ids(
        doc_ids, within_hamming_distance(fingerprints, 3)
    )
    assert len(set(cluster_ids)) < len(set(fingerprints)) - 5
    clusters = cluster_by_simhash(documents(spark, rows))
    assert collect_sorted_rows(clusters) == sort_nulls_first(
        zip(doc_ids, map(signed, fingerprints), cluster_ids)
    )


def test_keeps_exactly_one_row_per_cluster(spark, rows):
    docs = documents(spark, rows)
    adjacency = within_hamming_distance([reference_simhash(row[1]) for row in rows], 3)
    cluster_ids = reference_component_ids(range(len(rows)), adjacency)
    min_doc_ids = dict(
        zip(cluster_ids, reference_component_ids([row[0] for row in rows], adjacency))
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated.select("doc_id")) == sort_nulls_first(
        zip(min_doc_ids.values())
    )


@pytest.mark.parametrize(
    ("distance", "list_rows"), [(0, 1000), (3, 1000), (3, 25), (7, 100)]
)
def test_splitting_large_buckets_preserves_connected_components(
    spark, as_if_large, distance, list_rows
):
    rng = random.Random(distance)
    skewed = {rng.getrandbits(22) << 16 for _ in range(150)}
    # Each pair differs by one bit in each of `distance` or `distance + 1` bytes: at the threshold or just over it.
    originals = [rng.getrandbits(64) for _ in range(80)]
    flip_masks = [
        sum(1 << (8 * byte + 7) for byte in rng.sample(range(8), distance + n % 2))
        for n in range(80)
    ]
    fingerprints = sorted(
        skewed
        | {*originals}
        | {original ^ mask for original, mask in zip(originals, flip_masks)}
    )

    nodes = list(map(signed, fingerprints))
    edges = set(
        collect_sorted_rows(
            fingerprint_edges(
                local_frame(spark, zip(nodes), "bits long"), distance, list_rows
            )
        )
    )
    adjacency = [
        [(src, dst) in edges or (dst, src) in edges for dst in nodes] for src in nodes
    ]
    assert reference_component_ids(nodes, adjacency) == reference_component_ids(
        nodes, within_hamming_distance(fingerprints, distance)
    )


def test_empty_input(spark):
    assert collect_sorted_rows(cluster_by_simhash(documents(spark, []))) == []
