"""Small test corpora. All texts, languages and vectors are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.frames import local_frame

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "sa", "ne", "ri", "po"],
    "bb": ["sch", "ung", "ber", "äch", "ein", "zer", "öst", "pf"],
    "cc": ["да", "ко", "ли", "ну", "ре", "жи", "во", "ма"],
}
# Names that collide with the operators' internal columns.
CLASHING_NAMES = (
    *(
        "row",
        "node",
        "doc_key",
        "text_key",
        "others",
        "cut",
        "spans",
        "score",
        "size",
        "copies",
        "count",
        "rank",
    ),
    *(
        "vector",
        "list",
        "tile",
        "block",
        "start",
        "toxic",
        "weight",
        "prediction",
        "source_key",
        "odd.name",
    ),
)


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return (ID, text) rows with nulls, blanks, a very long text, a duplicate row, and duplicate or null IDs."""
    return [
        (-5, None),
        (1001, ""),
        (1002, " \t\n"),
        (1003, "12 + 34 = 46"),
        (1004, generate_text(1004, 60_000)),
        (1005, generate_text(1005, 60)),
        (1005, generate_text(1005, 60)),
        (1006, generate_text(1006, 60, "bb")),
        (1006, generate_text(1007, 60, "cc")),
        (None, generate_text(1008, 60)),
        (None, None),
        (2**62, "\0 nul, é, \xa0 wide　 spaces  \n and 😀 <|endoftext|>  "),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    return with_clashing_columns(local_frame(spark, rows, schema)).coalesce(3)


def embeddings(
    spark: SparkSession, rows: Iterable[Sequence], element_type: str = "float"
) -> DataFrame:
    return documents(spark, rows, f"vec_id long, embedding array<{element_type}>")


def make_invalid_vectors(dimensions: int) -> list[tuple]:
    ones = [1.0] * (dimensions - 1)
    invalid = [
        None,
        [],
        [0.0] * dimensions,
        [None, *ones],
        [float("nan"), *ones],
        [float("-inf"), *ones],
        ones,
    ]
    return [*zip(range(9000, 10_000, 100), invalid), (None, [1.0, *ones])]


def sort_nulls_first(rows: Iterable[Sequence]) -> list:
    return sorted(
        rows,
        key=lambda row: [(False,) if value is None else (True, value) for value in row],
    )


def reference_component_ids(
    ids: Sequence[int | None], adjacency: Sequence[Sequence[bool]]
) -> list[int | None]:
    """Return the smallest ID in each node's connected component, using breadth-first search."""
    labels: dict[int, int | None] = {}
    for root in range(len(ids)):
        members = [] if root in labels else [root]
        for member in members:
            members += [
                node
                for node, has_edge in enumerate(adjacency[member])
                if has_edge and node not in members
            ]
        labels |= dict.fromkeys(
            members, min((ids[m] for m in members if ids[m] is not None), default=None)
        )
    return [labels[node] for node in range(len(ids))]
