"""Input validation for operators that read embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def validate_vectors(
    embeddings: DataFrame, dimensions: int | None = None
) -> tuple[DataFrame, int]:
    """Return all rows as ``vec_id`` and ``vector``, plus the dimension count (by default the most common one).

    ``vector`` is null for invalid rows: the id or embedding is null, or the embedding is all zeros, has a null or
    non-finite component, or has the wrong number of dimensions.
    """
    # Keep float32 input as is to halve the shuffle size. Tasks upcast it to double losslessly.
    source_type = embeddings.select("embedding").dtypes[0][1]
    vector = F.col("embedding").cast(
        source_type if source_type == "array<float>" else "array<double>"
    )
    is_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda component: component != 0)
    )
    if dimensions is None:
        size_counts = (
            embeddings.filter(is_valid).groupBy(F.size(vector).alias("size")).count()
        )
        most_common = size_counts.orderBy(F.desc("count"), "size").first()
        dimensions = most_common["size"] if most_common else 1
    vector = F.when(is_valid & (F.size(vector) == dimensions), vector)
    return (
        embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector")),
        dimensions,
    )
