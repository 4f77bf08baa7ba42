"""Cube aggregation with an exact distinct count that avoids row expansion before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cube_with_distinct(
    df: DataFrame, dimensions: Sequence[str], distinct: str, sums: Sequence[str]
) -> DataFrame:
    """Cube over a few ``dimensions``, summing ``sums`` and counting the distinct non-null values of ``distinct``.

    Aggregates keep their input column names, and ``rolled_up`` is the grouping id. A plain cube would replicate every
    row per grouping set and shuffle nearly all copies. Instead, this flags each value's first occurrence per group and
    sums the flags as an additive measure. Each value's window partition has at most one row per cube cell.
    """
    cells = df.groupBy(distinct, *dimensions).agg(
        *[F.sum(column).alias(column) for column in sums]
    )

    # One sort order covers the grouping sets for all of its prefixes.
    first_occurrence_flags = {}
    for sort_order in sorted(
        permutations(dimensions),
        key=lambda sort_order: not _is_rotation(sort_order, dimensions),
    ):
        window = Window.partitionBy(distinct).orderBy(*sort_order)
        for prefix_length in range(len(dimensions) + 1):
            cell = F.struct(F.lit(True), *sort_order[:prefix_length])
            is_first = F.col(distinct).isNotNull() & ~cell.eqNullSafe(
                F.lag(cell).over(window)
            )
            grouping_id = sum(
                1 << (len(dimensions) - 1 - dimensions.index(dim))
                for dim in sort_order[prefix_length:]
            )
            first_occurrence_flags.setdefault(
                f"_first_{grouping_id}", is_first.cast("int")
            )

    additive_columns = [*sums, *first_occurrence_flags]
    finest_grain = (
        cells.withColumns(first_occurrence_flags)
        .groupBy(*dimensions)
        .agg(*[F.sum(name).alias(name) for name in additive_columns])
    )
    distinct_counts = F.array(
        *[F.sum(f"_first_{grouping_id}") for grouping_id in range(1 << len(dimensions))]
    )
    return finest_grain.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        distinct_counts[F.grouping_id()].alias(distinct),
        *[F.sum(column).alias(column) for column in sums],
    )


def _is_rotation(sort_order: Sequence[str], dimensions: Sequence[str]) -> bool:
    """Return whether ``sort_order`` is a cyclic rotation of ``dimensions``.

    Rotations share the fewest prefixes, so trying them first minimizes the number of sorts.
    """
    start = dimensions.index(sort_order[0])
    return list(sort_order) == [*dimensions[start:], *dimensions[:start]]
