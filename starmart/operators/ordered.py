"""Running totals, lag/lead and exact quantiles for groups of any size.

A window function sorts an entire group in one task. These operators split a group into ordered chunks, process the
chunks in parallel, and combine only one or two rows per chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.skew import find_hot_keys
from starmart.scratch import materialize


@dataclass(frozen=True)
class Ordering:
    """A window specification: group by ``keys`` and sort ascending on ``by``, which must be unique within a group.

    ``chunk`` is a coarser version of the sort key, such as the hour of a timestamp, and must be non-decreasing in sort
    order. Without it, each group is sorted in a single task, which is only suitable for groups known to be small.
    """

    keys: Sequence[str]
    by: Sequence[str]
    chunk: Column | None = None


OrderedTransform = Callable[[DataFrame, Ordering], DataFrame]


def magnitude_chunk(value: Column | str) -> Column:
    """Bucket numbers into log-scale chunks. Each spans 0.4% of its magnitude, so there are a few thousand at most."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * 256)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key. Partial aggregation reduces hot keys before the shuffle."""
    non_key_columns = [column for column in df.columns if column not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*non_key_columns), F.struct(*order_by)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(df.columns)


def with_running_totals(
    df: DataFrame, ordering: Ordering, value_exprs: Mapping[str, Column]
) -> DataFrame:
    """Add a per-group running total, including the current row, for each named non-null expression in ``value_exprs``.

    With a chunked ordering, ``df`` is read twice.
    """
    if ordering.chunk is None:
        running_window = (
            Window.partitionBy(*ordering.keys)
            .orderBy(*ordering.by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumns(
            {
                name: F.sum(expr).over(running_window)
                for name, expr in value_exprs.items()
            }
        )

    # Use a single struct as the chunk's join key so that null keys match in the join below.
    df = df.withColumn(
        "_chunk",
        F.struct(F.struct(F.lit(0), *ordering.keys).alias("keys"), ordering.chunk),
    )
    preceding_window = (
        Window.partitionBy("_chunk.keys")
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_offsets = (
        df.groupBy("_chunk")
        .agg(*[F.sum(expr).alias(name) for name, expr in value_exprs.items()])
        .select(
            "_chunk",
            F.struct(
                *[
                    F.sum(name).over(preceding_window).alias(name)
                    for name in value_exprs
                ]
            ).alias("_carried"),
        )
    )
    partial_totals = with_running_totals(
        df, Ordering(["_chunk"], ordering.by), value_exprs
    )
    total_exprs = {
        name: F.col(name) + F.coalesce(F.col("_carried")[name], F.lit(0))
        for name in value_exprs
    }
    return (
        partial_totals.join(chunk_offsets, "_chunk")
        .withColumns(total_exprs)
        .drop("_chunk", "_carried")
    )


def with_lag_and_lead(
    df: DataFrame, ordering: Ordering, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous`` and ``next`` structs with ``columns`` from the adjacent rows, or null at group boundaries."""
    value = F.struct(*columns)
    if ordering.chunk is None:
        group_window = Window.partitionBy(*ordering.keys).orderBy(*ordering.by)
        return df.withColumns(
            {
                "previous": F.lag(value).over(group_window),
                "next": F.lead(value).over(group_window),
            }
        )

    df = df.withColumn("_chunk", F.struct(ordering.chunk))
    df = with_lag_and_lead(
        df, Ordering([*ordering.keys, "_chunk"], ordering.by), columns
    )
    # The first and last rows of all chunks share one window partition per group; interior rows stay in their chunks.
    interior_chunk = F.when(
        F.col("previous").isNotNull() & F.col("next").isNotNull(), F.col("_chunk")
    )
    boundary_window = Window.partitionBy(*ordering.keys, "_chunk").orderBy(*ordering.by)
    cross_chunk_exprs = {
        "previous": F.coalesce("previous", F.lag(value).over(boundary_window)),
        "next": F.coalesce("next", F.lead(value).over(boundary_window)),
    }
    return (
        df.withColumn("_chunk", interior_chunk)
        .withColumns(cross_chunk_exprs)
        .drop("_chunk")
    )


def apply_ordered_transform(
    df: DataFrame,
    ordering: Ordering,
    transform: OrderedTransform,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform``, built from the operators above, chunking only the groups with hot keys.

    All other groups need a single shuffle, regardless of how many windows the transform uses. If a stored table
    reflects the group sizes, pass it as ``keys_from`` so that ``df`` is materialized only when there is a hot key.
    """
    unchunked_ordering = replace(ordering, chunk=None)
    if keys_from is None:
        df = keys_from = materialize(df)
    hot_keys = find_hot_keys(keys_from, ordering.keys)
    if hot_keys is None:
        return transform(df, unchunked_ordering)
    if df is not keys_from:
        df = materialize(df)
    return transform(df.filter(~hot_keys.matches), unchunked_ordering).unionByName(
        transform(df.filter(hot_keys.matches), ordering)
    )


def compute_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    rank_fns: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return each group's non-null count ``n`` and the exact values at the requested ascending ranks.

    ``rank_fns`` maps each output column name to a function from ``n`` to a 1-based rank. Equal values are
    pre-aggregated before any shuffle, and no group is ever held in memory.
    """
    value_counts = materialize(
        df.filter(F.col(value_column).isNotNull())
        .groupBy(*keys, value_column)
        .agg(F.count("*").alias("_rows"))
    )
    value_counts = value_counts.select(
        F.struct(*keys).alias("_group"),
        magnitude_chunk(value_column).alias("_chunk"),
        value_column,
        "_rows",
    )

    group_window = Window.partitionBy("_group")
    chunk_stats = (
        value_counts.groupBy("_group", "_chunk")
        .agg(F.sum("_rows").alias("_size"))
        .withColumn("n", F.sum("_size").over(group_window))
        .withColumn(
            "_before",
            F.sum("_size").over(group_window.orderBy("_chunk")) - F.col("_size"),
        )
    )
    # Sort only the few chunks that contain a requested rank.
    offsets = {
        name: rank_fn(F.col("n")) - F.col("_before")
        for name, rank_fn in rank_fns.items()
    }
    target_chunks = chunk_stats.filter(
        F.exists(
            F.array(*offsets.values()), lambda offset: offset.between(1, F.col("_size"))
        )
    )
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy("_group", "_chunk").orderBy(value_column)
    )
    agg_exprs = [
        F.min(F.when(offset.between(1, F.col("_reached")), F.col(value_column))).alias(
            name
        )
        for name, offset in offsets.items()
    ]
    return (
        value_counts.join(target_chunks, ["_group", "_chunk"])
        .withColumn("_reached", cumulative_count)
        .groupBy("_group", "n")
        .agg(*agg_exprs)
        .select("_group.*", "n", *rank_fns)
    )


def compute_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return each group's ``n`` and the named exact percentiles, interpolating linearly between adjacent values."""
    rank_fns, percentile_exprs = {}, []
    for name, quantile in quantiles.items():
        rank_fns[f"_below_{name}"] = (
            lambda n, quantile=quantile: F.floor(quantile * (n - 1)) + 1
        )
        rank_fns[f"_above_{name}"] = (
            lambda n, quantile=quantile: F.ceil(quantile * (n - 1)) + 1
        )
        lower = F.col(f"_below_{name}")
        upper = F.col(f"_above_{name}")
        position = quantile * (F.col("n") - 1)
        percentile_exprs.append(
            (lower + (position - F.floor(position)) * (upper - lower)).alias(name)
        )
    return compute_order_statistics(df, keys, value_column, rank_fns).select(
        *keys, "n", *percentile_exprs
    )
