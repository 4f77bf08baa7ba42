"""Surrogate key generation that avoids moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.frames import local_frame
from starmart.scratch import checkpoint


def assign_sequential_keys(
    df: DataFrame, key_column: str, high_water_mark: int, order_by: Sequence[str]
) -> DataFrame:
    """Assign consecutive keys from ``high_water_mark + 1``, ascending by ``order_by``, regardless of partitioning.

    Rows are range-partitioned and numbered within each partition, then offset by the row count of earlier partitions.
    The checkpoint pins the sampled range boundaries so that counting and numbering see the same partitions.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                key_column: F.monotonically_increasing_id(),
            }
        )
    )
    offsets, next_key = [], high_water_mark + 1
    for partition_id, first_id, row_count in sorted(
        sorted_df.groupBy("_range").agg(F.min(key_column), F.count("*")).collect()
    ):
        offsets.append((partition_id, next_key - first_id))
        next_key += row_count
    offsets_df = local_frame(df.sparkSession, offsets, "_range int, _shift bigint")
    keyed_df = sorted_df.join(offsets_df, "_range").withColumn(
        key_column, F.col(key_column) + F.col("_shift")
    )
    return keyed_df.drop("_range", "_shift")


def assign_surrogate_keys(
    df: DataFrame,
    key_column: str,
    high_water_mark: int,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Assign a unique key above ``high_water_mark`` where ``key_column`` is null or missing. Existing keys are kept.

    With ``order_by``, the new keys are consecutive. Without it, each partition draws from its own id range, which needs
    no shuffle or second pass but leaves gaps large enough to require a 64-bit column. Such keys are nondeterministic
    until the rows are written.
    """
    if key_column not in df.columns:
        df = df.withColumn(key_column, F.lit(None).cast("bigint"))
    key = F.col(key_column)
    if order_by is None:
        return df.withColumn(
            key_column,
            F.coalesce(key, F.monotonically_increasing_id() + (high_water_mark + 1)),
        )
    return df.filter(key.isNotNull()).unionByName(
        assign_sequential_keys(
            df.filter(key.isNull()), key_column, high_water_mark, order_by
        )
    )
