"""Skew-resistant joins based on hot key detection and salting.

Booking data is skewed by design: open-dated coupons share one flight, travellers without a document share one id, and
missing keys are all null. Adaptive query execution (AQE) splits skewed partitions only when both join sides come
directly from a shuffle, so this module salts the hottest keys and leaves the remaining skew to AQE.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from starmart.scratch import materialize

# A key is hot once it would fill a quarter of an average shuffle partition, within these bounds on its share of rows.
MIN_HOT_SHARE = 0.0001
MAX_HOT_SHARE = 0.05
# The sample is sized so that a key at the hot threshold contributes about this many bytes, a few hundred rows.
SAMPLE_BYTES_PER_HOT_KEY = 2048
# A broadcast hash table with this many rows and a few numeric columns takes under 100 MB.
MAX_BROADCAST_ROWS = 1_000_000
# Maximum number of key ranges that a lookup pushes down to a scan. Beyond this, ranges cover multiple keys.
MAX_KEY_RANGES = 32
# A task can join and aggregate this many narrow rows in a few hundred MB.
ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class HotKeys:
    """A predicate matching rows with a hot key, and the number of salt buckets for each such key."""

    matches: Column
    parts: int


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is measured for files but far too high after a join."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within Spark's auto-broadcast join threshold."""
    return estimate_size_bytes(rows) <= _get_sql_conf(rows).autoBroadcastJoinThreshold()


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count ``rows`` and add a broadcast hint if the count is small. Expects only a few fixed-width columns."""
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def estimate_num_partitions(*tables: DataFrame) -> int:
    """Return a partition count that limits each task to about ``ROWS_PER_TASK`` rows of the stored ``tables``.

    AQE sizes partitions by compressed bytes and never adds partitions to an aggregate. Narrow rows compress so well
    that a task would otherwise hold many millions of them.
    """
    num_cores = tables[0].sparkSession.sparkContext.defaultParallelism
    return max(
        num_cores, math.ceil(sum(table.count() for table in tables) / ROWS_PER_TASK)
    )


class KeySample:
    """Lazy, single-pass hot key detection for several sets of key columns in one table.

    Keys are counted in a sample, which only affects partitioning and never changes a result. Each set can have at most
    ``1 / MIN_HOT_SHARE`` hot keys. Input smaller than a single scan split is skipped.
    """

    def __init__(self, rows: DataFrame, *key_sets: Sequence[str]):
        self._labels = {
            tuple(keys): f"key_{index}" for index, keys in enumerate(key_sets)
        }
        self._values = rows.select(
            *dict.fromkeys(key for keys in key_sets for key in keys)
        )
        self.schema = self._values.schema

    def hot_keys(self, keys: Sequence[str]) -> HotKeys | None:
        """Return the values of ``keys``, including null, with too many rows for one task, or ``None`` if none exist."""
        label = self._labels[tuple(keys)]
        hot_values = [
            (row[label], num_salts)
            for row, num_salts in self._hot_rows
            if row[label] is not None
        ]
        if not hot_values:
            return None
        key_types = {key: self._values.schema[key].dataType for key in keys}
        literals = [
            F.struct(
                *[F.lit(value[key]).cast(key_types[key]).alias(key) for key in keys]
            )
            for value, _ in hot_values
        ]
        return HotKeys(
            F.struct(*keys).isin(literals),
            max(2, *[num_salts for _, num_salts in hot_values]),
        )

    def partitions(self) -> int:
        """Return ``estimate_num_partitions`` for the full table."""
        return estimate_num_partitions(self._values)

    @cached_property
    def _hot_rows(self) -> list[tuple[Row, int]]:
        sql_conf = _get_sql_conf(self._values)
        size_bytes = estimate_size_bytes(self._values)
        if size_bytes <= sql_conf.filesOpenCostInBytes() // 2:
            return []
        num_quarter_partitions = 4 * sql_conf.numShufflePartitions()
        hot_threshold = min(
            MAX_HOT_SHARE, max(MIN_HOT_SHARE, 1 / num_quarter_partitions)
        )
        labels = list(self._labels.values())
        # The grand total is among the largest counts, so one query returns both the sample size and the frequent keys.
        key_counts = (
            self._values.sample(
                min(
                    1.0,
                    len(labels)
                    * SAMPLE_BYTES_PER_HOT_KEY
                    / (hot_threshold * size_bytes),
                ),
                seed=0,
            )
            .select(
                *[F.struct(*keys).alias(label) for keys, label in self._labels.items()]
            )
            .groupingSets([[], *[[label] for label in labels]], *labels)
            .agg(F.count("*").alias("rows"))
            .orderBy(F.desc("rows"), *labels)
            .take(len(labels) * math.ceil(1 / hot_threshold) + 1)
        )
        key_shares = [(row, row.rows / key_counts[0].rows) for row in key_counts]
        return [
            (row, math.ceil(2 * num_quarter_partitions * key_share))
            for row, key_share in key_shares
            if key_share >= hot_threshold
        ]


def find_hot_keys(rows: DataFrame | KeySample, keys: Sequence[str]) -> HotKeys | None:
    """Find the hot values of ``keys`` in a DataFrame or an existing ``KeySample``."""
    return (rows if isinstance(rows, KeySample) else KeySample(rows, keys)).hot_keys(
        keys
    )


def get_distinct_keys(
    rows: DataFrame, keys: Sequence[str], partitions: int
) -> DataFrame:
    """Return the distinct values of ``keys`` in a fixed number of ``partitions``.

    Nearly unique keys gain nothing from map-side aggregation, so only hot keys are deduplicated before the shuffle.
    """
    keys_df = rows.select(*keys)
    if hot := find_hot_keys(keys_df, keys):
        keys_df = keys_df.filter(~hot.matches).union(
            keys_df.filter(hot.matches).distinct()
        )
    return keys_df.repartition(partitions, *keys).distinct()


def prefilter_by_keys(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter a large ``table`` to the ``key`` values in ``rows`` if they can be broadcast; otherwise return it as is.

    Key ranges are pushed down to the scan, so a table sorted by ``key`` is read only within those ranges. The filtered
    table is materialized to give it accurate size statistics: an outer join cannot broadcast its preserved side, so a
    small batch would otherwise force a full shuffle of a large lookup table.
    """
    keys_df = rows.select(key)
    if can_broadcast(table) or not can_broadcast(keys_df):
        return table
    return materialize(
        table.filter(_in_ranges(key, _compute_key_ranges(keys_df))).join(
            keys_df, key, "left_semi"
        )
    )


def _compute_key_ranges(keys: DataFrame) -> list[Row]:
    """Return ascending ranges covering all ``keys``, which must be small enough to broadcast."""
    [key] = keys.columns
    bucketed_keys = (
        keys.dropna()
        .distinct()
        .withColumn("_range", F.ntile(MAX_KEY_RANGES).over(Window.orderBy(key)))
    )
    return (
        bucketed_keys.groupBy("_range")
        .agg(F.min(key).alias("low"), F.max(key).alias("high"))
        .orderBy("low")
        .collect()
    )


def _in_ranges(key: str, ranges: Sequence[Row]) -> Column:
    """Build a binary-search predicate over ``ranges`` that Parquet can also test against its page statistics."""
    if not ranges:
        return F.lit(False)
    in_bounds = F.col(key).between(ranges[0].low, ranges[-1].high)
    mid = len(ranges) // 2
    return (
        in_bounds & (_in_ranges(key, ranges[:mid]) | _in_ranges(key, ranges[mid:]))
        if mid
        else in_bounds
    )


def _salt_hot_keys(rows: DataFrame, hot: HotKeys, salt_column: str) -> DataFrame:
    # Salt hot rows round-robin, which also spreads out exact duplicates. Sorting by content first keeps the salts
    # deterministic across task retries, where a random salt could drop or duplicate rows.
    sorted_df = rows.sortWithinPartitions(
        F.when(hot.matches, F.xxhash64(*rows.columns))
    )
    round_robin_salt = F.pmod(
        F.monotonically_increasing_id() + F.spark_partition_id(), F.lit(hot.parts)
    ).cast("int")
    return sorted_df.withColumn(
        salt_column, F.when(hot.matches, round_robin_salt).otherwise(0)
    )


def _replicate_hot_keys(rows: DataFrame, hot: HotKeys, salt_column: str) -> DataFrame:
    return rows.withColumn(
        salt_column,
        F.explode(
            F.sequence(F.lit(0), F.when(hot.matches, hot.parts - 1).otherwise(0))
        ),
    )


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    keys_from: DataFrame | KeySample | None = None,
    lookup_repeats: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Compute ``rows.join(lookup, on, how)`` with skew handling, for an inner, left, left_semi or left_anti join.

    A lookup within Spark's broadcast threshold is broadcast. Otherwise each hot key is salted across several tasks, and
    its lookup rows are replicated to each of them. Salting reads every column of ``rows``, so select only the required
    columns first.

    If ``rows`` is itself a join, pass the stored table that its keys come from as ``keys_from`` so that hot key
    detection does not recompute that join. Set ``lookup_repeats`` if ``lookup`` may also have hot keys. ``partitions``
    sets the number of tasks for the join and for downstream operations up to the next shuffle.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"Cannot salt a {how} join")
    join_keys = [on] if isinstance(on, str) else list(on)
    salt_columns = []

    def maybe_repartition(df: DataFrame) -> DataFrame:
        return (
            df.repartition(partitions, *join_keys, *salt_columns) if partitions else df
        )

    if can_broadcast(lookup) and not partitions:
        return rows.join(lookup, join_keys, how)
    if lookup_repeats and how in ("left_semi", "left_anti"):
        lookup = lookup.select(join_keys).distinct()
        lookup_repeats = False

    left_hot_keys = find_hot_keys(rows if keys_from is None else keys_from, join_keys)
    lookup_hot_keys = find_hot_keys(lookup, join_keys) if lookup_repeats else None
    if left_hot_keys:
        rows = _salt_hot_keys(rows, left_hot_keys, "_row_salt")
        lookup = _replicate_hot_keys(lookup, left_hot_keys, "_row_salt")
        salt_columns.append("_row_salt")
    if not lookup_hot_keys:
        return (
            maybe_repartition(rows)
            .join(maybe_repartition(lookup), join_keys + salt_columns, how)
            .drop(*salt_columns)
        )

    rows = _replicate_hot_keys(rows, lookup_hot_keys, "_lookup_salt")
    lookup = _salt_hot_keys(lookup, lookup_hot_keys, "_lookup_salt").withColumn(
        "_matched", F.lit(True)
    )
    salt_columns.append("_lookup_salt")
    # A key that is hot in the lookup always has matches, so drop its unmatched replicas. Null keys never match,
    # so keep one replica of those rows.
    has_null_key = F.greatest(F.lit(False), *[F.col(key).isNull() for key in join_keys])
    should_keep = (
        F.col("_matched")
        | ~lookup_hot_keys.matches
        | (has_null_key & (F.col("_lookup_salt") == 0))
    )
    return (
        maybe_repartition(rows)
        .join(maybe_repartition(lookup), join_keys + salt_columns, how)
        .filter(should_keep)
        .drop("_matched", *salt_columns)
    )


def nested_join(
    rows: DataFrame,
    details: DataFrame,
    keys: Sequence[str],
    lookup: DataFrame,
    key: str,
    *,
    keys_from: KeySample,
) -> DataFrame:
    """Return the rows of ``rows.join(details, keys, "left").join(lookup, key)``, where ``key`` is one of ``keys``.

    Separate joins would shuffle ``rows`` twice. Instead, all three tables are co-partitioned by ``key``, and both joins
    run within those partitions. A hot ``key`` is partitioned by all of ``keys``, which co-locates each row with its
    details. That cannot split a hot value of ``keys``, so that case falls back to separate joins.

    ``keys_from`` must sample ``keys`` and ``[key]`` in both ``rows`` and ``details``.
    """
    if can_broadcast(details) or can_broadcast(lookup) or keys_from.hot_keys(keys):
        rows_with_details = skew_join(
            rows, details, keys, "left", keys_from=keys_from, lookup_repeats=True
        )
        return skew_join(rows_with_details, lookup, key, keys_from=keys_from)

    num_partitions = keys_from.partitions()
    salt_column = "_row_salt"
    hot = keys_from.hot_keys([key]) or HotKeys(F.lit(False), 1)
    all_partition_ids = F.sequence(F.lit(0), F.lit(num_partitions - 1))
    key_partition, composite_key_partition = (
        F.pmod(F.hash(*columns), F.lit(num_partitions)) for columns in ([key], keys)
    )

    def copartition(df: DataFrame, partition_id: Column) -> DataFrame:
        # Put key columns last. The other columns repeat across rows and compress better when adjacent.
        key_types = {
            field.name: field.dataType
            for field in keys_from.schema
            if field.name in df.columns
        }
        typed_df = df.select(
            *df.drop(*key_types).columns,
            *[F.col(name).cast(dtype) for name, dtype in key_types.items()],
        )
        return typed_df.withColumn(salt_column, partition_id).repartitionById(
            num_partitions, salt_column
        )

    rows, details = (
        copartition(
            df, F.when(hot.matches, composite_key_partition).otherwise(key_partition)
        )
        for df in (rows, details)
    )
    lookup = copartition(
        lookup,
        F.explode(
            F.when(hot.matches, all_partition_ids).otherwise(F.array(key_partition))
        ),
    )
    # Both joins use the same leading keys, so the second reuses the sort order of the first.
    joined = rows.join(
        details, list(dict.fromkeys([key, salt_column, *keys])), "left"
    ).join(lookup, [key, salt_column])
    return joined.select(
        *dict.fromkeys([*lookup.columns, *rows.columns, *details.columns])
    ).drop(salt_column)
