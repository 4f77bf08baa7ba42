"""Test that skew-aware operators match their standard equivalents and distribute hot keys across partitions."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.frames import local_frame
from starmart.operators.cubes import cube_with_distinct
from starmart.operators.ordered import (
    Ordering,
    compute_order_statistics,
    compute_percentiles,
    with_running_totals,
    with_lag_and_lead,
)
from starmart.operators.skew import (
    KeySample,
    get_distinct_keys,
    find_hot_keys,
    prefilter_by_keys,
    nested_join,
    skew_join,
)
from starmart.session import session_settings
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


def make_skewed_df(spark, seed, hot_keys, value_column):
    rng = random.Random(seed)
    keys = [
        rng.choice([*hot_keys, (rng.choice(["a", "b", None]), rng.randrange(40))])
        for _ in range(300)
    ]
    return local_frame(
        spark,
        [(*key, rng.randrange(50)) for key in keys],
        f"k1 string, k2 bigint, {value_column} int",
    )


@pytest.fixture
def series(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot"] * 6 + ["a", "b", None]), time, rng.randrange(-9, 9))
        for time in range(-100, 200)
    ]
    return local_frame(
        spark, [*rows, ("alone", 5, 1)], "key string, time int, value int"
    )


@pytest.mark.parametrize("lookup_repeats", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, as_if_large, how, lookup_repeats):
    df = make_skewed_df(spark, 1, [("a", 1), ("only here", 2), (None, 3)], "x")
    lookup_df = make_skewed_df(spark, 2, [("a", 1), ("b", 7), (None, 3)], "y")
    salted_df = skew_join(
        df, lookup_df, ["k1", "k2"], how, lookup_repeats=lookup_repeats
    )
    assert "_row_salt" in get_physical_plan(salted_df)
    assert_same_rows(salted_df, df.join(lookup_df, ["k1", "k2"], how))


@pytest.mark.parametrize("lookup_repeats", [False, True])
def test_salted_join_uses_requested_partition_count(spark, as_if_large, lookup_repeats):
    df = make_skewed_df(spark, 1, [("a", 1), (None, 3)], "x")
    lookup_df = make_skewed_df(spark, 2, [("a", 1), ("b", 7)], "y")
    salted_df = skew_join(
        df, lookup_df, ["k1", "k2"], "left", lookup_repeats=lookup_repeats, partitions=7
    )
    assert salted_df.rdd.getNumPartitions() == 7
    assert_same_rows(salted_df, df.join(lookup_df, ["k1", "k2"], "left"))


def test_distinct_keys_include_hot_and_null_keys(spark, as_if_large):
    df = make_skewed_df(spark, 1, [("a", 1), (None, 3)], "x")
    assert find_hot_keys(df, ["k1", "k2"])
    assert_same_rows(
        get_distinct_keys(df, ["k1", "k2"], 5), df.select("k1", "k2").distinct()
    )


@pytest.mark.parametrize("hot_side", ["rows", "lookup"])
def test_duplicate_rows_are_distributed_across_partitions(spark, as_if_large, hot_side):
    duplicates_df = spark.range(6000, numPartitions=2).selectExpr(
        "if(id % 2 = 0, 1, id) AS id"
    )
    unique_df = spark.range(6000)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        join_inputs = (
            (duplicates_df, unique_df)
            if hot_side == "rows"
            else (unique_df, duplicates_df)
        )
        joined_df = skew_join(*join_inputs, "id", "left", lookup_repeats=True)
        max_partition_size = max(
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
    assert max_partition_size < 1500


def test_partitioning_on_task_retry_is_independent_of_input_order(spark, as_if_large):
    def get_partition_assignments(value_expr):
        df = spark.range(1000, numPartitions=1).select(
            F.lit(1).alias("id"), value_expr.alias("value")
        )
        return collect_sorted_rows(
            skew_join(df, spark.range(50), "id", "left").select(
                "value", F.spark_partition_id()
            )
        )

    assignments = get_partition_assignments(F.col("id"))
    assert len({partition for _, partition in assignments}) > 1
    assert get_partition_assignments(999 - F.col("id")) == assignments


def nested_join_on_k2(df, details_df, lookup_df):
    sample = KeySample(
        df.select("k1", "k2").union(details_df.select("k1", "k2")), ["k1", "k2"], ["k2"]
    )
    return nested_join(df, details_df, ["k1", "k2"], lookup_df, "k2", keys_from=sample)


@pytest.mark.parametrize(
    "k2",
    [
        "nullif(id % 97, 5)",
        "if(id % 3 = 0, 1, id % 97)",
        "if(id % 3 = 0, NULL, id % 97)",
    ],
)
def test_nested_join_shuffles_each_table_once(spark, as_if_large, k2):
    key_exprs = ["cast(nullif(id % 41, 7) AS string) AS k1", f"{k2} AS k2"]
    df = spark.range(5000).selectExpr(*key_exprs, "id % 2 AS x")
    details_df = spark.range(0, 9000, 4).selectExpr(
        *key_exprs, "nullif(id % 5, 0) AS y"
    )
    lookup_df = spark.range(120).selectExpr("cast(id % 80 AS int) AS k2", "id AS z")
    joined_df = nested_join_on_k2(df, details_df, lookup_df)
    expected_df = df.join(details_df, ["k1", "k2"], "left").join(lookup_df, "k2")
    assert get_physical_plan(joined_df).count("Exchange") == 3
    assert_same_rows(joined_df, expected_df.select(joined_df.columns))
    assert sorted(joined_df.columns) == sorted(expected_df.columns)


@pytest.mark.parametrize("k1", ["id", "if(id % 2 = 0, 1, id)"])
def test_nested_join_distributes_hot_keys_and_duplicate_rows(spark, as_if_large, k1):
    df = spark.range(6000, numPartitions=2).selectExpr(
        f"{k1} AS k1", "if(id % 2 = 0, 1, id) AS k2"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = nested_join_on_k2(
            df, df.distinct().withColumn("y", F.lit(1)), spark.range(6000).toDF("k2")
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("y"))
            .collect()
        ]
    assert sum(partition_sizes) == 6000
    assert max(partition_sizes) < 3 * 6000 / len(partition_sizes)


def test_uniform_keys_are_not_hot_and_small_lookups_are_not_salted(spark):
    assert find_hot_keys(spark.range(3_000_000), ["id"]) is None
    assert "salt" not in get_physical_plan(
        skew_join(spark.range(10**9).select(F.lit(1).alias("id")), spark.range(5), "id")
    )


def test_lookup_is_prefiltered_only_for_small_batches(spark):
    large_df = spark.range(3_000_000)
    assert collect_sorted_rows(prefilter_by_keys(large_df, spark.range(2), "id")) == [
        (0,),
        (1,),
    ]
    assert prefilter_by_keys(large_df, large_df, "id") is large_df


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_chunked_windows_match_standard_windows(series, width):
    ordering = Ordering(["key"], ["time"], F.floor(F.col("time") / width))
    window = Window.partitionBy("key").orderBy("time")
    assert_same_rows(
        with_running_totals(series, ordering, {"total": F.col("value")}),
        series.withColumn("total", F.sum("value").over(window)),
    )
    time_struct = F.struct("time")
    assert_same_rows(
        with_lag_and_lead(series, ordering, ["time"]),
        series.withColumns(
            {
                "previous": F.lag(time_struct).over(window),
                "next": F.lead(time_struct).over(window),
            }
        ),
    )


def test_quantiles_are_exact(series):
    values_by_key = {}
    for key, _, value in collect_sorted_rows(series):
        values_by_key.setdefault(key, []).append(value)
    order_stats_df = compute_order_statistics(
        series,
        ["key"],
        "value",
        {"middle": lambda n: F.ceil(n / 2), "last": lambda n: n},
    )
    assert {key: stats for key, *stats in collect_sorted_rows(order_stats_df)} == {
        key: [len(values), sorted(values)[math.ceil(len(values) / 2) - 1], max(values)]
        for key, values in values_by_key.items()
    }
    for key, _, *percentiles in collect_sorted_rows(
        compute_percentiles(
            series, ["key"], "value", {"low": 0.0, "odd": 0.37, "high": 0.99}
        )
    ):
        assert percentiles == pytest.approx(
            np.quantile(values_by_key[key], [0.0, 0.37, 0.99])
        )


@pytest.mark.parametrize("axes", [["k1"], ["k1", "k2"]])
def test_cube_with_distinct_matches_standard_cube(spark, axes):
    df = make_skewed_df(spark, 3, [("a", 1), (None, None)], "x").withColumn(
        "member", F.nullif(F.col("x") % 9, F.lit(0))
    )
    expected_df = df.cube(*axes).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.count_distinct("member").alias("member"),
        F.sum("x").alias("x"),
    )
    assert_same_rows(cube_with_distinct(df, axes, "member", ["x"]), expected_df)
