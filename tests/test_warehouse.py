"""Tests for atomic warehouse loads and the insert and upsert operators built on them."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starmart.errors import (
    ConcurrentLoadError,
    MissingTableError,
    NotNullError,
    DuplicateKeyError,
)
from starmart.frames import local_frame
from starmart.operators.inserts import (
    conform_insert,
    insert_new_rows,
    replace_rows_by_key,
    truncate_and_reload,
)
from starmart.operators.keys import assign_sequential_keys
from starmart.operators.upserts import Dimension, UpsertCounts, scd1_upsert
from starmart.plans.maintenance import (
    compact_table,
    count_stored_rows,
    find_unreferenced_folders,
)
from starmart.sources.warehouse import Table, Warehouse
from tests.support import parse_instant, collect_sorted_rows

MONDAY = parse_instant("2021-01-04")
TUESDAY = parse_instant("2021-01-05")
SALES = Table(
    "mart.sales",
    "id bigint, code string, day int, load_timestamp timestamp",
    identity="id",
    partition_by="day div 10",
)


def make_sales_df(spark, *rows):
    return local_frame(spark, rows, "code string, day int")


def test_sequential_ids_and_codes_compress_to_under_one_byte_per_row(spark, warehouse):
    source_df = spark.range(100_000, numPartitions=1).selectExpr(
        "lpad(id, 13, '0') AS code", "1 AS day"
    )
    with warehouse.load() as load:
        load.replace_table("raw.sales", source_df)
        conform_insert(load, SALES, source_df)
    for layer in ("raw", "mart"):
        assert (
            0
            < sum(
                file.stat().st_size
                for file in Path(warehouse.folder.path(layer)).rglob("*.parquet")
            )
            < 100_000
        )
        assert collect_sorted_rows(
            warehouse.read(f"{layer}.sales").select(source_df.columns)
        ) == collect_sorted_rows(source_df)


def test_load_commits_atomically(spark, warehouse):
    with warehouse.load() as load:
        load.replace_table("raw.a", spark.range(1))
        assert collect_sorted_rows(load.read("raw.a")) == [(0,)]
        with pytest.raises(MissingTableError):
            warehouse.read("raw.a")
    with pytest.raises(Exception, match="task fails"), warehouse.load() as load:
        load.replace_table("raw.a", spark.range(5))
        load.notes["step"] = "done"
        load.replace_table(
            "raw.b",
            spark.range(1).select(F.raise_error("task fails").cast("int").alias("id")),
        )

    reopened = Warehouse(spark, warehouse.folder.location)
    assert collect_sorted_rows(count_stored_rows(reopened)) == [("raw", "a", 1)]
    assert reopened.snapshot().notes == {}


def test_empty_warehouse_has_no_row_counts(warehouse):
    assert collect_sorted_rows(count_stored_rows(warehouse)) == []


def test_replace_table_preserves_old_snapshot_and_leaves_its_folder_unreferenced(
    spark, warehouse
):
    with warehouse.load() as load:
        load.replace_table("raw.a", spark.range(2))
    old_snapshot = warehouse.snapshot()
    with warehouse.load() as load:
        load.replace_table(
            "raw.a", load.read("raw.a").select(F.col("id").cast("string"))
        )
    assert collect_sorted_rows(old_snapshot.read("raw.a")) == [(0,), (1,)]
    assert collect_sorted_rows(warehouse.read("raw.a")) == [("0",), ("1",)]
    assert find_unreferenced_folders(warehouse) == [
        warehouse.folder.path(*old_snapshot.folders("raw.a"))
    ]


def test_concurrent_loads_conflict_only_on_same_table(spark, warehouse):
    with warehouse.load() as outer_load, warehouse.load() as inner_load:
        outer_load.replace_table("raw.a", spark.range(1))
        inner_load.replace_table("raw.b", spark.range(2))
    with pytest.raises(
        ConcurrentLoadError, match="raw.a"
    ), warehouse.load() as outer_load, warehouse.load() as inner_load:
        outer_load.replace_table("raw.a", spark.range(3))
        inner_load.replace_table("raw.a", spark.range(4))
    assert collect_sorted_rows(count_stored_rows(warehouse)) == [
        ("raw", "a", 4),
        ("raw", "b", 2),
    ]


def test_conform_insert_casts_columns_fills_defaults_and_assigns_ids(spark, warehouse):
    with warehouse.load(MONDAY.replace(tzinfo=None)) as load:
        conform_insert(
            load, SALES, local_frame(spark, [(7, "dropped")], "code int, other string")
        )
    assert collect_sorted_rows(warehouse.read(SALES.name)) == [(1, "7", None, MONDAY)]


def test_ids_are_not_reused_after_empty_reload(spark, warehouse):
    rows_per_load = []
    for rows in ([("a", 1), ("b", 25)], [], [("c", 1), ("c", 1)]):
        with Warehouse(spark, warehouse.folder.location).load() as load:
            truncate_and_reload(load, SALES, make_sales_df(spark, *rows))
        rows_per_load.append(collect_sorted_rows(warehouse.read(SALES.name)))
        assert [row[1:3] for row in rows_per_load[-1]] == rows
        assert warehouse.read(SALES.name).schema == SALES.schema
    ids = [row[0] for rows in rows_per_load for row in rows]
    assert ids == sorted(set(ids))


def test_insert_new_rows_deduplicates_skips_existing_and_rejects_null_keys(
    spark, warehouse
):
    for run_time, rows in (
        (MONDAY, [("b", 1), ("b", 1), ("z", 1)]),
        (TUESDAY, [("a", 2), ("b", 2)]),
        (TUESDAY, []),
    ):
        with warehouse.load(run_time) as load:
            insert_new_rows(load, SALES, make_sales_df(spark, *rows), "code")
    assert collect_sorted_rows(warehouse.read(SALES.name).drop("id")) == [
        ("a", 2, TUESDAY),
        ("b", 1, MONDAY),
        ("z", 1, MONDAY),
    ]
    with pytest.raises(NotNullError, match="code"), warehouse.load() as load:
        insert_new_rows(load, SALES, make_sales_df(spark, (None, 1)), "code")


def test_replace_rows_by_key_does_not_rewrite_existing_data(spark, warehouse):
    with warehouse.load(MONDAY) as load:
        conform_insert(
            load,
            SALES,
            make_sales_df(
                spark, ("moves", None), ("neighbour", None), ("elsewhere", 15)
            ),
        )
    old_snapshot = warehouse.snapshot()
    with warehouse.load(TUESDAY) as load:
        updates_df = make_sales_df(spark, ("moves", 16))
        assert (
            replace_rows_by_key(load, SALES, updates_df.select("code"), updates_df) == 1
        )

    *unchanged_rows, new_row = collect_sorted_rows(warehouse.read(SALES.name))
    assert unchanged_rows == [
        row
        for row in collect_sorted_rows(old_snapshot.read(SALES.name))
        if row[1] != "moves"
    ]
    assert new_row[1:] == ("moves", 16, TUESDAY)
    assert set(old_snapshot.folders(SALES.name)) < set(
        warehouse.snapshot().folders(SALES.name)
    )


def test_equality_deletes_on_different_keys_apply_only_to_earlier_rows(
    spark, warehouse
):
    with warehouse.load() as load:
        conform_insert(
            load,
            SALES,
            make_sales_df(spark, ("a", 1), ("b", 2), ("c", 3), (None, None)),
        )
        load.retire(SALES, make_sales_df(spark, ("a", 0), (None, 0)).select("code"))
        conform_insert(load, SALES, make_sales_df(spark, ("a", 2), ("a", 4)))
        load.retire(SALES, make_sales_df(spark, ("x", 2)).select("day"))
        conform_insert(load, SALES, make_sales_df(spark, ("d", 2)))
    expected = [(None, None), ("a", 4), ("c", 3), ("d", 2)]
    assert (
        collect_sorted_rows(warehouse.read(SALES.name).select("code", "day"))
        == expected
    )
    assert find_unreferenced_folders(warehouse) == []
    with warehouse.load() as load:
        compact_table(load, SALES)
    assert (
        collect_sorted_rows(warehouse.read(SALES.name).select("code", "day"))
        == expected
    )
    assert warehouse.snapshot().retirements(SALES.name) == []


def test_compaction_merges_files_and_keeps_rows(spark, warehouse):
    for day in (1, 2, 3, 15):
        with warehouse.load() as load:
            conform_insert(load, SALES, make_sales_df(spark, ("a", day)))
    rows_before = collect_sorted_rows(warehouse.read(SALES.name))
    with warehouse.load() as load:
        compact_table(load, SALES)
    assert collect_sorted_rows(warehouse.read(SALES.name)) == rows_before
    assert sorted(
        Path(file).parent.name for file in warehouse.read(SALES.name).inputFiles()
    ) == [
        "partition=0",
        "partition=1",
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_sequential_keys_do_not_depend_on_partitioning(spark, as_if_large, partitions):
    source_df = spark.range(2000, numPartitions=partitions).select(
        F.md5(F.col("id").cast("string")).alias("code")
    )
    assert [
        key
        for _, key in collect_sorted_rows(
            assign_sequential_keys(source_df, "key", 10, ["code"])
        )
    ] == list(range(11, 2011))


@pytest.fixture(params=["int", "bigint"])
def shops(request):
    columns = f"sk {request.param}, code string, day int, load_timestamp timestamp"
    return Dimension(
        name="mart.shops", columns=columns, identity="sk", natural_key="code"
    )


def test_upsert_updates_matched_keeps_unmatched_and_inserts_new_rows(
    spark, warehouse, shops
):
    with warehouse.load(MONDAY) as load:
        scd1_upsert(
            load,
            shops,
            make_sales_df(
                spark, ("emptied", 1), ("removed", 2), ("same", 3), (None, 4)
            ),
        )
    surrogate_keys = {
        code: sk for sk, code, _, _ in collect_sorted_rows(warehouse.read(shops.name))
    }
    with warehouse.load(TUESDAY) as load:
        counts = scd1_upsert(
            load,
            shops,
            make_sales_df(
                spark, ("added", 5), ("emptied", None), ("same", 3), (None, 4)
            ),
        )

    stored_rows = collect_sorted_rows(warehouse.read(shops.name))
    assert counts == UpsertCounts(inserted=2, overwritten=2, kept=2, rows=6)
    assert set(stored_rows[:4]) == {
        (surrogate_keys["emptied"], "emptied", None, TUESDAY),
        (surrogate_keys["removed"], "removed", 2, MONDAY),
        (surrogate_keys["same"], "same", 3, TUESDAY),
        (surrogate_keys[None], None, 4, MONDAY),
    }
    assert {row[1:] for row in stored_rows[4:]} == {
        ("added", 5, TUESDAY),
        (None, 4, TUESDAY),
    }


def test_upsert_requires_ordering_for_duplicate_keys(spark, warehouse, shops):
    with pytest.raises(
        DuplicateKeyError, match="mart.shops.*twice"
    ), warehouse.load() as load:
        scd1_upsert(
            load, shops, make_sales_df(spark, ("once", 1), ("twice", 1), ("twice", 1))
        )
    assert not warehouse.snapshot().tables
    with warehouse.load() as load:
        scd1_upsert(
            load, shops, make_sales_df(spark, ("twice", 2), ("twice", 1)), order=["day"]
        )
    assert collect_sorted_rows(warehouse.read(shops.name).select("code", "day")) == [
        ("twice", 2)
    ]
