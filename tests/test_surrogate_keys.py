"""Test that surrogate keys are unique, stable and never reused, and that all other columns match the reference SQL."""

import pytest

from starmart.expected import read_expected_sql
from starmart.plans.dimensions import (
    DIMENSIONS,
    upsert_dim_passenger,
    upsert_dimensions,
)
from starmart.plans.fact import (
    FACT_BOARDINGS,
    DIMENSION_ROLES,
    load_fact_boardings,
    build_scratch_mart,
)
from starmart.plans.late_keys import NATURAL_KEYS, repair_missing_keys
from starmart.plans.staging import read_daily_extracts, read_staged_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)


def assert_unique_and_above(df, column, lower_bound):
    ids = [value for (value,) in collect_sorted_rows(df.select(column))]
    assert len(set(ids)) == len(ids)
    assert all(value > lower_bound for value in ids)


@pytest.mark.side_by_side
def test_fact_surrogate_keys_map_one_to_one_to_natural_keys(spark, source_dir):
    fact_df = load_fact_boardings(spark, source_dir)
    expected = run_sql(source_dir, read_expected_sql(load_fact_boardings))
    assert fact_df.schema == FACT_BOARDINGS.schema
    assert_unique_and_above(fact_df, "fact_id", 0)
    attributes_df = fact_df.drop("fact_id", *[f"{role}_sk" for role in NATURAL_KEYS])
    assert_same_rows(attributes_df, expected.drop_columns(list(NATURAL_KEYS.values())))

    key_pairs = {dimension: {(None, None)} for dimension in DIMENSIONS}
    for role, natural_key in NATURAL_KEYS.items():
        join_column = "ticket_no" if role == "passenger" else "flight_id"
        natural_key_lookup = dict(
            collect_sorted_rows(expected.select([join_column, natural_key]))
        )
        key_pairs[DIMENSION_ROLES[role]] |= {
            (natural_key_lookup[join_key], sk)
            for join_key, sk in collect_sorted_rows(
                fact_df.select(join_column, f"{role}_sk")
            )
        }
    for dimension_pairs in key_pairs.values():
        assert all(
            len(set(keys)) == len(dimension_pairs) for keys in zip(*dimension_pairs)
        )


def test_fact_load_writes_one_file_per_small_monthly_partition(
    spark, awkward_dir, as_if_large
):
    fact_df = build_scratch_mart(
        spark, read_staged_tables(spark, awkward_dir), dimensions=()
    ).read(FACT_BOARDINGS.name)
    assert_unique_and_above(fact_df, "fact_id", 0)
    assert (
        len(fact_df.inputFiles())
        == fact_df.select(FACT_BOARDINGS.partition()).distinct().count()
    )


@pytest.mark.side_by_side
def test_upsert_preserves_passenger_surrogate_keys(spark, source_dir):
    passengers_df = upsert_dim_passenger(spark, source_dir)
    assert_matches_sql(
        passengers_df.drop("passenger_sk", "first_sk"), upsert_dim_passenger, source_dir
    )

    initial_ids = [
        value
        for (value,) in collect_sorted_rows(
            read_staged_tables(spark, source_dir)["tickets"].select("passenger_id")
        )
    ]
    existing_key_pairs = collect_sorted_rows(
        passengers_df.select("first_sk", "passenger_sk").dropna()
    )
    assert len(existing_key_pairs) == len(
        set(initial_ids) - {None}
    ) + initial_ids.count(None)
    assert all(
        initial_sk == current_sk for initial_sk, current_sk in existing_key_pairs
    )
    assert_unique_and_above(passengers_df, "passenger_sk", 0)
    assert_unique_and_above(
        passengers_df.filter("first_sk IS NULL"),
        "passenger_sk",
        max(existing_key_pairs, default=(0,))[0],
    )


def test_repair_updates_only_null_keys(spark, awkward_dir):
    (_, first_extract), (run_time, second_extract) = read_daily_extracts(
        spark, awkward_dir
    )
    warehouse = build_scratch_mart(spark, first_extract, DIMENSIONS)
    rows_before = collect_sorted_rows(warehouse.read(FACT_BOARDINGS.name))
    with warehouse.load(run_time) as load:
        upsert_dimensions(load, second_extract)
        repair_missing_keys(load, second_extract)

    changes = {
        (column, old_value)
        for old_row, new_row in zip(
            rows_before,
            collect_sorted_rows(warehouse.read(FACT_BOARDINGS.name)),
            strict=True,
        )
        for column, old_value, new_value in zip(
            FACT_BOARDINGS.schema.names, old_row, new_row
        )
        if old_value != new_value
    }
    assert changes == {(f"{role}_sk", None) for role in NATURAL_KEYS}
