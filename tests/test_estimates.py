"""Tests that sketches and samples match exact results within their documented error bounds."""

import math

import pyarrow.parquet as pq
import pytest

from starmart.expected import read_expected_sql
from starmart.plans.sampling import sample_whole_bookings
from starmart.quality.profiling import frequent_values
from starmart.reports.fares import approx_fare_quantiles
from starmart.reports.passengers import approx_distinct_passengers
from tests.support import get_data_folder, collect_sorted_rows, run_sql, write_extracts


def zip_with_exact_results(spark, query, folder):
    return zip(
        collect_sorted_rows(query(spark, folder)),
        collect_sorted_rows(run_sql(folder, read_expected_sql(query))),
        strict=True,
    )


@pytest.mark.side_by_side
def test_distinct_passenger_estimate_is_within_five_percent(spark, source_dir):
    for (*group_key, estimate), (
        *exact_group_key,
        exact_count,
    ) in zip_with_exact_results(spark, approx_distinct_passengers, source_dir):
        assert group_key == exact_group_key
        assert abs(estimate - exact_count) <= 0.05 * exact_count


@pytest.mark.side_by_side
def test_fare_quantile_rank_error_is_within_one_percent(spark, source_dir):
    for approx_row, (*group_key, fares) in zip_with_exact_results(
        spark, approx_fare_quantiles, source_dir
    ):
        assert approx_row[:4] == (*group_key, len(fares))
        for quantile, fare in zip((0.1, 0.5, 0.9), approx_row[4:]):
            min_rank = math.floor((quantile - 0.01) * len(fares))
            max_rank = math.ceil((quantile + 0.01) * len(fares))
            assert fare in fares[max(min_rank, 1) - 1 : max_rank]


@pytest.mark.parametrize("partitions", [1, 16])
def test_finds_frequent_value_among_many_rare_values_and_nulls(spark, partitions):
    value_expr = "CASE WHEN id < 200 THEN -1 WHEN id < 290 THEN -2 WHEN id < 20000 THEN id END AS value"
    assert collect_sorted_rows(
        frequent_values(
            spark.range(60000, numPartitions=partitions).selectExpr(value_expr), "value"
        )
    ) == [("-1", 200, 20000)]


@pytest.mark.side_by_side
def test_sampling_keeps_about_ten_percent_of_bookings_intact(spark, source_dir):
    sample = collect_sorted_rows(sample_whole_bookings(spark, source_dir))
    population = collect_sorted_rows(
        run_sql(source_dir, read_expected_sql(sample_whole_bookings))
    )
    assert len(set(sample) & set(population)) == len(sample)
    assert abs(len(sample) - len(population) / 10) <= 1.5 * math.sqrt(len(population))


def test_booking_is_sampled_independently_of_other_bookings(spark, tmp_path):
    folder = get_data_folder("sf0.001")
    bookings_subset = pq.read_table(f"{folder}/bookings.parquet").to_pylist()[::-2]
    full_sample_refs, subset_sample_refs = (
        {row[0] for row in collect_sorted_rows(sample_whole_bookings(spark, source))}
        for source in (folder, write_extracts(tmp_path, bookings=bookings_subset))
    )
    assert subset_sample_refs
    assert subset_sample_refs == full_sample_refs & {
        booking["book_ref"] for booking in bookings_subset
    }
