"""Test query plan properties that cannot be verified from results on small tables."""

import re

import pytest
from pyspark.sql import functions as F

from starmart.network.paths import earliest_arrival_times
from starmart.operators import graphs
from starmart.plans.fact import DIMENSION_ROLES, fact_rows
from starmart.plans.staging import read_staged_tables
from starmart.quality import orphans, profiling, reconciliation
from starmart.reports import fares, journeys, operations, passengers, revenue
from starmart.session import session_settings
from tests.support import get_physical_plan, write_extracts


@pytest.mark.parametrize(
    "report",
    [
        orphans.orphan_key_audit,
        profiling.profile_source_columns,
        reconciliation.reconcile_booking_totals,
        revenue.route_monthly_revenue,
        revenue.airport_rolling_revenue,
        revenue.route_distance_yield,
        revenue.booking_curve,
        fares.approx_fare_quantiles,
        passengers.passenger_value,
        passengers.passenger_cohort_retention,
        operations.route_duration_percentiles,
        operations.flight_load_factor,
        operations.fleet_daily_utilization,
        operations.peak_passengers_airborne,
        journeys.origin_destination_markets,
        journeys.overlapping_passenger_flights,
    ],
    ids=lambda report: report.__name__,
)
def test_no_forced_broadcast_cartesian_join_or_python_udf(
    spark, awkward_dir, as_if_large, report
):
    assert not re.search(
        "Broadcast|Cartesian|Python|Pandas",
        get_physical_plan(report(spark, awkward_dir)),
    )


def test_top_passengers_limit_is_applied_before_shuffle(spark, awkward_dir):
    plan = get_physical_plan(passengers.top_passengers_per_airport(spark, awkward_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_cleansing_of_unused_columns_is_pruned(spark, awkward_dir):
    plan = get_physical_plan(revenue.booking_curve(spark, awkward_dir))
    assert not re.search("contact_data|passenger_name|status", plan)


def test_fact_load_salts_hot_flight_key_and_shuffles_each_input_once(
    spark, awkward_dir, as_if_large, warehouse
):
    plan = get_physical_plan(
        fact_rows(
            warehouse.snapshot(),
            read_staged_tables(spark, awkward_dir),
            without=DIMENSION_ROLES,
        )
    )
    assert re.search(r"Join \[flight_id#\w+, _row_salt#\w+\]", plan)
    # One shuffle per side of the boarding pass and flight joins, plus the rebalance by month.
    assert (plan.count("Exchange"), plan.count("REBALANCE")) == (5, 1)


def test_segments_join_passes_and_flights_in_one_shuffle(
    spark, tmp_path, as_if_large, warehouse
):
    keys = [(f"T{i}", 1 if i % 2 else i) for i in range(200)]
    folder = write_extracts(
        tmp_path / "extracts",
        flights=[(1,), (2,)],
        ticket_flights=keys,
        boarding_passes=keys * 2,
    )
    fact_df = fact_rows(
        warehouse.snapshot(), read_staged_tables(spark, folder), without=DIMENSION_ROLES
    )
    plan = get_physical_plan(fact_df)
    # One shuffle each for segments, boarding passes and flights, plus the rebalance by month.
    assert (plan.count("Exchange"), plan.count("REBALANCE"), fact_df.count()) == (
        4,
        1,
        202,
    )


def test_boarding_pass_join_keeps_partitions_under_one_million_rows(spark):
    def make_keys_df(step):
        return spark.range(0, 3_000_000, step).selectExpr(
            "cast(id AS string) AS ticket_no", "id % 1000 AS flight_id"
        )

    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined_df = operations.with_no_show(
            make_keys_df(1), make_keys_df(3), keys_from=make_keys_df(1)
        )
        partition_stats = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.count_if("no_show"))
            .collect()
        )
    _, segment_counts, no_show_counts = zip(*partition_stats)
    assert (sum(segment_counts), sum(no_show_counts)) == (3_000_000, 2_000_000)
    assert max(segment_counts) < 1_000_000


@pytest.fixture
def iterated_plans(monkeypatch):
    plans, checkpoint = [], graphs.checkpoint
    monkeypatch.setattr(
        graphs,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    return plans


def test_path_join_with_large_timetable_salts_hub_keys(
    spark, awkward_dir, as_if_large, iterated_plans
):
    earliest_arrival_times(spark, awkward_dir)
    assert re.search(
        r"Join \[destination#.*_path_salt#\w+\], \[stop#.*_link_salt#",
        iterated_plans[0],
    )
