"""Test that models score all expected rows and outperform simple baselines on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starmart.frames import local_frame
from starmart.models import delays, passenger_segments
from starmart.models.delays import (
    build_delay_features,
    predict_departure_delay,
    train_delay_model,
)
from starmart.models.destinations import recommend_destinations
from starmart.models.linear import CUTOFF, with_prediction
from starmart.models.no_shows import predict_no_show
from starmart.models.passenger_segments import (
    cluster_passengers,
    train_passenger_segments,
)
from starmart.models.pricing import predict_segment_fare
from starmart.models.registry import (
    MAX_ITERATIONS,
    load_iteration_count,
    load_metrics,
    load_model,
)
from starmart.models.sales_forecast import forecast_airport_sales, forecast_sales
from starmart.plans.staging import read_staged_tables
from tests.support import (
    assert_same_rows,
    get_data_folder,
    collect_sorted_rows,
    run_sql,
    write_extracts,
)

IS_TEST_PERIOD = "scheduled_departure >= TIMESTAMPTZ '2020-10-01 00:00:00Z'"
BOOKED_SEGMENTS = """
    ticket_flights JOIN flights USING (flight_id) JOIN tickets USING (ticket_no) JOIN bookings USING (book_ref)"""

DELAY_CASES = f"""
    SELECT flight_id, actual_departure > scheduled_departure + INTERVAL 15 MINUTE AS late
    FROM flights WHERE {IS_TEST_PERIOD}"""
NO_SHOW_CASES = f"""
    SELECT DISTINCT ticket_no, flight_id, p.ticket_no IS NULL AS no_show
    FROM ticket_flights JOIN flights USING (flight_id) LEFT JOIN boarding_passes p USING (ticket_no, flight_id)
    WHERE actual_departure IS NOT NULL AND {IS_TEST_PERIOD}"""
FARE_CASES = f"""
    SELECT ticket_no, flight_id, fare_conditions, round(amount, 2)::DECIMAL(10, 2) AS amount FROM {BOOKED_SEGMENTS}
    WHERE round(amount, 2) > 0 AND book_date >= '2020-10-01'"""
DAILY_SALES = f"""
    SELECT departure_airport, book_date::DATE AS full_date, count(*) AS sales FROM {BOOKED_SEGMENTS}
    WHERE departure_airport IS NOT NULL AND book_date IS NOT NULL GROUP BY ALL"""
FORECAST_CASES = f"""
    WITH daily AS ({DAILY_SALES})
    SELECT departure_airport, full_date, coalesce(sales, 0) AS actual_sales
    FROM (SELECT DISTINCT departure_airport, DATE '2020-09-01' + unnest(range(28))::INTEGER AS full_date
          FROM daily WHERE daily.full_date < '2020-09-01')
    LEFT JOIN daily USING (departure_airport, full_date)"""
PASSENGER_FEATURES = """
    SELECT passenger_id, count(DISTINCT ticket_no) AS ticket_count, count(flight_id) AS segments,
           coalesce(sum(round(amount, 2)) FILTER (amount > 0), 0)::DECIMAL(20, 2) AS spend
    FROM tickets LEFT JOIN ticket_flights USING (ticket_no) WHERE passenger_id IS NOT NULL GROUP BY ALL"""
VISITS = f"""
    SELECT passenger_id, arrival_airport, {IS_TEST_PERIOD}
    FROM ticket_flights JOIN flights USING (flight_id) JOIN tickets USING (ticket_no)
    WHERE passenger_id IS NOT NULL AND arrival_airport IS NOT NULL
      AND actual_departure IS NOT NULL AND scheduled_departure IS NOT NULL"""


def compute_roc_auc(scored_df):
    labels, probabilities = map(
        pd.Series,
        zip(
            *[row[-2:] for row in collect_sorted_rows(scored_df) if row[-2] is not None]
        ),
    )
    positives = labels.sum()
    return (probabilities.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


@pytest.mark.parametrize(
    ("query", "cases", "lowest", "highest"),
    [
        (predict_departure_delay, DELAY_CASES, 0, 1),
        (predict_no_show, NO_SHOW_CASES, 0, 1),
        (predict_segment_fare, FARE_CASES, 1e-9, 1e12),
        (forecast_airport_sales, FORECAST_CASES, 0, 1e12),
        (cluster_passengers, PASSENGER_FEATURES, 0, 4),
    ],
    ids=["delay", "no_show", "fare", "forecast", "clusters"],
)
@pytest.mark.side_by_side
def test_all_expected_rows_have_predictions_in_range(
    spark, source_dir, query, cases, lowest, highest
):
    result_df = query(spark, source_dir)
    assert_same_rows(
        result_df.select(result_df.columns[:-1]), run_sql(source_dir, cases)
    )
    assert all(lowest <= row[-1] <= highest for row in collect_sorted_rows(result_df))


def test_saved_delay_model_ranks_held_out_flights(spark, warehouse):
    flights_df = read_staged_tables(spark, get_data_folder("sf0.1"))["flights"]
    with warehouse.load() as load:
        scored_df = train_delay_model(load, flights_df)
    assert compute_roc_auc(scored_df) >= 0.65
    metrics = load_metrics(warehouse.snapshot(), delays.MODEL)
    assert metrics == {
        "area_under_roc": pytest.approx(compute_roc_auc(scored_df), abs=0.005)
    }
    assert (
        30 < load_iteration_count(warehouse.snapshot(), delays.MODEL) < MAX_ITERATIONS
    )

    outcome_columns = [
        "actual_departure",
        "actual_arrival",
        "status",
        "departure_delay_minutes",
        "arrival_delay_minutes",
    ]
    unlabeled_df = build_delay_features(
        flights_df.withColumns(dict.fromkeys(outcome_columns, F.lit(None)))
    )
    model = load_model(warehouse.snapshot(), delays.MODEL)
    rescored_df = with_prediction(
        model, unlabeled_df.where(F.col("scheduled_departure") >= CUTOFF), "probability"
    )
    assert_same_rows(
        rescored_df.select("flight_id", "probability"), scored_df.drop("late")
    )


@pytest.mark.parametrize("points", [1, 3])
def test_clustering_model_is_saved_with_few_distinct_points(spark, warehouse, points):
    rows = [(f"X{i}", 1 + i % points, 1, Decimal(10)) for i in range(6)]
    features_df = local_frame(
        spark,
        rows,
        "passenger_id string, ticket_count long, segments long, spend decimal(20,2)",
    )
    with warehouse.load() as load:
        assert (
            train_passenger_segments(load, features_df)
            .select("cluster_no")
            .distinct()
            .count()
            == points
        )
    assert (
        load_model(warehouse.snapshot(), passenger_segments.MODEL)
        .stages[-1]
        .clusterCenters()
    )


def test_no_show_model_meets_auc_threshold_on_held_out_flights(spark):
    assert compute_roc_auc(predict_no_show(spark, get_data_folder("sf0.01"))) >= 0.65


def test_fare_model_outperforms_median_baseline(spark):
    folder = get_data_folder("sf0.01")
    training_data = run_sql(folder, FARE_CASES.replace("book_date >=", "book_date <"))
    median = np.median(
        [float(amount) for amount in training_data["amount"].to_pylist()]
    )
    actual, predicted = np.array(
        [row[-2:] for row in collect_sorted_rows(predict_segment_fare(spark, folder))],
        dtype=float,
    ).T
    assert (
        np.abs(np.log(predicted / actual)).mean()
        <= 0.5 * np.abs(np.log(median / actual)).mean()
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark):
    folder = get_data_folder("sf0.1")
    sales = {
        (airport, day): count
        for airport, day, count in collect_sorted_rows(run_sql(folder, DAILY_SALES))
    }
    forecast_error = baseline_error = 0
    for airport, day, actual, forecast in collect_sorted_rows(
        forecast_airport_sales(spark, folder)
    ):
        baseline_day = date(2020, 8, 25) + timedelta(days=(day.day - 1) % 7)
        forecast_error += (forecast - actual) ** 2
        baseline_error += (sales.get((airport, baseline_day), 0) - actual) ** 2
    assert forecast_error < baseline_error


def test_forecast_reproduces_weekly_seasonality_without_data_leakage(spark):
    start_date = date(2020, 9, 1)
    days = [start_date + timedelta(days=offset) for offset in range(-21, 10)]
    seasonal_sales = [
        (airport, day, scale * day.isoweekday())
        for airport, scale in (("AAA", 10), ("BBB", 1))
        for day in days
    ]
    history = [row for row in seasonal_sales if row[1] < start_date]
    schema = "departure_airport string, full_date date, sales bigint"
    daily_sales_df = local_frame(
        spark, [*history, ("AAA", start_date, 10**6), ("NEW", start_date, 5)], schema
    )
    expected = [
        (airport, day, pytest.approx(sales))
        for airport, day, sales in seasonal_sales
        if day >= start_date
    ]
    assert (
        collect_sorted_rows(forecast_sales(daily_sales_df, start_date, 10)) == expected
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_five_clusters_explain_most_variance(spark, scale):
    passengers = pd.DataFrame(
        [
            row[1:]
            for row in collect_sorted_rows(
                cluster_passengers(spark, get_data_folder(scale))
            )
        ],
        dtype=float,
    )
    clusters = passengers.pop(3)
    features = np.log1p(passengers)
    features = (features - features.mean()) / features.std(ddof=0)
    assert set(clusters) == set(range(5))
    assert (
        (features - features.groupby(clusters).transform("mean")) ** 2
    ).to_numpy().mean() <= 0.25


@pytest.mark.parametrize("different", [1, 3, 5])
def test_outlier_passengers_get_separate_clusters(spark, tmp_path, different):
    tickets = [(f"T{i}", None, f"P{i}") for i in range(200)]
    segments = [(f"T{i}", 1, None, Decimal(10**i)) for i in range(1, different)]
    clustered_df = cluster_passengers(
        spark, write_extracts(tmp_path, tickets=tickets, ticket_flights=segments)
    )
    assignments = collect_sorted_rows(
        clustered_df.select("cluster_no", "spend").distinct()
    )
    assert len(assignments) == len(dict(assignments)) == different


def get_visits_and_recommendations(spark, folder):
    train_visits = defaultdict(set)
    test_visits = defaultdict(set)
    recommendations = defaultdict(list)
    for passenger, airport, is_test_period in collect_sorted_rows(
        run_sql(folder, VISITS)
    ):
        (test_visits if is_test_period else train_visits)[passenger].add(airport)
    for passenger, *recommendation in collect_sorted_rows(
        recommend_destinations(spark, folder)
    ):
        recommendations[passenger].append(recommendation)
    return train_visits, test_visits, recommendations


@pytest.mark.side_by_side
def test_recommends_top_five_unvisited_airports_by_score(spark, source_dir):
    train_visits, _, recommendations = get_visits_and_recommendations(spark, source_dir)
    known_airports = set().union(*train_visits.values())
    assert set(recommendations) == {
        passenger
        for passenger in train_visits
        if train_visits[passenger] != known_airports
    }
    for passenger, passenger_recommendations in recommendations.items():
        ranks, airports, scores = zip(*passenger_recommendations)
        assert ranks == tuple(
            range(1, min(5, len(known_airports - train_visits[passenger])) + 1)
        )
        assert len(set(airports) & (known_airports - train_visits[passenger])) == len(
            airports
        )
        assert all(map(math.isfinite, scores)) and list(scores) == sorted(
            scores, reverse=True
        )


def test_recommendations_outperform_popularity_baseline(spark):
    train_visits, test_visits, recommendations = get_visits_and_recommendations(
        spark, get_data_folder("sf0.1")
    )
    visitor_counts = Counter(
        airport for airports in train_visits.values() for airport in airports
    )
    popular_airports = sorted(
        visitor_counts, key=lambda airport: (-visitor_counts[airport], airport)
    )
    model_hits = popularity_hits = 0
    for passenger in train_visits.keys() & test_visits.keys():
        model_hits += any(
            airport in test_visits[passenger]
            for _, airport, _ in recommendations[passenger]
        )
        unvisited = [
            airport
            for airport in popular_airports
            if airport not in train_visits[passenger]
        ]
        popularity_hits += any(
            airport in test_visits[passenger] for airport in unvisited[:5]
        )
    assert model_hits > 1.2 * popularity_hits
