"""Query tests on small datasets with hand-computed results. All passenger and contact data is synthetic."""

from datetime import date, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
from starmart.plans.sales import load_fact_sales
from starmart.quality.feed import flight_feed_lateness, flight_status_transitions
from starmart.quality.seating import seat_assignment_audit
from starmart.reports.passengers import passenger_as_of_departure
from starmart.reports.revenue import unearned_revenue
from starmart.sources.extracts import PLACEHOLDER_PASSENGER_ID
from tests.support import parse_instant, collect_sorted_rows, write_extracts

NOON = parse_instant("2021-01-01 12:00")


def minutes_after_noon(minutes):
    return NOON + timedelta(minutes=minutes)


def test_status_transitions_ignore_repeated_statuses(spark, tmp_path):
    status_history = [
        (0, "On Time"),
        (10, " on time"),
        (30, "Delayed"),
        (35, "Delayed"),
        (90, "Departed"),
        (95, None),
    ]
    updates = [
        {
            "update_id": update_id,
            "changed_at": minutes_after_noon(minutes),
            "flight_id": 1,
            "status": status,
        }
        for update_id, (minutes, status) in enumerate(status_history)
    ]
    assert collect_sorted_rows(
        flight_status_transitions(
            spark, write_extracts(tmp_path, flight_updates=updates * 2)
        )
    ) == [
        ("DELAYED", "DEPARTED", 1, 60.0),
        ("DEPARTED", None, 1, 5.0),
        ("ON TIME", "DELAYED", 1, 30.0),
    ]


def test_feed_lateness(spark, tmp_path):
    updates = [
        (1, minutes_after_noon(0), 1),
        (2, minutes_after_noon(20), 1),
        (3, minutes_after_noon(5), 2),
        (3, minutes_after_noon(5), 2),
    ]
    receipts = [
        (1, 1, minutes_after_noon(21)),
        (2, 2, minutes_after_noon(21)),
        (3, 3, minutes_after_noon(100)),
        (4, 1, minutes_after_noon(23)),
        (5, 9, NOON),
        (6, 2),
    ]
    folder = write_extracts(
        tmp_path, flight_updates=updates, flight_update_receipts=receipts
    )
    lateness_df = flight_feed_lateness(spark, folder)
    assert collect_sorted_rows(
        lateness_df.filter("period = '2021-01-01'").drop("period")
    ) == [
        ("disorder", 3, 0, 0.0, 15.0, 15.0),
        ("redelivery", 1, 0, 2.0, 2.0, 2.0),
        ("transit", 3, 1, 21.0, 95.0, 95.0),
    ]


def test_seat_audit_flags_double_booked_and_unknown_seats(spark, tmp_path):
    folder = write_extracts(
        tmp_path,
        flights=[
            {"flight_id": 1, "aircraft_code": "M01"},
            {"flight_id": 2, "aircraft_code": "NO_MAP"},
        ],
        seats=[("M01", "1A"), ("M01", "1B")],
        boarding_passes=[
            *[
                ("T1", 1, 1, "1A"),
                ("T2", 1, 2, "1A"),
                ("T3", 1, 3, "1B"),
                ("T3", 1, 4, "1B"),
            ],
            *[
                ("T4", 1, 5, "9Z"),
                ("T5", 2, 1, "9Z"),
                ("T6", 1, 6, None),
                ("T7", 1, 7, None),
            ],
        ],
    )
    assert collect_sorted_rows(seat_assignment_audit(spark, folder)) == [
        ("T1", 1, "1A", "given_twice"),
        ("T2", 1, "1A", "given_twice"),
        ("T4", 1, "9Z", "not_on_seat_map"),
    ]


def test_revenue_is_recognized_once_flight_has_departed(spark, tmp_path):
    folder = write_extracts(
        tmp_path,
        bookings=[
            ("B1", parse_instant("2021-01-01 23:59")),
            ("B2", parse_instant("2021-01-05")),
        ],
        tickets=[("T1", "B1"), ("T2", "B2"), ("T3", "unknown")],
        flights=[
            {"flight_id": 1, "actual_departure": parse_instant("2021-01-03")},
            {"flight_id": 2},
        ],
        ticket_flights=[
            ("T1", 1, None, 100),
            ("T1", 2, None, 30),
            ("T2", 1, None, 7),
            ("T3", 1, None, 999),
        ],
    )
    assert collect_sorted_rows(unearned_revenue(spark, folder)) == [
        (date(2021, 1, 1), 130, 0, 130),
        (date(2021, 1, 3), 0, 100, 30),
        (date(2021, 1, 5), 7, 7, 30),
    ]


def test_passenger_name_is_resolved_as_of_departure(spark, tmp_path):
    folder = write_extracts(
        tmp_path,
        bookings=[("B1", minutes_after_noon(0)), ("B2", minutes_after_noon(20))],
        tickets=[
            ("T1", "B1", "X", "ann"),
            ("T2", "B2", "X", "ann lee"),
            ("T3", "B1", PLACEHOLDER_PASSENGER_ID, "bo"),
        ],
        flights=[
            (1, None, minutes_after_noon(-5)),
            (2, None, minutes_after_noon(10)),
            (3, None, minutes_after_noon(20)),
        ],
        ticket_flights=[("T1", 1), ("T1", 2), ("T1", 3), ("T3", 3)],
    )
    names_df = passenger_as_of_departure(spark, folder).select(
        "passenger_id", "flight_id", "passenger_name"
    )
    assert collect_sorted_rows(names_df) == [
        ("X", 1, None),
        ("X", 2, "ANN"),
        ("X", 3, "ANN LEE"),
    ]


def test_booking_total_is_allocated_across_tickets_to_the_cent(spark, tmp_path):
    folder = write_extracts(
        tmp_path,
        bookings=[
            ("A", NOON, Decimal(100)),
            ("B", NOON, Decimal("-0.05")),
            ("C", None, Decimal("7.005")),
        ],
        tickets=[
            ("T1", "A"),
            ("T2", "A"),
            ("T3", "A"),
            ("T4", "B"),
            ("T5", "B"),
            ("T6", "unknown"),
        ],
        ticket_flights=[
            ("T1", 1, None, 10),
            ("T2", 1, None, 10),
            ("T2", 2, None, 10),
            ("T3", 1, None, -5),
        ],
    )
    allocations_df = load_fact_sales(spark, folder).selectExpr(
        "ticket_no", "string(charged_amount)"
    )
    expected = {
        None: "7.01",
        "T1": "33.33",
        "T2": "66.67",
        "T3": "0.00",
        "T4": "-0.03",
        "T5": "-0.02",
    }
    assert dict(collect_sorted_rows(allocations_df)) == expected
