"""Test the daily job on a small handwritten dataset. Names, contacts and the malformed document are synthetic."""

import json
from dataclasses import replace
from decimal import Decimal

import pytest

from starmart import cli
from starmart.sources.extracts import get_extract_sources
from tests.support import parse_instant, collect_sorted_rows, write_extracts

FIRST_RUN = parse_instant("2021-01-01")
SECOND_RUN = parse_instant("2021-01-02")


def make_flight(flight_id, day, times, *extra_fields):
    return (
        flight_id,
        f"ZZ{flight_id}",
        *[time and parse_instant(f"{day} {time}") for time in times],
        *extra_fields,
    )


TABLES = {
    "airports": [("AAA", "  Alpha Intl ", " Alpha"), ("BBB", "Beta\t", "Beta")],
    "aircrafts": [
        ("M01", '{"en": "Jet 100", "ru": "x"}', 3000),
        ("M02", "Prop 20", 1200),
    ],
    "seats": [("M01", "1A", "Business")],
    "bookings": [("B1", parse_instant("2017-07-01 09:00"), Decimal("450"))],
    "tickets": [
        ("T1", "B1", "X1", " ann lee ", '{"email": "a@example.com", "phone": "+100"}'),
        ("T2", "B1", "X2", "Bo Kim", '{"phone": "+200"}'),
        ("T3", "B2", "X3", "cy", None),
    ],
    "flights": [
        make_flight(
            1,
            "2017-08-01",
            ("01:30+03", "03:30+03", "01:31:30+03", "03:25+03"),
            " Arrived ",
            "M01",
            "AAA",
            "BBB",
        ),
        make_flight(
            2,
            "2017-08-02",
            ("10:00", "12:00", "09:58", None),
            "departed",
            "M02",
            "BBB",
            "AAA",
        ),
        make_flight(
            3,
            "2020-12-31",
            ("08:00", "09:00", None, None),
            "Cancelled",
            "M99",
            "AAA",
            "ZZZ",
        ),
    ],
    "ticket_flights": [
        ("T1", 1, "Economy", Decimal("100.005")),
        ("T1", 2, "Business", Decimal("250")),
        ("T2", 99, "Economy", Decimal("5")),
        ("T3", 3, "Comfort", Decimal("80")),
        ("T9", 1, "Economy", Decimal("10")),
    ],
    "boarding_passes": [
        ("T1", 1, 1, "1A"),
        ("T1", 2, 7, "2C"),
        ("T1", 2, 8, "2D"),
        ("T2", 2, 3, "9F"),
    ],
}


@pytest.fixture
def deliver(tmp_path_factory):
    def make_sources(**overrides):
        return get_extract_sources(
            write_extracts(
                tmp_path_factory.mktemp("delivery"), **{**TABLES, **overrides}
            )
        ).values()

    return make_sources


def get_layer_entries(warehouse, layer):
    return {
        name: entry
        for name, entry in warehouse.snapshot().tables.items()
        if name.startswith(layer)
    }


def test_cli_end_to_end(spark, tmp_path, capsys):
    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return json.loads(capsys.readouterr().out or "null")

    update = (
        1,
        FIRST_RUN,
        *make_flight(
            99,
            "2020-01-01",
            ("10:00", "12:00", None, None),
            "Scheduled",
            "M01",
            "AAA",
            "BBB",
        ),
    )
    source = write_extracts(tmp_path / "source", **TABLES, flight_updates=[update])
    warehouse = tmp_path / "warehouse"

    assert (
        run_cli("refresh", source, warehouse, "--run-time", "2021-01-01")[
            "mart.fact_boardings"
        ]
        == 5
    )
    assert run_cli("apply-feed", f"{source}/flight_updates.parquet", warehouse) == {
        "fact rows rebuilt": 1
    }
    assert run_cli("repair", warehouse) == {
        "calendar days added": 1,
        "fact rows repaired": 0,
    }
    assert run_cli("status", warehouse)["rows"]["mart.fact_boardings"] == 6
    assert run_cli("compact", warehouse) == {
        "mart.fact_boardings": 6,
        "mart.dim_passenger": 3,
        "staging.flights": 4,
        "staging.ticket_flights": 5,
    }
    statement = "SELECT DISTINCT model FROM mart_fact_boardings JOIN mart_dim_aircraft USING (aircraft_sk)"
    run_cli("sql", statement, warehouse, "--output", tmp_path / "models")
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "models"))) == [
        ("Jet 100",),
        ("Prop 20",),
    ]
    run_cli("report", "mart_revenue_rollup", warehouse, "--output", tmp_path / "report")
    total_df = spark.read.parquet(str(tmp_path / "report")).filter("grain = 'total'")
    assert collect_sorted_rows(total_df.select("fact_rows", "revenue")) == [
        (6, Decimal("695.01"))
    ]
