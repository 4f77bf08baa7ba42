"""Small edge-case extracts with nulls, duplicates, skewed keys, ties, boundary timestamps and malformed text.

All names, contacts and corrupted documents are synthetic.
"""

from __future__ import annotations

import random
from datetime import timedelta
from decimal import Decimal

from tests.support import parse_instant

AIRPORT_CODES = [
    "AAA",
    "AAA",
    "AAA",
    "BBB",
    "BBB",
    "CCC",
    "DDD",
    "EEE",
    "FFF",
    "aaa",
    "NEW",
    "ZZZ",
    "",
    None,
]
AIRCRAFT_CODES = ["M01", "M01", "M02", "M03", "m01", "NEW", None]
STATUSES = [
    *["Arrived", " arrived ", "Arrived\t", "DELAYED", " Delayed"],
    *["Cancelled ", "On Time", "\xa0Delayed", "", None],
]
FARE_CLASSES = ["Economy", "Economy", "Economy", "Business", "economy ", "", None]
NAMES = [
    " ann lee ",
    "Ann Lee",
    "LEE ANN",
    "Bö Kim\t",
    "иван петров",
    'a,"b"\\\r\nc',
    "x" * 300,
    "",
    "  ",
    None,
]
PASSENGER_IDS = [
    *["0000 000000"] * 12,
    *[f"1000 {i:06}" for i in range(20)],
    *["1000 000001 ", "", "é", "😀", None, None],
]
CONTACTS = [
    '{"email": "a@example.com", "phone": "+100"}',
    '{"email": " A@Example.com "}',
    '{"phone": "+200", "phone": "+9990000300"}',
    '{"phone": 9990000300, "Email": "b@example.com"}',
    '{"email": "c\\u0040example.com", "phone": ""}',
    '{"email": {"home": [1, 2]}, "phone": null}',
    '[{"email": "a@example.com"}]',
    *['{"email": "cut', "{'phone': '+100'}", '{"phone": "+100"} and more', "", "NULL"],
    *["null", " null\n", "{}", "42", None, None, None, None],
]
MODELS = [
    *[
        '{"en": "Jet \\"100\\""}',
        '{"en": "a", "en": " b "}',
        '{"ru": "x"}',
        '{"en": 7}',
    ],
    *[' {"en": "y"}', '{"en', "", None],
]
COORDINATES = [
    "(37.9,55.4)",
    "( -0.5 , 51 )",
    "(180,-90)",
    "(37.9,55.4)",
    "(181,0)",
    "(1e1,5)",
    "(unknown)",
    None,
]
TIMEZONES = [
    "Europe/Berlin",
    "Asia/Kathmandu",
    "Pacific/Pago_Pago",
    "UTC",
    "europe/berlin",
    "+03:00",
    "PST",
    None,
]
AMOUNTS = [
    "100.005",
    "100.005",
    "99.994",
    "101",
    "102.5",
    "103",
    "-100.005",
    "0",
    "0.004",
    "9999999.999",
    None,
]
TOTALS = [
    "100.005",
    "-100.005",
    "0",
    "99999999.994",
    "99999999.995",
    "-999999999.999",
    "201.010",
    None,
]
DAYS = [
    "2015-12-31",
    "2020-03-08",
    "2020-03-29",
    "2020-07-01",
    "2020-07-01",
    "2020-07-02",
    "2020-11-01",
    "2020-12-30",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every source table, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice

    def maybe_null(value: object) -> object:
        return value if rng.random() < 0.92 else None

    def pick_amount(values: list) -> Decimal | None:
        value = pick(values)
        return value and Decimal(value)

    def pick_timestamp():
        return parse_instant(pick(DAYS)) + timedelta(
            minutes=30 * rng.randrange(0, 50, pick([1, 6]))
        )

    def make_flight(flight_id: int) -> tuple:
        departure = pick_timestamp()
        arrival = departure + timedelta(
            minutes=pick([-30, 0, 30, 30, 90, 180, 180, 1440, 3000])
        )
        delays = [
            timedelta(seconds=pick([-120, 0, 0, 90.5, 900, 900.000001, 7200]))
            for _ in range(2)
        ]
        times = map(
            maybe_null, (departure, arrival, departure + delays[0], arrival + delays[1])
        )
        codes = (
            pick(STATUSES),
            pick(AIRCRAFT_CODES),
            pick(AIRPORT_CODES),
            pick(AIRPORT_CODES),
        )
        return (flight_id, pick(["ZZ1", "ZZ2", "OPEN", None]), *times, *codes)

    def make_airport(code: str) -> tuple:
        return (
            code,
            pick(NAMES),
            pick([" Alpha ", "Alpha", "\xa0Beta", "  ", None]),
            pick(COORDINATES),
            pick(TIMEZONES),
        )

    def make_aircraft(code: str) -> tuple:
        return (code, pick(MODELS), pick([0, 2000, 20000, None]))

    def make_ticket(ticket_no: int) -> tuple:
        booking_ref = maybe_null(f"B{pick([0, rng.randrange(45), rng.randrange(45)])}")
        return (
            f"{ticket_no:04}",
            booking_ref,
            pick(PASSENGER_IDS),
            pick(NAMES),
            pick(CONTACTS),
        )

    def pick_segment_key() -> tuple:
        return (
            f"{pick([0, *rng.sample(range(130), 3)]):04}",
            pick([1, *rng.sample(range(160), 3)]),
        )

    tickets = [make_ticket(i) for i in range(120)]
    segments = [
        (*pick_segment_key(), pick(FARE_CLASSES), pick_amount(AMOUNTS))
        for _ in range(900)
    ]
    pass_keys = [
        pick(
            [
                segments[0][:2],
                pick(segments)[:2],
                pick(segments)[:2],
                pick_segment_key(),
            ]
        )
        for _ in range(500)
    ]
    passes = [
        (*key, maybe_null(rng.randrange(9)), pick(["1A", "1A", "1a", "2B", "", None]))
        for key in pass_keys
    ]
    updates = [
        (2**33 + i, pick_timestamp(), *make_flight(pick([1, rng.randrange(100, 170)])))
        for i in range(150)
    ]
    return {
        "airports": [
            make_airport(code)
            for code in ("AAA", "BBB", "CCC", "DDD", "EEE", "FFF", "", "OLD")
        ],
        "airports_next": [
            make_airport(code) for code in ("AAA", "AAB", "CCC", "DDD", "NEW")
        ],
        "aircrafts": [make_aircraft(f"M{i:02}") for i in range(1, 16)],
        "aircrafts_next": [
            make_aircraft(code) for code in ("M01", "M03", "A00", "NEW")
        ],
        "seats": [
            (
                pick(["M01", "M02", "X"]),
                pick(["1A", "1a", "2B", "3C"]),
                pick(FARE_CLASSES),
            )
            for _ in range(15)
        ],
        "flights": [make_flight(flight_id) for flight_id in (*range(150), 2**40)],
        "bookings": [
            (f"B{i}", maybe_null(pick_timestamp()), pick_amount(TOTALS))
            for i in range(40)
        ],
        "tickets": tickets,
        "tickets_next": [*tickets[10:70], *[make_ticket(i) for i in range(70, 126)]],
        "ticket_flights": segments + segments[:40],
        "boarding_passes": passes + passes[:20],
        "flight_updates": updates + updates[::4],
        "flight_update_receipts": [
            (
                i,
                2**33 + pick([0, *rng.sample(range(160), 2)]),
                maybe_null(pick_timestamp()),
            )
            for i in range(400)
        ],
    }
