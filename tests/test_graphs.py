"""Tests for graph algorithms against brute-force references. Passengers and their contact details are synthetic."""

import heapq
import json
import math
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest

from starmart.frames import local_frame
from starmart.identity.contacts import passenger_contact_clusters
from starmart.identity.matching import match_similar_passengers
from starmart.network.importance import airport_pagerank
from starmart.network.paths import (
    cheapest_paths,
    cheapest_route_paths,
    earliest_arrival_times,
    earliest_arrivals,
)
from starmart.operators.graphs import connected_components
from tests.support import parse_instant, collect_sorted_rows, run_sql, write_extracts

ROUTE_COLUMNS = "departure_airport string, arrival_airport string"


def reference_shortest_path_costs(sources, get_neighbors):
    """Return the minimum cost to each reachable node using Dijkstra's algorithm.

    ``sources`` lists the initial (cost, node) pairs. ``get_neighbors(cost, node)`` returns
    (cumulative cost, neighbor) pairs.
    """
    queue, min_costs = sorted(sources), {}
    while queue:
        cost, node = heapq.heappop(queue)
        if node not in min_costs:
            min_costs[node] = cost
            for candidate in get_neighbors(cost, node):
                heapq.heappush(queue, candidate)
    return min_costs


@pytest.mark.side_by_side
def test_cheapest_paths_match_dijkstra(spark, source_dir):
    route_fares_sql = """SELECT departure_airport, arrival_airport, list(round(amount, 2) ORDER BY amount)
              FROM ticket_flights JOIN flights USING (flight_id)
              WHERE round(amount, 2) > 0 AND departure_airport <> arrival_airport GROUP BY ALL"""
    routes = defaultdict(list)
    for src, dst, fares in collect_sorted_rows(run_sql(source_dir, route_fares_sql)):
        routes[src].append((dst, fares[math.ceil(len(fares) / 2) - 1]))

    expected = []
    for origin in list(routes):
        min_legs = reference_shortest_path_costs(
            [(0, origin)],
            lambda count, airport: [(count + 1, dst) for dst, _ in routes[airport]],
        )
        min_costs = reference_shortest_path_costs(
            [((0, 0), origin)],
            lambda cost, airport: [
                ((cost[0] + fare, cost[1] + 1), dst) for dst, fare in routes[airport]
            ],
        )
        expected += [
            (origin, airport, min_legs[airport], *min_costs[airport])
            for airport in min_legs
            if airport != origin
        ]
    assert collect_sorted_rows(cheapest_route_paths(spark, source_dir)) == sorted(
        expected
    )


def test_cheapest_path_prefers_lower_fare_over_fewer_legs(spark):
    chain = [(f"A{i:02}", f"A{i + 1:02}", Decimal(1)) for i in range(14)]
    schema = f"{ROUTE_COLUMNS}, fare decimal(10,2)"
    paths = collect_sorted_rows(
        cheapest_paths(
            local_frame(spark, [*chain, ("A00", "A14", Decimal(15))], schema)
        )
    )
    assert len(paths) == 15 * 14 / 2
    assert ("A00", "A14", 1, 14, 14) in paths


@pytest.mark.side_by_side
def test_earliest_arrivals_match_dijkstra(spark, source_dir):
    valid_flights_sql = """SELECT departure_airport, arrival_airport, scheduled_departure, scheduled_arrival FROM flights
                WHERE departure_airport IS NOT NULL AND arrival_airport IS NOT NULL
                  AND scheduled_departure >= TIMESTAMPTZ '2020-07-01 00:00:00Z'
                  AND scheduled_arrival > scheduled_departure
                  AND upper(trim(status, ' ')) IS DISTINCT FROM 'CANCELLED'"""
    timetable = defaultdict(list)
    for src, *flight in collect_sorted_rows(run_sql(source_dir, valid_flights_sql)):
        timetable[src].append(flight)

    def get_connections(arrived_at, airport):
        return [
            (arrival, dst)
            for dst, departure, arrival in timetable[airport]
            if departure >= arrived_at + timedelta(minutes=30)
        ]

    expected = [
        (origin, airport, earliest_arrival)
        for origin, flights in list(timetable.items())
        for airport, earliest_arrival in reference_shortest_path_costs(
            [(arrival, dst) for dst, _, arrival in flights], get_connections
        ).items()
        if airport != origin
    ]
    assert collect_sorted_rows(earliest_arrival_times(spark, source_dir)) == sorted(
        expected
    )


def test_minimum_connection_time_is_30_minutes_even_across_midnight(spark):
    timetable = [
        (
            "AAA",
            "BBB",
            parse_instant("2020-07-01 22:00"),
            parse_instant("2020-07-01 23:30"),
        ),
        (
            "BBB",
            "CCC",
            parse_instant("2020-07-02 00:00"),
            parse_instant("2020-07-02 01:00"),
        ),
        (
            "BBB",
            "DDD",
            parse_instant("2020-07-01 23:59:59.999999"),
            parse_instant("2020-07-02 01:00"),
        ),
        (
            "BBB",
            "DDD",
            parse_instant("2020-07-02 08:00"),
            parse_instant("2020-07-09 00:00"),
        ),
        (
            "BBB",
            "DDD",
            parse_instant("2020-07-05 08:00"),
            parse_instant("2020-07-05 09:00"),
        ),
    ]
    schema = (
        f"{ROUTE_COLUMNS}, scheduled_departure timestamp, scheduled_arrival timestamp"
    )
    assert collect_sorted_rows(
        earliest_arrivals(local_frame(spark, timetable, schema)).filter(
            "origin = 'AAA'"
        )
    ) == [
        ("AAA", "BBB", parse_instant("2020-07-01 23:30")),
        ("AAA", "CCC", parse_instant("2020-07-02 01:00")),
        ("AAA", "DDD", parse_instant("2020-07-05 09:00")),
    ]


@pytest.mark.side_by_side
def test_pagerank_matches_linear_system_solution(spark, source_dir):
    segment_counts_sql = """SELECT departure_airport, arrival_airport, count(ticket_no)
                 FROM flights LEFT JOIN ticket_flights USING (flight_id) GROUP BY ALL"""
    routes = collect_sorted_rows(run_sql(source_dir, segment_counts_sql))
    airports = sorted({code for route in routes for code in route[:2]} - {None})
    weights = np.zeros((len(airports), len(airports)))
    for src, dst, segment_count in routes:
        if None not in (src, dst) and src != dst:
            weights[airports.index(src), airports.index(dst)] = segment_count
    out_weights = weights.sum(axis=1)
    weights[out_weights == 0] = 1
    transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
    scores = np.linalg.solve(
        np.eye(len(airports)) - 0.85 * transition_matrix, np.full(len(airports), 0.15)
    ) / len(airports)

    expected = [
        (code, pytest.approx(score, rel=1e-8), total)
        for code, score, total in zip(airports, scores, out_weights)
    ]
    assert collect_sorted_rows(airport_pagerank(spark, source_dir)) == expected


def test_connected_components_on_long_chain_and_large_star(spark):
    edges = [
        *[(node, node + 1) for node in range(300)],
        *[(1999, node) for node in range(1000, 1999)],
        (5000, 5000),
    ]
    components_df = connected_components(local_frame(spark, edges, "a int, b int"))
    assert sorted(
        Counter(
            component for _, component in collect_sorted_rows(components_df)
        ).values()
    ) == [301, 1000]


def extract_contacts(contact_json):
    try:
        fields = json.loads(contact_json or "")
    except ValueError:
        return
    for contact_type in ("email", "phone"):
        if isinstance(fields, dict) and (value := fields.get(contact_type)) is not None:
            text = (
                value if isinstance(value, str) else json.dumps(value, separators=",:")
            ).strip(" ")
            if text:
                yield contact_type, text.lower() if contact_type == "email" else text


@pytest.mark.side_by_side
def test_contact_clusters_match_graph_search(spark, source_dir):
    adjacency = defaultdict(set)
    tickets = run_sql(
        source_dir,
        "SELECT passenger_id, contact_data FROM tickets WHERE passenger_id <> '0000 000000'",
    )
    for passenger_id, contact_json in collect_sorted_rows(tickets):
        adjacency["id", passenger_id].update(extract_contacts(contact_json))
        for contact in extract_contacts(contact_json):
            adjacency[contact].add(("id", passenger_id))

    expected = []
    for node_type, passenger_id in adjacency:
        if node_type == "id":
            reachable = reference_shortest_path_costs(
                [(0, (node_type, passenger_id))],
                lambda _, node: [(0, neighbor) for neighbor in adjacency[node]],
            )
            members = [
                member_id for member_type, member_id in reachable if member_type == "id"
            ]
            expected.append((passenger_id, min(members), len(members)))
    assert collect_sorted_rows(passenger_contact_clusters(spark, source_dir)) == sorted(
        expected
    )


def test_merges_records_of_same_person_but_not_relatives(spark, tmp_path, as_if_large):
    home_contact = '{"phone": "+999 555-0100"}'
    agency_contact = '{"email": "desk@agency.example"}'
    tickets_by_person = [
        [
            ("1111 000001", "Maria Novak", home_contact),
            ("1111000001 ", None, None),
            (
                "2222 000002",
                "NOVÁK, MAIRA",
                '{"phone": 9995550100, "email": "maria@example.com"}',
            ),
            ("0000 000000", "Мариа Новак", '{"email": " Maria@Example.com"}'),
            (None, " maria  novak", home_contact),
        ],
        [
            ("3333 000003", "Petra Novak", home_contact),
            ("0000 000000", "Petra Nowak", home_contact),
        ],
        [("4444 000004", "Maria Novak", agency_contact)],
        [("5555 000005", "Omar Haddad", agency_contact)],
        [("6666 000006", "", agency_contact)],
        [("7777 000007", "", agency_contact)],
        [("0000 000000", "Li Wei", '{"phone": "+9990"}')],
        [("0000 000000", "Li Wei", '{"phone": "+9990"}')],
    ]
    tickets, expected_clusters = [], []
    for person_tickets in tickets_by_person:
        expected_clusters.append(set())
        for passenger_id, name, contact in person_tickets:
            ticket_no = f"T{len(tickets):02}"
            tickets.append((ticket_no, None, passenger_id, name, contact))
            expected_clusters[-1].add(
                f"ticket:{ticket_no}"
                if passenger_id in (None, "0000 000000")
                else f"id:{passenger_id}"
            )

    merged_df = match_similar_passengers(
        spark, write_extracts(tmp_path, tickets=tickets)
    )
    assert collect_sorted_rows(
        merged_df.select("record", "person", "merged_records")
    ) == sorted(
        (record, min(records), len(records))
        for records in expected_clusters
        for record in records
    )
    merged_columns = [
        "merged_passenger_id",
        "merged_passenger_name",
        "merged_email",
        "merged_phone",
    ]
    assert collect_sorted_rows(
        merged_df.filter("person = 'id:1111 000001'").select(merged_columns).distinct()
    ) == [("2222 000002", "MARIA  NOVAK", "Maria@Example.com", "+999 555-0100")]


def test_shared_agency_email_does_not_merge_unrelated_passengers(spark, tmp_path):
    def make_passengers(mailbox, *first_names):
        return [
            (f"{name} Petrova", f"{mailbox}@agency.example") for name in first_names
        ]

    unrelated_passengers = make_passengers(
        "large", "Anna", "Inna", "Nina", "Dina", "Diana", "Diana"
    ) + make_passengers("small", "Alla", "Ella")
    tickets = [
        (
            f"T{i}",
            None,
            f"1000 {i:06}",
            name,
            json.dumps({"email": email, "phone": f"+999555010{i}"}),
        )
        for i, (name, email) in enumerate(unrelated_passengers)
    ]
    new_id_ticket = ("T8", None, "2000 000000", *tickets[0][3:])
    null_id_ticket = ("T9", None, None, *tickets[1][3:])
    merged_df = match_similar_passengers(
        spark,
        write_extracts(tmp_path, tickets=[*tickets, new_id_ticket, null_id_ticket]),
    )
    assert collect_sorted_rows(
        merged_df.filter("record != person").select("record", "person")
    ) == [
        ("id:2000 000000", "id:1000 000000"),
        ("ticket:T9", "id:1000 000001"),
    ]


@pytest.mark.side_by_side
def test_matching_accounts_for_every_ticket(spark, source_dir):
    records = collect_sorted_rows(
        match_similar_passengers(spark, source_dir).select("record", "ticket_count")
    )
    assert len(dict(records)) == len(records)
    assert (
        sum(dict(records).values())
        == run_sql(source_dir, "SELECT * FROM tickets").num_rows
    )
