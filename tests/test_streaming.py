"""Test streaming loads, restarting the query for each batch of input files. Passenger data is synthetic."""

import shutil
import uuid
from datetime import timedelta
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from starmart.plans.calendar import load_calendar
from starmart.plans.dimensions import DIM_PASSENGER, upsert_dimensions
from starmart.plans.fact import (
    FACT_BOARDINGS,
    PENDING_SEGMENTS,
    STAGED_SEGMENTS,
    read_star,
)
from starmart.plans.maintenance import compact_table
from starmart.plans.staging import read_staged_tables
from starmart.sources.warehouse import Warehouse
from starmart.streaming.bookings import BOOKING_WINDOWS, track_booking_windows
from starmart.streaming.disruptions import DISRUPTION_EPISODES, track_disruptions
from starmart.streaming.flights import (
    FLIGHT_STATE,
    FLIGHT_UPDATE_LOG,
    log_flight_updates,
    track_flight_state,
)
from starmart.streaming.passengers import upsert_passengers
from starmart.streaming.segments import (
    append_facts,
    compute_check_in_matches,
    compact_check_ins,
    match_check_ins,
    load_pending_segments,
    stage_segments,
)
from starmart.streaming.sinks import read_file_stream
from tests.support import (
    parse_instant,
    collect_sorted_rows,
    write_extracts,
    write_table,
)

NOON = parse_instant("2021-01-01 12:00")


class CrashesAfterPublishing(Warehouse):
    """Warehouse that fails after publishing a batch but before Spark checkpoints it, forcing a replay."""

    def publish(self, load):
        super().publish(load)
        raise OSError("power cut")


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    def run_job(job, crash=False, **tables):
        for table, rows in tables.items():
            write_table(tmp_path / table / f"{uuid.uuid4().hex}.parquet", table, rows)
        streams = [
            read_file_stream(spark, str(tmp_path / table), table) for table in tables
        ]
        if crash:
            with pytest.raises(StreamingQueryException, match="power cut"):
                job(
                    *streams, CrashesAfterPublishing(spark, warehouse.folder.location)
                ).drain()
        job(*streams, Warehouse(spark, warehouse.folder.location)).drain()
        return warehouse.snapshot()

    return run_job


def make_message(update_id, offset_hours, flight_id=1, status="Delayed", airport="AAA"):
    changed_at = NOON + timedelta(hours=offset_hours)
    flight = {"flight_id": flight_id, "status": status, "departure_airport": airport}
    return {"update_id": update_id, "changed_at": changed_at, **flight}


def test_segment_staging_preserves_duplicates_and_is_idempotent_on_replay(deliver):
    segment = ("T1", 1, "economy ", Decimal("100.005"))
    deliver(stage_segments, ticket_flights=[segment])
    snapshot = deliver(stage_segments, crash=True, ticket_flights=[segment, segment])
    staged_df = snapshot.read(STAGED_SEGMENTS.name).dropna().drop("load_timestamp")
    assert (
        collect_sorted_rows(staged_df) == [("T1", 1, "economy ", Decimal("100.01"))] * 3
    )
    assert (
        snapshot.notes["stream/stage_segments"].items()
        > {"batch": 1, "rows": 2}.items()
    )


def test_stream_fails_when_restarted_with_new_checkpoint(
    spark, warehouse, deliver, tmp_path
):
    deliver(stage_segments, ticket_flights=[("T1", 1)])
    restored_dir = shutil.copytree(
        warehouse.folder.location,
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("_streams"),
    )
    stream_df = read_file_stream(
        spark, str(tmp_path / "ticket_flights"), "ticket_flights"
    )
    with pytest.raises(StreamingQueryException, match="under another checkpoint"):
        stage_segments(stream_df, Warehouse(spark, str(restored_dir))).drain()


def test_messages_are_deduplicated_across_restarts(deliver):
    deliver(
        log_flight_updates,
        flight_updates=[make_message(1, 0), make_message(1, 0), make_message(9, 9000)],
    )
    snapshot = deliver(
        log_flight_updates,
        crash=True,
        flight_updates=[make_message(1, 0), make_message(2, 0, status=None)],
    )
    log_df = snapshot.read(FLIGHT_UPDATE_LOG.name).select("update_id", "status")
    assert collect_sorted_rows(log_df) == [(1, "DELAYED"), (2, None), (9, "DELAYED")]


def test_stale_message_does_not_overwrite_flight_state(deliver):
    simultaneous_updates = [
        make_message(2, 5, status=None),
        make_message(1, 5, status="Arrived"),
    ]
    deliver(track_flight_state, crash=True, flight_updates=simultaneous_updates)
    snapshot = deliver(
        track_flight_state,
        flight_updates=[
            make_message(3, 0, status=" delayed"),
            make_message(4, 0, 2, "On Time"),
        ],
    )
    assert collect_sorted_rows(snapshot.read(FLIGHT_STATE.name)) == [
        (1, 2, NOON + timedelta(hours=5), None, None, NOON, True),
        (2, 4, NOON, "ON TIME", None, NOON, False),
    ]


def test_late_message_merges_two_disruption_episodes(deliver):
    def collect_episodes(snapshot):
        return [
            (
                airport,
                (start - NOON) / timedelta(hours=1),
                (end - NOON) / timedelta(hours=1),
                *counts,
            )
            for airport, start, end, *counts in collect_sorted_rows(
                snapshot.read(DISRUPTION_EPISODES.name)
            )
        ]

    first_batch = [
        make_message(1, 0),
        make_message(2, 6, 2, "Cancelled "),
        make_message(3, 9.001),
        make_message(4, 3, airport="BBB"),
    ]
    unmerged_episodes = [
        ("AAA", 0, 0, 1, 1),
        ("AAA", 6, 6, 1, 1),
        ("AAA", 9.001, 9.001, 1, 1),
        ("BBB", 3, 3, 1, 1),
    ]
    assert (
        collect_episodes(deliver(track_disruptions, flight_updates=first_batch))
        == unmerged_episodes
    )
    ignored_updates = [
        make_message(5, 3, status="Arrived"),
        make_message(6, 3, airport=None),
    ]
    assert (
        collect_episodes(deliver(track_disruptions, flight_updates=ignored_updates))
        == unmerged_episodes
    )
    snapshot = deliver(
        track_disruptions,
        crash=True,
        flight_updates=[make_message(7, 3), make_message(1, 0)],
    )
    assert collect_episodes(snapshot) == [("AAA", 0, 6, 3, 2), *unmerged_episodes[2:]]


def test_late_booking_updates_window_aggregates(deliver):
    on_time_bookings = [
        ("A", NOON, Decimal("1.005")),
        ("B", parse_instant("2022-01-01"), None),
        ("C", None, 1),
    ]
    deliver(track_booking_windows, bookings=on_time_bookings)
    late_bookings = [
        ("D", NOON - timedelta(microseconds=1), Decimal(2)),
        ("E", NOON, Decimal("99999999.995")),
    ]
    windows = collect_sorted_rows(
        deliver(track_booking_windows, crash=True, bookings=late_bookings).read(
            BOOKING_WINDOWS.name
        )
    )
    combined_amount = Decimal("3.01")
    assert [row[1:] for row in windows] == [
        (1, 2),
        *[(3, combined_amount)] * 3,
        (2, Decimal("1.01")),
        *[(1, 0)] * 4,
    ]
    assert [row[0] for row in windows[:5]] == [
        NOON + timedelta(hours=hours) for hours in (-24, -18, -12, -6, 0)
    ]


def test_check_ins_match_regardless_of_arrival_order(warehouse, deliver):
    snapshot = deliver(
        match_check_ins,
        ticket_flights=[("T1", 1), ("T3", 1)],
        boarding_passes=[("T2", 1, 5), ("T4", 1)],
    )
    assert [
        row[4] for row in collect_sorted_rows(compute_check_in_matches(snapshot))
    ] == ["no_pass", "no_segment"] * 2
    passes = [("T1", 1, None), ("T2", 1, 3)]
    snapshot = deliver(
        match_check_ins,
        crash=True,
        ticket_flights=[("T2", 1), ("T1", 1)],
        boarding_passes=passes,
    )
    assert collect_sorted_rows(compute_check_in_matches(snapshot)) == [
        ("T1", 1, 2, 1, "boarded", None),
        ("T2", 1, 1, 2, "boarded", 3),
        ("T3", 1, 1, 0, "no_pass", None),
        ("T4", 1, 0, 1, "no_segment", None),
    ]
    with warehouse.load() as load:
        assert compact_check_ins(load) == 4
    assert collect_sorted_rows(
        compute_check_in_matches(warehouse.snapshot())
    ) == collect_sorted_rows(compute_check_in_matches(snapshot))


def test_passenger_surrogate_keys_are_stable_across_replays_and_compaction(
    warehouse, deliver
):
    first_batch = [
        ("T5", None, "A", "ann", '{"phone": "+100"}'),
        ("T6", None, "B", "bo"),
        ("T7", None, None, "nobody"),
    ]
    surrogate_keys = {
        row[1]: row[0]
        for row in collect_sorted_rows(
            deliver(upsert_passengers, tickets=first_batch).read(DIM_PASSENGER.name)
        )
    }
    second_batch = [
        ("T8", None, "A", "ann lee"),
        ("T1", None, "B", "older"),
        ("T2", None, "C", "cy"),
    ]
    snapshot = deliver(upsert_passengers, crash=True, tickets=second_batch)

    *existing_rows, new_row = collect_sorted_rows(
        snapshot.read(DIM_PASSENGER.name).drop("load_timestamp", "email")
    )
    assert set(existing_rows) == {
        (surrogate_keys["A"], "A", "ANN LEE", None, "T8"),
        (surrogate_keys["B"], "B", "BO", None, "T6"),
    }
    assert new_row[1:] == ("C", "CY", None, "T2")
    with warehouse.load() as load:
        compact_table(load, DIM_PASSENGER)
    assert collect_sorted_rows(
        warehouse.read(DIM_PASSENGER.name)
    ) == collect_sorted_rows(snapshot.read(DIM_PASSENGER.name))


def test_segments_remain_pending_until_flight_is_staged(
    spark, warehouse, deliver, tmp_path
):
    def make_staged_tables(*flight_ids):
        flights = [
            {"flight_id": flight_id, "departure_airport": "AAA"}
            for flight_id in flight_ids
        ]
        tables = {
            "flights": flights,
            "airports": [("AAA",)],
            "tickets": [("T1", None, "A")],
        }
        return read_staged_tables(
            spark, write_extracts(tmp_path / uuid.uuid4().hex, **tables)
        )

    def collect_facts():
        return collect_sorted_rows(
            read_star(
                warehouse.snapshot(), "flight_id", "passenger_id", "departure_airport"
            )
        )

    with warehouse.load() as load:
        load_calendar(load)
        upsert_dimensions(load, make_staged_tables())
    job = partial(append_facts, staged=make_staged_tables(1))
    deliver(job, ticket_flights=[("T1", 1), ("T1", 2)])
    deliver(job, crash=True, ticket_flights=[("T9", 1), ("T1", 3)])
    assert collect_facts() == [(1, None, "AAA"), (1, "A", "AAA")]

    with warehouse.load() as load:
        assert load_pending_segments(load, make_staged_tables(1, 2)) == 1
    assert collect_facts() == [(1, None, "AAA"), (1, "A", "AAA"), (2, "A", "AAA")]
    assert collect_sorted_rows(
        warehouse.read(PENDING_SEGMENTS.name).select("flight_id")
    ) == [(3,)]
    assert warehouse.read(FACT_BOARDINGS.name).select("fact_id").distinct().count() == 3
