"""Itinerary reports: origin-destination markets, missed connections and overlapping flights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.times import epoch_hour, minutes_between
from starmart.operators.ordered import (
    OrderedTransform,
    Ordering,
    apply_ordered_transform,
    with_running_totals,
    with_lag_and_lead,
)
from starmart.operators.skew import skew_join
from starmart.plans.staging import FLIGHT_TIMESTAMP_COLUMNS, read_staged_tables
from starmart.reports.segments import join_segments
from starmart.sources.extracts import ROUTE, SEGMENT_KEY

# The maximum scheduled layover that counts as a connection, and the minimum actual layover needed to make it.
MAX_CONNECTION_MINUTES = 24 * 60
MIN_CONNECTION_MINUTES = 30

_SCHEDULE_COLUMNS = ("scheduled_departure", "scheduled_arrival")


def _scheduled_layover_minutes(inbound: Column, outbound: Column) -> Column:
    return minutes_between(
        inbound["scheduled_arrival"], outbound["scheduled_departure"]
    )


def _is_connection(inbound: Column, outbound: Column) -> Column:
    is_same_airport = inbound["arrival_airport"] == outbound["departure_airport"]
    is_valid_layover = _scheduled_layover_minutes(inbound, outbound).between(
        0, MAX_CONNECTION_MINUTES
    )
    return F.coalesce(is_same_airport & is_valid_layover, F.lit(False))


def _transform_itineraries(
    segments: DataFrame, flights: DataFrame, transform: OrderedTransform
) -> DataFrame:
    """Apply ``transform`` to each ticket's distinct flights, ordered by scheduled departure."""
    legs = skew_join(segments.select(*SEGMENT_KEY), flights, "flight_id").distinct()
    leg_ordering = Ordering(
        ["ticket_no"],
        ["scheduled_departure", "flight_id"],
        epoch_hour("scheduled_departure"),
    )
    return apply_ordered_transform(legs, leg_ordering, transform, keys_from=segments)


def origin_destination_markets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate demand by origin and destination, merging connecting legs into a single journey."""

    def build_journeys(legs: DataFrame, ordering: Ordering) -> DataFrame:
        leg = F.struct(*ROUTE, *_SCHEDULE_COLUMNS)
        boundary_legs = (
            with_lag_and_lead(legs, ordering, [*ROUTE, *_SCHEDULE_COLUMNS])
            .withColumns(
                {
                    "is_first": ~_is_connection(F.col("previous"), leg),
                    "is_last": ~_is_connection(leg, F.col("next")),
                }
            )
            .filter("is_first OR is_last")
            .drop("previous", "next")
        )
        # With intermediate legs filtered out, a journey's first leg is the row before its last leg, or the same row.
        first_leg = F.when(F.col("is_first"), leg).otherwise(F.col("previous"))
        return (
            with_lag_and_lead(boundary_legs, ordering, [*ROUTE, *_SCHEDULE_COLUMNS])
            .filter("is_last")
            .select(
                first_leg["departure_airport"].alias("origin"),
                F.col("arrival_airport").alias("destination"),
                F.col("is_first").alias("is_nonstop"),
                minutes_between(
                    first_leg["scheduled_departure"], "scheduled_arrival"
                ).alias("minutes"),
            )
        )

    staged = read_staged_tables(spark, source_dir)
    flights = staged["flights"].select("flight_id", *ROUTE, *_SCHEDULE_COLUMNS).dropna()
    return (
        _transform_itineraries(staged["ticket_flights"], flights, build_journeys)
        .groupBy("origin", "destination")
        .agg(
            F.count("*").alias("journeys"),
            F.count_if("is_nonstop").alias("nonstop"),
            F.avg("minutes").alias("mean_minutes"),
        )
    )


def missed_connections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return scheduled connections whose actual layover was shorter than ``MIN_CONNECTION_MINUTES``."""
    leg_columns = ["flight_id", *ROUTE, *FLIGHT_TIMESTAMP_COLUMNS]

    def find_connections(legs: DataFrame, ordering: Ordering) -> DataFrame:
        inbound = F.struct(*leg_columns)
        outbound = F.col("next")
        return (
            with_lag_and_lead(legs, ordering, leg_columns)
            .filter(_is_connection(inbound, outbound))
            .select(
                "ticket_no",
                inbound["flight_id"].alias("inbound_flight_id"),
                outbound["flight_id"].alias("outbound_flight_id"),
                inbound["arrival_airport"].alias("airport_code"),
                _scheduled_layover_minutes(inbound, outbound).alias("planned_minutes"),
                minutes_between(
                    inbound["actual_arrival"], outbound["actual_departure"]
                ).alias("actual_minutes"),
            )
        )

    staged = read_staged_tables(spark, source_dir)
    flights = staged["flights"].dropna(subset="scheduled_departure").select(leg_columns)
    scheduled_connections = _transform_itineraries(
        staged["ticket_flights"], flights, find_connections
    )
    return scheduled_connections.filter(
        F.col("actual_minutes") < MIN_CONNECTION_MINUTES
    )


def overlapping_passenger_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find each passenger's flights that overlap in time, a sign of duplicate bookings or shared documents.

    Avoids pairwise comparison. A flight overlaps the other flights that depart before it arrives, minus those that
    have arrived by the time it departs. Both are running counts over the passenger's departure and arrival events.
    """

    def count_overlaps(flights: DataFrame, ordering: Ordering) -> DataFrame:
        events = flights.selectExpr(
            "passenger_id",
            "flight_id",
            "stack(2, scheduled_departure, true, scheduled_arrival, false) AS (instant, departs)",
        )
        is_departure = F.col("departs")
        running_counts = with_running_totals(
            events,
            ordering,
            {
                "departed": is_departure.cast("int"),
                "arrived": (~is_departure).cast("int"),
            },
        )
        count_including_self = F.sum(
            F.when(is_departure, -F.col("arrived")).otherwise(F.col("departed"))
        )
        return running_counts.groupBy("passenger_id", "flight_id").agg(
            (count_including_self - 1).alias("overlapping_flights")
        )

    staged = read_staged_tables(spark, source_dir)
    booked_segments = join_segments(
        staged["ticket_flights"].select(*SEGMENT_KEY),
        flights=staged["flights"]
        .filter("scheduled_arrival > scheduled_departure")
        .select("flight_id", *_SCHEDULE_COLUMNS),
        tickets=staged["tickets"].select("ticket_no", "passenger_id").dropna(),
    )
    # Arrivals sort before departures with the same timestamp, so back-to-back flights do not count as overlapping.
    event_ordering = Ordering(
        ["passenger_id"], ["instant", "departs", "flight_id"], epoch_hour("instant")
    )
    overlap_counts = apply_ordered_transform(
        booked_segments.drop("ticket_no").distinct(), event_ordering, count_overlaps
    )
    return overlap_counts.filter("overlapping_flights > 0")
