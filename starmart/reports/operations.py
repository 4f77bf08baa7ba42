"""Operations reports: on-time performance, flight durations, load factors, no-shows, utilization and traffic."""

from __future__ import annotations

import zoneinfo
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    iso_weekday,
    minutes_between,
    utc_day,
    utc_hour,
    utc_month,
)
from starmart.operators.ordered import (
    Ordering,
    compute_percentiles,
    with_running_totals,
)
from starmart.operators.skew import (
    get_distinct_keys,
    estimate_num_partitions,
    skew_join,
)
from starmart.plans.staging import read_staged_tables
from starmart.reports.segments import count_tickets_per_flight
from starmart.sources.extracts import ROUTE, SEGMENT_KEY, read_raw_tables

# Maximum departure delay that still counts as on time.
ON_TIME_MINUTES = 15


def airport_on_time_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly on-time performance by departure airport, with mean delay per flight and ticketed passenger."""
    staged = read_staged_tables(spark, source_dir)
    delay = F.col("departure_delay_minutes")
    tickets_with_known_delay = F.sum(F.when(delay.isNotNull(), F.col("tickets")))
    return (
        staged["flights"]
        .dropna(subset=["departure_airport", "scheduled_departure"])
        .join(count_tickets_per_flight(staged["ticket_flights"]), "flight_id", "left")
        .groupBy(
            "departure_airport", utc_month("scheduled_departure").alias("month_start")
        )
        .agg(
            F.count("*").alias("flight_count"),
            F.count_if(F.col("status") == "CANCELLED").alias("cancelled"),
            F.count(delay).alias("departed"),
            F.count_if(delay <= ON_TIME_MINUTES).alias("on_time"),
            F.avg(delay).alias("mean_delay_minutes"),
            F.try_divide(
                F.sum(delay * F.col("tickets")), tickets_with_known_delay
            ).alias("passenger_delay_minutes"),
        )
    )


def route_duration_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the exact, linearly interpolated 50th, 90th and 99th percentiles of actual flight minutes per route."""
    flights = read_staged_tables(spark, source_dir)["flights"]
    durations = flights.select(
        *ROUTE, minutes_between("actual_departure", "actual_arrival").alias("minutes")
    )
    quantiles = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}
    return compute_percentiles(
        durations.dropna().filter("minutes > 0"), ROUTE, "minutes", quantiles
    ).withColumnRenamed("n", "flight_count")


def flight_load_factor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each flight's capacity, seats sold and boarded, and load factor, ignoring duplicates and orphan passes."""
    raw = read_raw_tables(spark, source_dir)
    segments = raw["ticket_flights"].select(
        *SEGMENT_KEY, F.lit(True).alias("is_segment")
    )
    boarding_passes = raw["boarding_passes"].select(
        *SEGMENT_KEY, F.lit(False).alias("is_segment")
    )
    seat_counts = (
        segments.union(boarding_passes)
        .groupBy(*SEGMENT_KEY)
        .agg(
            F.bool_or("is_segment").alias("is_sold"),
            F.bool_or(~F.col("is_segment")).alias("has_pass"),
        )
        .filter("is_sold")
        .groupBy("flight_id")
        .agg(F.count("*").alias("sold"), F.count_if("has_pass").alias("boarded"))
    )
    capacities = (
        raw["seats"]
        .groupBy("aircraft_code")
        .agg(F.count_distinct("seat_no").alias("capacity"))
    )
    capacity = F.col("capacity")
    return (
        skew_join(
            raw["flights"].select("flight_id", "aircraft_code"),
            capacities,
            "aircraft_code",
            "left",
        )
        .join(seat_counts, "flight_id", "left")
        .fillna(0, ["sold", "boarded"])
        .select(
            "flight_id",
            "capacity",
            "sold",
            "boarded",
            (F.col("boarded") / capacity).alias("load_factor"),
            (F.greatest("sold", capacity) - capacity).alias("oversold"),
        )
    )


def with_no_show(
    segments: DataFrame, boarding_passes: DataFrame, keys_from: DataFrame
) -> DataFrame:
    """Add a ``no_show`` column that is true for segments without a boarding pass.

    ``keys_from`` is the stored table that ``segments`` is derived from. The partition count scales with the input
    size, so memory per task stays bounded.
    """
    num_partitions = estimate_num_partitions(keys_from, boarding_passes)
    checked_in_keys = get_distinct_keys(
        boarding_passes, SEGMENT_KEY, num_partitions
    ).withColumn("no_show", F.lit(False))
    joined = skew_join(
        segments,
        checked_in_keys,
        SEGMENT_KEY,
        "left",
        keys_from=keys_from,
        partitions=num_partitions,
    )
    return joined.fillna(True, "no_show")


def route_no_show_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the share of passengers ticketed on departed flights who never checked in, by route and fare class."""
    staged = read_staged_tables(spark, source_dir)
    segments = staged["ticket_flights"].select(*SEGMENT_KEY, "fare_conditions")
    departed_flights = (
        staged["flights"].dropna(subset="actual_departure").select("flight_id", *ROUTE)
    )
    no_show_counts = (
        with_no_show(segments, staged["boarding_passes"], keys_from=segments)
        .distinct()
        .groupBy("flight_id", "fare_conditions")
        .agg(F.count("*").alias("ticketed"), F.count_if("no_show").alias("no_shows"))
    )
    return (
        no_show_counts.join(departed_flights, "flight_id")
        .groupBy(*ROUTE, "fare_conditions")
        .agg(F.sum("ticketed").alias("ticketed"), F.sum("no_shows").alias("no_shows"))
        .withColumn("no_show_rate", F.col("no_shows") / F.col("ticketed"))
    )


def split_flights_by_day(flights: DataFrame) -> DataFrame:
    """Explode each flight into one row per UTC day airborne, from ``starts`` to ``ends`` in epoch microseconds."""
    departure_micros = F.unix_micros("actual_departure")
    arrival_micros = F.unix_micros("actual_arrival")
    days = F.sequence(
        utc_day("actual_departure"), utc_day(F.timestamp_micros(arrival_micros - 1))
    )
    day_start_micros = F.unix_date("full_date") * MICROS_PER_DAY
    return (
        flights.filter("actual_arrival > actual_departure")
        .withColumn("full_date", F.explode(days))
        .withColumns(
            {
                "starts": F.greatest(departure_micros, day_start_micros),
                "ends": F.least(arrival_micros, day_start_micros + MICROS_PER_DAY),
            }
        )
    )


def fleet_daily_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate flights and airborne minutes per aircraft type and day. Overnight flights are split at midnight."""
    flights = read_staged_tables(spark, source_dir)["flights"].dropna(
        subset="aircraft_code"
    )
    airborne_minutes = (F.col("ends") - F.col("starts")) / MICROS_PER_MINUTE
    return (
        split_flights_by_day(flights)
        .groupBy("aircraft_code", "full_date")
        .agg(
            F.count("*").alias("flight_count"),
            F.sum(airborne_minutes).alias("airborne_minutes"),
        )
    )


def peak_passengers_airborne(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the daily peak of concurrently airborne checked-in passengers, and when it was first reached."""
    staged = read_staged_tables(spark, source_dir)
    flight_intervals = split_flights_by_day(
        staged["flights"].join(
            count_tickets_per_flight(staged["boarding_passes"]), "flight_id"
        )
    )
    # Flights are split at midnight, so each day's running total starts at zero and can be computed independently.
    passenger_deltas = (
        flight_intervals.selectExpr(
            "full_date",
            "stack(2, starts, tickets, ends, -tickets) AS (instant, change)",
        )
        .groupBy("full_date", "instant")
        .agg(F.sum("change").alias("change"))
    )
    time_ordering = Ordering(
        ["full_date"], ["instant"], F.floor(F.col("instant") / (15 * MICROS_PER_MINUTE))
    )
    first_peak_micros = F.min_by("instant", F.struct(-F.col("airborne"), "instant"))
    return (
        with_running_totals(
            passenger_deltas, time_ordering, {"airborne": F.col("change")}
        )
        .groupBy("full_date")
        .agg(
            F.max("airborne").alias("peak_passengers"),
            F.timestamp_micros(first_peak_micros).alias("peak_at"),
        )
    )


@cache
def _iana_zones() -> str:
    return ",".join(sorted(zoneinfo.available_timezones()))


def _is_iana_zone(zone_name: Column) -> Column:
    # Check both zoneinfo and Spark: Spark also accepts offsets and abbreviations, and may lack the newest zone names.
    is_valid_in_spark = F.try_make_timestamp(
        *map(F.lit, (2000, 1, 1, 0, 0, 0)), zone_name
    ).isNotNull()
    return (
        F.array_contains(F.split(F.lit(_iana_zones()), ","), zone_name)
        & is_valid_in_spark
    )


def airport_local_hour_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count scheduled departures and arrivals by local weekday and hour, for airports with a valid IANA time zone."""
    staged = read_staged_tables(spark, source_dir)
    movements = staged["flights"].selectExpr(
        "stack(2, departure_airport, scheduled_departure, true, arrival_airport, scheduled_arrival, false) "
        "AS (airport_code, instant, is_departure)"
    )
    airport_timezones = (
        staged["airports"]
        .filter(_is_iana_zone(F.col("timezone")))
        .select("airport_code", "timezone")
    )
    local_time = F.from_utc_timestamp("instant", F.col("timezone"))
    return (
        skew_join(movements.dropna(), airport_timezones, "airport_code")
        .groupBy(
            "airport_code",
            iso_weekday(utc_day(local_time)).alias("day_of_week"),
            utc_hour(local_time).alias("local_hour"),
        )
        .agg(
            F.count_if("is_departure").alias("departures"),
            F.count_if(~F.col("is_departure")).alias("arrivals"),
        )
    )
