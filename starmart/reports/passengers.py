"""Passenger reports: spend, top flyers, cohort retention, distinct counts and point-in-time attributes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.money import money_total
from starmart.functions.times import utc_month
from starmart.operators.ordered import Ordering, magnitude_chunk, with_running_totals
from starmart.operators.skew import skew_join
from starmart.plans.history import passenger_history, join_version_as_of
from starmart.plans.staging import read_staged_tables
from starmart.reports.segments import (
    get_booked_tickets,
    join_segments,
    aggregate_sales_by_ticket,
)
from starmart.scratch import materialize
from starmart.sources.extracts import PLACEHOLDER_PASSENGER_ID, SEGMENT_KEY
from starmart.sources.warehouse import Load, create_scratch_warehouse

TOP_PASSENGERS = 10

PASSENGER_SKETCHES = "summary.passenger_sketches"
# 2^14 registers take at most 16 KB and have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def passenger_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each passenger's ticket and segment counts, total spend, latest booking time and global spend rank."""
    staged = read_staged_tables(spark, source_dir)
    tickets = (
        staged["tickets"]
        .select("ticket_no", "book_ref", "passenger_id")
        .dropna(subset="passenger_id")
    )
    passengers = materialize(
        skew_join(
            tickets,
            staged["bookings"].select("book_ref", "book_date"),
            "book_ref",
            "left",
        )
        .join(aggregate_sales_by_ticket(staged["ticket_flights"]), "ticket_no", "left")
        .groupBy("passenger_id")
        .agg(
            F.count("*").alias("ticket_count"),
            F.coalesce(F.sum("segments"), F.lit(0)).alias("segments"),
            money_total("revenue").alias("spend"),
            F.max("book_date").alias("last_booked"),
        )
    )
    # Rank distinct spend values in chunks and join back, since an unpartitioned window would run in a single task.
    spend_counts = (
        passengers.groupBy("spend").count().withColumn("descending", -F.col("spend"))
    )
    spend_ranks = with_running_totals(
        spend_counts,
        Ordering([], ["descending"], magnitude_chunk("descending")),
        {"reached": F.col("count")},
    ).select("spend", (F.col("reached") - F.col("count") + 1).alias("spend_rank"))
    return skew_join(passengers, spend_ranks, "spend").select(
        *passengers.columns, "spend_rank"
    )


def top_passengers_per_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each airport's top ten passengers by departed flights checked in for, breaking ties by lowest ID."""
    staged = read_staged_tables(spark, source_dir)
    departed_flights = staged["flights"].dropna(
        subset=["departure_airport", "actual_departure"]
    )
    identified_tickets = staged["tickets"].filter(
        F.col("passenger_id") != PLACEHOLDER_PASSENGER_ID
    )
    boardings = join_segments(
        staged["boarding_passes"].select(*SEGMENT_KEY),
        flights=departed_flights.select("flight_id", "departure_airport"),
        tickets=identified_tickets.select("ticket_no", "passenger_id"),
    )
    flight_counts = boardings.groupBy("departure_airport", "passenger_id").agg(
        F.count_distinct("flight_id").alias("flight_count")
    )
    # Spark applies the limit before the shuffle, so even a hub's window partition gets at most ten rows per task.
    rank = F.row_number().over(
        Window.partitionBy("departure_airport").orderBy(
            F.desc("flight_count"), "passenger_id"
        )
    )
    ranked = flight_counts.select(
        "departure_airport", rank.alias("place"), "passenger_id", "flight_count"
    )
    return ranked.filter(F.col("place") <= TOP_PASSENGERS)


def passenger_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group passengers into cohorts by first booking month and compute the share that books in each later month."""
    tickets = get_booked_tickets(read_staged_tables(spark, source_dir), "passenger_id")
    # The collected set is bounded: one entry per calendar month, regardless of the passenger's ticket count.
    active_months = tickets.groupBy("passenger_id").agg(
        F.collect_set(utc_month("book_date")).alias("months")
    )
    cohorts = (
        active_months.select(
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("month"),
        )
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_later"),
        )
        .agg(F.count("*").alias("active_passengers"))
    )
    cohorts_with_size = cohorts.withColumn(
        "cohort_size",
        F.max("active_passengers").over(Window.partitionBy("cohort_month")),
    )
    return cohorts_with_size.withColumn(
        "retention", F.col("active_passengers") / F.col("cohort_size")
    )


def store_passenger_sketches(load: Load, staged: Mapping[str, DataFrame]) -> None:
    """Write the ``segments`` count and a HyperLogLog ``sketch`` of passenger IDs per departure airport and month."""
    month_start = utc_month("scheduled_departure").alias("month_start")
    segments = join_segments(
        staged["ticket_flights"].select(*SEGMENT_KEY),
        flights=staged["flights"]
        .select("flight_id", "departure_airport", month_start)
        .dropna(),
        tickets=staged["tickets"].select("ticket_no", "passenger_id").dropna(),
    )
    sketches = segments.groupBy("departure_airport", "month_start").agg(
        F.count("*").alias("segments"),
        # Hash first so that empty IDs are counted; the sketch ignores empty strings.
        F.hll_sketch_agg(F.xxhash64("passenger_id"), HLL_LG_CONFIG_K).alias("sketch"),
    )
    load.replace_table(PASSENGER_SKETCHES, sketches)


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up segment counts and approximate distinct passengers by airport and month, airport, month and in total."""
    grain = F.lit(["airport_month", "airport", "month", "total"])[F.grouping_id()]
    rolled_up = sketches.cube("departure_airport", "month_start").agg(
        grain.alias("grain"),
        F.sum("segments").alias("segments"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("passengers"),
    )
    return rolled_up.select(
        "grain", "departure_airport", "month_start", "segments", "passengers"
    )


def approx_distinct_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct passengers by airport and month, with totals, using only stored sketches."""
    warehouse = create_scratch_warehouse(spark)
    with warehouse.load() as load:
        store_passenger_sketches(load, read_staged_tables(spark, source_dir))
    return roll_up_sketches(warehouse.read(PASSENGER_SKETCHES))


def passenger_as_of_departure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each passenger's name and contact details as of the scheduled departure of each of their flights.

    The placeholder passenger ID is excluded because it does not identify a single person.
    """
    staged = read_staged_tables(spark, source_dir)
    is_identified = F.col("passenger_id") != PLACEHOLDER_PASSENGER_ID
    segments = join_segments(
        staged["ticket_flights"].select(*SEGMENT_KEY),
        flights=staged["flights"].select("flight_id", "scheduled_departure").dropna(),
        tickets=staged["tickets"]
        .select("ticket_no", "passenger_id")
        .filter(is_identified),
    )
    departures = segments.select(
        "passenger_id", "flight_id", "scheduled_departure"
    ).distinct()
    return join_version_as_of(
        departures, "scheduled_departure", passenger_history(spark, source_dir)
    )
