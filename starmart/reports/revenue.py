"""Revenue reports by route, airport and time period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.geography import great_circle_km, parse_point
from starmart.functions.money import MONEY_TOTAL, money_total
from starmart.functions.times import utc_day, utc_month
from starmart.operators.ordered import Ordering, with_running_totals
from starmart.operators.skew import skew_join
from starmart.plans.staging import read_staged_tables
from starmart.reports.segments import (
    get_booked_tickets,
    aggregate_sales_by_flight,
    join_segments,
)
from starmart.scratch import checkpoint
from starmart.sources.extracts import ROUTE, SEGMENT_KEY


def route_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute revenue by route and departure month, with the prior month's revenue and the route's monthly rank."""
    staged = read_staged_tables(spark, source_dir)
    flights = staged["flights"].select(
        "flight_id", *ROUTE, utc_month("scheduled_departure").alias("month_start")
    )
    monthly_revenue = (
        flights.dropna()
        .join(aggregate_sales_by_flight(staged["ticket_flights"]), "flight_id")
        .groupBy(*ROUTE, "month_start")
        .agg(
            F.sum("segments").alias("segments"), money_total("revenue").alias("revenue")
        )
    )
    # Both windows process one row per route and month, regardless of the number of segments.
    route_window = Window.partitionBy(*ROUTE).orderBy("month_start")
    is_consecutive_month = F.lag("month_start").over(route_window) == F.add_months(
        "month_start", -1
    )
    return monthly_revenue.withColumns(
        {
            "previous_revenue": F.when(
                is_consecutive_month, F.lag("revenue").over(route_window)
            ),
            "revenue_rank": F.rank().over(
                Window.partitionBy("month_start").orderBy(F.desc("revenue"))
            ),
        }
    )


def airport_rolling_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute gap-filled daily revenue per departure airport, with 7-day rolling and cumulative totals."""
    staged = read_staged_tables(spark, source_dir)
    flights = staged["flights"].select(
        "flight_id", "departure_airport", utc_day("scheduled_departure").alias("day")
    )
    daily_revenue = (
        flights.dropna()
        .join(aggregate_sales_by_flight(staged["ticket_flights"]), "flight_id")
        .groupBy("departure_airport", "day")
        .agg(F.sum("revenue").alias("revenue"))
    )
    # Each window partition holds one row per calendar day. Zero-fill the gaps between days with sales.
    airport_window = Window.partitionBy("departure_airport")
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("day").over(airport_window.orderBy("day")), 1), "day"
    )
    gap_filled = (
        daily_revenue.withColumn("days", F.sequence("day", fill_end_date))
        .withColumn("full_date", F.explode("days"))
        .withColumn(
            "revenue",
            F.when(F.col("full_date") == F.col("day"), F.col("revenue")).otherwise(0),
        )
    )
    date_window = airport_window.orderBy("full_date")
    return gap_filled.select(
        "departure_airport",
        "full_date",
        F.col("revenue").cast(MONEY_TOTAL),
        F.sum("revenue")
        .over(date_window.rowsBetween(-6, 0))
        .cast(MONEY_TOTAL)
        .alias("revenue_7_days"),
        F.sum("revenue").over(date_window).cast(MONEY_TOTAL).alias("revenue_to_date"),
    )


def route_distance_yield(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each route's distance, revenue per passenger-kilometre and number of flights beyond aircraft range.

    Routes are excluded if the coordinates of either airport are unknown.
    """
    staged = read_staged_tables(spark, source_dir)
    airport_coordinates = (
        staged["airports"]
        .select("airport_code", parse_point("coordinates").alias("point"))
        .dropna()
    )
    route_aircraft_sales = (
        staged["flights"]
        .join(aggregate_sales_by_flight(staged["ticket_flights"]), "flight_id", "left")
        .groupBy(*ROUTE, "aircraft_code")
        .agg(
            F.count("*").alias("flights"),
            F.sum("priced").alias("priced"),
            F.sum("revenue").alias("revenue"),
        )
    )
    exceeds_range = F.col("range_km") < F.col("distance_km")
    return (
        route_aircraft_sales.join(
            airport_coordinates.toDF("departure_airport", "start"), "departure_airport"
        )
        .join(airport_coordinates.toDF("arrival_airport", "end"), "arrival_airport")
        .join(
            staged["aircrafts"].select("aircraft_code", "range_km"),
            "aircraft_code",
            "left",
        )
        .withColumn("distance_km", great_circle_km(F.col("start"), F.col("end")))
        .groupBy(*ROUTE, "distance_km")
        .agg(
            F.sum("flights").alias("flight_count"),
            F.sum(F.when(exceeds_range, F.col("flights")).otherwise(0)).alias(
                "beyond_range"
            ),
            F.coalesce(F.sum("priced"), F.lit(0)).alias("segments"),
            F.try_divide(
                F.sum("revenue"), F.sum("priced") * F.col("distance_km")
            ).alias("yield_per_km"),
        )
    )


def booking_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate segments and revenue by fare class and booking lead time in days, with the cumulative share sold."""
    staged = read_staged_tables(spark, source_dir)
    sales = join_segments(
        staged["ticket_flights"].select(*SEGMENT_KEY, "fare_conditions", "amount"),
        flights=staged["flights"]
        .select("flight_id", utc_day("scheduled_departure").alias("departure_day"))
        .dropna(),
        tickets=get_booked_tickets(staged, "ticket_no"),
    )
    days_ahead = F.date_diff("departure_day", utc_day("book_date"))
    curve = sales.groupBy("fare_conditions", days_ahead.alias("days_ahead")).agg(
        F.count("*").alias("segments"), money_total("amount").alias("revenue")
    )
    # Each window partition holds one row per distinct lead time.
    fare_class_window = Window.partitionBy("fare_conditions")
    cumulative_sold = F.sum("segments").over(
        fare_class_window.orderBy(F.desc("days_ahead"))
    )
    return curve.withColumn(
        "share_sold", cumulative_sold / F.sum("segments").over(fare_class_window)
    )


def unearned_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the fares ``sold`` and ``earned``, and the running ``unearned`` balance, for each day with activity.

    Revenue is recognized on the later of the actual departure date and the sale date. Fares on open-dated, cancelled
    and unknown flights remain unearned. Segments without a fare or a booking time are excluded.
    """
    staged = read_staged_tables(spark, source_dir)
    segments = staged["ticket_flights"].select(*SEGMENT_KEY, "amount").dropna()
    sales = (
        skew_join(segments, get_booked_tickets(staged, "ticket_no"), "ticket_no")
        .groupBy("flight_id", utc_day("book_date").alias("sold_on"))
        .agg(F.sum("amount").alias("amount"))
        .join(
            staged["flights"].select(
                "flight_id", utc_day("actual_departure").alias("flown_on")
            ),
            "flight_id",
            "left",
        )
        .withColumn(
            "earned_on",
            F.when(F.isnotnull("flown_on"), F.greatest("flown_on", "sold_on")),
        )
    )
    daily_totals = (
        sales.selectExpr(
            "stack(2, sold_on, amount, NULL, earned_on, NULL, amount) AS (full_date, sold, earned)"
        )
        .dropna(subset="full_date")
        .groupBy("full_date")
        .agg(money_total("sold").alias("sold"), money_total("earned").alias("earned"))
    )
    date_ordering = Ordering([], ["full_date"], F.year("full_date"))
    balances = with_running_totals(
        checkpoint(daily_totals),
        date_ordering,
        {"unearned": F.col("sold") - F.col("earned")},
    )
    return balances.withColumn("unearned", F.col("unearned").cast(MONEY_TOTAL))
