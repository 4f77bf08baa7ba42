"""Cheapest and earliest-arrival paths between all airport pairs, over any number of legs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.money import MONEY_TOTAL
from starmart.functions.times import MICROS_PER_DAY, MICROS_PER_MINUTE
from starmart.operators.graphs import find_shortest_paths
from starmart.operators.ordered import compute_order_statistics
from starmart.plans.staging import read_staged_tables
from starmart.reports.fares import get_route_fares
from starmart.reports.journeys import MIN_CONNECTION_MINUTES
from starmart.scratch import materialize
from starmart.sources.extracts import ROUTE

TIMETABLE_START = datetime(2020, 7, 1, tzinfo=UTC)


def cheapest_paths(routes: DataFrame) -> DataFrame:
    """Return the minimum leg count and lowest total fare per connected airport pair, given each route's ``fare``."""
    edges = materialize(
        routes.select(*ROUTE, F.col("fare").cast(MONEY_TOTAL)).toDF(
            "stop", "next_stop", "leg_fare"
        )
    )

    def build_cost(fare: Column, num_legs: Column) -> Column:
        return F.struct(
            fare.cast(MONEY_TOTAL).alias("lowest_fare"),
            num_legs.alias("legs_at_lowest_fare"),
        )

    direct_paths = edges.select(
        F.col("stop").alias("origin"),
        F.col("next_stop").alias("destination"),
        F.lit(1).alias("min_legs"),
        build_cost(F.col("leg_fare"), F.lit(1)).alias("cost"),
    )
    cost_updates = {
        "min_legs": F.col("min_legs") + 1,
        "cost": build_cost(
            F.col("cost.lowest_fare") + F.col("leg_fare"),
            F.col("cost.legs_at_lowest_fare") + 1,
        ),
    }
    paths = find_shortest_paths(
        direct_paths, edges, F.col("destination") == F.col("stop"), cost_updates
    )
    return paths.select("origin", "destination", "min_legs", "cost.*")


def earliest_arrivals(
    flights: DataFrame, connection_minutes: int = MIN_CONNECTION_MINUTES
) -> DataFrame:
    """Return the earliest scheduled arrival per airport pair, allowing connections between any of ``flights``."""
    time_cols = [
        F.unix_micros("scheduled_departure"),
        F.unix_micros("scheduled_arrival"),
    ]
    legs = flights.select(*ROUTE, *time_cols).toDF(
        "stop", "next_stop", "departs", "arrives"
    )
    timetable = materialize(
        legs.filter("stop != next_stop AND arrives > departs")
        .groupBy("stop", "next_stop", "departs")
        .agg(F.min("arrives").alias("arrives"))
    )
    connection_micros = connection_minutes * MICROS_PER_MINUTE
    ready_at = F.col("arrival") + connection_micros
    can_board = (
        (F.col("destination") == F.col("stop"))
        & (_truncate_to_day(ready_at) == F.col("day"))
        & (F.col("departs") >= ready_at)
    )

    direct_paths = (
        timetable.groupBy("stop", "next_stop")
        .agg(F.min("arrives"))
        .toDF("origin", "destination", "arrival")
    )
    paths = find_shortest_paths(
        direct_paths,
        _build_onward_connections(timetable, connection_micros),
        can_board,
        {"arrival": F.col("arrives")},
    )
    return paths.select(
        "origin", "destination", F.timestamp_micros("arrival").alias("earliest_arrival")
    )


def _truncate_to_day(micros: Column) -> Column:
    return micros - F.pmod(micros, F.lit(MICROS_PER_DAY))


def _build_onward_connections(
    timetable: DataFrame, connection_micros: int
) -> DataFrame:
    """Return the candidate flights for a traveller who is ready to depart from ``stop`` on ``day``.

    Keeps that day's flights that arrive before every later same-day departure on the route, plus one row per route for
    the earliest arrival among all later days. Each path then joins to one day of one airport's timetable, never all days.
    """
    departure_window = Window.partitionBy("stop", "next_stop", "day").orderBy(
        F.desc("departs")
    )
    min_later_arrival = F.min("arrives").over(
        departure_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    same_day_flights = (
        timetable.withColumn("day", _truncate_to_day(F.col("departs")))
        .withColumn("best_after", min_later_arrival)
        .filter("best_after IS NULL OR arrives < best_after")
        .drop("best_after")
    )
    daily_min_arrivals = same_day_flights.groupBy("stop", "next_stop", "day").agg(
        F.min("arrives").alias("arrives")
    )
    ready_days = timetable.select(
        F.col("next_stop").alias("stop"),
        _truncate_to_day(F.col("arrives") + connection_micros).alias("day"),
    )
    route_days = ready_days.distinct().join(
        timetable.select("stop", "next_stop").distinct(), "stop"
    )

    # Each route's window partition has at most two rows per calendar day.
    route_window = Window.partitionBy("stop", "next_stop").orderBy(F.desc("day"))
    later_days_window = route_window.rangeBetween(Window.unboundedPreceding, -1)
    later_day_flights = (
        daily_min_arrivals.unionByName(route_days, allowMissingColumns=True)
        .withColumn("best_later", F.min("arrives").over(later_days_window))
        .filter("arrives IS NULL AND best_later IS NOT NULL")
        .withColumns(
            {"departs": F.col("day") + MICROS_PER_DAY, "arrives": F.col("best_later")}
        )
        .drop("best_later")
    )
    return materialize(same_day_flights.unionByName(later_day_flights))


def cheapest_route_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the minimum leg count and lowest total fare per connected airport pair, using median paid route fares."""
    paid_fares = get_route_fares(read_staged_tables(spark, source_dir)).filter(
        "amount > 0 AND departure_airport != arrival_airport"
    )
    return cheapest_paths(
        compute_order_statistics(
            paid_fares, ROUTE, "amount", {"fare": lambda n: F.ceil(n / 2)}
        )
    )


def earliest_arrival_times(
    spark: SparkSession, source_dir: str, start: datetime = TIMETABLE_START
) -> DataFrame:
    """Return the earliest scheduled arrival per airport pair for journeys departing at or after ``start``."""
    flights = read_staged_tables(spark, source_dir)["flights"]
    is_usable = (F.col("scheduled_departure") >= start) & ~F.col("status").eqNullSafe(
        "CANCELLED"
    )
    return earliest_arrivals(flights.filter(is_usable))
