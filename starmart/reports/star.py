"""Rollup and cube reports computed from the stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import MONEY_TOTAL, money_total
from starmart.operators.cubes import cube_with_distinct
from starmart.plans.calendar import DIM_DATE
from starmart.plans.dimensions import DIMENSIONS
from starmart.plans.fact import FACT_BOARDINGS, get_or_build_mart, read_star


def mart_revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up fact rows, flights, revenue and weekend revenue by day, month, year and in total.

    Only dates present in the date dimension are included.
    """
    mart = get_or_build_mart(spark, source_dir, [DIM_DATE]).snapshot()
    # Each flight belongs to a single day, so daily distinct flight counts are additive across months and years.
    daily_totals = (
        mart.read(FACT_BOARDINGS.name)
        .groupBy("date_sk")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("flight_id").alias("flights"),
            F.sum("amount").alias("amount"),
        )
    )
    grain = F.array(*map(F.lit, ("total", "year", "month", "day")))[
        3 - F.bit_count(F.grouping_id())
    ]
    period = F.concat_ws(
        "-", F.lpad("year", 4, "0"), F.lpad("month", 2, "0"), F.lpad("day", 2, "0")
    )
    return (
        mart.read(DIM_DATE.name)
        .join(daily_totals, "date_sk", "left")
        .fillna(0, ["rows", "flights"])
        .rollup("year", "month", "day")
        .agg(
            grain.alias("grain"),
            F.coalesce(F.nullif(period, F.lit("")), F.lit("all")).alias("period"),
            F.sum("rows").alias("fact_rows"),
            F.sum("flights").alias("flight_count"),
            money_total("amount").alias("revenue"),
            money_total(F.when(F.col("is_weekend"), F.col("amount"))).alias(
                "weekend_revenue"
            ),
        )
        .filter("fact_rows > 0 OR grain = 'total'")
        .drop("year", "month", "day")
    )


def mart_fare_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a cube of fact rows, distinct passengers and revenue over departure city, aircraft and fare class.

    ``rolled_up`` is a grouping ID bitmask that distinguishes a rolled-up column from a null value: 4 for the city,
    2 for the aircraft and 1 for the fare class.
    """
    group_columns = ("departure_city", "aircraft_code", "fare_conditions")
    fact = read_star(
        get_or_build_mart(spark, source_dir, DIMENSIONS).snapshot(),
        *group_columns,
        "passenger_sk",
        "amount",
    )
    measures = fact.withColumn("fact_rows", F.lit(1))
    cube = cube_with_distinct(
        measures, group_columns, distinct="passenger_sk", sums=["fact_rows", "amount"]
    )
    revenue = F.coalesce("amount", F.lit(0)).cast(MONEY_TOTAL)
    passenger_count = F.col("passenger_sk").alias("passengers")
    return cube.select(
        "rolled_up",
        *group_columns,
        "fact_rows",
        passenger_count,
        revenue.alias("revenue"),
    )
