"""The calendar dimension: one row per day, keyed by the date as yyyymmdd."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.times import (
    date_key,
    day_name,
    iso_weekday,
    month_name,
    utc_day,
    weekend_flag,
)
from starmart.operators.inserts import insert_new_rows
from starmart.plans.staging import read_staged_tables
from starmart.sources.warehouse import Load, Table, create_scratch_warehouse

# Default calendar range for every warehouse (1,826 days).
FIRST_DAY = date(2016, 1, 1)
LAST_DAY = date(2020, 12, 30)

DIM_DATE = Table(
    "mart.dim_date",
    "date_sk int, full_date date, year int, month int, day int, day_of_week int, day_name string, month_name string, "
    "is_weekend boolean",
)

_DATE_ATTRIBUTES = {
    "date_sk": date_key,
    "year": F.year,
    "month": F.month,
    "day": F.dayofmonth,
    "day_of_week": iso_weekday,
    "day_name": day_name,
    "month_name": month_name,
    "is_weekend": weekend_flag,
}


def build_calendar_rows(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Build the calendar rows from ``start_date`` to ``end_date``, inclusive."""
    offsets_df = spark.range((end_date - start_date).days + 1, numPartitions=1)
    dates_df = offsets_df.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("full_date")
    )
    return dates_df.withColumns(
        {name: derive("full_date") for name, derive in _DATE_ATTRIBUTES.items()}
    )


def load_calendar(
    load: Load, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> int:
    """Insert any missing dates in the range and return the number inserted."""
    return insert_new_rows(
        load, DIM_DATE, build_calendar_rows(load.spark, start_date, end_date), "date_sk"
    )


def extend_calendar(load: Load, flights_df: DataFrame) -> int:
    """Extend the calendar, without gaps, to cover every scheduled departure. Return the number of dates added."""
    load.create_if_absent(DIM_DATE)
    required_dates_df = (
        load.read(DIM_DATE.name)
        .select("full_date")
        .union(flights_df.select(utc_day("scheduled_departure")))
    )
    start_date, end_date = required_dates_df.agg(
        F.min("full_date"), F.max("full_date")
    ).first()
    return load_calendar(load, start_date, end_date) if start_date else 0


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the default calendar range, extend it to cover all flights, and return all nine stored columns."""
    warehouse = create_scratch_warehouse(spark)
    with warehouse.load() as load:
        load_calendar(load)
    with warehouse.load() as load:
        extend_calendar(load, read_staged_tables(spark, source_dir)["flights"])
    return warehouse.read(DIM_DATE.name)


def extend_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the extended calendar with daily flight counts and a flag for dates outside the default range."""
    flights_df = read_staged_tables(spark, source_dir)["flights"]
    daily_counts_df = flights_df.groupBy(
        utc_day("scheduled_departure").alias("full_date")
    ).count()
    return (
        dim_date(spark, source_dir)
        .join(daily_counts_df, "full_date", "left")
        .select(
            "date_sk",
            "full_date",
            "day_of_week",
            "is_weekend",
            (~F.col("full_date").between(FIRST_DAY, LAST_DAY)).alias("added"),
            F.coalesce("count", F.lit(0)).alias("flight_count"),
        )
    )
