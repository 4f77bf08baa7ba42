"""The staging layer: one cleansed row for each raw row, with a fixed set of columns and a load timestamp.

A value that fails its cast is staged as null and recorded in ``audit.rejected_values``, so one malformed document does
not block the daily load. In strict mode, the load fails instead.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from contextlib import suppress
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.concurrency import run_concurrently
from starmart.errors import RejectedValuesError
from starmart.frames import LazyTables, union_all
from starmart.functions.documents import (
    cast_json,
    is_valid_json,
    extract_localized_text,
    nullify_json_null,
)
from starmart.functions.money import can_overflow_money, cast_money
from starmart.functions.text import normalize_label
from starmart.functions.times import cast_timestamp, minutes_between
from starmart.operators.inserts import LOAD_TIMESTAMP_COLUMN, conform_insert
from starmart.sources.extracts import EXTRACT_TIME, TABLE_KEYS, ONE_DAY, read_extracts
from starmart.sources.warehouse import Load, Table, Warehouse, create_scratch_warehouse

FLIGHT_TIMESTAMP_COLUMNS = (
    "scheduled_departure",
    "scheduled_arrival",
    "actual_departure",
    "actual_arrival",
)

# Streaming jobs look these tables up by key, so their files are sorted by that key.
LOOKUP_KEY_BY_TABLE = {"flights": "flight_id", "tickets": "ticket_no"}

REJECTED_VALUES = Table(
    "audit.rejected_values",
    "table_name string, column_name string, row_key string, reason string, raw_value string, load_timestamp timestamp",
    partition_by="table_name",
)


def _cast_timestamp_column(df: DataFrame, column: str) -> Column:
    return cast_timestamp(F.col(column), df.schema[column].dataType).alias(column)


def _cast_flight_id() -> Column:
    """Widen the booking database's 32-bit flight IDs to match the 64-bit IDs of the change feed merged into staging."""
    return F.col("flight_id").cast("bigint")


def clean_flights(flights: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Normalize the status and derive delays. Change feed columns are passed through via ``extra_columns``."""
    typed_df = flights.select(
        _cast_flight_id(),
        *extra_columns,
        "flight_no",
        *[
            _cast_timestamp_column(flights, column)
            for column in FLIGHT_TIMESTAMP_COLUMNS
        ],
        normalize_label("status").alias("status"),
        "aircraft_code",
        "departure_airport",
        "arrival_airport",
    )
    delay_columns = {
        "departure_delay_minutes": minutes_between(
            "scheduled_departure", "actual_departure"
        ),
        "arrival_delay_minutes": minutes_between("scheduled_arrival", "actual_arrival"),
    }
    return typed_df.withColumns(delay_columns)


def clean_airports(airports: DataFrame) -> DataFrame:
    """Trim airport and city names."""
    selected_df = airports.select(
        "airport_code", "airport_name", "city", "coordinates", "timezone"
    )
    return selected_df.withColumns(
        {column: F.trim(column) for column in ("airport_name", "city")}
    )


def clean_aircrafts(aircrafts: DataFrame, *extra_columns: Column) -> DataFrame:
    """Extract the English model name and rename the source ``range`` column, in kilometres, to ``range_km``."""
    aircrafts = aircrafts.withColumnRenamed("range", "range_km")
    return aircrafts.select(
        "aircraft_code",
        extract_localized_text(F.col("model")).alias("model"),
        "range_km",
        *extra_columns,
    )


def clean_tickets(tickets: DataFrame, *extra_columns: Column) -> DataFrame:
    """Normalize the passenger name and set contact data that is not valid JSON to null."""
    selected_df = tickets.select(
        "ticket_no",
        "book_ref",
        "passenger_id",
        "passenger_name",
        "contact_data",
        *extra_columns,
    )
    return selected_df.withColumns(
        {
            "passenger_name": normalize_label("passenger_name"),
            "contact_data": cast_json(F.col("contact_data")),
        }
    )


def clean_bookings(bookings: DataFrame, *extra_columns: Column) -> DataFrame:
    """Cast the booking time to a timestamp and the total amount to two decimal places."""
    total_amount = cast_money(F.col("total_amount"))
    return bookings.select(
        "book_ref",
        _cast_timestamp_column(bookings, "book_date"),
        total_amount.alias("total_amount"),
        *extra_columns,
    )


def clean_segments(segments: DataFrame, *extra_columns: Column) -> DataFrame:
    """Cast fares to two decimal places."""
    amount = cast_money(F.col("amount")).alias("amount")
    return segments.select(
        "ticket_no", _cast_flight_id(), "fare_conditions", amount, *extra_columns
    )


def clean_boarding_passes(passes: DataFrame) -> DataFrame:
    """Select the columns of the staging schema."""
    return passes.select("ticket_no", _cast_flight_id(), "boarding_no", "seat_no")


CLEANERS: dict[str, Callable[..., DataFrame]] = {
    "flights": clean_flights,
    "airports": clean_airports,
    "aircrafts": clean_aircrafts,
    "tickets": clean_tickets,
    "bookings": clean_bookings,
    "ticket_flights": clean_segments,
    "boarding_passes": clean_boarding_passes,
}


class CastCheck(NamedTuple):
    """A check on a staging cast. For a non-null raw value that was cast to null, ``failed`` tests if the cast failed."""

    column: str
    reason: str
    failed: Callable[[Column], Column] = F.isnotnull


CAST_CHECKS = {
    "aircrafts": CastCheck("model", "invalid_json", lambda text: ~is_valid_json(text)),
    "tickets": CastCheck(
        "contact_data", "invalid_json", lambda text: nullify_json_null(text).isNotNull()
    ),
    "bookings": CastCheck("total_amount", "overflow"),
    "ticket_flights": CastCheck("amount", "overflow"),
}


def build_staging_views(raw: Mapping[str, DataFrame]) -> LazyTables:
    """Return the cleansed tables as projections of ``raw``, for jobs that do not need to materialize them."""
    return LazyTables(lambda name: CLEANERS[name](raw[name]))


def read_staged_tables(spark: SparkSession, source_dir: str) -> LazyTables:
    """Read the staging layer if ``source_dir`` is a warehouse, otherwise return cleansed views of its extracts."""
    snapshot = Warehouse(spark, source_dir).snapshot()
    return (
        snapshot.layer("staging")
        if snapshot.tables
        else build_staging_views(read_extracts(spark, source_dir))
    )


def read_daily_extracts(
    spark: SparkSession, source_dir: str
) -> list[tuple[datetime, LazyTables]]:
    """Return the run time and cleansed tables for each of the two days in an extract directory."""
    return [
        (EXTRACT_TIME, build_staging_views(read_extracts(spark, source_dir))),
        (
            EXTRACT_TIME + ONE_DAY,
            build_staging_views(read_extracts(spark, source_dir, next_day=True)),
        ),
    ]


def stage_tables(
    load: Load,
    raw: Mapping[str, DataFrame],
    table_names: Collection[str] = tuple(CLEANERS),
    strict: bool = False,
) -> dict[str, int]:
    """Overwrite the given staging tables and their rejected values, and return the row count per table.

    With ``strict``, any rejected value fails the load; only the rejected values are committed, to show what to fix.
    """
    results = run_concurrently(
        load.spark,
        [partial(_stage_table, load, name, raw[name]) for name in table_names],
    )
    rejected = [rejected_df for _, rejected_df in results if rejected_df is not None]
    if strict:
        with load.warehouse.load(load.run_time) as audit_load:
            rejected_count = _record_rejected_values(audit_load, table_names, rejected)
        if rejected_count:
            raise RejectedValuesError(
                f"{rejected_count} values fail their staging cast; see {REJECTED_VALUES.name}"
            )
    else:
        _record_rejected_values(load, table_names, rejected)
    return {
        f"staging.{name}": row_count
        for name, (row_count, _) in zip(table_names, results)
    }


def _stage_table(load: Load, name: str, raw: DataFrame) -> tuple[int, DataFrame | None]:
    """Stage one table, and return its row count and its rejected values (``None`` if there are none).

    Rejected values are written with their rows in an extra column that is then hidden, so each value is cast only once.
    """
    staging_table = f"staging.{name}"
    check = CAST_CHECKS.get(name)

    def store(df: DataFrame, **metric_exprs: Column) -> dict:
        if name in LOOKUP_KEY_BY_TABLE:
            df = df.sortWithinPartitions(LOOKUP_KEY_BY_TABLE[name])
        return load.replace_table(
            staging_table,
            df.withColumn(LOAD_TIMESTAMP_COLUMN, F.lit(load.run_time)),
            **metric_exprs,
        )

    if check is None or (
        check.reason == "overflow"
        and not can_overflow_money(raw.schema[check.column].dataType)
    ):
        return store(CLEANERS[name](raw))["rows"], None
    cleaned_df = CLEANERS[name](
        raw, F.col(check.column).cast("string").alias("raw_value")
    )
    raw_value = F.col("raw_value")
    flagged_df = cleaned_df.withColumn(
        "raw_value", F.when(F.isnull(check.column) & check.failed(raw_value), raw_value)
    )
    metrics = store(flagged_df, rejected=F.count("raw_value"))
    rejected_df = (
        load.read(staging_table)
        .dropna(subset="raw_value")
        .select(
            F.lit(name).alias("table_name"),
            F.lit(check.column).alias("column_name"),
            F.concat_ws(",", *TABLE_KEYS[name]).alias("row_key"),
            F.lit(check.reason).alias("reason"),
            "raw_value",
        )
    )
    load.hide_column(staging_table, "raw_value")
    return metrics["rows"], rejected_df if metrics["rejected"] else None


def _record_rejected_values(
    load: Load, table_names: Collection[str], rejected: list[DataFrame]
) -> int:
    """Overwrite the audit partitions for the given tables, and return the number of rejected values written."""
    load.create_if_absent(REJECTED_VALUES)
    load.truncate(REJECTED_VALUES, partitions=table_names)
    return (
        conform_insert(load, REJECTED_VALUES, union_all(rejected))["rows"]
        if rejected
        else 0
    )


def summarize_staging(warehouse: Warehouse) -> DataFrame:
    """Return the row count, column count, rejected value count and load timestamp of each stored staging table."""
    snapshot = warehouse.snapshot()
    staging_tables = snapshot.layer("staging")
    table_stats_df = union_all(
        staging_tables[name].agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(staging_tables[name].columns)).alias("column_count"),
            F.max(LOAD_TIMESTAMP_COLUMN).alias(LOAD_TIMESTAMP_COLUMN),
        )
        for name in CLEANERS
    )
    rejected_counts_df = (
        snapshot.read(REJECTED_VALUES.name).groupBy("table_name").count()
    )
    return table_stats_df.join(rejected_counts_df, "table_name", "left").select(
        "table_name",
        "row_count",
        "column_count",
        F.coalesce("count", F.lit(0)).alias("rejected_values"),
        LOAD_TIMESTAMP_COLUMN,
    )


def build_staging_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage all seven tables on two consecutive days, and summarize the output of the second run."""
    warehouse = create_scratch_warehouse(spark)
    raw = read_extracts(spark, source_dir)
    for run_time in (EXTRACT_TIME, EXTRACT_TIME + ONE_DAY):
        with warehouse.load(run_time) as load:
            stage_tables(load, raw)
    return summarize_staging(warehouse)


def validate_staging_casts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage tickets, aircraft types and bookings in strict mode, and return the rejected values."""
    warehouse = create_scratch_warehouse(spark)
    with suppress(RejectedValuesError), warehouse.load(EXTRACT_TIME) as load:
        stage_tables(
            load,
            read_extracts(spark, source_dir),
            ("tickets", "aircrafts", "bookings"),
            strict=True,
        )
    return warehouse.read(REJECTED_VALUES.name).drop(LOAD_TIMESTAMP_COLUMN)


def _stage_and_read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    with warehouse.load(EXTRACT_TIME) as load:
        stage_tables(load, read_extracts(spark, source_dir), [name])
    return warehouse.read(f"staging.{name}")


def stage_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage and return flights, with a normalized status and departure and arrival delays in minutes."""
    return _stage_and_read(spark, source_dir, "flights")


def stage_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage and return airports, with trimmed airport and city names."""
    return _stage_and_read(spark, source_dir, "airports")


def stage_aircrafts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage and return aircraft types, with English model names."""
    return _stage_and_read(spark, source_dir, "aircrafts")


def stage_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage and return tickets, with normalized passenger names and validated contact JSON."""
    return _stage_and_read(spark, source_dir, "tickets")


def stage_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage and return bookings, with the booking time as a timestamp and the total rounded to cents."""
    return _stage_and_read(spark, source_dir, "bookings")


def stage_ticket_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage and return ticketed segments, with fares rounded to cents."""
    return _stage_and_read(spark, source_dir, "ticket_flights")


def stage_boarding_passes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage and return boarding passes."""
    return _stage_and_read(spark, source_dir, "boarding_passes")
