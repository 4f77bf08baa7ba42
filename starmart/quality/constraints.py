"""Enforcement of the booking system's NOT NULL and unique constraints when loading source tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.concurrency import run_concurrently
from starmart.errors import NotNullError, DuplicateKeyError
from starmart.frames import local_frame, union_all
from starmart.operators.constraints import (
    raise_on_duplicate_keys,
    count_duplicate_key_variants,
)
from starmart.plans.raw import sync_table
from starmart.scratch import materialize
from starmart.sources.extracts import SEGMENT_KEY, get_extract_sources, read_raw_tables
from starmart.sources.warehouse import Load, create_scratch_warehouse

REQUIRED_COLUMNS = {
    "flights": ("flight_id", "scheduled_departure", "scheduled_arrival"),
    "tickets": ("ticket_no", "book_ref", "passenger_id"),
    "bookings": ("book_ref", "book_date", "total_amount"),
    "ticket_flights": SEGMENT_KEY,
    "boarding_passes": SEGMENT_KEY,
}

# For each table, its unique keys by constraint name.
UNIQUE_KEYS = {
    "flights": {"flight": ("flight_id",)},
    "tickets": {"passenger": ("passenger_id",)},
    "ticket_flights": {"segment": SEGMENT_KEY},
    "boarding_passes": {"pass": SEGMENT_KEY, "seat_taken": ("flight_id", "seat_no")},
    "seats": {"seat_map": ("aircraft_code", "seat_no")},
}

_VIOLATION_COLUMNS = (
    "constraint_name string, key array<string>, row_count bigint, variants bigint"
)


def replace_if_unique(
    load: Load, table_name: str, df: DataFrame, unique_keys: Mapping[str, Sequence[str]]
) -> int:
    """Overwrite a table and return its row count, or raise with all violations of ``unique_keys``."""
    violations = union_all(
        count_duplicate_key_variants(df, key_columns).select(
            F.lit(constraint).alias("constraint_name"),
            F.array(*[F.col(column).cast("string") for column in key_columns]).alias(
                "key"
            ),
            "row_count",
            "variants",
        )
        for constraint, key_columns in unique_keys.items()
    )
    raise_on_duplicate_keys(table_name, materialize(violations))
    return load.replace_table(table_name, df)["rows"]


def enforce_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sync each table with NOT NULL constraints, and return the null count and load result per required column."""
    warehouse = create_scratch_warehouse(spark)
    sources = get_extract_sources(source_dir)

    def try_sync(table: str, required: tuple[str, ...]) -> list[tuple]:
        null_counts = {}
        try:
            with warehouse.load() as load:
                sync_table(load, replace(sources[table], required=required))
        except NotNullError as error:
            null_counts = error.null_rows
        is_loaded = f"raw.{table}" in warehouse.snapshot().tables
        row_count = warehouse.read(f"raw.{table}").count() if is_loaded else 0
        return [
            (table, column, null_counts.get(column, 0), is_loaded, row_count)
            for column in required
        ]

    results = run_concurrently(
        spark,
        [
            partial(try_sync, table, required)
            for table, required in REQUIRED_COLUMNS.items()
        ],
    )
    schema = "table_name string, column_name string, null_rows bigint, loaded boolean, stored_rows bigint"
    return local_frame(spark, [row for result in results for row in result], schema)


def enforce_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write each table with unique constraints, and return every duplicate key that caused a write to fail."""
    warehouse = create_scratch_warehouse(spark)
    raw = read_raw_tables(spark, source_dir)

    def try_write(table: str, keys: Mapping[str, Sequence[str]]) -> DataFrame:
        try:
            with warehouse.load() as load:
                replace_if_unique(load, f"raw.{table}", raw[table], keys)
        except DuplicateKeyError as error:
            return error.repeats
        return local_frame(spark, [], _VIOLATION_COLUMNS)

    violations = union_all(
        run_concurrently(
            spark,
            [partial(try_write, table, keys) for table, keys in UNIQUE_KEYS.items()],
        )
    )
    return violations.select(
        "constraint_name",
        F.get("key", 0).alias("key_1"),
        F.coalesce(F.get("key", 1), F.lit("")).alias("key_2"),
        "row_count",
        "variants",
    )
