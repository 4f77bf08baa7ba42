"""Table definitions for the booking system and readers for its extracts.

An extract folder has one Parquet file or folder per table, named ``<table>.parquet``. It may also contain the next
day's extract of some tables, as ``<table>_next.parquet``, and the change feed ``flight_updates.parquet`` with its
delivery log, ``flight_update_receipts.parquet``.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from starmart.frames import LazyTables
from starmart.sources.database import Database, DatabaseTable
from starmart.sources.files import FileTable
from starmart.sources.warehouse import Warehouse

# The default job run time and the interval between extracts.
EXTRACT_TIME = datetime(2020, 12, 15, tzinfo=UTC)
ONE_DAY = timedelta(days=1)

# Sentinel document number that sales desks enter for travellers without ID. It does not identify a single passenger.
PLACEHOLDER_PASSENGER_ID = "0000 000000"
# Placeholder flight number for open-dated coupons. This flight never operates.
OPEN_FLIGHT_NO = "OPEN"

_FLIGHT_COLUMNS = (
    "flight_id bigint, flight_no string, scheduled_departure timestamp, scheduled_arrival timestamp, "
    "actual_departure timestamp, actual_arrival timestamp, status string, aircraft_code string, "
    "departure_airport string, arrival_airport string"
)

# book_date is stored in UTC without a time zone. Declaring it as a timestamp makes the Parquet reader treat it as UTC.
COLUMNS = {
    "airports": "airport_code string, airport_name string, city string, coordinates string, timezone string",
    "aircrafts": "aircraft_code string, model string, range_km int",
    "seats": "aircraft_code string, seat_no string, fare_conditions string",
    "flights": _FLIGHT_COLUMNS,
    "bookings": "book_ref string, book_date timestamp, total_amount decimal(12,3)",
    "tickets": "ticket_no string, book_ref string, passenger_id string, passenger_name string, contact_data string",
    "ticket_flights": "ticket_no string, flight_id bigint, fare_conditions string, amount decimal(10,3)",
    "boarding_passes": "ticket_no string, flight_id bigint, boarding_no int, seat_no string",
    "flight_updates": f"update_id bigint, changed_at timestamp, {_FLIGHT_COLUMNS}",
    "flight_update_receipts": "receipt_id bigint, update_id bigint, received_at timestamp",
}

SEGMENT_KEY = ("ticket_no", "flight_id")
ROUTE = ("departure_airport", "arrival_airport")

# The tables of a daily extract and their intended keys. Key columns are never null; composite keys may have duplicates.
TABLE_KEYS = {
    "airports": ("airport_code",),
    "aircrafts": ("aircraft_code",),
    "seats": ("aircraft_code", "seat_no"),
    "flights": ("flight_id",),
    "bookings": ("book_ref",),
    "tickets": ("ticket_no",),
    "ticket_flights": SEGMENT_KEY,
    "boarding_passes": SEGMENT_KEY,
}
JSON_COLUMNS = {"tickets": ("contact_data",)}
NEXT_DAY_TABLES = ("airports", "aircrafts", "tickets")


def get_extract_path(folder: str, table_name: str, next_day: bool = False) -> str:
    suffix = "_next" if next_day and table_name in NEXT_DAY_TABLES else ""
    return f"{folder.rstrip('/')}/{table_name}{suffix}.parquet"


def get_extract_sources(folder: str, next_day: bool = False) -> dict[str, FileTable]:
    """Return ingestion sources for the eight tables of a daily extract. Schemas are inferred from the files."""
    return {
        name: FileTable(
            name=name,
            path=get_extract_path(folder, name, next_day),
            required=key,
            json_columns=JSON_COLUMNS.get(name, ()),
        )
        for name, key in TABLE_KEYS.items()
    }


def get_database_sources(
    database: Database, schema: str = "bookings"
) -> dict[str, DatabaseTable]:
    """Return ingestion sources for the eight tables of the booking database, with reads partitioned by key."""
    return {
        name: DatabaseTable(
            name=name,
            database=database,
            table=f"{schema}.{name}",
            slice_by=key,
            json_columns=JSON_COLUMNS.get(name, ()),
        )
        for name, key in TABLE_KEYS.items()
    }


def read_extracts(
    spark: SparkSession, folder: str, next_day: bool = False
) -> LazyTables:
    """Lazily read the tables of an extract folder using their declared schemas."""
    return LazyTables(
        lambda name: spark.read.schema(COLUMNS[name]).parquet(
            get_extract_path(folder, name, next_day)
        )
    )


def read_raw_tables(spark: SparkSession, folder: str) -> LazyTables:
    """Read uncleansed tables from the raw layer if ``folder`` is a warehouse, otherwise from its extracts."""
    snapshot = Warehouse(spark, folder).snapshot()
    return snapshot.layer("raw") if snapshot.tables else read_extracts(spark, folder)
