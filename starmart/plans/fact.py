"""The fact table: one row per ticketed segment of a known flight, plus one for each additional boarding pass.

Segments are included even without a boarding pass. A failed dimension lookup leaves a null key and never drops the row.
A dimension that has never been loaded raises an error, unless the caller excludes its roles with ``without``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.errors import MissingTableError
from starmart.functions.times import date_key, minutes_between, utc_day
from starmart.operators.inserts import truncate_and_reload
from starmart.operators.skew import KeySample, prefilter_by_keys, nested_join, skew_join
from starmart.plans.calendar import DIM_DATE, load_calendar
from starmart.plans.dimensions import (
    DIM_AIRCRAFT,
    DIM_AIRPORT,
    DIM_PASSENGER,
    DIMENSIONS,
    upsert_dimensions,
)
from starmart.plans.staging import read_staged_tables
from starmart.sources.extracts import EXTRACT_TIME, SEGMENT_KEY
from starmart.sources.warehouse import (
    Load,
    Snapshot,
    Table,
    Warehouse,
    create_scratch_warehouse,
)

FACT_BOARDINGS = Table(
    "mart.fact_boardings",
    "fact_id bigint, date_sk int, passenger_sk bigint, aircraft_sk int, departure_airport_sk int, "
    "arrival_airport_sk int, ticket_no string, flight_id bigint, flight_no string, fare_conditions string, "
    "boarding_no string, seat_no string, status string, amount decimal(10,2), scheduled_departure timestamp, "
    "actual_departure timestamp, departure_delay_minutes double, arrival_delay_minutes double, "
    "flight_duration_minutes double, load_timestamp timestamp",
    identity="fact_id",
    partition_by="date_sk div 100",
)

# Maps each role to its dimension. The fact table's foreign keys are named <role>_sk.
DIMENSION_ROLES = {
    "date": DIM_DATE,
    "passenger": DIM_PASSENGER,
    "aircraft": DIM_AIRCRAFT,
    "departure_airport": DIM_AIRPORT,
    "arrival_airport": DIM_AIRPORT,
}
# Maps each flight-level role to its natural key column in the flights table.
FLIGHT_NATURAL_KEYS = {
    "aircraft": "aircraft_code",
    "departure_airport": "departure_airport",
    "arrival_airport": "arrival_airport",
}
# Dimension attributes that can be joined to the fact table, as name -> (role, dimension column).
STAR_ATTRIBUTES = {
    "full_date": ("date", "full_date"),
    "is_weekend": ("date", "is_weekend"),
    "passenger_id": ("passenger", "passenger_id"),
    "passenger_name": ("passenger", "passenger_name"),
    "email": ("passenger", "email"),
    "phone": ("passenger", "phone"),
    "aircraft_code": ("aircraft", "aircraft_code"),
    "model": ("aircraft", "model"),
    "range_km": ("aircraft", "range_km"),
    "departure_airport": ("departure_airport", "airport_code"),
    "departure_city": ("departure_airport", "city"),
    "departure_airport_loaded": ("departure_airport", "load_timestamp"),
    "arrival_airport": ("arrival_airport", "airport_code"),
    "arrival_city": ("arrival_airport", "city"),
}

SEGMENT_COLUMNS = (*SEGMENT_KEY, "fare_conditions", "amount")

_SEGMENT_SCHEMA = "ticket_no string, flight_id bigint, fare_conditions string, amount decimal(10,2), load_timestamp timestamp"
STAGED_SEGMENTS = Table(
    "staging.ticket_flights", _SEGMENT_SCHEMA, sorted_by="flight_id"
)
# Streamed segments are held here, outside the fact table, until their flight record is loaded.
PENDING_SEGMENTS = Table(
    "live.pending_segments", _SEGMENT_SCHEMA, sorted_by="flight_id"
)


def require_dimensions(mart: Snapshot, without: Collection[str] = ()) -> None:
    """Raise ``MissingTableError`` if the dimension for any role not in ``without`` is missing."""
    required = {
        dimension.name
        for role, dimension in DIMENSION_ROLES.items()
        if role not in without
    }
    if missing := sorted(required - mart.tables.keys()):
        raise MissingTableError(
            f"The fact cannot be loaded without {', '.join(missing)}"
        )


def lookup_surrogate_keys(
    mart: Snapshot, df: DataFrame, natural_keys: Mapping[str, str]
) -> DataFrame:
    """Replace each role's natural key column with ``<role>_sk``, which is null if the lookup finds no match."""
    resolved_df = df
    for role, column in natural_keys.items():
        dimension = DIMENSION_ROLES[role]
        keys_df = mart.read(dimension.name).select(
            dimension.natural_key, dimension.identity
        )
        lookup_df = prefilter_by_keys(keys_df.toDF(column, f"{role}_sk"), df, column)
        resolved_df = skew_join(resolved_df, lookup_df, column, "left", keys_from=df)
    return resolved_df.drop(*natural_keys.values())


def build_flight_attributes(
    mart: Snapshot, flights_df: DataFrame, without: Collection[str] = ()
) -> DataFrame:
    """Build the flight-level fact columns, computed once per flight rather than once per segment."""
    natural_keys = {
        role: column
        for role, column in FLIGHT_NATURAL_KEYS.items()
        if role not in without
    }
    attributes_df = flights_df.select(
        "flight_id",
        date_key(utc_day("scheduled_departure")).alias("date_sk"),
        "flight_no",
        "status",
        "scheduled_departure",
        "actual_departure",
        "departure_delay_minutes",
        "arrival_delay_minutes",
        minutes_between("actual_departure", "actual_arrival").alias(
            "flight_duration_minutes"
        ),
        *natural_keys.values(),
    )
    return lookup_surrogate_keys(mart, attributes_df, natural_keys)


def lookup_ticket_passenger_keys(
    mart: Snapshot, tickets_df: DataFrame, filter_df: DataFrame
) -> DataFrame:
    """Map ``ticket_no`` to ``passenger_sk`` for tickets with a passenger ID, covering at least those in ``filter_df``."""
    ticket_passengers_df = prefilter_by_keys(
        tickets_df.select("ticket_no", "passenger_id").dropna(), filter_df, "ticket_no"
    )
    return lookup_surrogate_keys(
        mart, ticket_passengers_df, {"passenger": "passenger_id"}
    )


def fact_rows(
    mart: Snapshot, staged: Mapping[str, DataFrame], without: Collection[str] = ()
) -> DataFrame:
    """Build fact rows, without IDs or load timestamps, from staged tables and the dimensions in ``mart``.

    Segments are shuffled while the rows are still narrow: once to join tickets, and once to join both boarding passes
    and the wide flight attributes. The result is then repartitioned by month, because otherwise every join task would
    write a file for every month.
    """
    require_dimensions(mart, without)
    # Put the ticket number last so that repeated values are adjacent and compress better in a shuffle.
    fact_df = segments_df = staged["ticket_flights"].select(*reversed(SEGMENT_COLUMNS))
    passes_df = staged["boarding_passes"].select(*SEGMENT_KEY, "boarding_no", "seat_no")
    # Duplicate boarding passes fan out the join, so either table can cause a hot key.
    keys_df = segments_df.select(*SEGMENT_KEY).union(passes_df.select(*SEGMENT_KEY))
    key_sample = KeySample(keys_df, ["ticket_no"], SEGMENT_KEY, ["flight_id"])
    if "passenger" not in without:
        passenger_keys_df = lookup_ticket_passenger_keys(
            mart, staged["tickets"], segments_df
        )
        fact_df = skew_join(
            fact_df, passenger_keys_df, "ticket_no", "left", keys_from=key_sample
        )
    flights_df = build_flight_attributes(mart, staged["flights"], without)
    fact_df = nested_join(
        fact_df, passes_df, SEGMENT_KEY, flights_df, "flight_id", keys_from=key_sample
    )
    return FACT_BOARDINGS.in_even_files(fact_df)


def reload_fact(
    load: Load, staged: Mapping[str, DataFrame], without: Collection[str] = ()
) -> int:
    """Truncate and reload the fact table and return its row count. Fact IDs continue from the previous load.

    If the pending table exists, it is overwritten with the staged segments that have no flight, so none is in both.
    """
    row_count = truncate_and_reload(
        load, FACT_BOARDINGS, fact_rows(load, staged, without)
    )["rows"]
    if PENDING_SEGMENTS.name in load.tables:
        unmatched_df = skew_join(
            staged["ticket_flights"],
            staged["flights"].select("flight_id"),
            "flight_id",
            "left_anti",
        )
        truncate_and_reload(load, PENDING_SEGMENTS, unmatched_df)
    return row_count


def get_missing_roles(dimensions: Collection[Table]) -> list[str]:
    """Return the roles whose dimension is not in ``dimensions``."""
    return [
        role
        for role, dimension in DIMENSION_ROLES.items()
        if dimension not in dimensions
    ]


def with_dimension_attributes(
    mart: Snapshot, fact_df: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Add the requested ``STAR_ATTRIBUTES`` to fact rows, joining only the required dimensions."""
    columns_by_role = defaultdict(list)
    for name in attributes:
        role, column = STAR_ATTRIBUTES[name]
        columns_by_role[role].append(F.col(column).alias(name))
    enriched_df = fact_df
    for role, columns in columns_by_role.items():
        dimension = DIMENSION_ROLES[role]
        join_key = f"{role}_sk"
        lookup_df = mart.read(dimension.name).select(
            F.col(dimension.identity or join_key).alias(join_key), *columns
        )
        enriched_df = skew_join(
            enriched_df, lookup_df, join_key, "left", keys_from=fact_df
        )
    return enriched_df


def read_star(mart: Snapshot, *columns: str) -> DataFrame:
    """Read the fact table joined to its dimensions. Each column must be a fact column or in ``STAR_ATTRIBUTES``."""
    fact_columns = dict.fromkeys(
        f"{STAR_ATTRIBUTES[name][0]}_sk" if name in STAR_ATTRIBUTES else name
        for name in columns
    )
    fact_df = mart.read(FACT_BOARDINGS.name).select(*fact_columns)
    return with_dimension_attributes(
        mart, fact_df, [name for name in columns if name in STAR_ATTRIBUTES]
    ).select(*columns)


def build_scratch_mart(
    spark: SparkSession, staged: Mapping[str, DataFrame], dimensions: Sequence[Table]
) -> Warehouse:
    """Build a scratch warehouse with ``dimensions`` and the fact table. Keys of omitted dimensions are null."""
    warehouse = create_scratch_warehouse(spark)
    with warehouse.load(EXTRACT_TIME) as load:
        if DIM_DATE in dimensions:
            load_calendar(load)
        upsert_dimensions(
            load,
            staged,
            [dimension for dimension in DIMENSIONS if dimension in dimensions],
        )
        reload_fact(load, staged, without=get_missing_roles(dimensions))
    return warehouse


def get_or_build_mart(
    spark: SparkSession, folder: str, dimensions: Sequence[Table]
) -> Warehouse:
    """Return the warehouse at ``folder`` if it has a fact table; otherwise build a scratch mart from its tables."""
    warehouse = Warehouse(spark, folder)
    if FACT_BOARDINGS.name in warehouse.snapshot().tables:
        return warehouse
    return build_scratch_mart(spark, read_staged_tables(spark, folder), dimensions)


def load_fact_boardings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the three dimensions and then the fact table, and return the stored fact rows."""
    return build_scratch_mart(
        spark, read_staged_tables(spark, source_dir), DIMENSIONS
    ).read(FACT_BOARDINGS.name)
