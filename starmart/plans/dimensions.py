"""The airport, aircraft and passenger dimensions, upserted from staging."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.concurrency import run_concurrently
from starmart.errors import DuplicateKeyError
from starmart.frames import local_frame, union_all
from starmart.functions.documents import extract_json_fields
from starmart.operators.constraints import find_duplicate_keys
from starmart.operators.inserts import LOAD_TIMESTAMP_COLUMN
from starmart.operators.upserts import Dimension, UpsertCounts, scd1_upsert
from starmart.plans.staging import read_daily_extracts
from starmart.sources.warehouse import Load, create_scratch_warehouse

DIM_AIRPORT = Dimension(
    name="mart.dim_airport",
    columns="airport_sk int, airport_code string, airport_name string, city string, timezone string, "
    "load_timestamp timestamp",
    identity="airport_sk",
    natural_key="airport_code",
)
DIM_AIRCRAFT = Dimension(
    name="mart.dim_aircraft",
    columns="aircraft_sk int, aircraft_code string, model string, range_km int, load_timestamp timestamp",
    identity="aircraft_sk",
    natural_key="aircraft_code",
)
DIM_PASSENGER = Dimension(
    name="mart.dim_passenger",
    columns="passenger_sk bigint, passenger_id string, passenger_name string, email string, phone string, "
    "last_ticket_no string, load_timestamp timestamp",
    identity="passenger_sk",
    natural_key="passenger_id",
    sorted_by="passenger_id",
)
DIMENSIONS = (DIM_AIRPORT, DIM_AIRCRAFT, DIM_PASSENGER)

PASSENGER_ATTRIBUTES = ("passenger_name", "email", "phone")


def with_contacts(tickets: DataFrame) -> DataFrame:
    """Replace the ``contact_data`` JSON in staged tickets with ``email`` and ``phone`` columns."""
    parsed_df = tickets.withColumn(
        "contact_data", extract_json_fields(F.col("contact_data"), ["email", "phone"])
    )
    return parsed_df.select("*", "contact_data.*").drop("contact_data")


def extract_passenger_rows(tickets: DataFrame) -> DataFrame:
    """Select the passenger columns from staged tickets, leaving the contact JSON unparsed."""
    return tickets.select(
        "passenger_id",
        "passenger_name",
        "contact_data",
        F.col("ticket_no").alias("last_ticket_no"),
    )


def get_dimension_source_rows(
    staged: Mapping[str, DataFrame], dimension: Dimension
) -> DataFrame:
    """Return the staged source rows for a dimension. Passengers come from tickets, so they may have duplicates."""
    if dimension == DIM_PASSENGER:
        return extract_passenger_rows(staged["tickets"])
    return staged[{DIM_AIRPORT: "airports", DIM_AIRCRAFT: "aircrafts"}[dimension]]


def upsert_dimensions(
    load: Load,
    staged: Mapping[str, DataFrame],
    dimensions: Sequence[Dimension] = DIMENSIONS,
    strict: bool = False,
) -> dict[Dimension, UpsertCounts]:
    """Upsert dimensions concurrently, within a single load so that they commit atomically.

    Each passenger's name and contact details come from their highest ticket number. With ``strict``, deduplication is
    skipped and a passenger with multiple tickets fails the load like any other duplicate key.
    """

    def upsert(dimension: Dimension) -> tuple[Dimension, UpsertCounts]:
        source_df = get_dimension_source_rows(staged, dimension)
        if dimension != DIM_PASSENGER:
            return dimension, scd1_upsert(load, dimension, source_df)
        return dimension, scd1_upsert(
            load,
            dimension,
            source_df,
            [] if strict else ["last_ticket_no"],
            with_contacts,
        )

    return dict(
        run_concurrently(
            load.spark, [partial(upsert, dimension) for dimension in dimensions]
        )
    )


def load_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the three dimensions from two daily extracts and return the upsert counts per load and dimension."""
    warehouse = create_scratch_warehouse(spark)
    load_metrics = []
    for load_no, (run_time, staged) in enumerate(
        read_daily_extracts(spark, source_dir), start=1
    ):
        with warehouse.load(run_time) as load:
            counts = upsert_dimensions(load, staged)
        load_metrics += [
            (load_no, dimension.short_name, *counts[dimension])
            for dimension in DIMENSIONS
        ]
    schema = "load_no int, dimension string, inserted bigint, overwritten bigint, kept bigint, total_rows bigint"
    return local_frame(spark, load_metrics, schema)


def load_dimensions_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load day one, attempt a strict upsert of day two, and report its duplicate keys and the stored row counts."""
    warehouse = create_scratch_warehouse(spark)
    (day1_run_time, day1_staged), (day2_run_time, day2_staged) = read_daily_extracts(
        spark, source_dir
    )
    with warehouse.load(day1_run_time) as load:
        upsert_dimensions(load, day1_staged)
    try:
        with warehouse.load(day2_run_time) as load:
            upsert_dimensions(load, day2_staged, strict=True)
        published = True
    except DuplicateKeyError:
        published = False

    def summarize_dimension(dimension: Dimension) -> DataFrame:
        duplicates_df = find_duplicate_keys(
            get_dimension_source_rows(day2_staged, dimension), [dimension.natural_key]
        )
        counts_df = warehouse.read(dimension.name).agg(
            F.count("*").alias("stored_rows"),
            F.count_if(F.col(LOAD_TIMESTAMP_COLUMN) == day2_run_time).alias(
                "restamped_rows"
            ),
        )
        return counts_df.select(
            F.lit(dimension.short_name).alias("dimension"),
            duplicates_df.agg(F.count("*")).scalar().alias("repeated_keys"),
            F.lit(published).alias("published"),
            "*",
        )

    return union_all(summarize_dimension(dimension) for dimension in DIMENSIONS)


def _run_two_daily_loads(
    spark: SparkSession, source_dir: str, dimension: Dimension
) -> DataFrame:
    """Return a dimension after two daily loads, with each row's surrogate key from the first load as ``first_sk``."""
    warehouse = create_scratch_warehouse(spark)
    snapshots = []
    for run_time, staged in read_daily_extracts(spark, source_dir):
        with warehouse.load(run_time) as load:
            upsert_dimensions(load, staged, [dimension])
        snapshots.append(warehouse.read(dimension.name))

    # Rows with a null natural key can only be matched on their surrogate key.
    natural_key = F.col(dimension.natural_key)
    surrogate_key = dimension.identity
    join_key = F.struct(natural_key, F.when(natural_key.isNull(), F.col(surrogate_key)))
    day1_df, day2_df = (
        snapshot_df.withColumn("_row", join_key) for snapshot_df in snapshots
    )
    joined_df = day2_df.join(
        day1_df.select("_row", F.col(surrogate_key).alias("first_sk")), "_row", "left"
    )
    return joined_df.select(surrogate_key, "first_sk", *dimension.schema.names[1:])


def upsert_dim_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the airport dimension after two daily loads; ``first_sk`` is the surrogate key from the first load."""
    return _run_two_daily_loads(spark, source_dir, DIM_AIRPORT)


def upsert_dim_aircraft(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the aircraft dimension after two daily loads; ``first_sk`` is the surrogate key from the first load."""
    return _run_two_daily_loads(spark, source_dir, DIM_AIRCRAFT)


def upsert_dim_passenger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the passenger dimension after two daily loads; ``first_sk`` is the surrogate key from the first load."""
    return _run_two_daily_loads(spark, source_dir, DIM_PASSENGER).drop("last_ticket_no")
