"""Apply the flight change feed (CDC) between full refreshes.

Each message contains a full flight record. Messages can be late or duplicated, so a flight's current state is the
message with the greatest ``changed_at``, then ``update_id``, regardless of arrival order.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Collection, Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.inserts import (
    LOAD_TIMESTAMP_COLUMN,
    replace_rows_by_key,
    upsert_rows,
)
from starmart.operators.ordered import get_latest_per_key
from starmart.operators.skew import prefilter_by_keys, skew_join
from starmart.plans.fact import (
    FACT_BOARDINGS,
    PENDING_SEGMENTS,
    DIMENSION_ROLES,
    SEGMENT_COLUMNS,
    fact_rows,
    build_scratch_mart,
)
from starmart.plans.staging import clean_flights, stage_tables, build_staging_views
from starmart.scratch import materialize
from starmart.sources.extracts import COLUMNS, EXTRACT_TIME, read_extracts
from starmart.sources.warehouse import Load, Table, create_scratch_warehouse

# The two version columns track the last applied message. They are null for flights not updated since the extract.
STAGED_FLIGHTS = Table(
    "staging.flights",
    f"{COLUMNS['flights']}, departure_delay_minutes double, arrival_delay_minutes double, load_timestamp timestamp, "
    "last_changed_at timestamp, last_update_id bigint",
    sorted_by="flight_id",
)
_VERSION_COLUMNS = ["last_changed_at", "last_update_id"]

# Run time used when applying an extract folder's change feed; later than the feed's last message.
FEED_TIME = datetime(2021, 3, 1, tzinfo=UTC)


def merge_into_flights(load: Load, updates_df: DataFrame) -> DataFrame:
    """Merge change feed messages into the staged flights and return the flights that changed.

    Messages that are not newer than a flight's last applied version are ignored.
    """
    load.add_columns(STAGED_FLIGHTS.name, STAGED_FLIGHTS.columns)
    cleaned_updates_df = clean_flights(
        updates_df,
        F.col("changed_at").alias("last_changed_at"),
        F.col("update_id").alias("last_update_id"),
    )
    versions_df = (
        load.read(STAGED_FLIGHTS.name)
        .select("flight_id", *_VERSION_COLUMNS)
        .filter("last_update_id IS NOT NULL")
    )
    applied_versions_df = prefilter_by_keys(
        versions_df, updates_df, "flight_id"
    ).select("flight_id", F.struct(*_VERSION_COLUMNS).alias("_applied"))
    changed_flights_df = materialize(
        get_latest_per_key(cleaned_updates_df, ["flight_id"], _VERSION_COLUMNS)
        .join(applied_versions_df, "flight_id", "left")
        .filter(
            F.col("_applied").isNull()
            | (F.struct(*_VERSION_COLUMNS) > F.col("_applied"))
        )
        .drop("_applied")
    )
    upsert_rows(load, STAGED_FLIGHTS, changed_flights_df, ["flight_id"])
    return changed_flights_df


def apply_flight_updates(
    load: Load,
    updates_df: DataFrame,
    staged: Mapping[str, DataFrame],
    without: Collection[str] = (),
) -> int:
    """Merge the change feed into the staged flights and rebuild the fact rows of the changed flights.

    ``staged`` supplies segments, boarding passes and tickets. Pending segments of the changed flights are moved from
    the pending table to the fact table in the same load. No other fact rows are read or written. Returns the number of
    rows rebuilt.
    """
    changed_flights_df = merge_into_flights(load, updates_df)
    if changed_flights_df.isEmpty():
        return 0
    flight_ids_df = changed_flights_df.select("flight_id")

    def filter_to_changed_flights(df: DataFrame) -> DataFrame:
        return skew_join(
            prefilter_by_keys(df, flight_ids_df, "flight_id"),
            flight_ids_df,
            "flight_id",
            "left_semi",
        ).select(df.columns)

    segments_df = materialize(
        filter_to_changed_flights(staged["ticket_flights"].select(*SEGMENT_COLUMNS))
    )
    if PENDING_SEGMENTS.name in load.tables:
        pending_df = materialize(
            filter_to_changed_flights(
                load.read(PENDING_SEGMENTS.name).select(*SEGMENT_COLUMNS)
            )
        )
        load.retire(PENDING_SEGMENTS, pending_df.select("flight_id").distinct())
        # Pending segments are usually also in staging, so avoid double-counting them.
        segments_df = materialize(segments_df.union(pending_df.exceptAll(segments_df)))
    changed_tables = {
        "flights": changed_flights_df,
        "ticket_flights": segments_df,
        "boarding_passes": filter_to_changed_flights(staged["boarding_passes"]),
    }
    return replace_rows_by_key(
        load,
        FACT_BOARDINGS,
        flight_ids_df,
        fact_rows(load, ChainMap(changed_tables, staged), without),
    )


def merge_flight_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the staged flights after merging the change feed, with the ID of each flight's last applied update."""
    warehouse = create_scratch_warehouse(spark)
    raw_tables = read_extracts(spark, source_dir)
    with warehouse.load(EXTRACT_TIME) as load:
        stage_tables(load, raw_tables, ["flights"])
    with warehouse.load(FEED_TIME) as load:
        merge_into_flights(load, raw_tables["flight_updates"])
    merged_df = warehouse.read(STAGED_FLIGHTS.name)
    return merged_df.select(
        "flight_id",
        "last_update_id",
        *merged_df.drop("flight_id", LOAD_TIMESTAMP_COLUMN, *_VERSION_COLUMNS).columns,
    )


def refresh_fact_incrementally(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the fact table after applying the change feed; ``load_timestamp`` identifies the rebuilt rows."""
    raw_tables = read_extracts(spark, source_dir)
    staged = build_staging_views(raw_tables)
    warehouse = build_scratch_mart(spark, staged, dimensions=())
    with warehouse.load(EXTRACT_TIME) as load:
        stage_tables(load, raw_tables, ["flights"])
    with warehouse.load(FEED_TIME) as load:
        apply_flight_updates(
            load, raw_tables["flight_updates"], staged, without=DIMENSION_ROLES
        )
    return warehouse.read(FACT_BOARDINGS.name).select(
        "ticket_no",
        "flight_id",
        "date_sk",
        "seat_no",
        "status",
        "amount",
        "arrival_delay_minutes",
        LOAD_TIMESTAMP_COLUMN,
    )
