"""Streaming jobs for the flight change feed: a deduplicated log, current flight state and fact table updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.inserts import insert_new_rows, upsert_rows
from starmart.operators.skew import prefilter_by_keys
from starmart.plans.flight_changes import apply_flight_updates
from starmart.plans.staging import clean_flights
from starmart.sources.extracts import COLUMNS
from starmart.sources.warehouse import Load, Table, Warehouse
from starmart.streaming.sinks import StreamLoad

FLIGHT_UPDATE_LOG = Table(
    "live.flight_update_log", f"{COLUMNS['flight_updates']}, load_timestamp timestamp"
)
FLIGHT_STATE = Table(
    "live.flight_state",
    "flight_id bigint, update_id bigint, changed_at timestamp, status string, departure_delay_minutes double, "
    "first_changed_at timestamp, ever_delayed boolean",
    sorted_by="flight_id",
)


def log_flight_updates(updates: DataFrame, warehouse: Warehouse) -> StreamLoad:
    """Append each message to ``FLIGHT_UPDATE_LOG`` once, however late its duplicates arrive.

    Batches are deduplicated against the log itself, which avoids unbounded streaming state.
    """

    def write_batch(load: Load, batch: DataFrame) -> int:
        return insert_new_rows(load, FLIGHT_UPDATE_LOG, batch, "update_id")

    return StreamLoad(
        "log_flight_updates",
        clean_flights(updates, "update_id", "changed_at"),
        warehouse,
        write_batch,
    )


def track_flight_state(updates: DataFrame, warehouse: Warehouse) -> StreamLoad:
    """Maintain each flight's latest state in ``FLIGHT_STATE``. Out-of-order updates never overwrite newer ones."""
    messages = clean_flights(updates, "update_id", "changed_at")
    return StreamLoad("track_flight_state", messages, warehouse, merge_flight_state)


def merge_flight_state(load: Load, messages: DataFrame) -> int:
    """Merge cleansed messages into ``FLIGHT_STATE``, and return the number of flights upserted.

    The table is the only state, and each batch reads and writes only the rows for its own flights.
    """
    load.create_if_absent(FLIGHT_STATE)
    incoming = messages.withColumns(
        {
            "first_changed_at": F.col("changed_at"),
            "ever_delayed": F.col("status").eqNullSafe("DELAYED"),
        }
    ).select(FLIGHT_STATE.schema.names)
    existing = prefilter_by_keys(load.read(FLIGHT_STATE.name), messages, "flight_id")
    merged = (
        incoming.withColumn("is_offered", F.lit(True))
        .unionByName(existing, allowMissingColumns=True)
        .groupBy("flight_id")
        .agg(
            F.max(
                F.struct("changed_at", "update_id", "status", "departure_delay_minutes")
            ).alias("latest"),
            F.min("first_changed_at").alias("first_changed_at"),
            F.bool_or("ever_delayed").alias("ever_delayed"),
            F.bool_or("is_offered").alias("is_offered"),
        )
    )
    return upsert_rows(
        load,
        FLIGHT_STATE,
        merged.filter("is_offered").select("*", "latest.*"),
        ["flight_id"],
    )


def update_facts(updates: DataFrame, warehouse: Warehouse) -> StreamLoad:
    """Merge each batch of messages into a refreshed warehouse's staged flights, and rebuild their fact rows."""

    def write_batch(load: Load, batch: DataFrame) -> int:
        return apply_flight_updates(load, batch, load.layer("staging"))

    return StreamLoad("update_facts", updates, warehouse, write_batch)
