"""Streaming upserts into the passenger dimension from incoming tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.inserts import upsert_rows
from starmart.operators.ordered import get_latest_per_key
from starmart.operators.skew import prefilter_by_keys
from starmart.plans.dimensions import (
    DIM_PASSENGER,
    extract_passenger_rows,
    with_contacts,
)
from starmart.plans.staging import clean_tickets
from starmart.sources.warehouse import Load, Warehouse
from starmart.streaming.sinks import StreamLoad


def upsert_passengers(tickets: DataFrame, warehouse: Warehouse) -> StreamLoad:
    """Upsert each passenger from their highest-numbered ticket. Tickets without a passenger ID are skipped.

    The daily refresh loads the same dimension, so surrogate keys assigned by either job are valid for both.
    """
    valid_tickets = clean_tickets(tickets).dropna(subset="passenger_id")
    return StreamLoad("upsert_passengers", valid_tickets, warehouse, merge_tickets)


def merge_tickets(load: Load, tickets: DataFrame) -> int:
    """Merge staged tickets into the dimension, preserving surrogate keys. Return the number of passengers upserted."""
    load.create_if_absent(DIM_PASSENGER)
    incoming = get_latest_per_key(
        extract_passenger_rows(tickets), ["passenger_id"], ["last_ticket_no"]
    )
    existing = load.read(DIM_PASSENGER.name).select(
        "passenger_id",
        "passenger_sk",
        F.col("last_ticket_no").alias("stored_ticket_no"),
    )
    joined = incoming.join(
        prefilter_by_keys(existing, tickets, "passenger_id"), "passenger_id", "left"
    )
    changes = joined.filter(
        "stored_ticket_no IS NULL OR last_ticket_no > stored_ticket_no"
    )
    return upsert_rows(load, DIM_PASSENGER, with_contacts(changes), ["passenger_id"])
