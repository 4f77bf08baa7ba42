"""Retention policy enforcement: null out the IDs, names and contact data of long-inactive passengers.

No rows are deleted, and surrogate keys and facts are unchanged, so previously reported totals remain valid.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.concurrency import run_concurrently
from starmart.frames import union_all
from starmart.functions.documents import is_valid_json, extract_json_fields
from starmart.functions.text import quoted
from starmart.operators.skew import skew_join
from starmart.plans.dimensions import DIM_PASSENGER, PASSENGER_ATTRIBUTES
from starmart.plans.history import TICKET_ARCHIVE
from starmart.plans.maintenance import find_unreferenced_folders
from starmart.plans.refresh import refresh
from starmart.plans.staging import REJECTED_VALUES
from starmart.scratch import materialize
from starmart.sources.extracts import (
    COLUMNS,
    EXTRACT_TIME,
    PLACEHOLDER_PASSENGER_ID,
    SEGMENT_KEY,
    get_extract_sources,
)
from starmart.sources.warehouse import Load, Table, Warehouse, create_scratch_warehouse

log = logging.getLogger(__name__)

# Six months before the extract.
RETENTION_CUTOFF = datetime(2020, 6, 15, tzinfo=UTC)


class PiiTable(NamedTuple):
    """A table, its PII ``columns``, and the SQL expression for each row's source ticket number."""

    table: Table
    columns: tuple[str, ...] = ("passenger_id", "passenger_name", "contact_data")
    ticket: str = "ticket_no"


PII_TABLES = (
    PiiTable(Table("raw.tickets", COLUMNS["tickets"])),
    PiiTable(Table("staging.tickets", TICKET_ARCHIVE.columns, sorted_by="ticket_no")),
    PiiTable(TICKET_ARCHIVE),
    PiiTable(DIM_PASSENGER, ("passenger_id", *PASSENGER_ATTRIBUTES), "last_ticket_no"),
    PiiTable(
        REJECTED_VALUES, ("raw_value",), "if(table_name = 'tickets', row_key, NULL)"
    ),
)


class ErasureResult(NamedTuple):
    """Erased row counts per table, and folders from earlier runs that still hold old copies and must be expired."""

    rows: dict[str, int]
    folders_to_expire: list[str]


def find_inactive_tickets(
    staged: Mapping[str, DataFrame], cutoff: datetime
) -> DataFrame:
    """Return every ``ticket_no`` of passengers with no booking or scheduled departure since ``cutoff``.

    A ticket with neither timestamp keeps its passenger active. Tickets with a null or placeholder passenger ID are
    evaluated individually.
    """
    tickets = staged["tickets"].select("ticket_no", "book_ref", "passenger_id")
    departures = staged["flights"].select("flight_id", "scheduled_departure")
    segments = skew_join(
        staged["ticket_flights"].select(*SEGMENT_KEY), departures, "flight_id"
    )
    last_flights = segments.groupBy("ticket_no").agg(
        F.max("scheduled_departure").alias("last_flight")
    )
    ticket_activity = materialize(
        skew_join(
            tickets,
            staged["bookings"].select("book_ref", "book_date"),
            "book_ref",
            "left",
        )
        .join(last_flights, "ticket_no", "left")
        .select(
            "ticket_no",
            # Hash the passenger ID so that document numbers are not written to the scratch folder.
            F.sha2(
                F.nullif("passenger_id", F.lit(PLACEHOLDER_PASSENGER_ID)), 256
            ).alias("person"),
            (F.greatest("book_date", "last_flight") < cutoff)
            .eqNullSafe(True)
            .alias("is_old"),
        )
    )
    active_passengers = (
        ticket_activity.filter("NOT is_old").select("person").dropna().distinct()
    )
    return skew_join(
        ticket_activity.filter("is_old"), active_passengers, "person", "left_anti"
    ).select("ticket_no")


def erase_inactive_pii(warehouse: Warehouse, cutoff: datetime) -> ErasureResult:
    """Null out the PII of inactive tickets across ``PII_TABLES``. The update is atomic and idempotent.

    Earlier versions of those tables are then deleted if this ``warehouse`` instance wrote them. The remaining folders
    are returned in ``folders_to_expire``.
    """
    with warehouse.load() as load:
        tickets = materialize(find_inactive_tickets(load.layer("staging"), cutoff))
        targets = [pii for pii in PII_TABLES if pii.table.name in load.tables]
        counts = dict(
            run_concurrently(
                load.spark,
                [partial(_erase_table_pii, load, pii, tickets) for pii in targets],
            )
        )
    result = ErasureResult(
        counts,
        warehouse.delete_own_folders(find_unreferenced_folders(warehouse, counts)),
    )
    log.info(
        "Erased %s; %d older folders are left to expire",
        counts,
        len(result.folders_to_expire),
    )
    return result


def _erase_table_pii(load: Load, pii: PiiTable, tickets: DataFrame) -> tuple[str, int]:
    existing = load.read(pii.table.name)
    erase_flags = tickets.select(
        F.col("ticket_no").alias("_ticket"), F.lit(True).alias("_erase")
    )
    flagged = skew_join(
        existing.withColumn("_ticket", F.expr(pii.ticket)),
        erase_flags,
        "_ticket",
        "left",
    )
    erase_count = flagged.filter("_erase").dropna("all", subset=pii.columns).count()
    if erase_count:
        for column in pii.columns:
            redacted = F.when(F.isnull("_erase"), F.col(column))
            flagged = flagged.withColumn(column, redacted).withMetadata(
                column, existing.schema[column].metadata
            )
        load.truncate(pii.table)
        load.append(pii.table, flagged.select(*map(quoted, existing.columns)))
    return pii.table.name, erase_count


def erase_inactive_passengers(
    spark: SparkSession, source_dir: str, cutoff: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Refresh a warehouse, erase inactive passengers' PII, and return the passenger data remaining in each layer."""
    warehouse = create_scratch_warehouse(spark)
    refresh(get_extract_sources(source_dir).values(), warehouse, EXTRACT_TIME)
    erase_inactive_pii(warehouse, cutoff)

    snapshot = warehouse.snapshot()
    contact_json = F.col("contact_data")
    email = F.when(
        is_valid_json(contact_json),
        extract_json_fields(contact_json, ["email"])["email"],
    )
    layers = {
        layer: snapshot.read(f"{layer}.tickets").withColumn("email", email)
        for layer in ("raw", "staging")
    }
    layers["mart"] = snapshot.read(DIM_PASSENGER.name).withColumn(
        "ticket_no", F.lit(None).cast("string")
    )
    return union_all(
        df.select(
            F.lit(layer).alias("layer"),
            "ticket_no",
            "passenger_id",
            "passenger_name",
            "email",
        )
        for layer, df in layers.items()
    )
