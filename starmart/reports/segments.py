"""Shared joins and aggregations over ticketed segments and their flights, passengers and bookings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import money_total
from starmart.operators.skew import skew_join


def join_segments(
    segments: DataFrame, *, flights: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Inner join segments to their flights and tickets, keeping the columns of all three."""
    return skew_join(
        skew_join(segments, flights, "flight_id"),
        tickets,
        "ticket_no",
        keys_from=segments,
    )


def get_booked_tickets(staged: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Return the given ticket columns and ``book_date``, dropping rows where any of them is null."""
    tickets = staged["tickets"].select("book_ref", *columns).dropna()
    return skew_join(
        tickets, staged["bookings"].select("book_ref", "book_date").dropna(), "book_ref"
    ).drop("book_ref")


def aggregate_sales_by_flight(segments: DataFrame) -> DataFrame:
    """Count ``segments`` and those with a fare (``priced``), and sum their ``revenue``, per ``flight_id``.

    Pre-aggregating leaves one row per flight to join, regardless of how many segments a flight has.
    """
    return segments.groupBy("flight_id").agg(
        F.count("*").alias("segments"),
        F.count("amount").alias("priced"),
        money_total("amount").alias("revenue"),
    )


def aggregate_sales_by_ticket(segments: DataFrame) -> DataFrame:
    """Count ``segments`` and sum their ``revenue`` per ``ticket_no``."""
    return segments.groupBy("ticket_no").agg(
        F.count("*").alias("segments"), money_total("amount").alias("revenue")
    )


def count_tickets_per_flight(df: DataFrame) -> DataFrame:
    """Count distinct ``tickets`` per ``flight_id`` in a DataFrame of segments or boarding passes."""
    return df.groupBy("flight_id").agg(F.count_distinct("ticket_no").alias("tickets"))
