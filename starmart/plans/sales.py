"""The sales fact table: each booking's total, allocated to its tickets pro rata by fare and exact to the cent.

Fees, vouchers and currency conversion make a booking's total differ from its fares. Allocation uses the largest
remainder method: shares are truncated to whole cents, and leftover cents go to the tickets with the largest remainders.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import MONEY_TOTAL, money_total
from starmart.functions.times import date_key, utc_day
from starmart.operators.inserts import truncate_and_reload
from starmart.operators.ordered import (
    Ordering,
    apply_ordered_transform,
    with_running_totals,
)
from starmart.operators.skew import skew_join
from starmart.plans.dimensions import DIM_PASSENGER, upsert_dimensions
from starmart.plans.fact import lookup_surrogate_keys, with_dimension_attributes
from starmart.plans.staging import stage_tables
from starmart.scratch import materialize
from starmart.sources.extracts import EXTRACT_TIME, read_extracts
from starmart.sources.warehouse import Load, Table, create_scratch_warehouse

FACT_SALES = Table(
    "mart.fact_sales",
    "book_ref string, ticket_no string, date_sk int, passenger_sk bigint, fare_total decimal(20,2), "
    "charged_amount decimal(10,2), load_timestamp timestamp",
    partition_by="date_sk div 100",
)

# In very large bookings, tickets with equal remainders are ranked in chunks by a ticket number prefix of this length.
TICKET_CHUNK_DIGITS = 9


def allocate_totals(tickets: DataFrame) -> DataFrame:
    """Add ``charged_amount`` to rows with ``book_ref``, ``ticket_no``, ``fare_total`` and ``total_amount``.

    Negative fares get zero weight; if all weights in a booking are zero, its total is split equally. Ties for a
    leftover cent go to the lower ticket number. A null total yields null shares. ``tickets`` is scanned twice.
    """
    weighted = tickets.withColumn(
        "weight", F.expr("CAST(greatest(fare_total, 0) * 100 AS decimal(22,0))")
    )
    weights = weighted.groupBy("book_ref").agg(
        F.sum("weight").alias("all_weights"), F.count("*").alias("tickets")
    )
    numerator = F.expr(
        "CAST(abs(total_amount) * 100 AS decimal(10,0)) * if(all_weights = 0, 1, weight)"
    )
    shares = materialize(
        skew_join(weighted, weights, "book_ref")
        .withColumns(
            {
                "claim": numerator,
                "whole": F.expr("if(all_weights = 0, tickets, all_weights)"),
            }
        )
        .selectExpr(
            *tickets.columns,
            "claim div whole AS cents",
            "-(claim % whole) AS shortfall",
        )
    )
    leftover = shares.groupBy("book_ref").agg(
        F.expr("max(abs(total_amount)) * 100 - sum(cents)").alias("cents_left")
    )

    def with_rank(df: DataFrame, ordering: Ordering) -> DataFrame:
        return with_running_totals(df, ordering, {"turn": F.lit(1)})

    chunk_key = F.struct("shortfall", F.substring("ticket_no", 1, TICKET_CHUNK_DIGITS))
    by_remainder = Ordering(["book_ref"], ["shortfall", "ticket_no"], chunk_key)
    ranked = apply_ordered_transform(
        skew_join(shares, leftover, "book_ref"),
        by_remainder,
        with_rank,
        keys_from=shares,
    )
    charged_expr = "if(total_amount < 0, -0.01, 0.01) * (cents + if(turn <= cents_left, 1, 0)) AS charged_amount"
    return ranked.selectExpr(*tickets.columns, charged_expr)


def reload_sales(load: Load, staged: Mapping[str, DataFrame]) -> int:
    """Truncate and reload the sales fact table, and return its row count.

    The grain is one row per ticket with a matching booking, plus one row per booking with no tickets.
    """
    fares = (
        staged["ticket_flights"]
        .groupBy("ticket_no")
        .agg(money_total("amount").alias("fare_total"))
    )
    tickets = (
        staged["tickets"]
        .select("ticket_no", "book_ref", "passenger_id")
        .dropna(subset="book_ref")
    )
    priced = lookup_surrogate_keys(load, tickets, {"passenger": "passenger_id"}).join(
        fares, "ticket_no", "left"
    )
    bookings = staged["bookings"].select(
        "book_ref", date_key(utc_day("book_date")).alias("date_sk"), "total_amount"
    )
    unticketed = bookings.join(
        tickets.select("book_ref").distinct(), "book_ref", "left_anti"
    )
    sales = skew_join(priced, bookings, "book_ref", keys_from=tickets).unionByName(
        unticketed, allowMissingColumns=True
    )
    sales = materialize(
        sales.withColumn(
            "fare_total", F.coalesce("fare_total", F.lit(0)).cast(MONEY_TOTAL)
        )
    )
    return truncate_and_reload(
        load, FACT_SALES, FACT_SALES.in_even_files(allocate_totals(sales))
    )["rows"]


def load_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage bookings, tickets and segments, load the sales fact, and return it joined to the passenger dimension."""
    warehouse = create_scratch_warehouse(spark)
    with warehouse.load(EXTRACT_TIME) as load:
        stage_tables(
            load,
            read_extracts(spark, source_dir),
            ["bookings", "tickets", "ticket_flights"],
        )
        upsert_dimensions(load, load.layer("staging"), [DIM_PASSENGER])
        reload_sales(load, load.layer("staging"))
    snapshot = warehouse.snapshot()
    sales = with_dimension_attributes(
        snapshot, snapshot.read(FACT_SALES.name), ["passenger_id"]
    )
    return sales.select(
        "book_ref",
        "ticket_no",
        "date_sk",
        "passenger_id",
        "fare_total",
        "charged_amount",
    )
