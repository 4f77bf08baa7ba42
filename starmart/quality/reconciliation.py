"""Reconciliation checks: the fact table against its source, and booking totals against their fares."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.errors import ReconciliationError
from starmart.functions.money import money_total
from starmart.operators.constraints import find_duplicate_keys
from starmart.operators.skew import skew_join
from starmart.plans.fact import FACT_BOARDINGS, SEGMENT_COLUMNS, get_or_build_mart
from starmart.plans.staging import read_staged_tables
from starmart.scratch import checkpoint, materialize
from starmart.sources.extracts import SEGMENT_KEY, read_raw_tables

_RECONCILIATION_CATEGORIES = ("source", "dropped", "surplus", "fact")


def reconcile_fact_to_source(
    fact: DataFrame, staged: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the source, dropped, surplus and fact row counts and amounts per fare class.

    Segments without a matching flight are dropped, and segments with multiple boarding passes fan out into surplus
    rows. Raises ``ReconciliationError`` if these do not account for the whole difference between source and fact.
    """
    segments = staged["ticket_flights"].select(*SEGMENT_COLUMNS)
    flights = staged["flights"].select("flight_id", F.lit(True).alias("has_flight"))
    duplicate_pass_keys = materialize(
        find_duplicate_keys(staged["boarding_passes"], SEGMENT_KEY)
    )
    joined = skew_join(segments, flights, "flight_id", "left")
    joined = skew_join(
        joined, duplicate_pass_keys, SEGMENT_KEY, "left", keys_from=segments
    )
    # Each weight is the number of times a row counts towards that reconciliation category.
    weights = joined.select(
        "fare_conditions",
        "amount",
        F.lit(1).alias("source"),
        F.col("has_flight").isNull().cast("int").alias("dropped"),
        F.when(F.col("has_flight"), F.col("row_count") - 1).alias("surplus"),
    ).unionByName(
        fact.select("fare_conditions", "amount", F.lit(1).alias("fact")),
        allowMissingColumns=True,
    )
    totals = checkpoint(
        weights.groupBy("fare_conditions").agg(
            *[
                F.coalesce(F.sum(category), F.lit(0)).alias(f"{category}_rows")
                for category in _RECONCILIATION_CATEGORIES
            ],
            *[
                money_total(F.col(category) * F.col("amount")).alias(
                    f"{category}_amount"
                )
                for category in _RECONCILIATION_CATEGORIES
            ],
        )
    )
    mismatch_condition = " OR ".join(
        f"fact_{metric} != source_{metric} - dropped_{metric} + surplus_{metric}"
        for metric in ("rows", "amount")
    )
    if mismatched_row := totals.filter(mismatch_condition).first():
        raise ReconciliationError(
            f"The fact does not balance with its source: {mismatched_row.asDict()}"
        )
    return totals


def reconcile_fact_with_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the stored fact table's row counts and revenue with the ticketed segments, per fare class."""
    fact = get_or_build_mart(spark, source_dir, dimensions=()).read(FACT_BOARDINGS.name)
    return reconcile_fact_to_source(fact, read_staged_tables(spark, source_dir))


def reconcile_booking_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return bookings whose total amount is null or differs from the sum of their tickets' fares.

    Reads the raw tables, because totals that overflow the staging type are the most important ones to report.
    """
    raw = read_raw_tables(spark, source_dir)
    ticket_totals = (
        raw["ticket_flights"]
        .groupBy("ticket_no")
        .agg(F.count("*").alias("segments"), F.sum(F.round("amount", 2)).alias("fares"))
    )
    booking_totals = (
        raw["tickets"]
        .join(ticket_totals, "ticket_no", "left")
        .groupBy("book_ref")
        .agg(
            F.count("*").alias("ticket_count"),
            F.sum("segments").alias("segment_count"),
            money_total("fares").alias("fare_total"),
        )
    )
    return (
        raw["bookings"]
        .join(booking_totals, "book_ref", "left")
        .fillna(0, ["ticket_count", "segment_count", "fare_total"])
        .withColumn("total_amount", F.round("total_amount", 2))
        .withColumn("difference", F.col("total_amount") - F.col("fare_total"))
        .filter(~F.col("difference").eqNullSafe(0))
        .select(
            "book_ref",
            "ticket_count",
            "segment_count",
            "total_amount",
            "fare_total",
            "difference",
        )
    )
