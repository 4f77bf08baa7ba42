"""Deterministic sampling of whole bookings, for populating a test warehouse while preserving referential integrity."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.concurrency import run_concurrently
from starmart.operators.skew import skew_join
from starmart.sources.extracts import get_extract_sources
from starmart.sources.warehouse import Load, create_scratch_warehouse

SAMPLED_TABLES = ("bookings", "tickets", "ticket_flights", "boarding_passes")


def is_sampled(book_ref: Column | str, fraction: float, seed: int) -> Column:
    """Return a predicate that selects a ``fraction`` of bookings, based only on a hash of ``book_ref`` and ``seed``."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), book_ref), 1) / 2.0**63 < fraction
    )


def write_booking_sample(
    load: Load, raw: Mapping[str, DataFrame], fraction: float = 0.1, seed: int = 0
) -> None:
    """Write the sampled bookings with all their tickets, segments and passes, unchanged, to the ``sample`` layer."""

    def write_child(name: str, df: DataFrame, parent_table: str, join_key: str) -> None:
        parent_keys = load.read(f"sample.{parent_table}").select(join_key)
        load.replace_table(
            f"sample.{name}",
            skew_join(df, parent_keys, join_key, "left_semi").select(df.columns),
        )

    in_sample = is_sampled("book_ref", fraction, seed)
    load.replace_table("sample.bookings", raw["bookings"].filter(in_sample))
    write_child("tickets", raw["tickets"].filter(in_sample), "bookings", "book_ref")
    child_tables = ("ticket_flights", "boarding_passes")
    run_concurrently(
        load.spark,
        [
            partial(write_child, name, raw[name], "tickets", "ticket_no")
            for name in child_tables
        ],
    )


def sample_whole_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write a 10% sample and return the ticket, segment and boarding pass counts for each sampled booking."""
    warehouse = create_scratch_warehouse(spark)
    sources = get_extract_sources(source_dir)
    with warehouse.load() as load:
        write_booking_sample(
            load, {name: sources[name].scan(spark) for name in SAMPLED_TABLES}
        )

    sample = warehouse.snapshot().layer("sample")
    counts_per_booking = (
        sample["tickets"]
        .join(
            sample["ticket_flights"]
            .groupBy("ticket_no")
            .agg(F.count("*").alias("segments")),
            "ticket_no",
            "left",
        )
        .join(
            sample["boarding_passes"]
            .groupBy("ticket_no")
            .agg(F.count("*").alias("passes")),
            "ticket_no",
            "left",
        )
        .groupBy("book_ref")
        .agg(
            F.count("*").alias("ticket_count"),
            F.sum("segments").alias("segment_count"),
            F.sum("passes").alias("pass_count"),
        )
    )
    return (
        sample["bookings"]
        .select("book_ref")
        .join(counts_per_booking, "book_ref", "left")
        .fillna(0)
    )
