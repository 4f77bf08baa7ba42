"""Referential integrity checks. The warehouse enforces no foreign keys, so joins would silently miss orphan rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.frames import union_all
from starmart.sources.extracts import TABLE_KEYS, SEGMENT_KEY, read_raw_tables

# Each entry is (child table, foreign key columns, parent table).
FOREIGN_KEYS = (
    ("tickets", ("book_ref",), "bookings"),
    ("ticket_flights", ("ticket_no",), "tickets"),
    ("ticket_flights", ("flight_id",), "flights"),
    ("boarding_passes", SEGMENT_KEY, "ticket_flights"),
    ("flights", ("aircraft_code",), "aircrafts"),
    ("seats", ("aircraft_code",), "aircrafts"),
    ("flights", ("departure_airport",), "airports"),
    ("flights", ("arrival_airport",), "airports"),
)


def count_orphans(
    child: DataFrame,
    child_key: Sequence[str],
    parent: DataFrame,
    parent_key: Sequence[str],
) -> DataFrame:
    """Return one row with the counts of child rows, null-key rows, orphan rows and distinct orphan keys.

    Uses a union and aggregation instead of a join, so hot and duplicate keys are pre-aggregated before the shuffle.
    """
    children = child.select(*child_key, F.lit(True).alias("is_child"))
    key_stats = (
        children.union(parent.select(*parent_key, F.lit(False)))
        .groupBy(*child_key)
        .agg(
            F.count_if("is_child").alias("rows"),
            F.bool_and("is_child").alias("no_parent"),
        )
    )
    has_null_key = F.expr(" OR ".join(f"{column} IS NULL" for column in child_key))
    is_orphan = F.col("no_parent") & ~has_null_key

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))

    return key_stats.agg(
        count_rows_where(F.lit(True)).alias("child_rows"),
        count_rows_where(has_null_key).alias("null_rows"),
        count_rows_where(is_orphan).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )


def orphan_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the orphan rows and distinct orphan keys for each of the eight foreign keys."""
    raw = read_raw_tables(spark, source_dir)
    return union_all(
        count_orphans(raw[child], foreign_key, raw[parent], TABLE_KEYS[parent]).select(
            F.lit(child).alias("child_table"),
            F.lit(",".join(foreign_key)).alias("child_key"),
            "*",
        )
        for child, foreign_key, parent in FOREIGN_KEYS
    )
