"""Data profiling for the large source tables: null counts, cardinality and skewed join keys."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart.concurrency import run_concurrently
from starmart.frames import union_all
from starmart.functions.text import quoted
from starmart.sources.extracts import read_raw_tables

LARGE_TABLES = ("flights", "bookings", "tickets", "ticket_flights", "boarding_passes")

# Join keys used by the fact load.
JOIN_COLUMNS = (
    ("ticket_flights", "flight_id"),
    ("ticket_flights", "ticket_no"),
    ("tickets", "passenger_id"),
    ("flights", "departure_airport"),
    ("flights", "aircraft_code"),
)


def profile_column(rows: DataFrame, column: str) -> DataFrame:
    """Return one row with a column's exact row, null and distinct counts, top value count and maximum string length.

    Columns are profiled individually: Parquet reads each column separately anyway, and values can be shuffled in their
    native type after partial aggregation in each task.
    """
    value = F.col("value")
    length = (
        F.length(value)
        if isinstance(rows.schema[column].dataType, StringType)
        else F.lit(None).cast("int")
    )
    value_counts = rows.groupBy(quoted(column).alias("value")).agg(
        F.count("*").alias("rows")
    )
    return value_counts.agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(value.isNull(), F.col("rows"))).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.when(value.isNotNull(), F.col("rows"))).alias("top_count"),
        F.max(length).alias("max_length"),
    ).fillna(0, ["row_count", "null_count", "top_count"])


def frequent_values(rows: DataFrame, column: str, share: float = 0.01) -> DataFrame:
    """Return each value found in at least ``share`` of a column's non-null rows, with its count and the non-null total.

    The first pass (``freqItems``) keeps a fixed number of counters per task and may yield false positives, but no false
    negatives. The second pass counts only those candidates. Only the counters are shuffled.
    """
    values = rows.select(quoted(column).alias("value")).dropna()
    candidates = values.freqItems(["value"], share / 2).first()[0]
    counts = values.groupBy(
        F.when(F.col("value").isin(candidates), F.col("value")).alias("candidate")
    ).count()
    return (
        counts.agg(
            F.collect_list(F.struct("candidate", "count")).alias("counted"),
            F.sum("count").alias("total"),
        )
        .select(F.inline("counted"), "total")
        .filter(
            F.col("candidate").isNotNull() & (F.col("count") / F.col("total") >= share)
        )
        .select(
            F.col("candidate").cast("string").alias("key_value"),
            F.col("count").alias("estimated_rows"),
            F.col("total").alias("non_null_rows"),
        )
    )


def _with_column_labels(result: DataFrame, table: str, column: str) -> DataFrame:
    return result.select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*"
    )


def profile_source_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of the five large tables."""
    raw = read_raw_tables(spark, source_dir)
    return union_all(
        _with_column_labels(profile_column(raw[table], column), table, column)
        for table in LARGE_TABLES
        for column in raw[table].columns
    )


def approx_hot_join_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the hot keys in each of the fact load's join columns: values in at least 1% of the non-null rows."""
    raw = read_raw_tables(spark, source_dir)
    results = run_concurrently(
        spark,
        [
            partial(frequent_values, raw[table], column)
            for table, column in JOIN_COLUMNS
        ],
    )
    return union_all(
        _with_column_labels(result, *labels)
        for result, labels in zip(results, JOIN_COLUMNS)
    )
