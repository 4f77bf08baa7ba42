"""Quarantine for flights whose invalid timestamps or status would distort delay and duration metrics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.concurrency import run_concurrently
from starmart.functions.text import concat_true_condition_names, normalize_label
from starmart.sources.extracts import read_raw_tables
from starmart.sources.warehouse import Load, create_scratch_warehouse

QUARANTINED_FLIGHTS = "audit.quarantined_flights"
CLEAN_FLIGHTS = "audit.clean_flights"

KNOWN_STATUSES = ("SCHEDULED", "ON TIME", "DELAYED", "DEPARTED", "ARRIVED", "CANCELLED")


def violated_rules() -> Column:
    """Return the comma-separated names of the validation rules that a flight violates."""
    status = normalize_label("status")
    return concat_true_condition_names(
        {
            "no_schedule": F.isnull("scheduled_departure")
            | F.isnull("scheduled_arrival"),
            "schedule_order": F.col("scheduled_arrival")
            <= F.col("scheduled_departure"),
            "actual_order": F.col("actual_arrival") <= F.col("actual_departure"),
            "missing_actual": (status == "ARRIVED")
            & (F.isnull("actual_departure") | F.isnull("actual_arrival")),
            "unknown_status": status.isNull() | ~status.isin(*KNOWN_STATUSES),
        }
    )


def quarantine_flights(load: Load, flights: DataFrame) -> dict[str, int]:
    """Quarantine invalid flights with their ``reasons``, write the rest to the clean table, and return both counts."""
    flagged = flights.withColumn("reasons", violated_rules())
    tables = {
        QUARANTINED_FLIGHTS: flagged.filter("reasons != ''"),
        CLEAN_FLIGHTS: flagged.filter("reasons = ''").drop("reasons"),
    }
    write_metrics = run_concurrently(
        load.spark,
        [partial(load.replace_table, name, df) for name, df in tables.items()],
    )
    return {name: metrics["rows"] for name, metrics in zip(tables, write_metrics)}


def quarantine_implausible_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine invalid flights and return each ``flight_id`` with the rules it violates."""
    warehouse = create_scratch_warehouse(spark)
    with warehouse.load() as load:
        quarantine_flights(load, read_raw_tables(spark, source_dir)["flights"])
    return warehouse.read(QUARANTINED_FLIGHTS).select("flight_id", "reasons")
