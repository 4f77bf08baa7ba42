"""Gapless, deterministic passenger surrogate keys: replaying the extracts on any cluster assigns the same keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.inserts import conform_insert, get_identity_high_water_mark
from starmart.operators.keys import assign_sequential_keys
from starmart.plans.staging import read_daily_extracts
from starmart.sources.warehouse import Load, Table, create_scratch_warehouse

PASSENGER_KEYS = Table(
    "mart.passenger_keys",
    "passenger_id string, passenger_sk bigint, load_no int",
    identity="passenger_sk",
)

_LOAD_COUNTER_KEY = f"loads/{PASSENGER_KEYS.name}"


def extend_key_map(load: Load, tickets_df: DataFrame) -> int:
    """Assign the next sequential keys to new passenger IDs in ascending order and return the number assigned."""
    load.create_if_absent(PASSENGER_KEYS)
    load.notes[_LOAD_COUNTER_KEY] = load.notes.get(_LOAD_COUNTER_KEY, 0) + 1
    source_ids_df = tickets_df.select("passenger_id").dropna().distinct()
    new_ids_df = source_ids_df.join(
        load.read(PASSENGER_KEYS.name), "passenger_id", "left_anti"
    )
    new_keys_df = assign_sequential_keys(
        new_ids_df,
        "passenger_sk",
        get_identity_high_water_mark(load, PASSENGER_KEYS),
        ["passenger_id"],
    )
    return conform_insert(
        load,
        PASSENGER_KEYS,
        new_keys_df.withColumn("load_no", F.lit(load.notes[_LOAD_COUNTER_KEY])),
    )["rows"]


def assign_reproducible_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the stored key map after two daily loads, with the number of the load that assigned each key."""
    warehouse = create_scratch_warehouse(spark)
    for run_time, staged in read_daily_extracts(spark, source_dir):
        with warehouse.load(run_time) as load:
            extend_key_map(load, staged["tickets"])
    return warehouse.read(PASSENGER_KEYS.name)
