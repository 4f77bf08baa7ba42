"""Backfill dimension keys in the fact table for late-arriving tickets, aircraft types and airports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.inserts import replace_rows_by_key
from starmart.operators.skew import skew_join
from starmart.plans.dimensions import DIMENSIONS, upsert_dimensions
from starmart.plans.fact import (
    FACT_BOARDINGS,
    FLIGHT_NATURAL_KEYS,
    lookup_surrogate_keys,
    build_scratch_mart,
    lookup_ticket_passenger_keys,
    with_dimension_attributes,
)
from starmart.plans.staging import read_daily_extracts
from starmart.scratch import materialize
from starmart.sources.extracts import SEGMENT_KEY
from starmart.sources.warehouse import Load

# Maps each role whose surrogate key can be missing to its natural key attribute.
NATURAL_KEYS = {"passenger": "passenger_id", **FLIGHT_NATURAL_KEYS}


def repair_missing_keys(load: Load, staged: Mapping[str, DataFrame]) -> DataFrame:
    """Backfill null dimension keys that can now be resolved, preserving all rows, fact IDs and other values.

    Returns ``fact_id`` and the ``repaired_roles`` array for each updated row.
    """
    keys_by_role = {role: f"{role}_sk" for role in NATURAL_KEYS}
    lookup_aliases = {key: f"found_{key}" for key in keys_by_role.values()}
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys_by_role.values())
    incomplete_df = materialize(load.read(FACT_BOARDINGS.name).filter(has_null_key))
    ticket_lookup_df = lookup_ticket_passenger_keys(
        load, staged["tickets"], incomplete_df
    ).withColumnsRenamed(lookup_aliases)
    natural_keys_df = staged["flights"].select(
        "flight_id", *FLIGHT_NATURAL_KEYS.values()
    )
    flight_lookup_df = lookup_surrogate_keys(
        load, natural_keys_df, FLIGHT_NATURAL_KEYS
    ).withColumnsRenamed(lookup_aliases)

    resolved_df = skew_join(incomplete_df, ticket_lookup_df, "ticket_no", "left")
    resolved_df = skew_join(
        resolved_df, flight_lookup_df, "flight_id", "left", keys_from=incomplete_df
    )
    repaired_roles = [
        F.when(F.col(key).isNull() & F.col(lookup_aliases[key]).isNotNull(), role)
        for role, key in keys_by_role.items()
    ]
    repaired_df = materialize(
        resolved_df.withColumn(
            "repaired_roles", F.array_compact(F.array(*repaired_roles))
        )
        .filter(F.array_size("repaired_roles") > 0)
        .withColumns(
            {key: F.coalesce(key, lookup_aliases[key]) for key in keys_by_role.values()}
        )
        .drop(*lookup_aliases.values())
    )
    replace_rows_by_key(
        load, FACT_BOARDINGS, repaired_df.select("fact_id"), repaired_df
    )
    return repaired_df.select("fact_id", "repaired_roles")


def backfill_late_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill day one's fact rows from day two's dimensions and return the natural key of each repaired reference."""
    (_, day1_staged), (day2_run_time, day2_staged) = read_daily_extracts(
        spark, source_dir
    )
    warehouse = build_scratch_mart(spark, day1_staged, DIMENSIONS)
    with warehouse.load(day2_run_time) as load:
        upsert_dimensions(load, day2_staged)
        repaired_df = repair_missing_keys(load, day2_staged)

    mart = warehouse.snapshot()
    fact_df = mart.read(FACT_BOARDINGS.name).select(
        "fact_id", *SEGMENT_KEY, *[f"{role}_sk" for role in NATURAL_KEYS]
    )
    enriched_df = with_dimension_attributes(
        mart,
        materialize(fact_df.join(repaired_df, "fact_id")),
        list(NATURAL_KEYS.values()),
    )
    natural_keys = F.map_from_arrays(
        F.lit(list(NATURAL_KEYS)), F.array(*NATURAL_KEYS.values())
    )
    return (
        enriched_df.withColumn("key_role", F.explode("repaired_roles"))
        .groupBy(
            *SEGMENT_KEY,
            "key_role",
            natural_keys[F.col("key_role")].alias("natural_key"),
        )
        .agg(F.count("*").alias("fact_rows"))
    )
