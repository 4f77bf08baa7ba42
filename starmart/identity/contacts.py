"""Clustering of passengers linked directly or transitively by an email address or phone number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import lower
from starmart.operators.graphs import connected_components, build_shared_key_edges
from starmart.operators.skew import skew_join
from starmart.plans.dimensions import with_contacts
from starmart.plans.staging import read_staged_tables
from starmart.scratch import materialize
from starmart.sources.extracts import PLACEHOLDER_PASSENGER_ID


def contact_keys() -> Column:
    """Return an array of the row's normalized, non-empty ``email`` and ``phone``, each prefixed with its type."""
    normalized = {"email:": lower(F.trim("email")), "phone:": F.trim("phone")}
    prefixed_keys = [
        F.concat(F.lit(prefix), F.nullif(value, F.lit("")))
        for prefix, value in normalized.items()
    ]
    return F.array_compact(F.array(*prefixed_keys))


def cluster_by_contact(tickets: DataFrame) -> DataFrame:
    """Return each ``passenger_id`` in staged tickets with its cluster id (the smallest member id) and cluster size."""
    members = with_contacts(tickets).select(
        F.col("passenger_id").alias("node"), F.explode(contact_keys()).alias("key")
    )
    components = connected_components(
        build_shared_key_edges(materialize(members.distinct()))
    )
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    assignments = skew_join(components, clusters, "component").withColumnRenamed(
        "node", "passenger_id"
    )
    return (
        tickets.select("passenger_id")
        .distinct()
        .join(assignments, "passenger_id", "left")
        .select(
            "passenger_id",
            F.coalesce("cluster_id", "passenger_id").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )


def passenger_contact_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster passengers by shared contacts. Excludes the placeholder id, which would link unrelated passengers."""
    tickets = read_staged_tables(spark, source_dir)["tickets"]
    return cluster_by_contact(
        tickets.filter(F.col("passenger_id") != PLACEHOLDER_PASSENGER_ID)
    )
