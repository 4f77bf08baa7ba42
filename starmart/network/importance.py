"""Airport centrality based on passenger traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.graphs import pagerank
from starmart.plans.staging import read_staged_tables
from starmart.reports.segments import aggregate_sales_by_flight
from starmart.scratch import materialize
from starmart.sources.extracts import ROUTE


def airport_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each airport's PageRank, weighting routes by their number of ticketed segments."""
    staged = read_staged_tables(spark, source_dir)
    routes = materialize(
        staged["flights"]
        .join(aggregate_sales_by_flight(staged["ticket_flights"]), "flight_id", "left")
        .groupBy(*ROUTE)
        .agg(F.sum("segments"))
        .toDF("source", "target", "weight")
    )
    airports = (
        routes.select(F.explode(F.array("source", "target")).alias("node"))
        .dropna()
        .distinct()
    )
    edges = routes.filter("source != target AND weight > 0")
    outgoing = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("outgoing_segments")
    )
    ranked = (
        pagerank(airports, edges)
        .join(outgoing, "node", "left")
        .fillna(0, "outgoing_segments")
    )
    return ranked.withColumnRenamed("node", "airport_code")
