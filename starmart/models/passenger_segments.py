"""Passenger segmentation by travel frequency and spend."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.frames import local_frame
from starmart.functions.money import money_total
from starmart.models.registry import MAX_ITERATIONS, save_model
from starmart.plans.staging import read_staged_tables
from starmart.reports.segments import aggregate_sales_by_ticket
from starmart.scratch import checkpoint, materialize
from starmart.sources.warehouse import Load, create_scratch_warehouse

MODEL = "passenger_segments"
FEATURES = ("ticket_count", "segments", "spend")
NUM_CLUSTERS = 5
# K-means converges once every centroid moves less than this many standard deviations.
TOLERANCE = 0.01


def build_passenger_features(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate ticket count, segment count and spend per passenger. Refunds do not reduce spend."""
    paid = staged["ticket_flights"].withColumn("amount", F.greatest("amount", F.lit(0)))
    return (
        staged["tickets"]
        .dropna(subset="passenger_id")
        .join(aggregate_sales_by_ticket(paid), "ticket_no", "left")
        .groupBy("passenger_id")
        .agg(
            F.count("*").alias("ticket_count"),
            F.coalesce(F.sum("segments"), F.lit(0)).alias("segments"),
            money_total("revenue").alias("spend"),
        )
    )


def with_log_features(features_df: DataFrame) -> DataFrame:
    """Add log-transformed features, which keep a few outliers from forming their own clusters."""
    return features_df.withColumns(
        {f"log_{feature}": F.log1p(feature) for feature in FEATURES}
    )


def train_passenger_segments(
    load: Load, features_df: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Assign ``cluster_no`` using k-means on the standardized features, and save the scaler and centroids.

    K-means needs two distinct points. With fewer, two dummy passengers are added (one with no tickets and one with a
    single unused ticket) so that a model is still saved.
    """
    passengers = points = with_log_features(materialize(features_df))
    # Deduplicate into weighted points so that centroid initialization does not miss rare points.
    distinct = checkpoint(with_log_features(points.groupBy(*FEATURES).count()))
    if len(distinct.take(2)) < 2:
        dummies = local_frame(
            load.spark,
            [(0, 0, 0), (1, 0, 0)],
            ", ".join(f"{feature} int" for feature in FEATURES),
        )
        distinct = points = with_log_features(
            points.select(*FEATURES).union(dummies).groupBy(*FEATURES).count()
        )
    assembler = VectorAssembler(
        inputCols=[f"log_{feature}" for feature in FEATURES], outputCol="point"
    )
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    scaling = Pipeline(stages=[assembler, scaler]).fit(points)
    k = len(distinct.take(num_clusters))
    kmeans = KMeans(
        k=k, initSteps=num_clusters, maxIter=MAX_ITERATIONS, tol=TOLERANCE, seed=0
    )
    kmeans.setParams(weightCol="count", predictionCol="cluster_no")
    model = save_model(
        load,
        MODEL,
        PipelineModel([*scaling.stages, kmeans.fit(scaling.transform(distinct))]),
    )
    return model.transform(passengers).select(*features_df.columns, "cluster_no")


def cluster_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each passenger to one of five clusters by travel frequency and spend."""
    with create_scratch_warehouse(spark).load() as load:
        return train_passenger_segments(
            load, build_passenger_features(read_staged_tables(spark, source_dir))
        )
