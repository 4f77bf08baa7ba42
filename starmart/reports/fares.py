"""Fare distribution reports by route and fare class."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.ordered import compute_order_statistics
from starmart.operators.skew import skew_join
from starmart.plans.staging import read_staged_tables
from starmart.scratch import materialize
from starmart.sources.extracts import ROUTE, SEGMENT_KEY

FARE_GROUP_KEYS = (*ROUTE, "fare_conditions")

# A fare is an outlier if it is more than this many interquartile ranges below Q1 or above Q3.
OUTLIER_IQR_MULTIPLIER = 3
# The rank error of an approximate quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 500


def get_route_fares(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Return segments that have a non-null fare and a matching flight, with their route."""
    priced_segments = (
        staged["ticket_flights"]
        .select(*SEGMENT_KEY, "fare_conditions", "amount")
        .dropna(subset="amount")
    )
    return skew_join(
        priced_segments, staged["flights"].select("flight_id", *ROUTE), "flight_id"
    )


def fare_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return segments whose fare is an IQR outlier for its route and class, with exact quartiles ``q1`` and ``q3``."""
    staged = read_staged_tables(spark, source_dir)
    quartiles = compute_order_statistics(
        get_route_fares(staged).dropna(),
        FARE_GROUP_KEYS,
        "amount",
        {"q1": lambda n: F.ceil(n / 4), "q3": lambda n: F.ceil(3 * n / 4)},
    )
    # Join the quartiles to flights first, so the segments need one more join instead of two.
    flight_quartiles = skew_join(
        staged["flights"].select("flight_id", *ROUTE), materialize(quartiles), ROUTE
    )
    segments = staged["ticket_flights"].select(
        *SEGMENT_KEY, "fare_conditions", "amount"
    )
    segments_with_quartiles = skew_join(
        segments, flight_quartiles.drop(*ROUTE, "n"), ["flight_id", "fare_conditions"]
    )
    margin = OUTLIER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    is_within_bounds = F.col("amount").between(
        F.col("q1") - margin, F.col("q3") + margin
    )
    return segments_with_quartiles.filter(~is_within_bounds).select(
        *segments.columns, "q1", "q3"
    )


def approx_fare_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentile fares per route and class in one pass, using mergeable sketches."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    estimates = F.percentile_approx(
        "amount", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        get_route_fares(read_staged_tables(spark, source_dir))
        .groupBy(*FARE_GROUP_KEYS)
        .agg(
            F.count("*").alias("segments"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )
