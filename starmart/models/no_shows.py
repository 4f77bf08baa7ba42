"""No-show prediction for overbooking: the probability that a ticketed passenger does not check in."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import normalize_label
from starmart.functions.times import utc_day
from starmart.models.linear import (
    CUTOFF,
    area_under_roc,
    fit_classifier,
    with_prediction,
)
from starmart.models.registry import report_metrics, save_model
from starmart.operators.skew import skew_join
from starmart.plans.staging import read_staged_tables
from starmart.reports.operations import with_no_show
from starmart.scratch import materialize
from starmart.sources.extracts import SEGMENT_KEY
from starmart.sources.warehouse import Load, create_scratch_warehouse

MODEL = "no_show"
FEATURES = ("fare_class", "party", "months_ahead", "booking_unknown")

# Party size is capped at this value.
LARGE_PARTY = 5


def build_no_show_features(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Build the ``no_show`` label and ``FEATURES``, with one row per ticket and departed flight."""
    tickets = staged["tickets"].select("ticket_no", "book_ref").dropna()
    bookings = (
        tickets.groupBy("book_ref").count().join(staged["bookings"], "book_ref", "left")
    )
    parties = skew_join(
        tickets, bookings.select("book_ref", "count", "book_date"), "book_ref"
    ).drop("book_ref")
    departed = staged["flights"].dropna(
        subset=["scheduled_departure", "actual_departure"]
    )

    segments = staged["ticket_flights"].select(*SEGMENT_KEY, "fare_conditions")
    df = with_no_show(segments, staged["boarding_passes"], keys_from=segments)
    df = df.groupBy(*SEGMENT_KEY, "no_show").agg(
        F.min(normalize_label("fare_conditions")).alias("fare_class")
    )
    df = skew_join(
        df,
        departed.select("flight_id", "scheduled_departure"),
        "flight_id",
        keys_from=segments,
    )
    df = skew_join(df, parties, "ticket_no", "left", keys_from=segments)
    return df.select(
        *SEGMENT_KEY,
        "scheduled_departure",
        "no_show",
        "fare_class",
        F.least(F.coalesce("count", F.lit(0)), F.lit(LARGE_PARTY))
        .cast("string")
        .alias("party"),
        (F.date_diff(utc_day("scheduled_departure"), utc_day("book_date")) / 30).alias(
            "months_ahead"
        ),
        F.isnull("book_date").alias("booking_unknown"),
    )


def train_no_show_model(
    load: Load, staged: Mapping[str, DataFrame], cutoff: datetime = CUTOFF
) -> DataFrame:
    """Train on flights scheduled before ``cutoff``, save the model, then score and evaluate on later flights."""
    df = materialize(build_no_show_features(staged))
    is_train = F.col("scheduled_departure") < cutoff
    model = save_model(
        load, MODEL, fit_classifier(df.filter(is_train), FEATURES, F.col("no_show"))
    )
    scored = with_prediction(model, df.filter(~is_train), "probability").select(
        *SEGMENT_KEY, "no_show", "probability"
    )
    report_metrics(
        load, MODEL, area_under_roc=area_under_roc(scored, "no_show", "probability")
    )
    return scored


def predict_no_show(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the no-show probability and actual outcome for each ticket on a departed flight after the cutoff."""
    with create_scratch_warehouse(spark).load() as load:
        return train_no_show_model(load, read_staged_tables(spark, source_dir))
