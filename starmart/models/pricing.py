"""Segment fare prediction from route, fare class and booking lead time."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import normalize_label
from starmart.functions.times import minutes_between, utc_day
from starmart.models.linear import CUTOFF, fit_regression, with_prediction
from starmart.models.registry import report_metrics, save_model
from starmart.plans.staging import read_staged_tables
from starmart.reports.segments import get_booked_tickets, join_segments
from starmart.scratch import materialize
from starmart.sources.extracts import OPEN_FLIGHT_NO, ROUTE, SEGMENT_KEY
from starmart.sources.warehouse import Load, create_scratch_warehouse

MODEL = "segment_fare"
FEATURES = ("route", "log_length", "aircraft_code", "fare_class", "booking_window")

# Duration is normalized by this value, so a flight without a valid schedule is priced as one of typical duration.
TYPICAL_FLIGHT_MINUTES = 100


def build_fare_features(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Build ``FEATURES`` for paid segments with a known flight and booking time."""
    minutes = minutes_between("scheduled_departure", "scheduled_arrival")
    is_open = F.col("flight_no") == OPEN_FLIGHT_NO
    flights = staged["flights"].select(
        "flight_id",
        # The route and date of open-dated coupons are placeholders.
        F.when(is_open, OPEN_FLIGHT_NO)
        .otherwise(F.concat_ws(">", *ROUTE))
        .alias("route"),
        F.when(is_open, None)
        .otherwise(utc_day("scheduled_departure"))
        .alias("departure_day"),
        F.when(minutes > 0, F.log(minutes / TYPICAL_FLIGHT_MINUTES)).alias(
            "log_length"
        ),
        "aircraft_code",
    )
    paid = (
        staged["ticket_flights"]
        .select(*SEGMENT_KEY, "fare_conditions", "amount")
        .filter("amount > 0")
    )
    lead_days = F.date_diff("departure_day", utc_day("book_date"))
    # Fares change quickly near departure and slowly months ahead, so the buckets widen by a factor of about 1.4.
    lead_bucket = F.floor(
        2 * F.log2(F.when(lead_days < 0, 0).otherwise(lead_days) + 1)
    ).cast("string")
    return join_segments(
        paid, flights=flights, tickets=get_booked_tickets(staged, "ticket_no")
    ).withColumns(
        {
            "fare_class": normalize_label("fare_conditions"),
            "booking_window": lead_bucket,
        }
    )


def train_fare_model(
    load: Load, staged: Mapping[str, DataFrame], cutoff: datetime = CUTOFF
) -> DataFrame:
    """Train on segments booked before ``cutoff``, save the model, then score and evaluate on later segments.

    The model predicts the log fare, since class and lead time have multiplicative effects on a route's fare. Reports
    the log-scale mean absolute error of the model and of a baseline that always predicts the training median.
    """
    examples = materialize(build_fare_features(staged))
    is_train = F.col("book_date") < cutoff
    log_fare = F.log("amount")
    model = save_model(
        load, MODEL, fit_regression(examples.filter(is_train), FEATURES, log_fare)
    )

    scored = with_prediction(model, examples.filter(~is_train), "log_estimate")
    median = examples.filter(is_train).agg(F.percentile_approx(log_fare, 0.5)).scalar()
    errors = scored.agg(
        F.avg(F.abs(F.col("log_estimate") - log_fare)).alias("model_error"),
        F.avg(F.abs(median - log_fare)).alias("median_error"),
    )
    report_metrics(load, MODEL, **errors.first().asDict())
    return scored.select(
        *SEGMENT_KEY,
        "fare_conditions",
        "amount",
        F.exp("log_estimate").alias("predicted_amount"),
    )


def predict_segment_fare(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the predicted and actual fare for each segment booked after the cutoff."""
    with create_scratch_warehouse(spark).load() as load:
        return train_fare_model(load, read_staged_tables(spark, source_dir))
