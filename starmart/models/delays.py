"""Departure delay prediction from flight schedule features."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.times import iso_weekday, utc_day, utc_hour
from starmart.models.linear import (
    CUTOFF,
    area_under_roc,
    fit_classifier,
    with_prediction,
)
from starmart.models.registry import report_metrics, save_model
from starmart.plans.staging import read_staged_tables
from starmart.reports.operations import ON_TIME_MINUTES
from starmart.sources.warehouse import Load, create_scratch_warehouse

MODEL = "departure_delay"
FEATURES = (
    "departure_airport",
    "aircraft_code",
    "weekday",
    "time_of_day",
    "winter",
    "spring",
)


def build_delay_features(flights: DataFrame) -> DataFrame:
    """Build the ``late`` label and ``FEATURES`` from staged flights. No feature uses flight status or actual times."""
    day = utc_day("scheduled_departure")
    season_angle = F.dayofyear(day) * (2 * math.pi / 365.25)
    return flights.select(
        "flight_id",
        "scheduled_departure",
        (F.col("departure_delay_minutes") > ON_TIME_MINUTES).alias("late"),
        "departure_airport",
        "aircraft_code",
        iso_weekday(day).cast("string").alias("weekday"),
        (utc_hour("scheduled_departure") / 12 - 1).alias("time_of_day"),
        F.cos(season_angle).alias("winter"),
        F.sin(season_angle).alias("spring"),
    )


def train_delay_model(
    load: Load, flights: DataFrame, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Train on flights scheduled before ``cutoff``, save the model, then score and evaluate on later flights."""
    examples = build_delay_features(flights)
    is_train = F.col("scheduled_departure") < cutoff
    train_df = examples.filter(is_train).dropna(subset="late")
    model = save_model(load, MODEL, fit_classifier(train_df, FEATURES, F.col("late")))
    scored = with_prediction(model, examples.filter(~is_train), "probability").select(
        "flight_id", "late", "probability"
    )
    report_metrics(
        load, MODEL, area_under_roc=area_under_roc(scored, "late", "probability")
    )
    return scored


def predict_departure_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the probability of a delay over 15 minutes and the actual outcome for each flight after the cutoff."""
    with create_scratch_warehouse(spark).load() as load:
        return train_delay_model(load, read_staged_tables(spark, source_dir)["flights"])
