"""Daily segment sales forecasts per departure airport."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.times import utc_day
from starmart.models.registry import report_metrics
from starmart.plans.staging import read_staged_tables
from starmart.reports.segments import get_booked_tickets, join_segments
from starmart.scratch import checkpoint, materialize
from starmart.sources.extracts import SEGMENT_KEY
from starmart.sources.warehouse import Load, create_scratch_warehouse

MODEL = "airport_sales"
FIRST_DAY = date(2020, 9, 1)
HORIZON_DAYS = 28

# Weekly exponential decay factors. The network total is far less noisy than an airport's share of it, so it can
# weight recent weeks more heavily.
SHARE_DECAY = 0.75
TOTAL_DECAY = 0.6
# Seasonal trends reverse, so only this fraction of the recent trend is extrapolated.
TREND_DAMPING = 0.5


def daily_sales(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Count segments sold per ``departure_airport`` and booking date (``full_date``)."""
    sales = join_segments(
        staged["ticket_flights"].select(*SEGMENT_KEY),
        flights=staged["flights"].select("flight_id", "departure_airport").dropna(),
        tickets=get_booked_tickets(staged, "ticket_no"),
    )
    return sales.groupBy(
        "departure_airport", utc_day("book_date").alias("full_date")
    ).agg(F.count("*").alias("sales"))


def forecast_sales(daily: DataFrame, first_day: date, horizon_days: int) -> DataFrame:
    """Forecast sales for ``horizon_days`` days starting at ``first_day``, for every airport with earlier sales.

    The forecast is top-down, since most airports have too few sales to estimate their own trend or weekly seasonality:
    the daily network forecast is allocated by each airport's recent share.
    """
    weeks_ago = F.floor((F.date_diff(F.lit(first_day), "full_date") - 1) / 7)
    history = daily.filter(F.col("full_date") < first_day).withColumns(
        {
            "weeks_ago": weeks_ago,
            "recent_sales": F.col("sales") * F.pow(F.lit(SHARE_DECAY), weeks_ago),
        }
    )
    share = F.try_divide(
        F.sum("recent_sales"), history.agg(F.sum("recent_sales")).scalar()
    )
    return (
        history.groupBy("departure_airport")
        .agg(F.coalesce(share, F.lit(0.0)).alias("share"))
        .select(
            "*",
            F.posexplode(
                F.lit(_forecast_network_sales(history, first_day, horizon_days))
            ).alias("offset", "network"),
        )
        .select(
            "departure_airport",
            F.date_add(F.lit(first_day), "offset").alias("full_date"),
            (F.col("share") * F.col("network")).alias("forecast_sales"),
        )
    )


def _forecast_network_sales(
    history: DataFrame, first_day: date, horizon_days: int
) -> list[float]:
    """Forecast daily network sales from a damped trend in weekly totals, allocated by weekday share."""
    daily_totals = (
        history.groupBy("weeks_ago", F.weekday("full_date"))
        .agg(F.sum("sales"))
        .collect()
    )
    sales = np.zeros((max((row.weeks_ago for row in daily_totals), default=0) + 1, 7))
    for week, weekday, total in daily_totals:
        sales[week, weekday] = total

    lags = np.arange(len(sales))
    totals = sales.sum(axis=1)
    weights = TOTAL_DECAY**lags
    level = np.average(totals, weights=weights)
    mean_lag = np.average(lags, weights=weights)
    weekly_growth = (
        -np.polyfit(lags, totals, 1, w=np.sqrt(weights))[0] if len(lags) > 1 else 0.0
    )
    by_weekday = SHARE_DECAY**lags @ sales

    offsets = np.arange(horizon_days)
    expected_totals = np.maximum(
        level + TREND_DAMPING * weekly_growth * (mean_lag + offsets // 7 + 1), 0
    )
    weekday_shares = by_weekday[(first_day.weekday() + offsets) % 7] / (
        by_weekday.sum() or 1
    )
    return (expected_totals * weekday_shares).tolist()


def backtest_sales_forecast(
    load: Load,
    staged: Mapping[str, DataFrame],
    first_day: date = FIRST_DAY,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return forecast and actual sales.

    Reports the sum of squared errors for the forecast and for a seasonal naive baseline that repeats the last week
    before ``first_day``.
    """
    daily = materialize(daily_sales(staged))
    join_keys = ["departure_airport", "full_date"]
    baseline_date = F.date_add(
        F.lit(first_day),
        F.pmod(F.date_diff("full_date", F.lit(first_day)), F.lit(7)) - 7,
    )
    comparison = checkpoint(
        forecast_sales(daily, first_day, horizon_days)
        .join(daily.toDF(*join_keys, "actual_sales"), join_keys, "left")
        .withColumn("known_day", baseline_date)
        .join(
            daily.toDF("departure_airport", "known_day", "repeated"),
            ["departure_airport", "known_day"],
            "left",
        )
        .fillna(0, ["actual_sales", "repeated"])
    )
    errors = comparison.agg(
        F.sum(F.pow(F.col("forecast_sales") - F.col("actual_sales"), 2)).alias(
            "forecast_error"
        ),
        F.sum(F.pow(F.col("repeated") - F.col("actual_sales"), 2)).alias(
            "repeated_week_error"
        ),
    )
    report_metrics(load, MODEL, **errors.first().asDict())
    return comparison.select(*join_keys, "actual_sales", "forecast_sales")


def forecast_airport_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return four weeks of forecast and actual daily sales per departure airport."""
    with create_scratch_warehouse(spark).load() as load:
        return backtest_sales_forecast(load, read_staged_tables(spark, source_dir))
