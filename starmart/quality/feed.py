"""Status transition and latency metrics for the flight change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.frames import union_all
from starmart.functions.text import normalize_label
from starmart.functions.times import epoch_hour, minutes_between, utc_day
from starmart.operators.ordered import (
    Ordering,
    apply_ordered_transform,
    compute_order_statistics,
    with_lag_and_lead,
)
from starmart.operators.skew import skew_join
from starmart.scratch import materialize
from starmart.sources.extracts import read_extracts

LONG_WAIT_MINUTES = 60


def compute_status_transitions(updates: DataFrame) -> DataFrame:
    """Return the number of ``transitions`` and their ``mean_minutes`` per ``from_status`` and ``to_status``.

    Consecutive messages with the same status are collapsed, so the duration is measured from the first of them.
    """

    def find_transitions(messages: DataFrame, ordering: Ordering) -> DataFrame:
        is_change = F.isnull("previous") | ~F.col("previous.status").eqNullSafe(
            F.col("status")
        )
        changes = with_lag_and_lead(messages, ordering, ["status"]).filter(is_change)
        return with_lag_and_lead(changes, ordering, ["status", "changed_at"]).dropna(
            subset="next"
        )

    events = updates.select(
        "flight_id",
        "changed_at",
        "update_id",
        normalize_label("status").alias("status"),
    )
    by_event_time = Ordering(
        ["flight_id"], ["changed_at", "update_id"], epoch_hour("changed_at")
    )
    return (
        apply_ordered_transform(
            events.distinct(), by_event_time, find_transitions, keys_from=updates
        )
        .groupBy(
            F.col("status").alias("from_status"),
            F.col("next.status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.avg(minutes_between("changed_at", "next.changed_at")).alias(
                "mean_minutes"
            ),
        )
    )


def flight_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the count and mean duration in minutes of each flight status transition.

    Invalid transitions, such as a departure after an arrival, indicate incorrect event times at the source.
    """
    return compute_status_transitions(
        read_extracts(spark, source_dir)["flight_updates"]
    )


def compute_receipt_delays(updates: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return ``measure``, ``received_at`` and ``minutes`` for each timestamped receipt with a matching update.

    A message's first receipt yields ``transit`` (latency from event time to receipt) and ``disorder`` (how far its
    event time lags the latest one received before it). Each later receipt yields ``redelivery`` (time since the first).
    """
    timestamped = receipts.dropna(subset="received_at")
    event_times = updates.groupBy("update_id").agg(
        F.min("changed_at").alias("changed_at")
    )
    earliest = timestamped.groupBy("update_id").agg(
        F.min(F.struct("received_at", "receipt_id")).alias("first")
    )
    deduped = materialize(
        earliest.join(event_times, "update_id").select(
            "update_id", "changed_at", "first.*"
        )
    )

    with_prior_max = skew_join(
        deduped.select("received_at", "changed_at"),
        _latest_change_before(deduped),
        "received_at",
    )
    first_receipts = deduped.selectExpr(
        "update_id", "receipt_id AS first_id", "received_at AS first_at"
    )
    redeliveries = skew_join(timestamped, first_receipts, "update_id").filter(
        "receipt_id != first_id"
    )
    measures = {
        "transit": (deduped, minutes_between("changed_at", "received_at")),
        "disorder": (
            with_prior_max,
            F.greatest(minutes_between("changed_at", "newest_before"), F.lit(0.0)),
        ),
        "redelivery": (redeliveries, minutes_between("first_at", "received_at")),
    }
    return union_all(
        df.select(
            F.lit(measure).alias("measure"), "received_at", minutes.alias("minutes")
        )
        for measure, (df, minutes) in measures.items()
    )


def _latest_change_before(first_receipts: DataFrame) -> DataFrame:
    """Return the latest event time received strictly before each ``received_at``, in the same or an earlier hour."""
    receipt_times = first_receipts.groupBy("received_at").agg(
        F.max("changed_at").alias("newest")
    )
    receipt_times = receipt_times.withColumn("hour", epoch_hour("received_at"))
    hour_window = (
        Window.partitionBy("hour")
        .orderBy("received_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # An unpartitioned window is safe here: it has one row per calendar hour, regardless of message volume.
    prior_hours_window = Window.orderBy("hour").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_hours_max = receipt_times.groupBy("hour").agg(
        F.max(F.max("newest")).over(prior_hours_window).alias("carried")
    )
    joined = receipt_times.withColumn(
        "in_hour", F.max("newest").over(hour_window)
    ).join(prior_hours_max, "hour")
    return joined.select(
        "received_at", F.greatest("in_hour", "carried").alias("newest_before")
    )


def flight_feed_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the feed's latency, out-of-order delay and redeliveries, per UTC day and overall.

    The maximum ``disorder`` and ``redelivery`` delays show how long a stream must retain state. Percentiles are exact.
    """
    raw = read_extracts(spark, source_dir)
    keys = ["measure", "period"]
    delays = materialize(
        compute_receipt_delays(raw["flight_updates"], raw["flight_update_receipts"])
    )
    period_delays = delays.withColumn(
        "period",
        F.explode(F.array(utc_day("received_at").cast("string"), F.lit("all"))),
    )
    percentile_ranks = {
        "p50_minutes": lambda n: F.ceil(n / 2),
        "p99_minutes": lambda n: F.ceil(99 * n / 100),
    }
    tail_stats = period_delays.groupBy(keys).agg(
        F.count_if(F.col("minutes") > LONG_WAIT_MINUTES).alias("over_one_hour"),
        F.max("minutes").alias("max_minutes"),
    )
    summary = compute_order_statistics(
        period_delays, keys, "minutes", percentile_ranks
    ).join(tail_stats, keys)
    return summary.select(
        *keys,
        F.col("n").alias("receipts"),
        "over_one_hour",
        *percentile_ranks,
        "max_minutes",
    )
